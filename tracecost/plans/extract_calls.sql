-- One row per non-null span element, with session fields, resolved model,
-- parsed times and payload sizes.
WITH s AS (
    SELECT session_id, run_id, harness, benchmark, benchmark_subset, success, agent_cost, execution_time, shard,
           unnest(range(len(spans))) AS i, spans
    FROM agent_sessions
    WHERE spans IS NOT NULL
),
e AS (SELECT *, spans[i + 1] AS sp FROM s)
SELECT session_id AS task_id, run_id, sp.trace_id AS trace_id, sp.span_id AS call_id, sp.parent_span_id AS parent_span_id,
       i::INTEGER AS span_index, sp.name AS span_name,
       CASE WHEN regexp_full_match(sp.start_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
            THEN try_cast(sp.start_time AS TIMESTAMPTZ) END AS start_time,
       CASE WHEN regexp_full_match(sp.end_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
            THEN try_cast(sp.end_time AS TIMESTAMPTZ) END AS end_time,
       sp.status.code::INTEGER AS status_code, sp.status.message AS status_message,
       coalesce(nullif(sp.attributes['gen_ai.request.model'], ''), sp.attributes['gen_ai.response.model']) AS model_request,
       sp.attributes['gen_ai.response.model'] AS model_response,
       sp.attributes['gen_ai.provider.name'] AS provider,
       harness, benchmark, benchmark_subset,
       sp.attributes['gen_ai.usage.input_tokens'] AS input_tokens,
       sp.attributes['gen_ai.usage.output_tokens'] AS output_tokens,
       coalesce(length(sp.attributes['gen_ai.input.messages']), 0)::BIGINT AS input_message_length,
       coalesce(length(sp.attributes['gen_ai.output.messages']), 0)::BIGINT AS output_message_length,
       coalesce(length(sp.attributes['gen_ai.tool.definitions']) > 0, false) AS has_tool_definitions,
       success, agent_cost, execution_time, shard
FROM e
WHERE sp IS NOT NULL
