-- Harnesses and resolved models of the calls without a failure rate, in the
-- order a job raises them.
WITH calls AS (
    SELECT harness,
           coalesce(nullif(sp.attributes['gen_ai.request.model'], ''), sp.attributes['gen_ai.response.model']) AS model
    FROM (SELECT harness, unnest(spans) AS sp FROM agent_sessions)
    WHERE sp IS NOT NULL
),
unknown_harness AS (
    SELECT DISTINCT harness AS v FROM calls
    WHERE harness IS NULL OR harness NOT IN (SELECT harness FROM harness_rates)
),
unknown_model AS (
    SELECT DISTINCT model AS v FROM calls
    WHERE model IS NOT NULL AND model NOT IN (SELECT model FROM model_rates)
)
SELECT 'unknown_harness' AS "check", 1 AS position,
       (SELECT count(*) FROM unknown_harness)::BIGINT AS violations,
       coalesce((SELECT list(v ORDER BY v NULLS FIRST) FROM unknown_harness), []::VARCHAR[]) AS missing
UNION ALL
SELECT 'null_model', 2, (SELECT count(*) FROM calls WHERE model IS NULL)::BIGINT, []::VARCHAR[]
UNION ALL
SELECT 'unknown_model', 3, (SELECT count(*) FROM unknown_model)::BIGINT,
       coalesce((SELECT list(v ORDER BY v) FROM unknown_model), []::VARCHAR[])
