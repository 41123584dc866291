-- Per landing file: arrival, sessions, spans, sessions delivered by a
-- strictly earlier file, hours from the latest collection time to arrival.
WITH rows AS (
    SELECT file_name, arrived_at, session_id,
           coalesce(len(list_filter(spans, lambda x: x IS NOT NULL)), 0) AS n_spans,
           min(arrived_at) OVER (PARTITION BY session_id) < arrived_at AS repeated,
           CASE WHEN regexp_full_match(collected_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                THEN try_cast(collected_at AS TIMESTAMPTZ) END AS collected
    FROM session_landing
)
SELECT file_name, max(arrived_at) AS arrived_at, count(*)::BIGINT AS sessions, sum(n_spans)::BIGINT AS spans,
       count(*) FILTER (WHERE repeated)::BIGINT AS repeated_sessions,
       (epoch_us(max(arrived_at)) - epoch_us(max(collected))) / 3600e6 AS hours_after_collection
FROM rows
GROUP BY file_name
