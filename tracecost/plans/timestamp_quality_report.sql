-- Per shard: span time texts missing or invalid, without fraction, with a
-- non-UTC offset, or ending before they start.
WITH spans AS (
    SELECT shard, sp.start_time AS st, sp.end_time AS et
    FROM (SELECT shard, unnest(spans) AS sp FROM agent_sessions)
    WHERE sp IS NOT NULL
),
flags AS (
    SELECT shard, st, et,
           coalesce(regexp_full_match(st, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                    AND try_cast(st AS TIMESTAMPTZ) IS NOT NULL, false) AS sv,
           coalesce(regexp_full_match(et, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
                    AND try_cast(et AS TIMESTAMPTZ) IS NOT NULL, false) AS ev
    FROM spans
),
agg AS (
    SELECT shard,
           count(*) AS spans,
           count(*) FILTER (WHERE NOT sv) AS start_invalid,
           count(*) FILTER (WHERE NOT ev) AS end_invalid,
           count(*) FILTER (WHERE sv AND NOT regexp_matches(st, ':\d{2}\.\d')) AS start_without_fraction,
           count(*) FILTER (WHERE sv AND NOT (st LIKE '%Z' OR st LIKE '%+00:00')) AS start_non_utc,
           count(*) FILTER (WHERE sv AND ev AND try_cast(et AS TIMESTAMPTZ) < try_cast(st AS TIMESTAMPTZ)) AS end_before_start
    FROM flags
    GROUP BY shard
)
SELECT s.shard,
       coalesce(spans, 0)::BIGINT AS spans,
       coalesce(start_invalid, 0)::BIGINT AS start_invalid,
       coalesce(end_invalid, 0)::BIGINT AS end_invalid,
       coalesce(start_without_fraction, 0)::BIGINT AS start_without_fraction,
       coalesce(start_non_utc, 0)::BIGINT AS start_non_utc,
       coalesce(end_before_start, 0)::BIGINT AS end_before_start
FROM (SELECT DISTINCT shard FROM agent_sessions) s
LEFT JOIN agg USING (shard)
