-- Sessions breaking each named constraint; a NULL predicate counts as broken.
SELECT 'session_id_not_null' AS constraint_name,
       count(*) FILTER (WHERE session_id IS NULL)::BIGINT AS violations
FROM agent_sessions
UNION ALL
SELECT 'run_id_not_null', count(*) FILTER (WHERE run_id IS NULL)::BIGINT FROM agent_sessions
UNION ALL
SELECT 'harness_known',
       count(*) FILTER (WHERE harness IS NULL OR harness NOT IN (SELECT harness FROM harness_rates))::BIGINT
FROM agent_sessions
