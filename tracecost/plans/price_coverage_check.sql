-- Resolved models of the calls that are NULL, unpriced, or priced incompletely.
WITH calls AS (
    SELECT coalesce(nullif(sp.attributes['gen_ai.request.model'], ''), sp.attributes['gen_ai.response.model']) AS model
    FROM (SELECT unnest(spans) AS sp FROM agent_sessions)
    WHERE sp IS NOT NULL
),
models AS (SELECT DISTINCT model FROM calls WHERE model IS NOT NULL),
unpriced AS (SELECT model AS v FROM models WHERE model NOT IN (SELECT model FROM model_prices)),
incomplete AS (
    SELECT m.model AS v FROM models m JOIN model_prices p ON p.model = m.model
    WHERE p.input_token_price_per_million IS NULL OR p.output_token_price_per_million IS NULL
)
SELECT 'null_model' AS "check", 1 AS position, (SELECT count(*) FROM calls WHERE model IS NULL)::BIGINT AS violations,
       []::VARCHAR[] AS missing
UNION ALL
SELECT 'unpriced_model', 2, (SELECT count(*) FROM unpriced)::BIGINT,
       coalesce((SELECT list(v ORDER BY v) FROM unpriced), []::VARCHAR[])
UNION ALL
SELECT 'incomplete_price', 3, (SELECT count(DISTINCT v) FROM incomplete)::BIGINT,
       coalesce((SELECT list(DISTINCT v ORDER BY v) FROM incomplete), []::VARCHAR[])
