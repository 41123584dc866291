-- Checks on the rate and price tables themselves.
SELECT 'harness_key_unique' AS "check",
       (count(*) FILTER (WHERE harness IS NULL) + count(harness) - count(DISTINCT harness))::BIGINT AS violations
FROM harness_rates
UNION ALL
SELECT 'model_key_unique', (count(*) FILTER (WHERE model IS NULL) + count(model) - count(DISTINCT model))::BIGINT FROM model_rates
UNION ALL
SELECT 'price_key_unique', (count(*) FILTER (WHERE model IS NULL) + count(model) - count(DISTINCT model))::BIGINT FROM model_prices
UNION ALL
SELECT 'rates_in_unit_interval', (
    (SELECT count(*) FROM harness_rates WHERE failure_rate IS NULL OR isnan(failure_rate) OR failure_rate < 0 OR failure_rate > 1)
  + (SELECT count(*) FROM model_rates WHERE failure_rate IS NULL OR isnan(failure_rate) OR failure_rate < 0 OR failure_rate > 1))::BIGINT
UNION ALL
SELECT 'mean_model_rate_positive',
       (CASE WHEN count(*) = 0 OR coalesce(avg(failure_rate) > 0, false) = false THEN 1 ELSE 0 END)::BIGINT
FROM model_rates
UNION ALL
SELECT 'prices_non_negative',
       count(*) FILTER (WHERE isnan(input_token_price_per_million) OR input_token_price_per_million < 0
                           OR isnan(output_token_price_per_million) OR output_token_price_per_million < 0)::BIGINT
FROM model_prices
