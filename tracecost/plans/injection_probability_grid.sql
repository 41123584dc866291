-- Injection probability of every configured harness and model combination.
WITH mean AS (SELECT avg(failure_rate) AS m FROM model_rates)
SELECT h.harness, r.model, h.failure_rate AS harness_rate, r.failure_rate AS model_rate,
       r.failure_rate / mean.m AS relative_risk_raw,
       least(greatest(r.failure_rate / mean.m, 0.5), 2.0) AS relative_risk,
       least(h.failure_rate * least(greatest(r.failure_rate / mean.m, 0.5), 2.0), 0.95) AS injection_probability,
       h.failure_rate * least(greatest(r.failure_rate / mean.m, 0.5), 2.0) > 0.95 AS capped
FROM harness_rates h, model_rates r, mean
