"""Reference SQL for the queries built on attempts (DuckDB dialect).

Tests run each statement over the raw tables, registered as views under
their own names, and compare the Spark query's rows with its result. The
statements restate the rules from scratch: calls (the `extract_calls.sql`
statement), rate and price lookups, the cluster draws, synthetic retries,
pricing and the marts, with the default calibration and seed 42.

Plain SQL lacks some of the hashes behind the draws, so the statements that draw
also read a table `call_hashes` (call_id, kind, key, h), made with Spark's own
functions: kind xxhash64 hashes (call_id, key as a 32-bit integer) for each seed;
kinds crc32 and md5 (its first 32 bits) hash the text '42:{key}:{call_id}' for each
purpose of a draw.

Money follows the library's rules: costs are summed as DECIMAL(28,12), and a
ratio is rounded half-up first to 12 and then to 6 places with integer
arithmetic on units of 1e-12 dollars.
"""

from __future__ import annotations

from importlib import resources

SEED = 42
ERROR_TYPES_SQL = "['rate_limit', 'timeout', 'malformed_response']"
TWO_POW_32 = 4294967296
CALL_HASHES = "call_hashes"

_SEED_HASHES = f"hashes AS (SELECT call_id, key::BIGINT AS k, h FROM {CALL_HASHES} WHERE kind = 'xxhash64')"


def _text_draws_cte(mode: str) -> str:
    """`{mode}_draws(call_id, u_select, d_micros, b_micros, error_index)`:
    durations floored to the microsecond."""
    def h(p: str) -> str:
        return f"max(CASE WHEN key = '{p}' THEN h END)"

    return f"""{mode}_draws AS (
    SELECT call_id,
           {h('select')}::DOUBLE / {TWO_POW_32} AS u_select,
           1000000 + (4000000 * {h('duration')}) // {TWO_POW_32} AS d_micros,
           1000000 + (9000000 * {h('buffer')}) // {TWO_POW_32} AS b_micros,
           least((3 * {h('error_type')}) // {TWO_POW_32}, 2) AS error_index
    FROM {CALL_HASHES} WHERE kind = '{mode}' GROUP BY call_id
)"""


def _pmod(h: str, m: int) -> str:
    return f"((({h}) % {m}) + {m}) % {m}"


_CALLS = resources.files("tracecost.plans").joinpath("extract_calls.sql").read_text()

ATTEMPTS_PREFIX = f"""WITH calls AS (
{_CALLS}
),
{_SEED_HASHES},
draws AS (
    SELECT call_id,
           max(CASE WHEN k = {SEED} THEN {_pmod('h', 1000000)} END)::DOUBLE / 1e6 AS u_select,
           1000000 + 1000 * max(CASE WHEN k = {SEED + 1} THEN {_pmod('h', 4000)} END) AS d_micros,
           1000000 + 1000 * max(CASE WHEN k = {SEED + 2} THEN {_pmod('h', 9000)} END) AS b_micros,
           least(3 * max(CASE WHEN k = {SEED + 3} THEN {_pmod('h', 1000000)} END) // 1000000, 2) AS error_index
    FROM hashes GROUP BY call_id
),
mean_rate AS (SELECT avg(failure_rate) AS mean_model_rate FROM model_rates),
scored AS (
    SELECT c.*, d.u_select, d.d_micros, d.b_micros, d.error_index,
           hr.failure_rate AS harness_rate, mr.failure_rate AS model_rate,
           least(greatest(mr.failure_rate / mean_rate.mean_model_rate, 0.5), 2.0) AS relative_risk,
           least(hr.failure_rate * least(greatest(mr.failure_rate / mean_rate.mean_model_rate, 0.5), 2.0), 0.95) AS injection_probability,
           pr.input_token_price_per_million AS input_price, pr.output_token_price_per_million AS output_price
    FROM calls c
    LEFT JOIN draws d USING (call_id)
    LEFT JOIN harness_rates hr ON c.harness = hr.harness
    LEFT JOIN model_rates mr ON c.model_request = mr.model
    LEFT JOIN model_prices pr ON c.model_request = pr.model
    CROSS JOIN mean_rate
),
real_attempts AS (
    SELECT task_id, run_id, trace_id, call_id, call_id || '_attempt_1' AS attempt_id, span_name, span_index, status_code,
           start_time, end_time, status_message, model_request, model_response, model_request AS model, provider, harness,
           benchmark, NULL::VARCHAR AS error_type, CASE WHEN status_code = 1 THEN 'SUCCESS' ELSE 'FAILED' END AS outcome_state,
           input_tokens, output_tokens, input_message_length, output_message_length, has_tool_definitions, success,
           false AS is_synthetic_retry, agent_cost, execution_time,
           coalesce(input_tokens, 0) / 1e6 * input_price + coalesce(output_tokens, 0) / 1e6 * output_price AS execution_cost_usd,
           input_tokens / 1e6 * input_price + output_tokens / 1e6 * output_price AS cost_if_null_tokens,
           shard, start_time AS real_start_time, injection_probability
    FROM scored
),
synthetic_attempts AS (
    SELECT task_id, run_id, trace_id, call_id, call_id || '_attempt_0' AS attempt_id, span_name, span_index, 2 AS status_code,
           start_time - to_microseconds(d_micros + b_micros) AS start_time, start_time - to_microseconds(b_micros) AS end_time,
           'synthetic_failure' AS status_message, model_request, model_response, model_request AS model, provider, harness,
           benchmark, {ERROR_TYPES_SQL}[error_index + 1] AS error_type, 'FAILED' AS outcome_state,
           input_tokens, 0::BIGINT AS output_tokens, input_message_length, 0::BIGINT AS output_message_length,
           has_tool_definitions, success, true AS is_synthetic_retry, agent_cost, execution_time,
           coalesce(input_tokens, 0) / 1e6 * input_price + 0 / 1e6 * output_price AS execution_cost_usd,
           input_tokens / 1e6 * input_price + 0 / 1e6 * output_price AS cost_if_null_tokens,
           shard, start_time AS real_start_time, injection_probability
    FROM scored
    WHERE u_select < injection_probability
),
attempts AS (SELECT * FROM real_attempts UNION ALL SELECT * FROM synthetic_attempts)
"""


def _units(x: str) -> str:
    """A DECIMAL(38,12) money sum as whole units of 1e-12 dollars."""
    return f"(({x}) * 1000000000000)::HUGEINT"


def _ratio(total: str, n: str) -> str:
    """Half-up round(total / n, 6) of a non-negative money sum, via 12 places."""
    twelve = f"(2 * {_units(total)} + ({n})) // (2 * ({n}))"
    return f"CASE WHEN ({n}) > 0 THEN ((2 * {twelve} + 1000000) // 2000000)::DOUBLE / 1e6 END"


def _money(x: str) -> str:
    return f"sum(({x})::DECIMAL(28,12))"


ATTEMPT_COLUMNS = """task_id, run_id, trace_id, call_id, attempt_id, span_name, span_index, status_code, start_time, end_time,
       status_message, model_request, model_response, model, provider, harness, benchmark, error_type, outcome_state,
       input_tokens, output_tokens, input_message_length, output_message_length, has_tool_definitions, success,
       is_synthetic_retry, agent_cost, execution_time, execution_cost_usd"""

RETRY_DRAWS = f"""{ATTEMPTS_PREFIX}
SELECT task_id, span_index, call_id, u_select, d_micros / 1e6 AS retry_duration_sec, b_micros / 1e6 AS buffer_sec
FROM scored
"""

CALIBRATION_AUDIT = f"""{ATTEMPTS_PREFIX}
SELECT call_id, call_id || '_attempt_1' AS attempt_id, harness, model_request, harness_rate, model_rate, relative_risk,
       injection_probability, u_select AS hash_uniform, u_select < injection_probability AS is_selected_for_injection
FROM scored
"""

MATERIALIZE_ATTEMPTS = f"""{ATTEMPTS_PREFIX}
SELECT {ATTEMPT_COLUMNS} FROM attempts
"""

SYNTHETIC_RETRIES = f"""{ATTEMPTS_PREFIX}
SELECT {ATTEMPT_COLUMNS} FROM synthetic_attempts
"""

PUBLISH_ANALYST_VIEW = f"""{ATTEMPTS_PREFIX}
SELECT task_id, run_id, harness, benchmark, model_request, provider, outcome_state, execution_cost_usd, is_synthetic_retry
FROM attempts
"""

ATTEMPTS_EXPORT_ISO = f"""{ATTEMPTS_PREFIX}
SELECT attempt_id,
       strftime(timezone('UTC', start_time), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS start_time_text,
       strftime(timezone('UTC', end_time), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS end_time_text
FROM attempts
"""

_COST_GROUPS = f"""cost_groups AS (
    SELECT model_request, harness,
           coalesce({_money('execution_cost_usd')}, 0) AS total,
           coalesce({_money("CASE WHEN outcome_state = 'SUCCESS' THEN execution_cost_usd END")}, 0) AS successful,
           count_if(outcome_state = 'SUCCESS')::BIGINT AS successful_calls,
           count(*) AS total_calls,
           coalesce({_money('CASE WHEN is_synthetic_retry THEN execution_cost_usd END')}, 0) AS wasted
    FROM attempts GROUP BY model_request, harness
),
cost_mart AS (
    SELECT model_request, harness, total::DOUBLE AS total_cost_usd, successful::DOUBLE AS successful_cost_usd,
           successful_calls, total_calls, wasted::DOUBLE AS wasted_retry_cost_usd,
           {_ratio('total', 'successful_calls')} AS cost_per_successful_outcome_including_waste,
           {_ratio('successful', 'successful_calls')} AS cost_per_successful_outcome_success_only
    FROM cost_groups
)"""

COST_PER_SUCCESS = f"""{ATTEMPTS_PREFIX}, {_COST_GROUPS}
SELECT * FROM cost_mart
"""

TOP_COST_GROUPS = f"""{ATTEMPTS_PREFIX}, {_COST_GROUPS}
SELECT (row_number() OVER (ORDER BY total_cost_usd DESC, model_request, harness))::INTEGER AS rank, *
FROM cost_mart
ORDER BY total_cost_usd DESC, model_request, harness
LIMIT 20
"""

COST_PER_SUCCESS_NULL_TOKENS = f"""{ATTEMPTS_PREFIX},
groups AS (
    SELECT model_request, harness,
           {_money('cost_if_null_tokens')} AS total,
           {_money("CASE WHEN outcome_state = 'SUCCESS' THEN cost_if_null_tokens ELSE 0 END")} AS successful,
           count_if(outcome_state = 'SUCCESS')::BIGINT AS successful_calls,
           count(*) AS total_calls,
           {_money('CASE WHEN is_synthetic_retry THEN cost_if_null_tokens ELSE 0 END')} AS wasted
    FROM attempts GROUP BY model_request, harness
)
SELECT model_request, harness, total::DOUBLE AS total_cost_usd, successful::DOUBLE AS successful_cost_usd,
       successful_calls, total_calls, wasted::DOUBLE AS wasted_retry_cost_usd,
       {_ratio('total', 'successful_calls')} AS cost_per_successful_outcome_including_waste,
       {_ratio('successful', 'successful_calls')} AS cost_per_successful_outcome_success_only
FROM groups
"""

_DAILY = f"""daily AS (
    SELECT model_request, call_date,
           total::DOUBLE AS daily_total_cost, daily_successful_calls,
           {_ratio('total', 'daily_successful_calls')} AS cost_per_success
    FROM (
        SELECT model_request, timezone('UTC', start_time)::DATE AS call_date,
               coalesce({_money('execution_cost_usd')}, 0) AS total,
               count_if(outcome_state = 'SUCCESS')::BIGINT AS daily_successful_calls
        FROM attempts GROUP BY ALL
    )
),
anomalies AS (
    SELECT *,
           coalesce(days_in_window >= 3 AND rolling_7day_stddev IS NOT NULL AND rolling_7day_stddev <> 0
                    AND abs(cost_per_success - rolling_7day_mean) > 2 * rolling_7day_stddev, false) AS is_anomaly,
           days_in_window < 3 AS baseline_unreliable
    FROM (
        SELECT *,
               avg(cost_per_success) OVER w AS rolling_7day_mean,
               stddev_samp(cost_per_success) OVER w AS rolling_7day_stddev,
               count(*) OVER w AS days_in_window
        FROM daily
        WINDOW w AS (PARTITION BY model_request ORDER BY call_date NULLS FIRST ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
    )
)"""

DAILY_COST_PER_SUCCESS = f"""{ATTEMPTS_PREFIX}, {_DAILY}
SELECT * FROM daily
"""

COST_ANOMALIES = f"""{ATTEMPTS_PREFIX}, {_DAILY}
SELECT model_request, call_date, daily_total_cost, daily_successful_calls, cost_per_success, rolling_7day_mean,
       rolling_7day_stddev, days_in_window, is_anomaly, baseline_unreliable
FROM anomalies
"""

ANOMALY_COUNTS = f"""{ATTEMPTS_PREFIX}, {_DAILY}
SELECT model_request, count(*) AS days, count_if(is_anomaly)::BIGINT AS anomalies, count_if(baseline_unreliable)::BIGINT AS unreliable_baselines,
       min(call_date) AS first_day, max(call_date) AS last_day
FROM anomalies GROUP BY model_request
"""

_SESSIONS = """session_rows AS (
    SELECT task_id, bool_or(success) AS session_success, count(*) AS total_calls,
           count_if(outcome_state = 'SUCCESS')::BIGINT AS successful_calls
    FROM real_attempts GROUP BY task_id
),
outcomes AS (
    SELECT *, coalesce((session_success AND successful_calls = total_calls)
                       OR (NOT session_success AND successful_calls = 0), false) AS fully_aligned
    FROM session_rows
)"""

SESSION_OUTCOMES = f"""{ATTEMPTS_PREFIX}, {_SESSIONS}
SELECT * FROM outcomes
"""

OUTCOME_RECONCILIATION = f"""{ATTEMPTS_PREFIX}, {_SESSIONS}
SELECT count(*) AS total_sessions, count_if(NOT fully_aligned)::BIGINT AS mismatched_sessions,
       CASE WHEN count(*) > 0 THEN ((20000 * count_if(NOT fully_aligned)::BIGINT + count(*)) // (2 * count(*)))::DOUBLE / 100 END
           AS mismatch_rate_pct
FROM outcomes
"""

COST_BY_MODEL = f"""{ATTEMPTS_PREFIX}
SELECT model_request, coalesce({_money('execution_cost_usd')}, 0)::DOUBLE AS cost_usd
FROM attempts GROUP BY model_request
"""

COST_SUMMARY = f"""{ATTEMPTS_PREFIX},
totals AS (
    SELECT coalesce({_money('execution_cost_usd')}, 0) AS t,
           coalesce({_money('CASE WHEN is_synthetic_retry THEN execution_cost_usd END')}, 0) AS s
    FROM attempts
)
SELECT t::DOUBLE AS total_cost_usd, s::DOUBLE AS synthetic_cost_usd,
       CASE WHEN t = 0 THEN 0 ELSE s::DOUBLE * 100 / t::DOUBLE END AS synthetic_share_pct
FROM totals
"""

INJECTION_SUMMARY = f"""{ATTEMPTS_PREFIX}
SELECT count_if(NOT is_synthetic_retry)::BIGINT AS real_rows, count_if(is_synthetic_retry)::BIGINT AS synthetic_rows,
       CASE WHEN count_if(NOT is_synthetic_retry)::BIGINT = 0 THEN 0
            ELSE count_if(is_synthetic_retry)::BIGINT / count_if(NOT is_synthetic_retry)::BIGINT END AS injection_rate,
       (SELECT avg(failure_rate) FROM model_rates) AS mean_model_rate
FROM attempts
"""

DRIFT_BY_HARNESS = f"""{ATTEMPTS_PREFIX}
SELECT a.harness, n, actual_rate, expected_rate, h.failure_rate AS configured_rate, actual_rate - expected_rate AS drift,
       abs(actual_rate - expected_rate) > 0.05 AS drift_flag
FROM (
    SELECT harness, count_if(NOT is_synthetic_retry)::BIGINT AS n,
           count_if(is_synthetic_retry)::BIGINT / count_if(NOT is_synthetic_retry)::BIGINT AS actual_rate,
           avg(CASE WHEN NOT is_synthetic_retry THEN injection_probability END) AS expected_rate
    FROM attempts GROUP BY harness HAVING count_if(NOT is_synthetic_retry)::BIGINT > 0
) a LEFT JOIN harness_rates h ON a.harness = h.harness
"""

DRIFT_BY_MODEL = f"""{ATTEMPTS_PREFIX}
SELECT model_request, n, configured_rate, relative_risk_raw, relative_risk, relative_risk_raw <> relative_risk AS clipped,
       actual_rate, expected_rate, actual_rate - expected_rate AS drift, abs(actual_rate - expected_rate) > 0.05 AS drift_flag
FROM (
    SELECT a.*, m.failure_rate AS configured_rate, m.failure_rate / mean_rate.mean_model_rate AS relative_risk_raw,
           least(greatest(m.failure_rate / mean_rate.mean_model_rate, 0.5), 2.0) AS relative_risk
    FROM (
        SELECT model_request, count_if(NOT is_synthetic_retry)::BIGINT AS n,
               count_if(is_synthetic_retry)::BIGINT / count_if(NOT is_synthetic_retry)::BIGINT AS actual_rate,
               avg(CASE WHEN NOT is_synthetic_retry THEN injection_probability END) AS expected_rate
        FROM attempts GROUP BY model_request HAVING count_if(NOT is_synthetic_retry)::BIGINT > 0
    ) a LEFT JOIN model_rates m ON a.model_request = m.model CROSS JOIN mean_rate
)
"""

DRIFT_BY_PAIR = f"""{ATTEMPTS_PREFIX}
SELECT harness, model_request, n, expected_rate, actual_rate, actual_rate - expected_rate AS drift,
       abs(actual_rate - expected_rate) > 0.05 AS drift_flag
FROM (
    SELECT harness, model_request, count_if(NOT is_synthetic_retry)::BIGINT AS n,
           max(injection_probability) AS expected_rate,
           count_if(is_synthetic_retry)::BIGINT / count_if(NOT is_synthetic_retry)::BIGINT AS actual_rate
    FROM attempts GROUP BY harness, model_request HAVING count_if(NOT is_synthetic_retry)::BIGINT > 0
)
"""

SHARD_SUMMARY = f"""{ATTEMPTS_PREFIX}
SELECT s.shard, s.sessions, coalesce(a.spans, 0) AS spans, coalesce(a.synthetic_rows, 0) AS synthetic_rows,
       coalesce(a.spans, 0) + coalesce(a.synthetic_rows, 0) AS total_rows, coalesce(a.cost, 0)::DOUBLE AS cost_usd
FROM (SELECT shard, count(*) AS sessions FROM agent_sessions GROUP BY shard) s
LEFT JOIN (
    SELECT shard, count_if(NOT is_synthetic_retry)::BIGINT AS spans, count_if(is_synthetic_retry)::BIGINT AS synthetic_rows,
           {_money('execution_cost_usd')} AS cost
    FROM attempts GROUP BY shard
) a ON s.shard = a.shard
"""

COST_BY_RUN = f"""{ATTEMPTS_PREFIX}
SELECT s.run_id, s.sessions, s.successful_sessions, coalesce(a.attempts, 0) AS attempts,
       coalesce(a.synthetic_attempts, 0) AS synthetic_attempts, coalesce(a.cost, 0)::DOUBLE AS total_cost_usd
FROM (SELECT run_id, count(*) AS sessions, count_if(coalesce(success, false))::BIGINT AS successful_sessions FROM agent_sessions GROUP BY run_id) s
LEFT JOIN (
    SELECT run_id, count(*) AS attempts, count_if(is_synthetic_retry)::BIGINT AS synthetic_attempts, {_money('execution_cost_usd')} AS cost
    FROM attempts GROUP BY run_id
) a ON s.run_id = a.run_id
"""

NULL_TOKEN_IMPACT = f"""{ATTEMPTS_PREFIX}
SELECT model_request, count(*) AS attempts, count_if(input_tokens IS NULL)::BIGINT AS null_input,
       count_if(output_tokens IS NULL)::BIGINT AS null_output,
       count_if(input_tokens IS NULL OR output_tokens IS NULL)::BIGINT AS costless_if_null,
       coalesce({_money('CASE WHEN (input_tokens IS NULL) <> (output_tokens IS NULL) THEN execution_cost_usd END')}, 0)::DOUBLE
           AS cost_of_partial
FROM attempts GROUP BY model_request
"""

COST_PER_SUCCESS_BY_BENCHMARK = f"""{ATTEMPTS_PREFIX}
SELECT benchmark, harness, total::DOUBLE AS total_cost_usd, successful_calls, total_calls, wasted::DOUBLE AS wasted_retry_cost_usd,
       {_ratio('total', 'successful_calls')} AS cost_per_success
FROM (
    SELECT benchmark, harness, coalesce({_money('execution_cost_usd')}, 0) AS total,
           count_if(outcome_state = 'SUCCESS')::BIGINT AS successful_calls, count(*) AS total_calls,
           coalesce({_money('CASE WHEN is_synthetic_retry THEN execution_cost_usd END')}, 0) AS wasted
    FROM attempts GROUP BY benchmark, harness
)
"""

TIMING_INVERSIONS = f"""{ATTEMPTS_PREFIX}
SELECT count(*) AS synthetic_rows, count_if(start_time IS NULL OR end_time IS NULL)::BIGINT AS null_timestamps,
       count_if(coalesce(end_time >= real_start_time, false))::BIGINT AS inversions
FROM synthetic_attempts
"""

RETRY_OVERLAP_REPORT = f"""{ATTEMPTS_PREFIX}
SELECT s.attempt_id, s.call_id, s.task_id,
       coalesce(timezone('UTC', s.start_time)::DATE <> timezone('UTC', s.real_start_time)::DATE, false) AS crosses_midnight,
       EXISTS (
           SELECT 1 FROM real_attempts r
           WHERE r.task_id = s.task_id AND r.start_time < s.real_start_time AND r.end_time > s.start_time
       ) AS overlaps_earlier_call
FROM synthetic_attempts s
"""

RETRY_TIMING_AUDIT = f"""{ATTEMPTS_PREFIX},
audited AS (
    SELECT s.*,
           (SELECT max(r.end_time) FROM real_attempts r
            WHERE r.task_id = s.task_id AND r.start_time < s.real_start_time) AS previous_real_end
    FROM synthetic_attempts s
)
SELECT attempt_id, call_id, task_id, real_start_time, start_time, end_time,
       (epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS retry_duration_sec,
       (epoch_us(real_start_time) - epoch_us(end_time)) / 1e6 AS buffer_sec,
       previous_real_end,
       (epoch_us(start_time) - epoch_us(previous_real_end)) / 1e6 AS gap_after_previous_sec,
       coalesce(timezone('UTC', start_time)::DATE <> timezone('UTC', real_start_time)::DATE, false) AS crosses_midnight
FROM audited
"""

CONSERVATION_CHECK = f"""{ATTEMPTS_PREFIX}
SELECT 'calls_equal_spans' AS "check",
       (SELECT coalesce(sum(len(list_filter(spans, lambda s: s IS NOT NULL))), 0)::BIGINT FROM agent_sessions) AS expected,
       (SELECT count(*) FROM calls) AS actual
UNION ALL
SELECT 'audit_equals_real_attempts', (SELECT count(*) FROM real_attempts), (SELECT count(*) FROM scored)
UNION ALL
SELECT 'attempts_equal_calls_plus_picks',
       (SELECT count(*) FROM calls) + (SELECT count_if(u_select < injection_probability)::BIGINT FROM scored),
       (SELECT count(*) FROM attempts)
"""

COST_INTEGRITY_CHECK = f"""{ATTEMPTS_PREFIX}, {_COST_GROUPS},
total AS (SELECT sum(execution_cost_usd::DECIMAL(28,12))::DOUBLE AS t FROM attempts),
by_model AS (SELECT sum(c) AS t FROM (SELECT sum(execution_cost_usd::DECIMAL(28,12))::DOUBLE AS c FROM attempts GROUP BY model_request)),
mart AS (SELECT sum(total_cost_usd) AS t FROM cost_mart)
SELECT 'no_null_cost' AS "check", count_if(execution_cost_usd IS NULL)::BIGINT AS violations FROM attempts
UNION ALL SELECT 'no_negative_cost', count_if(coalesce(execution_cost_usd < 0, false))::BIGINT FROM attempts
UNION ALL SELECT 'no_nan_cost', count_if(coalesce(isnan(execution_cost_usd), false))::BIGINT FROM attempts
UNION ALL SELECT 'total_equals_sum_by_model', (abs(total.t - by_model.t) > 1e-6)::BIGINT FROM total, by_model
UNION ALL SELECT 'mart_equals_attempts', (abs(total.t - mart.t) > 1e-6)::BIGINT FROM total, mart
"""

SEED_SPREAD_COST_PER_SUCCESS = f"""WITH calls AS (
{_CALLS}
),
{_SEED_HASHES},
mean_rate AS (SELECT avg(failure_rate) AS mean_model_rate FROM model_rates),
priced AS (
    SELECT c.call_id, c.model_request, c.harness, c.status_code,
           least(hr.failure_rate * least(greatest(mr.failure_rate / mean_rate.mean_model_rate, 0.5), 2.0), 0.95) AS p,
           coalesce(c.input_tokens, 0) / 1e6 * pr.input_token_price_per_million
               + coalesce(c.output_tokens, 0) / 1e6 * pr.output_token_price_per_million AS real_cost,
           coalesce(c.input_tokens, 0) / 1e6 * pr.input_token_price_per_million + 0 / 1e6 * pr.output_token_price_per_million
               AS synthetic_cost
    FROM calls c
    LEFT JOIN harness_rates hr ON c.harness = hr.harness
    LEFT JOIN model_rates mr ON c.model_request = mr.model
    LEFT JOIN model_prices pr ON c.model_request = pr.model
    CROSS JOIN mean_rate
),
per_seed AS (
    SELECT model_request, harness, k,
           coalesce({_money('real_cost')}, 0) + coalesce({_money(f"CASE WHEN {_pmod('h', 1000000)}::DOUBLE / 1e6 < p THEN synthetic_cost END")}, 0) AS total,
           coalesce({_money(f"CASE WHEN {_pmod('h', 1000000)}::DOUBLE / 1e6 < p THEN synthetic_cost END")}, 0) AS wasted,
           count_if(coalesce(status_code = 1, false))::BIGINT AS successful_calls
    FROM priced JOIN hashes USING (call_id)
    GROUP BY model_request, harness, k
),
ratios AS (SELECT *, {_ratio('total', 'successful_calls')} AS ratio FROM per_seed)
SELECT model_request, harness, count(ratio)::INTEGER AS seeds_with_successes,
       min(ratio) AS min_cost_per_success, max(ratio) AS max_cost_per_success, avg(ratio) AS mean_cost_per_success,
       min(wasted)::DOUBLE AS min_wasted_cost, max(wasted)::DOUBLE AS max_wasted_cost
FROM ratios GROUP BY model_request, harness
"""


_STAGE_COLUMNS = """shard, task_id, run_id, trace_id, call_id, attempt_id, span_index, span_name, start_time, end_time,
       status_code, status_message, model_request, model_response, provider, harness, benchmark, input_tokens,
       output_tokens, input_message_length, output_message_length, has_tool_definitions, success, agent_cost,
       execution_time, is_synthetic_retry, error_type"""

FLATTEN_STAGE = f"""WITH calls AS (
{_CALLS}
)
SELECT shard, task_id, run_id, trace_id, call_id, call_id || '_attempt_1' AS attempt_id, parent_span_id, span_index, span_name,
       start_time, end_time, status_code, status_message, model_request, model_response, provider, harness, benchmark,
       benchmark_subset, input_tokens, output_tokens, input_message_length, output_message_length, has_tool_definitions,
       success, agent_cost, execution_time
FROM calls
"""

# The local-script settings: CRC-32 draws, error types, picked real calls moved later by the retry's duration.
_LOCAL_PREFIX = f"""WITH calls AS (
{_CALLS}
),
{_text_draws_cte('crc32')},
mean_rate AS (SELECT avg(failure_rate) AS mean_model_rate FROM model_rates),
local_scored AS (
    SELECT c.*, d.u_select, d.d_micros, d.b_micros, d.error_index,
           d.u_select < least(hr.failure_rate * least(greatest(mr.failure_rate / mean_rate.mean_model_rate, 0.5), 2.0), 0.95) AS picked,
           pr.input_token_price_per_million AS input_price, pr.output_token_price_per_million AS output_price
    FROM calls c
    LEFT JOIN crc32_draws d USING (call_id)
    LEFT JOIN harness_rates hr ON c.harness = hr.harness
    LEFT JOIN model_rates mr ON c.model_request = mr.model
    LEFT JOIN model_prices pr ON c.model_request = pr.model
    CROSS JOIN mean_rate
),
augmented AS (
    SELECT shard, task_id, run_id, trace_id, call_id, call_id || '_attempt_1' AS attempt_id, span_index, span_name,
           CASE WHEN picked THEN start_time + to_microseconds(d_micros) ELSE start_time END AS start_time,
           CASE WHEN picked THEN end_time + to_microseconds(d_micros) ELSE end_time END AS end_time,
           status_code, status_message, model_request, model_response, provider, harness, benchmark, input_tokens,
           output_tokens, input_message_length, output_message_length, has_tool_definitions, success, agent_cost,
           execution_time, false AS is_synthetic_retry, NULL::VARCHAR AS error_type, input_price, output_price
    FROM local_scored
    UNION ALL
    SELECT shard, task_id, run_id, trace_id, call_id, call_id || '_attempt_0', span_index, span_name,
           start_time - to_microseconds(d_micros + b_micros), start_time - to_microseconds(b_micros),
           2, 'synthetic_failure', model_request, model_response, provider, harness, benchmark, input_tokens,
           0::BIGINT, input_message_length, 0::BIGINT, has_tool_definitions, success, agent_cost,
           execution_time, true, {ERROR_TYPES_SQL}[error_index + 1], input_price, output_price
    FROM local_scored WHERE picked
)"""

INJECT_STAGE = f"""{_LOCAL_PREFIX}
SELECT {_STAGE_COLUMNS} FROM augmented
"""

PRICE_STAGE = f"""{_LOCAL_PREFIX}
SELECT {_STAGE_COLUMNS},
       coalesce(input_tokens, 0) / 1e6 * input_price + coalesce(output_tokens, 0) / 1e6 * output_price AS execution_cost_usd
FROM augmented
"""

ERROR_TYPE_MIX = f"""{_LOCAL_PREFIX}
SELECT error_type, count(*) AS synthetic_rows,
       min(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS min_retry_sec,
       max(epoch_us(end_time) - epoch_us(start_time)) / 1e6 AS max_retry_sec
FROM augmented WHERE is_synthetic_retry GROUP BY error_type
"""


def _round6(units: str) -> str:
    """Half-up round to 6 places of a non-negative amount in units of 1e-12."""
    return f"((2 * ({units}) + 1000000) // 2000000)::DOUBLE / 1e6"


HASH_MODES = ("xxhash64", "crc32", "md5")


def _mode_sums(mode: str) -> str:
    """Waste in 1e-12 units, picks, and picks shared with the cluster draws, of one mode."""
    waste = _money(f"CASE WHEN pick_{mode} THEN synthetic_cost END")
    return (
        f"{_units(f'coalesce({waste}, 0)')} AS w_{mode}, count_if(pick_{mode})::BIGINT AS n_{mode}, "
        f"count_if(pick_{mode} AND pick_xxhash64)::BIGINT AS c_{mode}"
    )


def _mode_row(mode: str) -> str:
    return (
        f"SELECT '{mode}' AS hash_mode, n_{mode} AS synthetic_rows, {_round6(f'real_units + w_{mode}')} AS total_cost_usd, "
        f"{_round6(f'w_{mode}')} AS wasted_retry_cost_usd, c_{mode} AS picked_in_common FROM sums"
    )


HASH_MODE_AGREEMENT = f"""{ATTEMPTS_PREFIX},
{_text_draws_cte('crc32')},
{_text_draws_cte('md5')},
modes AS (
    SELECT s.injection_probability,
           coalesce(s.input_tokens, 0) / 1e6 * s.input_price + coalesce(s.output_tokens, 0) / 1e6 * s.output_price AS real_cost,
           coalesce(s.input_tokens, 0) / 1e6 * s.input_price + 0 / 1e6 * s.output_price AS synthetic_cost,
           coalesce(s.u_select < s.injection_probability, false) AS pick_xxhash64,
           coalesce(c.u_select < s.injection_probability, false) AS pick_crc32,
           coalesce(m.u_select < s.injection_probability, false) AS pick_md5
    FROM scored s LEFT JOIN crc32_draws c USING (call_id) LEFT JOIN md5_draws m USING (call_id)
),
sums AS (
    SELECT {_units(_money('real_cost'))} AS real_units,
           {', '.join(_mode_sums(m) for m in HASH_MODES)}
    FROM modes
)
{' UNION ALL '.join(_mode_row(m) for m in HASH_MODES)}
"""


def _violations(mart: str, test: str, table: str, failing: str) -> str:
    return f"SELECT '{mart}' AS mart, '{test}' AS test, count_if({failing})::BIGINT AS violations FROM {table}"


def _not_null(mart: str, table: str, column: str) -> str:
    return _violations(mart, f"{column}_not_null", table, f"{column} IS NULL")


def _expression(mart: str, test: str, table: str, expression: str) -> str:
    """An expression test fails a row only when the expression is false; NULL passes."""
    return _violations(mart, test, table, f"NOT coalesce({expression}, true)")


_RECONCILIATION = """reconciliation AS (
    SELECT count(*) AS total_sessions, count_if(NOT fully_aligned)::BIGINT AS mismatched_sessions,
           CASE WHEN count(*) > 0 THEN ((20000 * count_if(NOT fully_aligned) + count(*)) // (2 * count(*)))::DOUBLE / 100 END
               AS mismatch_rate_pct
    FROM outcomes
)"""

_MART_TESTS = f"""mart_tests AS (
    {_not_null('cost_per_success', 'cost_mart', 'model_request')}
    UNION ALL {_not_null('cost_per_success', 'cost_mart', 'harness')}
    UNION ALL {_not_null('cost_per_success', 'cost_mart', 'total_cost_usd')}
    UNION ALL {_not_null('cost_per_success', 'cost_mart', 'successful_calls')}
    UNION ALL {_expression('cost_per_success', 'calls_within_total', 'cost_mart', 'successful_calls <= total_calls')}
    UNION ALL {_expression('cost_per_success', 'total_covers_success', 'cost_mart', 'total_cost_usd >= successful_cost_usd')}
    UNION ALL {_expression('cost_per_success', 'waste_non_negative', 'cost_mart', 'wasted_retry_cost_usd >= 0')}
    UNION ALL {_not_null('cost_anomalies', 'anomalies', 'model_request')}
    UNION ALL {_not_null('cost_anomalies', 'anomalies', 'call_date')}
    UNION ALL {_expression('cost_anomalies', 'successes_non_negative', 'anomalies', 'daily_successful_calls >= 0')}
    UNION ALL {_expression('cost_anomalies', 'no_anomaly_on_unreliable', 'anomalies', 'NOT (is_anomaly AND baseline_unreliable)')}
    UNION ALL {_expression('cost_anomalies', 'no_anomaly_without_stddev', 'anomalies', 'NOT (is_anomaly AND rolling_7day_stddev IS NULL)')}
    UNION ALL {_not_null('outcome_reconciliation', 'reconciliation', 'total_sessions')}
    UNION ALL {_not_null('outcome_reconciliation', 'reconciliation', 'mismatch_rate_pct')}
    UNION ALL {_expression('outcome_reconciliation', 'rate_in_range', 'reconciliation', 'mismatch_rate_pct BETWEEN 0 AND 100')}
    UNION ALL {_expression('outcome_reconciliation', 'mismatched_within_total', 'reconciliation', 'mismatched_sessions <= total_sessions')}
    UNION ALL {_expression('outcome_reconciliation', 'sessions_expected', 'reconciliation',
                           'total_sessions = (SELECT count(DISTINCT task_id) FROM real_attempts)')}
),
mart_rows AS (
    SELECT 'cost_per_success' AS mart, (SELECT count(*) FROM cost_mart) AS rows, 7 AS tests_run
    UNION ALL SELECT 'cost_anomalies', (SELECT count(*) FROM anomalies), 5
    UNION ALL SELECT 'outcome_reconciliation', (SELECT count(*) FROM reconciliation), 5
),
mart_report AS (
    SELECT r.mart, r.rows, r.tests_run::INTEGER AS tests_run,
           (SELECT count_if(violations > 0) FROM mart_tests t WHERE t.mart = r.mart)::INTEGER AS tests_failed
    FROM mart_rows r
)"""

_MARTS_PREFIX = f"""{ATTEMPTS_PREFIX}, {_COST_GROUPS}, {_DAILY}, {_SESSIONS}, {_RECONCILIATION}, {_MART_TESTS}"""

MART_DATA_TESTS = f"""{_MARTS_PREFIX}
SELECT * FROM mart_tests
"""

MATERIALIZE_MARTS = f"""{_MARTS_PREFIX}
SELECT mart, rows, tests_run, tests_failed, tests_failed = 0 AS published FROM mart_report
"""

ORCHESTRATED_REFRESH = f"""{_MARTS_PREFIX}
SELECT 'ingest_bronze_sessions' AS step, 1 AS position, 'succeeded' AS status, (SELECT count(*) FROM agent_sessions) AS rows_written
UNION ALL SELECT 'materialize_attempts', 2, 'succeeded', (SELECT count(*) FROM attempts)
UNION ALL SELECT 'materialize_marts', 3, 'succeeded', (SELECT sum(rows)::BIGINT FROM mart_report)
"""

GRAIN_CHECK = f"""{ATTEMPTS_PREFIX},
expected_columns AS (
    SELECT unnest(['session_id', 'run_id', 'harness', 'benchmark', 'benchmark_subset', 'schema_version', 'config_path',
                   'models', 'score', 'success', 'status', 'steps', 'action_count', 'agent_cost', 'benchmark_cost',
                   'execution_time', 'total_tokens', 'max_tokens', 'collected_at', 'spans', 'shard']) AS name
),
actual_columns AS (SELECT column_name AS name FROM duckdb_columns() WHERE table_name = 'agent_sessions')
SELECT 'sessions' AS object, 'column_set' AS "check",
       (SELECT count(*) FROM (SELECT name FROM expected_columns EXCEPT SELECT name FROM actual_columns))
       + (SELECT count(*) FROM (SELECT name FROM actual_columns EXCEPT SELECT name FROM expected_columns))::BIGINT AS violations
UNION ALL SELECT 'sessions', 'session_id_key',
       (count_if(session_id IS NULL) + count(session_id) - count(DISTINCT session_id))::BIGINT FROM agent_sessions
UNION ALL SELECT 'calls', 'call_id_key', (count_if(call_id IS NULL) + count(call_id) - count(DISTINCT call_id))::BIGINT FROM calls
UNION ALL SELECT 'attempts', 'attempt_id_key',
       (count_if(attempt_id IS NULL) + count(attempt_id) - count(DISTINCT attempt_id))::BIGINT FROM attempts
"""

# Sessions of the attempts table after the insert-only merge: the sessions
# table plus each landed session once (renamed copies carry the same rows).
_MERGED_SESSIONS = """merged_sessions AS (
    SELECT * EXCLUDE (shard), shard FROM agent_sessions
    UNION ALL
    SELECT * EXCLUDE (file_name, arrived_at, copy), NULL::VARCHAR AS shard
    FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY arrived_at, file_name) AS copy FROM session_landing)
    WHERE copy = 1
)"""

MERGE_NEW_ATTEMPTS = ATTEMPTS_PREFIX.replace(
    "WITH calls AS (", f"WITH {_MERGED_SESSIONS},\ncalls AS (", 1
).replace("FROM agent_sessions\n    WHERE spans IS NOT NULL", "FROM merged_sessions\n    WHERE spans IS NOT NULL", 1) + f"""
SELECT {ATTEMPT_COLUMNS} FROM attempts
"""


def attempt_queries() -> dict[str, str]:
    """Reference SQL of every query above, by query name."""
    return {
        "retry_draws": RETRY_DRAWS,
        "calibration_audit": CALIBRATION_AUDIT,
        "materialize_attempts": MATERIALIZE_ATTEMPTS,
        "synthetic_retries": SYNTHETIC_RETRIES,
        "publish_analyst_view": PUBLISH_ANALYST_VIEW,
        "attempts_export_iso": ATTEMPTS_EXPORT_ISO,
        "cost_per_success": COST_PER_SUCCESS,
        "top_cost_groups": TOP_COST_GROUPS,
        "cost_per_success_null_tokens": COST_PER_SUCCESS_NULL_TOKENS,
        "daily_cost_per_success": DAILY_COST_PER_SUCCESS,
        "cost_anomalies": COST_ANOMALIES,
        "anomaly_counts": ANOMALY_COUNTS,
        "session_outcomes": SESSION_OUTCOMES,
        "outcome_reconciliation": OUTCOME_RECONCILIATION,
        "cost_by_model": COST_BY_MODEL,
        "cost_summary": COST_SUMMARY,
        "injection_summary": INJECTION_SUMMARY,
        "drift_by_harness": DRIFT_BY_HARNESS,
        "drift_by_model": DRIFT_BY_MODEL,
        "drift_by_pair": DRIFT_BY_PAIR,
        "shard_summary": SHARD_SUMMARY,
        "cost_by_run": COST_BY_RUN,
        "null_token_impact": NULL_TOKEN_IMPACT,
        "cost_per_success_by_benchmark": COST_PER_SUCCESS_BY_BENCHMARK,
        "timing_inversions": TIMING_INVERSIONS,
        "retry_overlap_report": RETRY_OVERLAP_REPORT,
        "retry_timing_audit": RETRY_TIMING_AUDIT,
        "conservation_check": CONSERVATION_CHECK,
        "cost_integrity_check": COST_INTEGRITY_CHECK,
        "seed_spread_cost_per_success": SEED_SPREAD_COST_PER_SUCCESS,
        "flatten_stage": FLATTEN_STAGE,
        "inject_stage": INJECT_STAGE,
        "price_stage": PRICE_STAGE,
        "error_type_mix": ERROR_TYPE_MIX,
        "hash_mode_agreement": HASH_MODE_AGREEMENT,
        "mart_data_tests": MART_DATA_TESTS,
        "materialize_marts": MATERIALIZE_MARTS,
        "orchestrated_refresh": ORCHESTRATED_REFRESH,
        "grain_check": GRAIN_CHECK,
        "merge_new_attempts": MERGE_NEW_ATTEMPTS,
    }
