"""Data-quality checks: each returns a small report DataFrame, and `require`
turns a collected report into a failure before anything is written.

Reports are built in one Spark job each. Single-row aggregates are combined
by a union and one more aggregate rather than by joins, and key checks
aggregate per key with map-side combining, so no check moves a whole table
through one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tracecost.functions.money import money_sum_or_zero
from tracecost.schemas import SESSION_COLUMN_NAMES

def empty_strings() -> Column:
    return F.array().cast(ArrayType(StringType()))


class CheckFailed(ValueError):
    """A data-quality check failed; the message names the check and its values."""


def combine_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Merge one-row frames with distinct columns into one row, in one job."""
    merged = frames[0]
    for frame in frames[1:]:
        merged = merged.unionByName(frame, allowMissingColumns=True)
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in merged.columns])


def unpivot(row: DataFrame, entries: Iterable[tuple], names: Sequence[str]) -> DataFrame:
    """One output row per entry, each entry a tuple of columns over `row`."""
    structs = [
        F.struct(*[(v if isinstance(v, Column) else F.lit(v)).alias(name) for v, name in zip(entry, names)])
        for entry in entries
    ]
    return row.select(F.inline(F.array(*structs)))


def require(report: DataFrame | list[Row], what: str = "check") -> list[Row]:
    """Collect a report and raise CheckFailed on its first failing row.

    Rows are taken in 'position' order when the report has one. The report
    is small by construction: one row per check.
    """
    rows = report.collect() if isinstance(report, DataFrame) else list(report)
    if rows and "position" in rows[0].asDict():
        rows = sorted(rows, key=lambda r: r["position"])
    for row in rows:
        if not row["passed"]:
            d = row.asDict()
            name = d.get("check") or d.get("constraint_name") or d.get("test") or what
            detail = f"{d.get('violations')} violation(s)"
            if d.get("missing"):
                detail += f": {d['missing']}"
            raise CheckFailed(f"{what} failed: {name}: {detail}")
    return rows


# ---------------------------------------------------------------- rate tables


def rate_table_summary(harness_rates: DataFrame, model_rates: DataFrame, model_prices: DataFrame) -> DataFrame:
    """One row of counts over the three configuration tables (one job)."""

    def key_stats(df: DataFrame, key: str, prefix: str) -> list[Column]:
        k = F.col(key)
        return [
            F.count(F.lit(1)).alias(f"{prefix}_rows"),
            F.count_if(k.isNull()).alias(f"{prefix}_null_keys"),
            (F.count(k) - F.count_distinct(k)).alias(f"{prefix}_repeated_keys"),
        ]

    def bad_rate(c: Column) -> Column:
        return c.isNull() | F.isnan(c) | (c < 0) | (c > 1)

    h = harness_rates.agg(*key_stats(harness_rates, "harness", "harness"), F.count_if(bad_rate(F.col("failure_rate"))).alias("harness_bad_rates"))
    m = model_rates.agg(
        *key_stats(model_rates, "model", "model"),
        F.count_if(bad_rate(F.col("failure_rate"))).alias("model_bad_rates"),
        F.avg("failure_rate").alias("mean_model_rate"),
    )
    def price(c: str) -> Column:
        return F.isnan(F.col(c)) | (F.col(c) < 0)

    p = model_prices.agg(
        *key_stats(model_prices, "model", "price"),
        F.count_if(price("input_token_price_per_million") | price("output_token_price_per_million")).alias("price_bad"),
    )
    return combine_rows([h, m, p])


def rate_table_check(harness_rates: DataFrame, model_rates: DataFrame, model_prices: DataFrame) -> DataFrame:
    """Six checks on the configuration tables: unique keys, rates within
    [0, 1], a positive mean model rate and non-negative prices."""
    s = rate_table_summary(harness_rates, model_rates, model_prices)
    mean = F.col("mean_model_rate")
    mean_bad = (F.col("model_rows") == 0) | mean.isNull() | F.isnan(mean) | (mean <= 0)
    entries = [
        ("harness_key_unique", F.col("harness_null_keys") + F.col("harness_repeated_keys")),
        ("model_key_unique", F.col("model_null_keys") + F.col("model_repeated_keys")),
        ("price_key_unique", F.col("price_null_keys") + F.col("price_repeated_keys")),
        ("rates_in_unit_interval", F.col("harness_bad_rates") + F.col("model_bad_rates")),
        ("mean_model_rate_positive", F.when(mean_bad, 1).otherwise(0).cast("long")),
        ("prices_non_negative", F.col("price_bad")),
    ]
    out = unpivot(s, [(name, v.cast("long")) for name, v in entries], ["check", "violations"])
    return out.withColumn("passed", F.col("violations") == 0)


def require_rate_tables(summary: Row | dict) -> None:
    d = summary if isinstance(summary, dict) else summary.asDict()
    problems = []
    for prefix, table in (("harness", "harness_rates"), ("model", "model_rates"), ("price", "model_prices")):
        if d[f"{prefix}_null_keys"] or d[f"{prefix}_repeated_keys"]:
            problems.append(f"{table} has NULL or repeated keys")
    if d["harness_bad_rates"] or d["model_bad_rates"]:
        problems.append("a failure rate is NULL, NaN or outside [0, 1]")
    mean = d["mean_model_rate"]
    if not d["model_rows"] or mean is None or mean != mean or mean <= 0:
        problems.append("the mean model failure rate is not positive")
    if d["price_bad"]:
        problems.append("a price is NaN or negative")
    if problems:
        raise CheckFailed("rate tables failed: " + "; ".join(problems))


# ---------------------------------------------------------------- coverage

REPORT_COLUMNS = ["check", "position", "violations", "missing", "passed"]


def sorted_set(value: Column, when: Column) -> Column:
    """Sorted distinct values of `value` on rows where `when` holds, NULL kept
    (as the first element)."""
    return F.transform(F.sort_array(F.collect_set(F.when(when, F.struct(value.alias("v"))))), lambda s: s["v"])


def report_from_row(row: DataFrame, entries: list[tuple[str, int, Column, Column]]) -> DataFrame:
    out = unpivot(row, entries, REPORT_COLUMNS[:4])
    return out.withColumn("position", F.col("position").cast("int")).withColumn("passed", F.col("violations") == 0)


def coverage_row(
    calls: DataFrame,
    harness_rates: DataFrame | None = None,
    model_rates: DataFrame | None = None,
    model_prices: DataFrame | None = None,
) -> DataFrame:
    """One aggregate over the calls, looked up in whichever rate and price
    tables are given: unknown harnesses, NULL models, models without a rate,
    without a price entry, and with an incomplete price. Distinct values are
    gathered as sets merged map-side, so the calls are scanned once."""
    looked_up = calls.select("harness", "model_request")
    model = F.col("model_request")
    aggs = [F.count_if(model.isNull()).alias("null_models")]
    if harness_rates is not None:
        h = harness_rates.select("harness").distinct().withColumn("harness_known", F.lit(True))
        looked_up = looked_up.join(h, "harness", "left")
        aggs.append(sorted_set(F.col("harness"), F.col("harness_known").isNull()).alias("unknown_harness"))
    if model_rates is not None:
        m = model_rates.select(F.col("model").alias("model_request")).distinct().withColumn("model_known", F.lit(True))
        looked_up = looked_up.join(m, "model_request", "left")
        aggs.append(sorted_set(model, model.isNotNull() & F.col("model_known").isNull()).alias("unknown_model"))
    if model_prices is not None:
        incomplete = F.col("input_token_price_per_million").isNull() | F.col("output_token_price_per_million").isNull()
        p = model_prices.groupBy(F.col("model").alias("model_request")).agg(F.bool_or(incomplete).alias("price_incomplete"))
        looked_up = looked_up.join(p, "model_request", "left")
        aggs.append(sorted_set(model, model.isNotNull() & F.col("price_incomplete").isNull()).alias("unpriced_model"))
        aggs.append(sorted_set(model, model.isNotNull() & F.coalesce(F.col("price_incomplete"), F.lit(False))).alias("incomplete_price"))
    return looked_up.agg(*aggs)


def values_entry(check: str, position: int, column: str) -> tuple:
    missing = F.coalesce(F.col(column), empty_strings())
    return (check, position, F.size(missing).cast("long"), missing)


def rate_coverage_report(calls: DataFrame, harness_rates: DataFrame, model_rates: DataFrame) -> DataFrame:
    """Harnesses and resolved models of the calls without a failure rate,
    in the order a job raises them: unknown harness, NULL model, unknown model.
    Matching is on exact text; a NULL harness is reported as NULL."""
    row = coverage_row(calls, harness_rates, model_rates)
    return report_from_row(row, [
        values_entry("unknown_harness", 1, "unknown_harness"),
        ("null_model", 2, F.col("null_models").cast("long"), empty_strings()),
        values_entry("unknown_model", 3, "unknown_model"),
    ])


def price_coverage_report(calls: DataFrame, model_prices: DataFrame) -> DataFrame:
    """Resolved models that are NULL, have no price entry, or an entry
    lacking a price; unused price rows are ignored."""
    row = coverage_row(calls, model_prices=model_prices)
    return report_from_row(row, [
        ("null_model", 1, F.col("null_models").cast("long"), empty_strings()),
        values_entry("unpriced_model", 2, "unpriced_model"),
        values_entry("incomplete_price", 3, "incomplete_price"),
    ])


# ---------------------------------------------------------------- keys and timing


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row: rows with a NULL key plus rows beyond the first of each key."""
    per_key = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(
            F.sum(F.when(F.col("k").isNull(), F.col("n")).otherwise(F.col("n") - 1)), F.lit(0)
        ).cast("long").alias("violations")
    )


def timing_inversions(synthetic: DataFrame, real_calls: DataFrame) -> DataFrame:
    """One row: synthetic rows, those with NULL times, and those ending at or
    after the original start of the real call with the same call_id.

    Each synthetic row counts at most once, even if the call id repeats.
    """
    first_start = real_calls.where(F.col("start_time").isNotNull()).groupBy("call_id").agg(
        F.min("start_time").alias("real_start")
    )
    joined = synthetic.select("call_id", "start_time", "end_time").join(first_start, "call_id", "left")
    return _timing_row(joined, F.col("real_start"))


def timing_gate(enriched: DataFrame) -> DataFrame:
    """timing_inversions for attempts whose call ids are known to be unique:
    each synthetic row is compared with its own call's original start,
    carried on the row, so no join is needed."""
    synthetic = enriched.where("is_synthetic_retry").select("start_time", "end_time", "real_start_time")
    return _timing_row(synthetic, F.col("real_start_time"))


def _timing_row(df: DataFrame, real_start: Column) -> DataFrame:
    out = df.agg(
        F.count(F.lit(1)).alias("synthetic_rows"),
        F.count_if(F.col("start_time").isNull() | F.col("end_time").isNull()).alias("null_timestamps"),
        F.count_if(F.coalesce(F.col("end_time") >= real_start, F.lit(False))).alias("inversions"),
    )
    return out.withColumn("passed", (F.col("null_timestamps") == 0) & (F.col("inversions") == 0))


# ---------------------------------------------------------------- sessions


def bronze_constraint_report(sessions: DataFrame, harness_rates: DataFrame) -> DataFrame:
    """Rows breaking each named constraint of the sessions table. A predicate
    that is NULL counts as broken. Raw numbers are deliberately not checked."""
    known = harness_rates.select("harness").distinct().withColumn("known", F.lit(True))
    joined = sessions.select("session_id", "run_id", "harness").join(known, "harness", "left")
    rules = constraint_rules()
    row = joined.agg(*[F.count_if(~F.coalesce(pred, F.lit(False))).alias(name) for name, pred in rules])
    out = unpivot(row, [(name, F.col(name).cast("long")) for name, _ in rules], ["constraint_name", "violations"])
    return out.withColumn("passed", F.col("violations") == 0)


def constraint_rules() -> list[tuple[str, Column]]:
    """Named row predicates of the sessions table; 'known' comes from a
    lookup of the harness in the harness rates."""
    return [
        ("session_id_not_null", F.col("session_id").isNotNull()),
        ("run_id_not_null", F.col("run_id").isNotNull()),
        ("harness_known", F.col("known")),
    ]


def session_constraints(harness_rates: DataFrame) -> dict[str, str]:
    """The same constraints as SQL predicates that can stay with a table. The
    known harnesses are listed in full: one short name for each agent framework."""
    names = sorted(r["harness"] for r in harness_rates.select("harness").dropna().distinct().collect())
    quoted = ", ".join("'" + n.replace("\\", "\\\\").replace("'", "\\'") + "'" for n in names)
    return {
        "session_id_not_null": "session_id IS NOT NULL",
        "run_id_not_null": "run_id IS NOT NULL",
        "harness_known": f"harness IN ({quoted})" if names else "false",
    }


def grain_check(sessions_columns: Sequence[str], sessions: DataFrame, calls: DataFrame, attempts: DataFrame) -> DataFrame:
    """Column set of the sessions table and key uniqueness of sessions, calls
    and attempts."""
    expected, actual = set(SESSION_COLUMN_NAMES), set(sessions_columns)
    column_violations = len(expected - actual) + len(actual - expected)
    frames = [
        key_violations(sessions, "session_id").withColumnRenamed("violations", "sessions"),
        key_violations(calls, "call_id").withColumnRenamed("violations", "calls"),
        key_violations(attempts, "attempt_id").withColumnRenamed("violations", "attempts"),
    ]
    row = combine_rows(frames)
    entries = [
        ("sessions", "column_set", F.lit(column_violations).cast("long")),
        ("sessions", "session_id_key", F.col("sessions")),
        ("calls", "call_id_key", F.col("calls")),
        ("attempts", "attempt_id_key", F.col("attempts")),
    ]
    out = unpivot(row, entries, ["object", "check", "violations"])
    return out.withColumn("passed", F.col("violations") == 0)


# ---------------------------------------------------------------- marts


def _not_null(c: str) -> tuple[str, Column]:
    return (f"{c}_not_null", F.count_if(F.col(c).isNull()))


def _holds(name: str, expr: Column) -> tuple[str, Column]:
    """Expression test: rows where the expression is false; NULL passes."""
    return (name, F.count_if(F.coalesce(~expr, F.lit(False))))


def cost_mart_tests() -> list[tuple[str, Column]]:
    return [
        _not_null("model_request"),
        _not_null("harness"),
        _not_null("total_cost_usd"),
        _not_null("successful_calls"),
        _holds("calls_within_total", F.col("successful_calls") <= F.col("total_calls")),
        _holds("total_covers_success", F.col("total_cost_usd") >= F.col("successful_cost_usd")),
        _holds("waste_non_negative", F.col("wasted_retry_cost_usd") >= 0),
    ]

def anomaly_mart_tests() -> list[tuple[str, Column]]:
    return [
        _not_null("model_request"),
        _not_null("call_date"),
        _holds("successes_non_negative", F.col("daily_successful_calls") >= 0),
        _holds("no_anomaly_on_unreliable", ~(F.col("is_anomaly") & F.col("baseline_unreliable"))),
        _holds("no_anomaly_without_stddev", ~(F.col("is_anomaly") & F.col("rolling_7day_stddev").isNull())),
    ]


def reconciliation_tests(expected_sessions: Column | int | None) -> list[tuple[str, Column]]:
    expected = expected_sessions if isinstance(expected_sessions, Column) else F.lit(expected_sessions)
    return [
        _not_null("total_sessions"),
        _not_null("mismatch_rate_pct"),
        _holds("rate_in_range", (F.col("mismatch_rate_pct") >= 0) & (F.col("mismatch_rate_pct") <= 100)),
        _holds("mismatched_within_total", F.col("mismatched_sessions") <= F.col("total_sessions")),
        _holds("sessions_expected", F.col("total_sessions") == expected),
    ]


def sessions_with_calls(sessions: DataFrame) -> int:
    """Sessions with at least one call, counted in the sessions themselves."""
    return sessions.filter(F.exists("spans", lambda span: span.isNotNull())).count()


def mart_tests(mart_name: str, mart: DataFrame, tests: list[tuple[str, Column]]) -> DataFrame:
    """Run a mart's tests in one aggregate: (mart, test, violations, passed)."""
    row = mart.agg(*[agg.alias(name) for name, agg in tests])
    out = unpivot(row, [(mart_name, name, F.col(name).cast("long")) for name, _ in tests], ["mart", "test", "violations"])
    return out.withColumn("passed", F.col("violations") == 0)


def mart_data_tests(cost_mart: DataFrame, anomalies: DataFrame, reconciliation: DataFrame, expected_sessions: Column | int) -> DataFrame:
    """The seventeen tests of the three marts, one row per (mart, test)."""
    return (
        mart_tests("cost_per_success", cost_mart, cost_mart_tests())
        .unionByName(mart_tests("cost_anomalies", anomalies, anomaly_mart_tests()))
        .unionByName(mart_tests("outcome_reconciliation", reconciliation, reconciliation_tests(expected_sessions)))
    )


# ---------------------------------------------------------------- costs and counts


def cost_integrity_check(attempts: DataFrame, cost_by_model: DataFrame, cost_mart: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """No NULL, negative or NaN attempt cost; totals reconcile across models
    and with the cost mart."""
    cost = F.col("execution_cost_usd")
    a = attempts.agg(
        F.count_if(cost.isNull()).alias("nulls"),
        F.count_if(~F.isnan(cost) & (cost < 0)).alias("negatives"),
        F.count_if(F.isnan(cost)).alias("nans"),
        money_sum_or_zero(F.when(~F.isnan(cost), cost)).alias("total"),
    )
    b = cost_by_model.agg(money_sum_or_zero(F.when(~F.isnan("cost_usd"), F.col("cost_usd"))).alias("by_model"))
    m = cost_mart.agg(money_sum_or_zero(F.when(~F.isnan("total_cost_usd"), F.col("total_cost_usd"))).alias("mart"))
    row = combine_rows([a, b, m])

    def differs(x: str) -> Column:
        return F.when(F.abs(F.col("total") - F.col(x)) > F.lit(tolerance), 1).otherwise(0)

    entries = [
        ("no_null_cost", F.col("nulls")),
        ("no_negative_cost", F.col("negatives")),
        ("no_nan_cost", F.col("nans")),
        ("total_equals_sum_by_model", differs("by_model")),
        ("mart_equals_attempts", differs("mart")),
    ]
    out = unpivot(row, [(n, v.cast("long")) for n, v in entries], ["check", "violations"])
    return out.withColumn("passed", F.col("violations") == 0)


def conservation_check(sessions: DataFrame, calls: DataFrame, audit: DataFrame, attempts: DataFrame) -> DataFrame:
    """Flattening keeps every span; audit rows equal real attempts; attempts
    equal calls plus picks."""
    spans = sessions.agg(
        F.coalesce(F.sum(F.size(F.filter("spans", lambda s: s.isNotNull()))), F.lit(0)).cast("long").alias("spans")
    )
    c = calls.agg(F.count(F.lit(1)).alias("calls"))
    au = audit.agg(
        F.count(F.lit(1)).alias("audit_rows"),
        F.count_if(F.col("is_selected_for_injection")).alias("picks"),
    )
    at = attempts.agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("is_synthetic_retry")).alias("real_attempts"),
    )
    row = combine_rows([spans, c, au, at])
    entries = [
        ("calls_equal_spans", F.col("spans"), F.col("calls")),
        ("audit_equals_real_attempts", F.col("real_attempts"), F.col("audit_rows")),
        ("attempts_equal_calls_plus_picks", F.col("calls") + F.col("picks"), F.col("attempts")),
    ]
    out = unpivot(row, [(n, e.cast("long"), a.cast("long")) for n, e, a in entries], ["check", "expected", "actual"])
    return out.withColumn("passed", F.col("expected") == F.col("actual"))


def row_count_check(df: DataFrame, expected: int, name: str = "row_count") -> DataFrame:
    """One row: whether a table holds exactly the expected number of rows."""
    out = df.agg(F.count(F.lit(1)).alias("actual"))
    return out.select(
        F.lit(name).alias("check"), F.lit(expected).cast("long").alias("expected"), "actual",
        (F.col("actual") == F.lit(expected)).alias("passed"),
    )
