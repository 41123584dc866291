"""Reports over calls and attempts: costs, injection drift, data-quality
profiles and comparisons across draw modes and seeds.

Multi-variant reports (several hash modes, several seeds) compute every
variant's pick as a column in one pass over the calls and aggregate once,
instead of re-running the pipeline per variant.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracecost.config import Calibration
from tracecost.functions.draws import draws
from tracecost.functions.money import money_sum_or_zero, rounded_ratio, to_usd
from tracecost.functions.times import is_valid_iso_with_offset, iso_utc_text, parse_iso, seconds_between, utc_date
from tracecost.operators.checks import unpivot
from tracecost.operators.pricing import token_cost


def _synthetic() -> Column:
    return F.col("is_synthetic_retry")


def _real() -> Column:
    return ~F.col("is_synthetic_retry")


def _success() -> Column:
    return F.col("outcome_state") == F.lit("SUCCESS")


def _cost() -> Column:
    return F.col("execution_cost_usd")


# ---------------------------------------------------------------- costs


def cost_summary(attempts: DataFrame) -> DataFrame:
    """Total cost, synthetic cost and its percentage share (0 when the total is 0)."""
    agg = attempts.agg(money_sum_or_zero(_cost()).alias("t"), money_sum_or_zero(F.when(_synthetic(), _cost())).alias("s"))
    # the share is unrounded: divide the exact totals as doubles, since a
    # decimal quotient would keep only six places
    total, synthetic = to_usd(F.col("t")), to_usd(F.col("s"))
    share = F.when(F.col("t") == 0, F.lit(0.0)).otherwise(synthetic * 100 / total)
    return agg.select(total.alias("total_cost_usd"), synthetic.alias("synthetic_cost_usd"), share.alias("synthetic_share_pct"))


def cost_by_model(attempts: DataFrame) -> DataFrame:
    """Cost per model, highest first, ties by model name."""
    out = attempts.groupBy("model_request").agg(to_usd(money_sum_or_zero(_cost())).alias("cost_usd"))
    return out.orderBy(F.col("cost_usd").desc(), F.col("model_request").asc())


def cost_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Attempts and total cost of every model before and after a new pricing."""
    none = F.lit(None).cast("double")
    both = before.select("model_request", _cost().alias("old"), none.alias("new"), F.lit(0).alias("n")).unionByName(
        after.select("model_request", none.alias("old"), _cost().alias("new"), F.lit(1).alias("n"))
    )
    return both.groupBy("model_request").agg(
        F.sum("n").cast("long").alias("attempts"),
        to_usd(money_sum_or_zero(F.col("old"))).alias("old_cost_usd"),
        to_usd(money_sum_or_zero(F.col("new"))).alias("new_cost_usd"),
    )


def cost_by_run(sessions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per evaluation run: sessions, task successes, attempts, synthetic
    attempts and cost. Runs without calls still appear. One shuffle: the
    sessions and attempts sides are unioned and aggregated together, and
    map-side combining keeps a very large run from landing in one task."""
    s = sessions.select(
        "run_id",
        F.lit(1).alias("session"),
        F.when(F.col("success"), 1).otherwise(0).alias("successful_session"),
        F.lit(0).alias("attempt"),
        F.lit(0).alias("synthetic"),
        F.lit(None).cast("double").alias("cost"),
    )
    a = attempts.select(
        "run_id",
        F.lit(0).alias("session"),
        F.lit(0).alias("successful_session"),
        F.lit(1).alias("attempt"),
        F.when(_synthetic(), 1).otherwise(0).alias("synthetic"),
        _cost().alias("cost"),
    )
    return s.unionByName(a).groupBy("run_id").agg(
        F.sum("session").cast("long").alias("sessions"),
        F.sum("successful_session").cast("long").alias("successful_sessions"),
        F.sum("attempt").cast("long").alias("attempts"),
        F.sum("synthetic").cast("long").alias("synthetic_attempts"),
        to_usd(money_sum_or_zero(F.col("cost"))).alias("total_cost_usd"),
    )


def shard_summary(sessions: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per raw shard: sessions, spans, synthetic rows, attempts and cost;
    shards whose sessions have no spans still appear."""
    s = sessions.select("shard", F.lit(1).alias("session"), F.lit(0).alias("real"), F.lit(0).alias("synthetic"), F.lit(None).cast("double").alias("cost"))
    a = enriched.select(
        "shard",
        F.lit(0).alias("session"),
        F.when(_real(), 1).otherwise(0).alias("real"),
        F.when(_synthetic(), 1).otherwise(0).alias("synthetic"),
        _cost().alias("cost"),
    )
    out = s.unionByName(a).groupBy("shard").agg(
        F.sum("session").cast("long").alias("sessions"),
        F.sum("real").cast("long").alias("spans"),
        F.sum("synthetic").cast("long").alias("synthetic_rows"),
        to_usd(money_sum_or_zero(F.col("cost"))).alias("cost_usd"),
    )
    return out.select("shard", "sessions", "spans", "synthetic_rows", (F.col("spans") + F.col("synthetic_rows")).alias("total_rows"), "cost_usd")


def null_token_impact(attempts: DataFrame) -> DataFrame:
    """Per model: attempts with missing token counts and the cost of those
    with exactly one count missing, priced with the missing count as 0."""
    i, o = F.col("input_tokens").isNull(), F.col("output_tokens").isNull()
    return attempts.groupBy("model_request").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(i).alias("null_input"),
        F.count_if(o).alias("null_output"),
        F.count_if(i | o).alias("costless_if_null"),
        to_usd(money_sum_or_zero(F.when(i != o, _cost()))).alias("cost_of_partial"),
    )


def attempt_cost_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of per-attempt cost per model.

    percentile_approx keeps a bounded sketch per group and merges sketches
    map-side, so a hot model costs no more memory than a cold one; its rank
    error is at most n / accuracy.
    """
    q = F.percentile_approx(_cost(), [0.5, 0.9, 0.99], accuracy)
    out = attempts.groupBy("model_request").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "model_request", "n",
        F.col("q")[0].alias("p50_cost"), F.col("q")[1].alias("p90_cost"), F.col("q")[2].alias("p99_cost"),
    )


def cost_per_success_by_benchmark(analyst_rows: DataFrame) -> DataFrame:
    """Cost, successes and cost per success per benchmark and harness, from
    the nine analyst columns only."""
    agg = analyst_rows.groupBy("benchmark", "harness").agg(
        money_sum_or_zero(_cost()).alias("t"),
        F.count_if(_success()).alias("successful_calls"),
        F.count(F.lit(1)).alias("total_calls"),
        money_sum_or_zero(F.when(_synthetic(), _cost())).alias("w"),
    )
    return agg.select(
        "benchmark", "harness", to_usd(F.col("t")).alias("total_cost_usd"), "successful_calls", "total_calls",
        to_usd(F.col("w")).alias("wasted_retry_cost_usd"), rounded_ratio(F.col("t"), F.col("successful_calls")).alias("cost_per_success"),
    )


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    """Per model: days covered, anomalous days and unreliable baselines."""
    return anomalies.groupBy("model_request").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(F.col("is_anomaly")).alias("anomalies"),
        F.count_if(F.col("baseline_unreliable")).alias("unreliable_baselines"),
        F.min("call_date").alias("first_day"),
        F.max("call_date").alias("last_day"),
    )


# ---------------------------------------------------------------- injection


def injection_summary(attempts: DataFrame, mean_model_rate: float) -> DataFrame:
    agg = attempts.agg(F.count_if(_real()).alias("real_rows"), F.count_if(_synthetic()).alias("synthetic_rows"))
    rate = F.coalesce(F.try_divide(F.col("synthetic_rows").cast("double"), F.col("real_rows")), F.lit(0.0))
    return agg.select("real_rows", "synthetic_rows", rate.alias("injection_rate"), F.lit(float(mean_model_rate)).alias("mean_model_rate"))


def _drift(n: Column, synthetic: Column, expected: Column, threshold: float) -> dict[str, Column]:
    actual = synthetic / n
    return {"actual_rate": actual, "expected_rate": expected, "drift": actual - expected, "drift_flag": F.abs(actual - expected) > threshold}


def drift_by_harness(enriched: DataFrame, calib: Calibration) -> DataFrame:
    """Per harness: achieved against expected injection rate."""
    agg = enriched.groupBy("harness").agg(
        F.count_if(_real()).alias("n"),
        F.count_if(_synthetic()).alias("synthetic"),
        F.avg(F.when(_real(), F.col("injection_probability"))).alias("expected"),
        F.first("harness_rate", ignorenulls=True).alias("configured_rate"),
    ).where(F.col("n") > 0)
    d = _drift(F.col("n"), F.col("synthetic"), F.col("expected"), calib.drift_threshold)
    return agg.select("harness", "n", d["actual_rate"].alias("actual_rate"), d["expected_rate"].alias("expected_rate"),
                      "configured_rate", d["drift"].alias("drift"), d["drift_flag"].alias("drift_flag"))


def drift_by_model(enriched: DataFrame, mean_model_rate: float, calib: Calibration) -> DataFrame:
    """Per model: raw and clipped relative risk, achieved against expected rate."""
    agg = enriched.groupBy("model_request").agg(
        F.count_if(_real()).alias("n"),
        F.count_if(_synthetic()).alias("synthetic"),
        F.avg(F.when(_real(), F.col("injection_probability"))).alias("expected"),
        F.first("model_rate", ignorenulls=True).alias("configured_rate"),
        F.first("relative_risk", ignorenulls=True).alias("relative_risk"),
    ).where(F.col("n") > 0)
    raw = F.col("configured_rate") / F.lit(float(mean_model_rate))
    d = _drift(F.col("n"), F.col("synthetic"), F.col("expected"), calib.drift_threshold)
    return agg.select(
        "model_request", "n", "configured_rate", raw.alias("relative_risk_raw"), "relative_risk",
        (raw != F.col("relative_risk")).alias("clipped"), d["actual_rate"].alias("actual_rate"),
        d["expected_rate"].alias("expected_rate"), d["drift"].alias("drift"), d["drift_flag"].alias("drift_flag"),
    )


def drift_by_pair(enriched: DataFrame, calib: Calibration) -> DataFrame:
    """Per harness and model pair: achieved rate against the pair's probability."""
    agg = enriched.groupBy("harness", "model_request").agg(
        F.count_if(_real()).alias("n"),
        F.count_if(_synthetic()).alias("synthetic"),
        F.first("injection_probability", ignorenulls=True).alias("expected"),
    ).where(F.col("n") > 0)
    d = _drift(F.col("n"), F.col("synthetic"), F.col("expected"), calib.drift_threshold)
    return agg.select("harness", "model_request", "n", d["expected_rate"].alias("expected_rate"), d["actual_rate"].alias("actual_rate"),
                      d["drift"].alias("drift"), d["drift_flag"].alias("drift_flag"))


def injection_probability_grid(harness_dim: DataFrame, model_dim: DataFrame, mean_model_rate: float, calib: Calibration) -> DataFrame:
    """Probability of every configured harness and model combination.

    Both inputs are the validated configuration tables, whose sizes are
    checked before use, so the grid is bounded by their product.
    """
    raw = F.col("model_rate") / F.lit(float(mean_model_rate))
    risk = F.least(F.greatest(raw, F.lit(calib.risk_min)), F.lit(calib.risk_max))
    product = F.col("harness_rate") * risk
    return harness_dim.crossJoin(model_dim).select(
        "harness", F.col("model_request").alias("model"), "harness_rate", "model_rate",
        raw.alias("relative_risk_raw"), risk.alias("relative_risk"),
        F.least(product, F.lit(calib.probability_cap)).alias("injection_probability"),
        (product > F.lit(calib.probability_cap)).alias("capped"),
    )


def error_type_mix(attempts: DataFrame) -> DataFrame:
    """Synthetic rows per error type with the range of their durations."""
    synthetic = attempts.where(_synthetic())
    seconds = seconds_between(F.col("start_time"), F.col("end_time"))
    return synthetic.groupBy("error_type").agg(
        F.count(F.lit(1)).alias("synthetic_rows"), F.min(seconds).alias("min_retry_sec"), F.max(seconds).alias("max_retry_sec")
    )


def retry_draws(calls: DataFrame, calib: Calibration) -> DataFrame:
    """The selection, duration and buffer draws of every call."""
    d = draws(F.col("call_id"), calib)
    return calls.select(
        "task_id", "span_index", "call_id", d.u_select.alias("u_select"),
        d.duration_sec.alias("retry_duration_sec"), d.buffer_sec.alias("buffer_sec"),
    )


def _synthetic_cost(null_tokens: str) -> Column:
    return token_cost(F.col("input_tokens"), F.lit(0), F.col("input_price"), F.col("output_price"), null_tokens)


def hash_mode_agreement(priced_calls: DataFrame, calib: Calibration, modes: Sequence[str] = ("xxhash64", "crc32", "md5")) -> DataFrame:
    """Picks and costs under each draw mode, in one pass over the calls.

    priced_calls: scored calls carrying injection_probability, the real
    call's cost (real_cost) and its prices. Picks of every mode are columns
    of the same row, so agreement with the cluster mode is a per-row test.
    """
    picks = {m: F.coalesce(draws(F.col("call_id"), calib.with_(hash_mode=m)).u_select < F.col("injection_probability"), F.lit(False)) for m in modes}
    rows = priced_calls.select(
        F.col("real_cost"), _synthetic_cost(calib.null_tokens).alias("synthetic_cost"), *[p.alias(f"pick_{m}") for m, p in picks.items()]
    )
    base = modes[0]
    aggs = [money_sum_or_zero(F.col("real_cost")).alias("real_total")]
    for m in modes:
        aggs += [
            F.count_if(F.col(f"pick_{m}")).alias(f"n_{m}"),
            money_sum_or_zero(F.when(F.col(f"pick_{m}"), F.col("synthetic_cost"))).alias(f"w_{m}"),
            F.count_if(F.col(f"pick_{m}") & F.col(f"pick_{base}")).alias(f"c_{m}"),
        ]
    row = rows.agg(*aggs)
    entries = [
        (m, F.col(f"n_{m}"), F.round(F.col("real_total") + F.col(f"w_{m}"), 6).cast("double"), F.round(F.col(f"w_{m}"), 6).cast("double"), F.col(f"c_{m}"))
        for m in modes
    ]
    return unpivot(row, entries, ["hash_mode", "synthetic_rows", "total_cost_usd", "wasted_retry_cost_usd", "picked_in_common"])


def seed_spread_cost_per_success(priced_calls: DataFrame, calib: Calibration, seeds: Sequence[int] = tuple(range(42, 52))) -> DataFrame:
    """How each model and harness's cost per success moves across seeds.

    Synthetic rows never succeed, so successful cost and calls do not depend
    on the seed; only the waste does. One aggregation computes the waste of
    every seed side by side.
    """
    real_success = (F.col("status_code") == 1)
    aggs = [
        money_sum_or_zero(F.col("real_cost")).alias("real_total"),
        F.count_if(real_success).alias("successful_calls"),
    ]
    syn = _synthetic_cost(calib.null_tokens)
    for s in seeds:
        pick = draws(F.col("call_id"), calib.with_(seed=s)).u_select < F.col("injection_probability")
        aggs.append(money_sum_or_zero(F.when(pick, syn)).alias(f"w{s}"))
    agg = priced_calls.groupBy("model_request", "harness").agg(*aggs)
    ratios = F.array(*[rounded_ratio(F.col("real_total") + F.col(f"w{s}"), F.col("successful_calls")) for s in seeds])
    wastes = F.array(*[to_usd(F.col(f"w{s}")) for s in seeds])
    present = F.filter(ratios, lambda x: x.isNotNull())
    n = F.size(present)
    return agg.select(
        "model_request", "harness", n.cast("int").alias("seeds_with_successes"),
        F.array_min(present).alias("min_cost_per_success"),
        F.array_max(present).alias("max_cost_per_success"),
        F.when(n > 0, F.aggregate(present, F.lit(0.0), lambda acc, x: acc + x) / n).alias("mean_cost_per_success"),
        F.array_min(wastes).alias("min_wasted_cost"), F.array_max(wastes).alias("max_wasted_cost"),
    )


def _retries_with_earlier_end(enriched: DataFrame) -> DataFrame:
    """Synthetic rows with `earlier_end`: the latest end of the real calls of
    the same session that started strictly before the retried call.

    Real and synthetic rows share one window per session, ordered by the
    original start of the real call: the running latest end of real calls
    that started strictly earlier (a range frame ending one microsecond
    before) is what each retry is compared with, so no join is needed. A
    session's calls came from one input row, so a window partition holds a
    bounded group.
    """
    key = F.unix_micros(F.col("real_start_time"))
    frame = Window.partitionBy("task_id").orderBy(key).rangeBetween(Window.unboundedPreceding, -1)
    real_end = F.when(_real() & F.col("real_start_time").isNotNull(), F.col("end_time"))
    rows = enriched.select("attempt_id", "call_id", "task_id", "is_synthetic_retry", "start_time", "end_time", "real_start_time")
    return rows.withColumn("earlier_end", F.max(real_end).over(frame)).where(_synthetic())


def _crosses_midnight() -> Column:
    return F.coalesce(utc_date(F.col("start_time")) != utc_date(F.col("real_start_time")), F.lit(False))


def retry_overlap_report(enriched: DataFrame) -> DataFrame:
    """Synthetic retries that cross a UTC midnight from their real call, or
    start before an earlier real call of the same session has ended."""
    return _retries_with_earlier_end(enriched).select(
        "attempt_id", "call_id", "task_id",
        _crosses_midnight().alias("crosses_midnight"),
        F.coalesce(F.col("earlier_end") > F.col("start_time"), F.lit(False)).alias("overlaps_earlier_call"),
    )


def retry_timing_audit(enriched: DataFrame) -> DataFrame:
    """Per synthetic retry, how the timing rule placed it: its duration, the
    buffer before the real call's original start, and the gap after the
    latest end of the session's earlier real calls (negative when the retry
    starts before that call has ended; NULL without an earlier real call)."""
    return _retries_with_earlier_end(enriched).select(
        "attempt_id", "call_id", "task_id", "real_start_time", "start_time", "end_time",
        seconds_between(F.col("start_time"), F.col("end_time")).alias("retry_duration_sec"),
        seconds_between(F.col("end_time"), F.col("real_start_time")).alias("buffer_sec"),
        F.col("earlier_end").alias("previous_real_end"),
        seconds_between(F.col("earlier_end"), F.col("start_time")).alias("gap_after_previous_sec"),
        _crosses_midnight().alias("crosses_midnight"),
    )


# ---------------------------------------------------------------- input profiles


def model_resolution_report(calls: DataFrame) -> DataFrame:
    """Per resolved model: calls, missing request model, NULL response model,
    and response models that differ from the resolved one."""
    resp, model = F.col("model_response"), F.col("model_request")
    return calls.groupBy("model_request").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("request_model_missing")).alias("request_missing"),
        F.count_if(resp.isNull()).alias("response_null"),
        F.count_if(resp.isNotNull() & ~model.eqNullSafe(resp)).alias("response_differs"),
    )


def timestamp_quality_report(sessions: DataFrame) -> DataFrame:
    """Per shard, span time texts that are missing or invalid, lack a
    fraction, carry a non-UTC offset, or end before they start.

    Counted per session with array functions, then summed per shard, so no
    explode or per-span shuffle is needed and shards without spans appear.
    """

    def count(pred) -> Column:
        return F.coalesce(F.size(F.filter("spans", lambda s: s.isNotNull() & pred(s))), F.lit(0))

    def valid(t: Column) -> Column:
        return is_valid_iso_with_offset(t)

    per_session = sessions.select(
        "shard",
        count(lambda s: F.lit(True)).alias("spans"),
        count(lambda s: ~valid(s["start_time"])).alias("start_invalid"),
        count(lambda s: ~valid(s["end_time"])).alias("end_invalid"),
        count(lambda s: valid(s["start_time"]) & ~s["start_time"].rlike(r":\d{2}\.\d+")).alias("start_without_fraction"),
        count(lambda s: valid(s["start_time"]) & ~s["start_time"].rlike(r"(Z|\+00:00)$")).alias("start_non_utc"),
        count(
            lambda s: valid(s["start_time"]) & valid(s["end_time"]) & (parse_iso(s["end_time"]) < parse_iso(s["start_time"]))
        ).alias("end_before_start"),
    )
    cols = ["spans", "start_invalid", "end_invalid", "start_without_fraction", "start_non_utc", "end_before_start"]
    return per_session.groupBy("shard").agg(*[F.sum(c).cast("long").alias(c) for c in cols])


def landing_file_report(landing: DataFrame) -> DataFrame:
    """Per landing file: arrival, sessions, spans, sessions already delivered
    by a strictly earlier file, and hours from the latest collection time to
    arrival.

    Copies can make one session very frequent, so nothing is grouped by
    session over raw rows: rows are first combined per (file, session), map
    side, which leaves one row per file that holds the session; the first
    arrival per session and the repeated counts are taken from those pairs.
    """
    collected = parse_iso(F.col("collected_at"))
    files = landing.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.coalesce(F.size(F.filter("spans", lambda s: s.isNotNull())), F.lit(0))).cast("long").alias("spans"),
        F.max(collected).alias("latest_collected"),
    )
    pairs = landing.groupBy("file_name", "session_id").agg(
        F.max("arrived_at").alias("pair_arrived_at"), F.count(F.lit(1)).alias("rows")
    )
    first = pairs.groupBy("session_id").agg(F.min("pair_arrived_at").alias("first_arrival"))
    repeated = (
        pairs.join(first, "session_id")
        .where(F.col("first_arrival") < F.col("pair_arrived_at"))
        .groupBy("file_name")
        .agg(F.sum("rows").alias("repeated_sessions"))
    )
    return files.join(repeated, "file_name", "left").select(
        "file_name", "arrived_at", "sessions", "spans",
        F.coalesce(F.col("repeated_sessions"), F.lit(0)).cast("long").alias("repeated_sessions"),
        (seconds_between(F.col("latest_collected"), F.col("arrived_at")) / 3600.0).alias("hours_after_collection"),
    )


def judged_files(landing: DataFrame, constraints: Mapping[str, str], present: int) -> DataFrame:
    """Per landing file, the constraints that its rows break, and the rows of a
    table that held `present` and took every file without any, in order of arrival.

    The running count goes by day first, so no task sees more than the files of
    one day.
    """
    broken = F.array(*[F.when(F.count_if(~F.coalesce(F.expr(p), F.lit(False))) > 0, F.lit(n)) for n, p in sorted(constraints.items())])
    files = landing.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("sessions"), F.array_compact(broken).cast("array<string>").alias("broken_constraints")
    )
    files = files.withColumns({
        "accepted": F.size("broken_constraints") == 0,
        "day": utc_date(F.col("arrived_at")),
        "added": F.when(F.size("broken_constraints") == 0, F.col("sessions")).otherwise(0),
    })
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = files.groupBy("day").agg(F.sum("added").alias("added"), F.count(F.lit(1)).alias("files")).select(
        F.col("day").alias("on"), F.coalesce(F.sum("added").over(earlier), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("files").over(earlier), F.lit(0)).alias("files_before")
    )
    so_far = Window.partitionBy("day").orderBy("arrived_at", "file_name").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return files.join(days, F.col("day").eqNullSafe(F.col("on"))).select(
        "file_name",
        (F.col("files_before") + F.row_number().over(Window.partitionBy("day").orderBy("arrived_at", "file_name"))).alias("position"),
        "sessions",
        "broken_constraints",
        "accepted",
        (F.lit(present) + F.col("rows_before") + F.sum("added").over(so_far)).cast("long").alias("table_rows"),
    )


def export_iso(attempts: DataFrame) -> DataFrame:
    """Attempt times as uniform ISO 8601 UTC text with six fraction digits."""
    return attempts.select("attempt_id", iso_utc_text(F.col("start_time")).alias("start_time_text"), iso_utc_text(F.col("end_time")).alias("end_time_text"))
