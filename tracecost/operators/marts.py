"""The three marts over attempts: cost per success, daily anomalies and
success reconciliation, plus the top-cost view of the cost mart.

Each mart is a partial/final aggregation: attempts are combined map-side
per group, so a hot model, harness or session never lands whole in one task.
The anomaly window runs on the daily series, which has one row per model
and day, not on attempts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracecost.functions.money import money_sum, money_sum_or_zero, rounded_ratio, to_usd
from tracecost.functions.times import utc_date


def _success() -> Column:
    return F.col("outcome_state") == F.lit("SUCCESS")


def _synthetic() -> Column:
    return F.col("is_synthetic_retry")


def cost_per_success(attempts: DataFrame) -> DataFrame:
    """Per (model_request, harness): total, successful and wasted retry cost,
    call counts, and cost per successful call with and without waste.

    Waste is the cost of synthetic retries only; failed real calls are not
    waste. Ratios come from exact decimal sums, rounded half-up to 6 places,
    and are NULL without successful calls.
    """
    cost = F.col("execution_cost_usd")
    grouped = attempts.groupBy("model_request", "harness").agg(
        money_sum_or_zero(cost).alias("total"),
        money_sum_or_zero(F.when(_success(), cost)).alias("successful"),
        F.count_if(_success()).alias("successful_calls"),
        F.count(F.lit(1)).alias("total_calls"),
        money_sum_or_zero(F.when(_synthetic(), cost)).alias("wasted"),
    )
    return _cost_columns(grouped)


def cost_per_success_null_tokens(attempts: DataFrame) -> DataFrame:
    """The cost mart when a missing token count makes the attempt's cost NULL.

    Sums skip NULL costs and are NULL only when every term is NULL; the
    successful and wasted sums take 0 for attempts outside their condition.
    Ratios are NULL when their sum is NULL.
    """
    cost = F.col("execution_cost_usd")
    grouped = attempts.groupBy("model_request", "harness").agg(
        money_sum(cost).alias("total"),
        money_sum(F.when(_success(), cost).otherwise(F.lit(0.0))).alias("successful"),
        F.count_if(_success()).alias("successful_calls"),
        F.count(F.lit(1)).alias("total_calls"),
        money_sum(F.when(_synthetic(), cost).otherwise(F.lit(0.0))).alias("wasted"),
    )
    return _cost_columns(grouped)


def _cost_columns(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "model_request",
        "harness",
        to_usd(F.col("total")).alias("total_cost_usd"),
        to_usd(F.col("successful")).alias("successful_cost_usd"),
        "successful_calls",
        "total_calls",
        to_usd(F.col("wasted")).alias("wasted_retry_cost_usd"),
        rounded_ratio(F.col("total"), F.col("successful_calls")).alias("cost_per_successful_outcome_including_waste"),
        rounded_ratio(F.col("successful"), F.col("successful_calls")).alias("cost_per_successful_outcome_success_only"),
    )


def daily_cost_per_success(attempts: DataFrame) -> DataFrame:
    """Per model and UTC day of each attempt's own start: cost, successes and
    their ratio. A retry can count on the day before its real call."""
    daily = attempts.groupBy("model_request", utc_date(F.col("start_time")).alias("call_date")).agg(
        money_sum_or_zero(F.col("execution_cost_usd")).alias("total"),
        F.count_if(_success()).alias("daily_successful_calls"),
    )
    return daily.select(
        "model_request",
        "call_date",
        to_usd(F.col("total")).alias("daily_total_cost"),
        "daily_successful_calls",
        rounded_ratio(F.col("total"), F.col("daily_successful_calls")).alias("cost_per_success"),
    )


def rolling_baseline(daily: DataFrame, preceding_rows: int = 6) -> DataFrame:
    """Mean, sample deviation and row count over each model's previous rows.

    The frame counts rows, not calendar days, and excludes the current row;
    the count includes rows whose ratio is NULL, the mean and deviation skip
    them.
    """
    frame = Window.partitionBy("model_request").orderBy("call_date").rowsBetween(-preceding_rows, -1)
    ratio = F.col("cost_per_success")
    return daily.withColumns(
        {
            "rolling_7day_mean": F.avg(ratio).over(frame),
            "rolling_7day_stddev": F.stddev_samp(ratio).over(frame),
            "days_in_window": F.count(F.lit(1)).over(frame),
        }
    )


def cost_anomalies(daily: DataFrame, min_rows: int = 3, deviations: float = 2.0) -> DataFrame:
    """Flag days more than `deviations` sample deviations from the trailing
    baseline; a baseline of fewer than `min_rows` rows is unreliable and
    never flags. Drops count as well as spikes."""
    base = rolling_baseline(daily)
    mean, sd, x = F.col("rolling_7day_mean"), F.col("rolling_7day_stddev"), F.col("cost_per_success")
    anomaly = (
        (F.col("days_in_window") >= min_rows)
        & sd.isNotNull()
        & (sd != 0)
        & (F.abs(x - mean) > F.lit(deviations) * sd)
    )
    return base.withColumns(
        {
            "is_anomaly": F.coalesce(anomaly, F.lit(False)),
            "baseline_unreliable": F.col("days_in_window") < min_rows,
        }
    ).select(
        "model_request", "call_date", "daily_total_cost", "daily_successful_calls", "cost_per_success",
        "rolling_7day_mean", "rolling_7day_stddev", "days_in_window", "is_anomaly", "baseline_unreliable",
    )


def restated_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Every model-day of the later anomaly mart beside its figures in the earlier one."""
    figures = {"cost": "daily_total_cost", "cost_per_success": "cost_per_success", "anomaly": "is_anomaly"}
    old = before.select(F.col("model_request").alias("m"), F.col("call_date").alias("d"), *[F.col(c).alias(f"{n}_before") for n, c in figures.items()])
    new = after.select("model_request", "call_date", *[F.col(c).alias(f"{n}_after") for n, c in figures.items()])
    same_day = F.col("model_request").eqNullSafe(F.col("m")) & F.col("call_date").eqNullSafe(F.col("d"))
    return new.join(old, same_day, "left").select("model_request", "call_date", *[f"{n}_{when}" for n in figures for when in ("before", "after")])


def session_outcomes(attempts: DataFrame) -> DataFrame:
    """Per session with real calls: task success against call outcomes.

    Only real attempts count. A session is aligned when it succeeded and all
    its real calls succeeded, or it failed and none did; NULL success is
    never aligned.
    """
    real = attempts.where(~_synthetic())
    per_session = real.groupBy("task_id").agg(
        F.bool_or(F.col("success")).alias("session_success"),
        F.count(F.lit(1)).alias("total_calls"),
        F.count_if(_success()).alias("successful_calls"),
    )
    success = F.col("session_success")
    aligned = (success & (F.col("successful_calls") == F.col("total_calls"))) | (~success & (F.col("successful_calls") == 0))
    return per_session.withColumn("fully_aligned", F.coalesce(aligned, F.lit(False)))


def outcome_reconciliation(outcomes: DataFrame) -> DataFrame:
    """One row: sessions, mismatched sessions and the mismatch percentage.

    With no sessions the row is (0, NULL, NULL).
    """
    agg = outcomes.agg(
        F.count(F.lit(1)).alias("total_sessions"),
        F.sum(F.when(~F.col("fully_aligned"), 1).otherwise(0)).cast("long").alias("mismatched_sessions"),
    )
    return agg.select(
        "total_sessions",
        "mismatched_sessions",
        F.round(
            F.try_divide(F.col("mismatched_sessions").cast("decimal(20,0)") * 100, F.col("total_sessions").cast("decimal(20,0)")), 2
        )
        .cast("double")
        .alias("mismatch_rate_pct"),
    )


def top_cost_groups(mart: DataFrame, k: int = 20) -> DataFrame:
    """The k most expensive groups of the cost mart with their 1-based rank.

    The top k rows are taken first (a per-partition top-k, then one merge of
    k rows per partition); only those k rows are ranked in one partition.
    """
    order = [F.col("total_cost_usd").desc(), F.col("model_request").asc(), F.col("harness").asc()]
    top = mart.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", *[c for c in mart.columns]
    )
