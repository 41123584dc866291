"""What tasks cost: per successful task, per session against the agent's own
figures, per series of failed calls, and under other calibration formulas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecost.config import Calibration
from tracecost.functions.money import MONEY, money_sum, money_sum_or_zero, to_usd
from tracecost.functions.times import seconds_between
from tracecost.operators.pricing import token_cost
from tracecost.operators.retries import injection_probability, relative_risk


def cost_per_successful_task(sessions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per harness and set of models used: tasks, successes and the cost of all
    attempts, failed tasks and synthetic retries included, for one success.

    Sessions and attempts meet in one aggregate per task, so a session without
    calls counts (its models are empty text) and no cost is counted twice.
    """
    cost, synthetic = F.col("execution_cost_usd"), F.col("is_synthetic_retry")
    rows = sessions.select(F.col("session_id").alias("task_id"), "harness", F.lit(1).alias("tasks"), F.coalesce(F.col("success").cast("int"), F.lit(0)).alias("successes"))
    spent = attempts.select("task_id", "harness", "model_request", cost.alias("cost"), F.when(synthetic, cost).alias("wasted"))
    tasks = rows.unionByName(spent, allowMissingColumns=True).groupBy("task_id", "harness").agg(
        F.array_join(F.array_sort(F.collect_set("model_request")), " + ").alias("models"),
        F.sum("tasks").alias("tasks"),
        F.sum("successes").alias("successes"),
        money_sum_or_zero(F.col("cost")).alias("cost"),
        money_sum_or_zero(F.col("wasted")).alias("wasted"),
    )
    total, successes = to_usd(F.sum("cost")), F.sum("successes")
    return tasks.groupBy("harness", "models").agg(
        F.sum("tasks").alias("tasks"),
        successes.alias("successful_tasks"),
        total.alias("total_cost_usd"),
        to_usd(F.sum("wasted")).alias("wasted_retry_cost_usd"),
        F.try_divide(total, successes).alias("cost_per_successful_task"),
    )


def session_cost_audit(sessions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per session, the cost and duration its agent reported beside those of its
    real calls. Synthetic retries are left out, for the agent knows none."""
    calls = attempts.where("not is_synthetic_retry").groupBy("task_id").agg(
        to_usd(money_sum(F.col("execution_cost_usd"))).alias("computed_cost_usd"),
        seconds_between(F.min("start_time"), F.max("end_time")).alias("covered_seconds"),
    )
    reported = sessions.select(F.col("session_id").alias("task_id"), F.col("agent_cost").alias("reported_cost_usd"), F.col("execution_time").alias("reported_seconds"))
    ratio = F.when(F.col("reported_cost_usd") != 0, F.try_divide("computed_cost_usd", "reported_cost_usd"))
    return reported.join(calls, "task_id", "left").select(
        "task_id", "reported_cost_usd", "computed_cost_usd", ratio.alias("cost_ratio"), "reported_seconds", "covered_seconds"
    )


def failure_episodes(attempts: DataFrame) -> DataFrame:
    """Every unbroken series of failed real calls within a session, its cost, and
    the time from its start to the next call that succeeded."""
    return watched_episodes(attempts).drop("model_request", "watched_seconds")


def watched_episodes(attempts: DataFrame) -> DataFrame:
    """The failure episodes with the model of their first call and the time from
    their start to the latest start of any call of the session.

    Calls are ordered by start, those without one last, then by position. The
    windows hold the calls of one session, which come from one input row.
    """
    failed = F.coalesce(F.col("status_code") == 2, F.lit(False))
    onwards = Window.partitionBy("task_id").orderBy(F.col("start_time").asc_nulls_last(), "span_index").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backwards = Window.partitionBy("task_id").orderBy(F.col("start_time").desc_nulls_first(), F.desc("span_index")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    calls = attempts.where("not is_synthetic_retry").select("task_id", "call_id", "span_index", "start_time", "status_code", "model_request", "execution_cost_usd").withColumns({
        "latest": F.max("start_time").over(Window.partitionBy("task_id")),
        "others_before": F.count_if(~failed).over(onwards),
        "recovery": F.last(F.when(F.col("status_code") == 1, F.struct("start_time")), ignorenulls=True).over(backwards),
    })
    first = F.min_by(F.struct("call_id", "start_time", "model_request", "latest"), F.struct(F.col("start_time").isNull(), "start_time", "span_index"))
    episodes = calls.where(failed).groupBy("task_id", "others_before").agg(
        first.alias("first"), F.count(F.lit(1)).alias("failed_calls"), money_sum(F.col("execution_cost_usd")).alias("cost"), F.any_value("recovery").alias("recovery")
    )
    return episodes.select(
        "task_id",
        F.col("first.call_id").alias("first_call_id"),
        "failed_calls",
        to_usd(F.col("cost")).alias("failed_cost_usd"),
        F.col("recovery").isNotNull().alias("recovered"),
        seconds_between(F.col("first.start_time"), F.col("recovery.start_time")).alias("recovery_seconds"),
        F.col("first.model_request").alias("model_request"),
        seconds_between(F.col("first.start_time"), F.col("first.latest")).alias("watched_seconds"),
    )


def calibration_comparison(priced_calls: DataFrame, mean_model_rate: float, calib: Calibration) -> DataFrame:
    """Injected retries and cost of every harness and model under three formulas
    of the injection probability, from one aggregate over the calls.

    average: mean of both rates. unbounded: harness rate times relative risk,
    capped. bounded: the same with the relative risk held within its bounds, as
    attempts are built. All use the same draws.
    """
    h, m = F.col("harness_rate"), F.col("model_rate")
    formulas = {
        "average": (h + m) / 2,
        "unbounded": F.least(h * m / F.lit(float(mean_model_rate)), F.lit(calib.probability_cap)),
        "bounded": injection_probability(h, relative_risk(m, mean_model_rate, calib), calib),
    }
    retry_cost = token_cost(F.col("input_tokens"), F.lit(0), F.col("input_price"), F.col("output_price"), calib.null_tokens)
    aggregates = [F.count(F.lit(1)).alias("calls"), money_sum_or_zero(F.col("real_cost")).alias("real")]
    for name, probability in formulas.items():
        picked = F.col("hash_uniform") < probability
        aggregates += [
            F.max(probability).alias(f"p_{name}"),  # equal for all calls of a pair
            F.count_if(picked).alias(f"n_{name}"),
            money_sum_or_zero(F.when(picked, retry_cost)).alias(f"w_{name}"),
        ]
    pairs = priced_calls.groupBy("harness", "model_request").agg(*aggregates)
    rows = [
        F.struct(
            F.lit(name).alias("formula"),
            "harness",
            "model_request",
            F.col(f"p_{name}").alias("injection_probability"),
            "calls",
            F.col(f"n_{name}").alias("synthetic_rows"),
            to_usd((F.col("real") + F.col(f"w_{name}")).cast(MONEY)).alias("total_cost_usd"),
            to_usd(F.col(f"w_{name}")).alias("wasted_retry_cost_usd"),
        )
        for name in formulas
    ]
    return pairs.select(F.inline(F.array(*rows)))
