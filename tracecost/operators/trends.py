"""What changed over time, for how long, and how far a figure can be trusted: weekly
changes, lasting shifts, recovery times and intervals of the cost per success."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracecost.functions.money import money_sum_or_zero, rounded_ratio, to_usd
from tracecost.functions.running import running_sum
from tracecost.functions.times import utc_date

#: Resamples behind an interval, and the sessions drawn for at once in a task.
RESAMPLES, SESSIONS_AT_ONCE = 2000, 512
#: Whole units of cost in a US dollar, so that sums don't depend on their order.
UNITS = 10**10
#: Chances of a Poisson draw with mean 1 to be at most 0, 1, 2 ...
POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(18)])


def weekly_cost_change(attempts: DataFrame) -> DataFrame:
    """Each model's change of cost from one week with attempts to the next, split into three effects.

    volume_effect: more or fewer attempts of all models, at the earlier mix and price.
    mix_effect: another share of the attempts. unit_cost_effect: dearer or cheaper
    attempts. They add up to cost_after - cost_before. Weeks begin on Monday, UTC. A
    model that is absent in a week takes its mean cost from the other one.
    """
    weekly = attempts.filter("start_time IS NOT NULL").groupBy(F.trunc(utc_date(F.col("start_time")), "week").alias("week_start"), "model_request").agg(
        F.count(F.lit(1)).alias("n"), money_sum_or_zero(F.col("execution_cost_usd")).alias("cost")
    )
    in_order = Window.orderBy("week_start")  # over one row for each week
    weeks = weekly.groupBy("week_start").agg(F.sum("n").alias("all_n")).withColumns(
        {"all_n0": F.lag("all_n").over(in_order), "next_week": F.lead("week_start").over(in_order)}
    )
    known = weekly.join(weeks.select("week_start", "next_week"), "week_start")
    after = known.select("week_start", "model_request", "n", "cost", F.lit(0).alias("n0"), F.lit(0).alias("cost0"))
    before = known.select(F.col("next_week").alias("week_start"), "model_request", F.lit(0).alias("n"), F.lit(0).alias("cost"), F.col("n").alias("n0"), F.col("cost").alias("cost0"))
    pairs = after.union(before).groupBy("week_start", "model_request").agg(*(F.sum(c).alias(c) for c in ("n", "cost", "n0", "cost0")))
    n, n0, all_n, all_n0 = (F.col(c).cast("double") for c in ("n", "n0", "all_n", "all_n0"))
    means = [F.try_divide(to_usd(F.col(cost)), count) for cost, count in (("cost", n), ("cost0", n0))]
    c, c0 = F.coalesce(*means), F.coalesce(*reversed(means))
    return pairs.join(weeks.filter("all_n0 IS NOT NULL"), "week_start").select(
        "week_start", "model_request",
        (n0 * c0).alias("cost_before"), (n * c).alias("cost_after"),
        ((all_n - all_n0) * n0 / all_n0 * c0).alias("volume_effect"),
        ((n - all_n * n0 / all_n0) * c0).alias("mix_effect"),
        (n * (c - c0)).alias("unit_cost_effect"),
    )


def best_stretches(values: list[float], least: int = 3) -> list[int]:
    """Where the stretches of a series begin that are each as level as possible.

    Minimises the squared deviations from each stretch's mean plus 3 * v * ln(n) for
    each stretch, v being half the mean squared step from one value to the next.
    Ties go to fewer stretches, then to earlier beginnings. Exact, so that ties are ties.
    """
    x = [Fraction(repr(v)) for v in values]
    n = len(x)
    if n < 2 * least:
        return [0]
    spread = sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (n - 1) / 2
    price = 3 * spread * Fraction(math.log(n))
    sums, squares = [Fraction(0)], [Fraction(0)]
    for v in x:
        sums.append(sums[-1] + v)
        squares.append(squares[-1] + v * v)
    best: list[tuple[Fraction, int, tuple[int, ...]] | None] = [(Fraction(0), 0, ())] + [None] * n
    for end in range(least, n + 1):
        for start in range(end - least + 1):
            if best[start] is not None:
                cost, count, starts = best[start]
                level = squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start)
                found = (cost + level + price, count + 1, (*starts, start))
                if best[end] is None or found < best[end]:
                    best[end] = found
    return list(best[n][2])


def lasting_cost_shifts(daily: DataFrame) -> DataFrame:
    """Each model's days cut into stretches of at least three over which its cost per success keeps one level.

    `daily` is the daily series; days without a date or a ratio are left out. The cuts
    are those of `best_stretches`. A group is one model's days, a row each.
    """

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("call_date")
        values, dates = days["cost_per_success"].tolist(), days["call_date"].tolist()
        starts = best_stretches(values)
        rows, level = [], None
        for start, end in zip(starts, [*starts[1:], len(values)]):
            mean = math.fsum(values[start:end]) / (end - start)
            rows.append((days["model_request"].iloc[0], dates[start], dates[end - 1], end - start, mean, None if level is None else mean - level))
            level = mean
        return pd.DataFrame(rows, columns=["model_request", "from_date", "to_date", "days", "mean_cost_per_success", "change"])

    series = daily.select("model_request", "call_date", "cost_per_success").dropna(subset=["call_date", "cost_per_success"])
    found = series.groupBy("model_request").applyInPandas(cut, "model_request string, from_date date, to_date date, days long, mean_cost_per_success double, change double")
    return found.withColumn("change", F.when(~F.isnan("change"), F.col("change")))


def recovery_times(episodes: DataFrame, stretch: int = 1_000_000) -> DataFrame:
    """Per model, how long half and nine tenths of its failure episodes take to recover.

    Episodes whose session ended first are known to have lasted at least as long as
    they were watched, and count until then (the Kaplan-Meier estimate). `episodes` has
    model_request, recovered, recovery_seconds and watched_seconds.
    """
    micros = F.round(F.when(F.col("recovered"), F.col("recovery_seconds")).otherwise(F.col("watched_seconds")) * 1_000_000).cast("long")
    timed = episodes.withColumn("micros", micros).filter("micros IS NOT NULL")
    times = timed.groupBy("model_request", "micros").agg(F.count(F.lit(1)).alias("n"), F.count_if("recovered").alias("r"))
    totals = times.groupBy("model_request").agg(F.sum("n").alias("episodes"), F.sum(F.col("n") - F.col("r")).alias("unrecovered"))
    seen = running_sum(times, ["model_request"], "micros", stretch, F.col("n"), "seen")
    watched = seen.join(totals.select(F.col("model_request").alias("model"), "episodes"), F.col("model_request").eqNullSafe(F.col("model"))).withColumn("w", F.col("episodes") - F.col("seen") + F.col("n"))
    # a time at which every episode still watched recovers leaves no chance of a longer one
    still = F.when(F.col("r") == F.col("w"), F.lit(-1e9)).otherwise(F.log1p(-F.col("r") / F.col("w")))
    left = running_sum(watched.select("model_request", "micros", "r", still.alias("still")), ["model_request"], "micros", stretch, F.col("still"), "left")
    reached = lambda share: F.min(F.when((F.col("r") > 0) & (F.exp("left") <= share + 1e-9), F.col("micros"))) / 1e6
    quantiles = left.groupBy(F.col("model_request").alias("model")).agg(reached(0.5).alias("median_seconds"), reached(0.1).alias("p90_seconds"))
    return totals.join(quantiles, F.col("model_request").eqNullSafe(F.col("model"))).select("model_request", "episodes", "unrecovered", "median_seconds", "p90_seconds")


def poisson_weights(seeds: np.ndarray, resamples: int = RESAMPLES) -> np.ndarray:
    """How often each seed (row) counts in each resample (column): Poisson draws with mean 1 that depend on both alone."""
    with np.errstate(over="ignore"):
        z = seeds.astype(np.uint64)[:, None] + np.arange(1, resamples + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(POISSON, ((z ^ (z >> np.uint64(31))) >> np.uint64(11)) / 2.0**53, "right").astype(np.int64)


def cost_per_success_intervals(attempts: DataFrame, resamples: int = RESAMPLES) -> DataFrame:
    """Cost per success of each model and harness with the middle 95 % of its bootstrap resamples.

    In a resample every session counts as often as a Poisson draw says, with all its
    attempts. The draws depend on the session's id only, so all resamples come from one
    pass over the sessions' sums, in any order and partitioning. Resamples that leave a
    pair without a success are left out; without any success both bounds are NULL.
    """
    success = F.col("outcome_state") == "SUCCESS"
    sessions = attempts.groupBy("task_id", "model_request", "harness").agg(money_sum_or_zero(F.col("execution_cost_usd")).alias("cost"), F.count_if(success).alias("successes")).checkpoint()
    pairs = sessions.groupBy("model_request", "harness").agg(F.count(F.lit(1)).alias("sessions"), F.sum("successes").alias("successful_calls"), F.sum("cost").alias("cost"))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, np.ndarray] = defaultdict(lambda: np.zeros((resamples, 2), np.int64))
        for batch in batches:
            for start in range(0, len(batch), SESSIONS_AT_ONCE):
                part = batch.slice(start, SESSIONS_AT_ONCE)
                weights = poisson_weights(part.column("seed").to_numpy(), resamples)
                values = np.stack([part.column("units").to_numpy(), part.column("successes").to_numpy()], axis=1)
                rows = defaultdict(list)
                for row, pair in enumerate(zip(part.column("model_request").to_pylist(), part.column("harness").to_pylist())):
                    rows[pair].append(row)
                for pair, at in rows.items():
                    sums[pair] += weights[at].T @ values[at]
        for (model, harness), total in sums.items():
            same = lambda value: pa.array([value] * resamples, pa.string())
            yield pa.RecordBatch.from_pydict({"model": same(model), "of": same(harness), "resample": pa.array(np.arange(resamples)), "units": pa.array(total[:, 0]), "successes": pa.array(total[:, 1])})

    seeded = sessions.select("model_request", "harness", F.xxhash64("task_id").alias("seed"), F.round(F.col("cost") * UNITS).cast("long").alias("units"), "successes")
    drawn = seeded.mapInArrow(draw, "model string, of string, resample long, units long, successes long").groupBy("model", "of", "resample").agg(
        F.sum(F.col("units").cast("decimal(20,0)")).cast("double").alias("units"), F.sum("successes").alias("successes")
    )
    bounds = drawn.filter("successes > 0").groupBy("model", "of").agg(
        *(F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY units / successes / {UNITS})").alias(name) for name, share in (("low", 0.025), ("high", 0.975)))
    )
    same_pair = F.col("model_request").eqNullSafe(F.col("model")) & F.col("harness").eqNullSafe(F.col("of"))
    return pairs.join(bounds, same_pair, "left").select(
        "model_request", "harness", "sessions", "successful_calls", rounded_ratio(F.col("cost"), F.col("successful_calls")).alias("cost_per_success"), "low", "high"
    )
