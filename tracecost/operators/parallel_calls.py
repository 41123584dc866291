"""How many calls a run had in progress at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecost.functions.running import running_sum

#: Stretch of time, in microseconds, whose starts and ends one task sweeps over.
STRETCH = 600_000_000


def peak_parallel_calls(runs: DataFrame, calls: DataFrame) -> DataFrame:
    """Per run: its calls, the most in progress at one moment, since when and how long so many, and how long any.

    `runs` has a row or more for every run_id, `calls` have run_id, start_time and
    end_time. A call is in progress from its start up to, not including, its end; one
    without both times, or that ends no later than it starts, never is. Starts and
    ends of one moment are added up first, then swept in the order of time.
    """
    counted = runs.select("run_id", F.lit(0).alias("calls")).unionByName(calls.select("run_id", F.lit(1).alias("calls"))).groupBy("run_id").agg(F.sum("calls").alias("calls"))
    start, end = F.unix_micros("start_time"), F.unix_micros("end_time")
    moments = F.array(F.struct(start.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))
    changes = calls.filter(start < end).select("run_id", F.inline(moments)).groupBy("run_id", "at").agg(F.sum("change").alias("change")).filter("change != 0")
    levels = running_sum(changes, ["run_id"], "at", STRETCH, F.col("change"), "level")
    # A level lasts from its moment to the next one: what all moments of a level say about their length adds up
    # from their own times (less) and from those of the moments that end them (more).
    spans = F.array(
        F.struct(F.col("level").alias("level"), F.col("at").alias("since"), (-F.col("at")).cast("decimal(38,0)").alias("micros")),
        F.struct((F.col("level") - F.col("change")).alias("level"), F.lit(None).cast("long").alias("since"), F.col("at").cast("decimal(38,0)").alias("micros")),
    )
    by_level = levels.select("run_id", F.inline(spans)).filter("level > 0").groupBy("run_id", "level").agg(F.min("since").alias("since"), F.sum("micros").alias("micros"))
    seconds = lambda micros: F.coalesce(micros.cast("double") / 1e6, F.lit(0.0))
    busy = by_level.groupBy("run_id").agg(F.max_by(F.struct("level", "since", "micros"), "level").alias("peak"), F.sum("micros").alias("busy"))
    return counted.join(busy, "run_id", "left").select(
        "run_id", "calls",
        F.coalesce("peak.level", F.lit(0)).cast("long").alias("peak_calls"),
        F.timestamp_micros("peak.since").alias("peak_from"),
        seconds(F.col("peak.micros")).alias("peak_seconds"),
        seconds(F.col("busy")).alias("busy_seconds"),
    )
