"""Daily cost and successes of every model, kept current while sessions land.

A Structured Streaming file source reads the landing files in the order in which
they landed. A session counts once, by its first delivery, however late it lands
or however often it is delivered again, so there is no watermark after which it
would be left out. Layout of the table folder:

    sessions/batch=<n>/    sessions counted by batch n
    daily/through=<n>/     the figures of all batches up to n
    _checkpoint/           files read so far

A batch is checked first, then its sessions are written and then the new
figures, one small file that appears whole. If a run stops anywhere in between, the
next one repeats the batch under the same number and replaces what it wrote.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from tracecost.config import CLUSTER, Calibration
from tracecost.functions.money import MONEY, money_sum_or_zero, to_usd
from tracecost.functions.times import utc_date
from tracecost.plans.jobs import prepare_attempts, rows_not_in
from tracecost.schemas import DAILY_FIELDS, sessions_read_schema
from tracecost.sources.rates import RateTables
from tracecost.sources.warehouse import list_folders

KEYS = ["model_request", "call_date"]
FIGURES = "model_request string, call_date date, attempts long, cost decimal(28,12), daily_successful_calls long, last_arrival timestamp"
LANDED = sessions_read_schema(False, [("file_name", StringType()), ("arrived_at", TimestampType())], only=DAILY_FIELDS)


def first_deliveries(landed: DataFrame) -> DataFrame:
    """The first delivered row of every session."""
    order = Window.partitionBy("session_id").orderBy("arrived_at", "file_name")
    return landed.withColumn("delivery", F.row_number().over(order)).filter("delivery = 1").drop("delivery")


def daily_figures(attempts: DataFrame, sessions: DataFrame) -> DataFrame:
    """What a batch of sessions adds to each model's days."""
    days = attempts.groupBy("task_id", "model_request", utc_date(F.col("start_time")).alias("call_date")).agg(
        F.count(F.lit(1)).alias("attempts"), money_sum_or_zero(F.col("execution_cost_usd")).alias("cost"), F.count_if(F.col("outcome_state") == "SUCCESS").alias("daily_successful_calls")
    )
    return _summed(days.join(sessions.select(F.col("session_id").alias("task_id"), F.col("arrived_at").alias("last_arrival")), "task_id"))


def _summed(figures: DataFrame) -> DataFrame:
    counts = [F.sum(c).alias(c) for c in ("attempts", "daily_successful_calls")]
    return figures.groupBy(*KEYS).agg(*counts, F.sum("cost").cast(MONEY).alias("cost"), F.max("last_arrival").alias("last_arrival"))


def _latest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The newest figures, or those that a batch starts from."""
    steps = [int(name.partition("=")[2]) for name in list_folders(spark, f"{table}/daily") if name.startswith("through=")]
    steps = [step for step in steps if before is None or step < before]
    return spark.read.schema(FIGURES).parquet(f"{table}/daily/through={max(steps)}") if steps else spark.createDataFrame([], FIGURES)


def live_daily_costs(spark: SparkSession, table: str) -> DataFrame:
    """The figures of all sessions counted so far; can be read while a batch runs.

    One row per model and UTC day of an attempt's own start: attempts,
    daily_total_cost, daily_successful_calls, and last_arrival, when the latest of
    its sessions landed.
    """
    return _latest(spark, table).select(*KEYS, "attempts", to_usd(F.col("cost")).alias("daily_total_cost"), "daily_successful_calls", "last_arrival")


def _replace(rows: DataFrame, path: str, step: str, number: int) -> None:
    """Write one step of a table, in place of what a broken-off run may have left of it."""
    rows.withColumn(step, F.lit(number)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(step).parquet(path)


def count_landed_sessions(
    spark: SparkSession, source: str, table: str, rates: RateTables, calib: Calibration = CLUSTER, max_files_per_batch: int = 1000
) -> DataFrame:
    """Count the sessions of all landing files not read yet, then stop; returns the daily figures.

    `source` is a folder or glob of Parquet files, each with the columns of sessions, file_name
    and arrived_at. Files must land in the order of their arrived_at. A session
    with a harness, model or price that the rate tables lack fails the run before
    anything of its batch counts; once the tables are mended, the next run takes
    the same batch again.
    """
    table = table.rstrip("/")

    def count(batch: DataFrame, number: int) -> None:
        session = batch.sparkSession
        fresh = first_deliveries(batch)
        if list_folders(session, f"{table}/sessions"):
            counted = session.read.schema("session_id string, batch long").parquet(f"{table}/sessions").filter(F.col("batch") < number)
            fresh = rows_not_in(fresh, counted, "session_id")
        fresh = fresh.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            prepared = prepare_attempts(fresh, rates, calib)
            try:
                added = daily_figures(prepared.plan.attempts, fresh)
                _replace(fresh.select("session_id"), f"{table}/sessions", "batch", number)
                _replace(_summed(_latest(session, table, number).unionByName(added)).coalesce(1), f"{table}/daily", "through", number)
            finally:
                prepared.release()
        finally:
            fresh.unpersist()

    query = (
        spark.readStream.schema(LANDED)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(source)
        .writeStream.foreachBatch(count)
        .option("checkpointLocation", f"{table}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return live_daily_costs(spark, table)
