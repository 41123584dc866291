"""Reading the raw tables.

A folder of Parquet tables is addressed by table name: `<folder>/<name>.parquet`
may be a single file or a directory of part files.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from tracecost.schemas import sessions_read_schema


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table as stored, with its own schema."""
    return spark.read.parquet(table_path(folder, name))


def read_sessions(
    spark: SparkSession,
    path: str | list[str],
    payload: bool = True,
    shard: bool = True,
    shard_from_file: bool = False,
    only: Collection[str] | None = None,
) -> DataFrame:
    """Sessions with only the fields the calls need, spans nested.

    payload=False leaves message and tool text out of the scan entirely; the
    calls then carry NULL payload sizes, which no cost figure uses. The shard
    column is read as stored; with shard_from_file, raw shards that carry no
    such column take the name of the file each row came from. `only` names the
    span fields to read; the calls have NULL for the others.
    """
    extra = [("shard", StringType())] if shard else []
    df = spark.read.schema(sessions_read_schema(payload, extra, only)).format("parquet").load(path)
    return with_shard_from_file(df) if shard and shard_from_file else df


def read_landing(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Landed sessions with the file that delivered each row and its arrival."""
    extra = [("file_name", StringType()), ("arrived_at", TimestampType()), ("collected_at", StringType())]
    return spark.read.schema(sessions_read_schema(payload, extra)).parquet(path)


def with_shard_from_file(df: DataFrame) -> DataFrame:
    """Shard name from the file each row was read from, where no column holds it."""
    return df.withColumn("shard", F.coalesce(F.col("shard"), F.col("_metadata.file_name")))
