"""Append only the unseen files of a landing folder to a sessions table.

A Structured Streaming file source tracks the files it has read in its
checkpoint, so each run picks up exactly the files that arrived since the
last one, appends their rows through the file sink (whose `_spark_metadata`
log makes each batch commit atomic), and stops once the backlog is drained
(`trigger(availableNow=True)`). Files are tracked by path, not content: a
renamed copy of a file is ingested again.

Layout of a table folder:

    <table>/generation-<time>-<id>/data/          file sink output
                                   _checkpoint/   stream checkpoint
                                   stream-schema.json   schema fixed at first run
                                   complete.txt   written after the first successful run

The schema is stored on the first run and reused, so files that add columns
later do not change the table. A full refresh starts a new generation: the
old one is left in place and stays current until the new one is complete, so
a failed refresh hides nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tracecost.sources.warehouse import _stamp, list_folders

GENERATION_PREFIX = "generation-"
COMPLETE = "complete.txt"


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    out.write(text.encode("utf-8"))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return None
    return spark.read.option("wholetext", True).text(path).first()[0]


def current_generation(spark: SparkSession, table: str) -> str | None:
    """The newest generation whose first run succeeded, or the one begun if there is none yet."""
    generations = [f"{table.rstrip('/')}/{g}" for g in list_folders(spark, table) if g.startswith(GENERATION_PREFIX)]
    complete = [g for g in generations if _read_text(spark, f"{g}/{COMPLETE}") is not None]
    return (complete or generations or [None])[-1]


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The rows ingested so far (committed batches only)."""
    generation = current_generation(spark, table)
    if generation is None:
        raise ValueError(f"nothing has been ingested into {table}")
    return spark.read.parquet(f"{generation}/data")


def ingest_incremental(
    spark: SparkSession,
    source: str,
    table: str,
    schema: StructType | None = None,
    full_refresh: bool = False,
    max_files_per_batch: int = 1000,
) -> int:
    """Ingest the files of `source` not yet seen by the table's stream;
    returns the number of rows added.

    `schema` is needed only on the first run of a generation; later runs use
    the stored one. A large backlog is taken in micro-batches of at most
    `max_files_per_batch` files, each committed on its own, so a failure
    mid-backlog keeps the batches already committed and a rerun resumes.
    """
    generation = None if full_refresh else current_generation(spark, table)
    if generation is None:
        generation = f"{table.rstrip('/')}/{GENERATION_PREFIX}{_stamp()}"
    stored = _read_text(spark, f"{generation}/stream-schema.json")
    if stored is not None:
        schema = StructType.fromJson(json.loads(stored))
    else:
        if schema is None:
            schema = spark.read.parquet(source).schema
        _write_text(spark, f"{generation}/stream-schema.json", schema.json())

    before = _rows(spark, f"{generation}/data")
    query = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(source)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{generation}/_checkpoint")
        .trigger(availableNow=True)
        .start(f"{generation}/data")
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    _write_text(spark, f"{generation}/{COMPLETE}", "complete")
    return _rows(spark, f"{generation}/data") - before


def _rows(spark: SparkSession, data: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{data}/_spark_metadata")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return 0
    return spark.read.parquet(data).count()
