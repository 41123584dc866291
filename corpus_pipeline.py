"""From raw documents to packed training sequences.

STAGES lists the steps in order. Each takes a session, the documents that the
step before it kept, and the folder of the raw tables, and returns a DataFrame.
All but the last return the columns of `documents`. `run` writes every step's
result as Parquet under the session's shared checkpoint folder and reads it
again, so a lost executor never costs more than the step it was working on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecost.llm.exact_dedup import exact_duplicates
from tracecost.llm.language_id import UNKNOWN, identify, learn
from tracecost.llm.packing import pack_documents
from tracecost.llm.queries import rank_file
from tracecost.llm.secrets import remove_secrets
from tracecost.llm.simhash import near_duplicates


def _row_key(text_key: Column) -> Column:
    """Id and text of a row as one string; a NULL id differs from every other."""
    return F.concat(F.coalesce(F.concat(F.col("doc_id").cast("string"), F.lit(" ")), F.lit("")), text_key.cast("string"))


def _one_row_each(docs: DataFrame, text_key: Column, kept: DataFrame) -> DataFrame:
    """Exactly one row of the documents for each id and text in `kept` (doc_id, text_key).

    Repeated rows are combined before they are compared with `kept`, so a row
    loaded many times never gathers in one task.
    """
    rows = docs.withColumn("_row_key", _row_key(text_key)).dropDuplicates(["_row_key"])
    keys = kept.select(_row_key(F.col("text_key")).alias("_row_key")).distinct()
    return rows.join(keys, "_row_key", "left_semi").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a letter of any script; a missing lang is filled with the language found, if any was learned.

    How well a language explains a text decides nothing here: unusual wording costs
    more bits the larger the corpus is, so a limit would drop clean documents.
    """
    written = docs.filter(F.col("text").rlike(r"\p{L}"))
    lang = F.coalesce("row.lang", F.nullif("lang_pred", F.lit(UNKNOWN)))
    columns = ((lang if name == "lang" else F.col("row").getField(name)).alias(name) for name in docs.columns)
    return identify(written, learn(written), docs.columns).select(*columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    kept = exact_duplicates(docs).filter("kept").select("doc_id", F.col("text_sha256").alias("text_key"))
    return _one_row_each(docs, F.sha2(F.coalesce("text", F.lit("")), 256), kept)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id, or any if none has an id.

    Groups are formed over texts, not ids, so missing and repeated ids take part like all others.
    """
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    groups = near_duplicates(docs.select(text_key.alias("doc_id"), "text")).select(F.col("doc_id").alias("text_key"), "component_id").distinct()
    first_ids = docs.groupBy(text_key.alias("text_key")).agg(F.min("doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    return _one_row_each(docs, text_key, first_ids.join(groups, "text_key").groupBy("component_id").agg(first).select("first.*"))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a placeholder and n_chars brought up to date."""
    return remove_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return pack_documents(docs, rank_file())


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_fingerprints),
    ("secret removal", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all steps to documents.parquet of a folder; returns the packed pieces."""
    context = spark.sparkContext
    shared = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        shared = tempfile.mkdtemp(prefix="corpus-")
        context.setCheckpointDir(shared)
    target = f"{shared}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
