"""Exact duplicates, found by comparing whole texts in three combining steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracecost.llm.text import id_and_text

#: Groups that one text's copies are spread over before they meet; at most 64, one bit each.
SALTS = 32


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per document with the copy that stays.

    Returns doc_id, keep_id (the largest doc_id among documents with the same
    text), group_size, kept and text_sha256. NULL text equals empty text;
    nothing else is normalised. Rows that repeat an id and text count in
    group_size and carry the same decision; a NULL id is kept only if no copy
    has an id.

    Copies combine in three steps, each of which groups by the text itself
    beside its hashes: within a task, within a salted group, and across the
    salts of a text. A text that fills a third of the table thus reaches any
    task as one row per task or salt before it. The decisions return to the
    documents by hashes and salt, without moving text again.
    """
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int")
    rows = id_and_text(docs).select("doc_id", "text", F.sha2("text", 256).alias("text_sha256"), F.xxhash64("text").alias("text_hash"), salt.alias("salt"))
    salted = rows.groupBy("text_sha256", "text_hash", "text", "salt").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("copies"))
    groups = salted.groupBy("text_sha256", "text_hash", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"), F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts")
    )
    used = F.filter(F.sequence(F.lit(0), F.lit(salts - 1)), lambda s: F.getbit("salts", s) == 1)
    decisions = groups.select("text_sha256", "text_hash", "keep_id", "group_size", F.explode(used).alias("salt"))
    return rows.drop("text").join(decisions, ["text_sha256", "text_hash", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
