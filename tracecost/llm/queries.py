"""The corpus operators applied to whole tables of a folder.

Each function takes a session and a folder holding documents.parquet (and,
where named, embeddings.parquet or labels.parquet) and returns one row per
document, piece or hit, with digests in place of bulky values. Vocabulary files
are read from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecost.llm import secrets
from tracecost.llm.bpe import encode_documents
from tracecost.llm.embedding_dedup import near_duplicate_vectors
from tracecost.llm.exact_dedup import exact_duplicates
from tracecost.llm.kd_shards import shard_documents
from tracecost.llm.language_id import identify_languages
from tracecost.llm.license_scan import scan_licenses
from tracecost.llm.packing import pack_documents
from tracecost.llm.ranked_search import rank_documents
from tracecost.llm.simhash import near_duplicates
from tracecost.llm.top_k import quantised, top_products
from tracecost.llm.toxicity import score_toxicity

TOXIC_FROM = 0.3
SHARDS = 40


def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text and decode its ids again: doc_id, n_tokens and digests of ids and decoded bytes."""
    coded = encode_documents(_documents(spark, folder), rank_file(), decode=True)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of each text stays."""
    return exact_duplicates(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in sequences of at most 1024 tokens, with a checksum of their ids."""
    pieces = pack_documents(_documents(spark, folder), rank_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(_documents(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(_documents(spark, folder))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of near equal bytes."""
    placed = shard_documents(_documents(spark, folder), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner products for every twentieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", quantised(F.col("embedding")).alias("vector"))
    return top_products(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def _listed(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    kind = F.array(*(F.lit(k) for k in secrets.KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document, with counts of the known forms and a digest of their places."""
    found = secrets.find_secrets(_documents(spark, folder)).select("doc_id", "spans")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] < secrets.KINDS.index("random"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    scored = score_toxicity(_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding with a cosine of 0.93 or more to others of its label."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), threshold=0.93)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), k=10)
