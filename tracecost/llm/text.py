"""Helpers that several text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text handled at once inside a task, in bytes; one longer document is still handled whole.
CHUNK_BYTES = 2_000_000


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the document id and its text, NULL text read as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def fold_ascii(text: Column) -> Column:
    """Lower-case A-Z only, so letters outside ASCII keep their identity."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, told by their id alone, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with at most CHUNK_BYTES of text (at least one row)."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held + (size or 0) > CHUNK_BYTES and row > start:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size or 0
        if start < len(sizes):
            yield batch.slice(start)
