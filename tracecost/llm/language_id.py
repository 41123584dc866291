"""Language identification by prediction by partial matching.

For each language, counts of three-symbol runs over all its training texts form
a context tree of depth two. A symbol's probability comes from the longest
context that has seen it; each shorter one is reached at the price of an escape
(distinct successors over successors plus distinct successors). The statistics
are then frozen, and a text belongs to the language that codes it in the
fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tracecost.llm.text import chunks, held_out

UNKNOWN = "und"
#: Languages whose counts a task holds at once before it hands them on.
HELD_LANGUAGES = 8


def _symbols() -> np.ndarray:
    """Symbol of each byte: letters without case, one symbol each for digits, white space and
    other ASCII characters, and one for each byte of longer UTF-8 sequences."""
    of_byte = np.empty(256, np.int64)
    for byte in range(256):
        char = chr(byte)
        of_byte[byte] = byte - 99 if byte > 127 else 3 + ord(char.lower()) - ord("a") if char.isalpha() else 0 if char.isspace() else 1 if char.isdigit() else 2
    return of_byte


SYMBOL_OF = _symbols()
SYMBOLS = int(SYMBOL_OF.max()) + 1


def _stream(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts, each after two of white space, with the starts and ends of the texts."""
    encoded = [t.encode() for t in texts]
    ends = np.cumsum([len(t) + 2 for t in encoded])
    symbols = SYMBOL_OF[np.frombuffer(b"  " + b"  ".join(encoded), np.uint8)]
    return symbols, np.concatenate([[0], ends[:-1]]) + 2, ends


def count_runs(docs: DataFrame) -> DataFrame:
    """How often each run of three symbols occurs in the texts of each lang: lang, run, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, counts in held.items():
                runs = np.flatnonzero(counts)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(runs), pa.string()), "run": pa.array(runs), "n": pa.array(counts[runs].astype(np.int64))})
            held.clear()

        for batch in chunks(batches):
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs.tolist()):
                s, _, _ = _stream([texts[i] for i in np.flatnonzero(langs == lang)])
                if lang not in held and len(held) == HELD_LANGUAGES:
                    yield from flush()
                runs = np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
                held[lang] = held[lang] + runs.astype(np.uint32) if lang in held else runs.astype(np.uint32)
        yield from flush()

    counted = docs.select("lang", "text").mapInArrow(count, "lang string, run long, n long")
    return counted.groupBy("lang", "run").agg(F.sum("n").alias("n"))


class Model:
    """Code lengths in bits of each symbol after each known context, by language.

    `row` gives the table row of a context of two symbols: its own if any
    language has seen it, else that of its last symbol alone.
    """

    def __init__(self, langs: np.ndarray, runs: np.ndarray, counts: np.ndarray):
        self.langs = sorted(set(langs.tolist()))
        contexts = np.unique(runs // SYMBOLS)
        self.row = np.tile(np.arange(SYMBOLS), SYMBOLS)
        self.row[contexts] = SYMBOLS + np.arange(len(contexts))
        self.bits = np.empty((len(self.langs), (SYMBOLS + len(contexts)) * SYMBOLS), np.float32)
        for i, lang in enumerate(self.langs):
            own = langs == lang
            two = np.zeros((len(contexts), SYMBOLS))
            two[np.searchsorted(contexts, runs[own] // SYMBOLS), runs[own] % SYMBOLS] = counts[own]
            one = np.zeros((SYMBOLS, SYMBOLS))
            np.add.at(one, contexts % SYMBOLS, two)
            none = self._blend(one.sum(axis=0, keepdims=True), np.full((1, SYMBOLS), 1 / SYMBOLS))
            one = self._blend(one, none)
            two = self._blend(two, one[contexts % SYMBOLS])
            self.bits[i] = -np.log2(np.concatenate([one, two])).ravel()

    @staticmethod
    def _blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Probabilities in a context, with the escape to the next shorter one for unseen symbols."""
        seen, distinct = counts.sum(axis=1, keepdims=True), (counts > 0).sum(axis=1, keepdims=True)
        total = np.maximum(seen + distinct, 1)
        escape = np.where(seen > 0, distinct / total, 1)
        return np.where(counts > 0, counts / total, escape * shorter)

    def code_lengths(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each language (row) needs for each text (column), and the bytes of the texts."""
        s, starts, ends = _stream(texts)
        place = self.row[s[:-2] * SYMBOLS + s[1:-1]] * SYMBOLS + s[2:]
        lengths = np.empty((len(self.langs), len(texts)))
        for i, bits in enumerate(self.bits):
            total = np.concatenate([[0, 0, 0], np.cumsum(bits[place], dtype=np.float64)])
            lengths[i] = total[ends] - total[starts]
        return lengths, ends - starts


def learn(docs: DataFrame) -> Model:
    """Frozen statistics of all given documents that have a text and a lang.

    The counts brought to the driver are at most SYMBOLS ** 3 for each language,
    however large the corpus.
    """
    rows = count_runs(docs.filter("text is not null and lang is not null")).toPandas()
    return Model(rows["lang"].to_numpy(object), rows["run"].to_numpy(np.int64), rows["n"].to_numpy(np.float64))


def identify(docs: DataFrame, model: Model, carried: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The language of each document, from its text alone.

    Returns row (a struct of the carried columns), lang_pred, score (probability of that language among those
    learned, all equally likely beforehand) and bits_per_byte (how well the
    language explains the text). NULL texts, texts without a letter, and all
    texts if no language was learned, are `und` with score 0 and NULL bits.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in chunks(batches):
            if own.langs:
                lengths, sizes = own.code_lengths([t or "" for t in batch.column("text").to_pylist()])
                best, least = lengths.argmin(axis=0), lengths.min(axis=0)
                chance = 1 / np.exp2(np.maximum(least - lengths, -1000)).sum(axis=0)
                known = batch.column("has_letter").to_numpy(zero_copy_only=False)
                found = [own.langs[i] if k else UNKNOWN for i, k in zip(best.tolist(), known.tolist())]
                values = np.where(known, chance, 0.0), pa.array(least / np.maximum(sizes, 1), mask=~known)
            else:
                found, values = [UNKNOWN] * len(batch), (np.zeros(len(batch)), pa.nulls(len(batch), pa.float64()))
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "lang_pred": pa.array(found, pa.string()), "score": pa.array(values[0]), "bits_per_byte": values[1]})

    rows = docs.select(F.struct(*carried).alias("row"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    schema = StructType([rows.schema["row"]])
    return rows.mapInArrow(score, schema.add("lang_pred", "string").add("score", "double").add("bits_per_byte", "double"))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learns from the documents that are not held out, then predicts for all.

    Returns doc_id, the results of `identify` and held_out, which is true for the
    quarter of ids that took no part in learning.
    """
    found = identify(docs, learn(docs.filter(~held_out(F.col("doc_id")))))
    return found.select("row.doc_id", "lang_pred", "score", "bits_per_byte").withColumn("held_out", held_out(F.col("doc_id")))
