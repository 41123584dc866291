"""Packing documents into training sequences of bounded length.

The token streams of a partition's documents follow each other in their order,
and dynamic programming chooses where to cut them into sequences. Cuts lie at
document ends (free), at sentence ends (a small penalty), or, only inside
sentences longer than a sequence, at regular places (a large penalty). A
sequence costs its padding. The cheapest predecessor of a cut is the least
value in a sliding window, kept in a monotone queue, so the time is linear.
"""

from __future__ import annotations

import base64
import re
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from tracecost.llm.bpe import codec, read_ranks
from tracecost.llm.text import chunks, id_and_text

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The tokenizer library fails on very long white space (between 500,000 and 1,000,000 characters).
LONG_SPACE, LONG_TEXT = re.compile(r"(?<!\s)\s{100000}"), 100_000
#: What a cut costs, in tokens of padding, after a sentence and inside an overlong one.
SENTENCE_CUT, INNER_CUT = 4, 64
#: Places to cut in a sentence that is longer than a sequence lie this many tokens apart.
INNER_STEP = 64
#: Tokens cut together; the last sequence of a block is left open for the next block.
BLOCK_TOKENS = 1_000_000


@lru_cache(maxsize=2)
def _tokenizer(rank_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray, np.ndarray]:
    """The encoding, which tokens end a sentence, and which tokens begin with white space."""
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines()) if t}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    closes, opens = np.zeros((2, max(ranks.values()) + 1), bool)
    for token, i in ranks.items():
        closes[i] = token.endswith((b".", b"!", b"?", b"\n"))
        opens[i] = token[:1].isspace()
    return encoding, closes, opens


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest increasing run of cuts from places[0] to places[-1].

    `places` increase by at most `length`. A sequence between two cuts costs the
    padding up to `length`, nothing if its size is a power of two (such sizes are
    not padded), plus the penalty of the cut that ends it. Returns the chosen
    places after the first.
    """
    unpadded = defaultdict(list)
    size = 1
    while size < length:
        before = np.searchsorted(places, places - size)
        hit = np.flatnonzero(places[before] == places - size)
        for at, start in zip(hit.tolist(), before[hit].tolist()):
            unpadded[at].append(start)
        size *= 2
    place, penalty = places.tolist(), penalties.tolist()
    cost, origin = [0] * len(place), [0] * len(place)
    window = deque([(place[0], place[0], 0)])  # (cost + place, place, index), least first
    for at in range(1, len(place)):
        here = place[at]
        while here - window[0][1] > length:
            window.popleft()
        best, _, start = window[0]
        best += length - here
        for other in unpadded.get(at, ()):
            if cost[other] < best:
                best, start = cost[other], other
        cost[at], origin[at] = best + penalty[at], start
        key = cost[at] + here
        while window and window[-1][0] >= key:
            window.pop()
        window.append((key, here, at))
    cuts, at = [], len(place) - 1
    while at:
        cuts.append(place[at])
        at = origin[at]
    return cuts[::-1]


def _candidates(ids: np.ndarray, ends: np.ndarray, closes: np.ndarray, opens: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, and what a cut there costs."""
    sentences = np.flatnonzero(closes[ids[:-1]] & opens[ids[1:]]) + 1
    places = np.union1d(np.union1d(sentences, ends), [0])
    for gap in np.flatnonzero(np.diff(places) > length).tolist():
        ends_here = places[gap], places[gap + 1]
        sentences = np.concatenate([sentences, np.arange(ends_here[0] + INNER_STEP, ends_here[1], INNER_STEP)])
    inner = np.setdiff1d(sentences, places)
    places = np.union1d(places, inner)
    penalties = np.full(len(places), SENTENCE_CUT)
    penalties[np.isin(places, inner)] = INNER_CUT
    penalties[np.isin(places, ends)] = 0
    return places, penalties


class Packer:
    """Cuts the documents of one partition, block by block."""

    def __init__(self, rank_file: bytes, length: int, end_id: int, first_sequence: int):
        self.rank_file, (self.encoding, self.closes, self.opens) = rank_file, _tokenizer(rank_file)
        self.length, self.end_id, self.sequence = length, end_id, first_sequence
        self.parts: list[tuple[object, int, int, np.ndarray]] = []  # id, tokens before, tokens of the document, ids
        self.held = 0

    def encode(self, text: str) -> list[int] | np.ndarray:
        if len(text) >= LONG_TEXT and LONG_SPACE.search(text):
            return np.frombuffer(codec(self.rank_file).encode([text])[0], "<u4")
        return self.encoding.encode_ordinary(text)

    def add(self, doc_id: object, text: str) -> None:
        ids = np.array([*self.encode(text), self.end_id], "<u4")
        self.parts.append((doc_id, 0, len(ids), ids))
        self.held += len(ids)

    def _tail(self, start: int, end: int) -> list[int]:
        """Cuts of the partition's last sequence: into sizes that need no padding where that saves more than the cut costs."""
        cuts = []
        while (left := end - start) & (left - 1) and self.length - left > INNER_CUT:
            start += 1 << (left.bit_length() - 1)
            cuts.append(start)
        return [*cuts, end]

    def cut(self, last: bool) -> dict[str, list]:
        """Pieces of all finished sequences; the open one stays unless it is the last."""
        out: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")}
        if not self.parts:
            return out
        stream = np.concatenate([p[3] for p in self.parts])
        ends = np.cumsum([len(p[3]) for p in self.parts])
        cuts = choose_cuts(*_candidates(stream, ends, self.closes, self.opens, self.length), self.length)
        if last:
            cuts = cuts[:-1] + self._tail(cuts[-2] if len(cuts) > 1 else 0, cuts[-1])
        done = len(stream) if last else (cuts[-2] if len(cuts) > 1 else 0)
        left, begin, sequence_start, at = [], 0, 0, 0
        for (doc_id, before, total, ids), end in zip(self.parts, ends.tolist()):
            place = begin
            while place < min(end, done):
                stop = min(end, cuts[at])
                for name, value in zip(out, (doc_id, before + place - begin, stop - place, ids[place - begin : stop - begin].tobytes(), total, self.sequence, place - sequence_start)):
                    out[name].append(value)
                place = stop
                if stop == cuts[at]:
                    at, sequence_start, self.sequence = at + 1, stop, self.sequence + 1
            if place < end:
                left.append((doc_id, before + place - begin, total, ids[place - begin :]))
            begin = end
        self.parts, self.held = left, len(stream) - done
        return out


def pack_documents(docs: DataFrame, ranks_path: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Every token of every document in exactly one piece of one sequence.

    A document is its token ids and then `end_id`, so NULL and empty texts are
    one token long. Returns a row for each piece: doc_id, start (tokens of the
    document before it), length, ids (binary, little-endian unsigned 32-bit),
    doc_tokens, sequence_id, and offset (its place in the sequence, without
    gaps). Sequences hold at most `length` tokens and keep the order of the rows
    in their partition; nothing is shuffled. Repeated rows are packed each on
    their own.
    """
    rank_file = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(rank_file.value, length, end_id, TaskContext.get().partitionId() << 32)
        for batch in chunks(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                packer.add(doc_id, text)
                if packer.held >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_pydict(packer.cut(last=False), schema)
        yield pa.RecordBatch.from_pydict(packer.cut(last=True), schema)

    rows = id_and_text(docs)
    id_type = rows.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(id_type)), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])
    return rows.mapInArrow(pack, f"doc_id {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
