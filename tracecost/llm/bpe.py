"""Byte-level BPE encoding and decoding.

Text is cut into pieces the way the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

does, but without a regular expression. Each code point gets a class, each
class is a function from scanner state to scanner state, and functions compose
associatively; so the state before every code point comes from one prefix scan
over arrays, and piece boundaries follow from state and class. Every distinct
piece is merged once and cached.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tracecost.llm.text import chunks, id_and_text

#: Distinct pieces whose ids a Python worker remembers.
CACHED_PIECES = 300_000
#: Pieces above this length are merged one by one, in time that grows little faster than their length.
LONG_BYTES = 256

# Code point classes. CUT stands between two documents; SHORT and LONG are apostrophes
# that start a contraction of one or two letters, unless they continue a run of symbols.
LETTER, NUMBER, OTHER, SPACE, BLANK, SHORT, LONG, CUT = range(8)
# Scanner states: the next code point starts a piece (FRESH), a plain space was
# read (AFTER_SPACE), other white space was read (AFTER_BLANK), a run goes on, or
# one or two letters of a contraction are still to come.
FRESH, AFTER_SPACE, AFTER_BLANK, IN_LETTERS, IN_NUMBERS, IN_OTHERS, ONE_LEFT, TWO_LEFT = range(8)

WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


def _step(state: int, kind: int) -> int:
    if kind == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return FRESH if state == ONE_LEFT else ONE_LEFT
    if kind in (SHORT, LONG) and state not in (AFTER_SPACE, IN_OTHERS):
        return ONE_LEFT if kind == SHORT else TWO_LEFT
    return {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SPACE: AFTER_SPACE, BLANK: AFTER_BLANK, CUT: FRESH}.get(kind, IN_OTHERS)


def _starts(state: int, kind: int) -> bool:
    """Whether a code point that is no white space starts a piece."""
    if state in (AFTER_SPACE, ONE_LEFT, TWO_LEFT):
        return False
    run = {IN_LETTERS: (LETTER,), IN_NUMBERS: (NUMBER,), IN_OTHERS: (OTHER, SHORT, LONG)}
    return kind not in run.get(state, ())


@lru_cache(maxsize=1)
def _scanner() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of each code point, function of each class, composition table,
    function table (function, state) -> state, and piece starts by (state, class)."""
    classes = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            classes[code] = LETTER if major == "L" else NUMBER
    classes[WHITE_SPACE] = BLANK
    classes[0x20] = SPACE
    functions = [tuple(range(8))] + [tuple(_step(s, k) for s in range(8)) for k in range(8)]
    functions = list(dict.fromkeys(functions))
    of_class = [functions.index(tuple(_step(s, k) for s in range(8))) for k in range(8)]
    for f in functions:  # the list grows until it is closed under composition
        for g in functions[1:]:
            for first, then in ((f, g), (g, f)):
                both = tuple(then[s] for s in first)
                if both not in functions:
                    functions.append(both)
    number = {f: i for i, f in enumerate(functions)}
    compose = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    starts = np.array([[_starts(s, k) for k in range(8)] for s in range(8)])
    return classes, np.array(of_class, np.uint8), compose, np.array(functions, np.uint8), starts


def _scan(functions: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Inclusive prefix compositions: columns of blocks are scanned together, then the block totals."""
    n = len(functions)
    if n <= 64:
        return np.fromiter(itertools.accumulate(functions.tolist(), lambda f, g: compose[f, g]), np.uint8, n)
    width = max(64, int(n**0.5))
    table = np.zeros((-(-n // width), width), np.uint8)  # function 0 is the identity
    table.reshape(-1)[:n] = functions
    table = np.ascontiguousarray(table.T)
    flat, size = compose.reshape(-1), compose.shape[1]
    for i in range(1, width):
        table[i] = flat[table[i - 1].astype(np.intp) * size + table[i]]
    before = np.concatenate([[0], _scan(table[-1], compose)[:-1]]).astype(np.intp)
    return flat[before * size + table].T.reshape(-1)[:n]


def piece_starts(codes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Marks the code points that start a piece; `cuts` are the places of separators between texts."""
    classes, of_class, compose, functions, starts = _scanner()
    kinds = classes[codes]
    kinds[cuts] = CUT
    marks = np.flatnonzero(codes == ord("'"))
    marks = marks[~np.isin(marks, cuts)]
    ahead = np.concatenate([codes, [0, 0]])
    one, two = ahead[marks + 1], ahead[marks + 2]
    is_letter = lambda at, letters: np.isin(at, [ord(x) for x in letters])
    cut_next = np.zeros(len(codes) + 2, bool)
    cut_next[cuts] = True
    kinds[marks[is_letter(one, "stmd") & ~cut_next[marks + 1]]] = SHORT
    pair = (one == ord("r")) & (two == ord("e")) | (one == ord("v")) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    kinds[marks[pair & ~cut_next[marks + 1] & ~cut_next[marks + 2]]] = LONG
    after = functions[_scan(of_class[kinds], compose), FRESH]
    state = np.concatenate([[FRESH], after[:-1]]).astype(np.intp)
    begins = starts[state, kinds]
    # The last white space before a word stands alone or joins the word; the rest of its run is one piece.
    blank = (kinds == SPACE) | (kinds == BLANK)
    word_next = np.concatenate([~blank[1:] & (kinds[1:] != CUT), [False]])
    in_run = (state == AFTER_SPACE) | (state == AFTER_BLANK)
    return np.where(blank, ~in_run | word_next, begins)


class Pieces(dict):
    """Ids of pieces, as packed little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        self.none = len(ranks) + 1
        # Every way to join two tokens to a third, as sorted keys with the rank of the result.
        joins = {ranks[t[:i]] * self.none + ranks[t[i:]]: r for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks}
        self.keys = np.array(sorted(joins))
        self.results = np.array([joins[k] for k in self.keys.tolist()] + [self.none])

    def learn(self, pieces: list[bytes]) -> None:
        """Make the ids of these pieces known; forget older ones when there are too many."""
        new = set(pieces).difference(self)
        if not new:
            return
        if len(self) + len(new) > CACHED_PIECES:
            self.clear()
            new = set(pieces)
        short = [p for p in new if len(p) <= LONG_BYTES]
        self.update(zip(short, self._merge_together(short)))
        self.update((p, self._merge_long(p)) for p in new if len(p) > LONG_BYTES)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.none + right
        at = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[np.minimum(at, len(self.keys) - 1)] == wanted, self.results[at], self.none)

    def _merge_together(self, pieces: list[bytes]) -> list[bytes]:
        """In every round each piece merges its leftmost pair of lowest rank, until none can be merged."""
        lengths = np.array([len(p) for p in pieces])
        owner = np.repeat(np.arange(len(pieces)), lengths)
        ids = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        pair = np.full(len(ids), self.none)  # rank of each id joined with the next
        pair[:-1] = np.where(owner[1:] == owner[:-1], self._rank(ids[:-1], ids[1:]), self.none)
        done = []
        while len(ids):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            least = np.minimum.reduceat(pair, first)
            sizes = np.diff(first, append=len(ids))
            open_ = np.repeat(least < self.none, sizes)
            done.append((owner[~open_], ids[~open_]))
            merge = np.flatnonzero((pair == np.repeat(least, sizes)) & open_)
            merge = merge[np.diff(owner[merge], prepend=-1) != 0]
            ids[merge] = pair[merge]
            keep = open_
            keep[merge + 1] = False
            merge = (np.cumsum(keep) - 1)[merge]
            owner, ids, pair = owner[keep], ids[keep], pair[keep]
            for left in (merge, merge[merge > 0] - 1):
                right = np.minimum(left + 1, len(ids) - 1)
                joined = (right > left) & (owner[left] == owner[right])
                pair[left] = np.where(joined, self._rank(ids[left], ids[right]), self.none)
        if not done:
            return []
        owner, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        packed = ids[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(pieces)))).tolist()
        return [packed[a:b] for a, b in itertools.pairwise([0, *ends])]

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges with a heap over linked parts, for one piece of any length."""
        n, rank = len(piece), self.ranks.get
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        alive = bytearray(b"\1") * n
        while heap:
            _, at, end = heapq.heappop(heap)
            middle = after[at]
            if not alive[at] or middle >= n or after[middle] != end:
                continue
            alive[middle] = 0
            after[at] = end
            if end < n:
                before[end] = at
                if (r := rank(piece[at : after[end]])) is not None:
                    heapq.heappush(heap, (r, at, after[end]))
            if (left := before[at]) >= 0 and (r := rank(piece[left:end])) is not None:
                heapq.heappush(heap, (r, left, end))
        return np.array([self.ranks[piece[i : after[i]]] for i in range(n) if alive[i]], "<u4").tobytes()


class Codec:
    """Encodes texts to packed ids and back."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = Pieces(ranks)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self.lengths = np.array([len(t) for t in self.tokens])
        self.places = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(self.tokens), np.uint8)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        if not texts:
            return []
        joined = "\n".join(texts) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        cuts = np.cumsum([len(t) + 1 for t in texts]) - 1
        begins = piece_starts(codes, cuts)
        begins[cuts] = True
        width = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        place = np.cumsum(width) - width
        starts = place[begins]
        of_text = np.searchsorted(starts, place[cuts])
        data = joined.encode()
        pieces = [data[a:b] for a, b in itertools.pairwise([*starts.tolist(), len(data)])]
        self.pieces.learn(pieces)
        out, first, known = [], 0, self.pieces.__getitem__
        for last in of_text.tolist():  # the separator itself is the piece at `last`
            out.append(b"".join(map(known, pieces[first:last])))
            first = last + 1
        return out

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where the bytes of each id begin in the decoded text."""
        lengths = self.lengths[ids]
        return np.cumsum(lengths) - lengths

    def decode(self, packed: bytes) -> bytes:
        """Copies each id's bytes to its offset."""
        ids = np.frombuffer(packed, "<u4")
        lengths = self.lengths[ids]
        source = np.repeat(self.places[ids] - self.offsets(ids), lengths)
        source += np.arange(len(source))
        return self.bytes[source].tobytes()


def read_ranks(path: str) -> bytes:
    """The rank file (one base64 token and its rank a line), read once where the job is defined."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    """One codec for each rank file and Python worker."""
    return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token})


def encode_documents(docs: DataFrame, ranks_path: str, decode: bool = False) -> DataFrame:
    """Token ids of every document.

    Returns doc_id, ids (binary: little-endian unsigned 32-bit integers) and,
    with `decode`, decoded (binary: the bytes those ids stand for). NULL and
    empty texts have no ids. Rows are handled alone, so repeated rows and ids
    repeat in the result. Strings of special tokens are ordinary text.
    """
    rank_file = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file.value)
        for batch in chunks(batches):
            ids = own.encode(batch.column("text").to_pylist())
            columns = {"doc_id": batch.column("doc_id"), "ids": pa.array(ids, pa.binary())}
            if decode:
                columns["decoded"] = pa.array(map(own.decode, ids), pa.binary())
            yield pa.RecordBatch.from_pydict(columns)

    rows = id_and_text(docs)
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary" + ", decoded binary" * decode
    return rows.mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The text of every row of packed ids: doc_id and text. NULL ids give NULL text;
    bytes that are no valid UTF-8 (an id sequence cut inside a character) become U+FFFD."""
    rank_file = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(rank_file.value)
        for batch in chunks(batches, "ids"):
            texts = [None if x is None else own.decode(x).decode(errors="replace") for x in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    schema = f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, text string"
    return encoded.select("doc_id", "ids").mapInArrow(decode, schema)
