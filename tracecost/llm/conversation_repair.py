"""Repairing the turn structure of conversations with as few edits as possible.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. Each turn is kept, given another
role or deleted, and empty turns may be inserted anywhere. The edits form a
lattice: a node is a number of turns dealt with and the role that stands last in
the repaired conversation, an edge is one edit with its cost. Dijkstra's search
runs from both ends of the lattice at once. Where the two meet, every crossing
of the least total cost is finished, and of the cheapest repairs the one whose
audit (the initials of its edits in order) comes first is taken.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tracecost.llm.text import CHUNK_BYTES

WHITE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What an edit costs; a truncated turn that is not deleted costs TRUNCATED more.
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1
#: Initial of the role that a new or changed turn gets, by the initial that stands last ("" at the start).
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
FAULTS = ("blank", "duplicate", "truncated")

Node = tuple[int, str]  # turns dealt with, initial that stands last


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text), or an empty string."""
    seen: set[bytes] = set()
    faults = []
    for role, text in turns:
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        visible = text.rstrip(WHITE)
        if not visible:
            fault = "blank"
        elif digest in seen:
            fault = "duplicate"
        else:
            fault = "" if visible[-1] in ".!?" else "truncated"
        faults.append(fault)
        seen.add(digest)
    return faults


def _edits(turns: str, at: int, last: str) -> Iterator[tuple[str, int, Node]]:
    """Edits possible at a node: initial, cost and the node reached. `turns` is described at `cheapest_repair`."""
    if at < len(turns):
        yield DELETE, COST[DELETE], (at + 1, last)
        turn = turns[at]
        if turn != "x":
            more = TRUNCATED if turn.isupper() else 0
            role = turn.lower()
            if role == NEXT[last] or (role == "s" and not last):
                yield KEEP, COST[KEEP] + more, (at + 1, role)
            yield REROLE, COST[REROLE] + more, (at + 1, NEXT[last])
    yield INSERT, COST[INSERT], (at, NEXT[last])


def _edits_into(turns: str, at: int, last: str) -> Iterator[tuple[str, int, Node]]:
    """The same edits seen from the node that they reach: initial, cost and the node they come from."""
    before = [p for p in NEXT if NEXT[p] == last]
    if at:
        yield DELETE, COST[DELETE], (at - 1, last)
        turn = turns[at - 1]
        if turn != "x":
            more = TRUNCATED if turn.isupper() else 0
            if turn.lower() == last:
                for p in [""] if last == "s" else before:
                    yield KEEP, COST[KEEP] + more, (at - 1, p)
            for p in before:
                yield REROLE, COST[REROLE] + more, (at - 1, p)
    for p in before:
        yield INSERT, COST[INSERT], (at, p)


class Search:
    """One direction of the search: the least costs of nodes, settled in order of cost."""

    def __init__(self, turns: str, starts: list[Node], edits):
        self.turns, self.edits = turns, edits
        self.cost: dict[Node, int] = dict.fromkeys(starts, 0)
        self.heap = [(0, start) for start in starts]
        self.settled: set[Node] = set()

    def least(self) -> float:
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> Node | None:
        """Settle the cheapest open node, or none if it was settled before."""
        cost, node = heapq.heappop(self.heap)
        if node in self.settled:
            return None
        self.settled.add(node)
        for _, more, other in self.edits(self.turns, *node):
            if cost + more < self.cost.get(other, cost + more + 1):
                self.cost[other] = cost + more
                heapq.heappush(self.heap, (cost + more, other))
        return node


@lru_cache(maxsize=16_384)
def cheapest_repair(turns: str) -> tuple[int, str]:
    """Least cost of a repair and its audit, the first in ASCII order among the cheapest.

    `turns` has one character for each turn: its role's initial, in upper case if
    the turn is truncated, or x if it must be deleted; o stands for other roles.
    """
    ends = [(len(turns), ""), (len(turns), "a")]
    forward, reverse = Search(turns, [(0, "")], _edits), Search(turns, ends, _edits_into)
    best = float("inf")
    while forward.least() + reverse.least() <= best:  # equal sums too: other crossings of the least cost may follow
        one, other = (forward, reverse) if forward.least() <= reverse.least() else (reverse, forward)
        node = one.settle()
        if node in other.cost:
            best = min(best, one.cost[node] + other.cost[node])

    # Edits of all cheapest repairs: crossings from settled forward nodes, the way back from there, and the way on.
    following: dict[Node, list[tuple[str, Node]]] = {}
    back, on = [], []
    for node in forward.settled:
        for edit, more, reached in _edits(turns, *node):
            if reached in reverse.settled and forward.cost[node] + more + reverse.cost[reached] == best:
                following.setdefault(node, []).append((edit, reached))
                back.append(node)
                on.append(reached)
    back += [node for node in ends if node in forward.settled and forward.cost[node] == best]
    visited = set(back)
    while back:
        node = back.pop()
        for edit, more, before in _edits_into(turns, *node):
            if before in forward.settled and forward.cost[before] + more == forward.cost[node]:
                following.setdefault(before, []).append((edit, node))
                if before not in visited:
                    visited.add(before)
                    back.append(before)
    visited = set()
    while on:
        node = on.pop()
        if node in visited:
            continue
        visited.add(node)
        for edit, more, reached in _edits(turns, *node):
            if reached in reverse.settled and more + reverse.cost[reached] == reverse.cost[node]:
                following.setdefault(node, []).append((edit, reached))
                on.append(reached)

    # All beginnings of the least audit so far lead to `front`; an audit that ends there comes before longer ones.
    audit, front = [], {(0, "")}
    while not front.intersection(ends):
        edits = [pair for node in front for pair in following.get(node, ())]
        least = min(edit for edit, _ in edits)
        front = {reached for edit, reached in edits if edit == least}
        audit.append(least)
    return int(best), "".join(audit)


def apply_audit(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The repaired turns."""
    left, last, repaired = iter(turns), "", []
    for edit in audit:
        role, text = (None, "") if edit == INSERT else next(left)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES[NEXT[last]]
        last = role[:1]
        repaired.append((role, text))
    return repaired


def describe(role: str, fault: str) -> str:
    """A turn's character for `cheapest_repair`."""
    if fault in ("blank", "duplicate"):
        return "x"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
    return initial.upper() if fault else initial


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """Figures, audit and repaired turns of one conversation, given as turn number, role and text in order."""
    spoken = [(role, text) for _, role, text in turns]
    faults = find_faults(spoken)
    cost, audit = cheapest_repair("".join(describe(role, fault) for (role, _), fault in zip(spoken, faults)))
    numbers = {turn for turn, _, _ in turns if turn is not None}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in FAULTS},
        "illegal": sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(spoken, spoken[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"role": role, "text": text} for role, text in apply_audit(spoken, audit)],
    }


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation with its faults and its cheapest repair.

    `turns` has conv_id, turn, role and text; other columns are ignored. NULL
    roles and texts count as one space, so a NULL text is blank. Turns follow
    each other by number, those without one first, then by role and text; rows
    that repeat a turn are duplicates. Returns conv_id; gaps (numbers missing
    between the first and the last turn); how many turns are blank, duplicate and
    truncated (each turn counts by its first fault); illegal (neighbouring roles
    that break the order); cost; audit; and repaired, an array of (role, text).
    A NULL conv_id is a conversation of its own. Conversations are sorted inside
    partitions and handled one after the other, so a task holds one at a time.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    id_type = rows.schema["conv_id"].dataType
    figures = ("gaps", *FAULTS, "illegal", "cost")
    spoken = pa.struct([("role", pa.string()), ("text", pa.string())])
    schema = pa.schema([("conv_id", to_arrow_type(id_type)), *((name, pa.int64()) for name in figures), ("audit", pa.string()), ("repaired", pa.list_(spoken))])

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, size, done = None, [], 0, []
        for batch in batches:
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if held and conv_id != current:
                    done.append({"conv_id": current, **repair(held)})
                    held = []
                    if size > CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(done, schema)
                        done, size = [], 0
                current = conv_id
                held.append(tuple(turn))
                size += len(turn[2])
        if held:
            done.append({"conv_id": current, **repair(held)})
        yield pa.RecordBatch.from_pylist(done, schema)

    columns = ", ".join(f"{name} long" for name in figures)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(repair_all, f"conv_id {id_type.simpleString()}, {columns}, audit string, repaired array<struct<role:string,text:string>>")
