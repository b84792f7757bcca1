"""Trie of the turns with which conversations begin.

Every distinct beginning of a conversation is a node. Conversations are sorted by
the digests of their turns, so that those with a common beginning stand together
and neighbours tell how deep they agree. A union-find over these agreements, the
deepest first, joins ever larger components, and each join makes a branching node
or adds a child to one.

The sorted table lies in many partitions. For its neighbours, a partition shrinks
to the few components that hang on the path of its first and of its last
conversation. The driver joins these shrunken forests along the boundaries and
hands each partition what lies to its left and right, so that nodes which cross
boundaries come out whole. It sees two conversations a partition and one component
for each branching node on their paths, never all conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import stored
from kiln.session import checkpoint_root

#: Bytes of a turn's digest.
DIGEST = 16
#: Turns that one task sorts and joins on average.
TASK_TURNS = 500_000
#: Rows of an output batch, about.
BATCH_ROWS = 20_000
#: Digest of the empty list, for nodes at which no conversation ends.
NO_ENDS = hashlib.sha256().hexdigest()

DISTINCT = "part int, key binary, sums binary, conv_id long, copies long, ends string"
NODES = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


class Component(NamedTuple):
    """Neighbouring conversations that have their first ``top`` turns in common."""

    top: int
    children: int
    convs: int
    least: int
    leaves: int
    #: Bytes that each conversation shares with the one before it.
    shared: int


class Edge(NamedTuple):
    """The turns that two neighbours have in common, and their bytes."""

    depth: int
    shared: int


class Node(NamedTuple):
    first: int
    component: Component
    parent: int | None


def _joined(a: Component, b: Component, edge: Edge) -> Component:
    ends_above = a.top == edge.depth and not a.children  # its last turn was no leaf after all
    return Component(
        edge.depth,
        sum(c.children if c.top == edge.depth else 1 for c in (a, b)),
        a.convs + b.convs,
        min(a.least, b.least),
        a.leaves + b.leaves - ends_above,
        a.shared + b.shared + edge.shared,
    )


def _forest(parts: list[Component], edges: list[Edge]) -> list[Node]:
    """Join ``parts`` along their ``edges``, the deepest first; the last node without a parent is the whole."""
    leader = list(range(len(parts)))
    top_node = list(range(len(parts)))  # by leader, the leftmost part
    first, component, parent = list(range(len(parts))), list(parts), [None] * len(parts)
    for right in sorted(range(1, len(parts)), key=lambda i: -edges[i - 1].depth):
        left = right - 1
        while leader[left] != left:
            leader[left] = leader[leader[left]]
            left = leader[left]
        edge, a, b = edges[right - 1], top_node[left], top_node[right]
        whole = _joined(component[a], component[b], edge)
        if component[a].top > edge.depth:
            parent[a] = len(parent)
            top_node[left] = len(parent)
            first.append(left)
            component.append(whole)
            parent.append(None)
        else:
            component[a] = whole
        parent[b] = top_node[left]
        leader[right] = left
    return [Node(*node) for node in zip(first, component, parent)]


def _shrunk(parts: list[Component], edges: list[Edge], left: bool, right: bool) -> tuple[list[Component], list[Edge]]:
    """What neighbours on the ``left`` or ``right`` need to know: one component between each two new least depths, seen from there."""
    found = set()
    for order in [range(len(edges))] * left + [range(len(edges) - 1, -1, -1)] * right:
        least = float("inf")
        for i in order:
            if edges[i].depth < least:
                found.add(i)
                least = edges[i].depth
    cuts = sorted(found)
    bounds = [0, *(i + 1 for i in cuts), len(parts)]
    groups = [_forest(parts[a:b], edges[a : b - 1]) for a, b in pairwise(bounds)]
    return [next(n.component for n in group if n.parent is None) for group in groups], [edges[i] for i in cuts]


def _edge(key: bytes, sums: np.ndarray, following: bytes) -> Edge:
    n = min(len(key), len(following)) // DIGEST * DIGEST
    if key[:DIGEST] != following[:DIGEST] or not n:
        return Edge(0, 0)
    other = np.flatnonzero(np.frombuffer(key[:n], np.uint64) != np.frombuffer(following[:n], np.uint64))
    depth = int(other[0]) * 8 // DIGEST if len(other) else n // DIGEST
    return Edge(depth, int(sums[depth]))


def _without_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for equal conversations, which follow each other; their ids go into a digest one by one."""
    names = [field.split()[0] for field in DISTINCT.split(", ")]
    types = [pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.string()]
    held, ends = None, None
    for batch in batches:
        rows = []
        columns = [batch.column(name) for name in ("part", "key", "bytes", "conv_id")]
        for i, (key, conv_id) in enumerate(zip(columns[1].to_pylist(), columns[3].to_pylist())):
            if held and held[1] == key:
                held[4] += 1
                ends.update(f",{conv_id}".encode())
                continue
            if held:
                rows.append((*held, ends.hexdigest()))
            sums = np.cumsum([0, *columns[2][i].as_py()], dtype=np.int64)
            held, ends = [columns[0][i].as_py(), key, sums.tobytes(), conv_id, 1], hashlib.sha256(str(conv_id).encode())
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((*held, ends.hexdigest()), types)], names=names)


class _Partition:
    """The distinct conversations of one partition, in order."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.sums, self.ends, self.parts, self.edges = [], [], [], []
        self.number = self.first_key = self.last_key = None
        for batch in batches:
            for row in batch.to_pylist():
                sums = np.frombuffer(row["sums"], np.int64)
                if self.parts:
                    self.edges.append(_edge(self.last_key, self.sums[-1], row["key"]))
                else:
                    self.number, self.first_key = row["part"], row["key"]
                self.last_key = row["key"]
                again = (row["copies"] - 1) * int(sums[-1])
                self.parts.append(Component(len(sums) - 1, 0, row["copies"], row["conv_id"], 1, again))
                self.sums.append(sums)
                self.ends.append(row["ends"])


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's boundary conversations and its forest as seen from both sides."""
    own = _Partition(batches)
    if own.parts:
        forest = [np.array(rows, np.int64).tobytes() for rows in _shrunk(own.parts, own.edges, left=True, right=True)]
        row = [own.number, own.first_key, own.last_key, own.sums[-1].tobytes(), *forest]
        names = ["part", "first", "last", "sums", "parts", "edges"]
        yield pa.RecordBatch.from_arrays([pa.array([v], pa.binary() if i else pa.int32()) for i, v in enumerate(row)], names=names)


OUTLINES = "part int, first binary, last binary, sums binary, parts binary, edges binary"


def _surroundings(outlines: list) -> dict[int, tuple]:
    """For each partition, the shrunken forests to its left and right, with the edges that lead to them."""

    def forest(row) -> tuple[list[Component], list[Edge]]:
        parts, edges = (np.frombuffer(row[name], np.int64) for name in ("parts", "edges"))
        return [Component(*p) for p in parts.reshape(-1, 6).tolist()], [Edge(*e) for e in edges.reshape(-1, 2).tolist()]

    outlines = sorted(outlines, key=lambda row: row["part"])
    between = [_edge(a["last"], np.frombuffer(a["sums"], np.int64), b["first"]) for a, b in pairwise(outlines)]
    left, right = [([], [])], [([], [])]
    for row, edge in zip(outlines, between):
        parts, edges = forest(row)
        parts, edges = _shrunk(left[-1][0] + parts, left[-1][1] + edges, left=False, right=True)
        left.append((parts, [*edges, edge]))
    for row, edge in zip(reversed(outlines), reversed(between)):
        parts, edges = forest(row)
        parts, edges = _shrunk(parts + right[-1][0], edges + right[-1][1], left=True, right=False)
        right.append((parts, [edge, *edges]))
    return {row["part"]: sides for row, sides in zip(outlines, zip(left, reversed(right)))}


def _nodes(batches: Iterator[pa.RecordBatch], surroundings: dict[int, tuple]) -> Iterator[pa.RecordBatch]:
    """Rows of ``NODES`` for every node whose first conversation lies in the partition."""
    own = _Partition(batches)
    if not own.parts:
        return
    (left, left_edges), (right, right_edges) = surroundings[own.number]
    forest = _forest(left + own.parts + right, left_edges + own.edges + right_edges)
    names = [field.split()[0] for field in NODES.split(", ")]
    rows, n_rows = [], 0
    for node in forest:
        i, c = node.first - len(left), node.component
        above = forest[node.parent].component if node.parent is not None else None
        start = above.top + 1 if above else 0
        if not 0 <= i < len(own.parts) or start > c.top:
            continue
        depth = np.arange(start, c.top + 1)
        ends = own.ends[i] if len(own.sums[i]) - 1 == c.top else NO_ENDS
        last = len(depth) - 1
        rows.append((
            np.full(len(depth), c.least), depth, [above.least if above else None] + [c.least] * last,
            np.full(len(depth), c.convs), np.array([1] * last + [c.children]), np.full(len(depth), c.leaves),
            c.shared - (c.convs - 1) * own.sums[i][np.maximum(depth - 1, 0)], [NO_ENDS] * last + [ends],
        ))
        n_rows += len(depth)
        if n_rows >= BATCH_ROWS:
            yield _batch(rows, names)
            rows, n_rows = [], 0
    if rows:
        yield _batch(rows, names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate(c) if isinstance(c[0], np.ndarray) else [v for part in c for v in part] for c in zip(*rows)]
    types = [pa.int64()] * 7 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns``: one row a node.

    ``turns`` has ``conv_id`` (whole numbers), ``turn``, ``role`` and ``text``;
    other columns are ignored. Turns are ordered by ``turn``, null first, and those
    with equal numbers by a digest of their content; a null role or text counts as
    empty. Rows without ``conv_id`` belong to no conversation and are left out.
    ``conversations`` may name further ids: those without turns end at the root. No
    conversations give no nodes.

    A node is the first ``depth`` turns of its ``n_convs`` conversations; ``conv_id``
    is the least of them and ``parent_conv_id`` that of the node above (null at the
    root). ``n_leaves`` and ``saved_tokens`` cover all nodes from it downwards: those
    without children, and the bytes of text that need no second pass if each node is
    read once for all its conversations. ``ends_sha256`` is the digest of the ids that
    end there, in ascending order.

    A task holds the 16-byte digests of one conversation's turns at once. Equal
    conversations pass through one task, one by one, as their digest needs them in order.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * DIGEST)
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        none = F.lit(None).cast(rows.schema["t"].dataType)
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), none))
    ordered = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    convs = stored(ordered.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("key"), "t.bytes"), "conversations")

    spark = turns.sparkSession
    checkpoint_root(spark)
    n_turns = convs.agg(F.sum(F.size("bytes"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, n_turns // TASK_TURNS + 1)
    in_order = convs.repartitionByRange(tasks, "key").sortWithinPartitions("key", "conv_id")
    # the checkpoint keeps partitions and their order, on which both passes below rely
    distinct = in_order.withColumn("part", F.spark_partition_id()).mapInArrow(_without_copies, DISTINCT).checkpoint()
    surroundings = _surroundings(distinct.mapInArrow(_outlines, OUTLINES).collect())
    return distinct.mapInArrow(lambda batches: _nodes(batches, surroundings), NODES)
