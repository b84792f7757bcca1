"""Exact top-k inner-product search with ball trees.

The candidates are dealt to cells by their nearest pivot, and a cell with many rows to
several shards. A query first goes to the cell whose pivot suits it best. The k-th
score found there is shared: the query then goes only to cells whose upper bound for
the inner product reaches it. In either pass a task builds the ball tree of a shard
once, and the queries sent there stream through it in blocks. Nodes are visited in the
order of their upper bounds, and a query leaves a branch as soon as the bound falls
below its current k-th score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import stored
from kiln.sources.tables import load_table

TOP_K = 20
#: Vector components are multiplied by this and rounded down.
SCALE = 64
QUERY_STRIDE = 20
#: Candidates in a shard (about), queries in a block, and candidates in a tree's leaf.
SHARD_ROWS = 16_384
QUERY_BLOCK = 2_048
LEAF_ROWS = 256
#: Most cells; their pivots and radii are sent to every task.
MAX_CELLS = 1_024
#: Rounding allowed for when a bound is compared with a score.
SLACK = 1e-9


class Best:
    """The k best scores and ids of every query of a block, best first; ties to the smaller id."""

    def __init__(self, query_ids: np.ndarray, floors: np.ndarray, k: int):
        self.query_ids, self.k = query_ids, k
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.ids = np.full((len(query_ids), k), np.iinfo(np.int64).max)
        self.floors = floors.copy()  # no score below a query's floor can be among its best

    def offer(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores[ids[None, :] == self.query_ids[rows, None]] = -np.inf
        hopeful = (scores >= self.floors[rows, None]).any(axis=1)
        rows, scores = rows[hopeful], scores[hopeful]
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        all_ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        order = np.lexsort((all_ids, -scores), axis=1)[:, : self.k]
        self.scores[rows] = np.take_along_axis(scores, order, axis=1)
        self.ids[rows] = np.take_along_axis(all_ids, order, axis=1)
        self.floors[rows] = np.maximum(self.floors[rows], self.scores[rows, -1])


def upper_bounds(queries: np.ndarray, norms: np.ndarray, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """For every query and ball, a number that no inner product with a vector of the ball exceeds."""
    reach = np.sqrt((centres**2).sum(axis=1)) + radii
    return queries @ centres.T + norms[:, None] * radii + SLACK * (1 + norms[:, None] * reach)


class BallTree:
    """Balls around halves of halves of the vectors, down to leaves of ``LEAF_ROWS``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.centre = vectors.mean(axis=0)
        self.radius = math.sqrt(((vectors - self.centre) ** 2).sum(axis=1).max())
        self.vectors, self.ids, self.children = vectors, ids, []
        if len(ids) > LEAF_ROWS and self.radius > 0:
            widest = vectors[:, np.argmax(vectors.max(axis=0) - vectors.min(axis=0))]
            order, half = np.argsort(widest, kind="stable"), len(ids) // 2
            self.children = [BallTree(vectors[part], ids[part]) for part in (order[:half], order[half:])]

    def bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """No vector of this ball has a larger inner product with the query."""
        return upper_bounds(queries, norms, self.centre[None], np.array([self.radius]))[:, 0]

    def search(self, queries: np.ndarray, norms: np.ndarray, rows: np.ndarray, best: Best) -> None:
        if not self.children:
            for i in range(0, len(self.ids), LEAF_ROWS):  # copies of one vector stay in one ball
                part = slice(i, i + LEAF_ROWS)
                best.offer(rows, queries[rows] @ self.vectors[part].T, self.ids[part])
            return
        bounds = [child.bounds(queries[rows], norms[rows]) for child in self.children]
        for i in sorted((0, 1), key=lambda i: -bounds[i].mean()):
            hopeful = rows[bounds[i] >= best.floors[rows]]
            if len(hopeful):
                self.children[i].search(queries, norms, hopeful, best)


def _matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    lists = table.column("vector")
    flat = (lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists).flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _in_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``id`` and ``vector`` with the nearest pivot as ``cell`` and its ``distance``."""
    half_squares = (pivots**2).sum(axis=1) / 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = _matrix(batch)
                cell = np.argmax(own @ pivots.T - half_squares, axis=1)
                distance = np.sqrt(((own - pivots[cell]) ** 2).sum(axis=1))
                columns = [*batch.columns, pa.array(cell, pa.int32()), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "vector", "cell", "distance"])

    return vectors.select("id", "vector").mapInArrow(run, "id bigint, vector array<double>, cell int, distance double")


def _best_cells(queries: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``id``, ``vector`` and, as ``home``, the number of the pivot with the largest inner product."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home = np.argmax(_matrix(batch) @ pivots.T, axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home, pa.int32())], names=["id", "vector", "home"])

    return queries.select("id", "vector").mapInArrow(run, "id bigint, vector array<double>, home int")


def _other_cells(queries: DataFrame, pivots: np.ndarray, radii: np.ndarray) -> DataFrame:
    """A row with ``cell`` for every other cell whose bound reaches the query's ``floor``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, QUERY_BLOCK):
                batch = whole.slice(start, QUERY_BLOCK)
                vectors = _matrix(batch)
                bounds = upper_bounds(vectors, np.sqrt((vectors**2).sum(axis=1)), pivots, radii)
                hopeful = bounds >= batch.column("floor").to_numpy()[:, None]
                hopeful[np.arange(len(vectors)), batch.column("home").to_numpy()] = False
                cells = pa.array([np.flatnonzero(row) for row in hopeful], pa.list_(pa.int32()))
                columns = [batch.column(n) for n in ("id", "vector", "floor")]
                yield pa.RecordBatch.from_arrays([*columns, cells], names=["id", "vector", "floor", "cells"])

    sent = queries.mapInArrow(run, "id bigint, vector array<double>, floor double, cells array<int>")
    return sent.select("id", "vector", "floor", F.explode("cells").alias("cell"))


def _search(queries: DataFrame, candidates: DataFrame, shards: list[int], k: int) -> DataFrame:
    """The best ``k`` of each shard of a query's ``cell``; ``shards`` counts those of every cell."""
    count = F.element_at(F.lit(shards), F.col("cell") + 1)
    # rows are dealt by number, so that copies of one vector or id spread too
    offered = candidates.withColumn("shard", F.pmod(F.monotonically_increasing_id(), count).cast("int"))
    asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), count - 1)))
    columns = ["cell", "shard", "asked", "id", "vector", "floor"]
    rows = offered.withColumns({"asked": F.lit(False), "floor": F.lit(0.0)}).select(columns)
    rows = rows.union(asked.withColumn("asked", F.lit(True)).select(columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, tree = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(n).to_numpy(zero_copy_only=False).astype(np.int64) for n in columns[:3]], axis=1)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in zip([0, *edges], [*edges, len(keys)]):
                if start == end:
                    continue
                part, (*shard, is_asked) = batch.slice(start, end - start), keys[start]
                if shard != current:
                    current, held, tree = shard, [], None
                if not is_asked:
                    held.append(part)
                    continue
                if held:
                    table = pa.Table.from_batches(held)
                    tree, held = BallTree(_matrix(table), table.column("id").to_numpy()), []
                for at in range(0, part.num_rows if tree else 0, QUERY_BLOCK):
                    yield _best_of(tree, part.slice(at, QUERY_BLOCK), k)

    schema = "query_id bigint, vec_id bigint, score bigint"
    return rows.repartition("cell", "shard").sortWithinPartitions(*columns[:3]).mapInArrow(run, schema)


def _best_of(tree: BallTree, asked: pa.RecordBatch, k: int) -> pa.RecordBatch:
    query_ids, queries = asked.column("id").to_numpy(), _matrix(asked)
    best = Best(query_ids, asked.column("floor").to_numpy(), k)
    tree.search(queries, np.sqrt((queries**2).sum(axis=1)), np.arange(len(queries)), best)
    full = np.isfinite(best.scores)
    found = [np.broadcast_to(query_ids[:, None], full.shape)[full], best.ids[full], best.scores[full].astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(f) for f in found], names=["query_id", "vec_id", "score"])


def nearest(queries: DataFrame, candidates: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query.

    Both inputs have ``id`` (long, not null) and ``vector`` (array of double
    holding whole numbers, all of one length). Scores are exact below 2**53.
    A candidate with the query's own id is left out; ties go to the smaller id.
    Repeated queries count once, repeated candidates each time. Columns:
    ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``. Empty inputs give no
    rows.
    """
    wanted = min(MAX_CELLS, math.ceil(candidates.count() / SHARD_ROWS))
    chosen = candidates.orderBy(F.xxhash64("id"), "id").limit(wanted).select("vector").collect()
    if not chosen:
        return queries.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    pivots = np.unique(np.array([r.vector for r in chosen]), axis=0)
    dealt = stored(_in_cells(candidates, pivots), "cells")
    cells = dealt.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).orderBy("cell").collect()
    shards, radii = [0] * len(pivots), np.full(len(pivots), -np.inf)
    for cell in cells:
        shards[cell.cell], radii[cell.cell] = math.ceil(cell.n / SHARD_ROWS), cell.radius

    unknown = F.lit(float("-inf"))
    queries = stored(_best_cells(queries.dropDuplicates(["id"]), pivots), "queries")
    at_home = queries.select("id", "vector", unknown.alias("floor"), F.col("home").alias("cell"))
    found = stored(_search(at_home, dealt, shards, k), "home-cells")
    if len(pivots) > 1:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"))
        kth = found.withColumn("n", F.row_number().over(order)).where(F.col("n") == k)
        kth = kth.select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("floor"))
        informed = queries.join(kth, "id", "left").withColumn("floor", F.coalesce("floor", unknown))
        found = found.union(_search(_other_cells(informed, pivots, radii), dealt, shards, k))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, id_col: str, vector_col: str, scale: int = SCALE) -> DataFrame:
    """``id`` and ``vector`` with every component multiplied by ``scale`` and rounded down.

    Vectors that are null, hold null or non-finite components, or have another
    length than most take no part.
    """
    usable = F.expr(f"size(`{vector_col}`) > 0 and forall(`{vector_col}`, x -> x is not null and abs(x) < double('inf'))")
    vectors = table.where(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"),
        F.expr(f"transform(`{vector_col}`, x -> double(floor({scale} * double(x))))").alias("vector"),
    )
    length = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("vector") == length["n"]) if length else vectors


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors for every embedding whose id is divisible by 20."""
    vectors = whole_vectors(load_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return nearest(vectors.where(F.col("id") % QUERY_STRIDE == 0), vectors)
