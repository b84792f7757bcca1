"""One Newton-boosted model for each of very many groups of rows.

:func:`kiln.operators.newton.fit_newton` fits groups side by side, but every tree
level sends a row a group to the driver. That suits few large groups. Small ones are
fitted here each in a task, by the same rules, and all models are kept as one
table of nodes that never passes the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators import newton, saved_models
from kiln.operators.newton import GAIN_DECIMALS, Node, NewtonModel, fit_newton, leaf_values

#: A group of up to this many rows is fitted or scored in one task.
TASK_ROWS = 50_000
NODES = "tree bigint, node bigint, feature string, threshold double, value double, rows bigint, gain double"


def _best_split(r: np.ndarray, codes: np.ndarray, values: np.ndarray, feature: np.ndarray):
    """Feature, threshold and gain of a node's best split; ``codes`` are its rows' places in all features' ``values``."""
    n = np.bincount(codes.ravel(), minlength=len(values))
    sums = np.bincount(codes.ravel(), np.broadcast_to(r, codes.shape).ravel(), len(values))
    some = np.flatnonzero(n)
    f, values = feature[some], values[some]
    # every feature's sums add up to those of the node
    left, total = np.cumsum(n[some]) - f * len(r), r.sum()
    r_left = np.cumsum(sums[some]) - f * total
    at = np.flatnonzero(f[1:] == f[:-1])
    if not len(at) or r.min() == r.max():
        return None
    a, b = left[at], r_left[at]
    gain = a * (len(r) - a) / len(r) * (b / a - (total - b) / (len(r) - a)) ** 2
    best = int(np.argmax(np.round(gain, GAIN_DECIMALS)))  # the earliest feature and lowest threshold among equals
    i = at[best]
    return int(f[i]), float((values[i] + values[i + 1]) / 2), float(gain[best])


def fit_rows(x: np.ndarray, y: np.ndarray, features: list[str], n_estimators: int, rate: float, max_depth: int) -> list[Node]:
    """The nodes of one exact Newton model; ``x`` has a row for each feature, and the larger label in ``y`` counts as 1."""
    y = (y == y.max()).astype(float)
    distinct, codes = zip(*(np.unique(column, return_inverse=True) for column in x))
    sizes = [len(v) for v in distinct]
    codes = np.stack(codes) + np.cumsum([0, *sizes[:-1]])[:, None]
    values, feature = np.concatenate(distinct), np.repeat(np.arange(len(x)), sizes)
    start = math.log(y.sum() / (len(y) - y.sum()))
    nodes, margin = [Node(0, 1, None, None, start, len(y))], np.full(len(y), start)
    for tree in range(1, n_estimators + 1):
        p = 1 / (1 + np.exp(-margin))
        r, h = y - p, p * (1 - p)
        waiting = [(1, np.arange(len(y)))]
        while waiting:
            k, own = waiting.pop()
            split = _best_split(r[own], codes[:, own], values, feature) if k < 2**max_depth else None
            if split is None:
                value = newton._leaf_value(float(r[own].sum()), float(h[own].sum()))
                margin[own] += rate * value
                nodes.append(Node(tree, k, None, None, value, len(own)))
                continue
            f, threshold, gain = split
            nodes.append(Node(tree, k, features[f], threshold, None, len(own), gain))
            left = x[f][own] <= threshold
            waiting += [(2 * k, own[left]), (2 * k + 1, own[~left])]
    return nodes


def fit_groups(train: DataFrame, features: list[str], label: str, group_col: str, path: str, n_estimators: int = 100,
               learning_rate: float = 0.1, max_depth: int = 3) -> DataFrame:
    """Fit one model per group of ``train`` and save all at ``path``; every group must have two labels.

    ``NewtonModel.load`` reads them, and ``for_group`` takes one out. Returns the stored
    nodes. ``train`` is read several times, so it should be a stored table.
    """
    spark = train.sparkSession
    saved_models.begin_save(spark, path, overwrite=True)
    sizes = train.groupBy(group_col).agg(F.count("*").alias("_n"))
    large = [r[0] for r in sizes.where(F.col("_n") > TASK_ROWS).collect()]
    is_large = F.col(group_col).isin(large)
    schema = f"`{group_col}` string, {NODES}"

    def fit(table: pa.Table) -> pa.Table:
        group, y, *x = table.columns
        nodes = fit_rows(np.stack([c.to_numpy() for c in x]), y.to_numpy(), features, n_estimators, learning_rate, max_depth)
        columns = [[getattr(n, c.split()[0]) for n in nodes] for c in NODES.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.float64()]
        arrays = [pa.array([group[0].as_py()] * len(nodes), pa.string()), *map(pa.array, columns, kinds)]
        return pa.table(arrays, names=[group_col, *(c.split()[0] for c in NODES.split(", "))])

    rows = train.where(~is_large).select(group_col, *[F.col(c).cast("double") for c in (label, *features)])
    # a fit takes long for its few bytes, so the number of tasks does not follow the size
    rows = rows.repartition(8 * spark.sparkContext.defaultParallelism, group_col)
    rows.groupBy(group_col).applyInArrow(fit, schema).write.mode("overwrite").parquet(f"{path}/nodes")
    if large:
        model = fit_newton(train.where(is_large), features, label, n_estimators, learning_rate, max_depth, group_col=group_col)
        found = [(n.group, n.tree, n.node, n.feature, n.threshold, n.value, n.rows, n.gain) for n in model.nodes]
        spark.createDataFrame(found, schema).write.mode("append").parquet(f"{path}/nodes")
    nodes = spark.read.schema(schema).parquet(f"{path}/nodes")
    nodes.where("gain IS NOT NULL").select(F.col(group_col).alias("grp"), "tree", "node", "gain").write.mode("overwrite").parquet(f"{path}/gains")
    saved_models.finish_save(spark, path, NewtonModel(features, learning_rate, max_depth, group_col=group_col)._meta())
    return nodes


def predict_groups(rows: DataFrame, nodes: DataFrame, features: list[str], group_col: str, label: str, spread: Column,
                   learning_rate: float = 0.1) -> DataFrame:
    """``group_col``, ``label`` and ``prediction`` of every row, by the model of its group.

    Rows of large groups are dealt to several tasks by the hash of ``spread``, and each gets the group's model.
    """
    parts = rows.groupBy(group_col).agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("_parts"))
    dealt = rows.join(parts, group_col).select(group_col, F.pmod(F.hash(spread), "_parts").alias("_part"),
                                               F.col(label).cast("bigint").alias("label"), *[F.col(f).cast("double") for f in features])
    models = nodes.join(parts, group_col).withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts")

    def score(own: pa.Table, model: pa.Table) -> pa.Table:
        trees: dict[int, dict[int, Node]] = {}
        for n in model.to_pylist():
            trees.setdefault(n["tree"], {})[n["node"]] = Node(n["tree"], n["node"], n["feature"], n["threshold"], n["value"], n["rows"])
        columns = {f: own.column(f).to_numpy() for f in features}
        margin = np.full(own.num_rows, trees.pop(0)[1].value)
        for tree in trees.values():
            margin += learning_rate * leaf_values(tree, columns)
        return pa.table([own.column(group_col), own.column("label"), pa.array((margin > 0).astype(np.int64))], names=[group_col, "label", "prediction"])

    return dealt.groupBy(group_col, "_part").cogroup(models.groupBy(group_col, "_part")).applyInArrow(
        score, f"`{group_col}` string, label bigint, prediction bigint")
