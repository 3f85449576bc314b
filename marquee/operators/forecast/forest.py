"""Random forest with exact splits, for training tables that fit into one task.

The genre history has a row for each genre and quarter, so every task can hold
it whole.  Tasks share the trees instead: each grows some of them on bootstrap
samples, from columns that are sorted once for each tree.  Every value between
two neighbours can be a split point.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession


class Forest(NamedTuple):
    """Trees as tables of nodes: node i has the children 2i and 2i + 1, leaves have the feature -1."""

    features: tuple[str, ...]
    nodes: pd.DataFrame


def best_split(x: np.ndarray, y: np.ndarray, order: np.ndarray, min_leaf: int) -> tuple[int, float] | None:
    """Feature and threshold that leave the least squared error; the first of equally good ones.

    ``order`` has a row for each feature: the node's rows, sorted by it.
    """
    n = order.shape[1]
    if n < 2 * min_leaf:
        return None
    values = x[order, np.arange(len(order))[:, None]]
    target = y[order] - y[order[0]].mean()  # sums of small numbers keep their digits
    left = np.cumsum(target, axis=1)[:, :-1]
    size = np.arange(1, n)
    gain = left**2 / size + (left[:, -1:] + target[:, -1:] - left) ** 2 / (n - size)
    gain[(values[:, 1:] <= values[:, :-1]) | (size < min_leaf) | (n - size < min_leaf)] = -1.0
    feature, at = np.unravel_index(gain.argmax(), gain.shape)
    if gain[feature, at] <= 1e-12 * max(1.0, (target[0] ** 2).sum()):
        return None
    low, high = values[feature, at : at + 2]
    middle = (low + high) / 2
    return int(feature), float(middle if middle < high else low)


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int, min_leaf: int) -> list[tuple[int, int, float, float]]:
    """(node, feature, threshold, value) of one regression tree; rows with x <= threshold go to the left."""
    open_nodes, nodes = [(1, np.argsort(x, axis=0, kind="stable").T)], []
    while open_nodes:
        node, order = open_nodes.pop()
        split = best_split(x, y, order, min_leaf) if node < 1 << depth else None
        feature, threshold = split or (-1, 0.0)
        nodes.append((node, feature, threshold, float(y[order[0]].mean())))
        if split:
            to_left = x[order, feature] <= threshold
            open_nodes += [(2 * node + side, order[to_left != side].reshape(len(order), -1)) for side in (0, 1)]
    return nodes


def fit_forest(train: DataFrame, features: tuple[str, ...], target: str, trees: int = 200, depth: int = 8,
               min_leaf: int = 4, seed: int = 42) -> Forest:
    """Grow ``trees`` trees on bootstrap samples, trying every feature at each split."""
    rows = train.select(*features, target).toPandas().sort_values([*features, target], ignore_index=True)
    if rows.empty:
        raise ValueError("no train rows")
    x, y = rows[list(features)].to_numpy(dtype=float), rows[target].to_numpy(dtype=float)

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree in batch["id"]:
                drawn = np.random.default_rng([seed, tree]).integers(len(y), size=len(y))
                found = pd.DataFrame(grow_tree(x[drawn], y[drawn], depth, min_leaf), columns=["node", "feature", "threshold", "value"])
                yield found.assign(tree=tree)

    spark = train.sparkSession
    numbers = spark.range(0, trees, 1, min(trees, 2 * spark.sparkContext.defaultParallelism))
    nodes = numbers.mapInPandas(grow, "tree long, node long, feature int, threshold double, value double")
    return Forest(tuple(features), nodes.toPandas())  # at most 2 ** (depth + 1) nodes for each tree


def predict_forest(rows: DataFrame, forest: Forest, out: str = "predicted_log") -> DataFrame:
    """Add the mean of all trees' predictions."""
    nodes, features = forest.nodes, list(forest.features)
    shape = (int(nodes["tree"].max()) + 1, int(nodes["node"].max()) + 1)
    feature, threshold, value = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
    at = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
    feature[at], threshold[at], value[at] = nodes["feature"], nodes["threshold"], nodes["value"]
    tree = np.arange(shape[0])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[features].to_numpy(dtype=float)
            node = np.ones((len(x), len(tree)), dtype=np.int64)
            while (inner := feature[tree, node] >= 0).any():
                right = np.take_along_axis(x, np.maximum(feature[tree, node], 0), axis=1) > threshold[tree, node]
                node = np.where(inner, 2 * node + right, node)
            yield batch.assign(**{out: value[tree, node].mean(axis=1)})

    return rows.mapInPandas(run, rows.drop(out).schema.add(out, "double"))


def forest_table(spark: SparkSession, forest: Forest) -> DataFrame:
    return spark.createDataFrame(forest.nodes, "tree long, node long, feature int, threshold double, value double")
