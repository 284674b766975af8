"""Distributed random forests of arbitrary depth for binary labels, without collecting whole trees on any machine.

Spark ML builds a forest on the driver, but deep trees have about as many nodes as there are rows. Here only the
*upper trees* are shared: the nodes with too many rows for one task, which are split using histograms aggregated by
Spark. Rows are then shuffled to the *subtrees* below those nodes. Each task grows a subtree to its leaves, uses it to
score the test rows, and discards it (Panda, Herbach, Basu and Bayardo, 2009).
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    expr,
    lit,
    posexplode,
)

from signalmill.functions.columns import ColumnLike, alias_columns
from signalmill.functions.hashing import random_sort_key
from signalmill.models.blocks import unpacked
from signalmill.models.training import SEED
from signalmill.operators.linalg import (
    MAX_TILE_TASKS,
    random_bits,
    to_matrix,
    to_vectors,
)
from signalmill.operators.quantiles import value_distribution
from signalmill.runtime import parallelism
from signalmill.sources.storage import materialize, scratch_tables

NUM_BINS = 32
# Nodes with more bootstrap samples than this are split in a distributed pass.
BRANCH_ROWS = 500_000
# Approximate number of (row, tree) pairs that each task processes sequentially.
ROW_VISITS_PER_TASK = 8_000_000
# Votes are summed as fixed-point integers at this scale, so the result does not depend on summation order.
_VOTE_SCALE = 2**40
# Minimum relative impurity decrease for a split, large enough to rule out rounding error.
_MIN_GAIN = 1e-9
_POISSON_CDF = np.cumsum(
    [2**64 / math.e / math.factorial(k) for k in range(12)]
).astype(np.uint64)
_NODE_BLOCK_SCHEMA = "node int, tested boolean, codes binary, numbers binary"

# Maps negative and positive label counts to their impurity, weighted by the total count.
type Impurity = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _gini(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
    return 2 * negatives * positives / np.maximum(negatives + positives, 1)


def _entropy(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
    total_term, *class_terms = (
        n * np.log(np.maximum(n, 1))
        for n in (negatives + positives, negatives, positives)
    )
    return total_term - sum(class_terms)


IMPURITIES = {"entropy": _entropy, "gini": _gini}


def _sample_features_and_seeds(
    seeds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split features and the two child seeds for each node seed."""
    bits = random_bits(seeds, width + 2)
    return bits[:, 2:].argsort(axis=1)[:, : math.ceil(math.sqrt(width))], bits[:, :2]


def _compute_histograms(
    codes: np.ndarray,
    rows: np.ndarray,
    marks: np.ndarray,
    nodes: np.ndarray,
    features: np.ndarray,
) -> np.ndarray:
    """Count samples by feature, node, bin and label. ``marks`` encodes each row as ``2 * bootstrap_count + label``."""
    cells = nodes * (2 * NUM_BINS) + (marks & 1)
    weights = (marks >> 1).astype(float)
    offsets = rows * codes.shape[1]
    size = len(features) * 2 * NUM_BINS
    counts = [
        np.bincount(cells + 2 * codes.take(offsets + cols.take(nodes)), weights, size)
        for cols in features.T
    ]
    return np.reshape(counts, (-1, len(features), NUM_BINS, 2))


def _find_best_splits(
    histograms: np.ndarray, impurity: Impurity
) -> tuple[np.ndarray, ...]:
    """Return each non-empty node's best feature (-1 if there is no gain), last left bin and child label counts."""
    num_nodes = histograms.shape[1]
    label_counts = histograms.reshape(-1, 2)
    cells = np.flatnonzero(label_counts[:, 0] + label_counts[:, 1] > 0)
    hist_ids = cells // NUM_BINS
    cum_counts = label_counts.take(cells, axis=0).T.cumsum(axis=1)
    end_counts = cum_counts.take(np.flatnonzero(np.diff(hist_ids, append=-1)), axis=1)
    left = cum_counts - np.pad(end_counts, [(0, 0), (1, 0)]).take(hist_ids, axis=1)
    right = end_counts.take(hist_ids, axis=1) - cum_counts
    costs = impurity(*left) + impurity(*right)
    nodes = hist_ids % num_nodes
    min_costs = np.full(num_nodes, np.inf)
    best = np.full(num_nodes, len(cells))
    np.minimum.at(min_costs, nodes, costs)
    ties = np.flatnonzero(costs == min_costs.take(nodes))
    np.minimum.at(best, nodes[ties], ties)
    left, right = left[:, best], right[:, best]
    has_gain = min_costs < impurity(*(left + right)) * (1 - _MIN_GAIN)
    return (
        np.where(has_gain, hist_ids[best] // num_nodes, -1),
        cells[best] % NUM_BINS,
        np.stack([left.T, right.T], axis=1),
    )


@dataclass(frozen=True)
class _TreeLevel:
    """The splits at one depth, with each child's positive rate (``shares``) and next split or -1 (``onward``)."""

    features: np.ndarray
    limits: np.ndarray
    shares: np.ndarray
    onward: np.ndarray

    def sides(
        self, codes: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the child that each row is routed to, as an index into ``shares`` and ``onward``."""
        return 2 * nodes + (
            codes.take(rows * codes.shape[1] + self.features.take(nodes))
            > self.limits.take(nodes)
        )


def _grow(
    codes: np.ndarray, marks: np.ndarray, seed: int, impurity: Impurity, depth: float
) -> list[_TreeLevel]:
    """Grow a subtree level by level. An unsplit node routes all rows to a left child with the same positive rate."""
    rows = np.arange(len(marks))
    nodes = np.zeros(len(marks), np.intp)
    seeds = np.array([seed], "u8")
    levels = []
    while len(rows) and len(levels) < depth:
        features, child_seeds = _sample_features_and_seeds(seeds, codes.shape[1])
        best, thresholds, counts = _find_best_splits(
            _compute_histograms(codes, rows, marks.take(rows), nodes, features),
            impurity,
        )
        is_leaf = best < 0
        thresholds[is_leaf], counts[is_leaf] = NUM_BINS, counts[is_leaf].sum(
            axis=1, keepdims=True
        )
        is_impure = (counts.all(axis=2) & ~is_leaf[:, None]).ravel()
        probs = (counts[..., 1] / counts.sum(axis=2)).ravel()
        next_nodes = np.where(is_impure, is_impure.cumsum() - 1, -1)
        levels.append(
            _TreeLevel(
                features[np.arange(len(best)), best], thresholds, probs, next_nodes
            )
        )
        nodes = next_nodes.take(levels[-1].sides(codes, rows, nodes))
        rows = rows[nodes >= 0]
        nodes = nodes[nodes >= 0]
        seeds = child_seeds.ravel()[is_impure]
    return levels


def _predict_at_depths(
    path_probs: Sequence[float],
    levels: Sequence[_TreeLevel],
    codes: np.ndarray,
    depths: Sequence[float],
) -> list:
    """Predict each row's positive-class probability at each depth limit in ``depths``, which must be ascending.

    ``path_probs`` holds the positive rates on the path from the tree root to the root of the subtree in ``levels``.
    """
    rows = np.arange(len(codes))
    nodes = np.zeros(len(codes), np.intp)
    probs = np.full(len(codes), path_probs[-1])
    votes, level_idx = [], 0
    for depth in depths:
        while (
            len(rows)
            and level_idx < len(levels)
            and len(path_probs) + level_idx <= depth
        ):
            level = levels[level_idx]
            level_idx = level_idx + 1
            children = level.sides(codes, rows, nodes)
            probs[rows], nodes = level.shares.take(children), level.onward.take(
                children
            )
            rows, nodes = rows[nodes >= 0], nodes[nodes >= 0]
        votes.append(
            np.full(len(codes), path_probs[depth])
            if depth < len(path_probs)
            else probs.copy()
        )
    return votes


@dataclass(frozen=True)
class _Node:
    """An upper-tree node. ``shares`` holds the positive rates on the path from the root to this node."""

    tree: int
    seed: int
    shares: tuple[float, ...]


@dataclass(frozen=True)
class _UpperTrees:
    """The upper ``nodes`` of all trees, roots first. ``splits`` maps a node to ``(feature, threshold, left child)``."""

    trees: int
    width: int
    nodes: list[_Node]
    splits: dict[int, tuple[int, int, int]] = field(default_factory=dict)

    def _ends(
        self, node: int, codes: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        if len(rows) and node in self.splits:
            feature, threshold, left_child = self.splits[node]
            goes_right = codes[:, feature][rows] > threshold
            yield from self._ends(left_child, codes, rows[~goes_right])
            yield from self._ends(left_child + 1, codes, rows[goes_right])
        elif len(rows):
            yield node, rows

    def route(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each upper-tree leaf with the bin codes of its rows and their ``marks`` (or keys, if unlabelled)."""
        codes = to_matrix(batch["codes"], self.width, np.uint8)
        has_labels = "label" in batch.schema.names
        for tree in range(self.trees):
            payload = batch["key"].to_numpy()
            rows = np.arange(len(batch))
            if has_labels:
                bits = random_bits(
                    payload.view("u8") ^ np.uint64(self.nodes[tree].seed), 1
                )
                weights = _POISSON_CDF.searchsorted(bits[:, 0])
                payload = (2 * weights + batch["label"].to_numpy()).astype(np.uint8)
                rows = np.flatnonzero(weights)
            for node, node_rows in self._ends(tree, codes, rows):
                yield node, codes.take(node_rows, axis=0), payload.take(node_rows)

    def draws(self, node: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the result of :func:`_sample_features_and_seeds` for one node."""
        return _sample_features_and_seeds(
            np.array([self.nodes[node].seed], "u8"), self.width
        )


def _split_large_nodes(
    upper_trees: _UpperTrees,
    large_nodes: set[int],
    training: DataFrame,
    impurity: Impurity,
) -> dict[int, float]:
    """Split ``large_nodes`` in place in one pass over the data, and return the sizes of their impure children."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for node, codes, marks in (
            leaf
            for batch in batches
            for leaf in upper_trees.route(batch)
            if leaf[0] in large_nodes
        ):
            rows = np.arange(len(marks))
            sums[node] = sums.get(node, 0) + _compute_histograms(
                codes, rows, marks, 0 * rows, upper_trees.draws(node)[0]
            )
        if sums:
            yield pa.record_batch(
                {
                    "node": pa.array(list(sums), pa.int32()),
                    "counts": [*map(bytes, sums.values())],
                }
            )

    def select_split(partials: pa.Table) -> pa.Table:
        histogram = (
            unpacked(partials, "counts")
            .reshape(len(partials), -1, 1, NUM_BINS, 2)
            .sum(axis=0)
        )
        best, threshold, counts = _find_best_splits(histogram, impurity)
        return pa.table(
            {
                "node": partials["node"][:1],
                "best": best,
                "last": threshold,
                "counts": counts.tolist(),
            }
        )

    by_node = training.mapInArrow(build_histograms, "node int, counts binary").groupBy(
        "node"
    )
    sizes = {}
    splits_df = by_node.applyInArrow(
        select_split, "node int, best bigint, last bigint, counts array<array<double>>"
    )
    for node, best, threshold, counts in sorted(
        splits_df.filter("best >= 0").collect()
    ):
        parent, ((features,), (seeds,)) = upper_trees.nodes[node], upper_trees.draws(
            node
        )
        upper_trees.splits[node] = (
            int(features[best]),
            threshold,
            len(upper_trees.nodes),
        )
        for seed, child_counts in zip(seeds.tolist(), counts):
            if all(child_counts):
                sizes[len(upper_trees.nodes)] = sum(child_counts)
            upper_trees.nodes.append(
                _Node(
                    parent.tree,
                    seed,
                    (*parent.shares, child_counts[1] / sum(child_counts)),
                )
            )
    return sizes


def _compute_tree_votes(
    training: DataFrame,
    tested: DataFrame,
    width: int,
    impurity: Impurity,
    trees: int,
    depths: Sequence[float],
) -> DataFrame:
    """Return ``(key, tree, vote_0, vote_1, ...)``: each tree's vote on each test row at the ascending ``depths``."""
    num_rows, positive_rate = training.agg(count("*"), avg("label")).first()
    seeds = random_bits(np.array([SEED]), trees)[0].tolist()
    upper_trees = _UpperTrees(
        trees,
        width,
        [_Node(tree, seed, (positive_rate,)) for tree, seed in enumerate(seeds)],
    )
    sizes, subtree_roots = dict.fromkeys(range(trees), num_rows), set()
    while sizes:
        splittable_nodes = {
            node for node in sizes if len(upper_trees.nodes[node].shares) <= depths[-1]
        }
        large_nodes = {node for node in splittable_nodes if sizes[node] > BRANCH_ROWS}
        subtree_roots |= splittable_nodes - large_nodes
        sizes = (
            _split_large_nodes(upper_trees, large_nodes, training, impurity)
            if large_nodes
            else {}
        )

    def route_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_test = "label" not in batch.schema.names
            if leaves := [
                leaf
                for leaf in upper_trees.route(batch)
                if is_test or leaf[0] in subtree_roots
            ]:
                nodes, codes, payloads = zip(*leaves)
                key_cols = {
                    "node": pa.array(nodes, pa.int32()),
                    "tested": [is_test] * len(leaves),
                }
                yield pa.record_batch(
                    {
                        **key_cols,
                        "codes": [*map(bytes, codes)],
                        "numbers": [*map(bytes, payloads)],
                    }
                )

    def fit_predict_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        subtrees = {}
        for (node_id, is_test), group in groupby(blocks, itemgetter("node", "tested")):
            node, buffers = upper_trees.nodes[node_id], map(
                itemgetter("codes", "numbers"), group
            )
            if not is_test:
                codes, marks = (
                    np.frombuffer(b"".join(chunks), np.uint8)
                    for chunks in zip(*buffers)
                )
                remaining_depth = depths[-1] + 1 - len(node.shares)
                subtrees = {
                    node_id: _grow(
                        codes.reshape(-1, width),
                        marks,
                        node.seed,
                        impurity,
                        remaining_depth,
                    )
                }
                continue
            for codes, keys in buffers:
                codes = np.frombuffer(codes, np.uint8).reshape(-1, width)
                keys = np.frombuffer(keys, np.int64)
                probs_by_depth = _predict_at_depths(
                    node.shares, subtrees.get(node_id, []), codes, depths
                )
                votes = [
                    np.rint(probs * _VOTE_SCALE).astype(np.int64)
                    for probs in probs_by_depth
                ]
                yield pa.record_batch(
                    [keys, np.full(len(keys), node.tree), *votes], output_cols
                )

    output_cols = ["key", "tree", *(f"vote_{i}" for i in range(len(depths)))]
    blocks_df = training.mapInArrow(route_rows, _NODE_BLOCK_SCHEMA).union(
        tested.mapInArrow(route_rows, _NODE_BLOCK_SCHEMA)
    )
    num_tasks = max(
        parallelism(training.sparkSession),
        math.ceil(trees * num_rows / ROW_VISITS_PER_TASK),
    )
    partitioned_df = blocks_df.repartitionById(
        min(num_tasks, len(upper_trees.nodes), MAX_TILE_TASKS), "node"
    )
    return partitioned_df.sortWithinPartitions("node", "tested").mapInArrow(
        fit_predict_subtrees, ", ".join(f"{name} bigint" for name in output_cols)
    )


def _edges(training: DataFrame) -> list[np.ndarray]:
    """Return each feature's bin edges: midpoints between its distinct values, or between quantile bins if too many."""
    values_df = training.select(
        posexplode(vector_to_array("features")).alias("feature", "value")
    )
    bin_id = expr(
        f"if(`distinct` <= {NUM_BINS}, position, (2 * before + count) * {NUM_BINS} div (2 * total))"
    )
    bins_df = (
        value_distribution(values_df)
        .groupBy("feature", bin_id)
        .agg(*alias_columns(low=F.min("value"), high=F.max("value")))
    )
    by_feature = groupby(
        sorted(bins_df.select("feature", "low", "high").collect()), itemgetter(0)
    )
    return [
        np.array([lower.high / 2 + upper.low / 2 for lower, upper in pairwise(bins)])
        for _, bins in by_feature
    ]


def fit_predict_forests(
    training: DataFrame,
    tested: DataFrame,
    key: str,
    settings: Sequence[tuple[str, int, int | None]],
) -> DataFrame:
    """Fit one forest per ``(impurity, trees, max depth)`` setting and return ``(key, probs)`` for each test row.

    ``probs`` holds each forest's probability of label 1. Both inputs must be materialized and have ``features`` and a
    unique bigint ``key``; ``training`` must not be empty. Each tree is trained on a Poisson bootstrap of all training
    rows, and each node considers ``sqrt(width)`` random features.

    Sampling depends only on the tree index, the node's path and the row key. A forest therefore equals the first trees
    of any larger forest, truncated at its max depth, so one fit covers all settings with the same impurity.
    """
    if not all(
        impurity in IMPURITIES and trees > 0 and (depth or 1) > 0
        for impurity, trees, depth in settings
    ):
        raise ValueError(
            f"a forest needs one of {sorted(IMPURITIES)}, and positive numbers of trees and levels"
        )
    spark = training.sparkSession
    bin_edges = _edges(training)
    settings = [
        (impurity, trees, depth or math.inf) for impurity, trees, depth in settings
    ]
    depths = sorted({depth for *_, depth in settings})
    max_trees = {name: trees for name, trees, _ in sorted(settings)}

    @arrow_udf("array<tinyint>")
    def bin_features(vectors: pa.Array) -> pa.Array:
        columns = [
            edges.searchsorted(values)
            for edges, values in zip(bin_edges, to_matrix(vectors, len(bin_edges)).T)
        ]
        return to_vectors(np.column_stack(columns).astype(np.int8))

    with scratch_tables(spark) as store:

        def bin_and_repartition(rows: DataFrame, **columns: ColumnLike) -> DataFrame:
            num_tasks = min(
                math.ceil(
                    max(max_trees.values()) * max(rows.count(), 1) / ROW_VISITS_PER_TASK
                ),
                MAX_TILE_TASKS,
            )
            binned_df = store(
                rows.select(
                    *alias_columns(
                        **columns, codes=bin_features(vector_to_array("features"))
                    )
                )
            )
            return binned_df.repartition(num_tasks, "key")

        train_df = bin_and_repartition(
            training,
            key=random_sort_key("bootstrap", key),
            label=col("label").cast("int"),
        )
        test_df = bin_and_repartition(tested, key=col(key).cast("bigint"))
        vote_dfs = [
            _compute_tree_votes(
                train_df, test_df, len(bin_edges), IMPURITIES[name], trees, depths
            ).withColumn("impurity", lit(name))
            for name, trees in max_trees.items()
        ]
        mean_votes = [
            expr(
                f"sum(if(impurity = '{name}' and tree < {trees}, vote_{depths.index(depth)}, 0))"
            )
            / float(trees * _VOTE_SCALE)
            for name, trees, depth in settings
        ]
        votes_by_key = reduce(DataFrame.union, vote_dfs).groupBy(col("key").alias(key))
        return materialize(votes_by_key.agg(array(*mean_votes).alias("probs")))
