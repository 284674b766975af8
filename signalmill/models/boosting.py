"""Histogram-based gradient-boosted classification trees for millions of rows, aggregated by Spark over packed blocks.

Each level of each tree requires a full pass over the data. Rows are therefore binned once and cached at about one
byte per feature, and each pass builds histograms only for the smaller child of each split. Thresholds, splits and
early stopping match ``GBTClassifier``, and the result is a ``GBTClassificationModel``. Only tie-breaking between
splits of equal gain may differ.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched
from operator import iand

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from signalmill.functions.columns import alias_columns
from signalmill.operators.linalg import to_matrix
from signalmill.runtime import cached

# Below this row count, a pass is too short to amortise Python task startup overhead.
MIN_ROWS = 1_000_000
# A tree's leaves must fit in a 16-bit mask.
_MAX_DEPTH = 4
_MAX_BINS = 256
# Adjacent features are packed into one code as long as the product of their bin counts is within this limit.
_GROUP_CELLS = 4096
_BATCHES_PER_BLOCK = 4
_MIN_THRESHOLD_SAMPLE_SIZE = 10_000


def supports_histogram_boosting(
    booster: object, training: DataFrame, rows: int
) -> bool:
    """Return whether :func:`fit_boosted` applies: shallow trees on a large, unweighted dataset with no subsampling."""
    return (
        isinstance(booster, GBTClassifier)
        and rows >= MIN_ROWS
        and 1 <= booster.getMaxDepth() <= _MAX_DEPTH
        and booster.getMaxBins() <= _MAX_BINS
        and not booster.isSet("weightCol")
        and (booster.getFeaturesCol(), booster.getLabelCol()) == ("features", "label")
        and (booster.getSubsamplingRate(), booster.getFeatureSubsetStrategy())
        == (1, "all")
        and booster.getMinInfoGain() == booster.getMinWeightFractionPerNode() == 0
        and all(
            2 <= cardinality <= booster.getMaxBins()
            for cardinality in _get_feature_cardinalities(training).values()
        )
    )


def _get_feature_cardinalities(training: DataFrame) -> dict[int, int]:
    attrs_by_type = (
        training.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    )
    nominal = {
        attr["idx"]: attr.get("num_vals", 0)
        for attr in attrs_by_type.get("nominal", [])
    }
    return nominal | {attr["idx"]: 2 for attr in attrs_by_type.get("binary", [])}


def is_validation_row(booster: GBTClassifier) -> Column:
    """Return a column flagging the validation rows used for early stopping. Rows where it is null are ignored."""
    return (
        col(booster.getValidationIndicatorCol())
        if booster.isSet("validationIndicatorCol")
        else lit(False)
    )


def _sample_size(booster: GBTClassifier, count: int) -> int:
    return min(max(booster.getMaxBins() ** 2, _MIN_THRESHOLD_SAMPLE_SIZE), count)


def sample_for_thresholds(
    booster: GBTClassifier, train_df: DataFrame, count: int
) -> DataFrame:
    """Draw the bounded sample Spark ML would take from ``count`` rows. It depends on row positions, not column values."""
    spark, jdf = train_df.sparkSession, train_df._jdf
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        booster.getSeed()
    ).nextInt()
    sampled_rdd = jdf.javaRDD().sample(
        False, _sample_size(booster, count) / count, seed
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, jdf.schema()), spark
    )


def _compute_bin_thresholds(
    sample: np.ndarray, expected_size: int, bins: int
) -> np.ndarray:
    """Return the midpoints that split a sample into equal-frequency bins, zero-padding it to ``expected_size``."""
    nonzero = sample[sample != 0]
    values, counts = np.unique(
        np.pad(nonzero, (0, max(expected_size - len(nonzero), 0))), return_counts=True
    )
    midpoints = (values[:-1] + values[1:]) / 2
    cumulative_counts = counts.cumsum().tolist()
    selected = []
    if len(values) <= bins:
        return midpoints
    for i in range(len(midpoints)):
        target = (len(selected) + 1) * expected_size / bins
        if abs(cumulative_counts[i] - target) < abs(cumulative_counts[i + 1] - target):
            selected.append(i)
    return midpoints[selected]


@dataclass(frozen=True)
class _Bins:
    """Bin counts per feature, ``thresholds`` for continuous features, and the feature ``groups`` that share a code."""

    sizes: np.ndarray
    thresholds: dict[int, np.ndarray]
    groups: list[list[int]]

    @classmethod
    def fit(cls, sample_df: DataFrame, count: int, booster: GBTClassifier) -> "_Bins":
        """Fit bins to the ``features`` of a sample that :func:`sample_for_thresholds` drew from ``count`` rows."""
        cardinalities = _get_feature_cardinalities(sample_df)
        max_bins = min(booster.getMaxBins(), count)
        expected_size = _sample_size(booster, count)
        feature_arrays = (
            sample_df.select(vector_to_array("features")).toArrow().column(0)
        )
        columns = to_matrix(feature_arrays, len(feature_arrays[0])).T
        thresholds = {
            i: _compute_bin_thresholds(column, expected_size, max_bins)
            for i, column in enumerate(columns)
            if i not in cardinalities
        }
        sizes = np.array(
            [
                cardinalities.get(i) or len(thresholds[i]) + 1
                for i in range(len(columns))
            ]
        )
        groups = [[]]
        for feature, size in enumerate(sizes):
            if sizes[groups[-1]].prod() * size > _GROUP_CELLS:
                groups.append([])
            groups[-1].append(feature)
        return cls(sizes, thresholds, groups)

    def codes(self, matrix: np.ndarray, missing: float) -> np.ndarray:
        """Encode a feature matrix as one code per group and row, replacing non-finite values with ``missing``."""
        columns = matrix.T.astype(float, order="C")
        columns[~np.isfinite(columns)] = missing
        if not np.isfinite(columns).all():
            raise ValueError("features must be finite")
        bin_indices = [
            (
                self.thresholds[i].searchsorted(column)
                if i in self.thresholds
                else column.astype(np.intp)
            )
            for i, column in enumerate(columns)
        ]
        return np.array(
            [
                np.ravel_multi_index([bin_indices[i] for i in group], self.sizes[group])
                for group in self.groups
            ],
            "u2",
        )

    def decoded(self) -> dict[int, tuple[int, np.ndarray]]:
        """Map each feature to its group index and a lookup table from that group's codes to the feature's bins."""
        return {
            feature: (group_idx, bin_indices.ravel())
            for group_idx, group in enumerate(self.groups)
            for feature, bin_indices in zip(group, np.indices(self.sizes[group]))
        }


@dataclass(frozen=True)
class _Tree:
    """A regression tree with heap indexing: the root is 1, and node ``n`` splits into ``2n`` and ``2n + 1``.

    ``splits`` holds each internal node's feature, mask of bins that go left, and gain. ``moments`` holds the count,
    sum and sum of squares of each node's residuals.
    """

    weight: float
    moments: dict[int, np.ndarray] = field(default_factory=dict)
    splits: dict[int, tuple[int, np.ndarray, float]] = field(default_factory=dict)

    def leaves(self, node: int = 1) -> list[int]:
        """Return the leaves under a node, from left to right."""
        return (
            self.leaves(2 * node) + self.leaves(2 * node + 1)
            if node in self.splits
            else [node]
        )

    def outputs(self) -> np.ndarray:
        """Return each leaf's weighted contribution to the margin."""
        return np.array(
            [
                self.moments[leaf][1] / self.moments[leaf][0] * self.weight
                for leaf in self.leaves()
            ]
        )


def _build_leaf_masks(trees: Sequence[_Tree], bins: _Bins) -> dict[int, np.ndarray]:
    """Build a bitmask of reachable leaves per group, code and tree. ANDing a row's masks leaves exactly one bit set.

    Groups other than the first are omitted unless a tree splits on them.
    """
    bin_lookup = bins.decoded()
    leaves = [tree.leaves() for tree in trees]
    full_masks = [2 ** len(tree_leaves) - 1 for tree_leaves in leaves]
    full_masks = np.array(full_masks, np.min_scalar_type(max(full_masks, default=0)))
    used_groups = {
        0,
        *(
            bin_lookup[feature][0]
            for tree in trees
            for feature, _, _ in tree.splits.values()
        ),
    }
    leaf_masks = {
        group: np.tile(full_masks, (bins.sizes[bins.groups[group]].prod(), 1))
        for group in used_groups
    }
    for tree_idx, tree in enumerate(trees):
        for node, (feature, goes_left, _) in tree.splits.items():
            left_mask, right_mask = (
                sum(
                    2 ** leaves[tree_idx].index(leaf)
                    for leaf in tree.leaves(2 * node + side)
                )
                for side in (0, 1)
            )
            group, code_to_bin = bin_lookup[feature]
            leaf_masks[group][:, tree_idx] &= ~np.where(
                goes_left[code_to_bin], right_mask, left_mask
            ).astype(full_masks.dtype)
    return leaf_masks


def _find_leaves(leaf_masks: Mapping[int, np.ndarray], codes: np.ndarray) -> np.ndarray:
    """Return each row's leaf index in each tree, given the :func:`_build_leaf_masks` of all groups the trees use."""
    row_masks = reduce(
        iand, (masks.take(codes[group], axis=0) for group, masks in leaf_masks.items())
    )
    return np.bitwise_count(row_masks - 1).T


def _packed(rows: DataFrame, bins: _Bins, missing: float) -> DataFrame:
    """Pack rows into blocks of ``labels`` and ``codes``, keeping training and validation (``held_back``) rows separate."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(pa.concat_batches, batched(batches, _BATCHES_PER_BLOCK)):
            feature_values = batch["features"].flatten().to_numpy(zero_copy_only=False)
            codes = bins.codes(
                feature_values.reshape(len(batch), len(bins.sizes)), missing
            )
            labels, validation_flags = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("label", "held_back")
            )
            if not np.isin(labels, [0, 1]).all():
                raise ValueError("labels must be 0 or 1")
            for is_validation in np.unique(validation_flags).tolist():
                mask = validation_flags == is_validation
                packed_columns = {
                    "labels": [labels[mask].astype(bool).tobytes()],
                    "codes": [codes[:, mask].tobytes()],
                }
                yield pa.record_batch({"held_back": [is_validation], **packed_columns})

    input_df = rows.select("held_back", "features", col("label").cast("double"))
    return input_df.mapInArrow(
        pack_batches, "held_back boolean, labels binary, codes binary"
    )


def _compute_histograms(
    blocks_df: DataFrame, bins: _Bins, trees: list[_Tree], nodes: list[int]
) -> tuple[np.ndarray, float]:
    """Compute histograms for ``nodes`` of the last tree and the earlier trees' total validation loss in one pass.

    The histograms hold residual moments by node, feature and bin. Rows are first filtered to those that reach
    ``nodes``, so only those rows are scored by the earlier trees.
    """
    shape = (len(nodes), 3, len(bins.sizes), int(bins.sizes.max()))
    leaf_outputs = [tree.outputs() for tree in trees[:-1]]
    leaf_to_node_idx = np.array(
        [nodes.index(leaf) if leaf in nodes else -1 for leaf in trees[-1].leaves()]
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_masks = _build_leaf_masks(trees[:-1], bins)
        current_masks = _build_leaf_masks(trees[-1:], bins)
        loss = 0.0
        code_counts = [bins.sizes[group].prod() for group in bins.groups]
        group_histograms = [
            np.zeros((3, len(nodes) * n_codes)) for n_codes in code_counts
        ]
        for is_validation, labels, codes in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            labels = np.frombuffer(labels.as_buffer(), bool)
            codes = np.frombuffer(codes.as_buffer(), "u2").reshape(len(code_counts), -1)
            node_indices = leaf_to_node_idx.take(_find_leaves(current_masks, codes)[0])
            if node_indices.min() < 0:
                row_indices = np.flatnonzero(node_indices >= 0)
                node_indices = node_indices.take(row_indices)
                labels = labels.take(row_indices)
                codes = codes.take(row_indices, axis=1)
            signs = labels * 2.0 - 1
            margins = np.zeros(len(labels))
            for tree_outputs, leaf_indices in zip(
                leaf_outputs, _find_leaves(previous_masks, codes)
            ):
                margins += tree_outputs.take(leaf_indices)
            if is_validation.as_py():
                loss += 2 * np.logaddexp(0, -2 * signs * margins).sum()
                continue
            residuals = (
                4 * signs / (1 + np.exp(2 * signs * margins)) if leaf_outputs else signs
            )
            moment_weights = None, residuals, residuals * residuals
            for histogram, n_codes, group_codes in zip(
                group_histograms, code_counts, codes
            ):
                cell_indices = node_indices * n_codes + group_codes
                for totals, weights in zip(histogram, moment_weights):
                    totals += np.bincount(cell_indices, weights, len(totals))
        moments = np.zeros(shape)
        for feature, (group, code_to_bin) in bins.decoded().items():
            by_code = group_histograms[group].reshape(3, len(nodes), -1)
            for node_idx, moment_idx in np.ndindex(shape[:2]):
                moments[node_idx, moment_idx, feature] = np.bincount(
                    code_to_bin, by_code[moment_idx, node_idx], shape[3]
                )
        stats = np.append(moments, loss)
        yield pa.record_batch(
            {"cell": np.flatnonzero(stats), "value": stats[stats != 0]}
        )

    cell_sums = (
        blocks_df.mapInArrow(aggregate_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    stats = np.zeros(math.prod(shape) + 1)
    stats[cell_sums.column(0).to_numpy()] = cell_sums.column(1).to_numpy()
    return stats[:-1].reshape(shape), stats[-1]


def _try_split_node(
    tree: _Tree, node: int, histogram: np.ndarray, bins: _Bins, min_leaf: int
) -> bool:
    """Apply the split with the largest variance reduction, if any. Categories are ordered by mean residual."""
    counts, sums, _ = histogram
    sort_keys = np.divide(
        sums, counts, out=np.full_like(sums, np.inf), where=counts > 0
    )
    sort_keys[list(bins.thresholds)] = 0
    order = sort_keys.argsort(axis=1, kind="stable")
    left = np.take_along_axis(histogram * (counts > 0), order[None], axis=2).cumsum(
        axis=2
    )
    right = left[:, :, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[0]
            * right[0]
            * ((left[1] / left[0] - right[1] / right[0]) / (left[0] + right[0])) ** 2
        )
    gains[np.minimum(left[0], right[0]) < min_leaf] = 0
    if gains.max() <= np.finfo(float).eps:
        return False
    # Take the first gain within rounding error of the maximum, so summation order cannot change the split.
    feature, split_idx = np.argwhere(gains >= gains.max() * (1 - 1e-11))[0].tolist()
    tree.splits[node] = (
        feature,
        order[feature].argsort() <= split_idx,
        float(gains[feature, split_idx]),
    )
    tree.moments.update(
        {
            2 * node: left[:, feature, split_idx].copy(),
            2 * node + 1: right[:, feature, split_idx].copy(),
        }
    )
    return True


def _grow(
    blocks_df: DataFrame,
    bins: _Bins,
    trees: list[_Tree],
    root_histogram: np.ndarray,
    booster: GBTClassifier,
) -> None:
    """Grow the last tree level by level, using histogram subtraction (parent minus sibling) for each larger child."""
    tree, level_histograms = trees[-1], {1: root_histogram}
    tree.moments[1] = root_histogram[:, 0].sum(axis=1)
    for depth in range(1, booster.getMaxDepth() + 1):
        parents = [
            node
            for node in level_histograms
            if _try_split_node(
                tree,
                node,
                level_histograms[node],
                bins,
                booster.getMinInstancesPerNode(),
            )
        ]
        if not parents or depth == booster.getMaxDepth():
            return
        smaller_children = [
            min(2 * node, 2 * node + 1, key=lambda child: tree.moments[child][0])
            for node in parents
        ]
        child_histograms = dict(
            zip(
                smaller_children,
                _compute_histograms(
                    blocks_df.filter("not held_back"), bins, trees, smaller_children
                )[0],
            )
        )
        level_histograms = child_histograms | {
            node ^ 1: level_histograms[node // 2] - histogram
            for node, histogram in child_histograms.items()
        }


def _to_spark_model(
    spark: SparkSession, trees: list[_Tree], bins: _Bins, booster: GBTClassifier
) -> GBTClassificationModel:
    spark_pkg = spark._jvm.org.apache.spark
    n_features = len(bins.sizes)
    tree_pkg = spark_pkg.ml.tree
    tree_model_cls = spark_pkg.ml.regression.DecisionTreeRegressionModel
    variance_calculator_cls = spark_pkg.mllib.tree.impurity.VarianceCalculator
    java_double = spark._jvm.double

    def to_java_array(element_type: object, values: Sequence) -> object:
        java_array = spark.sparkContext._gateway.new_array(element_type, len(values))
        for i, value in enumerate(values):
            java_array[i] = value
        return java_array

    def build_node(tree: _Tree, node: int) -> object:
        count, total, sum_squares = moments = tree.moments[node].tolist()
        mean_and_variance = total / count, max(
            sum_squares / count - (total / count) ** 2, 0.0
        )
        impurity_stats = variance_calculator_cls(
            to_java_array(java_double, moments), round(count)
        )
        if node not in tree.splits:
            return tree_pkg.LeafNode(*mean_and_variance, impurity_stats)
        feature, goes_left, gain = tree.splits[node]
        left_bins = np.flatnonzero(goes_left)
        if feature in bins.thresholds:
            split = tree_pkg.ContinuousSplit(
                feature, float(bins.thresholds[feature][left_bins[-1]])
            )
        else:
            split = tree_pkg.CategoricalSplit(
                feature,
                to_java_array(java_double, left_bins.astype(float).tolist()),
                len(goes_left),
            )
        return tree_pkg.InternalNode(
            *mean_and_variance,
            gain,
            build_node(tree, 2 * node),
            build_node(tree, 2 * node + 1),
            split,
            impurity_stats,
        )

    java_trees = to_java_array(
        tree_model_cls,
        [
            tree_model_cls(f"tree_{tree_idx}", build_node(tree, 1), n_features)
            for tree_idx, tree in enumerate(trees)
        ],
    )
    weights = to_java_array(java_double, [tree.weight for tree in trees])
    java_model = spark_pkg.ml.classification.GBTClassificationModel(
        booster.uid, java_trees, weights, n_features, 2
    )
    return booster._copyValues(GBTClassificationModel(java_model))


def fit_boosted(booster: GBTClassifier, training: DataFrame) -> GBTClassificationModel:
    """Fit a booster that passes :func:`supports_histogram_boosting` on cached ``features`` and a 0/1 ``label``."""
    if not (row_counts := count_train_validation_rows(booster, training)):
        return booster.copy().fit(training)
    sample_df = sample_for_thresholds(
        booster,
        training.filter(~is_validation_row(booster)).select("features"),
        row_counts[0],
    )
    return fit_boosted_arrays(
        booster,
        training.withColumn("features", vector_to_array("features")),
        sample_df,
        row_counts,
    )


def count_train_validation_rows(
    booster: GBTClassifier, rows: DataFrame
) -> tuple[int, int] | None:
    """Return the training and validation row counts, or ``None`` if a set that the booster needs is empty."""
    n_train, n_validation = rows.agg(
        count_if(~is_validation_row(booster)), count_if(is_validation_row(booster))
    ).first()
    return (
        (n_train, n_validation)
        if n_train and (n_validation or not booster.isSet("validationIndicatorCol"))
        else None
    )


def fit_boosted_arrays(
    booster: GBTClassifier,
    training: DataFrame,
    sample_df: DataFrame,
    row_counts: tuple[int, int],
    missing: float = math.nan,
) -> GBTClassificationModel:
    """Fit like :func:`fit_boosted`, with ``features`` as plain arrays. The input is read once and can be in any order.

    ``sample_df`` is the output of :func:`sample_for_thresholds`, with vector features, and ``row_counts`` is the
    output of :func:`count_train_validation_rows`. Null and non-finite feature values are replaced with ``missing``,
    and raise an error if it is not given.
    """
    input_df = training.select(
        "features", "label", *alias_columns(held_back=is_validation_row(booster))
    ).dropna(subset=["held_back"])
    n_train, n_validation = row_counts
    bins = _Bins.fit(sample_df, n_train, booster)
    trees = []
    best_loss = math.inf
    with cached(_packed(input_df, bins, missing)) as blocks_df:
        while n_validation or len(trees) < booster.getMaxIter():
            candidate_trees = [*trees, _Tree(booster.getStepSize() if trees else 1.0)]
            (root_histogram,), loss = _compute_histograms(
                blocks_df, bins, candidate_trees, [1]
            )
            if n_validation and trees:
                if best_loss - loss / n_validation < booster.getValidationTol() * max(
                    loss / n_validation, 0.01
                ):
                    trees.pop()
                    break
                if len(trees) >= booster.getMaxIter():
                    break
                best_loss = loss / n_validation
            _grow(blocks_df, bins, candidate_trees, root_histogram, booster)
            trees = candidate_trees
    return _to_spark_model(training.sparkSession, trees, bins, booster)
