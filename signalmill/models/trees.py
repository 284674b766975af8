"""Tree models for raw tables with nulls, unseen categories and high-cardinality ids."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, isnull, xxhash64

from signalmill.functions.columns import quoted
from signalmill.functions.numeric import finite_or_null, fill_null
from signalmill.models.boosting import (
    fit_boosted_arrays,
    count_train_validation_rows,
    is_validation_row,
    supports_histogram_boosting,
    sample_for_thresholds,
)
from signalmill.models.training import (
    SEED,
    Predictor,
    repartition_for_training,
    training_set,
)
from signalmill.operators.encoding import Dictionary
from signalmill.sources.state import read_state, write_state
from signalmill.sources.storage import materialize

MAX_BINS = 64
# Replaces missing numeric values. It is below all real values, so a tree can isolate missing values with one split.
MISSING_SENTINEL = -1e30


def boosted_trees(
    trees: int, depth: int, step: float, min_leaf: int = 30, **params: object
) -> GBTClassifier:
    """Create a gradient-boosted tree classifier configured for :class:`TreeEncoder` features.

    Spark takes plain gradient steps, which are small when positives are rare, so use a large ``step`` in that case.
    """
    tree_params = {
        "maxIter": trees,
        "maxDepth": depth,
        "stepSize": step,
        "minInstancesPerNode": min_leaf,
    }
    return GBTClassifier(maxBins=MAX_BINS, seed=SEED, **tree_params).setParams(**params)


def decision_tree(depth: int, **params: object) -> DecisionTreeRegressor:
    """Create a regression tree whose prediction for a 0/1 label is the probability of 1.

    On a binary label, a regression tree chooses the same splits as Gini impurity. Spark's classifiers merge leaves
    that predict the same class, which for a rare outcome would collapse the whole tree to a constant.
    """
    return DecisionTreeRegressor(maxDepth=depth, maxBins=MAX_BINS, seed=SEED, **params)


def random_forest(
    trees: int, depth: int, min_leaf: int = 20, **params: object
) -> RandomForestRegressor:
    """Create a random forest regressor for probabilities or numeric targets; see :func:`decision_tree`."""
    tree_params = {
        "numTrees": trees,
        "maxDepth": depth,
        "minInstancesPerNode": min_leaf,
    }
    return RandomForestRegressor(maxBins=MAX_BINS, seed=SEED, **tree_params).setParams(
        **params
    )


@dataclass(frozen=True)
class TreeEncoder:
    """Builds the ``features`` column without using labels or pooling rare levels.

    Categorical levels are indexed by descending frequency; null and unseen values map to 0. The index is written in
    base ``radix``, and each digit becomes a nominal feature. A column with fewer than ``radix`` levels produces a
    single feature. For higher cardinalities, a tree can still isolate any level with one split per digit. The
    estimator needs at least ``radix`` bins.

    Nominal splits over many rare levels can overfit. The index of a ``ranked`` column is therefore used as a single
    numeric feature, which trees can only split into more and less frequent levels.
    """

    numeric: list[str]
    levels: Dictionary | None = None
    radix: int = MAX_BINS
    ranked: Sequence[str] = ()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        categorical: Sequence[str],
        numeric: Sequence[str],
        radix: int = MAX_BINS,
        ranked: Sequence[str] = (),
    ) -> "TreeEncoder":
        """Index all levels of the categorical and ranked columns. They stay in a table, so any cardinality works."""
        indexed_cols = [*categorical, *ranked]
        return cls(
            list(numeric),
            Dictionary.by_frequency(df, indexed_cols) if indexed_cols else None,
            radix,
            list(ranked),
        )

    @property
    def _digits(self) -> list[tuple[str, int, int]]:
        """The source column, place value and cardinality of each categorical feature."""
        return [
            (
                column,
                self.radix**position,
                max(2, min(size // self.radix**position + 1, self.radix)),
            )
            for column, size in (self.levels.sizes if self.levels else {}).items()
            for position in range(size.bit_length() + 1)
            if column not in self.ranked
            and (position == 0 or self.radix**position <= size)
        ]

    @property
    def names(self) -> list[str]:
        """The source column of each feature, in vector order."""
        return [*(column for column, _, _ in self._digits), *self.ranked, *self.numeric]

    def fingerprint(self) -> Column:
        """Return a hash of the input columns. Barring collisions, rows with the same hash get the same features."""
        indexed_cols = [
            col(quoted(column)) for column in (self.levels.sizes if self.levels else ())
        ]
        input_cols = [
            *indexed_cols,
            *(col(quoted(column)).cast("float") for column in self.numeric),
        ]
        return xxhash64(*input_cols, *map(isnull, input_cols))

    def with_arrays(self, df: DataFrame) -> DataFrame:
        """Add ``features`` as a plain float array, leaving null and non-finite values unchanged."""
        encoded_df, feature_array = self._encode(df)
        return encoded_df.select(
            *map(quoted, df.columns), feature_array.alias("features")
        )

    def _encode(self, df: DataFrame) -> tuple[DataFrame, Column]:
        encoded_df = self.levels.encode(df, unseen=0) if self.levels else df
        digit_exprs = [
            f"{quoted(f'{column}_code')} div {place_value} % {self.radix}"
            for column, place_value, _ in self._digits
        ]
        numeric_exprs = map(
            quoted, [*(f"{column}_code" for column in self.ranked), *self.numeric]
        )
        return encoded_df, F.expr(
            f"array({', '.join(f'float({expr})' for expr in [*digit_exprs, *numeric_exprs])})"
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. Values are rounded to single precision so summation order cannot affect splits."""
        encoded_df, feature_array = self._encode(df)
        # A single loop over an array keeps the generated code small enough for the JVM to compile at any feature count.
        filled_array = F.transform(
            feature_array.cast("array<double>"),
            lambda x: fill_null(finite_or_null(x), MISSING_SENTINEL),
        )
        attrs = [
            {"idx": index, "name": f"{name}:{index}"}
            for index, name in enumerate(self.names)
        ]
        nominal_attrs = [
            {**attr, "num_vals": cardinality}
            for attr, (_, _, cardinality) in zip(attrs, self._digits)
        ]
        attrs_by_type = {
            "nominal": nominal_attrs,
            "numeric": attrs[len(nominal_attrs) :],
        }
        ml_attr = {
            "attrs": {
                attr_type: group for attr_type, group in attrs_by_type.items() if group
            },
            "num_attrs": len(attrs),
        }
        features = array_to_vector(filled_array).alias(
            "features", metadata={"ml_attr": ml_attr}
        )
        return encoded_df.select(*map(quoted, df.columns), features)

    def save(self, path: str) -> None:
        """Save the settings and the level dictionary."""
        settings = {"numeric": self.numeric, "radix": self.radix, "ranked": self.ranked}
        write_state(path, {**settings, "has_levels": self.levels is not None})
        if self.levels:
            self.levels.save(f"{path}/levels")

    @classmethod
    def load(cls, path: str) -> "TreeEncoder":
        """Load an encoder written by :meth:`save`."""
        state = read_state(path)
        levels = Dictionary.load(f"{path}/levels") if state.pop("has_levels") else None
        return cls(levels=levels, **state)


def _sample_feature_vectors(
    df: DataFrame,
    keys: Sequence[str],
    encoder: TreeEncoder,
    booster: GBTClassifier,
    row_count: int,
    train_count: int,
) -> DataFrame:
    """Return the ``features`` that the booster would sample for split thresholds, without building the training set.

    Only keys and fingerprints are shuffled into training order, and only the sampled rows are vectorized.
    """
    hashed_df = df.withColumn("_print", encoder.fingerprint()).filter(
        ~is_validation_row(booster)
    )
    fingerprints_df = repartition_for_training(
        hashed_df.select(*keys, "_print"), keys, row_count
    ).select("_print")
    sample_df = materialize(
        sample_for_thresholds(booster, fingerprints_df, train_count)
    )
    matched_df = hashed_df.join(broadcast(sample_df), "_print", "semi").dropDuplicates(
        ["_print"]
    )
    return encoder.transform(
        materialize(matched_df.join(broadcast(sample_df), "_print"))
    ).select("features")


@dataclass(frozen=True)
class TreeModel:
    """An encoder together with the tree model fitted on its features."""

    encoder: TreeEncoder
    predictor: Predictor

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        encoder: TreeEncoder,
        estimator: Estimator,
    ) -> "TreeModel":
        """Fit on a materialized table with a ``label`` and any weight or validation column set on the estimator."""
        extra_cols = [
            estimator.getOrDefault(param)
            for param in ("weightCol", "validationIndicatorCol")
            if estimator.hasParam(param) and estimator.isSet(param)
        ]
        encoded_df = encoder.transform(df).select(
            *keys, "features", "label", *extra_cols
        )
        min_label, max_label, mean_label, row_count = df.agg(
            F.min("label"), F.max("label"), avg("label"), count("*")
        ).first()
        use_histogram_boosting = min_label != max_label and supports_histogram_boosting(
            estimator, encoded_df, row_count
        )
        if use_histogram_boosting and (
            split_counts := count_train_validation_rows(estimator, df)
        ):
            sample_df = _sample_feature_vectors(
                df, keys, encoder, estimator, row_count, split_counts[0]
            )
            model = fit_boosted_arrays(
                estimator,
                encoder.with_arrays(df),
                sample_df,
                split_counts,
                MISSING_SENTINEL,
            )
            return cls(encoder, Predictor(model, mean_label))
        with training_set(encoded_df, keys, count=row_count) as train_df:
            return cls(encoder, Predictor.fit(estimator, train_df))

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Encode raw rows and add the model's score as ``output_col``."""
        return self.predictor.score(self.encoder.transform(df), output_col).drop(
            "features"
        )

    def importances(self) -> dict[str, float]:
        """Return impurity-based feature importances, summed by source column."""
        totals = dict.fromkeys(self.encoder.names, 0.0)
        if self.predictor.model is not None:
            for name, importance in zip(
                self.encoder.names,
                self.predictor.model.featureImportances.toArray().tolist(),
            ):
                totals[name] += importance
        return totals

    def save(self, path: str) -> None:
        """Save the encoder and the trees."""
        self.encoder.save(f"{path}/encoder")
        self.predictor.save(f"{path}/trees")

    @classmethod
    def load(cls, path: str) -> "TreeModel":
        """Load a model written by :meth:`save`."""
        return cls(TreeEncoder.load(f"{path}/encoder"), Predictor.load(f"{path}/trees"))
