"""Shared utilities for supervised models: reproducible training sets, fitting, scoring and persistence."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, classification, regression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from signalmill.models.boosting import fit_boosted, supports_histogram_boosting
from signalmill.runtime import MAX_CONCURRENT_ACTIONS, cached, parallelism
from signalmill.sources.state import read_state, write_state

SEED = 7
MIN_PARTITION_ROWS = 25_000
MAX_PARTITION_ROWS = 1_000_000
# Fits run concurrently only while their combined row count stays within this per-core limit.
FITTED_ROWS_PER_CORE = 1_000_000


def training_set(
    rows: DataFrame,
    keys: Sequence[str],
    min_partition_rows: int = MIN_PARTITION_ROWS,
    count: int | None = None,
) -> AbstractContextManager[DataFrame]:
    """Cache rows for iterative fitting, partitioned and sorted deterministically by key.

    Spark ML samples per partition, so fixing each row's partition and position makes a fit reproducible regardless
    of the input file layout or of which partitions are recomputed. Unless ``count`` is given, the rows are counted
    first, so pass a materialized table. Use a lower ``min_partition_rows`` when each row is expensive to
    process.
    """
    return cached(
        repartition_for_training(
            rows, keys, rows.count() if count is None else count, min_partition_rows
        )
    )


def repartition_for_training(
    rows: DataFrame,
    keys: Sequence[str],
    count: int,
    min_partition_rows: int = MIN_PARTITION_ROWS,
) -> DataFrame:
    """Repartition and sort a DataFrame of ``count`` rows to match the layout of :func:`training_set`."""
    usable_cores = min(
        parallelism(rows.sparkSession), math.ceil(count / min_partition_rows)
    )
    num_partitions = max(1, usable_cores, math.ceil(count / MAX_PARTITION_ROWS))
    return rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def max_parallel_fits(spark: SparkSession, rows: int) -> int:
    """Return how many models to fit concurrently when each has ``rows`` training rows.

    Spark ML caches a copy of the rows for every running fit and rereads it on each iteration. Small fits need
    concurrency to keep the cores busy, while large ones would only evict each other's cached data.
    """
    return max(
        1,
        min(
            MAX_CONCURRENT_ACTIONS,
            FITTED_ROWS_PER_CORE * parallelism(spark) // max(rows, 1),
        ),
    )


def _with_tree_compatible_metadata(training: DataFrame, rows: int) -> DataFrame:
    """Clear the feature metadata if a categorical feature has more levels than there are rows.

    Spark's trees reject such features. Without the metadata, they treat the category codes as numeric.
    """
    nominal_attrs = (
        training.schema["features"]
        .metadata.get("ml_attr", {})
        .get("attrs", {})
        .get("nominal", [])
    )
    return (
        training.withMetadata("features", {})
        if any(attr["num_vals"] > rows for attr in nominal_attrs)
        else training
    )


@dataclass(frozen=True)
class Predictor:
    """A binary classifier or a regressor over ``features``.

    If the training set is empty or has a single label value, no model is fitted and ``constant`` (the mean label,
    when there is one) is predicted instead.
    """

    model: Model | None
    constant: float | None

    @classmethod
    def fit(
        cls, estimator: Estimator, training: DataFrame, if_empty: float | None = 0.5
    ) -> "Predictor":
        """Fit on the ``features`` and ``label`` columns."""
        min_label, max_label, mean_label, row_count = training.agg(
            F.min("label"), F.max("label"), avg("label"), F.count("*")
        ).first()
        if min_label != max_label and supports_histogram_boosting(
            estimator, training, row_count
        ):
            return cls(fit_boosted(estimator, training), mean_label)
        model = (
            estimator.copy().fit(_with_tree_compatible_metadata(training, row_count))
            if min_label != max_label
            else None
        )
        return cls(model, if_empty if mean_label is None else mean_label)

    @property
    def losses(self) -> list[float]:
        """The objective value per iteration. Empty if the model has no training summary, as after loading."""
        if not getattr(self.model, "hasSummary", False):
            return []
        summary = self.model.summary
        return list((summary() if callable(summary) else summary).objectiveHistory)

    def score(self, rows: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the probability of label 1, or the predicted value for a regressor."""
        model = self.model
        if model is None:
            return rows.withColumn(name, lit(self.constant).cast("double"))
        if not model.hasParam("probabilityCol"):
            return model.transform(rows, {model.predictionCol: name})
        scored_df = model.transform(
            rows,
            {
                model.probabilityCol: name,
                model.predictionCol: "",
                model.rawPredictionCol: "",
            },
        )
        return scored_df.withColumn(name, vector_to_array(name)[1])

    def save(self, path: str) -> None:
        """Save the model in Spark ML format, along with its class name and the fallback constant."""
        write_state(
            path,
            {
                "kind": self.model and type(self.model).__name__,
                "constant": self.constant,
            },
        )
        if self.model:
            self.model.save(f"{path}/model")

    @classmethod
    def load(cls, path: str) -> "Predictor":
        """Load a predictor written by :meth:`save`."""
        state = read_state(path)
        model_cls = state["kind"] and (
            getattr(classification, state["kind"], None)
            or getattr(regression, state["kind"])
        )
        return cls(model_cls and model_cls.load(f"{path}/model"), state["constant"])
