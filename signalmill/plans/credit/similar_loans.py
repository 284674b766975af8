"""Nearest-neighbour resampling and classification jobs on loan feature vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import non_negative_or_null
from signalmill.operators.ordered import number_rows
from signalmill.operators.resampling import (
    edited_nearest_neighbours,
    neighbour_votes,
    smote_oversample,
)
from signalmill.operators.sampling import ClassBalance
from signalmill.plans.credit.inputs import SIMILARITY_FEATURES, read_loans
from signalmill.sources.storage import materialize


def read_loan_vectors(
    spark: SparkSession, data_dir: str, features: Sequence[str] = SIMILARITY_FEATURES
) -> DataFrame:
    """Return ``(id, vector, label)`` for loans with a non-negative value for every feature."""
    loans = read_loans(spark, data_dir).withColumns(
        {name: non_negative_or_null(name) for name in features}
    )
    vector = array(*features).cast("array<double>")
    return loans.dropna(subset=list(features)).select(
        *alias_columns(id="loan_id", vector=vector, label="target")
    )


def minority_oversampling(
    spark: SparkSession, data_dir: str, features: Sequence[str] = SIMILARITY_FEATURES
) -> DataFrame:
    """Generate enough synthetic defaults with SMOTE to match the number of repaid loans."""
    points = read_loan_vectors(spark, data_dir, features)
    balance = ClassBalance.of(points, "label")
    num_synthetic = balance.negatives - balance.positives
    synthetic = smote_oversample(
        points.filter("label = 1"), len(features), num_synthetic
    )
    return synthetic.withColumns(
        {name: col("vector")[index] for index, name in enumerate(features)}
    ).drop("vector")


def edited_oversampling(
    spark: SparkSession, data_dir: str, features: Sequence[str] = SIMILARITY_FEATURES
) -> DataFrame:
    """Balance the classes with SMOTE, then drop samples misclassified by their three nearest neighbours (SMOTE-ENN).

    This removes the noise that oversampling adds at the class boundary. Original loans have ``copy`` set to 0.
    """
    labelled = read_loan_vectors(spark, data_dir, features).filter("label in (0, 1)")
    synthetic = minority_oversampling(spark, data_dir, features)
    original_points = labelled.select(
        *alias_columns(base_id="id", copy=lit(0), label="label", vector="vector")
    )
    synthetic_points = synthetic.select(
        "base_id", "copy", *alias_columns(label=lit(1), vector=array(*features))
    )
    points = number_rows(
        materialize(original_points.unionByName(synthetic_points)),
        [],
        ["copy", "base_id"],
        "id",
    )
    resampled = edited_nearest_neighbours(materialize(points), len(features))
    feature_cols = [
        col("vector")[index].alias(name) for index, name in enumerate(features)
    ]
    return resampled.select(
        "base_id", "copy", col("label").alias("target"), *feature_cols
    )


def neighbour_vote_classifier(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = SIMILARITY_FEATURES,
    neighbours: int = 5,
) -> DataFrame:
    """Classify each unlabelled loan by majority vote of its k nearest labelled neighbours."""
    points = read_loan_vectors(spark, data_dir, features)
    votes = neighbour_votes(
        points.filter("label in (0, 1)"),
        points.filter("label is null"),
        len(features),
        neighbours,
    )
    return votes.withColumnsRenamed({"id": "loan_id", "positive_votes": "bad_votes"})
