"""k-nearest-neighbour classification and resampling for class imbalance. Samples are ``(id, vector, label)`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, zip_with

from signalmill.functions.columns import alias_columns
from signalmill.functions.hashing import random_below, random_sort_key, uniform
from signalmill.functions.numeric import indicator, int_div
from signalmill.operators.neighbours import NeighbourIndex
from signalmill.operators.ordered import number_rows
from signalmill.operators.skew import skew_join
from signalmill.sources.storage import materialize


def neighbour_votes(
    train_df: DataFrame,
    query_df: DataFrame,
    num_features: int,
    k: int,
    skip_self: bool = False,
) -> DataFrame:
    """Classify each query by majority vote of its ``k`` nearest neighbours.

    Returns ``(id, positive_votes, predicted, nearest_id, radius)`` rows.
    """
    neighbours_df = materialize(
        NeighbourIndex(train_df, num_features, k).exact(query_df, skip_self)
    )
    labels_df = train_df.select(col("id").alias("neighbour_id"), "label")
    agg_exprs = alias_columns(
        positive_votes=F.sum("label").cast("int"),
        predicted=indicator(2 * F.sum("label") > F.count("*")),
        nearest_id=min_by("neighbour_id", "rank"),
        radius=F.max("distance"),
    )
    return (
        skew_join(neighbours_df, labels_df, ["neighbour_id"])
        .groupBy("id")
        .agg(*agg_exprs)
    )


def edited_nearest_neighbours(
    df: DataFrame, num_features: int, k: int = 3
) -> DataFrame:
    """Keep samples whose label matches the majority of their ``k`` nearest neighbours (Wilson's editing rule)."""
    votes_df = neighbour_votes(df, df, num_features, k, skip_self=True)
    return df.join(
        votes_df.select("id", (1 - col("predicted")).alias("label")),
        ["id", "label"],
        "anti",
    )


def smote_oversample(
    minority_df: DataFrame, num_features: int, num_samples: int, k: int = 5
) -> DataFrame:
    """Generate ``num_samples`` synthetic ``(base_id, copy, neighbour_id, fraction, vector)`` rows with SMOTE.

    Each is interpolated at a random ``fraction`` between a base sample and one of its ``k`` nearest neighbours.
    Base samples are assigned round-robin, so their copy counts differ by at most one. The result is empty if the
    input has fewer than two samples.
    """
    samples_df = materialize(minority_df.select("id", "vector"))
    count = samples_df.count()
    neighbours_df = materialize(
        NeighbourIndex(samples_df, num_features, k)
        .exact(samples_df, skip_self=True)
        .drop("distance")
    )
    endpoints_df = skew_join(
        neighbours_df,
        samples_df.select(*alias_columns(neighbour_id="id", _end="vector")),
        ["neighbour_id"],
    )
    base_df = number_rows(
        samples_df.withColumn("_draw", random_sort_key("bases", "id")),
        [],
        ["_draw", "id"],
        "_turn",
    )
    pairs_df = base_df.join(endpoints_df, "id").withColumnRenamed("id", "base_id")
    draws_df = minority_df.sparkSession.range(
        max(num_samples, 0) if count > 1 else 0
    ).select(
        *alias_columns(
            _turn=col("id") % max(count, 1),
            copy=(int_div("id", max(count, 1)) + 1).cast("int"),
            rank=(random_below(max(min(k, count - 1), 1), "neighbour", "id") + 1).cast(
                "int"
            ),
            fraction=uniform("fraction", "id"),
        )
    )
    interpolated = zip_with(
        "vector", "_end", lambda start, end: start + col("fraction") * (end - start)
    )
    sampled_pairs_df = skew_join(draws_df, pairs_df, ["_turn", "rank"], "inner")
    return sampled_pairs_df.select(
        "base_id", "copy", "neighbour_id", "fraction", interpolated.alias("vector")
    )
