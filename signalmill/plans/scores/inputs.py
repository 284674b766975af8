"""Read the scores that external models produced for a shared set of instances."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from signalmill.sources.tables import read_table

# Default blend weight for each model.
MODEL_WEIGHTS = {"trees_a": 0.4, "trees_b": 0.4, "factors": 0.15, "network": 0.05}


def is_valid_probability() -> Column:
    """Return whether ``prob`` is non-null and within [0, 1]. The result is never null."""
    return col("prob").isNotNull() & col("prob").between(0, 1)


def read_scores(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read valid, deduplicated scores with any additional ``columns``."""
    scores = read_table(spark, data_dir, "model_scores").filter(is_valid_probability())
    return scores.select("instance_id", "model_name", "prob", *columns).distinct()


def read_labelled_scores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read valid, deduplicated scores for instances labelled 0 or 1."""
    return read_scores(spark, data_dir, "label", *columns).filter(
        col("label").isin(0, 1)
    )
