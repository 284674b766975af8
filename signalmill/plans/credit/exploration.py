"""Exploratory analysis of the loan table: column profiling, correlations and outlier detection."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, nullif

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import finite_or_null, fill_null
from signalmill.operators.correlation import pairwise_correlations
from signalmill.operators.outliers import flag_multivariate_outliers, flag_outliers
from signalmill.operators.profiling import summarise_columns, profile_value_kinds
from signalmill.operators.reshape import melt_numeric_columns
from signalmill.plans.credit.inputs import (
    BUREAU_FEATURES,
    NO_RECORD,
    NUMERIC_FEATURES,
    SIMILARITY_FEATURES,
    TEXT_FEATURES,
    read_loans,
)
from signalmill.runtime import create_local_dataframe, ensure_parallelism
from signalmill.sources.workspace import Workspace


def column_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each column, infer its role and usability as a feature, and also write the summary as CSV."""
    summary = summarise_columns(read_loans(spark, data_dir))
    Workspace.open(spark, "column_summary", output_dir).csv(
        "summary", summary.coalesce(1)
    )
    return summary


def value_kind_profile(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (*TEXT_FEATURES, "contact"),
) -> DataFrame:
    """Profile text columns by value type (date, number, phone, email, etc.) to detect misused fields."""
    return profile_value_kinds(read_loans(spark, data_dir), columns)


def correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("target", "weblog_4", *NUMERIC_FEATURES),
) -> DataFrame:
    """Compute Pearson and Spearman correlations for each column pair, using pairwise-complete rows."""
    names = sorted(columns)
    values = array(*[finite_or_null(col(name).cast("double")) for name in names]).alias(
        "values"
    )
    loans = ensure_parallelism(read_loans(spark, data_dir), "loan_id").select(
        "loan_id", values
    )
    correlations = pairwise_correlations(loans, "loan_id", "values", names)
    all_pairs = create_local_dataframe(
        spark, combinations(names, 2), "a string, b string"
    ).join(correlations, ["a", "b"], "left")
    return all_pairs.select(
        *alias_columns(column_a="a", column_b="b", loans=fill_null("rows", 0)),
        "pearson",
        "spearman"
    )


def outlier_flags(
    spark: SparkSession, data_dir: str, features: Sequence[str] = BUREAU_FEATURES
) -> DataFrame:
    """Flag outliers in bureau values under three common rules for comparison, excluding nulls and ``NO_RECORD``."""
    values = melt_numeric_columns(
        read_loans(spark, data_dir), features, keep=["loan_id"]
    )
    return flag_outliers(values.filter(col("value") != NO_RECORD))


def distant_loans(
    spark: SparkSession, data_dir: str, features: Sequence[str] = SIMILARITY_FEATURES
) -> DataFrame:
    """Flag multivariate outliers among loans that have a bureau value for every feature."""
    masked_cols = {name: nullif(name, lit(NO_RECORD)) for name in features}
    flagged = flag_multivariate_outliers(
        read_loans(spark, data_dir).withColumns(masked_cols), features
    )
    return flagged.select("loan_id", "distance", "is_outlier").dropna()
