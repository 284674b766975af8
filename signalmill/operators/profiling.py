"""Column profiling: summary statistics, role inference and detection of uninformative columns."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    min_by,
    stddev_samp,
    struct,
    trim,
    when,
)
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from signalmill.functions.codes import first_matching_rule
from signalmill.functions.columns import alias_columns
from signalmill.operators.quantiles import distribution_quantiles, value_distribution
from signalmill.operators.reshape import level_counts, melt_numeric_columns
from signalmill.runtime import run_concurrently, create_local_dataframe
from signalmill.sources.storage import materialize

# Name substrings that mark a column as categorical, even if its type is numeric.
CATEGORICAL_NAME_PARTS = ("status", "category", "flag", "version")
MIN_NUMERICAL_LEVELS = 10

# Patterns for classifying free-text values, in order of precedence. Each must match the entire value, ignoring case.
VALUE_KIND_PATTERNS = {
    "date": r"\d{4}[-/]\d{1,2}[-/]\d{1,2}|\d{1,2}[-/]\d{1,2}[-/](\d{2}|\d{4})",
    "number": r"\d+|\d{1,3}(,\d{2,3})*+(\.\d+)?",
    "phone": r"1?\W*\d{3}\W*[2-9]\d{2}\W*\d{4}",
    "email": r"[\w.-]+@[\w.-]+\.[a-z]{2,5}",
    "length": r"\d+\s*(inch|inches|cm|miles|mil|mi|foot|feet|ft)",
    "ordinal": "low|medium|high|small|large|no|yes",
}

_SUMMARY_SCHEMA = """
    column_name string, present bigint, distinct_values bigint, top_count bigint, missing_share double,
    top_value string, mean double, sd double, minimum double, q1 double, median double, q3 double, maximum double,
    role string, keep boolean"""


@dataclass(frozen=True)
class ColumnProfile:
    """Exact summary statistics for one column. Null and non-finite values count as missing."""

    name: str
    present: int
    distinct_values: int
    top_count: int
    missing_share: float | None
    top_value: str | None
    mean: float | None
    sd: float | None
    minimum: float | None
    q1: float | None
    median: float | None
    q3: float | None
    maximum: float | None
    role: str

    def flaws(
        self, max_missing: float = 0.9, min_sd: float = 0.1, max_top_share: float = 0.9
    ) -> list[str]:
        """Return the reasons the column is uninformative as a feature, or an empty list if there are none."""
        if self.role in ("empty", "time"):
            return [self.role]
        checks = {
            "mostly missing": self.missing_share > max_missing,
            "nearly constant": self.sd is not None and self.sd < min_sd,
            "mostly one value": self.top_count / self.present > max_top_share,
        }
        return [reason for reason, failed in checks.items() if failed]

    def is_informative(self, **thresholds: float) -> bool:
        """Return whether the column passes all checks in :meth:`flaws`."""
        return not self.flaws(**thresholds)


def is_numerical(field: StructField, distinct_count: int) -> bool:
    """Return whether a column is fractional, or is a high-cardinality integer without an ``is_`` prefix."""
    if isinstance(field.dataType, IntegralType):
        return distinct_count >= MIN_NUMERICAL_LEVELS and not field.name.startswith(
            "is_"
        )
    return isinstance(field.dataType, FractionalType)


def infer_role(field: StructField, distinct_count: int) -> str:
    """Classify a column as ``empty``, ``time``, ``id``, ``categorical`` or ``numerical`` by name, type and cardinality."""
    if not distinct_count:
        return "empty"
    if isinstance(field.dataType, (DateType, TimestampType, TimestampNTZType)):
        return "time"
    if field.name.endswith("_id"):
        return "id"
    if field.name.startswith("is_") or any(
        part in field.name for part in CATEGORICAL_NAME_PARTS
    ):
        return "categorical"
    return "numerical" if is_numerical(field, distinct_count) else "categorical"


def profile_columns(df: DataFrame) -> list[ColumnProfile]:
    """Profile all columns in two table scans, collecting one row per column to the driver."""
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    counts_df = materialize(level_counts(df, df.columns))
    non_null_count = when(col("level").isNotNull(), col("count")).otherwise(0)

    def compute_frequencies() -> dict:
        summary_df = counts_df.groupBy("field").agg(
            F.sum(non_null_count),
            count("level"),
            F.max(non_null_count),
            F.sum(col("count") - non_null_count) / F.sum("count"),
            min_by("level", struct(-non_null_count, "level")),
        )
        return {row[0]: row[1:] for row in summary_df.collect()}

    def compute_moments() -> dict:
        if not numeric_cols:
            return {}
        agg_exprs = [agg_func("value") for agg_func in (avg, stddev_samp, F.min, F.max)]
        return {
            row[0]: row[1:]
            for row in melt_numeric_columns(df, numeric_cols)
            .groupBy("feature")
            .agg(*agg_exprs)
            .collect()
        }

    def compute_quartiles() -> dict:
        values_df = counts_df.select(
            *alias_columns(feature="field", value="number", weight="count")
        )
        return distribution_quantiles(
            value_distribution(values_df, weight="weight"), [0.25, 0.5, 0.75]
        )

    frequencies, moments, quartiles = run_concurrently(
        df.sparkSession, compute_frequencies, compute_moments, compute_quartiles
    )

    def build_profile(field: StructField) -> ColumnProfile:
        present_count, distinct_count, top_count, missing_share, top_value = (
            frequencies.get(field.name, (0, 0, 0, None, None))
        )
        mean, sd, minimum, maximum = moments.get(field.name, (None,) * 4)
        top_value = top_value if isinstance(field.dataType, StringType) else None
        numeric_stats = (
            mean,
            sd,
            minimum,
            *quartiles.get(field.name, (None,) * 3),
            maximum,
        )
        role = infer_role(field, distinct_count)
        return ColumnProfile(
            field.name,
            present_count,
            distinct_count,
            top_count,
            missing_share,
            top_value,
            *numeric_stats,
            role,
        )

    return [build_profile(field) for field in df.schema]


def summarise_columns(df: DataFrame) -> DataFrame:
    """Return the column profiles as a DataFrame, with a ``keep`` flag marking informative columns."""
    profiles = [
        (*astuple(profile), profile.is_informative()) for profile in profile_columns(df)
    ]
    return create_local_dataframe(df.sparkSession, profiles, _SUMMARY_SCHEMA)


def drop_uninformative(
    df: DataFrame, protect: Sequence[str] = (), **thresholds: float
) -> DataFrame:
    """Drop columns that fail :meth:`ColumnProfile.is_informative`, except those listed in ``protect``."""
    return df.drop(
        *[
            p.name
            for p in profile_columns(df.drop(*protect))
            if not p.is_informative(**thresholds)
        ]
    )


def profile_value_kinds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Classify the trimmed, non-empty values of string columns by pattern and count each kind.

    Returns ``(column_name, kind, value_count, share, mixed)`` rows.
    """
    values_df = df.unpivot([], list(columns), "column_name", "value").withColumn(
        "value", trim("value")
    )
    kind = first_matching_rule(
        {
            name: col("value").rlike(rf"(?i)\A({regex})\z")
            for name, regex in VALUE_KIND_PATTERNS.items()
        },
        "text",
    )
    counts_df = (
        values_df.filter(col("value") != "")
        .groupBy("column_name", kind.alias("kind"))
        .count()
    )
    window = Window.partitionBy("column_name")
    window_cols = alias_columns(
        share=col("count") / F.sum("count").over(window),
        mixed=count("*").over(window) > 1,
    )
    return counts_df.select(
        "column_name", "kind", col("count").alias("value_count"), *window_cols
    )
