"""Data cleaning: normalising values, imputing missing values and dropping sparse rows."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    btrim,
    coalesce,
    col,
    expr,
    lit,
    lower,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import FractionalType, NumericType, StringType

from signalmill.functions.codes import recode
from signalmill.functions.columns import ColumnLike, quoted, to_sql_double
from signalmill.functions.hashing import random_below
from signalmill.functions.numeric import clip, finite_or_null, fill_null
from signalmill.operators.encoding import Dictionary
from signalmill.operators.ordered import number_rows
from signalmill.operators.quantiles import column_medians, column_quantiles
from signalmill.operators.reshape import level_counts, melt_numeric_columns
from signalmill.operators.skew import skew_join
from signalmill.runtime import run_concurrently
from signalmill.sources.state import JsonStateMixin


def normalize_text(
    text: ColumnLike, null_values: Sequence[str] = (), strip: str = " "
) -> Column:
    """Trim the ``strip`` characters from both ends and lowercase. Results listed in ``null_values`` become null."""
    normalized = lower(btrim(text, lit(strip)))
    return (
        when(~normalized.isin(*null_values), normalized) if null_values else normalized
    )


def matching_columns(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that contain a match for the regex, for use with ``select`` and ``drop``."""
    return [column for column in df.columns if re.search(pattern, column)]


def fill_by_pattern(
    df: DataFrame, defaults: Mapping[str, object], subset: Sequence[str] | None = None
) -> DataFrame:
    """Fill missing values with the default of the first regex that matches the column's name.

    If ``subset`` is given, only those columns are considered.
    """
    subset_df = df if subset is None else df.select(*subset)
    fill_values = {
        name: value
        for pattern, value in reversed(defaults.items())
        for name in matching_columns(subset_df, pattern)
    }
    return df.withColumns(
        {
            column: fill_null(_valid_value_or_null(df, column), value)
            for column, value in fill_values.items()
        }
    )


def _valid_value_or_null(df: DataFrame, column: str) -> Column:
    return (
        finite_or_null(column)
        if isinstance(df.schema[column].dataType, FractionalType)
        else col(column)
    )


def missing_count(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the null or non-finite values in the given columns of each row."""

    def missing_indicator_sql(column: str) -> str:
        quoted_name = quoted(column)
        if isinstance(df.schema[column].dataType, FractionalType):
            return f"if(abs({quoted_name}) < double('inf'), 0, 1)"
        return f"int({quoted_name} is null)"

    return expr(" + ".join(["0", *map(missing_indicator_sql, columns)]))


def validate_same_columns(train_df: DataFrame, test_df: DataFrame) -> None:
    """Raise ``ValueError`` if column names or types differ, since a fitted transformation must apply to both."""
    mismatched = sorted(
        {name for name, _ in set(train_df.dtypes) ^ set(test_df.dtypes)}
    )
    if mismatched:
        raise ValueError(f"train and test differ in the columns {mismatched}")


@dataclass(frozen=True)
class Imputer(JsonStateMixin):
    """Imputes missing values with training statistics. Columns with no training values are not imputed."""

    fills: dict[str, float | str | None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        median: Sequence[str] = (),
        mean: Sequence[str] = (),
        mode: Sequence[str] = (),
    ) -> "Imputer":
        """Compute the exact median, mean or mode of the listed columns. Mode ties resolve to the smallest value."""

        def compute_means() -> dict:
            return (
                dict(
                    melt_numeric_columns(df, mean)
                    .groupBy("feature")
                    .avg("value")
                    .collect()
                )
                if mean
                else {}
            )

        def compute_modes() -> dict:
            if not mode:
                return {}
            most_frequent = F.min(struct(-col("count"), "number", "level")).alias(
                "best"
            )
            mode_rows = (
                level_counts(df, mode)
                .dropna(subset=["level"])
                .groupBy("field")
                .agg(most_frequent)
                .collect()
            )
            return {
                field: top.level if top.number is None else top.number
                for field, top in mode_rows
            }

        fill_values = dict.fromkeys([*median, *mean, *mode])
        for stats in run_concurrently(
            df.sparkSession,
            lambda: column_medians(df, median),
            compute_means,
            compute_modes,
        ):
            fill_values.update(stats)
        return cls(fill_values)

    def transform(self, df: DataFrame, indicators: bool = False) -> DataFrame:
        """Impute missing values, casting numeric columns to double. ``indicators`` adds a 0/1 ``<column>_missing``."""
        imputed_cols = {}
        for column, fill_value in self.fills.items():
            data_type = df.schema[column].dataType
            quoted_name = quoted(column)
            if isinstance(data_type, NumericType):
                imputed_cols[column] = expr(
                    f"if(abs(double({quoted_name})) < double('inf'), double({quoted_name}), {to_sql_double(fill_value)})"
                )
            else:
                imputed_cols[column] = coalesce(
                    quoted_name, lit(fill_value).cast(data_type)
                )
            if indicators:
                imputed_cols[f"{column}_missing"] = missing_count(df, [column])
        return df.withColumns(imputed_cols)


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute missing values in numeric columns with medians computed from the same DataFrame."""
    return Imputer.fit(df, median=columns).transform(df)


@dataclass(frozen=True)
class AutoCleaner:
    """Imputes numeric columns with medians and string columns with modes, then label-encodes the strings."""

    imputer: Imputer
    dictionary: Dictionary

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "AutoCleaner":
        """Fit fill values and dictionaries for the given numeric and string columns."""
        string_cols = [
            column
            for column in columns
            if isinstance(train_df.schema[column].dataType, StringType)
        ]
        return cls(
            *run_concurrently(
                train_df.sparkSession,
                lambda: Imputer.fit(
                    train_df,
                    median=[column for column in columns if column not in string_cols],
                    mode=string_cols,
                ),
                lambda: Dictionary.fit(train_df, string_cols, null_is_level=False),
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values, flag them in ``<column>_missing``, and add ``<column>_code`` (0 if unseen)."""
        encoded_df = self.dictionary.encode(
            self.imputer.transform(df, indicators=True), unseen=0
        )
        code_cols = {
            f"{name}_code": when(col(name).isNotNull(), col(f"{name}_code"))
            for name in self.dictionary.sizes
        }
        return encoded_df.withColumns(code_cols)

    def save(self, path: str) -> None:
        """Write the fill values and the dictionaries."""
        self.imputer.save(f"{path}/fills")
        self.dictionary.save(f"{path}/dictionary")

    @classmethod
    def load(cls, path: str) -> "AutoCleaner":
        """Load a cleaner written by :meth:`save`."""
        return cls(Imputer.load(f"{path}/fills"), Dictionary.load(f"{path}/dictionary"))


def cap_outliers(values_df: DataFrame, num_stddevs: float = 3.0) -> Column:
    """Cap the values of ``(feature, value)`` rows at ``mean + num_stddevs * sd``; fill nulls with the capped mean."""

    def aggregate_by_feature(statistic: Column) -> Column:
        return recode(
            "feature", dict(values_df.groupBy("feature").agg(statistic).collect())
        ).cast("double")

    capped = clip(
        "value",
        None,
        aggregate_by_feature(avg("value") + num_stddevs * stddev_samp("value")),
    )
    return coalesce(capped, aggregate_by_feature(avg(capped)))


def fill_with_random_samples(
    values_df: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` to ``(key, feature, value)`` rows, imputing null values from a random donor row.

    Non-null rows are numbered per feature, and each null row is joined to the donor selected by a hash of its key.
    """
    non_null_df = values_df.filter(col("value").isNotNull())
    missing_df = values_df.filter(col("value").isNull())
    donors_df = number_rows(non_null_df, ["feature"], [key], "_donor").select(
        "feature", "_donor", col("value").alias(output_col)
    )
    donor_count = recode(
        "feature", dict(non_null_df.groupBy("feature").count().collect()), 1
    )
    recipients_df = missing_df.withColumn(
        "_donor", random_below(donor_count, "donor", key, "feature")
    )
    imputed_df = skew_join(recipients_df, donors_df, ["feature", "_donor"]).drop(
        "_donor"
    )
    return non_null_df.withColumn(output_col, col("value")).unionByName(imputed_df)


def drop_sparse_rows(
    df: DataFrame, groups: Mapping[str, Sequence[str]], quantile: float = 0.975
) -> DataFrame:
    """Add a missing-value count per named group of columns, and drop rows where any count exceeds its quantile."""
    with_counts_df = df.withColumns(
        {name: missing_count(df, columns) for name, columns in groups.items()}
    )
    filtered_df = with_counts_df
    for name, (threshold,) in column_quantiles(
        with_counts_df, list(groups), [quantile]
    ).items():
        filtered_df = filtered_df.filter(col(name) <= lit(threshold))
    return filtered_df
