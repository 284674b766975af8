"""Reshaping between wide and long formats. Long format keeps the shuffle count independent of the column count."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    lit,
    map_from_entries,
    map_keys,
    posexplode_outer,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType

from signalmill.functions.columns import ColumnLike, as_column, column_names, quoted
from signalmill.functions.entries import deduplicate_entries
from signalmill.functions.numeric import finite_or_null, fill_null
from signalmill.runtime import collect_bounded

# Spark cannot plan queries on tables much wider than this.
MAX_COLUMNS = 20_000


def union_tables(tables: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, recording each row's source table in ``source_col``. Missing columns are null."""
    tagged_dfs = [
        df.select(lit(name).alias(source_col), "*") for name, df in tables.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_dfs)


def explode_tokens(
    df: DataFrame, keep: Sequence[ColumnLike], tokens: ColumnLike, output_col: str
) -> DataFrame:
    """Explode an array into one ``(*keep, at, output_col)`` row per non-null element, with zero-based index ``at``.

    For a regular explode, Spark infers a filter on the array size and pushes it down to the scan, which would
    tokenise every text twice. An outer explode avoids the inferred filter.
    """
    return df.select(*keep, posexplode_outer(tokens).alias("at", output_col)).filter(
        col(output_col).isNotNull()
    )


def melt_numeric_columns(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``features`` into ``(*keep, feature, value)`` rows, replacing non-finite values with null."""
    cast_df = df.selectExpr(
        *map(quoted, keep),
        *[f"cast({name} as double) as {name}" for name in map(quoted, features)],
    )
    long_df = cast_df.unpivot(
        list(keep), list(map(quoted, features)), "feature", "value"
    )
    return long_df.withColumn("value", finite_or_null("value"))


def level_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute value counts for multiple columns in one pass, as ``(field, level, number, whole, count)`` rows.

    ``level`` is the value as a string, or null for null and non-finite values. ``number`` and ``whole`` hold it as a
    double and a bigint where its type allows, so sorting by ``number, whole, level`` gives its natural order.
    """

    def build_cast_sql(name: str) -> str:
        data_type = df.schema[name].dataType
        column = quoted(name)
        int_expr = column if isinstance(data_type, IntegralType) else "null"
        float_expr = (
            f"if(abs({column}) < double('inf'), {column}, null)"
            if isinstance(data_type, FractionalType)
            else "null"
        )
        string_expr = column if int_expr == float_expr == "null" else "null"
        return f"bigint({int_expr}), double({float_expr}), string({string_expr})"

    stack_args = ", ".join(
        f"{index}, {build_cast_sql(name)}" for index, name in enumerate(columns)
    )
    stacked_df = df.selectExpr(
        f"stack({len(columns)}, {stack_args}) as (field, whole, real, text)"
    )
    return (
        stacked_df.groupBy(*stacked_df.columns)
        .count()
        .select(
            get(lit(list(columns)), "field").alias("field"),
            coalesce(
                "text", col("whole").cast("string"), col("real").cast("string")
            ).alias("level"),
            coalesce("real", col("whole").cast("double")).alias("number"),
            "whole",
            "count",
        )
    )


def pivot_sums(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: ColumnLike,
    levels: Sequence,
    measures: Mapping[str, Column],
    other_label: str | None = None,
) -> DataFrame:
    """Pivot into one zero-filled ``<measure>_<level>`` sum column per measure and level, in a single aggregation.

    If ``other_label`` is set, unlisted levels, including null, are summed into ``<measure>_<other_label>``.
    """
    pivot_col = as_column(pivot_col)
    conditions = {level: pivot_col == level for level in levels}
    if other_label is not None:
        conditions[other_label] = ~fill_null(pivot_col.isin(*levels), False)
    return df.groupBy(*keys).agg(
        *[
            fill_null(F.sum(when(condition, value)), 0).alias(f"{name}_{level}")
            for name, value in measures.items()
            for level, condition in conditions.items()
        ]
    )


def entries_to_map(entries: ColumnLike) -> Column:
    """Convert ``(key, value)`` entries to a map, keeping the last value for duplicate keys."""
    return map_from_entries(deduplicate_entries(entries))


def expand_map_column(df: DataFrame, column: str, default: object = None) -> DataFrame:
    """Flatten a map column into one column per distinct key. Raises if there are more than ``MAX_COLUMNS`` keys."""
    keys_df = df.select(explode(map_keys(column)).alias("key")).distinct()
    key_rows = collect_bounded(keys_df, MAX_COLUMNS, f"keys in {column}")
    names_by_key = column_names(sorted(row.key for row in key_rows), taken=df.columns)
    return df.withColumns(
        {
            name: fill_null(col(column)[key], default)
            for key, name in names_by_key.items()
        }
    ).drop(column)
