"""Detection of string columns whose values match a known ordinal scale."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, posexplode, trim

from signalmill.functions.codes import collapse_other_levels
from signalmill.operators.cleaning import normalize_text
from signalmill.operators.encoding import ordinal_rank

# Built-in ordinal scales that are detected automatically, with levels in ascending order.
ORDINAL_SCALES = {
    "small_medium_large": (
        "mini",
        "extra small",
        "small",
        "compact",
        "medium",
        "large / medium",
        "large",
        "extra large",
    ),
    "s_m_l": ("xs", "s", "m", "l", "xl", "xxl", "xxxl"),
    "low_medium_high": ("low", "medium", "high"),
    "l_m_h": ("l", "m", "h"),
    "yes_no": ("no", "yes"),
    "y_n": ("n", "y"),
}


@dataclass(frozen=True)
class OrdinalColumn:
    """A column's matched ``scale``, its observed ``levels`` in order, and the fraction of values they cover."""

    name: str
    scale: str
    levels: tuple[str, ...]
    coverage: float

    def rank(self) -> Column:
        """Encode each value as its one-based rank in ``levels``, or null if it is missing or unrecognised."""
        return ordinal_rank(trim(self.name), self.levels)


def find_ordinal_columns(
    df: DataFrame,
    columns: Sequence[str],
    scales: Mapping[str, Sequence[str]] = ORDINAL_SCALES,
) -> list[OrdinalColumn]:
    """Find columns containing any level of a known scale and match each to the scale with the most observed levels.

    Ties go to the first scale. Values are trimmed and lowercased, and nulls and empty strings count as missing.
    Counting takes a single pass and groups unrecognised values into one bucket, so high cardinality adds no cost.
    """
    if not columns:
        return []
    known_levels = sorted({level for scale in scales.values() for level in scale})
    values_df = df.select(
        posexplode(
            array(
                *[
                    collapse_other_levels(normalize_text(name, [""]), known_levels, "")
                    for name in columns
                ]
            )
        )
    )
    counts_by_column = [{} for _ in columns]
    for column_index, value, count in (
        values_df.dropna().groupBy(values_df.columns).count().collect()
    ):
        counts_by_column[column_index][value] = count
    ordinal_columns = []
    for name, counts in zip(columns, counts_by_column):
        observed_levels = {
            scale: tuple(level for level in levels if level in counts)
            for scale, levels in scales.items()
        }
        scale, levels = max(observed_levels.items(), key=lambda item: len(item[1]))
        if levels:
            ordinal_columns.append(
                OrdinalColumn(
                    name,
                    scale,
                    levels,
                    sum(map(counts.get, levels)) / sum(counts.values()),
                )
            )
    return ordinal_columns
