"""Feature scaling from training statistics, and polynomial features. Zero divisors are always replaced with one."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, hypot, lit, signum, stddev_pop, struct, when

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import clip, finite_or_null
from signalmill.operators.quantiles import column_quantiles
from signalmill.operators.reshape import melt_numeric_columns
from signalmill.sources.state import JsonStateMixin


@dataclass(frozen=True)
class Scaler(JsonStateMixin):
    """Per-column location and scale statistics fitted on finite values. Columns with no finite values scale to null."""

    statistics: dict[str, dict[str, float]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], quartiles: bool = False
    ) -> "Scaler":
        """Fit the range, mean and population standard deviation. Set ``quartiles`` to enable :meth:`robust`."""
        value_range = F.max("value") - F.min("value")
        agg_exprs = alias_columns(
            min=F.min("value"),
            range=value_range,
            mean=avg("value"),
            sd=signum(value_range) * stddev_pop("value"),
        )
        stats_rows = (
            melt_numeric_columns(df, columns)
            .dropna()
            .groupBy("feature")
            .agg(struct(*agg_exprs))
            .collect()
        )
        statistics = {
            column: column_stats.asDict() for column, column_stats in stats_rows
        }
        if quartiles:
            for column, (q1, median, q3) in column_quantiles(
                df, list(statistics), [0.25, 0.5, 0.75]
            ).items():
                statistics[column].update(median=median, iqr=q3 - q1)
        return cls(statistics)

    def varies(self, column: str) -> bool:
        """Return whether the column had more than one distinct value in the training data."""
        return column in self.statistics and self.statistics[column]["range"] > 0

    def min_max(self, column: str, clip_output: bool = True) -> Column:
        """Apply min-max scaling, mapping the training range to [0, 1]."""
        scaled = self._scale(column, "min", "range")
        return clip(scaled, 0.0, 1.0) if clip_output else scaled

    def z_score(self, column: str) -> Column:
        """Standardise the column by subtracting the mean and dividing by the standard deviation."""
        return self._scale(column, "mean", "sd")

    def robust(self, column: str) -> Column:
        """Apply robust scaling by subtracting the median and dividing by the interquartile range."""
        return self._scale(column, "median", "iqr")

    def _scale(self, column: str, location_key: str, scale_key: str) -> Column:
        if column not in self.statistics:
            return lit(None).cast("double")
        column_stats = self.statistics[column]
        return (finite_or_null(column) - column_stats[location_key]) / (
            column_stats[scale_key] or 1.0
        )


def l2_normalize_columns(columns: Sequence[str]) -> list[Column]:
    """Divide each column by the row-wise L2 norm of ``columns``."""
    norm = reduce(hypot, map(col, columns), lit(0.0))
    return [col(column) / when(norm == 0, 1.0).otherwise(norm) for column in columns]


def polynomial_terms(
    features: Mapping[str, Column], degree: int = 2, separator: str = "_"
) -> dict[str, Column]:
    """Generate all polynomial terms of degree 2 to ``degree``, named by joining feature names with ``separator``."""
    return {
        separator.join(names): reduce(mul, [features[name] for name in names])
        for term_degree in range(2, degree + 1)
        for names in combinations_with_replacement(features, term_degree)
    }
