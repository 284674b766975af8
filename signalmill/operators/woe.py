"""Weight of evidence (WoE), ``ln(good share / bad share)``, and information value. A target of 1 is bad."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from fractions import Fraction
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    expr,
    greatest,
    lit,
    log,
    posexplode,
    struct,
    when,
)

from signalmill.functions.columns import (
    literal_array,
    alias_columns,
    quoted,
    to_sql_double,
)
from signalmill.functions.numeric import fill_null, safe_divide
from signalmill.operators.binning import (
    is_monotone,
    target_distribution,
    percentile_edges,
)
from signalmill.operators.reshape import melt_numeric_columns
from signalmill.operators.skew import KeyProfile, skew_join
from signalmill.runtime import create_local_dataframe
from signalmill.sources.storage import materialize, materialize_for_join

MISSING_BIN = -2
# Catch-all for levels not listed in any bin. Normalised text never starts with a space, so it cannot collide.
OTHER_LEVELS = " other"
# Default percentiles for binning numeric features.
PERCENTS = (5, 10, 20, 30, 50, 70, 80, 90, 95)
# Replaces a zero good or bad count to keep the WoE finite.
ZERO_COUNT_SMOOTHING = 0.5

_WOE_TABLE_SCHEMA = "feature string, bin int, upper_edge double, levels array<string>, rows bigint, bads double, woe double"


@dataclass(frozen=True)
class WoeBin:
    """A single scorecard bin.

    Regular bins are numbered from 0 and hold values up to ``upper_edge``, or the listed ``levels``. Missing
    values go to MISSING_BIN; any other negative bin holds the single special value in ``upper_edge``.
    """

    feature: str
    bin: int
    upper_edge: float | None = None
    levels: list[str] | None = None
    rows: int = 0
    bads: float = 0.0
    woe: float = 0.0

    @property
    def rate(self) -> Fraction:
        """The bin's bad rate (mean target)."""
        return Fraction(self.bads) / self.rows


def build_numeric_bins(
    feature: str, edges: Sequence[float], special: Sequence[float] = ()
) -> list[WoeBin]:
    """Build unfitted right-closed bins for a numeric feature. Special values get the bin numbers -1, -3, -4, ..."""
    special_bins = [
        WoeBin(feature, MISSING_BIN - index if index else -1, float(value))
        for index, value in enumerate(special)
    ]
    return [
        WoeBin(feature, MISSING_BIN),
        *special_bins,
        *[WoeBin(feature, n, edge) for n, edge in enumerate([*edges, None])],
    ]


def build_categorical_bins(
    feature: str, groups: Sequence[Sequence[str]]
) -> list[WoeBin]:
    """Build unfitted bins for a categorical feature, one per group of levels."""
    return [
        WoeBin(feature, MISSING_BIN),
        *[WoeBin(feature, n, levels=list(group)) for n, group in enumerate(groups)],
    ]


def _with_woe(bins: Sequence[WoeBin]) -> list[WoeBin]:
    total_bads = sum(b.bads for b in bins)
    total_goods = sum(b.rows for b in bins) - total_bads

    def compute_woe(b: WoeBin) -> float:
        if not (b.rows and total_goods and total_bads):
            return 0.0
        return math.log(
            ((b.rows - b.bads or ZERO_COUNT_SMOOTHING) / total_goods)
            / ((b.bads or ZERO_COUNT_SMOOTHING) / total_bads)
        )

    return [replace(b, woe=compute_woe(b)) for b in bins]


@dataclass(frozen=True)
class WoeEncoder:
    """Bins and WoE values for several features. The model is small by construction and applied as column expressions."""

    bins: dict[str, list[WoeBin]]

    @classmethod
    def fit(
        cls, train_df: DataFrame, binnings: Sequence[Sequence[WoeBin]], target: str
    ) -> "WoeEncoder":
        """Fit counts and WoE values for the given bins of all features in one pass. The target may be fractional."""
        unfitted = cls(
            {bins[0].feature: sorted(bins, key=lambda b: b.bin) for bins in binnings}
        )
        binned_df = train_df.select(
            target, posexplode(array(*map(unfitted.bin, unfitted.bins)))
        )
        totals_df = binned_df.groupBy("pos", "col").agg(
            *alias_columns(rows=count("*"), bads=F.sum(target).cast("double"))
        )
        counts = {
            (row.pos, row.col): {"rows": row.rows, "bads": row.bads}
            for row in totals_df.collect()
        }
        return cls(
            {
                feature: _with_woe(
                    [replace(b, **counts.get((index, b.bin), {})) for b in bins]
                )
                for index, (feature, bins) in enumerate(unfitted.bins.items())
            }
        )

    @classmethod
    def at_percentiles(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        target: str,
        special: Sequence[float] = (),
        percents: Sequence[int] = PERCENTS,
        out_of: int = 100,
    ) -> "WoeEncoder":
        """Bin numeric features at percentiles of their training values, excluding special values, and fit the WoE."""
        regular_values_df = melt_numeric_columns(
            train_df, features, keep=[target]
        ).filter(~col("value").isin(*special))
        edges = percentile_edges(
            target_distribution(regular_values_df, target), percents, out_of
        )
        return cls.fit(
            train_df,
            [
                build_numeric_bins(name, edges.get(name, []), special)
                for name in features
            ],
            target,
        )

    @property
    def saw_both_outcomes(self) -> bool:
        """Whether the training data had both goods and bads; otherwise the WoE values are meaningless."""
        bins = next(iter(self.bins.values()), [])
        return 0 < sum(b.bads for b in bins) < sum(b.rows for b in bins)

    def bin(self, feature: str) -> Column:
        """Return each row's bin number for the feature."""
        return self._per_bin(feature, {b.bin: str(b.bin) for b in self.bins[feature]})

    def woe(self, feature: str) -> Column:
        """Return the WoE of each row's bin, or 0 if the bin had no training rows. Negate it for ``ln(bad / good)``."""
        return self._per_bin(
            feature, {b.bin: to_sql_double(b.woe) for b in self.bins[feature]}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace every feature with its WoE."""
        return df.withColumns({feature: self.woe(feature) for feature in self.bins})

    def information_value(self, feature: str) -> float:
        """Return the information value, which measures how well the feature's bins separate goods from bads."""
        total_bads = sum(b.bads for b in self.bins[feature])
        total_goods = sum(b.rows for b in self.bins[feature]) - total_bads
        return math.fsum(
            ((b.rows - b.bads) / total_goods - b.bads / total_bads) * b.woe
            for b in self.bins[feature]
            if b.woe
        )

    def is_monotone(self, feature: str) -> bool:
        """Return whether the bad rates of the non-empty regular bins are non-increasing or non-decreasing."""
        return is_monotone([b for b in self.bins[feature] if b.bin >= 0 and b.rows])

    def largest_share(self, feature: str) -> float:
        """Return the fraction of training rows in the feature's largest bin."""
        return max(b.rows for b in self.bins[feature]) / max(
            sum(b.rows for b in self.bins[feature]), 1
        )

    def only(self, features: Sequence[str]) -> "WoeEncoder":
        """Return an encoder restricted to the given features."""
        return WoeEncoder({feature: self.bins[feature] for feature in features})

    def merge(self, feature: str, bin_number: int) -> "WoeEncoder":
        """Merge a regular bin with the next one and recompute the feature's WoE values."""
        bins_by_number = {b.bin: b for b in self.bins[feature]}
        if bin_number < 0 or bin_number + 1 not in bins_by_number:
            raise ValueError(
                f"{feature} has no ordinary bins {bin_number} and {bin_number + 1}"
            )
        first = bins_by_number.pop(bin_number)
        second = bins_by_number[bin_number + 1]
        levels = first.levels and first.levels + second.levels
        bins_by_number[bin_number + 1] = replace(
            second,
            levels=levels,
            rows=first.rows + second.rows,
            bads=first.bads + second.bads,
        )
        renumbered = [
            replace(b, bin=b.bin - (b.bin > bin_number))
            for b in bins_by_number.values()
        ]
        return WoeEncoder({**self.bins, feature: _with_woe(renumbered)})

    def pool(self, feature: str, bin_mapping: Mapping[int, int]) -> "WoeEncoder":
        """Assign a pooled WoE to bins that ``bin_mapping`` maps to the same number; unlisted bins map to themselves.

        Unlike :meth:`merge`, this also combines special and non-adjacent bins, and all bins keep their numbers.
        """
        pools = {}
        for b in self.bins[feature]:
            pool_number = bin_mapping.get(b.bin, b.bin)
            pool = pools.get(pool_number, WoeBin(feature, pool_number))
            pools[pool_number] = replace(
                pool, rows=pool.rows + b.rows, bads=pool.bads + b.bads
            )
        woe_by_pool = {pool.bin: pool.woe for pool in _with_woe(list(pools.values()))}
        return self.override(
            feature,
            {
                b.bin: woe_by_pool[bin_mapping.get(b.bin, b.bin)]
                for b in self.bins[feature]
            },
        )

    def override(self, feature: str, woe_by_bin: Mapping[int, float]) -> "WoeEncoder":
        """Override the WoE values of the given bins."""
        bins = [
            replace(b, woe=woe_by_bin.get(b.bin, b.woe)) for b in self.bins[feature]
        ]
        return WoeEncoder({**self.bins, feature: bins})

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per bin, with its feature's information value."""
        rows = [
            (*astuple(b), self.information_value(name))
            for name, bins in self.bins.items()
            for b in bins
        ]
        return create_local_dataframe(spark, rows, f"{_WOE_TABLE_SCHEMA}, iv double")

    def save(self, path: str) -> None:
        """Write the bin table, a few rows per feature, as a single Parquet file."""
        self.table(SparkSession.active()).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, path: str) -> "WoeEncoder":
        """Load an encoder written by :meth:`save`."""
        bins = [
            WoeBin(*row)
            for row in SparkSession.active()
            .read.schema(_WOE_TABLE_SCHEMA)
            .parquet(path)
            .collect()
        ]
        return cls(
            {
                feature: list(group)
                for feature, group in groupby(bins, lambda b: b.feature)
            }
        )

    def _per_bin(self, feature: str, sql_literals: Mapping[int, str]) -> Column:
        """Build a CASE expression that maps each row to the SQL literal for its bin."""
        bins = self.bins[feature]
        value = f"double({quoted(feature)})"
        if any(b.levels for b in bins):
            case_expr = when(col(feature).isNull(), expr(sql_literals[MISSING_BIN]))
            for b in (b for b in bins if b.levels):
                in_bin = array_contains(literal_array(b.levels, "string"), col(feature))
                case_expr = case_expr.when(in_bin, expr(sql_literals[b.bin]))
            fallback_bin = next(
                (b.bin for b in bins if OTHER_LEVELS in (b.levels or ())), MISSING_BIN
            )
            return case_expr.otherwise(expr(sql_literals[fallback_bin]))
        when_clauses = "".join(
            f" when {value} {'<=' if b.bin >= 0 else '='} {to_sql_double(b.upper_edge)} then {sql_literals[b.bin]}"
            for b in bins
            if b.upper_edge is not None
        )
        missing_clause = f"when {value} is null or abs({value}) >= double('inf') then {sql_literals[MISSING_BIN]}"
        return expr(
            f"case {missing_clause}{when_clauses} else {sql_literals[bins[-1].bin]} end"
        )


def categorical_woe(
    levels_df: DataFrame, target: str, max_share: float = 0.9
) -> DataFrame:
    """Compute WoE for ``(feature, level, target)`` rows of any cardinality, without collecting them to the driver.

    Returns ``(feature, level, rows, bads, bin, woe, iv, dominated)``. Levels without bads have no finite WoE,
    so they are merged into the ``bin`` of the level with the lowest positive bad rate. A feature is ``dominated`` if
    one bin holds more than ``max_share`` of the rows. Features without both goods and bads are dropped.
    """
    counts_df = materialize(
        levels_df.groupBy("feature", "level").agg(
            *alias_columns(rows=count("*"), bads=F.sum(target))
        )
    )
    rows = col("rows")
    bads = col("bads")
    level = col("level")
    merge_target = col("_host")
    feature_stats_df = counts_df.groupBy("feature").agg(
        *alias_columns(
            _goods=F.sum(rows - bads),
            _bads=F.sum(bads),
            _spotless=fill_null(F.sum(when(bads == 0, rows)), 0),
            _host=F.min(when(bads > 0, struct(bads / rows, level, rows, bads))),
        )
    )
    is_merged = (bads == 0) | (level == merge_target["level"])
    bin_rows = when(is_merged, merge_target["rows"] + col("_spotless")).otherwise(rows)
    bin_bads = when(is_merged, merge_target["bads"]).otherwise(bads)
    good_share = safe_divide(bin_rows - bin_bads, "_goods")
    bad_share = safe_divide(bin_bads, "_bads")
    woe = log(
        safe_divide(greatest(bin_rows - bin_bads, lit(ZERO_COUNT_SMOOTHING)), "_goods")
        / bad_share
    )
    profile = KeyProfile(counts_df, ["feature"], "level")
    valid_features_df = materialize_for_join(
        feature_stats_df.filter("_goods > 0 and _bads > 0")
    )
    woe_df = skew_join(
        counts_df, valid_features_df, ["feature"], "inner", profile
    ).select(
        *counts_df.columns,
        *alias_columns(
            bin=when(is_merged, merge_target["level"]).otherwise(level),
            woe=woe,
            _iv=when(bads > 0, (good_share - bad_share) * woe),
            _share=bin_rows / (col("_goods") + col("_bads")),
        ),
    )
    summary_df = woe_df.groupBy("feature").agg(
        *alias_columns(iv=F.sum("_iv"), dominated=F.max("_share") > max_share)
    )
    return skew_join(
        woe_df.drop("_iv", "_share"),
        materialize_for_join(summary_df),
        ["feature"],
        "inner",
        profile,
    )
