"""Supervised binning and weight of evidence (WoE) encoding of loan features, with default as the target."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, trim, upper

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import fill_null
from signalmill.operators import binning
from signalmill.operators.cleaning import fill_with_medians
from signalmill.operators.reshape import melt_numeric_columns
from signalmill.operators.woe import WoeEncoder, categorical_woe
from signalmill.plans.credit.inputs import (
    BUREAU_FEATURES,
    NO_RECORD,
    TEXT_FEATURES,
    read_loans,
    read_training_loans,
)
from signalmill.runtime import create_local_dataframe, ensure_parallelism
from signalmill.sources.workspace import Workspace

# Default revision: merge the zero bin into the "no record" bin, and the fourth octile into the third.
DEFAULT_BIN_MERGES = {-3: -1, 3: 2}
DEFAULT_WOE_OVERRIDES = {-1: -1.0, 2: 1.0}
_REVISION_SCHEMA = """feature string, bin int, loans bigint, bads bigint, woe double, iv double,
    merged_bin int, merged_woe double, merged_iv double, final_woe double"""


def _read_non_sentinel_values(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    values = melt_numeric_columns(
        read_training_loans(spark, data_dir), features, keep=["loan_id", "target"]
    )
    return values.filter(col("value") != NO_RECORD)


def chimerge_bins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = BUREAU_FEATURES,
    max_bins: int = 5,
) -> DataFrame:
    """Use ChiMerge to split each feature into bins with a monotonic default rate, and save the cut points."""
    feature_bins = binning.chi_merge_bins(
        binning.target_distribution(
            _read_non_sentinel_values(spark, data_dir, features), "target"
        ),
        max_bins,
    )
    cuts = [
        (feature, [bin_.high for bin_ in bins[:-1]], [NO_RECORD])
        for feature, bins in feature_bins.items()
    ]
    cuts_df = create_local_dataframe(
        spark,
        cuts,
        "feature string, cut_points array<double>, special_values array<double>",
    )
    workspace = Workspace.open(
        spark, "chimerge_bins", output_dir, features=features, max_bins=max_bins
    )
    workspace.table("cut_points", cuts_df.coalesce(1))
    rows = [
        (feature, i, bin_.high, bin_.rows, bin_.bads)
        for feature, bins in feature_bins.items()
        for i, bin_ in enumerate(bins)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "feature string, bin int, upper_value double, loans bigint, bads bigint",
    )


def monotone_bins(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = BUREAU_FEATURES,
    max_quantiles: int = 20,
) -> DataFrame:
    """Split each median-imputed feature into the most quantile bins that keep the default rate strictly monotonic."""
    values = melt_numeric_columns(
        fill_with_medians(read_training_loans(spark, data_dir), features),
        features,
        keep=["target"],
    )
    feature_bins = binning.finest_monotone_bins(
        binning.target_distribution(values, "target"), max_quantiles
    )
    rows = [
        (
            feature,
            i,
            quantiles,
            bin_.low,
            bin_.high,
            bin_.rows,
            bin_.bads,
            float(bin_.rate),
        )
        for feature, (quantiles, bins) in feature_bins.items()
        for i, bin_ in enumerate(bins)
    ]
    schema = """feature string, bin int, quantiles int, min_value double, max_value double,
                loans bigint, bads bigint, bad_rate double"""
    return create_local_dataframe(spark, rows, schema)


def tree_bins(
    spark: SparkSession,
    data_dir: str,
    features: Sequence[str] = BUREAU_FEATURES,
    max_depth: int = 4,
    min_loans: int = 16,
    cells: int = 256,
) -> DataFrame:
    """Bin each feature with a shallow decision tree; unlike monotonic bins, these can capture U-shaped relationships.

    Candidate splits are the edges of ``cells`` equal-frequency pre-bins.
    """
    values = _read_non_sentinel_values(spark, data_dir, features)
    trees = binning.tree_bins(
        values, "loan_id", "target", max_depth, min_loans, cells=cells
    )
    rows = []
    for feature, (depth, bins) in trees.items():
        edges = [None, *[bin_.high for bin_ in bins[:-1]], None]
        rows += [
            (feature, i, depth, edges[i], edges[i + 1], bin_.rows, bin_.bads)
            for i, bin_ in enumerate(bins)
        ]
    schema = "feature string, bin int, depth int, lower_edge double, upper_edge double, loans bigint, bads bigint"
    return create_local_dataframe(spark, rows, schema)


def category_woe_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = (*TEXT_FEATURES, "is_verified", "weblog_2"),
) -> DataFrame:
    """Write the WoE of every level of the categorical features, along with each feature's information value."""

    def build_woe_table() -> DataFrame:
        normalized = [
            fill_null(upper(trim(col(name).cast("string"))), "missing").alias(name)
            for name in features
        ]
        levels = (
            read_training_loans(spark, data_dir)
            .select("target", *normalized)
            .unpivot("target", None, "feature", "level")
        )
        return categorical_woe(levels, "target").withColumnRenamed("rows", "loans")

    workspace = Workspace.open(
        spark, "category_woe_table", output_dir, features=features
    )
    return workspace.table("weights", build_woe_table)


def woe_encoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = BUREAU_FEATURES,
) -> DataFrame:
    """Fit and save percentile bins with their WoE values, then encode every loan using the saved table."""
    workspace = Workspace.open(spark, "woe_encoding", output_dir, features=features)
    train = read_training_loans(spark, data_dir)
    fit = partial(
        WoeEncoder.at_percentiles, train, features, "target", special=[NO_RECORD]
    )
    encoder = workspace.model("bins", WoeEncoder, fit, reload=True)

    def encode_feature(name: str) -> Column:
        monotone = lit(encoder.is_monotone(name))
        return struct(
            *alias_columns(
                feature=lit(name),
                bin=encoder.bin(name),
                woe=encoder.woe(name),
                monotone=monotone,
            )
        )

    loans = ensure_parallelism(read_loans(spark, data_dir), "loan_id").filter(
        lit(encoder.saw_both_outcomes)
    )
    return loans.select("loan_id", inline(array(*map(encode_feature, encoder.bins))))


def woe_bin_revision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    features: Sequence[str] = BUREAU_FEATURES,
    merges: Mapping[str, Mapping[int, int]] | None = None,
    overrides: Mapping[str, Mapping[int, float]] | None = None,
) -> DataFrame:
    """Apply manual bin merges and WoE overrides to fitted bins, and report the effect on information value.

    Features are binned into octiles, with special bins for "no record" (-1), missing values (-2) and zero (-3). Per
    feature, ``merges`` maps source bins to destination bins, and ``overrides`` maps merged bins to replacement WoE
    values. Every loan is written to ``encoded`` with the final WoE values; a merged bin with no training loans gets 0.
    """
    merges = dict.fromkeys(features, DEFAULT_BIN_MERGES) if merges is None else merges
    overrides = (
        dict.fromkeys(features, DEFAULT_WOE_OVERRIDES)
        if overrides is None
        else overrides
    )
    if unknown := {*merges, *overrides}.difference(features):
        raise ValueError(f"not among the features: {', '.join(sorted(unknown))}")
    workspace = Workspace.open(
        spark,
        "woe_bin_revision",
        output_dir,
        features=features,
        merges=merges,
        overrides=overrides,
    )
    train = read_training_loans(spark, data_dir)
    fit = partial(
        WoeEncoder.at_percentiles,
        train,
        features,
        "target",
        [NO_RECORD, 0.0],
        range(1, 8),
        out_of=8,
    )
    fitted = final = workspace.model("bins", WoeEncoder, fit)
    rows = []
    for name, bins in fitted.bins.items():
        merge_map = {
            bin_.bin: merges.get(name, {}).get(bin_.bin, bin_.bin) for bin_ in bins
        }
        non_empty_bins, feature_overrides = {
            merge_map[bin_.bin] for bin_ in bins if bin_.rows
        }, overrides.get(name, {})
        merged = final.pool(name, merge_map)
        manual_woe = {
            src: float(feature_overrides[dst])
            for src, dst in merge_map.items()
            if dst in non_empty_bins and dst in feature_overrides
        }
        final = merged.override(name, manual_woe)
        for bin_, merged_bin, final_bin in zip(
            bins, merged.bins[name], final.bins[name]
        ):
            original_stats = (
                bin_.bin,
                bin_.rows,
                round(bin_.bads),
                bin_.woe,
                fitted.information_value(name),
            )
            rows.append(
                (
                    name,
                    *original_stats,
                    merge_map[bin_.bin],
                    merged_bin.woe,
                    merged.information_value(name),
                    final_bin.woe,
                )
            )
    workspace.output("final_bins", final.save)
    workspace.table(
        "encoded",
        final.transform(
            read_loans(spark, data_dir).select("loan_id", "target", *features)
        ),
    )
    return create_local_dataframe(
        spark, rows if fitted.saw_both_outcomes else [], _REVISION_SCHEMA
    ).filter("loans > 0")
