"""Credit scorecards: monotonic binning, weight of evidence (WoE) encoding and stepwise logistic regression."""

from collections import defaultdict
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import StringType

from signalmill.functions.codes import first_matching_rule
from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import clip
from signalmill.models.logit import StepwiseLogit
from signalmill.models.training import training_set
from signalmill.operators.binning import (
    find_bin_index,
    chi_merge_bins,
    target_distribution,
)
from signalmill.operators.correlation import CorrelationMatrix
from signalmill.operators.quantiles import value_distribution
from signalmill.operators.reshape import melt_numeric_columns
from signalmill.operators.sampling import ClassBalance
from signalmill.operators.selection import (
    find_redundant_features,
    variance_inflation_factors,
)
from signalmill.operators.woe import (
    OTHER_LEVELS,
    WoeBin,
    WoeEncoder,
    build_categorical_bins,
    build_numeric_bins,
)
from signalmill.runtime import run_concurrently
from signalmill.sources.state import read_state, write_state
from signalmill.sources.storage import materialize


@dataclass(frozen=True)
class ScorecardRules:
    """Thresholds for binning and feature selection."""

    special_values: tuple[float, ...] = (-1.0,)
    max_missing_text: float = 0.5
    max_missing_numbers: float = 0.3
    max_bins: int = 5
    max_bin_share: float = 0.9
    min_information_value: float = 0.02
    max_correlation: float = 0.6
    max_p_value: float = 0.1
    # Categorical levels below these thresholds are pooled, because binning would overfit their noisy default rates.
    min_level_rows: int = 30
    min_level_share: float = 0.01


@dataclass(frozen=True)
class ScorecardBins:
    """The WoE encoder for all binnable features, with the reason for each ``dropped`` feature."""

    encoder: WoeEncoder
    dropped: dict[str, str]

    @classmethod
    def fit(cls, train_df: DataFrame, rules: ScorecardRules) -> "ScorecardBins":
        """Bin all columns of a materialized table except ``label``. Categorical levels are ordered by default rate."""
        feature_schema = train_df.drop("label").schema
        row_count = train_df.count()
        categorical_cols = [
            field.name
            for field in feature_schema
            if isinstance(field.dataType, StringType)
        ]
        numeric_cols = [
            name for name in feature_schema.names if name not in categorical_cols
        ]

        def bin_numeric() -> tuple[dict, list]:
            long_df = melt_numeric_columns(train_df, numeric_cols, keep=["label"])
            rejected = _screen_features(long_df, row_count, rules.max_missing_numbers)
            return rejected, _fit_numeric_bins(
                long_df.filter(~col("feature").isin(*rejected)), rules
            )

        def bin_categorical() -> tuple[dict, list]:
            long_df = train_df.unpivot(["label"], categorical_cols, "feature", "value")
            rejected = _screen_features(long_df, row_count, rules.max_missing_text)
            return rejected, _fit_categorical_bins(
                long_df.filter(~col("feature").isin(*rejected)), row_count, rules
            )

        results = run_concurrently(
            train_df.sparkSession,
            *[
                task
                for task, cols in (
                    (bin_numeric, numeric_cols),
                    (bin_categorical, categorical_cols),
                )
                if cols
            ],
        )
        dropped = {
            name: reason for rejected, _ in results for name, reason in rejected.items()
        }
        encoder = WoeEncoder.fit(
            train_df,
            [bins for _, feature_bins in results for bins in feature_bins],
            "label",
        )
        for name in [name for name in feature_schema.names if name not in dropped]:
            if name not in encoder.bins:
                dropped[name] = "no defaults among its ordinary values"
            elif encoder.largest_share(name) > rules.max_bin_share:
                dropped[name] = "one bin holds nearly all rows"
            elif encoder.information_value(name) <= rules.min_information_value:
                dropped[name] = "too little information value"
        return cls(encoder, dropped)

    @property
    def candidates(self) -> WoeEncoder:
        """The encoder restricted to features that were not dropped."""
        return self.encoder.only(
            [name for name in self.encoder.bins if name not in self.dropped]
        )

    def save(self, path: str) -> None:
        """Save the bin table and the drop reasons."""
        self.encoder.save(f"{path}/table")
        write_state(path, self.dropped)

    @classmethod
    def load(cls, path: str) -> "ScorecardBins":
        """Load bins written by :meth:`save`."""
        return cls(WoeEncoder.load(f"{path}/table"), read_state(path))


@dataclass(frozen=True)
class ScorecardModel:
    """Logistic regression on WoE features, with variance ``inflation`` factors and reasons for ``dropped`` features."""

    logit: StepwiseLogit | None
    base_rate: float
    inflation: dict[str, float]
    dropped: dict[str, str]

    @classmethod
    def fit(
        cls, encoded_df: DataFrame, encoder: WoeEncoder, rules: ScorecardRules
    ) -> "ScorecardModel":
        """Fit on a materialized table of WoE-encoded features and a ``label``.

        Binned features have low cardinality, so the repeated fits run on distinct rows weighted by their counts.
        """
        information_values = {
            name: encoder.information_value(name) for name in encoder.bins
        }
        corr_matrix = CorrelationMatrix.of(encoded_df, list(information_values))
        correlated_with = find_redundant_features(
            information_values, corr_matrix, rules.max_correlation
        )
        dropped = {
            name: f"correlated with {other}"
            for name, other in correlated_with.items()
            if other
        }
        selected = [name for name, other in correlated_with.items() if not other]
        weighted_df = materialize(
            encoded_df.groupBy("label", *selected).agg(count("*").alias("_copies"))
        )
        with training_set(weighted_df, ["label", *selected]) as train_df:
            while (
                logit := StepwiseLogit.fit(
                    train_df, selected, corr_matrix, rules.max_p_value, "_copies"
                )
            ) is None and selected:
                dropped[selected.pop()] = "the fit had no finite solution"
            base_rate = ClassBalance.of(train_df, "label", "_copies").rate
        if logit is None:
            return cls(None, 0.5 if base_rate is None else base_rate, {}, dropped)
        dropped |= dict.fromkeys(logit.dropped, "not significant")
        return cls(
            logit,
            base_rate,
            variance_inflation_factors(corr_matrix, logit.features),
            dropped,
        )

    @property
    def features(self) -> list[str]:
        """The features selected for the scorecard."""
        return self.logit.features if self.logit else []

    def probability(self) -> Column:
        """Return the probability of default for encoded rows, clipped so that it is never exactly 0 or 1."""
        return clip(
            self.logit.probability() if self.logit else lit(self.base_rate),
            1e-12,
            1 - 1e-12,
        )

    def save(self, path: str) -> None:
        """Save the model as JSON."""
        write_state(path, asdict(self))

    @classmethod
    def load(cls, path: str) -> "ScorecardModel":
        """Load a model written by :meth:`save`."""
        state = read_state(path)
        return cls(
            **{**state, "logit": state["logit"] and StepwiseLogit(**state["logit"])}
        )


def _screen_features(
    long_df: DataFrame, row_count: int, max_missing_rate: float
) -> dict[str, str]:
    """The features among ``(feature, value)`` cells that are too often missing or constant, with the reason."""
    value = col("value")
    drop_rules = {
        "too often missing": count_if(value.isNull()) > max_missing_rate * row_count,
        "constant": F.min(value) == F.max(value),
    }
    return dict(
        long_df.groupBy("feature")
        .agg(first_matching_rule(drop_rules).alias("reason"))
        .dropna()
        .collect()
    )


def _fit_numeric_bins(long_df: DataFrame, rules: ScorecardRules) -> list[list[WoeBin]]:
    regular_df = long_df.filter(
        col("value").isNotNull() & ~col("value").isin(*rules.special_values)
    )
    merged_bins = chi_merge_bins(
        target_distribution(regular_df, "label"), rules.max_bins
    )
    return [
        build_numeric_bins(
            name, [bin_.high for bin_ in bins[:-1]], rules.special_values
        )
        for name, bins in merged_bins.items()
    ]


def _fit_categorical_bins(
    long_df: DataFrame, row_count: int, rules: ScorecardRules
) -> list[list[WoeBin]]:
    """Pool rare levels, then bin the levels by default rate.

    Pooling leaves at most ``1 / min_level_share`` levels per feature, so they are safe to collect to the driver.
    """
    non_null_df = long_df.dropna(subset=["value"]).withColumnRenamed("value", "level")
    level_counts_df = non_null_df.groupBy("feature", "level").agg(
        *alias_columns(rows=count("*"), bads=F.sum("label"))
    )
    is_frequent = col("rows") >= max(
        rules.min_level_rows, rules.min_level_share * row_count
    )
    pooled = level_counts_df.groupBy(
        "feature",
        when(is_frequent, col("level")).otherwise(OTHER_LEVELS).alias("level"),
    )
    rates_df = materialize(
        pooled.agg(
            *alias_columns(
                rows=F.sum("rows"),
                bads=F.sum("bads"),
                value=F.sum("bads") / F.sum("rows"),
            )
        )
    )
    merged_bins = chi_merge_bins(
        value_distribution(rates_df, {"bads": col("bads")}, weight="rows"),
        rules.max_bins,
    )
    levels_by_bin = defaultdict(list)
    for row in sorted(rates_df.filter(col("feature").isin(*merged_bins)).collect()):
        levels_by_bin[
            row.feature, find_bin_index(row.value, merged_bins[row.feature])
        ].append(row.level)
    return [
        build_categorical_bins(name, [levels_by_bin[name, i] for i in range(len(bins))])
        for name, bins in merged_bins.items()
    ]
