"""Features derived from conversion labels, each with a safeguard against target leakage or noise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    struct,
    when,
)

from signalmill.functions.codes import first_matching_rule
from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import fill_null, safe_divide
from signalmill.functions.times import packed_seconds
from signalmill.operators.aggregates import attach_group_statistics
from signalmill.operators.history import outcome_counts, with_earlier_outcomes
from signalmill.operators.joins import left_join_tables
from signalmill.operators.skew import KeyProfile
from signalmill.operators.target_stats import (
    BetaPrior,
    leave_one_out_lists,
    with_out_of_fold_counts,
)
from signalmill.plans.ads.inputs import (
    AD_ATTRIBUTES,
    USER_ATTRIBUTES,
    is_labelled,
    read_clicks,
    read_pairs,
)
from signalmill.runtime import map_concurrently
from signalmill.sources.storage import materialize
from signalmill.sources.tables import read_table
from signalmill.sources.workspace import Workspace

FEATURE_CROSSES = (
    ("app_id", "connection_type"),
    ("position_id", "advertiser_id"),
    ("app_category", "age_band", "gender"),
)


def bayesian_smoothed_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key: str = "position_id",
) -> DataFrame:
    """Shrink each key's conversion rate towards a Beta prior fitted on all keys, so low-volume keys stay near the mean."""
    workspace = Workspace.open(spark, "bayesian_smoothed_rates", output_dir)

    def build_rates() -> DataFrame:
        aggregations = alias_columns(
            clicks=count_if(is_labelled()), conversions=count_if(col("label") == 1)
        )
        counts = materialize(
            read_clicks(spark, data_dir).groupBy(key).agg(*aggregations)
        )
        prior = workspace.model(
            f"{key}/prior",
            BetaPrior,
            lambda: BetaPrior.fit(counts, "clicks", "conversions"),
        )
        return counts.select(
            "*",
            *alias_columns(
                alpha=lit(prior.alpha),
                beta=lit(prior.beta),
                rate=prior.rate("clicks", "conversions"),
            ),
        )

    return workspace.table(f"{key}/rates", build_rates)


def out_of_fold_counts(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Target-encode each click's user and (user, advertiser) pair with out-of-fold label counts."""
    fold = when(is_labelled(), pmod("click_id", lit(folds))).cast("int")
    clicks = read_clicks(spark, data_dir, ad=["advertiser_id"])
    clicks = clicks.select(
        "click_id", "user_id", "advertiser_id", "label", fold.alias("fold")
    )
    encoded_df = clicks
    profile = KeyProfile(clicks, ["user_id", "advertiser_id"], "click_id")
    for prefix, keys in {
        "user": ["user_id"],
        "pair": ["user_id", "advertiser_id"],
    }.items():
        encoded_df = with_out_of_fold_counts(
            encoded_df,
            clicks.filter(is_labelled()),
            keys,
            "label",
            folds,
            prefix,
            profile,
        )
    feature_columns = [
        "user_positives",
        "user_negatives",
        "user_rate",
        "pair_positives",
        "pair_negatives",
    ]
    return encoded_df.select("click_id", "fold", *feature_columns)


def leave_one_out_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each (creative, user) pair, list the user's other creatives by label, for use as a lookalike feature."""
    history_df = leave_one_out_lists(
        materialize(read_pairs(spark, data_dir)), "user_id", "creative_id", "label"
    )
    list_columns = alias_columns(
        positive_creatives="positive_items", negative_creatives="negative_items"
    )
    return history_df.select("creative_id", "user_id", *list_columns, "rate")


def conversion_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean conversion delay of each creative's app, which indicates how incomplete recent labels are.

    Apps without conversions fall back to their category mean.
    """
    conversions = read_clicks(spark, data_dir).filter(
        "label = 1 and conversion_time >= click_time"
    )
    delay = packed_seconds("conversion_time") - packed_seconds("click_time")
    totals = conversions.groupBy("creative_id").agg(
        *alias_columns(count=count("*"), seconds=F.sum(delay))
    )
    creatives = read_table(spark, data_dir, "ad_creatives").select(
        "creative_id", "app_id", "app_category"
    )
    mean_delay = F.sum("seconds") / F.sum("count")
    statistics = {
        ("app_id",): {"conversions": fill_null(F.sum("count"), 0), "app": mean_delay},
        ("app_category",): {"category": mean_delay},
    }
    source = first_matching_rule(
        {name: col(name).isNotNull() for name in ("app", "category")}, "none"
    )
    return attach_group_statistics(
        materialize(creatives.join(totals, "creative_id", "left")), statistics
    ).select(
        "creative_id",
        "app_id",
        "conversions",
        *alias_columns(mean_delay=coalesce("app", "category"), source=source),
    )


def cross_target_encoding(
    spark: SparkSession,
    data_dir: str,
    crosses: Sequence[Sequence[str]] = FEATURE_CROSSES,
    shrinkage: float = 20.0,
) -> DataFrame:
    """Target-encode each click's feature crosses with their mean label over earlier days.

    Each mean is smoothed with ``shrinkage`` pseudo-counts at the global rate of those days. Rare combinations shrink
    towards the global rate; unseen ones and those containing a null fall back to it. The encodings are null when no
    earlier day has a labelled click.
    """
    clicks = read_clicks(spark, data_dir, AD_ATTRIBUTES, USER_ATTRIBUTES)
    columns = dict.fromkeys(
        ["click_id", "day", "label", *[column for keys in crosses for column in keys]]
    )
    clicks = materialize(clicks.select(*columns))
    cross_keys = {
        "_".join([*[key.removesuffix("_id") for key in keys], "mean"]): list(keys)
        for keys in crosses
    }

    def build_history(name: str) -> tuple[list[str], DataFrame]:
        keys = cross_keys.get(name, [])
        history_df = with_earlier_outcomes(
            clicks.groupBy(*keys, "day").agg(*outcome_counts("label")), keys, "day"
        )
        return [*keys, "day"], materialize(
            history_df.select(*keys, "day", struct("events", "positives").alias(name))
        )

    def smoothed_mean(name: str) -> Column:
        events, positives = (
            fill_null(col(name)[field], 0) for field in ("events", "positives")
        )
        return safe_divide(
            positives + shrinkage * safe_divide("overall.positives", "overall.events"),
            events + shrinkage,
        )

    joined_df = left_join_tables(
        clicks,
        map_concurrently(spark, build_history, ["overall", *cross_keys]),
        "click_id",
    )
    return joined_df.select(
        "click_id", *[smoothed_mean(name).alias(name) for name in cross_keys]
    )
