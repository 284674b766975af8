"""Featured product recommendations and next-purchase category prediction."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    map_from_entries,
    min_by,
    sequence,
    struct,
    try_element_at,
    when,
)

from signalmill.functions.codes import path_level
from signalmill.functions.columns import alias_columns
from signalmill.functions.hashing import random_below
from signalmill.functions.numeric import finite_or_null, fill_null, safe_divide
from signalmill.models.multiclass import MulticlassTrees, class_counts
from signalmill.models.trees import TreeEncoder, TreeModel, boosted_trees
from signalmill.operators.evaluation import confusion_matrix, hit_rates
from signalmill.operators.joins import left_join_tables, cross_join_options
from signalmill.operators.ordered import number_rows, top_k
from signalmill.operators.skew import skew_join
from signalmill.plans.targeting.inputs import (
    CUTOFF,
    PROFILE_CATEGORICAL_COLUMNS,
    PURCHASE,
    is_action,
    read_actions,
    with_preferences,
)
from signalmill.runtime import run_concurrently, ensure_parallelism
from signalmill.sources.storage import materialize
from signalmill.sources.tables import read_table
from signalmill.sources.workspace import Workspace

PRODUCT_FEATURES = ("price", "period_days", "item_condition", "shipping", "featured")
NEGATIVES_PER_PURCHASE = 3

# A case is a user and the as-of date from which their next purchase is predicted.
CASE_KEYS = ("user_id", "as_of")
# Training examples are backfilled at as-of dates this many days before the cutoff.
BACKFILL_OFFSET_DAYS = (15, 30, 45, 60)


def _write_profiles(workspace: Workspace, data_dir: str) -> DataFrame:
    users_df = with_preferences(
        ensure_parallelism(
            read_table(workspace.spark, data_dir, "user_profiles"), "user_id"
        )
    )
    return workspace.table(
        "profiles",
        users_df.select("user_id", "age", *PROFILE_CATEGORICAL_COLUMNS, "preferences"),
    )


def _with_category_preference(df: DataFrame) -> DataFrame:
    """Replace the ``preferences`` map with the ``preference`` weight for the row's category."""
    weight = fill_null(finite_or_null(try_element_at("preferences", "category")), 0.0)
    return df.withColumn(
        "preference", when(col("preferences").isNotNull(), weight)
    ).drop("preferences")


def _build_purchase_examples(
    actions_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Label distinct purchases of known products as positives and sample random products as negatives for each."""
    catalogue_df = materialize(
        number_rows(products_df.select("product_id"), [], ["product_id"], "number")
    )
    purchases_df = (
        actions_df.filter(is_action(PURCHASE))
        .select("user_id", "product_id")
        .distinct()
    )
    positives_df = skew_join(
        purchases_df, catalogue_df.drop("number"), ["product_id"], "semi"
    )
    draws_df = positives_df.withColumn(
        "draw", explode(sequence(lit(1), lit(NEGATIVES_PER_PURCHASE)))
    )
    random_index = random_below(
        max(catalogue_df.count(), 1), "negatives", "user_id", "product_id", "draw"
    )
    negatives_df = (
        draws_df.select("user_id", random_index.alias("number"))
        .join(catalogue_df, "number")
        .drop("number")
    )
    labelled_df = positives_df.withColumn("label", lit(1)).unionByName(
        negatives_df.withColumn("label", lit(0))
    )
    return materialize(
        labelled_df.groupBy("user_id", "product_id").agg(F.max("label").alias("label"))
    )


def _fit_purchase_model(
    actions_df: DataFrame, users_df: DataFrame, products_df: DataFrame
) -> TreeModel:
    pairs_df = left_join_tables(
        _build_purchase_examples(actions_df, products_df),
        [(["user_id"], users_df), (["product_id"], products_df)],
    )
    examples_df = materialize(_with_category_preference(pairs_df))
    encoder = TreeEncoder.fit(
        examples_df,
        ["category", *PROFILE_CATEGORICAL_COLUMNS],
        ["preference", "age", *PRODUCT_FEATURES],
    )
    return TreeModel.fit(
        examples_df,
        ["user_id", "product_id"],
        encoder,
        boosted_trees(trees=12, depth=3, step=0.3),
    )


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    per_category: int = 3,
) -> DataFrame:
    """Score the featured products for every user and keep the top ``per_category`` in each category.

    Boosted trees are trained on purchases before ``cutoff`` against randomly sampled negatives. Scoring cost scales
    with users times featured products. Each task keeps only its users' top rows, so the full set of scored pairs is
    never shuffled.
    """
    workspace = Workspace.open(
        spark,
        "product_recommendations",
        output_dir,
        cutoff=cutoff,
        per_category=per_category,
    )
    users_df = _write_profiles(workspace, data_dir)
    catalogue_df = read_table(spark, data_dir, "products")
    category_col = fill_null(path_level("category_path", 0), "missing").alias(
        "category"
    )
    products_df = catalogue_df.select("product_id", category_col, *PRODUCT_FEATURES)
    actions_df = read_actions(spark, data_dir, "product_id", before=cutoff)
    model = workspace.model(
        "model",
        TreeModel,
        lambda: _fit_purchase_model(actions_df, users_df, products_df),
    )

    def build_recommendations() -> DataFrame:
        candidates_df = _with_category_preference(
            cross_join_options(users_df, products_df.filter("featured"))
        )
        scored_df = model.score(candidates_df, "score").select(
            "user_id", "category", "product_id", "score"
        )
        ranked_df = top_k(
            scored_df,
            ["user_id", "category"],
            [desc("score"), "product_id"],
            per_category,
        )
        return ranked_df.select("user_id", "category", "rank", "product_id", "score")

    recommendations_df = workspace.table("recommendations", build_recommendations)
    workspace.csv(
        "offers",
        lambda: skew_join(
            recommendations_df,
            catalogue_df.filter("featured").select("product_id", "title", "price"),
            ["product_id"],
        ),
    )
    return recommendations_df


def _first_purchases(actions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    first_category = min_by("category", struct("action_time", "action_id"))
    return (
        actions_df.filter(is_action(PURCHASE) & col("category").isNotNull())
        .groupBy(*keys)
        .agg(first_category.alias("bought"))
    )


def _build_case_features(
    cases_df: DataFrame,
    history_df: DataFrame,
    categories: Sequence[str],
    users_df: DataFrame,
) -> DataFrame:
    """Build one feature row per case from the user's profile and per-category activity before the as-of date."""
    category_aggs = alias_columns(
        actions=count("*"),
        purchases=count_if(is_action(PURCHASE)),
        idle_days=datediff("as_of", F.max("day")),
    )
    prior_actions_df = history_df.filter(
        (col("day") < col("as_of")) & col("category").isNotNull()
    )
    entry = struct("category", struct("actions", "purchases", "idle_days"))
    activity_map = map_from_entries(collect_list(entry))
    case_aggs = alias_columns(
        activity=activity_map, actions=F.sum("actions"), purchases=F.sum("purchases")
    )
    activity_df = (
        prior_actions_df.groupBy(*CASE_KEYS, "category")
        .agg(*category_aggs)
        .groupBy(*CASE_KEYS)
        .agg(*case_aggs)
    )

    def build_category_features(index: int, category: str) -> dict[str, Column]:
        activity, preference = (
            try_element_at(name, lit(category)) for name in ("activity", "preferences")
        )
        shares = {
            f"{name}_share_{index}": safe_divide(activity[name], name, default=0)
            for name in ("actions", "purchases")
        }
        return {
            f"preference_{index}": preference,
            f"idle_days_{index}": activity["idle_days"],
            **shares,
        }

    feature_cols = {
        name: value
        for entry in enumerate(categories)
        for name, value in build_category_features(*entry).items()
    }
    joined_df = cases_df.join(activity_df, list(CASE_KEYS), "left").join(
        users_df, "user_id", "left"
    )
    return joined_df.withColumns(feature_cols).drop("activity", "preferences")


def _fit_category_model(
    history_df: DataFrame,
    categories: Sequence[str],
    users_df: DataFrame,
    cutoff: date,
    rounds: int,
) -> MulticlassTrees:
    backfill_df = history_df.withColumn(
        "as_of",
        explode(lit([cutoff - timedelta(days) for days in BACKFILL_OFFSET_DAYS])),
    )
    cases_df = _first_purchases(
        backfill_df.filter(col("day") >= col("as_of")), CASE_KEYS
    )
    examples_df = materialize(
        _build_case_features(cases_df, backfill_df, categories, users_df)
    )
    encoder = TreeEncoder.fit(
        examples_df,
        PROFILE_CATEGORICAL_COLUMNS,
        examples_df.drop(*CASE_KEYS, "bought", *PROFILE_CATEGORICAL_COLUMNS).columns,
    )
    return MulticlassTrees.fit(
        examples_df,
        CASE_KEYS,
        "bought",
        categories,
        encoder,
        boosted_trees(rounds, depth=2, step=0.3),
    )


def _report_hit_rates(
    workspace: Workspace,
    predictions_df: DataFrame,
    holdout_df: DataFrame,
    max_rank: int,
) -> None:
    outcomes_df = predictions_df.join(
        _first_purchases(holdout_df, ["user_id"]), "user_id"
    )
    errors_df = confusion_matrix(
        outcomes_df.filter("rank = 1 and category != bought"), "bought", "category"
    )
    run_concurrently(
        workspace.spark,
        lambda: workspace.report(
            "hit_rates", hit_rates(outcomes_df, "bought", "category", max_rank)
        ),
        lambda: workspace.report(
            "commonest_errors",
            errors_df.orderBy(desc("count"), "bought", "category").limit(20),
        ),
    )


def next_category_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    choices: int = 2,
    rounds: int = 12,
) -> DataFrame:
    """Predict the most likely categories of each user's first purchase on or after ``cutoff``.

    Each catalogue category gets a one-vs-rest model of ``rounds`` boosted trees. The features are the user's profile
    and per-category activity, in one row per user. Reports evaluate the predictions against subsequent purchases.
    """
    workspace = Workspace.open(
        spark,
        "next_category_model",
        output_dir,
        cutoff=cutoff,
        choices=choices,
        rounds=rounds,
    )
    category_col = path_level("category_path", 0).alias("category")
    products_df = read_table(spark, data_dir, "products").select(
        "product_id", category_col
    )
    categories = list(class_counts(products_df, "category"))
    users_df = _write_profiles(workspace, data_dir)
    actions_df = workspace.table(
        "actions",
        lambda: skew_join(
            read_actions(spark, data_dir, "product_id"), products_df, ["product_id"]
        ),
    )
    history_df = actions_df.filter(col("day") < cutoff)
    model = workspace.model(
        "model",
        MulticlassTrees,
        lambda: _fit_category_model(history_df, categories, users_df, cutoff, rounds),
    )

    def predict() -> DataFrame:
        snapshot_df = history_df.withColumn("as_of", lit(cutoff))
        features_df = _build_case_features(
            snapshot_df.select(*CASE_KEYS).distinct(),
            snapshot_df,
            list(model.members),
            users_df,
        )
        return model.ranked(features_df, ["user_id"], "category", choices)

    predictions_df = workspace.table("predictions", predict)
    _report_hit_rates(
        workspace, predictions_df, actions_df.filter(col("day") >= cutoff), choices
    )
    return predictions_df
