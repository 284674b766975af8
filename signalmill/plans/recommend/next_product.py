"""Predict the next product a user will interact with."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import fill_null, safe_divide
from signalmill.models.sequences import NextItemModel
from signalmill.operators.ordered import OrderedGroups, group_size, row_index, top_k
from signalmill.plans.targeting.inputs import read_actions
from signalmill.sources.storage import materialize
from signalmill.sources.workspace import Workspace


def _read_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(user, item, age)`` rows, where ``age`` is the number of later product actions by the same user."""
    actions = read_actions(spark, data_dir, "product_id").dropna(subset=["product_id"])
    actions = materialize(
        actions.select("user_id", "action_time", "action_id", "product_id")
    )
    by_user = OrderedGroups.of(actions, ["user_id"], ["action_time", "action_id"])
    numbered = by_user.scan(place=row_index(), actions=group_size()).rows
    return numbered.select(
        *alias_columns(
            user="user_id", item="product_id", age=col("actions") - 1 - col("place")
        )
    )


def _mean_reciprocal_rank(recommendations: DataFrame) -> DataFrame:
    reciprocal_rank_sum = fill_null(
        F.sum(when(col("product_id") == col("hidden_id"), 1 / col("rank"))), 0.0
    )
    user_count = count_if(col("rank") == 1)
    return recommendations.agg(
        *alias_columns(
            users=user_count,
            reciprocal_rank=safe_divide(reciprocal_rank_sum, user_count),
        )
    )


def next_product_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 64,
    window: int = 10,
    decay: float = 0.5,
    choices: int = 10,
) -> DataFrame:
    """Recommend the most likely next products for every fifth user, holding out their last action for evaluation.

    A :class:`signalmill.models.sequences.NextItemModel` is trained only on the other users. It learns product
    transitions and how often users revisit one of their last ``window`` products. ``reports/held_out`` gives the mean
    reciprocal rank of ``hidden_id``. ``reports/recent_products`` gives the same metric for a baseline that recommends
    each user's most recent products.
    """
    workspace = Workspace.open(
        spark,
        "next_product_model",
        output_dir,
        size=size,
        window=window,
        decay=decay,
        choices=choices,
    )
    histories = workspace.table(
        "histories", lambda: _read_user_histories(spark, data_dir)
    )
    is_holdout = col("user") % 5 == 0
    model = workspace.model(
        "model",
        NextItemModel,
        lambda: NextItemModel.fit(histories.filter(~is_holdout), size, window, decay),
    )
    prior_actions = histories.filter(is_holdout & (col("age") > 0)).withColumn(
        "age", col("age") - 1
    )
    ground_truth = histories.filter(is_holdout & (col("age") == 0)).select(
        *alias_columns(user_id="user", hidden_id="item")
    )

    def join_ground_truth(ranked: DataFrame) -> DataFrame:
        return ranked.withColumnsRenamed(
            {"user": "user_id", "item": "product_id"}
        ).join(ground_truth, "user_id")

    recommendations = workspace.table(
        "lists", lambda: join_ground_truth(model.recommend(prior_actions, choices))
    )
    baseline = top_k(
        prior_actions.groupBy("user", "item").agg(F.min("age").alias("age")),
        ["user"],
        ["age"],
        choices,
    )
    workspace.report("held_out", _mean_reciprocal_rank(recommendations))
    workspace.report(
        "recent_products", _mean_reciprocal_rank(join_ground_truth(baseline))
    )
    return recommendations
