"""Product category classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from signalmill.functions.codes import first_matching_rule, path_level, recode
from signalmill.models.multiclass import MulticlassTrees, class_counts
from signalmill.models.trees import TreeEncoder, boosted_trees
from signalmill.operators.cleaning import normalize_text
from signalmill.operators.evaluation import confusion_matrix, hit_rates
from signalmill.runtime import run_concurrently, create_local_dataframe
from signalmill.sources.tables import read_table
from signalmill.sources.workspace import Workspace

# Brand is the strongest predictor of category, so allow enough bins for many distinct brands.
TREE_BINS = 1024
_RESULT_SCHEMA = "product_id bigint, category string, split string, actual string, prob double, rank int"


def product_category_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    label: str = "top_category",
    categorical: Sequence[str] = ("brand", "item_condition", "shipping"),
    numeric: Sequence[str] = ("price", "period_days"),
    rounds: int = 30,
) -> DataFrame:
    """Predict category probabilities for every product using class-weighted boosted trees on its attributes.

    ``label`` is any product column, or ``top_category`` for the first level of the category path. Every fifth
    labelled product is held out for validation, and unlabelled products form the test set. Each training row's
    sample weight is one minus the relative frequency of its class.
    """
    workspace = Workspace.open(
        spark,
        "product_category_trees",
        output_dir,
        label=label,
        categorical=categorical,
        numeric=numeric,
        rounds=rounds,
    )
    derived_cols = {
        "top_category": path_level("category_path", 0),
        "brand": normalize_text("brand", [""]),
    }
    split_col = first_matching_rule(
        {"test": col("actual").isNull(), "valid": col("product_id") % 5 == 0}, "train"
    )
    products_df = read_table(spark, data_dir, "products").withColumns(derived_cols)
    products_df = products_df.withColumn(
        "actual", col(label).cast("string")
    ).withColumn("split", split_col)
    train_df = products_df.filter("split = 'train'")
    label_counts = class_counts(train_df, "actual")
    if len(label_counts) < 2:
        return create_local_dataframe(spark, [], _RESULT_SCHEMA)

    def fit_model() -> MulticlassTrees:
        class_weight = 1 - recode("actual", label_counts) / sum(label_counts.values())
        encoder = TreeEncoder.fit(train_df, categorical, numeric, TREE_BINS)
        booster = boosted_trees(
            rounds, depth=2, step=0.1, min_leaf=5, maxBins=TREE_BINS
        )
        return MulticlassTrees.fit(
            train_df,
            ["product_id"],
            "actual",
            list(label_counts),
            encoder,
            booster,
            class_weight,
        )

    model = workspace.model("model", MulticlassTrees, fit_model)
    ranked_df = workspace.table(
        "ranked",
        lambda: model.ranked(
            products_df, ["product_id", "split", "actual"], "category"
        ),
    )
    validation_df = ranked_df.filter("split = 'valid'")
    importances_df = create_local_dataframe(
        spark, model.importances().items(), "feature string, importance double"
    )
    run_concurrently(
        spark,
        lambda: workspace.report("importances", importances_df),
        lambda: workspace.report(
            "confusion",
            confusion_matrix(validation_df.filter("rank = 1"), "actual", "category"),
        ),
        lambda: workspace.report(
            "hit_rates", hit_rates(validation_df, "actual", "category", 2)
        ),
    )
    return ranked_df.select("product_id", "category", "split", "actual", "prob", "rank")
