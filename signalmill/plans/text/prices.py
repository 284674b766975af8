"""Price prediction from listing text and product attributes."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, expm1, log1p

from signalmill.functions.codes import first_matching_rule, path_level
from signalmill.functions.columns import alias_columns
from signalmill.functions.hashing import random_below
from signalmill.functions.numeric import clip, finite_or_null
from signalmill.models.ensembles import FoldModels, refitted_scores
from signalmill.models.training import SEED, Predictor, training_set
from signalmill.models.trees import TreeEncoder, TreeModel, random_forest
from signalmill.models.wide import WideLearner, WideModel, indicators, token_bag
from signalmill.operators.cleaning import normalize_text
from signalmill.operators.encoding import Dictionary, with_sparse_vectors
from signalmill.operators.evaluation import regression_metrics
from signalmill.operators.reshape import level_counts
from signalmill.plans.text.term_features import LISTING_FIELDS, with_listing_terms
from signalmill.runtime import run_concurrently, ensure_parallelism
from signalmill.sources.storage import materialize
from signalmill.sources.tables import read_table
from signalmill.sources.workspace import Workspace

# Cardinality caps for brand and each category level; only the most frequent values get their own code.
LEVEL_LIMITS = {
    "brand": 4560,
    "category_1": 1290,
    "category_2": 1290,
    "category_3": 1290,
}
ATTRIBUTES = (*[f"{name}_code" for name in LEVEL_LIMITS], "item_condition", "shipping")
# One bin per value so the trees can split on any subset, plus bins for "missing" and unseen values.
TREE_BINS = max(LEVEL_LIMITS.values()) + 2
LINEAR_BLEND_WEIGHT = 0.75


def _prepare_listings(workspace: Workspace, data_dir: str) -> DataFrame:
    """Return products with ``split``, the log price as ``label`` and the ATTRIBUTES. Rare values are encoded as 0."""
    has_valid_price = finite_or_null("price") >= 1
    products_df = ensure_parallelism(
        read_table(workspace.spark, data_dir, "products"), "product_id"
    ).withColumns(
        {
            "split": first_matching_rule(
                {
                    "valid": has_valid_price & (col("product_id") % 20 == 0),
                    "train": has_valid_price,
                },
                "test",
            ),
            "label": log1p("price"),
            "brand": normalize_text("brand", [""]),
            **{
                f"category_{level + 1}": path_level("category_path", level)
                for level in range(3)
            },
        }
    )
    counts = level_counts(products_df.filter("split = 'train'"), list(LEVEL_LIMITS))
    dictionary = workspace.model(
        "levels", Dictionary, lambda: Dictionary.most_frequent(counts, LEVEL_LIMITS)
    )
    return dictionary.encode(products_df, unseen=0)


def _write_prices(
    workspace: Workspace, scored_df: DataFrame, log_price: Column
) -> DataFrame:
    predicted_price = expm1(clip(log_price, 0.0, 700.0)).alias("predicted_price")
    prices_df = workspace.table(
        "prices", scored_df.select("product_id", "split", predicted_price, "price")
    )
    validation_df = prices_df.filter("split = 'valid'")
    test_df = prices_df.filter("split = 'test'").select("product_id", "predicted_price")
    run_concurrently(
        workspace.spark,
        lambda: workspace.report(
            "validation", regression_metrics(validation_df, "price", "predicted_price")
        ),
        lambda: workspace.csv("submission", test_df, ["product_id"]),
    )
    return prices_df.drop("price")


def _with_features(listings_df: DataFrame) -> DataFrame:
    """Add and materialize ``features``: one-hot attributes and a unit-length bag of terms for each text field."""
    features_col = concat(
        indicators(ATTRIBUTES), *[token_bag(field, field) for field in LISTING_FIELDS]
    )
    features_df = with_listing_terms(listings_df).withColumn("features", features_col)
    return materialize(
        features_df.select(
            "product_id", "split", "price", "label", *ATTRIBUTES, "features"
        )
    )


def _fit_trees(train_df: DataFrame, trees: int) -> TreeModel:
    booster = GBTRegressor(
        maxIter=trees,
        maxDepth=4,
        stepSize=0.25,
        minInstancesPerNode=5,
        maxBins=TREE_BINS,
        seed=SEED,
    )
    return TreeModel.fit(
        train_df,
        ["product_id"],
        TreeEncoder.fit(train_df, ATTRIBUTES, [], TREE_BINS),
        booster,
    )


def listing_price_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: int = 8,
    penalty: float = 2.0,
    min_count: int = 1,
    tolerance: float = 1e-4,
    max_passes: int = 200,
) -> DataFrame:
    """Predict every product's price by blending ridge regression on its text with boosted trees on its attributes.

    Both models fit the log price, so they minimise relative error. Every twentieth priced product is held out for
    validation, and products without a valid price form the test set. The vocabulary size is uncapped: every unigram
    and bigram in at least ``min_count`` training products gets a row in the regression's weights table. See
    :class:`signalmill.models.wide.WideLearner` for its hyperparameters and ``reports/training`` for its convergence.
    """
    ridge = WideLearner(
        penalty=penalty, min_count=min_count, tolerance=tolerance, max_passes=max_passes
    )
    workspace = Workspace.open(
        spark, "listing_price_model", output_dir, trees=trees, **vars(ridge)
    )
    listings_df = _with_features(_prepare_listings(workspace, data_dir))
    train_df = listings_df.filter("split = 'train'")
    linear_model, tree_model = run_concurrently(
        spark,
        lambda: workspace.model(
            "linear", WideModel, lambda: ridge.fit(train_df, ["product_id"])
        ),
        lambda: workspace.model(
            "trees", TreeModel, lambda: _fit_trees(train_df.drop("features"), trees)
        ),
    )
    workspace.progress("training", linear_model.losses)
    scored_df = tree_model.score(
        linear_model.score(listings_df, ["product_id"], "by_text"), "by_attributes"
    )
    blended_log_price = LINEAR_BLEND_WEIGHT * col("by_text") + (
        1 - LINEAR_BLEND_WEIGHT
    ) * col("by_attributes")
    return _write_prices(workspace, scored_df, blended_log_price)


def listing_price_stack(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 3,
    refit: bool = False,
    trees: int = 12,
    max_steps: int = 100,
) -> DataFrame:
    """Predict prices from attributes alone by stacking an elastic net, a Huber regression and a random forest.

    A linear meta-model is fitted on their out-of-fold predictions. Validation and test products are scored by
    averaging the fold models or, with ``refit``, by models refitted on the full training set. The splits match those
    of :func:`listing_price_model`.
    """
    workspace = Workspace.open(
        spark,
        "listing_price_stack",
        output_dir,
        folds=folds,
        refit=refit,
        trees=trees,
        max_steps=max_steps,
    )
    listings_df = _prepare_listings(workspace, data_dir)
    is_train = col("split") == "train"
    dictionary = Dictionary.by_frequency(listings_df.filter(is_train), ATTRIBUTES)
    extra_cols = alias_columns(
        fold=random_below(folds, "price folds", "product_id"),
        entries=dictionary.one_hot(),
    )
    encoded_df = dictionary.encode(listings_df).select(
        "product_id", "split", "price", "label", *ATTRIBUTES, *extra_cols
    )
    sparse_df = with_sparse_vectors(encoded_df, "entries", dictionary.width)
    tree_features_df = materialize(
        TreeEncoder([], dictionary, TREE_BINS).transform(sparse_df.drop("features"))
    )
    linear_estimators = {
        "elastic_net": LinearRegression(
            regParam=0.01, elasticNetParam=0.5, maxIter=max_steps, tol=1e-4
        ),
        "huber": LinearRegression(
            regParam=0.01, loss="huber", maxIter=max_steps, tol=1e-4
        ),
    }
    tree_estimators = {
        "forest": random_forest(trees, depth=6, min_leaf=2, maxBins=TREE_BINS)
    }

    def score_base_models(features_df: DataFrame, estimators: dict) -> DataFrame:
        train_df = features_df.filter(is_train)
        holdout_df = features_df.filter(~is_train)
        with training_set(train_df, ["product_id"]) as prepared_df:
            models = FoldModels.fit(prepared_df, estimators, folds)
            holdout_df = (
                refitted_scores(prepared_df, estimators, holdout_df)
                if refit
                else models.averaged(holdout_df)
            )
        return models.out_of_fold(train_df).unionByName(holdout_df).drop("features")

    def build_base_scores() -> DataFrame:
        linear_scores_df, tree_scores_df = run_concurrently(
            spark,
            lambda: score_base_models(sparse_df, linear_estimators),
            lambda: score_base_models(tree_features_df, tree_estimators),
        )
        return linear_scores_df.join(
            tree_scores_df.select("product_id", *tree_estimators), "product_id"
        )

    base_scores_df = workspace.table("out_of_fold", build_base_scores).withColumn(
        "features", array_to_vector(array(*linear_estimators, *tree_estimators))
    )

    def fit_meta_model() -> Predictor:
        with training_set(
            base_scores_df.filter(is_train), ["product_id"]
        ) as prepared_df:
            return Predictor.fit(
                LinearRegression(regParam=0.001), prepared_df, if_empty=0.0
            )

    stacked_df = workspace.model("second_level", Predictor, fit_meta_model).score(
        base_scores_df, "stacked"
    )
    return _write_prices(workspace, stacked_df, col("stacked"))
