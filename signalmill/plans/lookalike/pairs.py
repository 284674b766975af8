"""Field-aware feature export and factorisation machine scoring for creative-user pairs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    create_map,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from signalmill.functions.codes import first_matching_rule, recode
from signalmill.functions.columns import alias_columns
from signalmill.functions.entries import deduplicate_entries
from signalmill.functions.numeric import fill_null
from signalmill.models.wide import (
    FEATURES,
    WideLearner,
    WideModel,
    indicators,
    token_bag,
)
from signalmill.operators.encoding import Dictionary
from signalmill.operators.evaluation import mean_group_auc
from signalmill.operators.joins import left_join_tables
from signalmill.operators.skew import skew_join
from signalmill.plans.ads.inputs import (
    AD_IDS,
    DEMOGRAPHICS,
    is_labelled,
    read_creatives,
    read_pairs,
)
from signalmill.plans.lookalike.profiles import profile_tokens, read_profiles
from signalmill.runtime import run_concurrently, map_concurrently, ensure_parallelism
from signalmill.sources.sparse_text import field_item, sparse_line
from signalmill.sources.storage import materialize
from signalmill.sources.workspace import Workspace

PAIR_KEYS = ("creative_id", "user_id")
AD_FIELDS = ("creative_id", "advertiser_id")
USER_FIELDS = ("LBS", "interest1", "interest2", "kw1", "topic1")
FIELDS = (*AD_FIELDS, *USER_FIELDS)
RARE_INDEX = 1
USER_CATEGORICAL_COLUMNS = ("age_band", *DEMOGRAPHICS, "residence_province")


def lookalike_field_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_pairs: int = 100,
) -> DataFrame:
    """Write creative-user pairs as ``field:index:1`` lines, mapping all rare tokens in a field to one index.

    Each token depends on only the creative or the user, so tokens are counted and encoded once per creative and
    once per user. The encoded strings are then joined to the pairs and concatenated.
    """
    workspace = Workspace.open(
        spark, "lookalike_field_export", output_dir, min_pairs=min_pairs
    )
    lines = workspace.table(
        "lines", lambda: _build_sparse_lines(workspace, data_dir, min_pairs)
    )
    splits = {
        "labelled": lines.filter(is_labelled()),
        "unlabelled": lines.filter(~is_labelled()),
    }
    workspace.texts(splits, "line", order_by=PAIR_KEYS)
    return lines


def _build_sparse_lines(
    workspace: Workspace, data_dir: str, min_pairs: int
) -> DataFrame:
    spark = workspace.spark
    pairs = materialize(read_pairs(spark, data_dir))
    ads, users = (
        pairs.groupBy(key_col).agg(count_if(is_labelled()).alias("pairs"))
        for key_col in PAIR_KEYS
    )
    ad_field_map = create_map(
        *[
            expr
            for field in AD_FIELDS
            for expr in (lit(field), col(field).cast("string"))
        ]
    )
    ads = ads.join(read_creatives(spark, data_dir), "creative_id", "left")
    ad_tokens, user_tokens = run_concurrently(
        spark,
        lambda: materialize(
            ads.select(
                "creative_id", "pairs", explode(ad_field_map).alias("field", "level")
            ).dropna()
        ),
        lambda: materialize(
            users.join(profile_tokens(spark, data_dir, USER_FIELDS), "user_id")
        ),
    )

    tokens = ad_tokens.unionByName(user_tokens, allowMissingColumns=True)
    frequent_tokens = (
        tokens.groupBy("field", "level")
        .agg(F.sum("pairs").alias("count"))
        .filter(col("count") >= min_pairs)
    )
    vocabulary = workspace.table(
        "vocabulary",
        lambda: _build_vocabulary(Dictionary.from_counts(frequent_tokens, FIELDS)),
    )

    ad_items, user_items = run_concurrently(
        spark,
        lambda: _encode_tokens(ad_tokens, "creative_id", vocabulary),
        lambda: _encode_tokens(user_tokens, "user_id", vocabulary),
    )
    joined = left_join_tables(
        pairs, [(["creative_id"], ad_items), (["user_id"], user_items)]
    )
    return joined.select(
        *pairs.columns,
        sparse_line("label", [f"{key_col}_items" for key_col in PAIR_KEYS]).alias(
            "line"
        ),
    )


def _build_vocabulary(dictionary: Dictionary) -> DataFrame:
    index = col("code") + recode("field", dictionary.offsets) + RARE_INDEX
    return dictionary.table.select("field", "level", "count", index.alias("index"))


def _encode_tokens(tokens: DataFrame, key_col: str, vocabulary: DataFrame) -> DataFrame:
    field_id = recode("field", {field: i for i, field in enumerate(FIELDS)})
    entries = sort_array(
        collect_set(
            struct(*alias_columns(field=field_id, index=fill_null("index", RARE_INDEX)))
        )
    )
    items = array_join(
        transform(entries, lambda entry: field_item(entry["field"], entry["index"])),
        " ",
    )
    indexed = skew_join(tokens, vocabulary.drop("count"), ["field", "level"])
    return materialize(indexed.groupBy(key_col).agg(items.alias(f"{key_col}_items")))


def _field_prefixed_tokens() -> Column:
    """Return the tokens in a user's feature line, each prefixed with its field name."""

    def prefix_tokens(entry: Column) -> Column:
        return transform(
            entry["value"], lambda token: concat_ws(" ", entry["key"], token)
        )

    return flatten(
        transform(
            F.filter(
                deduplicate_entries("entries"), lambda entry: entry["key"] != "uid"
            ),
            prefix_tokens,
        )
    )


def _build_pair_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the pairs (with ``split`` and ``label``), creative features (``of_ad``) and user features (``of_user``)."""
    split = first_matching_rule(
        {"test": ~is_labelled(), "valid": col("user_id") % 10 == 0}, "train"
    )
    ad_features = indicators(["creative_id", *AD_IDS])
    user_features = concat(
        indicators(USER_CATEGORICAL_COLUMNS),
        token_bag("feature_line", _field_prefixed_tokens()),
    )
    tables = [
        read_pairs(spark, data_dir).withColumn("split", split),
        read_creatives(spark, data_dir).select(
            "creative_id", ad_features.alias("of_ad")
        ),
        read_profiles(spark, data_dir).select(
            "user_id", user_features.alias("of_user")
        ),
    ]
    return map_concurrently(spark, materialize, tables)


def _fit_factorization_machine(
    learner: WideLearner, pairs: DataFrame, ads: DataFrame, users: DataFrame
) -> WideModel:
    """Fit the model on pairs that reference user and creative features by hash, to avoid copying them to every row."""
    feature_tables = [("of_user", "user_id", users), ("of_ad", "creative_id", ads)]
    lookups, shared_features = [], {}
    for feature_col, key_col, df in feature_tables:
        # A join key may have several feature records, each of which produces a training row.
        hashed = df.select(
            key_col,
            xxhash64(key_col, feature_col).alias(feature_col),
            col(feature_col).alias("features"),
        )
        lookups.append(([key_col], hashed.drop("features")))
        shared_features[feature_col] = hashed.drop(key_col)
    training_df = materialize(left_join_tables(pairs, lookups)).withColumn(
        "features", array().cast(FEATURES)
    )
    return learner.fit(training_df, PAIR_KEYS, shared=shared_features)


def _with_pair_features(
    pairs: DataFrame, ads: DataFrame, users: DataFrame
) -> DataFrame:
    """Join creative and user features to the pairs and concatenate them into ``features``."""
    joined = left_join_tables(
        ensure_parallelism(pairs, *PAIR_KEYS),
        [(["creative_id"], ads), (["user_id"], users)],
    )
    features = concat(coalesce("of_ad", array()), coalesce("of_user", array()))
    return materialize(
        joined.select(*PAIR_KEYS, "split", "label", features.alias("features"))
    )


def lookalike_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors: int = 8,
    penalty: float = 10.0,
    factor_penalty: float = 4.0,
    min_count: int = 1,
    tolerance: float = 1e-4,
    max_passes: int = 200,
) -> DataFrame:
    """Score creative-user pairs with a factorisation machine, holding out every tenth user for validation.

    Every ID, category and token that occurs in at least ``min_count`` training pairs gets a row in the model's weight
    table, with no limit on vocabulary size. See :class:`signalmill.models.wide.WideLearner` for the hyperparameters.
    The training loss history is written to ``reports/training``.
    """
    learner = WideLearner(
        True, penalty, factors, factor_penalty, min_count, tolerance, max_passes
    )
    workspace = Workspace.open(spark, "lookalike_scores", output_dir, **vars(learner))

    def fit_and_score() -> DataFrame:
        pairs, ads, users = _build_pair_tables(spark, data_dir)
        train = pairs.filter("split = 'train'")
        model = workspace.model(
            "model",
            WideModel,
            lambda: _fit_factorization_machine(learner, train, ads, users),
        )
        workspace.progress("training", model.losses)
        return model.score(
            _with_pair_features(pairs.filter("split != 'train'"), ads, users),
            PAIR_KEYS,
            "score",
        )

    scores = workspace.table("scores", fit_and_score)
    validation_scores = scores.filter("split = 'valid'")
    run_concurrently(
        spark,
        lambda: workspace.report(
            "validation",
            lambda: mean_group_auc(validation_scores, "score", "label", "creative_id"),
        ),
        lambda: workspace.csv(
            "submission",
            scores.filter("split = 'test'").select(*PAIR_KEYS, "score"),
            order_by=PAIR_KEYS,
        ),
    )
    return scores
