"""Sparse click feature exports for model training in Spark or external tools."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline_outer,
    lit,
    size,
    transform,
    unwrap_udt,
    when,
)

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import indicator, log_square_bucket
from signalmill.operators.encoding import Dictionary, hashed_buckets, count_indices
from signalmill.operators.skew import KeyProfile, skew_join
from signalmill.plans.ads.inputs import (
    CLICK_FIELDS,
    is_labelled,
    is_unlabelled,
    read_clicks,
    read_creatives,
    read_users,
)
from signalmill.runtime import map_concurrently, ensure_parallelism
from signalmill.sources.sparse_text import (
    field_item,
    hashed_index,
    read_sparse_lines,
    sparse_item,
    sparse_line,
)
from signalmill.sources.storage import materialize
from signalmill.sources.workspace import Workspace

HASH_BUCKETS = 2**15
FIELD_BUCKETS = 99_999
# Exported fields in output order, grouped by the dimension they belong to.
EXPORT_CONTEXT = ("position_id", "connection_type", "telecoms_operator")
EXPORT_AD = ("advertiser_id", "app_id")
EXPORT_USER = ("age", "gender", "user_clicks")
EXPORT_FIELDS = ("creative_id", *EXPORT_CONTEXT, *EXPORT_AD, *EXPORT_USER)


def with_hashed_entries(clicks_df: DataFrame, buckets: int) -> DataFrame:
    """Add an ``entries`` column with the hash buckets of each click's fields and the field count per bucket."""
    return clicks_df.withColumn(
        "entries", count_indices(hashed_buckets(CLICK_FIELDS, buckets))
    )


def hashed_click_features(
    spark: SparkSession, data_dir: str, buckets: int = HASH_BUCKETS
) -> DataFrame:
    """Hash each click's fields into a fixed number of buckets; this needs no dictionary and no fitting."""
    hashed_df = with_hashed_entries(read_clicks(spark, data_dir, heavy=True), buckets)
    return hashed_df.select(
        "click_id", inline_outer("entries").alias("bucket", "weight")
    )


def conversion_field_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = FIELD_BUCKETS,
) -> DataFrame:
    """Write ``train`` and ``test`` directories of hashed ``field:index:1`` lines for a field-aware factorisation machine.

    The format requires a label, so unlabelled clicks are written with a 1. Hashing is the expensive step, so it
    is done once per creative, context and user, and the encoded strings are then joined to the clicks.
    """
    workspace = Workspace.open(
        spark, "conversion_field_export", output_dir, buckets=buckets
    )

    def encode_fields(*fields: str) -> Column:
        return array(
            *[
                field_item(EXPORT_FIELDS.index(field), hashed_index(field, buckets))
                for field in fields
            ]
        )

    def build_lines() -> DataFrame:
        clicks_df = read_clicks(spark, data_dir).select(
            "click_id", "label", "creative_id", "user_id", *EXPORT_CONTEXT
        )
        users_df = clicks_df.groupBy("user_id").agg(
            log_square_bucket(count("*")).alias("user_clicks")
        )
        users_df = users_df.join(read_users(spark, data_dir), "user_id", "left")
        ads_df = (
            clicks_df.select("creative_id")
            .distinct()
            .join(read_creatives(spark, data_dir), "creative_id", "left")
        )
        lookup_dfs = {
            ("user_id",): users_df.select(
                "user_id", encode_fields(*EXPORT_USER).alias("user")
            ),
            ("creative_id",): ads_df.select(
                "creative_id",
                *alias_columns(
                    creative=encode_fields("creative_id"), ad=encode_fields(*EXPORT_AD)
                ),
            ),
            EXPORT_CONTEXT: clicks_df.select(*EXPORT_CONTEXT)
            .distinct()
            .withColumn("context", encode_fields(*EXPORT_CONTEXT)),
        }
        joined_df = ensure_parallelism(clicks_df, "click_id")
        profile = KeyProfile(clicks_df, clicks_df.columns, "click_id")
        for join_keys, lookup_df in zip(
            lookup_dfs, map_concurrently(spark, materialize, lookup_dfs.values())
        ):
            joined_df = skew_join(
                joined_df,
                lookup_df,
                join_keys,
                profile=profile,
                null_safe=join_keys == EXPORT_CONTEXT,
            )
        line = sparse_line(
            indicator(col("label") != 0), ["creative", "context", "ad", "user"]
        )
        return joined_df.select(
            "click_id",
            *alias_columns(
                split=when(is_unlabelled(), "test").otherwise("train"), line=line
            ),
        )

    lines_df = workspace.table("lines", build_lines)
    split_dfs = {
        split: lines_df.filter(col("split") == split) for split in ("train", "test")
    }
    workspace.texts(split_dfs, "line", order_by=["click_id"])
    return lines_df


def one_hot_sparse_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``train`` and ``test`` directories of one-hot ``index:1`` lines, using a dictionary fitted on training clicks.

    Both directories are read back as vectors and validated against what was written, so a corrupt export fails here
    rather than during training.
    """
    workspace = Workspace.open(spark, "one_hot_sparse_export", output_dir)
    train_df = read_clicks(spark, data_dir).filter(is_labelled())
    dictionary = workspace.model(
        "dictionary", Dictionary, lambda: Dictionary.fit(train_df, CLICK_FIELDS)
    )

    def build_lines() -> DataFrame:
        encoded_df = dictionary.encode(read_clicks(spark, data_dir, heavy=True))
        items = [
            sparse_item(col(f"{field}_code") + offset)
            for field, offset in dictionary.offsets.items()
        ]
        return encoded_df.select(
            "click_id",
            "label",
            *alias_columns(
                indices=dictionary.indices(), line=sparse_line("label", items)
            ),
        )

    lines_df = workspace.table("lines", build_lines)
    split_dfs = {
        "train": lines_df.filter(is_labelled()),
        "test": lines_df.filter(~is_labelled()),
    }

    def export_and_validate(split: str) -> None:
        vectors_df = read_sparse_lines(
            spark,
            workspace.text(split, split_dfs[split], "line", ["click_id"]),
            dictionary.width,
        )
        indices = transform(
            unwrap_udt(col("features"))["indices"], lambda index: index + 1
        )
        if _fingerprint(vectors_df.withColumn("indices", indices)) != _fingerprint(
            split_dfs[split]
        ):
            raise RuntimeError(
                f"the {split} export does not read back as it was written"
            )

    map_concurrently(spark, export_and_validate, split_dfs)
    return lines_df.select(
        "click_id",
        "line",
        *alias_columns(
            active=size("indices"), width=lit(dictionary.width).cast("long")
        ),
    )


def _fingerprint(df: DataFrame) -> tuple:
    row_hash = "xxhash64(int(label), cast(indices as array<bigint>))"
    return tuple(
        df.selectExpr("count(*)", f"sum(cast({row_hash} as decimal(38, 0)))").first()
    )
