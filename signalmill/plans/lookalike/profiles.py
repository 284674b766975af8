"""Parse multi-valued user profile features, count their tokens and build interest embeddings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from signalmill.functions.columns import alias_columns
from signalmill.functions.entries import parse_field_entries, get_last_value
from signalmill.models.embeddings import learn_vectors, mean_vectors
from signalmill.operators.encoding import Dictionary, token_counts, with_sparse_vectors
from signalmill.operators.reshape import entries_to_map, expand_map_column
from signalmill.operators.skew import skew_join
from signalmill.plans.ads.inputs import read_users
from signalmill.runtime import ensure_parallelism
from signalmill.sources.storage import materialize
from signalmill.sources.workspace import Workspace

COUNTED_FIELDS = ("appIdInstall", "interest1", "interest2", "kw1", "topic1")


def read_profiles(
    spark: SparkSession, data_dir: str, separator: str = " "
) -> DataFrame:
    """Read user profiles and parse ``feature_line`` into an ``entries`` column."""
    users = ensure_parallelism(read_users(spark, data_dir), "user_id")
    return users.withColumn("entries", parse_field_entries("feature_line", separator))


def profile_tokens(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Return one ``(user_id, field, level)`` row per user, field and distinct token."""
    token_arrays = [
        array_distinct(get_last_value("entries", field)).alias(field)
        for field in fields
    ]
    long_df = (
        read_profiles(spark, data_dir)
        .select("user_id", *token_arrays)
        .unpivot("user_id", None, "field", "tokens")
    )
    return long_df.select("user_id", "field", explode("tokens").alias("level"))


def lookalike_profile_parse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse feature lines into a ``users`` table with one array column per field, and return them in long format."""
    workspace = Workspace.open(spark, "lookalike_profile_parse", output_dir)
    parsed = workspace.table(
        "fields",
        lambda: read_profiles(spark, data_dir, r"\s+").select(
            "user_id", entries_to_map("entries").alias("fields")
        ),
    )
    workspace.table("users", lambda: expand_map_column(parsed, "fields"))
    long_df = parsed.select("user_id", explode("fields").alias("field", "tokens"))
    return long_df.select(
        "user_id",
        "field",
        *alias_columns(
            field_values=array_join("tokens", " "), value_count=F.size("tokens")
        )
    )


def profile_token_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fields: Sequence[str] = COUNTED_FIELDS,
) -> DataFrame:
    """Count each user's tokens using a vocabulary that maps each (field, token) pair to a unique 1-based ``slot``.

    Saves the ``vocabulary`` and a ``vectors`` table with one sparse count vector per user. Vector indices are 0-based.
    """
    workspace = Workspace.open(spark, "profile_token_counts", output_dir, fields=fields)
    profiles = read_profiles(spark, data_dir, r"\s+")
    tokens = token_counts(
        profiles,
        ["user_id"],
        {field: get_last_value("entries", field) for field in fields},
    )
    tokens = workspace.table("tokens", tokens)
    vocabulary = workspace.model(
        "vocabulary", Dictionary, lambda: Dictionary.of_tokens(tokens, fields)
    )

    def build_vectors() -> DataFrame:
        encoded = vocabulary.multi_hot(tokens, "user_id", "occurrences")
        users = (
            read_users(spark, data_dir)
            .select("user_id")
            .join(encoded, "user_id", "left")
        )
        filled = users.withColumn("entries", coalesce("entries", array()))
        return with_sparse_vectors(
            filled, "entries", vocabulary.width, "counts", max_width=2**31 - 1
        )

    workspace.table("vectors", build_vectors)
    output_columns = alias_columns(
        token="level",
        occurrences="occurrences",
        width=lit(vocabulary.width).cast("long"),
    )
    return vocabulary.with_slots(tokens).select(
        "user_id", "slot", "field", *output_columns
    )


def interest_embeddings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    field: str = "interest1",
    keep_percent: int = 80,
    size: int = 10,
) -> DataFrame:
    """Compute each user's mean interest embedding, dropping the least frequent interests as noise."""
    workspace = Workspace.open(
        spark,
        "interest_embeddings",
        output_dir,
        field=field,
        keep_percent=keep_percent,
        size=size,
    )
    tokens = read_profiles(spark, data_dir).select(
        "user_id", posexplode_outer(get_last_value("entries", field))
    )
    tokens = materialize(tokens.withColumnRenamed("col", "level"))
    counts = materialize(
        tokens.dropna().groupBy(lit(field).alias("field"), "level").count()
    )
    vocabulary = Dictionary.most_frequent(
        counts, {field: counts.count() * keep_percent // 100}
    ).table
    frequent_token = when(col("code").isNotNull(), struct("pos", "level"))
    by_user = skew_join(tokens, vocabulary.select("level", "code"), ["level"]).groupBy(
        "user_id"
    )
    sequences = materialize(
        by_user.agg(sort_array(collect_list(frequent_token))["level"].alias("tokens"))
    )
    vectors = workspace.table(
        "vectors", lambda: learn_vectors(sequences, "tokens", size, window=2, passes=3)
    )
    return mean_vectors(sequences, "user_id", "tokens", vectors, size)
