"""Click log ingestion: validation, indexing and enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from signalmill.functions.codes import first_matching_rule
from signalmill.functions.numeric import fill_null
from signalmill.functions.times import (
    is_valid_packed_time,
    packed_day,
    packed_hour,
    packed_minute,
    packed_seconds,
)
from signalmill.operators.ordered import number_rows
from signalmill.operators.reshape import union_tables
from signalmill.plans.ads.inputs import (
    AD_IDS,
    FIRST_CLICK_DAY,
    UNLABELLED,
    list_click_days,
    is_on_days,
    read_clicks,
)
from signalmill.runtime import run_concurrently
from signalmill.sources.files import read_csv
from signalmill.sources.storage import materialize
from signalmill.sources.tables import SCHEMAS
from signalmill.sources.workspace import Workspace

# Input splits in indexing order, mapped to the columns missing from their files.
INPUTS = {"train": (), "test": ("conversion_time",)}


def validate_clicks(clicks: DataFrame, first_day: int = FIRST_CLICK_DAY) -> DataFrame:
    """Decode click times and add a ``status`` column with the first failed validation rule, or ``ok``."""
    label = col("label")
    converted_at = col("conversion_time")
    is_valid_time = is_valid_packed_time("click_time")
    decoders = {
        "day": packed_day,
        "hour": packed_hour,
        "minute": packed_minute,
        "seconds": packed_seconds,
    }
    is_valid_conversion = fill_null(converted_at >= col("click_time"), False)
    rejection_rules = {
        "bad_time": ~is_valid_time,
        "bad_label": ~fill_null(label.isin(UNLABELLED, 0, 1), False),
        "early": packed_day("click_time") < first_day,
        "bad_conversion": ((label == 1) & ~is_valid_conversion)
        | ((label == 0) & converted_at.isNotNull()),
    }
    time_columns = {
        name: when(is_valid_time, decode("click_time"))
        for name, decode in decoders.items()
    }
    return clicks.withColumns(
        {**time_columns, "status": first_matching_rule(rejection_rules, "ok")}
    )


def _ingest_input(
    workspace: Workspace, input_dir: str, split: str, first_day: int, first_index: int
) -> DataFrame:
    """Write a split's valid and quarantined clicks, unless both outputs already exist, and return their union."""
    valid_path = f"clicks/split={split}"
    quarantine_path = f"quarantine/split={split}"
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS["ad_clicks"])
        if field.name not in INPUTS[split]
    ]
    missing_columns = {column: lit(None).cast("bigint") for column in INPUTS[split]}
    raw_df = read_csv(
        workspace.spark, f"{input_dir}/{split}", StructType(fields)
    ).withColumns(missing_columns)
    validated_df = validate_clicks(raw_df, first_day)
    already_ingested = workspace.has(valid_path) and workspace.has(quarantine_path)
    validated_df = (
        validated_df.limit(0) if already_ingested else materialize(validated_df)
    )

    indexed_df = number_rows(
        validated_df.filter("status = 'ok'"), [], ["click_id"], "global_index"
    )
    indexed_df = indexed_df.withColumn(
        "global_index", col("global_index") + first_index
    )
    valid_df, quarantined_df = run_concurrently(
        workspace.spark,
        lambda: workspace.table(
            valid_path, indexed_df, partition_by=["day"], rebalance=False
        ),
        lambda: workspace.table(quarantine_path, validated_df.filter("status != 'ok'")),
    )
    return valid_df.unionByName(quarantined_df, allowMissingColumns=True)


def click_log_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: int = FIRST_CLICK_DAY,
) -> DataFrame:
    """Ingest the click CSV files under ``train`` and ``test``, and return each click's validation status.

    Valid clicks are written to ``clicks``, partitioned by split and day, with a ``global_index`` that is contiguous
    across both splits. Invalid clicks go to ``quarantine`` with their status. Already ingested splits are not reread.
    """
    workspace = Workspace.open(
        spark, "click_log_ingest", output_dir, first_day=first_day
    )
    train = _ingest_input(workspace, input_dir, "train", first_day, first_index=0)
    test = _ingest_input(
        workspace,
        input_dir,
        "test",
        first_day,
        first_index=train.filter("status = 'ok'").count(),
    )
    combined_df = union_tables({"train": train, "test": test}, "split")
    return combined_df.select(
        "click_id",
        "split",
        "day",
        "hour",
        "minute",
        "seconds",
        "status",
        "global_index",
    )


def click_enrichment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich clicks with ad hierarchy IDs, app categories and user demographics, and write them partitioned by day."""
    ad_columns = (*AD_IDS, "main_category", "sub_category")
    user_columns = ("gender", "age_band", "home_province", "residence_province")
    columns = ("click_id", "day", "hour", *ad_columns, *user_columns)
    workspace = Workspace.open(spark, "click_enrichment", output_dir)

    def build_partitions(days: list[int]) -> DataFrame:
        return (
            read_clicks(spark, data_dir, ad_columns, user_columns)
            .filter(is_on_days(days))
            .select(*columns)
        )

    enriched_df = workspace.partitions(
        "clicks",
        ["day"],
        list_click_days(spark, data_dir),
        build_partitions,
        rebalance=False,
    )
    return enriched_df.select(*columns)
