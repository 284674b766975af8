"""Schemas and reader for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

# Tables not listed here, such as the loan table with its many user-defined columns, use the schema in their files.
SCHEMAS = {
    "ad_clicks": """
        click_id bigint, label int, click_time bigint, conversion_time bigint, creative_id bigint, user_id bigint,
        position_id bigint, site_set int, position_type int, connection_type int, telecoms_operator int""",
    "ad_creatives": """
        creative_id bigint, ad_id bigint, campaign_id bigint, advertiser_id bigint, app_id bigint,
        app_platform int, app_category int""",
    "user_profiles": """
        user_id bigint, age int, gender int, education int, marriage_status int, have_baby int, hometown int,
        residence int, feature_line string, category_preference string, experiment_arm string""",
    "app_installs": "user_id bigint, app_id bigint, app_category int, install_time bigint",
    "bid_log": "line_id bigint, received_at timestamp_ntz, line string",
    "ip_ranges": "range_id bigint, ip_from bigint, ip_to bigint, country string, province string, city string",
    "loan_logs": "loan_id bigint, kind string, event_date string, op_code int, op_type int, changed_field string",
    "products": """
        product_id bigint, title string, category_path string, brand string, item_condition int, shipping int,
        price double, period_days int, featured boolean, description string,
        related struct<bought_together: array<bigint>, also_bought: array<bigint>, also_viewed: array<bigint>>""",
    "user_actions": """
        action_id bigint, user_id bigint, product_id bigint, action_time timestamp_ntz, action_type int,
        duration double, amount double""",
    "reviews": """
        review_id bigint, user_id bigint, product_id bigint, rating double, review_time bigint, helpful array<int>,
        summary string, review_text string""",
    "model_scores": "instance_id bigint, model_name string, prob double, label int, creative_id bigint, user_id bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from a single Parquet file or a directory of files."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
