"""Shopping behaviour features: log cleanup, user profiles, windowed aggregates and training snapshots."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    least,
    lit,
    map_keys,
    sort_array,
    try_element_at,
    when,
)

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import (
    bin_index,
    finite_or_null,
    indicator,
    fill_null,
    safe_divide,
)
from signalmill.functions.times import calendar_features, start_of_day, hours_between
from signalmill.operators.aggregates import summarize_group_counts
from signalmill.operators.evaluation import pooled_t_test
from signalmill.operators.events import fill_from_neighbours
from signalmill.operators.history import (
    dates_between,
    sliding_snapshots,
    snapshot_dates,
    span_totals,
)
from signalmill.operators.joins import cross_join_options
from signalmill.operators.quantiles import approximate_edges
from signalmill.operators.reshape import expand_map_column
from signalmill.operators.skew import skew_join
from signalmill.operators.woe import PERCENTS
from signalmill.plans.targeting import inputs
from signalmill.plans.targeting.inputs import (
    BROWSE,
    FIRST_DAY,
    LAST_DAY,
    PURCHASE,
    is_action,
    read_actions,
)
from signalmill.runtime import ensure_parallelism
from signalmill.sources.storage import materialize
from signalmill.sources.tables import read_table
from signalmill.sources.workspace import Workspace

# Upper bin edges for segmenting products by price and by term in days.
PRICE_EDGES = (1000, 10_000, 50_000, 100_000, 300_000, 500_000, 1_000_000)
PERIOD_EDGES = (7, 30, 60, 90, 180, 360, 450, 540, 720, 900, 1080)
DAY_WINDOWS = (1, 3, 7, 15, 30)
HOUR_WINDOWS = (2, 4, 8, 12, 24, 48, 72, 168)
# Shorter lookback windows, in days, over which snapshots also aggregate these measures.
SNAPSHOT_WINDOWS = {"browses": (1, 3, 7, 15), "purchases": (7,)}


def action_log_cleanup(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY
) -> DataFrame:
    """Deduplicate the action log, add calendar features and impute missing browse durations.

    Missing durations are backfilled from the user's next browse that has one, or else forward-filled.
    """
    raw_actions = read_table(spark, data_dir, "user_actions")
    duration = inputs.shopping_measures()["browse_seconds"]
    browse_user_id = when(is_action(BROWSE), col("user_id"))
    by_action = raw_actions.groupBy(
        "action_id",
        "action_time",
        *alias_columns(browser=browse_user_id, filled_duration=duration),
    )
    actions = materialize(by_action.agg(count("*").alias("copies")))
    browses = actions.filter(col("browser").isNotNull())
    filled_browses = fill_from_neighbours(
        browses, ["browser"], ["action_time", "action_id"], "filled_duration"
    )
    days_from_start = datediff(col("action_time").cast("date"), lit(start))
    calendar_columns = alias_columns(
        **calendar_features("action_time"), days_from_start=days_from_start
    )
    other_actions = actions.filter(col("browser").isNull())
    return filled_browses.unionByName(other_actions).select(
        "action_id", "copies", *calendar_columns, "filled_duration"
    )


def user_activity_profile(
    spark: SparkSession, data_dir: str, last_day: date = LAST_DAY
) -> DataFrame:
    """Compute each user's action counts, conversion ratios, recency and product concentration through ``last_day``."""
    cutoff = last_day + timedelta(1)
    actions = materialize(read_actions(spark, data_dir, "product_id", before=cutoff))
    count_columns = [f"type_{action_type}" for action_type in inputs.ACTION_TYPES]
    daily = actions.groupBy("user_id", "day").agg(
        *[
            count_if(is_action(action_type)).alias(name)
            for action_type, name in zip(inputs.ACTION_TYPES, count_columns)
        ],
        *alias_columns(
            acted=F.max("action_time"),
            bought=F.max(when(is_action(PURCHASE), col("action_time"))),
        ),
    )
    purchase_count = F.sum(f"type_{PURCHASE}")
    users = daily.groupBy("user_id").agg(
        *[F.sum(name).alias(name) for name in count_columns],
        *alias_columns(
            browse_ratio=safe_divide(purchase_count, F.sum(f"type_{BROWSE}")),
            cart_ratio=safe_divide(purchase_count, F.sum(f"type_{inputs.ADD_TO_CART}")),
            active_days=count("*").cast("int"),
            purchase_days=count("bought").cast("int"),
            hours_since_action=hours_between(F.max("acted"), start_of_day(cutoff)),
            hours_since_purchase=hours_between(F.max("bought"), start_of_day(cutoff)),
        ),
    )
    return users.join(
        summarize_group_counts(actions, ["user_id"], "product_id", "product"),
        "user_id",
        "left",
    )


def product_group_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_day: date = LAST_DAY,
    spans: Sequence[int] = DAY_WINDOWS,
) -> DataFrame:
    """Aggregate each user's recent browses and purchases by price and term band. Band -1 means unknown."""
    bands = {
        "price_band": bin_index("price", PRICE_EDGES),
        "period_band": bin_index("period_days", PERIOD_EDGES),
    }
    segments = (
        read_table(spark, data_dir, "products")
        .select("product_id", *alias_columns(**bands))
        .fillna(-1)
    )
    segment_sizes = segments.groupBy(*bands).agg(count("*").alias("products"))
    workspace = Workspace.open(
        spark, "product_group_windows", output_dir, last_day=last_day, spans=spans
    )
    workspace.table("segments", segment_sizes)
    actions = read_actions(
        spark,
        data_dir,
        "product_id",
        "duration",
        "amount",
        before=last_day + timedelta(1),
    )
    in_lookback = col("action_time") >= start_of_day(
        last_day - timedelta(max(spans) - 1)
    )
    recent_actions = actions.filter(
        in_lookback & (is_action(BROWSE) | is_action(PURCHASE))
    )
    with_bands = skew_join(recent_actions, segments, ["product_id"]).fillna(
        -1, list(bands)
    )
    totals = span_totals(
        with_bands,
        ["user_id", *bands],
        datediff(lit(last_day), "day"),
        spans,
        inputs.shopping_measures(),
    )
    return totals.withColumnsRenamed({"span": "span_days", "active": "active_days"})


def recent_hour_activity(
    spark: SparkSession,
    data_dir: str,
    last_day: date = LAST_DAY,
    spans: Sequence[int] = HOUR_WINDOWS,
) -> DataFrame:
    """Count each user's actions by type over trailing windows in hours, to capture recent purchase intent."""
    cutoff = last_day + timedelta(1)
    in_lookback = col("action_time") >= start_of_day(
        last_day - timedelta(max(spans) // 24)
    )
    type_indicators = {
        f"type_{action_type}": indicator(is_action(action_type))
        for action_type in inputs.ACTION_TYPES
    }
    actions = read_actions(spark, data_dir, before=cutoff).filter(in_lookback)
    totals = span_totals(
        actions,
        ["user_id"],
        hours_between("action_time", start_of_day(cutoff)),
        spans,
        type_indicators,
    )
    return totals.withColumnsRenamed({"span": "span_hours", "active": "active_hours"})


def build_snapshots(
    actions: DataFrame, users: DataFrame, dates: Sequence[date], period_days: int
) -> DataFrame:
    """Return windowed totals, profile columns and a next-period purchase label per date and recently active user."""
    measures = inputs.shopping_measures()
    daily = actions.groupBy("user_id", "day").agg(
        *[F.sum(value).alias(name) for name, value in measures.items()]
    )
    window_sums = {name: (name, period_days) for name in measures}
    window_sums |= {
        f"{name}_{days}": (name, days)
        for name, spans in SNAPSHOT_WINDOWS.items()
        for days in spans
    }
    snapshots = sliding_snapshots(
        daily, ["user_id"], "day", dates, period_days, window_sums, col("purchases") > 0
    )
    columns = [
        "snapshot_date",
        "user_id",
        "active_days",
        *window_sums,
        *users.drop("user_id").columns,
        "label",
    ]
    return snapshots.join(users, "user_id", "left").select(*columns)


def targeting_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = FIRST_DAY,
    end: date = LAST_DAY,
    period_days: int = 30,
    step_days: int = 5,
) -> DataFrame:
    """Build sliding-window training examples with features from one period and labels from the next.

    Each snapshot is a partition of ``snapshots``. Missing partitions are backfilled in a single pass over the
    required date range.
    """

    def build(dates: list[date]) -> DataFrame:
        users = read_table(spark, data_dir, "user_profiles").select("user_id", "age")
        since = min(dates, default=start) - timedelta(period_days - 1)
        before = max(dates, default=start) + timedelta(period_days + 1)
        actions = read_actions(
            spark, data_dir, "duration", "amount", since=since, before=before
        )
        return build_snapshots(actions, users, dates, period_days)

    workspace = Workspace.open(spark, "targeting_snapshots", output_dir)
    dates = snapshot_dates(start, end, period_days, step_days)
    snapshots = workspace.partitions(
        f"snapshots/{period_days}_days", ["snapshot_date"], dates, build
    )
    return snapshots.select("snapshot_date", *snapshots.drop("snapshot_date").columns)


def _build_repayments(
    spark: SparkSession, data_dir: str, min_due_date: date, max_purchase_date: date
) -> DataFrame:
    """Return ``(user_id, day, due, purchases, amount)`` for purchases that could mature from ``min_due_date`` on."""
    terms = (
        read_table(spark, data_dir, "products")
        .filter("period_days > 0")
        .select("product_id", "period_days")
    )
    max_term_days = terms.agg(fill_null(F.max("period_days"), 0)).first()[0]
    since = date.fromordinal(max(min_due_date.toordinal() - max_term_days, 1))
    actions = read_actions(
        spark,
        data_dir,
        "product_id",
        "amount",
        since=since,
        before=max_purchase_date + timedelta(1),
    )
    purchases = actions.filter(
        is_action(PURCHASE) & finite_or_null("amount").isNotNull()
    )
    # Cap the due date at date.max so that extreme terms do not overflow. It is outside every window either way.
    due_date = date_add(
        "day", least("period_days", datediff(lit(date.max), "day"))
    ).alias("due")
    grouped = skew_join(purchases, terms, ["product_id"], "inner").groupBy(
        "user_id", "day", due_date
    )
    return grouped.agg(*alias_columns(purchases=count("*"), amount=F.sum("amount")))


def maturing_purchase_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = FIRST_DAY + timedelta(29),
    end: date = LAST_DAY,
    step_days: int = 5,
    ahead_days: int = 30,
    spans: Sequence[int] = DAY_WINDOWS,
) -> DataFrame:
    """Aggregate each user's soon-to-mature and recently matured purchases as of each snapshot date.

    A purchase matures at the end of its product's term, and the repayment is often reinvested. Each snapshot includes
    only purchases made on or before its date, and is a partition of ``totals`` that is computed only if missing.
    """
    days_until_due = datediff("due", "snapshot_date")

    def sum_due_between(min_days: int, max_days: int, column: str) -> Column:
        return fill_null(
            F.sum(when(days_until_due.between(min_days, max_days), col(column))), 0
        )

    def build(dates: list[date]) -> DataFrame:
        min_due_date = min(dates, default=start) - timedelta(max(spans) - 1)
        matching_dates = dates_between(
            dates,
            greatest("day", col("due") - ahead_days),
            col("due") + (max(spans) - 1),
        )
        aggregates = alias_columns(
            due_purchases=sum_due_between(1, ahead_days, "purchases"),
            due_amount=sum_due_between(1, ahead_days, "amount"),
            **{
                f"matured_{days}": sum_due_between(1 - days, 0, "amount")
                for days in spans
            },
        )
        repayments = _build_repayments(
            spark, data_dir, min_due_date, max(dates, default=start)
        )
        exploded = repayments.withColumn("snapshot_date", explode(matching_dates))
        return exploded.groupBy("snapshot_date", "user_id").agg(*aggregates)

    workspace = Workspace.open(
        spark,
        "maturing_purchase_totals",
        output_dir,
        ahead_days=ahead_days,
        spans=spans,
    )
    partition_dates = [
        start + timedelta(offset)
        for offset in range(0, (end - start).days + 1, step_days)
    ]
    totals = workspace.partitions("totals", ["snapshot_date"], partition_dates, build)
    return totals.select("snapshot_date", *totals.drop("snapshot_date").columns)


def preference_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten preferences to one weight per user and observed category (default 0), and also save a wide table."""
    workspace = Workspace.open(spark, "preference_flatten", output_dir)
    profiles = ensure_parallelism(
        read_table(spark, data_dir, "user_profiles"), "user_id"
    )
    users = workspace.table(
        "preferences",
        inputs.with_preferences(profiles).select("user_id", "readable", "preferences"),
    )
    workspace.table(
        "users", lambda: expand_map_column(users, "preferences", default=0.0)
    )
    categories = users.select(
        explode(map_keys("preferences")).alias("category")
    ).distinct()
    weight = fill_null(try_element_at("preferences", "category"), 0.0)
    return cross_join_options(users, categories).select(
        "user_id", "category", weight.alias("weight"), "readable"
    )


def approx_quantile_bins(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percents: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Compute and save equal-frequency bin edges for browse durations and purchase amounts using quantile sketches."""
    workspace = Workspace.open(
        spark, "approx_quantile_bins", output_dir, percents=percents
    )

    def build() -> DataFrame:
        measures = inputs.shopping_measures()
        feature = when(is_action(BROWSE), "duration").otherwise("amount")
        value = coalesce(measures["browse_seconds"], measures["spent"])
        values = read_table(spark, data_dir, "user_actions").select(
            "action_id", *alias_columns(feature=feature, value=value)
        )
        edges = approximate_edges(
            materialize(values.dropna().distinct().drop("action_id")), percents
        )
        return edges.select(
            *alias_columns(measure="feature", percent="percent", value_count="total"),
            "edge",
            "at_or_below",
        )

    bins = workspace.table("bins", build)
    workspace.table(
        "edges",
        bins.groupBy("measure").agg(sort_array(collect_set("edge")).alias("edges")),
    )
    return bins


def ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare activity in arms A and B with a pooled t-test, including inactive users since they were also assigned."""
    measures = inputs.shopping_measures()
    metrics = {
        "actions": lit(1),
        "purchases": measures["purchases"],
        "browse_seconds": measures["browse_seconds"],
    }
    actions = read_actions(spark, data_dir, "duration")
    activity = actions.groupBy("user_id").agg(
        *[F.sum(value).alias(name) for name, value in metrics.items()]
    )
    users = read_table(spark, data_dir, "user_profiles").select(
        "user_id", "experiment_arm"
    )
    result = pooled_t_test(
        users.join(activity, "user_id", "left").fillna(0),
        list(metrics),
        "experiment_arm",
    )
    return result.withColumnsRenamed({"units_a": "users_a", "units_b": "users_b"})
