"""A daily feature store for conversion models, updated incrementally for new days and late-arriving labels."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, isnull, lit, when

from signalmill.functions.columns import alias_columns
from signalmill.functions.times import packed_day, packed_hour
from signalmill.operators.history import outcome_counts, with_earlier_outcomes
from signalmill.operators.joins import left_join_tables
from signalmill.operators.ordered import OrderedGroups, group_size
from signalmill.operators.reshape import union_tables
from signalmill.plans.ads.inputs import TEST_DAY
from signalmill.runtime import run_concurrently, map_concurrently
from signalmill.sources.daily_store import DayBuilder, RunningTotals, load_or_build_days
from signalmill.sources.manifest import Manifest, digest
from signalmill.sources.workspace import Workspace

TABLE_FEATURES = (
    "user_day_clicks",
    "user_day_app_clicks",
    "user_hour_clicks",
    "user_clicks",
    "creative_clicks",
    "position_clicks",
    "user_day_mean",
    "user_day_max",
    "creative_rate",
    "app_rate",
    "user_rate",
    "prior_installs",
    "held_apps",
)
COUNTED_IDS = ("user_id", "creative_id", "position_id")
# Sentinel day for undated rows: creatives, and apps installed before the log began.
UNDATED_DAY = -(2**31)


@dataclass(frozen=True)
class _FeatureFamily:
    """A group of features joined to clicks on ``keys``, with the inputs and builder for each daily partition.

    A family without ``day`` among its keys is cumulative through the last day, and is stored under that day.
    """

    name: str
    keys: tuple[str, ...]
    inputs: Callable[[int], dict[str, str]]
    build: DayBuilder


class _FeatureSources:
    """Current manifests of the input tables, and running totals of the click and install logs."""

    def __init__(self, workspace: Workspace, data_dir: str):
        update_manifest = partial(Manifest.update, workspace, data_dir)
        click_cols = ["click_id", "click_time", *COUNTED_IDS]
        label_cols = ["click_id", "label"]
        install_day = when(isnull("install_time"), UNDATED_DAY).otherwise(
            packed_day("install_time")
        )
        self.clicks, self.installs, self.creatives = run_concurrently(
            workspace.spark,
            lambda: update_manifest(
                "ad_clicks",
                packed_day("click_time"),
                clicks=click_cols,
                labels=label_cols,
            ),
            lambda: update_manifest("app_installs", install_day, installs=["user_id"]),
            lambda: update_manifest(
                "ad_creatives", lit(UNDATED_DAY), apps=["creative_id", "app_id"]
            ),
        )
        sums = {
            name: F.sum(name)
            for name in ("clicks", "active_days", "own_events", "own_positives")
        }
        self.click_totals = RunningTotals(
            workspace,
            "totals/clicks",
            self.clicks.checksums,
            self._count_clicks,
            ["field", "id"],
            {**sums, "busiest_day": F.max("busiest_day")},
        )
        self.install_totals = RunningTotals(
            workspace,
            "totals/installs",
            {
                day: checksums
                for day, checksums in self.installs.checksums.items()
                if day != UNDATED_DAY
            },
            lambda days: self.installs.rows(days).groupBy("user_id", "day").count(),
            ["user_id"],
            {"count": F.sum("count")},
        )

    def clicks_on(self, days: Sequence[int]) -> DataFrame:
        """Return the clicks for the given days, with ``hour`` and ``app_id`` columns added."""
        return self._with_apps(
            self.clicks.rows(days).withColumn("hour", packed_hour("click_time")),
            "click_id",
        )

    def families(self) -> list[_FeatureFamily]:
        """Return the feature families for TABLE_FEATURES. No day depends on its own labels or on later ones."""
        clicks = self.clicks
        installs = self.installs
        app_inputs = {"apps": self.creatives.on(UNDATED_DAY, "apps")}

        def same_day_inputs(day: int) -> dict[str, str]:
            return {"clicks": clicks.on(day, "clicks"), **app_inputs}

        def cumulative_inputs(day: int) -> dict[str, str]:
            return {"clicks_so_far": clicks.through(day, "clicks")}

        def rate_inputs(day: int) -> dict[str, str]:
            return {
                **cumulative_inputs(day),
                "earlier_labels": clicks.through(day - 1, "labels"),
            }

        def prior_install_inputs(day: int) -> dict[str, str]:
            return {"earlier_installs": installs.through(day - 1, "installs")}

        return [
            _FeatureFamily(
                "same_day_counts",
                ("click_id", "day"),
                same_day_inputs,
                self._same_day_counts,
            ),
            _FeatureFamily(
                "user_rate",
                ("user_id", "day"),
                rate_inputs,
                partial(self._rates, "user"),
            ),
            _FeatureFamily(
                "prior_installs",
                ("user_id", "day"),
                prior_install_inputs,
                self._prior_installs,
            ),
            _FeatureFamily(
                "user_totals",
                ("user_id",),
                cumulative_inputs,
                partial(self._totals, "user"),
            ),
            _FeatureFamily(
                "creative_totals",
                ("creative_id",),
                cumulative_inputs,
                partial(self._totals, "creative"),
            ),
            _FeatureFamily(
                "position_totals",
                ("position_id",),
                cumulative_inputs,
                partial(self._totals, "position"),
            ),
            _FeatureFamily(
                "creative_rate",
                ("creative_id", "day"),
                rate_inputs,
                partial(self._rates, "creative"),
            ),
            _FeatureFamily(
                "app_rate",
                ("app_id", "day"),
                lambda day: rate_inputs(day) | app_inputs,
                partial(self._rates, "app"),
            ),
        ]

    def held_apps(self, workspace: Workspace) -> DataFrame:
        """Return the number of apps each user had installed before the log began."""

        def count_installs(days: list[int]) -> DataFrame:
            return (
                self.installs.rows(days)
                .groupBy("user_id", "day")
                .agg(count("*").alias("held_apps"))
            )

        inputs = {UNDATED_DAY: self.installs.on(UNDATED_DAY, "installs")}
        return load_or_build_days(
            workspace, "features/held_apps", inputs, count_installs
        ).drop("day")

    def _with_apps(self, df: DataFrame, row_id: str | None = None) -> DataFrame:
        apps_df = self.creatives.rows([UNDATED_DAY]).select("creative_id", "app_id")
        return left_join_tables(df, [(["creative_id"], apps_df)], row_id)

    def _count_clicks(self, days: list[int]) -> DataFrame:
        ids_df = self.clicks.rows(days).unpivot(
            ["day", "label"], list(COUNTED_IDS), "field", "id"
        )
        aggregates = alias_columns(
            clicks=count("*"), active_days=lit(1).cast("long"), busiest_day=count("*")
        )
        return ids_df.groupBy("field", "id", "day").agg(
            *aggregates, *outcome_counts("label")
        )

    def _same_day_counts(self, days: list[int]) -> DataFrame:
        """Compute same-day click counts. With nearly one key per click, a single window is cheaper than a join per count."""
        counts = {
            "user_day_clicks": group_size(),
            "user_day_app_clicks": group_size().within("app_id"),
            "user_hour_clicks": group_size().within("hour"),
        }
        counts_df = (
            OrderedGroups.of(self.clicks_on(days), ["user_id", "day"], ["click_id"])
            .scan(**counts)
            .rows
        )
        known_app_clicks = when(col("app_id").isNotNull(), col("user_day_app_clicks"))
        return counts_df.withColumn("user_day_app_clicks", known_app_clicks).select(
            "click_id", "day", *counts
        )

    def _rates(self, entity: str, days: list[int]) -> DataFrame:
        """Compute historical conversion rates. App counts roll up from creatives, so creative changes leave the totals valid."""
        key = f"{entity}_id"
        daily_df = _totals_for_field(
            self.click_totals.since(min(days), max(days)),
            "creative_id" if entity == "app" else key,
        )
        if entity == "app":
            sums = alias_columns(
                own_events=F.sum("own_events"), own_positives=F.sum("own_positives")
            )
            daily_df = (
                self._with_apps(daily_df)
                .dropna(subset=[key])
                .groupBy(key, "day")
                .agg(*sums)
            )
        return with_earlier_outcomes(daily_df, [key], "day").select(
            key, "day", col("rate").alias(f"{entity}_rate")
        )

    def _totals(self, entity: str, days: list[int]) -> DataFrame:
        metrics = {
            "clicks": "clicks",
            "day_mean": col("clicks") / col("active_days"),
            "day_max": "busiest_day",
        }
        columns = alias_columns(
            **{f"{entity}_{name}": metric for name, metric in metrics.items()},
            day=lit(max(days)),
        )
        return _totals_for_field(
            self.click_totals.through(max(days)), f"{entity}_id"
        ).select(f"{entity}_id", *columns)

    def _prior_installs(self, days: list[int]) -> DataFrame:
        day_structs = ", ".join(
            f"struct({day} as day, sum(if(day < {day}, count, 0)) as prior_installs)"
            for day in days
        )
        installs_by_user = self.install_totals.since(min(days), max(days) - 1).groupBy(
            "user_id"
        )
        return installs_by_user.agg(expr(f"array({day_structs}) as cells")).select(
            "user_id", inline("cells")
        )


def _totals_for_field(totals_df: DataFrame, field: str) -> DataFrame:
    return totals_df.filter(col("field") == field).withColumnRenamed("id", field)


def conversion_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_days: tuple[int, int] = (25, 29),
    test_days: tuple[int, int] = (TEST_DAY, TEST_DAY),
    settling_days: int = 3,
) -> DataFrame:
    """Build train and test tables of click counts, conversion history and installs for inclusive day ranges.

    Each feature family is a separate table under ``features``, partitioned by day and versioned by that day's inputs.
    Rerun the job with the same output directory after a failure, for other ranges, or when the logs have changed. Only
    new files are scanned, a new day's features come from its own clicks and from stored totals, and late-arriving labels
    rebuild only the rates of subsequent days. The result always matches a full recompute.

    Running totals are checkpointed up to ``settling_days`` before the last day. Older changes are still
    picked up by recomputing from earlier totals and the stored daily counts.
    """
    workspace = Workspace.open(spark, "conversion_feature_table", output_dir)
    split_ranges = {"train": train_days, "test": test_days}
    days = sorted(
        {day for first, last in split_ranges.values() for day in range(first, last + 1)}
    )
    sources = _FeatureSources(workspace, data_dir)
    inputs_by_family = {
        family: {
            day: family.inputs(day)
            for day in (days if "day" in family.keys else days[-1:])
        }
        for family in sources.families()
    }

    def load_or_build_family(family: _FeatureFamily) -> tuple[Sequence[str], DataFrame]:
        df = load_or_build_days(
            workspace, f"features/{family.name}", inputs_by_family[family], family.build
        )
        return family.keys, df if "day" in family.keys else df.drop("day")

    feature_tables, held_apps_df = run_concurrently(
        spark,
        lambda: map_concurrently(spark, load_or_build_family, inputs_by_family),
        lambda: sources.held_apps(workspace),
    )

    def load_or_build_split(split: str) -> DataFrame:
        first, last = split_ranges[split]

        def join_features() -> DataFrame:
            joined_df = left_join_tables(
                sources.clicks_on(range(first, last + 1)),
                [*feature_tables, (["user_id"], held_apps_df)],
                "click_id",
            )
            return joined_df.fillna(0, ["prior_installs", "held_apps"]).select(
                "click_id", "label", *TABLE_FEATURES
            )

        input_digest = digest(
            [*inputs_by_family.values(), sources.clicks.through(last, "labels")]
        )
        return workspace.table(
            f"{split}_{first}_{last}_through_{days[-1]}/{input_digest}", join_features
        )

    checkpoint_tasks = [
        partial(totals.carry, days[-1] - settling_days)
        for totals in (sources.click_totals, sources.install_totals)
    ]
    results = run_concurrently(
        spark,
        *[partial(load_or_build_split, split) for split in split_ranges],
        *checkpoint_tasks,
    )
    return union_tables(dict(zip(split_ranges, results)), "split").select(
        "click_id", "split", "label", *TABLE_FEATURES
    )
