"""Daily point-in-time conversion rates, updated incrementally for new days and late-arriving clicks and labels."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from signalmill.functions.columns import alias_columns
from signalmill.functions.times import packed_day, packed_hour
from signalmill.operators.history import DailyOutcomes, with_earlier_outcomes
from signalmill.operators.skew import skew_join
from signalmill.plans.ads.inputs import AD_ATTRIBUTES, read_creatives
from signalmill.runtime import run_concurrently
from signalmill.sources.daily_store import RunningTotals, load_or_build_days
from signalmill.sources.manifest import Manifest, table_digest
from signalmill.sources.workspace import Workspace

type KeySets = Mapping[str, Sequence[str]]

KEY_SETS = {
    "creative": ("creative_id",),
    "user": ("user_id",),
    "position_connection": ("position_id", "connection_type"),
    "app_connection_position": ("app_id", "connection_type", "position_id"),
}
_COUNT_COLUMNS = ("own_events", "own_positives")


def _ad_attribute_keys(keys: Sequence[str]) -> list[str]:
    return [key for key in AD_ATTRIBUTES if key in keys]


def _click_keys(keys: Sequence[str]) -> list[str]:
    """Replace creative attributes in a key set with ``creative_id`` and deduplicate the keys."""
    return list(
        dict.fromkeys("creative_id" if key in AD_ATTRIBUTES else key for key in keys)
    )


class _ClickCounts:
    """Stored outcome counts for all key sets, aggregated by creative so that attribute changes don't invalidate them."""

    def __init__(self, workspace: Workspace, data_dir: str, key_sets: KeySets):
        self._sets = [_click_keys(keys) for keys in key_sets.values()]
        self._columns = sorted({key for keys in self._sets for key in keys})
        self._sums = {name: F.sum(name) for name in _COUNT_COLUMNS}
        raw_columns = [
            "click_time" if column == "hour" else column for column in self._columns
        ]
        self.clicks = Manifest.update(
            workspace,
            data_dir,
            "ad_clicks",
            packed_day("click_time"),
            keys=raw_columns,
            outcomes=[*raw_columns, "label"],
        )
        self.totals = RunningTotals(
            workspace,
            "counts",
            self.clicks.checksums,
            self._count,
            ["counted", *self._columns],
            self._sums,
        )

    def inputs(self, day: int) -> dict[str, str]:
        """Return checksums of the inputs that a day's rates depend on, which exclude that day's labels."""
        return {
            "keys": self.clicks.on(day, "keys"),
            "earlier_outcomes": self.clicks.through(day - 1, "outcomes"),
        }

    def rates(
        self, key_sets: KeySets, creatives: DataFrame, days: list[int]
    ) -> DataFrame:
        """Compute rates for the given key sets and days. The result may also contain rows for other days."""
        counts = self.totals.since(min(days, default=0), max(days, default=0))

        def get_daily_counts(name: str, keys: Sequence[str]) -> DataFrame:
            key_set_counts = counts.filter(
                col("counted") == _key_set_name(_click_keys(keys))
            )
            if attributes := _ad_attribute_keys(keys):
                joined_df = skew_join(
                    key_set_counts,
                    creatives.select("creative_id", *attributes),
                    ["creative_id"],
                    "inner",
                )
                key_set_counts = joined_df.groupBy(*keys, "day").agg(
                    *alias_columns(**self._sums)
                )
            key_columns = alias_columns(
                key_set=lit(name), key_value=concat_ws("|", *keys)
            )
            return key_set_counts.dropna(subset=list(keys)).select(
                *key_columns, "day", *_COUNT_COLUMNS
            )

        daily_counts = reduce(
            DataFrame.union, map(get_daily_counts, key_sets, key_sets.values())
        )
        rates = with_earlier_outcomes(daily_counts, ["key_set", "key_value"], "day")
        return rates.select(
            "key_set",
            "key_value",
            "day",
            *alias_columns(clicks="events", conversions="positives"),
            "rate",
        )

    def _count(self, days: list[int]) -> DataFrame:
        clicks = self.clicks.rows(days).withColumn("hour", packed_hour("click_time"))
        outcomes = DailyOutcomes(clicks, self._sets, "day", "label")
        key_set_name = coalesce(
            *[
                when(outcomes.belongs_to(keys), _key_set_name(keys))
                for keys in self._sets
            ]
        )
        return outcomes.counts.select(
            key_set_name.alias("counted"), *self._columns, "day", *_COUNT_COLUMNS
        )


def _key_set_name(keys: Sequence[str]) -> str:
    return " ".join(sorted(keys))


def history_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    key_sets: KeySets = KEY_SETS,
    settling_days: int = 3,
) -> DataFrame:
    """Write each key's smoothed conversion rate as of the start of each day on which it has clicks.

    A key is one or more click or creative columns, concatenated with ``|``. Only earlier days are counted, so the
    rates can be joined to training clicks without label leakage.

    Rerun with the same output directory whenever the log changes; the result always matches a full recompute.
    A new day is computed from its clicks and from running totals saved up to ``settling_days`` before the last day.
    Late-arriving labels trigger a recount of their day only, and a rebuild of the rates for later days. Changes to
    creatives rebuild the key sets that use their attributes, without rereading any clicks.
    """
    workspace = Workspace.open(spark, "history_rates", output_dir, key_sets=key_sets)
    ad_key_sets = {
        name: keys for name, keys in key_sets.items() if _ad_attribute_keys(keys)
    }
    click_key_sets = {
        name: keys for name, keys in key_sets.items() if name not in ad_key_sets
    }
    ad_columns = _ad_attribute_keys(
        [key for keys in ad_key_sets.values() for key in keys]
    )
    creatives = read_creatives(spark, data_dir).select("creative_id", *ad_columns)
    counts, creatives_digest = run_concurrently(
        spark,
        lambda: _ClickCounts(workspace, data_dir, key_sets),
        lambda: table_digest(creatives),
    )

    def write_rates(
        name: str, selected_sets: KeySets, **extra_inputs: str
    ) -> DataFrame | None:
        inputs = {day: counts.inputs(day) | extra_inputs for day in counts.clicks.days}
        build_rates = partial(counts.rates, selected_sets, creatives)
        return (
            load_or_build_days(
                workspace, f"rates/{name}", inputs, build_rates, ["key_set"]
            )
            if selected_sets
            else None
        )

    *tables, _ = run_concurrently(
        spark,
        lambda: write_rates("by_click", click_key_sets),
        lambda: write_rates("by_ad", ad_key_sets, attributes=creatives_digest),
        lambda: counts.totals.carry(max(counts.clicks.days, default=0) - settling_days),
    )
    rates = reduce(
        DataFrame.unionByName, [table for table in tables if table is not None]
    )
    return rates.select("key_set", "key_value", "day", "clicks", "conversions", "rate")
