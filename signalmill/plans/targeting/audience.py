"""Audience selection with purchase propensity and churn models."""

from datetime import date, timedelta
from functools import cached_property, partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    when,
)

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import indicator, non_negative_or_null, fill_null
from signalmill.models.ensembles import fit_segments, score_segments
from signalmill.models.training import Predictor, training_set
from signalmill.models.trees import TreeEncoder, boosted_trees
from signalmill.operators.evaluation import binary_metrics, class_report
from signalmill.operators.history import snapshot_dates
from signalmill.operators.ordered import number_rows
from signalmill.operators.profiling import summarise_columns
from signalmill.operators.sampling import ClassBalance, downsample_negatives
from signalmill.plans.targeting.behaviour import build_snapshots
from signalmill.plans.targeting.inputs import (
    CUTOFF,
    FIRST_DAY,
    PROFILE_CATEGORICAL_COLUMNS,
    PURCHASE,
    is_action,
    read_actions,
)
from signalmill.runtime import collect_bounded, run_concurrently, map_concurrently
from signalmill.sources.storage import materialize
from signalmill.sources.tables import read_table
from signalmill.sources.workspace import Workspace

STAGES = ("snapshots", "sampling", "encoding", "training", "all")
SNAPSHOT_KEYS = ("snapshot_date", "user_id")
PERIOD_DAYS, STEP_DAYS = 30, 5
NEGATIVE_SAMPLE_FRACTION = 0.2
# One model is trained per segment, so the segment column must have low cardinality.
MAX_SEGMENTS = 1000


class _CampaignPipeline:
    """Stages of :func:`targeting_audience`. Each saves its output and runs upstream stages only if it is missing."""

    def __init__(
        self,
        workspace: Workspace,
        data_dir: str,
        start: date,
        cutoff: date,
        version: int,
    ):
        self.workspace = workspace
        self.start = start
        self.version = version
        self.today = cutoff - timedelta(1)
        self.actions = partial(
            read_actions, workspace.spark, data_dir, "duration", "amount", before=cutoff
        )
        self.users = read_table(workspace.spark, data_dir, "user_profiles").select(
            "user_id", "age", *PROFILE_CATEGORICAL_COLUMNS
        )

    def _snapshots(self, dates: list[date]) -> DataFrame:
        since = min(dates, default=self.today) - timedelta(PERIOD_DAYS - 1)
        return build_snapshots(
            self.actions(since=since), self.users, dates, PERIOD_DAYS
        )

    @cached_property
    def snapshots(self) -> DataFrame:
        dates = snapshot_dates(self.start, self.today, PERIOD_DAYS, STEP_DAYS)
        return self.workspace.partitions(
            "snapshots", ["snapshot_date"], dates, self._snapshots
        )

    @cached_property
    def sample(self) -> DataFrame:
        return self.workspace.table(
            "sample",
            lambda: downsample_negatives(
                self.snapshots, "label", SNAPSHOT_KEYS, NEGATIVE_SAMPLE_FRACTION
            ),
        )

    def summarise_sample(self) -> None:
        self.workspace.csv(
            "sample_summary", lambda: summarise_columns(self.sample).coalesce(1)
        )

    @cached_property
    def encoder(self) -> TreeEncoder:
        numeric_columns = self.sample.drop(
            *SNAPSHOT_KEYS, *PROFILE_CATEGORICAL_COLUMNS, "label"
        ).columns
        return self.workspace.model(
            "encoder",
            TreeEncoder,
            lambda: TreeEncoder.fit(
                self.sample, PROFILE_CATEGORICAL_COLUMNS, numeric_columns
            ),
        )

    @cached_property
    def encoded(self) -> DataFrame:
        return self.workspace.table(
            "encoded",
            self.encoder.transform(self.sample).select(
                *SNAPSHOT_KEYS, "label", "features"
            ),
        )

    @cached_property
    def model(self) -> Predictor:
        def fit() -> Predictor:
            with training_set(self.encoded, SNAPSHOT_KEYS) as train_df:
                return Predictor.fit(
                    boosted_trees(trees=15, depth=2, step=0.2), train_df
                )

        return self.workspace.model(f"models/v{self.version}", Predictor, fit)

    def ranking(self) -> DataFrame:
        def build() -> DataFrame:
            current_features = self.encoder.transform(self._snapshots([self.today]))
            scores = materialize(
                self.model.score(current_features, "score").select("user_id", "score")
            )
            ranked = number_rows(
                scores.withColumn("_falling", -col("score")),
                [],
                ["_falling", "user_id"],
                "rank",
            )
            return ranked.select("user_id", "score", (col("rank") + 1).alias("rank"))

        return self.workspace.table(f"rankings/v{self.version}", build)


def targeting_audience(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str = "all",
    size: int = 1000,
    version: int = 1,
    start: date = FIRST_DAY,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Rank recently active users by purchase propensity for the month from ``cutoff``, and select the top ``size``.

    Set ``stage`` to ``snapshots``, ``sampling``, ``encoding`` or ``training`` to run that stage and return its table.
    Upstream outputs are reused, or computed if missing. A new ``version`` trains a new model on the saved outputs.
    """
    if stage not in STAGES:
        raise ValueError(f"stage must be one of {STAGES}")
    workspace = Workspace.open(
        spark, "targeting_audience", output_dir, start=start, cutoff=cutoff
    )
    pipeline = _CampaignPipeline(workspace, data_dir, start, cutoff, version)
    if stage == "snapshots":
        return pipeline.snapshots
    sample = pipeline.sample
    stage_builders = {
        "sampling": lambda: sample,
        "encoding": lambda: pipeline.encoded,
        "training": lambda: pipeline.model.score(pipeline.encoded, "score").drop(
            "features"
        ),
        "all": lambda: pipeline.ranking().withColumn("selected", col("rank") <= size),
    }
    result, _ = run_concurrently(
        spark, stage_builders[stage], pipeline.summarise_sample
    )
    if stage == "all":
        workspace.csv(
            f"audiences/v{version}_top_{size}",
            result.filter("selected").drop("selected"),
            ["rank"],
        )
    return result


def build_churn_examples(
    spark: SparkSession, data_dir: str, cutoff: date, period_days: int
) -> DataFrame:
    """Build one example per user seen before ``cutoff``, labelled 1 if they are active in the next ``period_days``.

    Activity features use only actions before the cutoff.
    """
    actions = read_actions(spark, data_dir, before=cutoff + timedelta(period_days))
    daily = actions.groupBy("user_id", datediff(lit(cutoff), "day").alias("age")).agg(
        *alias_columns(actions=count("*"), purchases=count_if(is_action(PURCHASE)))
    )
    days_ago = col("age")
    features = {
        "idle_days": F.min(when(days_ago > 0, days_ago)),
        "known_days": F.max(days_ago),
        "active_days": count_if(days_ago > 0),
        "active_days_14": count_if(days_ago.between(1, 14)),
        "active_days_30": count_if(days_ago.between(1, 30)),
        "actions": F.sum(when(days_ago > 0, col("actions"))),
        "purchases": F.sum(when(days_ago > 0, col("purchases"))),
    }
    users = (
        daily.groupBy("user_id")
        .agg(*alias_columns(**features, label=F.max(indicator(days_ago <= 0))))
        .filter("active_days > 0")
    )
    enriched = users.join(
        read_table(spark, data_dir, "user_profiles"), "user_id", "left"
    )
    log_features = [
        log1p(fill_null(non_negative_or_null(name), 0))
        for name in (*features, "age", "education", "have_baby")
    ]
    return enriched.select(
        "user_id",
        "label",
        *alias_columns(
            segment=fill_null("gender", 0),
            features=array_to_vector(array(*log_features)),
        ),
    )


def churn_segment_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Predict retention after ``cutoff`` with one logistic regression model per gender.

    Every fourth user is held out of training and scored. Segments without both classes in the training set fall back
    to the overall retention rate.
    """
    workspace = Workspace.open(
        spark,
        "churn_segment_models",
        output_dir,
        cutoff=cutoff,
        period_days=period_days,
    )
    examples = workspace.table(
        "examples", lambda: build_churn_examples(spark, data_dir, cutoff, period_days)
    )
    is_holdout = col("user_id") % 4 == 0
    with training_set(examples.filter(~is_holdout), ["user_id"]) as train_df:
        trainable = (
            train_df.groupBy("segment")
            .agg((F.min("label") < F.max("label")).alias("mixed"))
            .filter("mixed")
        )
        segments = sorted(
            row.segment for row in collect_bounded(trainable, MAX_SEGMENTS, "segments")
        )
        untrained_segments = [
            segment for segment in segments if not workspace.has(f"models/{segment}")
        ]
        new_models = fit_segments(
            train_df, "segment", untrained_segments, LogisticRegression(regParam=0.03)
        )
        fallback = Predictor(None, ClassBalance.of(train_df, "label").rate)
    models = map_concurrently(
        spark,
        lambda s: workspace.model(f"models/{s}", Predictor, lambda: new_models[s]),
        segments,
    )
    scored = score_segments(
        examples.filter(is_holdout),
        "segment",
        dict(zip(segments, models)),
        fallback,
        "prob",
    )
    scores = workspace.table(
        "scores",
        scored.select("user_id", "segment", col("label").alias("active"), "prob"),
    )

    def build_report() -> DataFrame:
        predictions = scores.withColumn("decision", indicator(col("prob") >= 0.5))
        segment_auc = binary_metrics(scores, "prob", "active", ["segment"]).select(
            "segment", "auc"
        )
        return class_report(predictions, "active", "decision", [1], ["segment"]).join(
            segment_auc, "segment"
        )

    workspace.report("segments", build_report)
    return scores
