"""Sampling and train/validation/test splits of the click log."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from signalmill.functions.codes import first_matching_rule
from signalmill.operators.sampling import ClassBalance, StratifiedSample
from signalmill.plans.ads.inputs import is_labelled, read_clicks
from signalmill.runtime import run_concurrently
from signalmill.sources.workspace import Workspace


def stratified_click_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    percent: int = 33,
    negative_percent: int = 20,
) -> DataFrame:
    """Write two exact-size, deterministic samples of the labelled clicks, and return membership flags per click.

    ``stratified`` samples the same fraction of each (day, label) stratum. ``downsampled`` keeps all conversions and a
    fraction of the negatives. ``class_weight`` balances the classes of the full log as an alternative to sampling.
    """
    workspace = Workspace.open(
        spark,
        "stratified_click_sample",
        output_dir,
        percent=percent,
        negative_percent=negative_percent,
    )
    clicks = read_clicks(spark, data_dir).filter(is_labelled())
    negatives = clicks.filter("label = 0")
    stratified, downsampled, class_balance = run_concurrently(
        spark,
        lambda: StratifiedSample.draw(
            clicks, ["day", "label"], "click_id", Fraction(percent, 100), "stratified"
        ),
        lambda: StratifiedSample.draw(
            negatives,
            ["label"],
            "click_id",
            Fraction(negative_percent, 100),
            "negatives",
        ),
        lambda: ClassBalance.of(clicks, "label"),
    )
    samples = {"stratified": stratified, "downsampled": downsampled}
    workspace.tables({name: sample.take(clicks) for name, sample in samples.items()})
    flagged_df = downsampled.mark(
        stratified.mark(clicks.select("click_id", "day", "label"), "in_stratified"),
        "in_downsampled",
    )
    return flagged_df.withColumn("class_weight", class_balance.row_weight("label"))


def label_stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = 0.3,
    valid_share: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Randomly split the labelled clicks into ``train``, ``valid`` and ``test``, stratified by label.

    For each label, exactly ``test_share`` (rounded down) goes to ``test``, and ``valid_share`` of the remainder to
    ``valid``. The assignment depends only on the click IDs and the seed, and the log is never shuffled.
    """
    workspace = Workspace.open(
        spark,
        "label_stratified_split",
        output_dir,
        test_share=test_share,
        valid_share=valid_share,
        seed=seed,
    )
    flagged_df = remaining_df = (
        read_clicks(spark, data_dir).filter(is_labelled()).select("click_id", "label")
    )
    shares = {"test": test_share, "valid": valid_share}
    for name, share in shares.items():
        sample = StratifiedSample.draw(
            remaining_df, ["label"], "click_id", Fraction(str(share)), f"{name} {seed}"
        )
        flagged_df = sample.mark(flagged_df, name)
        remaining_df = flagged_df.filter(~col(name))
    split = first_matching_rule({name: col(name) for name in shares}, "train").alias(
        "split"
    )
    splits = workspace.table("splits", flagged_df.select("click_id", "label", split))
    workspace.report(
        "sizes", splits.groupBy("split", "label").agg(count("*").alias("clicks"))
    )
    return splits
