"""Features from applicants' site activity before the loan listing date."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, datediff, inline, lit, struct, upper, when

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import finite_or_null, fill_null
from signalmill.functions.times import parse_date_strict
from signalmill.operators.aggregates import equal_width_histogram
from signalmill.operators.cleaning import fill_by_pattern, matching_columns
from signalmill.operators.history import lookback_counts
from signalmill.operators.profiling import profile_columns
from signalmill.operators.skew import skew_join
from signalmill.plans.credit.inputs import has_outcome, read_loans
from signalmill.runtime import run_concurrently, create_local_dataframe
from signalmill.sources.storage import materialize, materialize_for_join
from signalmill.sources.tables import read_table
from signalmill.sources.workspace import Workspace

LOOKBACK_WINDOWS = (7, 30, 60, 90, 120, 150, 180)
# Profile fields whose modification is a risk signal, and their synonyms.
TRACKED_FIELDS = {
    "changed_id_number": "_IDNUMBER",
    "changed_car": "_HASBUYCAR",
    "changed_marriage": "_MARRIAGESTATUSID",
    "changed_phone": "_PHONE",
}
FIELD_SYNONYMS = {"_MOBILEPHONE": "_PHONE"}
RATIOS = {
    "logins_per_code": ("logins", "login_codes"),
    "updates_per_field": ("updates", "update_fields"),
}
MEASURES = (
    "logins",
    "login_codes",
    "login_types",
    "logins_per_code",
    "updates",
    "update_fields",
    "updates_per_field",
    *TRACKED_FIELDS,
)
# Candidate feature name patterns and their imputation values: ten years for days-since-last columns, otherwise 0.
CANDIDATE_PATTERNS = ("_cnt", "_gap", "^(is|weblog|social|third_party)_")
FILL_VALUES = {"_gap": 3650, "": 0}


def logs_with_age(logs: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the distinct log rows of known loans with their ``count`` and ``age`` in days at listing.

    ``age`` is null if the event date cannot be parsed.
    """
    counts = materialize_for_join(logs.groupBy(*logs.columns).count())
    joined_df = skew_join(
        counts, loans.select("loan_id", "listing_date"), ["loan_id"], "inner"
    )
    return joined_df.withColumn(
        "age", datediff("listing_date", parse_date_strict("event_date"))
    )


def with_lookback_features(
    loans: DataFrame, logs: DataFrame, windows: Sequence[int] = LOOKBACK_WINDOWS
) -> DataFrame:
    """Add a ``<measure>_<window>`` column to the loans for each of MEASURES and each lookback window."""
    is_login = col("kind") == "login"
    is_update = col("kind") == "update"
    event_columns = {
        "op_code": when(is_login, col("op_code")),
        "op_type": when(is_login, col("op_type")),
        "changed_field": when(is_update, upper("changed_field")),
    }
    counts = lookback_counts(
        logs_with_age(logs, loans)
        .withColumns(event_columns)
        .replace(FIELD_SYNONYMS, subset=["changed_field"]),
        "loan_id",
        "age",
        windows,
        counts={"logins": "op_code", "updates": "changed_field"},
        distincts={
            "login_codes": "op_code",
            "login_types": "op_type",
            "update_fields": "changed_field",
        },
        flags={
            name: ("changed_field", field) for name, field in TRACKED_FIELDS.items()
        },
        weight="count",
    )
    ratio_exprs = [
        f"try_divide({a}_{days}, {b}_{days}) as {name}_{days}"
        for name, (a, b) in RATIOS.items()
        for days in windows
    ]
    return (
        loans.join(counts, "loan_id", "left")
        .fillna(0, counts.columns[1:])
        .selectExpr("*", *ratio_exprs)
    )


def loan_lookback_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    windows: Sequence[int] = LOOKBACK_WINDOWS,
) -> DataFrame:
    """Count each applicant's logins and profile updates over lookback windows ending on the loan's listing date.

    The ``loans`` output is in wide format, one row per loan. The result is in long format, one row per loan and window.
    """
    workspace = Workspace.open(
        spark, "loan_lookback_features", output_dir, windows=windows
    )
    logs = read_table(spark, data_dir, "loan_logs")
    date_counts = logs.groupBy("event_date").count()
    invalid_count = F.sum(when(parse_date_strict("event_date").isNull(), col("count")))
    quality_df = date_counts.agg(
        *alias_columns(
            log_rows=fill_null(F.sum("count"), 0),
            unreadable_dates=fill_null(invalid_count, 0),
        )
    )
    wide_df, _ = run_concurrently(
        spark,
        lambda: workspace.table(
            "loans",
            lambda: with_lookback_features(read_loans(spark, data_dir), logs, windows),
        ),
        lambda: workspace.report("dates", quality_df),
    )
    window_structs = [
        f"struct({days} as window_days, {', '.join(f'{m}_{days} as {m}' for m in MEASURES)})"
        for days in windows
    ]
    return wide_df.selectExpr("loan_id", f"inline(array({', '.join(window_structs)}))")


def _with_log_totals(loans: DataFrame, logs: DataFrame) -> DataFrame:
    """Add login and update counts as of listing, and days since the latest of each; null if there are no events."""
    aggregations = {}
    for kind in ("login", "update"):
        matches_kind = col("kind") == kind
        aggregations[f"{kind}_cnt"] = F.sum(when(matches_kind, col("count")))
        aggregations[f"{kind}_gap"] = F.min(when(matches_kind, col("age")))
    events = logs_with_age(logs.select("loan_id", "kind", "event_date"), loans).filter(
        "age >= 0"
    )
    return loans.join(
        events.groupBy("loan_id").agg(*alias_columns(**aggregations)), "loan_id", "left"
    )


def loan_model_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    patterns: Sequence[str] = CANDIDATE_PATTERNS,
    fills: Mapping[str, float] = FILL_VALUES,
    max_missing: float = 0.9,
    min_sd: float = 0.1,
    max_top_share: float = 0.9,
) -> DataFrame:
    """Build ``train`` and ``test`` tables from the informative columns matching ``patterns``, imputing missing values.

    ``patterns`` and the keys of ``fills`` are regexes; each column is imputed using the first key that matches its
    name. Columns are dropped based on a profile of the labelled loans, and the reasons are written to a report. The
    result has one row per loan and selected feature.
    """
    workspace = Workspace.open(
        spark,
        "loan_model_table",
        output_dir,
        patterns=patterns,
        fills=fills,
        max_missing=max_missing,
        min_sd=min_sd,
        max_top_share=max_top_share,
    )
    loans = _with_log_totals(
        read_loans(spark, data_dir), read_table(spark, data_dir, "loan_logs")
    )
    candidates = matching_columns(loans.drop("loan_id", "target"), "|".join(patterns))
    loans = workspace.table(
        "candidates", loans.select("loan_id", "target", *candidates)
    )
    profiles = (
        profile_columns(loans.filter(has_outcome()).select(*candidates))
        if candidates
        else []
    )
    drop_reasons = {
        profile.name: profile.flaws(max_missing, min_sd, max_top_share)
        for profile in profiles
    }
    dropped = [(name, reasons) for name, reasons in drop_reasons.items() if reasons]
    workspace.report(
        "dropped",
        create_local_dataframe(spark, dropped, "feature string, reasons array<string>"),
    )

    selected = [name for name in candidates if not drop_reasons[name]]
    missing_flags = array(*[finite_or_null(name).isNull() for name in selected]).alias(
        "_gaps"
    )
    numeric_columns = [col(name).cast("double") for name in selected]
    imputed_df = fill_by_pattern(
        loans.select("loan_id", "target", *numeric_columns, missing_flags),
        fills,
        selected,
    )
    wide_df = imputed_df.drop("_gaps")
    workspace.tables(
        {"train": wide_df.filter(has_outcome()), "test": wide_df.filter(~has_outcome())}
    )
    feature_structs = [
        struct(*alias_columns(feature=lit(name), value=name, filled=col("_gaps")[i]))
        for i, name in enumerate(selected)
    ]
    feature_array = array(*feature_structs).cast(
        "array<struct<feature: string, value: double, filled: boolean>>"
    )
    return imputed_df.select("loan_id", inline(feature_array))


def log_gap_histogram(
    spark: SparkSession, data_dir: str, bins: int = 10, horizon: int = 180
) -> DataFrame:
    """Compute a histogram of days from event to listing, and count the events a ``horizon``-day lookback covers."""
    logs = read_table(spark, data_dir, "loan_logs").select(
        "loan_id", "kind", "event_date"
    )
    events = logs_with_age(logs, read_loans(spark, data_dir)).dropna(subset=["age"])
    counts = materialize(
        events.groupBy("kind", "age").agg(F.sum("count").alias("count"))
    )
    within_horizon = F.sum(
        when(col("age") <= horizon, col("count")).otherwise(0)
    ).alias(f"within_{horizon}")
    return equal_width_histogram(counts, "kind", "age", bins).join(
        counts.groupBy("kind").agg(within_horizon), "kind"
    )
