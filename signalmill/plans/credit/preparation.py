"""Loan cleaning, scaling and encoding. Transformers are fitted on labelled loans unless stated otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    inline,
    lit,
    log1p,
    struct,
    transform,
    unix_date,
)

from signalmill.functions.codes import feature_cross
from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import (
    smoothed_ratio,
    finite_or_null,
    non_negative_or_null,
    fill_null,
    safe_divide,
    total,
)
from signalmill.operators import cleaning
from signalmill.operators.cleaning import AutoCleaner, Imputer, normalize_text
from signalmill.operators.encoding import Dictionary, ordinal_rank
from signalmill.operators.matrix import MatrixEncoder
from signalmill.operators.ordinals import OrdinalColumn, find_ordinal_columns
from signalmill.operators.reshape import melt_numeric_columns
from signalmill.operators.scaling import Scaler, polynomial_terms, l2_normalize_columns
from signalmill.plans.credit.inputs import (
    BUREAU_FEATURES,
    BASE_COLUMNS,
    has_outcome,
    read_loans,
)
from signalmill.runtime import run_concurrently, ensure_parallelism
from signalmill.sources.sparse_text import sparse_item, sparse_line
from signalmill.sources.workspace import Workspace

# Placeholder strings that are treated as missing values.
JUNK_VALUES = ("", "@", "‰")
EDUCATION_SCALE = ("low", "medium", "high")
PERSONAL_COLUMNS = ("city", "education", "marriage_status")


def text_columns(loans: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in loans.dtypes if dtype == "string"]


def with_normalized_text(loans: DataFrame) -> DataFrame:
    """Trim and lowercase all string columns, replacing ``JUNK_VALUES`` with null."""
    return loans.withColumns(
        {name: normalize_text(name, JUNK_VALUES) for name in text_columns(loans)}
    )


def clean_train_and_test(
    workspace: Workspace,
    train: DataFrame,
    test: DataFrame,
    text_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> list[DataFrame]:
    """Clean both splits using statistics from the training split, and save them as ``train`` and ``test``."""
    cleaning.validate_same_columns(train, test)
    cleaning_exprs = {
        **{name: normalize_text(name, JUNK_VALUES) for name in text_cols},
        **{name: non_negative_or_null(name) for name in numeric_cols},
    }
    splits = {
        "train": train.withColumns(cleaning_exprs),
        "test": test.withColumns(cleaning_exprs),
    }
    cleaner = workspace.model(
        "cleaner",
        AutoCleaner,
        lambda: AutoCleaner.fit(splits["train"], list(cleaning_exprs)),
    )
    return workspace.tables(
        {name: cleaner.transform(df) for name, df in splits.items()}
    )


def loan_auto_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing, placeholder and negative values and encode text columns, consistently across train and test."""
    workspace = Workspace.open(spark, "loan_auto_clean", output_dir)
    numeric_cols = ("weblog_1", "third_party_1", "third_party_5")
    loans = read_loans(spark, data_dir).select(
        "loan_id", "target", *PERSONAL_COLUMNS, *numeric_cols
    )
    train, test = clean_train_and_test(
        workspace,
        loans.filter(has_outcome()),
        loans.filter(~has_outcome()),
        PERSONAL_COLUMNS,
        numeric_cols,
    )
    missing_count = total(
        f"{name}_missing" for name in (*PERSONAL_COLUMNS, *numeric_cols)
    )
    return train.unionByName(test).select(
        "loan_id",
        "city_code",
        *alias_columns(
            marriage_code="marriage_status_code",
            education_rank=ordinal_rank("education", EDUCATION_SCALE),
        ),
        *numeric_cols,
        *alias_columns(
            was_missing="third_party_5_missing", missing_fields=missing_count
        ),
    )


def ordinal_scale_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect text columns that match a known ordinal scale, such as low to high, and encode their values as ranks.

    ``coverage`` is the fraction of a column's values found on its scale; low coverage suggests a spurious match.
    """
    loans = read_loans(spark, data_dir)

    def build_rank_struct(column: OrdinalColumn) -> Column:
        return struct(
            lit(column.name), lit(column.scale), column.rank(), lit(column.coverage)
        )

    rank_structs = array(
        *map(build_rank_struct, find_ordinal_columns(loans, text_columns(loans)))
    )
    schema = (
        "array<struct<column_name: string, scale: string, rank: int, coverage: double>>"
    )
    return loans.select("loan_id", inline(rank_structs.cast(schema)))


def capped_and_random_fill(
    spark: SparkSession, data_dir: str, features: Sequence[str] = BUREAU_FEATURES
) -> DataFrame:
    """Apply outlier capping and distribution-preserving random imputation separately, fitting both on all loans."""
    values = melt_numeric_columns(
        read_loans(spark, data_dir), features, keep=["loan_id"]
    )
    capped, imputed = run_concurrently(
        spark,
        lambda: cleaning.cap_outliers(values),
        lambda: cleaning.fill_with_random_samples(values, "loan_id", "drawn"),
    )
    return imputed.select(
        "loan_id",
        "feature",
        *alias_columns(was_missing=col("value").isNull(), capped=capped),
        "drawn",
    )


def sparse_row_filter(
    spark: SparkSession, data_dir: str, quantile: float = 0.975
) -> DataFrame:
    """Drop loans whose overall or bureau missing-value count exceeds the given quantile across all loans."""
    loans = read_loans(spark, data_dir)
    column_groups = {
        "missing_all": loans.drop(*BASE_COLUMNS).columns,
        "missing_bureau": BUREAU_FEATURES,
    }
    return cleaning.drop_sparse_rows(loans, column_groups, quantile).select(
        "loan_id", *column_groups
    )


def scaled_polynomial_features(
    spark: SparkSession,
    data_dir: str,
    a: str = "third_party_1",
    b: str = "third_party_3",
) -> DataFrame:
    """Scale two median-imputed features (min-max, z-score, robust, L2) and add degree-2 terms of their z-scores."""
    feature_cols = ("a", "b")
    loans = read_loans(spark, data_dir).select(
        "loan_id", "target", *alias_columns(a=a, b=b)
    )
    imputer = Imputer.fit(loans.filter(has_outcome()), median=feature_cols)
    imputed = imputer.transform(loans.filter(lit(None not in imputer.fills.values())))
    scaler = Scaler.fit(imputed.filter(has_outcome()), feature_cols, quartiles=True)
    scaling_methods = {
        "min_max": scaler.min_max,
        "z": scaler.z_score,
        "robust": scaler.robust,
    }
    return imputed.select(
        "loan_id",
        *[
            scale(name).alias(f"{name}_{method}")
            for name in feature_cols
            for method, scale in scaling_methods.items()
        ],
        *[
            column.alias(f"{name}_unit")
            for name, column in zip(feature_cols, l2_normalize_columns(feature_cols))
        ],
        *alias_columns(
            **polynomial_terms(
                {name: scaler.z_score(name) for name in feature_cols}, separator=""
            )
        ),
    )


def derived_numeric_features(
    spark: SparkSession,
    data_dir: str,
    a: str = "third_party_1",
    b: str = "third_party_3",
    power: float = 0.5,
) -> DataFrame:
    """Derive log, power, smoothed ratio and product features from two columns, plus the loan ID growth rate.

    ``id_slope`` is the loan ID's offset from the minimum ID, divided by the days since the first listing. Undefined
    and non-finite results are null.
    """
    loans = read_loans(spark, data_dir)
    min_id, first_day = loans.agg(
        F.min("loan_id"), F.min(unix_date("listing_date"))
    ).first()
    inputs = {
        "a": finite_or_null(a).cast("double"),
        "b": finite_or_null(b).cast("double"),
    }
    derived = {}
    for name, value in inputs.items():
        derived |= {f"{name}_log": log1p(value), f"{name}_root": F.pow(value, power)}
    # Cast to decimal because subtracting two 64-bit IDs can overflow a long.
    id_offset = (col("loan_id").cast("decimal(20)") - (min_id or 0)).cast("double")
    derived |= {
        "ratio": smoothed_ratio(inputs["a"], inputs["b"]),
        "product": inputs["a"] * inputs["b"],
        "id_slope": safe_divide(
            id_offset, unix_date("listing_date") - (first_day or 0)
        ),
    }
    return loans.select(
        "loan_id",
        *[finite_or_null(value).alias(name) for name, value in derived.items()],
    )


def wide_deep_inputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Prepare the inputs for a wide-and-deep network.

    ``wide`` lists the one-hot indices of the personal fields and the education/marriage status feature cross. The
    deep inputs are their category codes, for embedding lookups, and two standardised bureau features.
    """
    workspace = Workspace.open(spark, "wide_deep_inputs", output_dir)
    deep_cols = {"deep_1": "third_party_1", "deep_3": "third_party_3"}
    cross_cols = ("education", "marriage_status")
    loans = read_loans(spark, data_dir).withColumns(
        {name: fill_null(normalize_text(name), "") for name in PERSONAL_COLUMNS}
    )
    loans = loans.withColumn("cross", feature_cross(*cross_cols))
    train = loans.filter(has_outcome())

    def fit_dictionary() -> Dictionary:
        sort_keys = {
            **{name: (name, name) for name in PERSONAL_COLUMNS},
            "cross": cross_cols,
        }
        level_structs = [
            struct(*alias_columns(field=lit(name), level=name, first=a, second=b))
            for name, (a, b) in sort_keys.items()
        ]
        levels = train.select(inline(array(*level_structs)))
        return Dictionary.from_counts(
            levels.groupBy(*levels.columns).count(),
            list(sort_keys),
            ["first", "second"],
        )

    dictionary, scaler = run_concurrently(
        spark,
        lambda: workspace.model("dictionary", Dictionary, fit_dictionary),
        lambda: workspace.model(
            "scaler", Scaler, lambda: Scaler.fit(train, list(deep_cols.values()))
        ),
    )
    scaled = {
        name: fill_null(scaler.z_score(c), 0.0) if scaler.varies(c) else lit(0.0)
        for name, c in deep_cols.items()
    }
    wide_indices = array_join(dictionary.indices().cast("array<string>"), " ")
    return dictionary.encode(loans, unseen=0).select(
        "loan_id",
        "city_code",
        "education_code",
        col("marriage_status_code").alias("marriage_code"),
        "cross_code",
        *alias_columns(
            wide=wide_indices, wide_size=lit(dictionary.width).cast("long"), **scaled
        ),
    )


def auto_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode all loan attributes as a sparse matrix and write ``train`` and ``test`` lines in ``slot:value`` format.

    The saved encoder is reloaded before use, so the matrix matches what a later scoring job would produce.
    Unlabelled loans are written with the label -1.
    """
    workspace = Workspace.open(spark, "auto_feature_matrix", output_dir)
    loans = read_loans(spark, data_dir)
    train = loans.filter(has_outcome()).drop(*BASE_COLUMNS)
    encoder = workspace.model(
        "encoder", MatrixEncoder, lambda: MatrixEncoder.fit(train), reload=True
    )
    encoded = encoder.transform(ensure_parallelism(loans, "loan_id"))
    matrix = workspace.table("matrix", encoded.select("loan_id", "target", "entries"))
    items = transform(
        "entries", lambda entry: sparse_item(entry["slot"], entry["value"])
    )
    lines = matrix.withColumn("line", sparse_line(fill_null("target", -1), [items]))
    splits = {
        "train": lines.filter(has_outcome()),
        "test": lines.filter(~has_outcome()),
    }
    workspace.texts(splits, "line", order_by=["loan_id"])
    return matrix.select("loan_id", inline("entries"))
