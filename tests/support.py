"""Shared test helpers for sample data, DuckDB queries and result comparison."""

import inspect
import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from signalmill.operators.skew import SLICE_ROWS_SETTING
from signalmill.runtime import run_concurrently


def get_sample_data_dir(scale: str) -> str:
    """Return the directory containing the sample tables for the given scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths on small data by disabling auto-broadcast and lowering the hot-key threshold."""
    settings = {SLICE_ROWS_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def query(data_dir: str | Path, sql: str) -> pd.DataFrame:
    """Run a DuckDB query against the tables in ``data_dir`` and return a pandas DataFrame."""
    return connect_duckdb(data_dir).sql(sql).df()


def create_data_variant(source: str | Path, target: Path, **table_queries: str) -> str:
    """Create a variant of a dataset, replacing the named tables with SQL query results and symlinking the rest."""
    target.mkdir(parents=True, exist_ok=True)
    connection = connect_duckdb(source)
    for file in Path(source).glob("*.parquet"):
        if file.stem in table_queries:
            original = connection.table(file.stem)
            casts = ", ".join(
                f'"{name}"::{dtype} AS "{name}"'
                for name, dtype in zip(original.columns, original.types)
            )
            connection.execute(
                f"COPY (SELECT {casts} FROM ({table_queries[file.stem]})) TO '{target / file.name}'"
            )
        else:
            (target / file.name).symlink_to(file.resolve())
    return str(target)


def run_job_on_both_datasets(
    spark: SparkSession,
    job: Callable,
    data_dir: str,
    variant_dir: str,
    *output_args: str,
) -> list[DataFrame]:
    """Run a job on two datasets concurrently. An optional output directory is passed to the first run only."""
    return run_concurrently(
        spark,
        lambda: job(spark, data_dir, *output_args),
        lambda: job(spark, variant_dir),
    )


def assert_result_unaffected(
    spark: SparkSession,
    job: Callable,
    data_dir: str,
    work_dir: Path,
    ignore_columns: Sequence[str] = (),
    **table_queries: str,
) -> DataFrame:
    """Assert that replacing the named tables does not change a job's result.

    Return the result for the original dataset. That run writes its outputs to ``work_dir / "out"``.
    """
    result_df, variant_df = run_job_on_both_datasets(
        spark,
        job,
        data_dir,
        create_data_variant(data_dir, work_dir / "altered", **table_queries),
        str(work_dir / "out"),
    )
    assert_same_rows(
        result_df.drop(*ignore_columns),
        variant_df.drop(*ignore_columns),
        tolerance=1e-6,
    )
    return result_df


def get_sql_path(job: Callable) -> Path:
    """Return the path of a job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def _is_close(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [
        str(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return non_float_values, [value for value in row if isinstance(value, float)]


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of plain tuples."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows in any order, comparing floats within ``tolerance``."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if a != b and not _is_close(a, b, tolerance)
    ]
    assert not mismatches, f"first differences: {mismatches[:2]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(
    job: Callable, result_df: DataFrame, data_dir: str | Path
) -> None:
    """Assert that a job's result has the same columns and rows as its reference SQL query."""
    expected = connect_duckdb(data_dir).sql(
        get_sql_path(job).read_text(encoding="utf-8")
    )
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def auc(labels: Iterable, scores: Iterable) -> float:
    """Compute the area under the ROC curve from average ranks."""
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def read_lines(directory: Path) -> list[str]:
    """Read the lines of a directory's uncompressed part files, in filename order."""
    return [
        line
        for file in sorted(directory.glob("part-*"))
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    ]


def read_csv_export(directory: Path) -> pd.DataFrame:
    """Read a directory's CSV part files into one pandas DataFrame, in filename order."""
    return pd.concat(
        [pd.read_csv(file) for file in sorted(directory.glob("part-*"))],
        ignore_index=True,
    )


def read_report(output_dir: Path, name: str) -> list[dict]:
    """Read the JSON records of the named report from a job's output directory."""
    files = sorted((output_dir / "reports" / name).glob("*.json"))
    return [
        json.loads(line)
        for file in files
        for line in file.read_text(encoding="utf-8").splitlines()
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def kendall_tau(left: np.ndarray, right: np.ndarray) -> float:
    """Compute Kendall's tau-b by comparing all pairs."""
    left_signs, right_signs = (
        np.sign(values[:, None] - values) for values in (left, right)
    )
    return (left_signs * right_signs).sum() / np.sqrt(
        (left_signs * left_signs).sum() * (right_signs * right_signs).sum()
    )


def fit_logit(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression with Newton's method. Return coefficients and standard errors, intercept last."""
    design_matrix = np.column_stack([features, np.ones(len(labels))]).astype(float)
    weights = np.zeros(design_matrix.shape[1])
    penalty = np.diag([ridge] * (design_matrix.shape[1] - 1) + [0])
    for _ in range(12):
        probabilities = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (
            design_matrix.T * (probabilities * (1 - probabilities)) @ design_matrix
            + penalty
        )
        weights += np.linalg.solve(
            hessian, design_matrix.T @ (labels - probabilities) - penalty @ weights
        )
    return weights, np.sqrt(np.linalg.inv(hessian).diagonal())


def log_loss(labels: pd.Series, probabilities: pd.Series | float) -> float:
    """Compute the mean negative log-likelihood of binary (0/1) labels."""
    return float(
        -np.log(np.where(labels == 1, probabilities, 1 - probabilities)).mean()
    )


def has_consistent_ranks(
    pdf: pd.DataFrame, group_cols: list[str], score_col: str, tie_breaker_col: str
) -> bool:
    """Check that ``rank`` is the 1-based row number per group, by descending score, then ascending tie-breaker."""
    sorted_pdf = pdf.sort_values(
        [*group_cols, score_col, tie_breaker_col],
        ascending=[*[True] * len(group_cols), False, True],
    )
    expected = (
        sorted_pdf.groupby(group_cols).cumcount() + 1
        if group_cols
        else np.arange(1, len(sorted_pdf) + 1)
    )
    return bool((sorted_pdf["rank"] == expected).all())
