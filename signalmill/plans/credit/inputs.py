"""Readers and column definitions for the loan table. ``target`` is 1 for default, 0 for repaid and null if unknown."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from signalmill.sources.tables import read_table

# Sentinel for an applicant with no credit bureau record, as distinct from a missing value.
NO_RECORD = -1.0

BASE_COLUMNS = ("loan_id", "listing_date", "target")
BUREAU_FEATURES = tuple(f"third_party_{number}" for number in range(1, 9))
NUMERIC_FEATURES = ("social_1", "weblog_1", "weblog_2", *BUREAU_FEATURES)
TEXT_FEATURES = ("city", "education", "marriage_status", "job_category")
# Bureau features used to compute distances between loans.
SIMILARITY_FEATURES = ("third_party_1", "third_party_3", "third_party_4")


def has_outcome() -> Column:
    """Return a predicate that is true for labelled loans (``target`` is 0 or 1) and never null."""
    return col("target").isNotNull() & col("target").isin(0, 1)


def read_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all loan applications."""
    return read_table(spark, data_dir, "loans")


def read_training_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loans with a known outcome."""
    return read_loans(spark, data_dir).filter(has_outcome())
