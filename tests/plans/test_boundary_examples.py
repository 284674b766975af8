"""Boundary tests that run jobs on synthetic rows on either side of each threshold, with hand-computed results."""

import json
from collections.abc import Callable
from datetime import datetime, timedelta
from math import hypot, log2, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from signalmill.plans import credit, recommend, text
from tests.support import assert_same_rows, get_sample_data_dir


@pytest.fixture
def folder_of(tmp_path) -> Callable[..., str]:
    """Return a function that writes (column names, rows) tables to a Parquet directory. Omitted columns are null."""

    def write_tables(**tables: tuple[str, list]) -> str:
        for name, (columns, rows) in tables.items():
            schema = pq.read_schema(f"{get_sample_data_dir('sf0.001')}/{name}.parquet")
            schema = pa.schema([field.with_nullable(True) for field in schema])
            records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def test_value_kind_is_inferred_from_first_full_match(spark, folder_of):
    values_by_kind = {
        "date": ["2023/1/31", "31-01-23"],
        "number": ["5552345678", "1,234.5"],
        "phone": ["(555) 234-5678"],
        "email": ["A.b@Example.org"],
        "length": [" 12 CM "],
        "ordinal": ["Yes"],
        "text": ["12 cms", "555-123-4567"],
    }
    values = [
        *(value for values in values_by_kind.values() for value in values),
        "  ",
        None,
    ]
    data_dir = folder_of(
        loans=(
            "loan_id contact city",
            [(n, value, "Rome") for n, value in enumerate(values)],
        )
    )
    expected_contacts = [
        ("contact", kind, len(values), len(values) / 10, True)
        for kind, values in values_by_kind.items()
    ]
    assert_same_rows(
        credit.value_kind_profile(spark, data_dir),
        [*expected_contacts, ("city", "text", 12, 1.0, False)],
    )


def test_flags_outlier_loans_beyond_about_five_times_median_distance(spark, folder_of):
    # All three medians are 10 and the median distance is 5, so the threshold is 3.5 * 5 / 0.6745 = 25.9.
    points = [
        (10, 10, 10),
        (10, 10, 9),
        (7, 6, 10),
        (13, 14, 10),
        (10, 7, 6),
        (35, 10, 10),
        (10, 20, 34),
    ]
    rows = [
        (n, *point) for n, point in enumerate([*points, (-1, 10, 10), (10, nan, None)])
    ]
    data_dir = folder_of(
        loans=("loan_id third_party_1 third_party_3 third_party_4", rows)
    )
    expected = [
        (n, distance, n == 6)
        for n, distance in enumerate([0.0, 1.0, 5.0, 5.0, 5.0, 25.0, 26.0])
    ]
    assert_same_rows(credit.distant_loans(spark, data_dir), expected)


def test_sequences_are_chunked_from_latest_action_and_require_twenty_actions(
    spark, folder_of
):
    def make_action_rows(user_id: int, count: int) -> list[tuple]:
        start = datetime(2024, 1, 1)
        return [
            (1000 * user_id + n, user_id, n + 1, start + timedelta(minutes=n // 2), 1)
            for n in reversed(range(count))
        ]

    rows = [
        *make_action_rows(1, 220),
        *make_action_rows(2, 219),
        *make_action_rows(3, 19) * 2,
        (3999, 3, None, datetime(2024, 2, 1), 1),
    ]
    data_dir = folder_of(
        user_actions=("action_id user_id product_id action_time action_type", rows)
    )
    expected = [
        (1, 0, 200, list(range(21, 221))),
        (1, 1, 20, [0] * 180 + list(range(1, 21))),
        (2, 0, 200, list(range(20, 220))),
    ]
    assert_same_rows(recommend.interaction_sequences(spark, data_dir), expected)
