"""Tests for column expressions on typical and edge-case values."""

import hashlib
import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from signalmill.functions import codes, entries, hashing, numeric, text, times
from signalmill.functions.columns import column_names

NAN, INF = math.nan, math.inf


@pytest.fixture
def apply(table):
    """Return a helper that evaluates an expression over column ``x`` for each given value."""
    return lambda data_type, values, expression: [
        row[0]
        for row in table(f"x {data_type}", zip(values)).select(expression).collect()
    ]


def test_non_finite_and_out_of_range_values_become_null(apply):
    values = [1.5, -2.0, NAN, INF, -INF, None]
    assert apply("double", values, numeric.finite_or_null("x")) == [
        1.5,
        -2.0,
        None,
        None,
        None,
        None,
    ]
    assert apply("double", values, numeric.non_negative_or_null("x")) == [
        1.5,
        None,
        None,
        None,
        None,
        None,
    ]


def test_binning_respects_closed_side(apply):
    values = [0.0, 1.0, 1.5, 2.0, 3.0, NAN, None]
    assert apply("double", values, numeric.bin_index("x", [1, 2])) == [
        0,
        0,
        1,
        1,
        2,
        None,
        None,
    ]
    assert apply("double", values, numeric.bin_index("x", [1, 2], closed="left")) == [
        0,
        1,
        1,
        2,
        2,
        None,
        None,
    ]
    assert apply(
        "double", [0.0, 9.0, None], numeric.bin_label("x", [1], ["low", "high"])
    ) == ["low", "high", None]


def test_arithmetic_never_raises(apply):
    assert apply("int", [0, 2, None], numeric.safe_divide(lit(1), "x", default=-1)) == [
        -1,
        0.5,
        -1,
    ]
    assert apply("int", [0, 1, -1], numeric.smoothed_ratio(lit(4), "x")) == [4, 2, None]
    assert apply("double", [0.0, 0.5, 1.0], numeric.logit("x")) == [None, 0, None]
    assert apply("double", [-1e9, 0.0, 1e9], numeric.sigmoid("x")) == [0, 0.5, 1]
    assert apply("double", [-1.0, 5.0, None], numeric.clip("x", 0.0, None)) == [
        0,
        5,
        None,
    ]
    assert apply("array<double>", [[3.0, 4.0], [0.0]], numeric.l2_normalize("x")) == [
        [0.6, 0.8],
        [None],
    ]


def test_packed_times_are_converted_to_seconds_and_validated(apply):
    before, after = apply("bigint", [17235959, 18000001], times.packed_seconds("x"))
    assert after - before == 2
    packed_times = [17235959, 17240000, 17006000, 17000060, -1, None]
    assert apply("bigint", packed_times, times.is_valid_packed_time("x")) == [
        True,
        False,
        False,
        False,
        False,
        False,
    ]


def test_dates_and_timestamps_are_parsed_strictly(apply):
    texts = [
        "2024-02-29",
        "2024/02/29",
        "2023-02-29",
        "2024-02/29",
        "2024-2-9",
        "2024-02-29\n",
        "",
    ]
    assert (
        apply("string", texts, times.parse_date_strict("x"))
        == [date(2024, 2, 29)] * 2 + [None] * 5
    )
    texts = [
        "2024-03-10 02:30:00",
        "2024-03-10 02:30:60",
        "2024-03-10T02:30:00",
        "2024-03-10",
    ]
    assert apply("string", texts, times.parse_timestamp_strict("x")) == [
        datetime(2024, 3, 10, 2, 30),
        None,
        None,
        None,
    ]
    assert apply("bigint", [86_400], times.from_epoch_seconds("x")) == [
        datetime(1970, 1, 2)
    ]


def test_compound_values_are_parsed(apply):
    assert apply(
        "int",
        [0, 2, 203, None],
        array(codes.main_category("x"), codes.sub_category("x")),
    ) == [
        [0, 0],
        [2, 0],
        [2, 3],
        [None, None],
    ]
    assert apply("string", ["a/b/c", "a", "a/", None], codes.path_level("x", 1)) == [
        "b",
        None,
        "",
        None,
    ]
    sizes = ["320x50", "320x", "99999999999x1"]
    assert apply("string", sizes, array(*codes.parse_dimensions("x"))) == [
        [320, 50],
        [None, None],
        [None, 1],
    ]
    addresses = [
        "1.2.3.4",
        "255.255.255.255",
        "1.2.3.256",
        "1.2.3",
        "1.2.3.4.5",
        "-1.2.3.4",
        None,
    ]
    assert apply("string", addresses, codes.ipv4_to_long("x")) == [
        0x01020304,
        2**32 - 1,
        None,
        None,
        None,
        None,
        None,
    ]


def test_feature_crosses_do_not_collide(table):
    pairs_df = table(
        "a string, b string",
        [
            ("1", "23"),
            ("12", "3"),
            ('1","', "2"),
            ("1", '","2'),
            (None, "1"),
            ("1", None),
        ],
    )
    assert pairs_df.select(codes.feature_cross("a", "b")).distinct().count() == 6


@pytest.mark.parametrize("buckets", [1, 100, 32_768, 99_999, 2**31 - 1])
def test_md5_buckets_use_all_128_bits(apply, buckets):
    values = ["", "age-31", "市"]
    expected = [
        int(hashlib.md5(value.encode()).hexdigest(), 16) % buckets for value in values
    ]
    assert apply("string", values, hashing.md5_bucket("x", buckets)) == expected


def test_random_choice_follows_weights_regardless_of_partitioning(spark):
    choice = hashing.random_choice({"a": 8, "b": 2}, "seed", "id").alias("choice")
    first, second = (
        spark.range(0, 20_000, 1, num_partitions).select("id", choice).toPandas()
        for num_partitions in (1, 7)
    )
    assert first.equals(second)
    assert (first.choice == "a").mean() == pytest.approx(0.8, abs=0.01)


def test_tokenization_bigrams_and_text_helpers(apply):
    assert apply("string", ["Héllo, a 12 x_y 中文"], text.tokenize("x")) == [
        ["héllo", "12", "中文"]
    ]
    assert apply("string", ["abKcd EF"], text.tokenize_ascii("x")) == [
        ["ab", "cd", "ef"]
    ]
    assert apply("array<string>", [["a", "b", "c"], ["a"], []], text.bigrams("x")) == [
        ["a b", "b c"],
        [],
        [],
    ]
    assert apply("string", [" a\tb ", "a b\nc"], text.has_more_words("x", 2)) == [
        False,
        True,
    ]
    assert apply(
        "string", ["a b c", ""], text.jaccard(text.words("x"), lit(["b", "c", "d"]))
    ) == [0.5, 0]
    assert apply("string", ["<12>", "word"], text.unwrap_tag("x")) == ["12", None]


def test_extract_phrases_respects_unicode_word_boundaries(apply):
    texts = [
        "Aa Bb Cc",
        "Aa\n Bb, Cc Dd",
        "éAa Bb",
        "\U00020000Aa Bb",
        "Aa Bb1",
        "\U0001f600Aa Bb",
    ]
    assert apply("string", texts, text.extract_phrases("x")) == [
        ["Aa Bb"],
        ["Aa Bb", "Cc Dd"],
        [],
        [],
        [],
        ["Aa Bb"],
    ]


def test_get_last_value_returns_last_entry_for_key(apply):
    assert apply(
        "string",
        ["a 1|b|a 2  3", "b 1", None],
        entries.get_last_value(entries.parse_field_entries("x"), "a"),
    ) == [
        ["2", "3"],
        None,
        None,
    ]
    blocks = ["k: a: b \nj: 1", "k: ", "k:x", "k"]
    assert apply(
        "string", blocks, entries.get_last_value(entries.parse_colon_entries("x"), "k")
    ) == ["a: b ", "", "x", None]


def test_column_names_are_sanitized_and_unique():
    assert column_names(["a", "A", "id", "x.y", ""], taken=["ID"]) == {
        "a": "a",
        "A": "A_",
        "id": "id_",
        "x.y": "x_y",
        "": "_",
    }
