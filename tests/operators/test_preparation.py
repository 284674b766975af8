"""Tests for joins, cleaning, encoding, weight of evidence (WoE) and sampling on handcrafted data."""

import math
import random

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql.functions import col

from signalmill.operators import cleaning, encoding
from signalmill.operators.encoding import Dictionary
from signalmill.operators.joins import cross_join_options, range_lookup
from signalmill.operators.profiling import drop_uninformative
from signalmill.operators.reshape import level_counts
from signalmill.operators.ordinals import OrdinalColumn, find_ordinal_columns
from signalmill.operators.woe import (
    OTHER_LEVELS,
    WoeEncoder,
    build_categorical_bins,
    build_numeric_bins,
)
from signalmill.operators.reshape import expand_map_column
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def test_range_lookup_selects_narrowest_matching_range(table, at_scale):
    rng = random.Random(0)
    starts = [rng.randrange(-500, 5000) for _ in range(80)]
    ranges = [
        (n, start, start + rng.choice([-1, 0, 15, 16, 255, 3000]))
        for n, start in enumerate(starts)
    ]
    ranges += [(80, 2000, 2**40), (81, 2000, 2**40)]
    points = [
        None,
        2**40,
        2**40 + 1,
        *[77] * 60,
        *[bound + offset for r in ranges for bound in r[1:] for offset in (-1, 0, 1)],
    ]

    def find_narrowest_range_id(point: int | None) -> int | None:
        return min(
            (
                (high - low, n)
                for n, low, high in ranges
                if point is not None and low <= point <= high
            ),
            default=(0, None),
        )[1]

    ranges_df = table("id int, low bigint, high bigint", ranges).withColumn(
        "name", col("id")
    )
    result_df = range_lookup(
        table("point bigint", zip(points)),
        "point",
        ranges_df,
        ("low", "high"),
        "id",
        ["name"],
    )
    assert_same_rows(
        result_df, [(point, find_narrowest_range_id(point)) for point in points]
    )


def test_cross_join_options_returns_cartesian_product(table, at_scale):
    df = table("id int", zip(range(30)))
    options_df = table("option string", [("a",), (None,)])
    assert_same_rows(
        cross_join_options(df, options_df),
        [(n, option) for n in range(30) for option in ("a", None)],
    )
    assert cross_join_options(df, options_df.limit(0)).isEmpty()


def test_imputer_fills_missing_values_with_training_statistics(table, tmp_path):
    schema = "a double, b int, c string, d double, e int"
    train_df = table(
        schema,
        [(1.0, 1, "y", None, 7), (2.0, 2, "x", math.nan, 7), (9.0, 6, None, None, 3)],
    )
    cleaning.Imputer.fit(train_df, median=["a", "d"], mean=["b"], mode=["c", "e"]).save(
        str(tmp_path / "fills")
    )
    imputer = cleaning.Imputer.load(str(tmp_path / "fills"))
    imputed_df = imputer.transform(
        table(schema, [(math.inf, None, None, None, None), (50.0, 50, "z", 1.0, 0)])
    )
    assert collect_rows(imputed_df) == [
        (2.0, 3.0, "x", None, 7.0),
        (50.0, 50.0, "z", 1.0, 0.0),
    ]


def test_fills_defaults_by_column_name_pattern(table):
    df = table(
        "days_since_buy double, buys double, name string", [(None, math.inf, None)]
    )
    assert collect_rows(
        cleaning.fill_by_pattern(df, {"^days_since": 3650, "buy": 0})
    ) == [(3650, 0, None)]


def test_mismatched_columns_raise_error(table):
    with pytest.raises(ValueError, match=r"\['b', 'c'\]"):
        cleaning.validate_same_columns(
            table("a int, b int", []), table("a int, c int", [])
        )


def test_drops_uninformative_columns(table):
    rows = [(n, 1, n / 1000, n if n == 0 else None, "ab"[n % 2], 0) for n in range(20)]
    df = table(
        "varied int, flat int, tiny double, rare int, text string, label int", rows
    )
    assert drop_uninformative(df, protect=["label"]).columns == [
        "varied",
        "text",
        "label",
    ]


def test_detects_ordinal_columns(table):
    values = [
        ("Small ", "NO", "low", "M", "x"),
        ("large", None, "odd", "l", "smallish"),
    ]
    values += [("large", " ", "odd", "l", None)]
    df = table(
        "size string, answer string, other string, letter string, text string", values
    )
    ordinal_columns = find_ordinal_columns(df, df.columns)
    assert ordinal_columns == [
        OrdinalColumn("size", "small_medium_large", ("small", "large"), 1),
        OrdinalColumn("answer", "yes_no", ("no",), 1),
        OrdinalColumn("other", "low_medium_high", ("low",), 1 / 3),
        OrdinalColumn("letter", "s_m_l", ("m", "l"), 1),
    ]
    assert collect_rows(df.select(*[column.rank() for column in ordinal_columns]))[
        :2
    ] == [(1, 1, 1, 1), (2, None, None, 2)]
    assert (
        find_ordinal_columns(df.limit(0), df.columns)
        == find_ordinal_columns(df, [])
        == []
    )


@pytest.mark.parametrize("threshold", [0, 1000])
def test_dictionary_encodes_and_decodes_after_save_and_load(
    table, tmp_path, monkeypatch, at_scale, threshold
):
    monkeypatch.setattr(encoding, "broadcast_threshold", lambda _: threshold)
    Dictionary.fit(
        table("n int, s string", [(10, "b"), (9, "a"), (None, "b")]), ["n", "s"]
    ).save(str(tmp_path / "levels"))
    dictionary = Dictionary.load(str(tmp_path / "levels"))
    encoded_df = dictionary.encode(
        table("n int, s string", [(10, "a"), (None, "new")] * 10), unseen=0
    )
    assert ("BroadcastHashJoin" in get_physical_plan(encoded_df)) == bool(threshold)
    assert_same_rows(
        encoded_df.select("n_code", "s_code", dictionary.indices()),
        [(3, 1, [3, 4]), (1, 0, [1])] * 10,
    )
    assert_same_rows(
        dictionary.decode(encoded_df.drop("n", "s")).select("n", "s"),
        [("10", "a"), (None, None)] * 10,
    )


def test_distinct_tokens_get_distinct_feature_indices(table):
    df = table(
        "id int, a array<string>, b array<int>",
        [(1, ["x", "7", None, "x"], [7]), (2, None, range(9000))],
    )
    tokens_df = encoding.token_counts(df, ["id"], {"a": "a", "b": "b"})
    dictionary = Dictionary.of_tokens(tokens_df, ["a", "b"])
    entries = dict(dictionary.multi_hot(tokens_df, "id", "occurrences").collect())
    assert entries[1][:2] == [(0, 1), (1, 2)] and entries[2] == [
        (index, 1) for index in range(2, 9002)
    ]
    with pytest.raises(ValueError, match="9002 features"):
        encoding.with_sparse_vectors(df, "a", dictionary.width, max_width=9000)


def test_expand_map_column_creates_one_column_per_key(spark):
    wide_df = expand_map_column(
        spark.range(600).selectExpr("id", "map('k' || id, id) as found"), "found"
    )
    assert sorted(wide_df.columns) == sorted(["id", *(f"k{n}" for n in range(600))])


def test_dictionary_excludes_rare_levels(table):
    df = table("s string", zip("ccbbaaad"))
    assert_same_rows(
        Dictionary.most_frequent(level_counts(df, ["s"]), {"s": 2}).table,
        [("s", "a", 3, 1), ("s", "b", 2, 2)],
    )
    assert Dictionary.fit(df, ["s"], min_count=2).sizes == {"s": 3}


def test_converts_token_counts_to_sparse_vectors(table):
    df = table("id int, tokens array<int>", [(1, [4, 0, 4, 4, 2]), (2, [])])
    vectors_df = encoding.with_sparse_vectors(
        df.select("id", encoding.count_indices("tokens").alias("entries")), "entries", 6
    )
    assert dict(vectors_df.collect()) == {
        1: SparseVector(6, {0: 1, 2: 1, 4: 3}),
        2: SparseVector(6, {}),
    }


def test_woe_encoder_bins_special_values_separately_and_supports_merge_and_override(
    table, tmp_path
):
    rows = [
        (0.0, "a", 0.5),
        (1.0, "a", 0.0),
        (2.0, "b", 1.0),
        (3.0, "c", 0.0),
        (4.0, None, 0.0),
        (None, "a", 0.5),
    ]
    train_df = table("x double, s string, target double", rows)
    bin_specs = [
        build_numeric_bins("x", [2.0, 3.0], special=[0, 1]),
        build_categorical_bins("s", [["a"], ["b", OTHER_LEVELS]]),
    ]
    WoeEncoder.fit(train_df, bin_specs, "target").save(str(tmp_path / "bins"))
    encoder = WoeEncoder.load(str(tmp_path / "bins"))
    assert collect_rows(train_df.select(encoder.bin("x"), encoder.bin("s"))) == [
        (-1, 0),
        (-3, 0),
        (0, 1),
        (1, 1),
        (2, -2),
        (-2, 0),
    ]
    assert encoder.transform(train_df).first().x == pytest.approx(
        math.log((0.5 / 4) / (0.5 / 2))
    )
    edited_encoder = encoder.merge("x", 0).override("x", {1: 9.0})
    assert [
        row.x for row in edited_encoder.transform(train_df).collect()[2:5]
    ] == pytest.approx([math.log(0.5), math.log(0.5), 9])
