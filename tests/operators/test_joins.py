"""Tests for Bloom filtering the large side of a join before the shuffle."""

import pytest

from signalmill.operators import joins
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("words", "most"), [(joins.MAX_BITMAP_WORDS, 2300), (1, 10_000)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_bitmap_size(
    spark, at_scale, monkeypatch, words, most
):
    monkeypatch.setattr(joins, "MAX_BITMAP_WORDS", words)
    filtered_df = joins.bloom_prefilter(
        spark.range(-5000, 5000), spark.range(-5000, 5000, 10), "id"
    )
    assert (
        filtered_df.filter("id % 10 = 0").count() == 1000
        and filtered_df.count() <= most
    )
    assert "SortMergeJoin" not in get_physical_plan(filtered_df)
