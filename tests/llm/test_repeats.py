"""Tests for substring deduplication, compared against a sequential reference implementation."""

import random
from itertools import groupby

import pytest

from signalmill.llm import jobs
from signalmill.llm.repeats import remove_duplicate_spans
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    random_sentence,
    load_sample_texts,
    split_words,
    words,
)
from tests.support import assert_same_rows, get_sample_data_dir


def reference_retained_words(
    texts: list[str], min_words: int, window_size: int | None
) -> list[list[str]]:
    seen_lines = set()
    seen_windows = set()
    retained_words = []
    for text in texts:
        is_duplicate = []
        for line in text.lower().split("\n"):
            line_words = tuple(split_words(line))
            is_duplicate += [line_words in seen_lines] * len(line_words)
            seen_lines.add(line_words)
        runs = [list(run) for _, run in groupby(is_duplicate)]
        in_duplicate_run = [
            flag and len(run) >= min_words for run in runs for flag in run
        ]
        removal_mask, lowercase_words = list(in_duplicate_run), split_words(
            text.lower()
        )
        for start in range(
            len(lowercase_words) - window_size + 1 if window_size else 0
        ):
            if not all(in_duplicate_run[start : start + window_size]):
                if (
                    window := tuple(lowercase_words[start : start + window_size])
                ) in seen_windows:
                    removal_mask[start : start + window_size] = [True] * window_size
                seen_windows.add(window)
        retained_words.append(
            [
                word
                for word, is_removed in zip(split_words(text), removal_mask)
                if not is_removed
            ]
        )
    return retained_words


def assert_removal_matches_reference(
    result, texts: list[str], min_words: int, window_size: int | None
) -> None:
    rows = result.orderBy("doc_id").collect()
    assert [split_words(row.text) for row in rows] == reference_retained_words(
        texts, min_words, window_size
    )
    for row, text in zip(rows, texts):
        assert row.removed_words == len(split_words(text)) - len(split_words(row.text))
        for start, end, _ in reversed(row.removed):
            text = text[:start] + text[end:]
        assert text == row.text
    assert any(row.removed for row in rows)


def test_matches_reference_on_sample_documents(spark):
    assert_removal_matches_reference(
        jobs.deduplicated_texts(spark, get_sample_data_dir("sf0.001")),
        load_sample_texts(),
        50,
        50,
    )


@pytest.mark.parametrize("min_words, width", [(1, None), (6, 7)])
def test_matches_reference_with_small_vocabulary_and_skewed_digests(
    table, at_scale, min_words, width
):
    rng = random.Random(width)
    fragments = ["é ", "É  ", "b ", "b\n", "ç\t", " \n\n"]
    texts = [
        "".join(rng.choices(fragments, [4, 2, 6, 1, 1, 1], k=rng.randrange(60)))
        for _ in range(60)
    ] + ["x " * 9]
    result = remove_duplicate_spans(
        table(DOCUMENTS_SCHEMA, enumerate(texts)),
        min_words=min_words,
        passage_words=width,
    )
    assert_removal_matches_reference(result, texts, min_words, width)


def test_removes_duplicate_passages_at_any_position_and_keeps_short_ones(table):
    passage = " ".join(words(50, 1))
    short_passage = " ".join(words(49, 2))
    texts = [
        f"Welcome.\nfirst {passage} last\n{short_passage}",
        f"Welcome.\nbefore {passage.upper()} after",
        f"above\n{passage}\nbelow",
        f"line {passage}\nnext\n{short_passage}",
        passage,
    ]
    expected = [
        texts[0],
        "Welcome.\nbefore after",
        "above\nbelow",
        f"line\nnext\n{short_passage}",
        "",
    ]
    assert_same_rows(
        remove_duplicate_spans(table(DOCUMENTS_SCHEMA, enumerate(texts))).select(
            "doc_id", "text"
        ),
        enumerate(expected),
    )


def test_removed_spans_record_which_pass_detected_them(table):
    line = random_sentence(50, 1)
    other_line = random_sentence(60, 2)
    texts = [
        f"{line}\n{other_line}",
        f"a\n{line}\nb {other_line} c",
        f"{line}\n{other_line} d",
    ]
    result = remove_duplicate_spans(table(DOCUMENTS_SCHEMA, enumerate(texts))).select(
        "doc_id", "removed.found_by"
    )
    assert_same_rows(result, [(0, []), (1, ["unit", "window"]), (2, ["both"])])


def test_keeps_distinct_lines_with_polynomial_hash_collision(table):
    # The Thue-Morse sequence and its complement collide under a polynomial hash.
    rows = [
        (
            flip,
            " ".join(
                "ab"[(position.bit_count() + flip) % 2] for position in range(2048)
            ),
        )
        for flip in (0, 1)
    ]
    assert_same_rows(
        remove_duplicate_spans(
            table(DOCUMENTS_SCHEMA, rows), passage_words=None
        ).select("doc_id", "text"),
        rows,
    )


def test_paragraph_deduplication_ignores_line_wrapping(table):
    rows = [(7, "a b\nc d\n\ne f"), (9, "a b\nown\n\na b c\nd\n \nnew")]
    result = remove_duplicate_spans(
        table(DOCUMENTS_SCHEMA, rows), "paragraph", min_words=1, passage_words=None
    )
    assert_same_rows(result.select("doc_id", "text"), [rows[0], (9, "a b\nown\n\nnew")])


def test_handles_edge_case_rows_and_preserves_columns(table, odd_documents, odd_rows):
    long_text = random_sentence(100_000, 1)
    extra_df = table(
        DOCUMENTS_SCHEMA,
        [
            (20, long_text),
            (20, long_text),
            (21, f"own {long_text}"),
            (22, "NO ID HERE"),
        ],
    )
    result = remove_duplicate_spans(
        odd_documents.unionByName(extra_df, allowMissingColumns=True), min_words=1
    )
    assert result.columns == [*odd_documents.columns, "removed_words"]
    assert_same_rows(
        result.select("doc_id", "text"),
        [*odd_rows, (20, long_text), (20, long_text), (21, "own"), (22, "")],
    )
    assert remove_duplicate_spans(table(DOCUMENTS_SCHEMA, [])).isEmpty()
