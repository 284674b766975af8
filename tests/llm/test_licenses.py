"""Tests for license detection by diagonal voting (template alignment). The edited notices are synthetic."""

import random
import re
from difflib import SequenceMatcher

import pytest

from signalmill.llm import jobs
from signalmill.llm.license_templates import (
    KEY_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from signalmill.llm.licenses import WORD_PATTERN, find_licenses
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    random_sentence,
    load_sample_texts,
)
from tests.support import assert_same_rows, get_physical_plan

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in LICENSE_NOTICES}


def reference_license_scan(doc_id: int, text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    phrases = [(label, phrase.split()) for label, phrase in KEY_PHRASES]
    matches = [
        (i, label)
        for label, tokens in phrases
        for i in range(len(words))
        if words[i : i + len(tokens)] == tokens
    ]
    positions = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def collect_license_matches(table, *texts: str) -> list[list]:
    return [
        row.matches
        for row in find_licenses(table(DOCUMENTS_SCHEMA, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    ]


def test_finds_all_key_phrase_occurrences_without_python_udfs(spark, table, tmp_path):
    phrase_texts = [
        "CC BY",
        "cc by cc-by_CC\nBY cc cc by by",
        "all rights all rights reserved; general public, general PUBLIC license. all rights",
        "ccby écc by cc byé all rights reserved, all the rights reserved",
        random_sentence(100_000, 1) + " All Rights Reserved",
    ]
    rows = list(enumerate([*phrase_texts, *EDGE_CASE_TEXTS, *load_sample_texts()]))
    table(DOCUMENTS_SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.document_licenses(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop|RDD", get_physical_plan(result_df)
    )
    result_rows = result_df.collect()
    assert_same_rows(
        [row[:6] for row in result_rows], [reference_license_scan(*row) for row in rows]
    )
    for row in result_rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert bool(row.score) == bool(row.labels)


def test_matches_notice_with_insertions_and_deletions(table):
    edited = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("any person", "any natural or legal person")
        .replace("merge, ", "")
    )
    reordered = " ".join(reversed(NOTICE_TEXT_BY_LABEL["mit"].split(", ")))
    repeated_matches, fragment_matches, reordered_matches = collect_license_matches(
        table,
        f"{random_sentence(10, 1)} {edited} {NOTICE_TEXT_BY_LABEL['mit']}",
        edited[:120],
        reordered,
    )
    num_words = len(re.findall(WORD_PATTERN, ascii_lower(NOTICE_TEXT_BY_LABEL["mit"])))
    spans = [
        (match.label, match.first_word, match.last_word) for match in repeated_matches
    ]
    assert spans == [
        ("mit", 10, 10 + num_words + 1),
        ("mit", 10 + num_words + 2, 10 + 2 * num_words + 1),
    ]
    assert [match.score for match in repeated_matches] == pytest.approx(
        [(num_words - 1) / (num_words + 2), 1]
    )
    assert fragment_matches == reordered_matches == []


def test_merged_diagonal_scores_match_reference_alignment(table):
    rng = random.Random(0)
    template_words = [f"w{i}" for i in range(80)]
    texts = []
    expected = []
    for doc_id in range(200):
        edited = ["filler"] * (doc_id % 7) + template_words
        for _ in range(rng.randrange(16)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randrange(3)] = ["other"] * rng.randrange(3)
        texts.append(" ".join(edited))
        blocks = [
            block
            for block in SequenceMatcher(
                None, edited, template_words
            ).get_matching_blocks()
            if block.size >= 3
        ]
        start = blocks[0].a
        end = blocks[-1].a + blocks[-1].size
        score = sum(block.size for block in blocks) / max(
            len(template_words), end - start
        )
        expected += [(doc_id, start, end - 1, score)] * (score >= 0.8)
    result_df = find_licenses(
        table(DOCUMENTS_SCHEMA, enumerate(texts)),
        [LicenseTemplate("made-up", " ".join(template_words))],
    )
    assert 100 < len(expected) < 190
    assert_same_rows(
        result_df.selectExpr("doc_id", "inline(matches)").drop("template", "label"),
        expected,
    )


def test_distinguishes_similar_licenses(table):
    matches_per_doc = collect_license_matches(
        table,
        NOTICE_TEXT_BY_LABEL["gpl-2.0"],
        NOTICE_TEXT_BY_LABEL["lgpl"],
        "Apache License, Version 1.1",
        "CC BY-NC 4.0",
    )
    labels = [{match.label for match in matches} for matches in matches_per_doc]
    assert labels == [{"gpl", "gpl-2.0"}, {"gpl", "lgpl"}, set(), {"cc-by", "cc-by-nc"}]


def test_matches_every_edited_notice_in_long_document(table):
    edited = " ".join(
        "changed" if i % 40 == 20 else word
        for i, word in enumerate(NOTICE_TEXT_BY_LABEL["lgpl"].split())
    )
    section = f"{edited} {'filler ' * 200}"
    num_words = len(re.findall(WORD_PATTERN, ascii_lower(section)))
    single_matches, repeated_matches = collect_license_matches(
        table, section, section * 500
    )
    assert any(match.label == "lgpl" and match.score < 1 for match in single_matches)
    assert "gpl-2.0" not in {match.label for match in single_matches}
    assert repeated_matches == [
        (first + n * num_words, last + n * num_words, *rest)
        for n in range(500)
        for first, last, *rest in single_matches
    ]


def test_handles_edge_case_rows_and_template_lengths(table, odd_documents, odd_rows):
    result_rows = find_licenses(
        odd_documents,
        [LicenseTemplate("short", "ONE"), LicenseTemplate("long", "no id here")],
    ).collect()
    assert len(result_rows) == len(set(odd_rows))
    assert {
        (row.doc_id, match.label) for row in result_rows for match in row.matches
    } == {(4, "short"), (None, "long")}
    assert find_licenses(table(DOCUMENTS_SCHEMA, [])).isEmpty()
    with pytest.raises(ValueError, match="have words"):
        find_licenses(odd_documents, [LicenseTemplate("blank", "...")])
