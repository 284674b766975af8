"""Tests for the source divergence audit against a brute-force reference. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql.functions import col, lit

from signalmill.llm import divergence, jobs, level_products
from signalmill.llm.divergence import audit_sources
from signalmill.llm.level_products import (
    Levels,
    build_contingency_tables,
    compute_pairwise_distances,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, words
from tests.support import assert_matches_sql, assert_same_rows

SOURCED_DOCUMENTS_SCHEMA = "lang string, source string, text string"


def reference_audit(
    rows: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    results = []
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_probs(counts: Counter, vocab: list[str]) -> dict[str, int]:
        return {
            term: 1
            + 10**9 * (counts[term] + 5) // sum(counts[other] + 5 for other in vocab)
            for term in vocab
        }

    for lang, source_counts in term_counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        lang_probs = compute_smoothed_probs(
            sum(source_counts.values(), Counter()), vocab
        )
        source_probs = {
            source: compute_smoothed_probs(counts, vocab)
            for source, counts in source_counts.items()
        }
        for source, p in source_probs.items():
            pairs = [
                (-sum(abs(p[t] - q[t]) for t in vocab), other)
                for other, q in source_probs.items()
                if other != source
            ]
            terms = [
                (lang_probs[t] - p[t], t)
                for t in vocab
                if source_counts[source][t] and p[t] > lang_probs[t]
            ]
            for part, ranked in {
                "pair": sorted(pairs),
                "term": sorted(terms)[:top_terms],
            }.items():
                results += [
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(ranked, 1)
                ]
    return results


def test_audit_matches_reference_with_small_tiles_and_edge_cases(
    table, at_scale, monkeypatch
):
    monkeypatch.setattr(divergence, "TILE_TERMS", 9)
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    rng, vocabulary = random.Random(0), words(60, 0)
    sources = [None, "", "É", *["hot"] * 8, *"abcdefgh"]
    rows = [
        (
            rng.choice(["en", "en", None]),
            rng.choice(sources),
            " ".join(rng.choices(vocabulary, range(1, 61), k=9)),
        )
        for _ in range(150)
    ]
    rows += [
        ("odd", source, text)
        for source in ("twin", "other twin", "twin")
        for text in EDGE_CASE_TEXTS
    ]
    rows += [("odd", "long", "One,two " * 1_100_000), ("en", "silent", None)]
    rows += [
        ("alone", "a", "a a"),
        ("alone", "a", "A"),
        ("no terms", "a", "rare"),
        ("no terms", "b", "12 3"),
    ]
    colliding_columns = dict.fromkeys(
        ["term", "count", "rank", "value", "_salt", "block"], lit("extra")
    )
    result_df = audit_sources(
        table(SOURCED_DOCUMENTS_SCHEMA, rows).withColumns(colliding_columns),
        min_documents=2,
        top_terms=4,
    )
    assert_same_rows(result_df, reference_audit(rows, min_documents=2, top_terms=4))


def test_audit_matches_sql_and_handles_empty_input(spark, table, data):
    assert_matches_sql(
        jobs.source_divergence, jobs.source_divergence(spark, data), data
    )
    assert audit_sources(table(SOURCED_DOCUMENTS_SCHEMA, [])).isEmpty()


def test_share_is_exact_when_product_exceeds_64_bits(table):
    count = 3 * 10**13 + 1
    total = 9 * 10**13 + 7
    num_terms = 10**8
    share = divergence._share(col("count"), col("total"), 5)
    actual = (
        table("count long, total long, terms long", [(count, total, num_terms)])
        .select(share)
        .first()[0]
    )
    assert actual == 1 + 10**9 * (count + 5) // (total + 5 * num_terms)


def test_builds_contingency_tables_for_all_group_pairs():
    counts = np.array([[0, 4], [0, 4], [7, 4], [7, 0]])
    levels = Levels.of(counts, counts)
    assert build_contingency_tables(levels, levels).tolist() == [
        [2, 0, 0, 2],
        [0, 2, 1, 1],
        [0, 1, 1, 0],
        [2, 1, 0, 3],
    ]


def test_pairwise_distances_are_independent_of_block_size(monkeypatch):
    counts = np.random.default_rng(0).zipf(1.5, (700, 9)).clip(max=10**6) - 1
    values = counts * np.arange(1, 10) + 3
    expected = np.abs(values[:, :4, None] - values[:, None, 4:]).sum(axis=0)
    for block_size in (3, 40, 10_000):
        monkeypatch.setattr(level_products, "BLOCK_LEVELS", block_size)
        assert (
            compute_pairwise_distances(counts, values, slice(0, 4), slice(4, 9))
            == expected
        ).all()
