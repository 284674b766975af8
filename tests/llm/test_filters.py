"""Tests for quality filters and language identification. The low-quality lines and sentences are synthetic."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg, col

from signalmill.llm import jobs, quality
from signalmill.llm.language import fit_language_model, identify_languages
from signalmill.llm.quality import clean_documents
from signalmill.sources.tables import read_table
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    random_sentence,
    load_sample_texts,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    query,
    create_data_variant,
)

EVIDENCE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
FAILING_LINES = {
    "navigation": [
        "Home | News | About us | Contact.",
        "Shop > Garden > Tools",
        "Read more...",
    ],
    "boilerplate": ["This site uses cookies to work.", "buy buy buy buy buy now."],
    "punctuation": [
        "a heading without an end",
        "WIN!! BIG!! TODAY!!",
        "$$$ cash #1 & more.",
    ],
}


def reference_evidence(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_metrics_match_reference(spark, data, odd_documents, odd_rows):
    expected = [
        reference_evidence(*row) for row in enumerate(load_sample_texts("sf0.01"))
    ]
    assert_same_rows(
        jobs.document_quality(spark, data).select(*EVIDENCE_COLUMNS), expected
    )
    assert_same_rows(
        clean_documents(odd_documents).select(*EVIDENCE_COLUMNS),
        [reference_evidence(*row) for row in odd_rows],
    )


@pytest.mark.parametrize("rule", FAILING_LINES)
def test_removes_failing_lines_and_rejects_documents_with_too_many(table, rule):
    first = random_sentence(40, 1)
    second = random_sentence(40, 2)
    bad_lines = "\n".join(FAILING_LINES[rule])
    rows = [
        (0, f"{first}\n{bad_lines}\n\n{second}\n"),
        (1, f"So we go on as if it is OK.\n{bad_lines}"),
    ]
    mostly_clean, mostly_noise = (
        clean_documents(table(DOCUMENTS_SCHEMA, rows)).orderBy("doc_id").collect()
    )
    assert mostly_clean.kept and mostly_clean.clean_text == f"{first}\n\n{second}\n"
    assert mostly_clean[f"n_{rule}_lines"] == len(FAILING_LINES[rule])
    assert not mostly_noise.kept and not mostly_noise.base_failed


def reference_filter_result(text: str) -> tuple[str, bool]:
    lines, clean_lines = text.split("\n"), []
    for i, line in enumerate(lines):
        words = split_words(line)
        n_separators, n_punct_runs = (
            len(re.findall(pattern, line, re.ASCII))
            for pattern in (
                quality.MENU_SEPARATOR_PATTERN,
                quality.PUNCTUATION_RUN_PATTERN,
            )
        )
        line_patterns = (
            quality.MENU_LINE_PATTERN.replace("[:punct:]", r"!-/:-@\[-`{-~"),
            quality.BOILERPLATE_PATTERN,
        )
        failures = [
            n_separators >= 2 and len(words) - n_separators <= 3 * (n_separators + 1),
            len(words) <= 30
            and any(re.search(pattern, line, re.ASCII) for pattern in line_patterns),
            len(words) >= 4
            and (
                line in lines[:i]
                or 2 * sum(a == b for a, b in pairwise(words)) > len(words)
            ),
            sum(char in "#*$%&|<>" for char in line) > 0.15 * len("".join(words)),
            n_punct_runs > max(0.2 * len(words), 1)
            or not re.search(quality.SENTENCE_END_PATTERN, line, re.ASCII),
        ]
        clean_lines += [] if words and any(failures) else [line]
    chars_before, chars_after = (
        len("".join(split_words(content))) for content in (text, "\n".join(clean_lines))
    )
    return (
        "\n".join(clean_lines),
        not reference_evidence(0, text)[-1]
        and chars_before - chars_after <= 0.35 * chars_before,
    )


def test_clean_text_and_kept_flag_match_reference(table):
    bad_lines = [line for lines in FAILING_LINES.values() for line in lines]
    texts = [
        *load_sample_texts("sf0.01"),
        *(
            f"{random_sentence(size, size)}\n{line}"
            for line in bad_lines
            for size in (17, 30)
        ),
    ]
    result_df = clean_documents(table(DOCUMENTS_SCHEMA, enumerate(texts))).select(
        "doc_id", "clean_text", "kept"
    )
    assert_same_rows(
        result_df,
        [(doc_id, *reference_filter_result(text)) for doc_id, text in enumerate(texts)],
    )


def test_kept_flag_agrees_with_quality_labels(spark, data):
    labelled = (
        jobs.document_quality(spark, data).toPandas().merge(query(data, "FROM labels"))
    )
    labelled = labelled[~labelled["base_failed"]]
    assert (
        labelled["kept"][labelled["quality"] == 1].all()
        and labelled["kept"][labelled["quality"] == 0].mean() < 0.05
    )


def test_filtering_on_kept_evaluates_udf_once(table):
    kept_df = clean_documents(
        table(DOCUMENTS_SCHEMA, [(0, random_sentence(200_000, 1))])
    ).where("kept")
    assert (
        get_physical_plan(kept_df).count("ArrowEvalPython") == 1
        and kept_df.select("n_words").first()[0] == 200_000
    )
    assert clean_documents(table(DOCUMENTS_SCHEMA, [])).isEmpty()


def test_predicts_held_out_documents_without_label_leakage(spark, data, tmp_path):
    predictions_df = jobs.document_languages(spark, data)
    labelled = predictions_df.toPandas().merge(query(data, "FROM documents"))
    held_out = labelled[labelled["held_out"]]
    assert (held_out["lang_pred"] == held_out["lang"]).mean() > 0.98 and labelled[
        "score"
    ].between(0, 1).all()
    assert not labelled["rejected"][
        labelled["text"].map(lambda text: len(set(text.split())) >= 20)
    ].any()
    held_out_ids = held_out["doc_id"].tolist()
    relabel_sql = f"SELECT * REPLACE (if(doc_id IN {held_out_ids}, 'xx', lang) AS lang) FROM documents"
    relabelled_dir = create_data_variant(data, tmp_path, documents=relabel_sql)
    assert_same_rows(jobs.document_languages(spark, relabelled_dir), predictions_df)


def test_rejects_unseen_languages_and_marks_non_alphabetic_text_undetermined(
    spark, data, table, odd_documents
):
    documents_df = read_table(spark, data, "documents")
    model = fit_language_model(
        documents_df.where("lang != 'de'"), sample_per_language=60
    )
    assert set(model.languages) == {"en", "es", "fr"} and len(model.languages) > 6
    assert np.allclose(np.linalg.norm(model.centroids, axis=1), 1, atol=1e-4)
    unseen_df = identify_languages(documents_df.where("lang = 'de'"), model)
    assert unseen_df.agg(avg(col("rejected").cast("int"))).first()[0] > 0.9
    rows = [
        (0, "Это предложение написано на совсем другом языке."),
        (1, "12 + 30 = 42 😀"),
        (2, None),
    ]
    russian_row, *non_alpha_rows = (
        identify_languages(table(DOCUMENTS_SCHEMA, rows), model)
        .orderBy("doc_id")
        .collect()
    )
    assert russian_row.rejected and russian_row.lang_pred in model.languages
    assert {(row.lang_pred, row.score, row.rejected) for row in non_alpha_rows} == {
        ("und", 0.0, True)
    }
    assert (
        identify_languages(odd_documents, model).where("score between 0 and 1").count()
        == odd_documents.count()
    )


def test_scores_match_tf_idf_cosine_similarity_to_centroids(table):
    train_rows = [
        ("The cat sat.", "en"),
        ("A hat, that hat", "en"),
        ("Le chat était là", "fr"),
        ("Été à la mer", "fr"),
    ]

    def count_ngrams(text: str) -> Counter:
        padded = (
            " "
            + "".join(char if char.isalpha() else " " for char in text.lower())
            + " "
        )
        letter_positions = [i for i, char in enumerate(padded) if char != " "]
        return Counter(
            padded[i - before : i + after]
            for i in letter_positions
            for before, after in [(0, 1), (1, 1), (1, 2)]
        )

    def l2_normalize(vector: pd.Series) -> pd.Series:
        return vector / np.linalg.norm(vector)

    def compute_tf_idf(text: str) -> pd.Series:
        doc_freqs = pd.Series(
            {
                ngram: sum(ngram in count_ngrams(other) for other, _ in train_rows)
                for ngram in count_ngrams(text)
            }
        )
        return l2_normalize(
            (1 + np.log(pd.Series(count_ngrams(text))))
            * (1 + np.log((1 + len(train_rows)) / (1 + doc_freqs)))
        )

    train_vectors = pd.DataFrame(
        [compute_tf_idf(text) for text, _ in train_rows],
        [lang for _, lang in train_rows],
    )
    centroids = train_vectors.groupby(level=0).sum().apply(l2_normalize, axis=1)
    test_texts = ["that mat", "la chatte", "THÉ 42 cat"]
    similarities = [
        (centroids * compute_tf_idf(text)).sum(axis=1) for text in test_texts
    ]
    model = fit_language_model(
        table("text string, lang string", train_rows), clusters=1, slot_bits=20
    )
    result_df = identify_languages(
        table(DOCUMENTS_SCHEMA, enumerate(test_texts)), model
    ).select("doc_id", "lang_pred", "score")
    assert_same_rows(
        result_df,
        [
            (doc_id, scores.idxmax(), scores.max())
            for doc_id, scores in enumerate(similarities)
        ],
        tolerance=1e-5,
    )


def test_fits_language_model_with_few_or_no_labels(table):
    schema = f"{DOCUMENTS_SCHEMA}, lang string"
    unlabelled_df = table(schema, [(0, "some words", None), (1, "123", "en")])
    result_df = identify_languages(
        unlabelled_df, fit_language_model(unlabelled_df)
    ).select("doc_id", "lang_pred", "rejected")
    assert_same_rows(result_df, [(0, "und", False), (1, "und", True)])
    tied_df = table(
        schema, [(0, "same text", "b"), (0, "same text", "b"), (None, "same text", "a")]
    )
    assert {
        row.lang_pred
        for row in identify_languages(tied_df, fit_language_model(tied_df)).collect()
    } == {"a"}
    assert identify_languages(
        table(schema, []), fit_language_model(table(schema, []))
    ).isEmpty()
