"""End-to-end tests for the corpus pipeline. The injected documents are synthetic."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from signalmill.llm.fragments import TOKENISER_SLICE_BYTES
from signalmill.llm.jobs import WORD_VOCABULARY, get_vocabulary_path
from signalmill.sources.storage import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, words
from tests.support import assert_same_rows, get_sample_data_dir, query, collect_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row string, score string"


def make_document_row(
    doc_id: int | None, text: str | None, lang: str | None = None
) -> tuple:
    return doc_id, text, lang, None, len(text or ""), "own", "own", "own"


def test_applies_every_stage_and_resumes_from_saved_output(
    spark, table, tmp_path, monkeypatch
):
    sample = query(
        get_sample_data_dir("sf0.001"), "SELECT doc_id, text, lang FROM documents"
    )
    lines = query(
        get_sample_data_dir("sf0.1"),
        """SELECT line FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE lang = 'en')
        WHERE len(list_distinct(string_split(line, ' '))) > 90 AND regexp_full_match(line, '[A-Za-z,. ]+')
        GROUP BY line HAVING count(*) = 1 ORDER BY hash(line) LIMIT 6""",
    )["line"].tolist()
    passage = " ".join(lines[0].split()[5:65])
    injected_texts = {
        1000: lines[0],
        1001: "WIN!! " * 10
        + "$$$ cash!! now!! "
        + " ".join(f"deal{number}!!" for number in range(30)),
        1002: " ".join(
            f"слово{'абвгде'[number % 6]}{'жзиклмн'[number % 7]}"
            for number in range(40)
        )
        + ".",
        1003: f"{lines[0]} And so on.",
        1004: f"{lines[1]} {passage} {lines[2]}",
        1005: f"Home | News | Contact\n{lines[3]}",
        None: lines[4],
    }
    rows = [
        *sample.itertuples(index=False),
        *injected_texts.items(),
        (1000, lines[0]),
        *enumerate(EDGE_CASE_TEXTS[:5], 2000),
    ]
    documents_df = table(SCHEMA, [make_document_row(*row) for row in rows])
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.dtypes == documents_df.dtypes for stage_df in stage_dfs)
    dropped_ids = [
        set(injected_texts) - {row.doc_id for row in stage_df.collect()}
        for stage_df in stage_dfs
    ]
    assert dropped_ids == [{1001}, {1001, 1002}, {1001, 1002, 1003}, {1001, 1002, 1003}]
    expected = {
        1000: lines[0],
        1004: f"{lines[1]} {lines[2]}",
        1005: lines[3],
        None: lines[4],
    }
    assert_same_rows(
        stage_dfs[-1].filter("lang IS NULL"),
        [make_document_row(*row) for row in expected.items()],
    )
    assert stage_dfs[-1].count() > 0.7 * len(sample)
    assert_same_rows(
        pieces_df.select("doc_id").distinct(), stage_dfs[-1].select("doc_id")
    )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")), pieces_df
    )
    sequences_df = corpus_pipeline.write_sequences(
        spark, str(tmp_path), str(tmp_path / "out")
    )
    assert_same_rows(
        sequences_df.select("sequence_id", "length"),
        pieces_df.groupBy("sequence_id").sum("length"),
    )
    assert sequences_df.filter(
        "octet_length(ids) not in (4 * 2048, 4 * length)"
    ).isEmpty()


def test_long_text_without_language_passes_all_stages_unchanged(spark, table):
    vocabulary, rng = words(5000, 0), random.Random(0)
    text = "\n".join(
        " ".join(rng.choices(vocabulary, k=100)) + "." for _ in range(5200)
    )
    assert len(text) > TOKENISER_SLICE_BYTES
    documents_df = table(DOCUMENTS_SCHEMA, [(1, text)])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, ""))
        assert collect_rows(documents_df) == [(1, text)]
    pieces_df = corpus_pipeline.pack_sequences(spark, documents_df, "")
    tokenizer = Tokenizer.from_file(str(get_vocabulary_path(WORD_VOCABULARY)))
    ids = [
        token_id
        for encoding in tokenizer.encode_batch(
            text.split("\n"), add_special_tokens=False
        )
        for token_id in encoding.ids
    ]
    assert (
        b"".join(row.ids for row in pieces_df.orderBy("start").collect())
        == np.array([*ids, 1], "<u4").tobytes()
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_and_all_null_input(spark, table, name, stage):
    assert stage(spark, table(SCHEMA, []), "").isEmpty()
    output_count = stage(spark, table(SCHEMA, [(None,) * 8] * 2), "").count()
    assert output_count == (0 if name in ("quality_rules", "language_id") else 2)
