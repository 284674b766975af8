"""Corpus jobs. Each applies one operator, with its production settings, to the ``documents`` table in ``data_dir``.

Vocabulary files are read from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from signalmill.functions.columns import alias_columns
from signalmill.llm.bpe import BytePairCodec, decode_ids, encode_texts, count_packed_ids
from signalmill.llm.divergence import audit_sources
from signalmill.llm.fingerprints import group_by_fingerprint
from signalmill.llm.language import fit_language_model, identify_languages
from signalmill.llm.license_templates import KEY_PHRASES, TEMPLATES
from signalmill.llm.licenses import find_licenses
from signalmill.llm.near_duplicates import find_near_duplicate_groups
from signalmill.llm.packing import pack_documents
from signalmill.llm.pieces import SentencePieceCodec, decode_pieces, encode_pieces
from signalmill.llm.quality import LINE_RULES, clean_documents
from signalmill.llm.repeats import remove_duplicate_spans
from signalmill.llm.token_counts import UnigramCounter, count_tokens
from signalmill.runtime import ensure_parallelism
from signalmill.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1


def get_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", "text", *extra_cols
    )


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the pieces with their ``ids`` and CRC32 checksums."""
    codec = BytePairCodec(get_vocabulary_path(WORD_VOCABULARY, tokenizer_dir))
    pieces = pack_documents(documents, codec, END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    return build_training_pieces(_read_texts(spark, data_dir), tokenizer_dir).drop(
        "ids"
    )


def document_languages(
    spark: SparkSession, data_dir: str, sample_per_language: int = 1000
) -> DataFrame:
    """Predict the language of every document, excluding the 25% ``held_out`` split from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    documents = _read_texts(spark, data_dir, "lang").withColumn("held_out", held_out)
    model = fit_language_model(documents.filter(~col("held_out")), sample_per_language)
    return identify_languages(ensure_parallelism(documents), model).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests of the token ids and decoded text for auditing."""
    codec = BytePairCodec(get_vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    decoded = decode_ids(
        encode_texts(ensure_parallelism(_read_texts(spark, data_dir)), codec), codec
    )
    digest_cols = alias_columns(
        ids_sha256=sha2("ids", 256), decoded_sha256=sha2("decoded", 256)
    )
    return decoded.select("doc_id", count_packed_ids().alias("n_tokens"), *digest_cols)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licenses it mentions or quotes.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover key phrase matches only; ``labels`` and
    ``score`` cover all templates.
    """

    def concat_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    key_phrase_ids = [TEMPLATES.index(phrase) for phrase in KEY_PHRASES]
    matched = find_licenses(ensure_parallelism(_read_texts(spark, data_dir)))
    summary_cols = alias_columns(
        n_base=size("base").cast("long"),
        first_word=array_min("base.first_word"),
        last_word=array_max("base.first_word"),
        base_labels=concat_labels("base"),
        labels=concat_labels("matches"),
        score=coalesce(array_max("matches.score"), lit(0.0)),
    )
    key_phrase_matches = F.filter(
        "matches", lambda match: match["template"].isin(key_phrase_ids)
    )
    return matched.withColumn("base", key_phrase_matches).select(
        "doc_id", "n_words", *summary_cols
    )


def deduplicated_texts(
    spark: SparkSession,
    data_dir: str,
    unit: str = "line",
    min_words: int = 50,
    passage_words: int | None = 50,
) -> DataFrame:
    """Remove duplicate lines and passages from all but the earliest document. See ``remove_duplicate_spans``."""
    return remove_duplicate_spans(
        _read_texts(spark, data_dir), unit, min_words, passage_words
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply line-level quality rules to every document and return the filter decision with its metrics."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    removed_line_cols = [f"n_{rule}_lines" for rule in LINE_RULES]
    cleaned = clean_documents(ensure_parallelism(_read_texts(spark, data_dir)))
    return cleaned.select(
        "doc_id", *metric_cols, "base_failed", "kept", *removed_line_cols, "lost_chars"
    )


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share an LSH band and meet the Jaccard similarity threshold."""
    return group_by_fingerprint(_read_texts(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group and flag the one to keep in each group."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in the optimal unigram segmentation of every document."""
    counter = UnigramCounter.from_sentencepiece(
        get_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    return count_tokens(
        ensure_parallelism(_read_texts(spark, data_dir)), counter
    ).select("doc_id", "n_tokens")


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, rank its overrepresented terms and its distances to the other sources of its language."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with a SentencePiece model, returning digests of both results for auditing."""
    codec = SentencePieceCodec(get_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    decoded = decode_pieces(
        encode_pieces(ensure_parallelism(_read_texts(spark, data_dir)), codec), codec
    )
    summary_cols = alias_columns(
        n_tokens=size("ids").cast("long"),
        ids_sha256=sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        decoded_sha256=sha2("decoded", 256),
    )
    return decoded.select("doc_id", *summary_cols)
