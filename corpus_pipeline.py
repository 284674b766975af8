"""From raw documents to packed training sequences: clean, check the language, deduplicate, and pack.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output, and the input folder. All but the last stage
preserve their input columns, regardless of name; ``n_chars`` is recomputed when the text changes. See the
individual operators for how nulls, very long texts, duplicate rows and empty tables are handled.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from signalmill.llm.jobs import END_OF_DOCUMENT_ID, build_training_pieces
from signalmill.llm.language import fit_language_model, identify_languages
from signalmill.llm.near_duplicates import drop_near_duplicates
from signalmill.llm.packing import assemble_sequences
from signalmill.llm.quality import clean_documents
from signalmill.llm.repeats import remove_duplicate_spans
from signalmill.runtime import ensure_parallelism
from signalmill.session import build_session
from signalmill.sources.tables import read_table
from signalmill.sources.workspace import Workspace


def _nest_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the input row in a struct so operators cannot overwrite its columns."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _restore_passthrough_columns(
    rows: DataFrame, text: str, is_changed: Column
) -> DataFrame:
    """Unnest the original columns with the updated text, recomputing ``n_chars`` where the text changed."""
    row = col("row").withField("text", col(text))
    row_schema = rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        length = F.length(text).cast("long")
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("row.n_chars"))
        )
    return rows.select(row.alias("row")).select("row.*")


def keep_clean_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    return _restore_passthrough_columns(
        clean_documents(ensure_parallelism(_nest_passthrough_columns(docs))).filter(
            "kept"
        ),
        "clean_text",
        col("lost_chars") > 0,
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the documents' labels and drop documents that match no known language.

    If there are no labels or no ``lang`` column, only documents that contain no letters are dropped.
    """
    labels = "lang" if "lang" in map(str.lower, docs.columns) else lit(None)
    classified_df = identify_languages(
        ensure_parallelism(_nest_passthrough_columns(docs)),
        fit_language_model(docs, lang=labels),
    )
    return _restore_passthrough_columns(
        classified_df.filter(~col("rejected")), "text", lit(False)
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long spans that already occur earlier in the corpus, dropping documents that become empty."""
    is_changed = col("removed_words") > 0
    return _restore_passthrough_columns(
        remove_duplicate_spans(_nest_passthrough_columns(docs)).filter(
            ~is_changed | (col("text") != "")
        ),
        "text",
        is_changed,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences, returning one row per document piece."""
    return build_training_pieces(docs)


STAGES = [
    ("quality_rules", keep_clean_text),
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output as Parquet.

    Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    workspace = Workspace.open(spark, "corpus_pipeline", output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.table(
            name, lambda: stage(spark, docs, sf_dir), rebalance=False
        )
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the pipeline and assemble its pieces into the padded ``sequences`` table used for training."""
    pieces_df = run(spark, sf_dir, output_dir)
    return Workspace(spark, output_dir).table(
        "sequences", assemble_sequences(pieces_df, pad_id=END_OF_DOCUMENT_ID)
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder for each stage's table; give it again to resume"
    )
    options = parser.parse_args()
    write_sequences(build_session("corpus pipeline"), options.input, options.output)
