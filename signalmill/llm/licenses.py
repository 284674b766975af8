"""License detection by diagonal voting, using only built-in Spark functions.

A k-gram at word ``p`` of a document that matches the k-gram at word ``t`` of a template votes for the diagonal
``p - t``. An exact copy puts all its votes on one diagonal. Insertions and deletions shift later votes to a nearby
diagonal, so nearby diagonals are merged into a band, and each band's span is then verified.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from signalmill.functions.columns import alias_columns
from signalmill.llm.batches import select_versioned_texts
from signalmill.llm.license_templates import TEMPLATES, LicenseTemplate

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Keeps the templates small enough to broadcast safely.
MAX_TEMPLATE_WORDS = 1_000_000
_DOCUMENT_COLUMNS = ("doc_id", "version", "n_words")


def _with_words(texts: DataFrame) -> DataFrame:
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return texts.withColumn(
        "words", regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)
    )


def _explode_ngrams(
    df: DataFrame, keep_columns: Sequence[str], k: int, prefix_length: int
) -> DataFrame:
    """Return one row per word position (``place``), with the k-gram starting there in ``w0``, ``w1``, etc.

    ``key`` is the hash of the first ``prefix_length`` words. Words past the end of the text are null. A text with no
    words produces one row with a null ``place``.
    """
    shifted = [
        F.slice("words", offset + 1, size("words")).alias(f"w{offset}")
        for offset in range(k)
    ]
    ngrams = df.select(
        *keep_columns, posexplode_outer(arrays_zip(*shifted)).alias("place", "gram")
    )
    key = xxhash64(*[f"gram.w{offset}" for offset in range(prefix_length)])
    return ngrams.select(*keep_columns, "place", "gram.*", key.alias("key"))


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [
        struct(*alias_columns(template=lit(index), label=lit(label), text=lit(text)))
        for index, (label, text) in enumerate(templates)
    ]
    template_df = spark.range(1, numPartitions=1).select(inline(array(*rows)))
    return _with_words(template_df).withColumn("length", size("words"))


def _match_diagonals(
    documents: DataFrame, templates: DataFrame, k: int, prefix_length: int
) -> DataFrame:
    """Collect matching template positions per document, template and diagonal. Each document gets at least one row."""
    template_ngrams = _explode_ngrams(
        templates, ["template", "length"], k, prefix_length
    )
    template_ngrams = template_ngrams.filter(
        (col("place") == 0) | (col("place") + k <= col("length"))
    ).alias("known")
    tokenized = _with_words(select_versioned_texts(documents)).withColumn(
        "n_words", size("words").cast("long")
    )
    doc_ngrams = _explode_ngrams(tokenized, _DOCUMENT_COLUMNS, k, prefix_length).alias(
        "found"
    )
    # Compare the words as well as the hashes, so a hash collision cannot produce a false match.
    words_match = [
        col(f"known.w{i}").isNull() | (col(f"known.w{i}") == col(f"found.w{i}"))
        for i in range(k)
    ]
    return (
        doc_ngrams.join(
            broadcast(template_ngrams),
            [col("found.key") == col("known.key"), *words_match],
            "left",
        )
        .filter(col("template").isNotNull() | (coalesce("found.place", lit(0)) == 0))
        .groupBy(
            *_DOCUMENT_COLUMNS,
            "template",
            (col("found.place") - col("known.place")).alias("diagonal"),
        )
        .agg(collect_set("known.place").alias("places"))
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals at most ``drift`` apart into bands.

    Votes are sorted by template position, with ties going to the diagonal that has more votes.
    """
    window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy("template", "diagonal")
    is_band_start = col("diagonal") - lag("diagonal").over(window) > col("drift")

    def build_vote(position: Column) -> Column:
        return struct(
            *alias_columns(
                place=position,
                weakness=-size("places"),
                word=position + col("diagonal"),
            )
        )

    return (
        diagonals.withColumn("opens_band", is_band_start)
        .withColumn(
            "band",
            count_if("opens_band").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*_DOCUMENT_COLUMNS, "template", "label", "length", "needed", "band")
        .agg(
            sort_array(flatten(collect_list(transform("places", build_vote)))).alias(
                "votes"
            )
        )
    )


def _score_aligned_span(k: int) -> Column:
    """Greedily chain a band's votes that advance in both the template and the text, and score the words covered."""
    ngram_length = least(lit(k), "length")

    def extend_chain(chain: Column, vote: Column) -> Column:
        added_words = least(
            ngram_length, vote["place"] - chain["place"], vote["word"] - chain["word"]
        )
        extended = alias_columns(
            first=coalesce(chain["first"], vote["word"]),
            place=vote["place"],
            word=vote["word"],
            matched=chain["matched"] + added_words,
        )
        return when(added_words > 0, struct(*extended)).otherwise(chain)

    def to_span(chain: Column) -> Column:
        last_word = chain["word"] + ngram_length - 1
        score = chain["matched"] / greatest("length", last_word - chain["first"] + 1)
        bounds = alias_columns(
            first_word=chain["first"].cast("long"), last_word=last_word.cast("long")
        )
        return struct(*bounds, "template", "label", score.alias("score"))

    null_int = lit(None).cast("int")
    empty_chain = struct(
        *alias_columns(first=null_int, place=null_int, word=null_int, matched=lit(0))
    )
    return aggregate("votes", empty_chain, extend_chain, to_span)


def _suppress_overlapping_spans(spans: DataFrame, max_span_words: int) -> DataFrame:
    """Null out each ``span`` more than half covered by a higher-scoring one, such as another version of a notice.

    No span is longer than ``max_span_words``, so the window only needs spans that start within that distance.
    """
    span = col("span")
    first_word = span["first_word"]
    last_word = span["last_word"]

    def suppresses_span(other: Column) -> Column:
        overlap = least(other["last_word"], last_word) - greatest(
            other["first_word"], first_word
        )
        return (other["score"] > span["score"]) & (2 * overlap > last_word - first_word)

    window = (
        Window.partitionBy(*_DOCUMENT_COLUMNS)
        .orderBy(first_word)
        .rangeBetween(-max_span_words, max_span_words)
    )
    is_retained = (span["score"] == 1) | ~exists("rivals", suppresses_span)
    return spans.withColumn("rivals", collect_list(span).over(window)).withColumn(
        "span", when(is_retained, span)
    )


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    min_score: float = 0.8,
    exact_below: int = 12,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and all template ``matches`` in each document's full text, ordered by position.

    Words are runs of digits, ASCII letters (case-insensitive) and non-ASCII characters. Each match has zero-based
    ``first_word`` and ``last_word`` positions, the ``template`` index and ``label``, and a ``score``: the number of
    words matched in order, divided by the template or span length, whichever is greater. Templates shorter than
    ``exact_below`` words must match exactly, and every occurrence is found; longer ones must reach ``min_score``.

    The templates are broadcast and only votes are shuffled, partitioned by document. Null text is treated as empty
    and has no matches. Rows with the same ``doc_id`` (including null) and text count as one document. Other columns
    are ignored, and empty input gives an empty result. Even a very long text is tokenized in one piece, and all its
    votes are processed by a single task.
    """
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    lengths = [
        len(re.findall(WORD_PATTERN, template.text.translate(lowercase_map)))
        for template in templates
    ]
    if not lengths or min(lengths) == 0 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"expected templates that all have words, at most {MAX_TEMPLATE_WORDS} together"
        )
    template_df = _build_template_table(documents.sparkSession, templates)
    required_score = when(col("length") < exact_below, 1.0).otherwise(min_score)
    thresholds = template_df.select(
        "template",
        "label",
        "length",
        *alias_columns(
            needed=required_score, drift=col("length") * (1 - required_score)
        ),
    )
    diagonals = _match_diagonals(documents, template_df, k, min(k, *lengths)).join(
        broadcast(thresholds), "template", "left"
    )
    accepted_span = when(col("span.score") >= col("needed"), col("span"))
    spans = (
        _merge_diagonals(diagonals)
        .withColumn("span", _score_aligned_span(k))
        .select(*_DOCUMENT_COLUMNS, accepted_span.alias("span"))
    )
    return (
        _suppress_overlapping_spans(spans, math.ceil(max(lengths) / min_score))
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(sort_array(collect_list("span")).alias("matches"))
        .select("doc_id", "n_words", "matches")
    )
