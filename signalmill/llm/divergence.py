"""Term distribution divergence between the sources of each language, and the most distinctive terms per source.

Texts are scanned once and aggregated to term counts per source. To avoid a self-join on term, the counts are
partitioned into term-by-source tiles, and :mod:`signalmill.llm.level_products` computes the distances in each tile.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from signalmill.functions.columns import alias_columns
from signalmill.functions.hashing import random_below
from signalmill.functions.numeric import int_div, fill_null
from signalmill.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    flatten_bytes,
    map_batches,
    offsets_to_segment_ids,
    find_runs,
    whole_text,
)
from signalmill.llm.level_products import compute_pairwise_distances
from signalmill.operators.ordered import number_rows, top_k
from signalmill.operators.skew import KeyProfile, skew_join
from signalmill.runtime import run_concurrently, ensure_parallelism
from signalmill.sources.storage import materialize, scratch_tables

# Fixed-point scale: shares are integers in units of 1 / SCALE.
SCALE = 10**9
# Each tile covers roughly TILE_TERMS terms and two blocks of roughly BLOCK_SOURCES sources.
TILE_TERMS = 2048
BLOCK_SOURCES = 128
SLICE_BYTES = 8 * 2**20

_GROUP_KEYS = ["lang", "source"]


def _count_batch_terms(langs: pa.Array, sources: pa.Array, texts: pa.Array) -> dict:
    """Return a batch's term frequency (``count``) and document frequency (``documents``) per group and term."""
    key_codes = [
        column.dictionary_encode().indices.to_numpy().astype(np.int64)
        for column in (langs, sources)
    ]
    group_ids = key_codes[0] * len(texts) + key_codes[1]
    sort_order = group_ids.argsort(kind="stable")
    data, offsets = flatten_bytes(pc.ascii_lower(texts.take(sort_order)))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    starts, ends = find_runs(is_letter, offsets)
    terms = to_binary_array(
        data[is_letter], counts_to_offsets(ends - starts)
    ).dictionary_encode()

    occurrences = terms.indices.to_numpy().astype(
        np.int64
    ) << 32 | offsets_to_segment_ids(np.searchsorted(starts, offsets))
    term_doc_keys, counts = np.unique(occurrences, return_counts=True)
    term_ids = term_doc_keys >> 32
    row_ids = sort_order[term_doc_keys & 0xFFFFFFFF]
    run_starts = np.flatnonzero(
        np.diff(term_ids, prepend=-1) | np.diff(group_ids[row_ids], prepend=-1)
    )
    return {
        "lang": langs.take(row_ids[run_starts]),
        "source": sources.take(row_ids[run_starts]),
        "term": terms.dictionary.take(term_ids[run_starts]),
        "count": np.add.reduceat(counts, run_starts),
        "documents": np.diff(run_starts, append=len(term_doc_keys)),
    }


def _aggregate_term_counts(texts: DataFrame) -> DataFrame:
    schema = "lang string, source string, term string, count long, documents long"
    partial_counts = map_batches(texts, _count_batch_terms, schema, SLICE_BYTES)
    return partial_counts.groupBy(*_GROUP_KEYS, "term").agg(
        *alias_columns(count=F.sum("count"), documents=F.sum("documents"))
    )


def _share(count: Column, total: Column, smoothing: int) -> Column:
    """Compute ``1 + floor(SCALE * (count + smoothing) / (total + smoothing * terms))`` in decimal to avoid overflow."""
    denominator = greatest(total + smoothing * col("terms"), lit(1)).cast("decimal(20)")
    return 1 + int_div((count + smoothing).cast("decimal(20)") * SCALE, denominator)


def _compute_tile_distances(key: Sequence[pa.Scalar], cells: pa.Table) -> pa.Table:
    """Compute one tile's contribution to the distance between each pair of its sources.

    Rows with a null term list the tile's sources, each with the default ``share`` it gives to absent terms. Tiles in
    shard 0 add a baseline that assumes every term is absent from both sources; each tile then corrects that
    baseline for its own terms.
    """
    lang, shard, low_block, high_block = (scalar.as_py() for scalar in key)
    sources = cells.filter(pc.field("term").is_null()).sort_by("block")
    cells = cells.filter(pc.field("term").is_valid())
    terms = cells["term"].combine_chunks().dictionary_encode()
    indices = (
        terms.indices.to_numpy(),
        pc.index_in(cells["source"], sources["source"].combine_chunks()).to_numpy(),
    )
    default_shares = sources["share"].to_numpy()
    shares = np.tile(default_shares, (len(terms.dictionary), 1))
    counts = np.zeros_like(shares)
    counts[indices], shares[indices] = (
        cells["count"].to_numpy(),
        cells["share"].to_numpy(),
    )

    left, right = (
        slice(*np.searchsorted(sources["block"].to_numpy(), [block, block + 1]))
        for block in (low_block, high_block)
    )
    baseline_weight = (sources["terms"][0].as_py() if shard == 0 else 0) - len(counts)
    distances = baseline_weight * np.abs(
        default_shares[left, None] - default_shares[right]
    )
    if distances.size:
        distances += compute_pairwise_distances(counts, shares, left, right)
    left_idx, right_idx = np.mgrid[left, right]
    pair_mask = left_idx < right_idx
    pairs = {
        "source": sources["source"].take(left_idx[pair_mask]),
        "item": sources["source"].take(right_idx[pair_mask]),
    }
    return pa.table(
        {
            "lang": pa.repeat(lang, pair_mask.sum()),
            **pairs,
            "value": distances[pair_mask],
        }
    )


def _compute_source_distances(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``(lang, source, item, value)`` for each pair of sources within a language, in both directions."""
    num_shards = greatest(ceil(col("terms") / TILE_TERMS), lit(1))
    num_blocks = ceil(col("sources") / BLOCK_SOURCES)
    shard = random_below(num_shards, "terms", "term")
    all_shards = explode(sequence(lit(0), num_shards - 1))
    term_rows = cells.select(
        *_GROUP_KEYS, "sources", "term", "count", "share", shard.alias("shard")
    )
    source_rows = groups.select(
        *_GROUP_KEYS,
        "sources",
        "terms",
        *alias_columns(share="lacking", shard=all_shards)
    )
    replicated = term_rows.unionByName(
        source_rows, allowMissingColumns=True
    ).withColumns(
        {
            "block": random_below(num_blocks, "sources", "source"),
            "partner": explode(sequence(lit(0), num_blocks - 1)),
        }
    )
    tiled = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )
    tiles = tiled.drop("sources", "partner").groupBy("lang", "shard", "low", "high")
    partial_distances = tiles.applyInArrow(
        _compute_tile_distances, "lang string, source string, item string, value long"
    )
    distances = partial_distances.groupBy(*_GROUP_KEYS, "item").agg(
        F.sum("value").alias("value")
    )
    return distances.selectExpr(
        "lang", "stack(2, source, item, item, source) as (source, item)", "value"
    )


def _rank_results(distances: DataFrame, cells: DataFrame, top_terms: int) -> DataFrame:
    pairs = number_rows(
        distances.withColumn("nearness", -col("value")),
        _GROUP_KEYS,
        ["nearness", "item"],
        "place",
    )
    share_diffs = cells.select(
        *_GROUP_KEYS,
        *alias_columns(item="term", value=col("share") - col("lang_share"))
    )
    terms = top_k(
        share_diffs.filter(col("value") > 0),
        _GROUP_KEYS,
        [desc("value"), "item"],
        top_terms,
    )
    parts = {
        "pair": pairs.withColumn("rank", (col("place") + 1).cast("int")),
        "term": terms,
    }
    result_dfs = [
        df.select(*_GROUP_KEYS, lit(part).alias("part"), "item", "value", "rank")
        for part, df in parts.items()
    ]
    return DataFrame.union(*result_dfs)


def audit_sources(
    documents: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
) -> DataFrame:
    """Compare each source's term distribution with the other sources of its language and with the language overall.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the
    terms that appear in at least ``min_documents`` of its documents. Each vocabulary term has a share in every source
    and in the language overall: its count plus ``smoothing``, in billionths of the smoothed total, rounded down,
    plus one.

    Returns ``(lang, source, part, item, value, rank)``, where ``part`` is one of:

    * ``pair``: ``item`` is another source of the language, and ``value`` is the L1 distance between the two sources'
      shares. This is about 2 billion times their total variation distance, or 0 if the vocabulary is empty.
    * ``term``: ``item`` is one of the source's ``top_terms`` most overrepresented terms, and ``value`` is the amount
      by which its share exceeds the language's.

    Ranks start at 1 per source and part, ordered by descending value with ties broken by the byte order of ``item``.
    All arithmetic is exact. A null ``text``, ``lang`` or ``source`` is treated as an empty string, and a source with
    no terms still gets ``pair`` rows. Duplicate rows count as separate documents. Other columns are ignored, and
    empty input returns an empty DataFrame. Long texts are not truncated and need about ten bytes of memory per input
    byte. Counts are pre-aggregated before the shuffle, so heavily skewed sources and terms are safe.
    """
    if smoothing < 0:
        raise ValueError("smoothing must not be negative")
    spark = documents.sparkSession
    texts = documents.select(
        *[whole_text(name).alias(name) for name in (*_GROUP_KEYS, "text")]
    )
    count, total = col("count"), col("total")
    with scratch_tables(spark) as store:
        counts, distinct_sources = run_concurrently(
            spark,
            lambda: store(_aggregate_term_counts(ensure_parallelism(texts))),
            lambda: store(texts.select(_GROUP_KEYS).distinct()),
        )
        term_stats = counts.groupBy("lang", "term").agg(
            *alias_columns(lang_count=F.sum(count), documents=F.sum("documents"))
        )
        vocabulary = store(
            term_stats.filter(col("documents") >= min_documents).drop("documents")
        )
        vocab_counts = store(
            skew_join(counts.drop("documents"), vocabulary, ["lang", "term"], "inner")
        )

        vocab_sizes = vocabulary.groupBy("lang").agg(
            *alias_columns(terms=F.count("*"), lang_total=F.sum("lang_count"))
        )
        lang_stats = store(
            distinct_sources.groupBy("lang")
            .agg(F.count("*").alias("sources"))
            .join(vocab_sizes, "lang", "left")
        )
        source_totals = vocab_counts.groupBy(_GROUP_KEYS).agg(
            F.sum(count).alias("total")
        )
        groups = (
            skew_join(distinct_sources, lang_stats, ["lang"])
            .join(source_totals, _GROUP_KEYS, "left")
            .fillna(0, ["terms"])
        )
        groups = store(
            groups.withColumn("lacking", _share(lit(0), fill_null(total, 0), smoothing))
        )

        share_cols = alias_columns(
            share=_share(count, total, smoothing),
            lang_share=_share(col("lang_count"), col("lang_total"), smoothing),
        )
        enriched = skew_join(
            vocab_counts,
            groups,
            _GROUP_KEYS,
            "inner",
            KeyProfile(vocab_counts, _GROUP_KEYS, "term"),
        )
        cells = store(
            enriched.select(
                *_GROUP_KEYS, "term", "count", "terms", "sources", *share_cols
            )
        )
        return materialize(
            _rank_results(
                store(_compute_source_distances(cells, groups)), cells, top_terms
            )
        )
