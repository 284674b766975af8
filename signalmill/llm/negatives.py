"""Hard negative mining for contrastive training: rows with a different label that score close to an anchor's positives.

Anchors are scored against candidates in bounded-size tiles, and each tile emits only the top-k rows per anchor. The
first pass finds the positives within each label. Their scores define the score windows for the negative search, which
is pruned with the bounds from :mod:`signalmill.llm.anchor_trees`. A few candidate blocks are searched first, and their
results tighten the windows for the remaining blocks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
)

from signalmill.functions.columns import alias_columns
from signalmill.functions.hashing import random_below
from signalmill.functions.numeric import finite_or_null, int_div, fill_null
from signalmill.llm.anchor_trees import (
    score_candidates_with_pruning,
    to_exact_matrices,
    top_k_indices,
)
from signalmill.llm.batches import flatten_lists
from signalmill.operators.linalg import apply_to_tiles
from signalmill.operators.ordered import number_rows, top_k
from signalmill.operators.skew import KeyProfile, skew_join
from signalmill.runtime import shuffle_partitions
from signalmill.sources.storage import Store, materialize, scratch_tables

TREE_ANCHORS = 2048
BLOCK_ANCHORS = 16_384
BLOCK_CANDIDATES = 32_768
# Minimum candidate block size. Blocks shrink when full-size ones would yield too few tiles to keep the cluster busy.
MIN_BLOCK_ROWS = 256
# Anchors with the same label and the same signs in this many leading components share a tree where possible.
_SIGN_BITS = 16
_INTEGER_BITS = {"tinyint": 7, "smallint": 15, "int": 31}

_POSITIVES_SCHEMA = "id long, positive_id long, positive_score long"
_NEGATIVES_SCHEMA = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return valid ``(id, label, vector, anchor)`` rows, deduplicated by id, with vectors quantized to integers.

    The ids are checked first, so vectors are shuffled only if there are duplicates.
    """
    vector = col("embedding").cast("array<double>")
    rows = embeddings.select(
        *alias_columns(
            id=col("vec_id").cast("long"),
            label="label",
            vector=vector,
            anchor=is_anchor,
        )
    )
    valid_rows = rows.dropna(subset=["id", "label"]).filter(
        forall("vector", lambda value: finite_or_null(value).isNotNull())
    )
    if not rows.groupBy("id").count().filter("id is not null and count > 1").isEmpty():
        valid_rows = top_k(
            valid_rows, ["id"], ["label", "vector", desc("anchor")], 1
        ).drop("rank")
    quantized = transform("vector", lambda value: floor(value * scale))
    return valid_rows.withColumns(
        {"vector": quantized, "anchor": fill_null("anchor", False)}
    )


def _narrowest_array_type(max_magnitude: int) -> str:
    """Return the narrowest array type that fits ``max_magnitude``. Size matters because vectors are copied per tile."""
    return next(
        (
            f"array<{dtype}>"
            for dtype, bits in _INTEGER_BITS.items()
            if max_magnitude < 2**bits
        ),
        "array<bigint>",
    )


def _explode_block_ids(num_blocks: Column | int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_blocks) - 1))


def _to_arrow_table(parts: list[np.ndarray], schema: str) -> pa.Table:
    names = [field.split()[0] for field in schema.split(",")]
    return pa.table(
        list(np.hstack([np.empty((len(names), 0), np.int64), *parts])), names
    )


def _positives(rows: DataFrame, count: int, block_rows: int, store: Store) -> DataFrame:
    """Return the top ``count`` other rows with each anchor's label. Both sides are tiled to handle labels of any size."""

    def search_tile(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        anchor_matrix, candidate_matrix = to_exact_matrices(
            anchors["vector"], candidates["vector"]
        )
        candidate_ids = candidates["id"].to_numpy()
        anchor_ids = anchors["id"].to_numpy()
        parts = []
        for batch in np.array_split(
            np.arange(len(anchor_matrix)), len(anchor_matrix) // 128 + 1
        ):
            for anchor_id, scores in zip(
                anchor_ids[batch],
                (anchor_matrix[batch] @ candidate_matrix.T).astype(np.int64),
            ):
                top_idx = top_k_indices(scores, count + 1)
                top_idx = top_idx[candidate_ids[top_idx] != anchor_id][:count]
                parts.append(
                    np.stack(
                        np.broadcast_arrays(
                            anchor_id, candidate_ids[top_idx], scores[top_idx]
                        )
                    )
                )
        return _to_arrow_table(parts, _POSITIVES_SCHEMA)

    block_counts = alias_columns(
        across=ceil(count_if("anchor") / BLOCK_ANCHORS),
        down=ceil(F.count("*") / block_rows),
    )
    label_blocks = store(
        rows.groupBy("label").agg(*block_counts).filter(col("across") > 0)
    )
    joined = skew_join(
        rows, label_blocks, ["label"], "inner", KeyProfile(rows, ["label"], "id")
    )
    num_anchor_blocks = col("across")
    num_candidate_blocks = col("down")
    tile_keys = ["label", "column", "row"]
    anchor_tiles = joined.filter("anchor").withColumns(
        {
            "column": random_below(num_anchor_blocks, "anchors", "id"),
            "row": _explode_block_ids(num_candidate_blocks),
        }
    )
    candidate_tiles = joined.withColumns(
        {
            "column": _explode_block_ids(num_anchor_blocks),
            "row": random_below(num_candidate_blocks, "candidates", "id"),
        }
    )
    anchor_tiles, candidate_tiles = (
        side.select("id", "vector", *tile_keys).toDF("id", "vector", *tile_keys)
        for side in (anchor_tiles, candidate_tiles)
    )
    matches = (
        anchor_tiles.groupBy(tile_keys)
        .cogroup(candidate_tiles.groupBy(tile_keys))
        .applyInArrow(search_tile, _POSITIVES_SCHEMA)
    )
    return top_k(matches, ["id"], [desc("positive_score"), "positive_id"], count)


def _with_score_windows(
    anchors: DataFrame, positives: DataFrame, window: tuple[int, int], store: Store
) -> DataFrame:
    """Add a score window per positive, and a ``place`` index that groups similar anchors to keep tree edges short."""
    score = col("positive_score")
    limits = alias_columns(
        low=int_div(window[0] * score + 99, 100), high=int_div(window[1] * score, 100)
    )
    windows = collect_list(struct("positive_id", score, *limits)).alias("windows")
    signs = array_join(
        transform(
            F.slice("vector", 1, _SIGN_BITS), lambda value: (value < 0).cast("int")
        ),
        "",
    )
    with_windows = anchors.withColumn("signs", signs).join(
        positives.filter(score >= 0).groupBy("id").agg(windows), "id"
    )
    return store(
        number_rows(store(with_windows), [], ["label", "signs", "id"], "place").drop(
            "signs", "anchor"
        )
    )


def _tighten_score_windows(anchors: DataFrame, kth_negatives: DataFrame) -> DataFrame:
    """Raise each window's lower bound to its current k-th best score, since lower scores cannot enter the top k."""
    lower_bounds = map_from_entries(
        collect_list(struct("positive_id", "negative_score"))
    ).alias("floors")

    def raise_lower_bound(window: Column) -> Column:
        return window.withField(
            "low",
            greatest(window["low"], try_element_at("floors", window["positive_id"])),
        )

    joined = anchors.join(
        kth_negatives.groupBy(*alias_columns(id="anchor_id")).agg(lower_bounds),
        "id",
        "left",
    )
    return joined.withColumn("windows", transform("windows", raise_lower_bound)).drop(
        "floors"
    )


def _find_top_negatives(
    anchors: pa.Table, candidates: pa.Table, count: int
) -> Iterator[np.ndarray]:
    """Yield the top ``count`` candidates with a different label per anchor window. Candidates must be sorted by id."""
    anchor_ids = anchors["id"].to_numpy()
    candidate_ids = candidates["id"].to_numpy()
    labels = pa.concat_arrays(
        [side["label"].combine_chunks() for side in (anchors, candidates)]
    ).dictionary_encode()
    anchor_labels, candidate_labels = np.split(
        labels.indices.to_numpy(), [len(anchors)]
    )
    windows, offsets = flatten_lists(anchors["windows"].combine_chunks())
    positive_ids, positive_scores, lows, highs = (
        field.to_numpy() for field in windows.flatten()
    )
    limits = np.split(np.column_stack([lows, highs]), offsets[1:-1])
    anchor_matrix, candidate_matrix = to_exact_matrices(
        anchors["vector"], candidates["vector"]
    )
    for anchor_idx, scored_idx, scores in score_candidates_with_pruning(
        anchor_matrix, limits, candidate_matrix
    ):
        low, high = np.hsplit(limits[anchor_idx], 2)
        eligible = np.flatnonzero((scores >= low.min()) & (scores <= high.max()))
        eligible = eligible[
            candidate_labels[scored_idx[eligible]] != anchor_labels[anchor_idx]
        ]
        # Below the smallest upper bound, all windows prefer the same rows, so they can share one ranking.
        ranked = eligible[
            top_k_indices(
                scores[eligible],
                count + np.count_nonzero(scores[eligible] > high.min()),
            )
        ]
        in_window = (scores[ranked] >= low) & (scores[ranked] <= high)
        window_idx, rank_idx = np.nonzero(
            in_window & (in_window.cumsum(axis=1) <= count)
        )
        positive_idx = offsets[anchor_idx] + window_idx
        top_idx = ranked[rank_idx]
        anchor_id = np.full(len(rank_idx), anchor_ids[anchor_idx])
        yield np.stack(
            [
                anchor_id,
                positive_ids[positive_idx],
                candidate_ids[scored_idx[top_idx]],
                positive_scores[positive_idx],
                scores[top_idx],
            ]
        )


def _negatives(
    anchors: DataFrame, across: int, rows: DataFrame, block_ids: range, count: int
) -> DataFrame:
    """Return the top negatives per tile, pairing ``across`` anchor blocks with the candidate blocks in ``block_ids``."""
    anchor_tiles = anchors.withColumns(
        {
            "column": int_div("place", BLOCK_ANCHORS),
            "row": _explode_block_ids(len(block_ids)),
        }
    )
    selected_rows = rows.filter(col("block").between(block_ids[0], block_ids[-1]))
    candidate_tiles = selected_rows.select(
        "id",
        "label",
        "vector",
        *alias_columns(
            column=_explode_block_ids(across), row=col("block") - block_ids[0]
        ),
    )

    def search_tile(tile_anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        tile_anchors, candidates = tile_anchors.sort_by("place"), candidates.sort_by(
            "id"
        )
        trees = (
            tile_anchors.slice(start, TREE_ANCHORS)
            for start in range(0, len(tile_anchors), TREE_ANCHORS)
        )
        return _to_arrow_table(
            [
                part
                for tree in trees
                for part in _find_top_negatives(tree, candidates, count)
            ],
            _NEGATIVES_SCHEMA,
        )

    tile_id = col("column") * len(block_ids) + col("row")
    return apply_to_tiles(
        anchor_tiles,
        candidate_tiles,
        tile_id,
        across * len(block_ids),
        search_tile,
        _NEGATIVES_SCHEMA,
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` rows for each anchor.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``. Components are multiplied by ``scale`` and rounded
    down, and a row's score is its exact inner product with the anchor. Rows are ranked by descending score, with ties
    broken by ascending id. An anchor's positives are the top ``positives`` other rows with its label. Each positive
    gets the top ``negatives`` rows with a different label, ranked from 1, that score between the two ``window``
    percentages of the positive's score, inclusive. The upper bound excludes rows so similar that they are probably
    mislabelled. Anchors without positives and positives with a negative score produce no rows.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors,
    including empty ones, are zero-padded. Valid rows are deduplicated by id, keeping the first by label, then vector.
    Other columns are ignored, and empty input gives an empty result. Scores beyond 2^56 raise an error.

    The result is exact. Pruning saves work when anchors are clustered; if they have no structure, every candidate is
    scored against every anchor.
    """
    if not 0 <= window[0] < window[1] <= 100 or min(positives, negatives) < 1:
        raise ValueError(
            "the window must be two rising percentages, and positives and negatives at least 1"
        )
    spark = embeddings.sparkSession

    def keep_top_negatives(matches: DataFrame) -> DataFrame:
        return top_k(
            matches,
            ["anchor_id", "positive_id"],
            [desc("negative_score"), "negative_id"],
            negatives,
        )

    with scratch_tables(spark) as store:
        rows = store(_prepare_embeddings(embeddings, is_anchor, scale))
        magnitude = greatest(array_max("vector"), -1 - array_min("vector"))
        stats = rows.agg(F.count("*"), count_if("anchor"), F.max(magnitude))
        row_count, anchor_count, max_magnitude = (stat or 1 for stat in stats.first())
        rows = rows.withColumn(
            "vector", col("vector").cast(_narrowest_array_type(max_magnitude))
        )
        block_rows = min(
            max(math.ceil(row_count / shuffle_partitions(spark)), MIN_BLOCK_ROWS),
            BLOCK_CANDIDATES,
        )
        anchors = _with_score_windows(
            rows.filter("anchor"),
            _positives(rows, positives, block_rows, store),
            window,
            store,
        )

        num_anchor_blocks = math.ceil(anchor_count / BLOCK_ANCHORS)
        num_candidate_blocks = max(math.ceil(row_count / block_rows), 2)
        rows, num_initial_blocks = rows.withColumn(
            "block", random_below(num_candidate_blocks, "candidates", "id")
        ), math.isqrt(num_candidate_blocks)
        initial_negatives = store(
            keep_top_negatives(
                _negatives(
                    anchors,
                    num_anchor_blocks,
                    rows,
                    range(num_initial_blocks),
                    negatives,
                )
            )
        )
        tightened_anchors = store(
            _tighten_score_windows(
                anchors, initial_negatives.filter(col("rank") == negatives)
            )
        )
        top_negatives = keep_top_negatives(
            initial_negatives.drop("rank").union(
                _negatives(
                    tightened_anchors,
                    num_anchor_blocks,
                    rows,
                    range(num_initial_blocks, num_candidate_blocks),
                    negatives,
                )
            )
        )
        score_cols = ["positive_score", "negative_score"]
        return materialize(
            top_negatives.select(
                "anchor_id", "positive_id", "rank", "negative_id", *score_cols
            )
        )
