"""Approximate k-nearest-neighbour graph by cosine similarity, refined until the measured recall reaches a target.

This is NN-Descent (Dong, Charikar and Li, 2011): a neighbour of a neighbour is likely to be a neighbour. A low-recall
search of the index cells gives each vector its initial neighbours. In each round, every vector then acts as the *pivot*
of a local join that compares its forward and reverse neighbours with one another. The cost per vector is independent of
the table size, so the fraction of all pairs that are compared falls as the table grows.
"""

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    struct,
)

from signalmill.functions.columns import alias_columns
from signalmill.functions.hashing import uniform
from signalmill.functions.numeric import int_div, fill_null
from signalmill.operators.linalg import (
    MAX_TILE_TASKS,
    top_k_per_group,
    to_matrix,
    normalize_rows,
)
from signalmill.operators.neighbours import CALIBRATION_QUERIES, NeighbourIndex
from signalmill.operators.ordered import number_rows, top_k
from signalmill.operators.skew import skew_join
from signalmill.runtime import run_concurrently, parallelism
from signalmill.sources.storage import Store, materialize, scratch_tables

log = logging.getLogger(__name__)

# Approximate limit on the number of floats in the vectors compared within one tile.
TILE_FLOATS = 24_000_000
# Spark applies top-k limits up to this size before the shuffle.
MAX_DEGREE = 1000
# Candidates are selected in single precision with this margin, then rescored in double precision.
_SIMILARITY_MARGIN = 1e-5
_PAIRS_PER_BATCH = 4096
_EDGE_SCHEMA = "id long, neighbour_id long, cosine double"


@dataclass(frozen=True)
class RoundStats:
    """Neighbours per vector, recall and cumulative fraction of pairs compared after the initial search or a round."""

    degree: int
    recall: float
    compared_share: float


def _local_join(tile: pa.Table, width: int, degree: int) -> pa.Table:
    """Compare each pivot's neighbours pairwise and return the top ``degree`` candidates per vector in the tile.

    Pairs in which neither neighbour is new are skipped.
    """
    tile = tile.sort_by("id")
    ids = tile["id"].to_numpy()
    thresholds = tile["floor"].to_numpy() - _SIMILARITY_MARGIN
    points = normalize_rows(to_matrix(tile["vector"], width))
    points_f32 = points.astype(np.float32)
    memberships = tile["seats"].combine_chunks()
    pivots, is_new = (
        field.to_numpy(zero_copy_only=False)
        for field in memberships.flatten().flatten()
    )
    order = np.lexsort((~is_new, pivots))
    starts = np.unique(pivots[order], return_index=True)[1]
    neighbourhoods = np.split(
        memberships.value_parent_indices().to_numpy()[order], starts[1:]
    )
    candidate_pairs = []
    for neighbours, num_new in zip(
        neighbourhoods, np.add.reduceat(is_new[order], starts)
    ):
        cosines = points_f32[neighbours[:num_new]] @ points_f32[neighbours].T
        for queries, scores in (
            (neighbours[:num_new], cosines),
            (neighbours[num_new:], cosines[:, num_new:].T),
        ):
            row, column = np.nonzero(scores >= thresholds[queries, None])
            candidate_pairs.append(queries[row] * len(ids) + neighbours[column])
    src, dst = np.divmod(
        np.unique_counts(np.concatenate(candidate_pairs)).values, len(ids)
    )
    src, dst = src[src != dst], dst[src != dst]
    batches = np.array_split(np.arange(len(src)), len(src) // _PAIRS_PER_BATCH + 1)
    cosines = np.concatenate(
        [(points[src[batch]] * points[dst[batch]]).sum(axis=1) for batch in batches]
    )
    top_indices = top_k_per_group(src, -cosines, dst, degree)
    return pa.table(
        {
            "id": ids[src[top_indices]],
            "neighbour_id": ids[dst[top_indices]],
            "cosine": cosines[top_indices],
        }
    )


def _refine_graph(
    edges: DataFrame,
    points: DataFrame,
    point_count: int,
    width: int,
    degree: int,
    store: Store,
) -> tuple:
    """Run one refinement round and return the graph, with new edges marked ``fresh``, and the number of comparisons.

    Pivots in the same cell share a tile, and therefore most of their neighbours' vectors. Only the nearest ``degree``
    reverse neighbours of a hub are used, so no neighbourhood has more than ``2 * degree`` members.
    """
    max_pivots = TILE_FLOATS / (2 * degree * max(width, degree))
    pivots_per_tile = math.ceil(
        min(max_pivots, point_count / parallelism(edges.sparkSession))
    )
    reverse_edges = top_k(
        edges, ["neighbour_id"], [desc("cosine"), "id"], degree
    ).select("neighbour_id", "id", "fresh")
    memberships = (
        edges.select("id", "neighbour_id", "fresh")
        .union(reverse_edges)
        .toDF("pivot", "id", "fresh")
    )
    memberships = (
        memberships.repartition("pivot")
        .groupBy("pivot", "id")
        .agg(bool_and("fresh").alias("fresh"))
    )
    memberships = store(
        memberships.join(
            points.select(
                *alias_columns(
                    pivot="id", tile=int_div("place", pivots_per_tile).cast("int")
                )
            ),
            "pivot",
        )
    )
    thresholds = edges.filter(col("rank") == degree).select(
        "id", *alias_columns(floor="cosine")
    )
    member_vectors = (
        points.select("id", "vector")
        .join(thresholds, "id", "left")
        .fillna(-1.0, ["floor"])
    )
    tile_members = store(
        memberships.groupBy("tile", "id").agg(
            collect_list(struct("pivot", "fresh")).alias("seats")
        )
    )

    def find_candidates(tile: pa.Table) -> pa.Table:
        return _local_join(tile, width, degree)

    num_partitions = min(math.ceil(point_count / pivots_per_tile), MAX_TILE_TASKS)
    partitioned = skew_join(
        tile_members, member_vectors, ["id"], "inner"
    ).repartitionById(num_partitions, "tile")
    candidates = (
        partitioned.groupBy("tile")
        .applyInArrow(find_candidates, _EDGE_SCHEMA)
        .withColumn("fresh", lit(True))
    )
    all_edges = candidates.unionByName(
        edges.drop("rank").withColumn("fresh", lit(False))
    )
    # A single shuffle by id serves both edge deduplication and top-k selection.
    grouped = all_edges.repartition("id").groupBy("id", "neighbour_id")
    deduplicated = grouped.agg(
        *alias_columns(cosine=F.max("cosine"), fresh=bool_and("fresh"))
    )
    top_edges = store(
        top_k(deduplicated, ["id"], [desc("cosine"), "neighbour_id"], degree)
    )
    comparisons = memberships.groupBy("pivot").agg(
        (count_if("fresh") * count("*")).alias("pairs")
    )
    return top_edges, comparisons.agg(fill_null(F.sum("pairs"), 0)).first()[0]


def build_neighbour_graph(
    vectors: DataFrame,
    width: int,
    k: int,
    recall: float = 0.92,
    first_recall: float = 0.4,
    max_rounds: int = 20,
) -> tuple[DataFrame, list[RoundStats]]:
    """Find the approximate ``k`` nearest neighbours of every ``(id, vector)`` row.

    Return ``(id, rank, neighbour_id, cosine)`` edges and per-round statistics.

    The initial search targets ``first_recall`` with ``3 * k`` neighbours per vector. Refinement continues until the
    top ``k`` reach ``recall``, measured on a sample of vectors against an exact search of the whole table. Neighbour
    lists grow by 50% whenever a round closes less than a third of the recall gap. Cosines are exact, ties go to the
    lower id, and results are deterministic. A ``compared_share`` of 1 equals the cost of an all-pairs comparison.
    """
    spark, degree = vectors.sparkSession, 3 * k
    index = NeighbourIndex(vectors, width, degree, cosine=True)
    searched_share = index.searched_share(first_recall)
    with scratch_tables(spark) as store:
        indexed = store(
            vectors.select("id", "vector", index.cell("vector").alias("cell"))
        )
        points = store(number_rows(indexed, [], ["cell", "id"], "place"))
        point_count = max(points.count(), 1)
        sample_queries = store(
            points.orderBy(uniform("recall", "id")).limit(CALIBRATION_QUERIES)
        )
        truth_aggs = alias_columns(reach=F.min("cosine") - 1e-9, wanted=count("*"))
        ground_truth, edges = run_concurrently(
            spark,
            lambda: store(
                index.exact(sample_queries, skip_self=True)
                .filter(col("rank") <= k)
                .groupBy("id")
                .agg(*truth_aggs)
            ),
            lambda: store(
                index.approximate(points, first_recall, skip_self=True).drop("distance")
            ),
        )
        expected_hits = ground_truth.agg(F.sum("wanted")).first()[0]

        def measure_recall(graph: DataFrame) -> float:
            hits = (
                graph.filter(col("rank") <= k)
                .join(ground_truth, "id")
                .filter("cosine >= reach")
            )
            return hits.count() / expected_hits if expected_hits else 1.0

        edges = edges.withColumn("fresh", lit(True))
        history = [RoundStats(degree, measure_recall(edges), searched_share)]
        while (previous := history[-1]).recall < recall:
            if len(history) > max_rounds:
                log.warning(
                    "the recall is still %.3f after %d rounds",
                    previous.recall,
                    max_rounds,
                )
                break
            edges, comparisons = _refine_graph(
                edges, points, point_count, width, degree, store
            )
            history.append(
                RoundStats(
                    degree,
                    measure_recall(edges),
                    previous.compared_share + comparisons / point_count**2,
                )
            )
            if history[-1].recall - previous.recall < (recall - previous.recall) / 3:
                edges, degree = edges.withColumn("fresh", lit(True)), max(
                    min(degree * 3 // 2, MAX_DEGREE), degree
                )
        return (
            materialize(
                edges.filter(col("rank") <= k).select(
                    "id", "rank", "neighbour_id", "cosine"
                )
            ),
            history,
        )
