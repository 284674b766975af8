"""Group documents into connected components using LSH buckets and verified Jaccard similarity.

Two documents are candidates if they share a bucket. Every candidate pair that meets the threshold ends up in the
same component, but no bucket is ever expanded into pairs or collected in a single task:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each document is verified against one *leader*, a well-connected document with which it shares many keys. This
   links most of a large cluster of near-duplicates with one comparison per document, before any bucket is built.
3. A key whose documents are now all in one component is resolved; a bucket spans two components only if all its keys
   do. A document is also pruned if too few of its shingles occur outside its component to allow another link.
4. Components that still share a bucket are assigned to *comparison groups* (the ``home`` column). If most of a key's
   documents already belong to one group, all of them are assigned to it. Only the other keys are combined into buckets.
5. Each comparison group is compared exactly, in tiles of bounded size that return only a spanning forest.
"""

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    avg,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from signalmill.functions.columns import alias_columns
from signalmill.functions.numeric import clip
from signalmill.llm.batches import (
    flatten_lists,
    map_batches,
    to_list_array,
    segment_sums,
    select_versioned_texts,
)
from signalmill.llm.components import map_to_parents, merge_components, resolve_roots
from signalmill.llm.overlaps import compute_intersection_sizes, union_components
from signalmill.llm.words import mix64, hash_shingle_sets
from signalmill.operators.joins import bloom_prefilter
from signalmill.operators.skew import KeyProfile, filter_groups, skew_join
from signalmill.runtime import shuffle_partitions, ensure_parallelism
from signalmill.sources.storage import Store, materialize, scratch_tables

# Approximate maximum number of shingles and documents on each side of a tile.
BLOCK_SHINGLES = 250_000
BLOCK_DOCUMENTS = 2000
# Blocks can shrink to this fraction when full-size blocks would yield too few tiles to keep the cluster busy.
MIN_BLOCK_FRACTION = 1 / 32
# If more than this many documents fail verification against the same leader, they are retried with a new leader.
CROWD = 500

type Counts = Column | np.ndarray


class Banding(Protocol):
    """An LSH scheme that maps shingle sets to keys, and each combination of ``agreeing`` keys to a bucket."""

    agreeing: int

    def keys(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit keys for each of the concatenated shingle sets."""

    def buckets(
        self, keys: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the buckets for concatenated, sorted key lists, and the index of each bucket's source list."""


def _meets_jaccard_threshold(
    threshold: float, intersection_size: Counts, size: Counts, other_size: Counts
) -> Counts:
    return intersection_size >= threshold * (size + other_size - intersection_size)


def _compute_sketches(texts: DataFrame, width: int, banding: Banding) -> DataFrame:
    """Return each id's shingle set size, two independent 64-bit digests of the set, and its LSH keys."""

    def sketch_batch(doc_ids: pa.Array, versions: pa.Array, batch: pa.Array) -> dict:
        shingles, bounds = hash_shingle_sets(batch, width)
        keys = banding.keys(shingles, bounds)
        return {
            "doc_id": doc_ids,
            "size": np.diff(bounds),
            "version": versions,
            "digest_a": segment_sums(mix64(shingles).view(np.int64), bounds),
            "digest_b": segment_sums(mix64(~shingles).view(np.int64), bounds),
            "keys": to_list_array(keys.ravel(), np.arange(len(bounds)) * keys.shape[1]),
        }

    schema = "doc_id long, size long, version long, digest_a long, digest_b long, keys array<long>"
    sketches = map_batches(texts, sketch_batch, schema)
    return (
        sketches.groupBy("doc_id")
        .agg(F.max(struct(*sketches.columns[1:])).alias("fullest"))
        .select("doc_id", "fullest.*")
    )


def _select_candidates(unique_docs: DataFrame, min_shared_keys: int) -> DataFrame:
    """Return documents with enough shared ``keys`` to form a bucket, with a ``rank`` based on total key frequency.

    Unshared keys are dropped, and every other key is replaced by a digest of the documents that contain it. Keys
    shared by the same set of documents therefore collapse into one bucket.
    """
    doc_keys = unique_docs.select("doc_id", explode("keys").alias("key"))
    aggregations = {"holders": count("*"), "company": bit_xor(xxhash64("doc_id"))}
    shared_keys = filter_groups(
        doc_keys, ["key"], col("holders") > 1, **aggregations
    ).groupBy("doc_id")
    key_lists = shared_keys.agg(
        *alias_columns(keys=collect_list("company"), weight=F.sum("holders"))
    )
    ranked = key_lists.select(
        "doc_id", "keys", struct("weight", "doc_id").alias("rank")
    )
    return ranked.filter(F.size("keys") >= min_shared_keys).join(
        unique_docs.select("doc_id", "version", "size"), "doc_id"
    )


def _find_duplicates_and_candidates(
    texts: DataFrame, width: int, banding: Banding, store: Store
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all document sizes, the exact duplicates with their ``parent``, and the candidates.

    The large intermediate tables of keys are released on return.
    """
    with scratch_tables(texts.sparkSession) as store_temp:
        sketches = store_temp(_compute_sketches(texts, width, banding))
        non_empty = sketches.filter(col("size") > 0)
        aggregations = {"copies": count("*"), "parent": F.min("doc_id")}
        duplicate_groups = filter_groups(
            non_empty.drop("keys"),
            ["digest_a", "digest_b"],
            col("copies") > 1,
            **aggregations,
        )
        duplicates = store(
            duplicate_groups.filter(col("doc_id") != col("parent")).select(
                *alias_columns(node="doc_id"), "parent"
            )
        )
        unique_docs = store_temp(
            non_empty.join(
                duplicates.select(*alias_columns(doc_id="node")), "doc_id", "anti"
            )
        )
        candidates = store(_select_candidates(unique_docs, banding.agreeing))
        return (
            store(sketches.select("doc_id", "size", "version")),
            duplicates,
            candidates,
        )


def _compute_candidate_shingles(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    def shingle_batch(doc_ids: pa.Array, batch: pa.Array) -> dict:
        return {
            "doc_id": doc_ids,
            "shingles": to_list_array(*hash_shingle_sets(batch, width)),
        }

    join_keys = ["doc_id", "version"]
    candidate_texts = (
        bloom_prefilter(texts, candidates, "doc_id")
        .join(candidates, join_keys, "semi")
        .dropDuplicates(join_keys)
    )
    return map_batches(
        candidate_texts.select("doc_id", "text"),
        shingle_batch,
        "doc_id long, shingles array<long>",
    )


def _assign_leaders(candidates: DataFrame, min_shared_keys: int) -> DataFrame:
    """Assign each document the ``leader`` that most of its keys vote for, provided the two share a bucket.

    Each key votes for the highest-ranked document that contains it.
    """
    doc_keys = candidates.select("doc_id", "rank", explode("keys").alias("key"))
    shared_keys = filter_groups(
        doc_keys, ["key"], col("members") > 1, members=count("*"), leader=F.max("rank")
    )
    votes = (
        shared_keys.filter(col("leader") != col("rank"))
        .groupBy("doc_id", "leader")
        .count()
    )
    top_leader = F.max(struct("count", "leader"))["leader"].alias("leader")
    return (
        votes.filter(col("count") >= min_shared_keys).groupBy("doc_id").agg(top_leader)
    )


def _compare_with_leaders(
    leaders: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    pairs = leaders.select(
        *alias_columns(node="doc_id", parent="leader.doc_id")
    ).filter(col("node") != col("parent"))
    node_shingles = pairs.join(shingle_sets.toDF("node", "own"), "node")
    pair_shingles = skew_join(
        node_shingles,
        shingle_sets.toDF("parent", "other"),
        ["parent"],
        "inner",
        KeyProfile(pairs, ["parent"], "node"),
    )
    is_linked = _meets_jaccard_threshold(
        threshold,
        F.size(array_intersect("own", "other")),
        F.size("own"),
        F.size("other"),
    )
    return pair_shingles.select("node", "parent", is_linked.alias("linked"))


def _cluster_by_leader(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    min_shared_keys: int,
    store: Store,
) -> DataFrame:
    """Return a flat forest of verified links, retrying large unmatched groups with new leaders until progress slows."""
    forest, previous_retry_count = None, None
    while True:
        comparisons = store(
            _compare_with_leaders(
                store(_assign_leaders(candidates, min_shared_keys)),
                shingle_sets,
                threshold,
            )
        )
        linked = comparisons.filter("linked").select("node", "parent")
        unmatched = comparisons.filter(~col("linked"))
        forest = linked if forest is None else forest.union(linked)
        retry_docs = filter_groups(
            unmatched, ["parent"], col("followers") > CROWD, followers=count("*")
        )
        retry_count = retry_docs.count()
        if not retry_count or (
            previous_retry_count and retry_count > 0.75 * previous_retry_count
        ):
            return resolve_roots(forest, store)
        previous_retry_count = retry_count
        candidates = store(
            candidates.join(
                retry_docs.select(*alias_columns(doc_id="node")), "doc_id", "semi"
            )
        )


def _filter_cross_component_rows(
    rows: DataFrame, key: str, **aggregations: Column
) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one component."""
    spans_components = F.min("component") != F.max("component")
    return filter_groups(
        rows, [key], col("mixed"), mixed=spans_components, **aggregations
    ).drop("mixed")


def _find_unresolved_members(members: DataFrame, min_shared_keys: int) -> DataFrame:
    """Return members with their cross-component ``keys``, keeping only those with enough to form a bucket."""
    member_columns = ["doc_id", "size", "component"]
    cross_component_keys = _filter_cross_component_rows(
        members.select(*member_columns, explode("keys").alias("key")), "key"
    )
    key_lists = cross_component_keys.groupBy(*member_columns).agg(
        sort_array(collect_list("key")).alias("keys")
    )
    return key_lists.filter(F.size("keys") >= min_shared_keys)


def _buckets(members: DataFrame, banding: Banding) -> DataFrame:
    """Return ``(component, count, bucket)`` for each bucket built from a member's sorted ``keys``."""

    def build_buckets(
        components: pa.Array, counts: pa.Array, key_lists: pa.Array
    ) -> dict:
        keys, bounds = flatten_lists(key_lists)
        buckets, member_indices = banding.buckets(keys.to_numpy(), bounds)
        return {
            "component": components.take(member_indices),
            "count": counts.take(member_indices),
            "bucket": buckets,
        }

    member_keys = members.select("component", "count", "keys")
    return map_batches(
        member_keys,
        build_buckets,
        "component long, count long, bucket long",
        slice_bytes=2**18,
    )


def _assign_comparison_groups(
    members: DataFrame, banding: Banding, store: Store
) -> DataFrame:
    """Return ``(home, component)`` rows such that components sharing a bucket also share a comparison group.

    The group (``home``) of a key or bucket is its largest component, so a large cluster is compared once rather than
    once per bucket. A member is flagged ``regular`` in a group if enough of its keys map there to form a bucket.
    Combining a key with others can only exclude its unflagged members, so it is skipped unless they are the majority.
    """
    member_columns = ["doc_id", "component", "count"]
    largest_component = F.max(struct("count", "component"))["component"]
    with_counts = store(
        skew_join(members, members.groupBy("component").count(), ["component"], "inner")
    )
    key_groups = _filter_cross_component_rows(
        with_counts.select(*member_columns, explode("keys").alias("key")),
        "key",
        home=largest_component,
    )
    keys_per_group = key_groups.groupBy(*member_columns, "home").agg(
        collect_list("key").alias("keys")
    )
    forms_bucket = (F.size("keys") >= banding.agreeing).cast("int")
    member_keys = store(
        keys_per_group.select(
            *member_columns,
            "home",
            *alias_columns(regular=forms_bucket, key=explode("keys")),
        )
    )
    keys_to_bucket = store(
        member_keys.groupBy("key")
        .agg(avg("regular").alias("share"))
        .filter("share < 0.5")
    )

    key_lists = (
        skew_join(member_keys, keys_to_bucket, ["key"], "semi")
        .groupBy(member_columns)
        .agg(sort_array(collect_list("key")).alias("keys"))
    )
    bucket_groups = _filter_cross_component_rows(
        store(_buckets(key_lists, banding)), "bucket", home=largest_component
    ).select("home", "component")
    return store(
        skew_join(member_keys, keys_to_bucket, ["key"], "anti")
        .select("home", "component")
        .union(bucket_groups)
        .distinct()
    )


def _find_merge_candidates(
    unresolved: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    banding: Banding,
    store: Store,
) -> DataFrame:
    """Return members that could still link two components, once per comparison group (``home``) of their component."""
    unresolved_sets = shingle_sets.join(
        unresolved.select("doc_id", "component"), "doc_id"
    )
    doc_shingles = store(unresolved_sets).select(
        "doc_id", "component", explode("shingles").alias("shingle")
    )
    cross_component_counts = store(
        _filter_cross_component_rows(doc_shingles, "shingle")
        .groupBy("doc_id")
        .agg(count("*").alias("foreign"))
    )
    max_overlap = col("foreign")
    size = col("size")
    eligible = store(
        unresolved.join(cross_component_counts, "doc_id").filter(
            max_overlap >= threshold * size
        )
    )
    with_groups = store(
        skew_join(
            eligible.drop("keys"),
            _assign_comparison_groups(eligible, banding, store),
            ["component"],
            "inner",
        )
    )
    with_min_size = _filter_cross_component_rows(
        with_groups, "home", smallest=F.min(size)
    )
    candidates = store(
        with_min_size.filter(
            _meets_jaccard_threshold(threshold, max_overlap, size, col("smallest"))
        )
    )
    return store(
        _filter_cross_component_rows(candidates, "home").select(
            "home", "doc_id", "component", "size"
        )
    )


def _tiles(contenders: DataFrame) -> DataFrame:
    """Partition each comparison group into blocks, and replicate each block to the tiles that pair it with another.

    The group's largest component gets its own blocks, which need not be compared with each other. Within a tile, the
    lower-numbered block is the ``probe`` and the higher-numbered one is the ``target``. In its first tile with the
    largest component, the lower-numbered block is both.
    """
    load = F.sum(greatest("size", lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS))).cast(
        "double"
    )
    component_loads = contenders.groupBy("home", "component").agg(load.alias("load"))
    remaining_load = F.sum("load") - F.max("load")
    num_tasks = shuffle_partitions(contenders.sparkSession)
    balanced_load = sqrt(remaining_load * F.sum("load") / num_tasks)
    block_load = clip(
        balanced_load, MIN_BLOCK_FRACTION * BLOCK_SHINGLES, BLOCK_SHINGLES
    )
    layout = alias_columns(
        major=F.max(struct("load", "component"))["component"],
        inner=ceil(F.max("load") / block_load),
        outer=ceil(remaining_load / block_load),
    )
    in_largest = col("component") == col("major")
    inner_blocks = col("inner")
    outer_blocks = col("outer")
    block = when(
        in_largest, outer_blocks + pmod(xxhash64("doc_id"), inner_blocks)
    ).otherwise(pmod(xxhash64("doc_id"), outer_blocks))
    paired_blocks = sequence(
        lit(0),
        when(in_largest, outer_blocks).otherwise(outer_blocks + inner_blocks) - 1,
    )
    is_lower = col("block") < col("partner")
    low = least("block", "partner")
    high = greatest("block", "partner")
    tile_columns = alias_columns(
        low=low,
        high=high,
        probe=is_lower,
        target=~is_lower | (col("partner") == outer_blocks),
    )
    # Assign each group's tiles to tasks round-robin, since hash partitioning would give some tasks several tiles.
    tile_index = (
        low * (outer_blocks + inner_blocks) - shiftright(low * (low + 3), 1) + high
    )
    task = pmod(F.hash("home") + tile_index, lit(num_tasks))
    return (
        skew_join(
            contenders, component_loads.groupBy("home").agg(*layout), ["home"], "inner"
        )
        .withColumns({"block": block, "partner": explode(paired_blocks)})
        .filter(col("block") != col("partner"))
        .select(
            "home", *tile_columns, "doc_id", "component", task.cast("int").alias("task")
        )
    )


def _compare_tiles(
    tiles: DataFrame, shingle_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return, for each tile, a spanning forest of the links between its probe and target components."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        shingles, bounds = flatten_lists(tile["shingles"].combine_chunks())
        codes = shingles.dictionary_encode().indices.to_numpy()
        sizes = np.diff(bounds)
        probes, targets = (
            np.flatnonzero(tile[role].to_numpy()) for role in ("probe", "target")
        )
        components, component_indices = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(components))
        for probe_batch, intersection_sizes in compute_intersection_sizes(
            codes, bounds, probes, targets
        ):
            probe_indices, target_indices = np.nonzero(
                _meets_jaccard_threshold(
                    threshold,
                    intersection_sizes,
                    sizes[probe_batch, None],
                    sizes[targets],
                )
            )
            roots = union_components(
                roots,
                component_indices[probe_batch[probe_indices]],
                component_indices[targets[target_indices]],
            )
        is_merged = components != components[roots]
        return pa.table(
            {"left": components[is_merged], "right": components[roots][is_merged]}
        )

    partitioned = tiles.join(shingle_sets, "doc_id").repartitionById(
        shuffle_partitions(tiles.sparkSession), "task"
    )
    return partitioned.groupBy("task", "home", "low", "high").applyInArrow(
        compare_tile, "left long, right long"
    )


def _build_verified_forest(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    threshold: float,
    banding: Banding,
    store: Store,
) -> DataFrame:
    forest = _cluster_by_leader(
        candidates, shingle_sets, threshold, banding.agreeing, store
    )
    members = store(
        map_to_parents(
            candidates.select(
                "doc_id", "size", "keys", *alias_columns(component="doc_id")
            ),
            "component",
            forest,
        )
    )
    unresolved = store(_find_unresolved_members(members, banding.agreeing))
    if unresolved.isEmpty():
        return forest
    merge_candidates = _find_merge_candidates(
        unresolved, shingle_sets, threshold, banding, store
    )
    links = _compare_tiles(
        _tiles(merge_candidates),
        bloom_prefilter(shingle_sets, merge_candidates, "doc_id"),
        threshold,
    )
    return merge_components(forest, store(links), store)


def _relabel_with_min_id(forest: DataFrame) -> DataFrame:
    """Map every node of a flat forest, including the roots, to the minimum id in its tree."""
    min_ids = forest.groupBy("parent").agg(
        least(F.min("node"), "parent").alias("least")
    )
    nodes = skew_join(forest, min_ids, ["parent"], "inner").select("node", "least")
    return nodes.union(min_ids).toDF("node", "parent")


def link_documents(
    documents: DataFrame, width: int, threshold: float, banding: Banding
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and text ``version`` per id.

    Documents that share a bucket are linked if the Jaccard similarity of their sets of ``width``-word shingles is at
    least ``threshold``. Other pairs are linked only if they happen to be compared and meet the same threshold.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = ensure_parallelism(
        select_versioned_texts(documents).filter(col("doc_id").isNotNull())
    )
    with scratch_tables(documents.sparkSession) as store:
        sketches, duplicates, candidates = _find_duplicates_and_candidates(
            texts, width, banding, store
        )
        shingle_sets = store(_compute_candidate_shingles(texts, candidates, width))
        forest = _build_verified_forest(
            candidates, shingle_sets, threshold, banding, store
        )
        relabeled = store(_relabel_with_min_id(forest))
        parents = (
            map_to_parents(duplicates, "parent", relabeled)
            .unionByName(relabeled)
            .withColumnRenamed("node", "doc_id")
        )
        output_columns = alias_columns(
            n_shingles="size", component_id=coalesce("parent", "doc_id")
        )
        return materialize(
            sketches.join(parents, "doc_id", "left").select(
                "doc_id", *output_columns, "version"
            )
        )
