"""Fingerprints, tensored banding and the groups of near copies, against comparing all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from signalmill.llm import jobs, linking
from signalmill.llm.batches import counts_to_offsets
from signalmill.llm.components import merge_components
from signalmill.llm.fingerprints import (
    group_by_fingerprint,
    estimate_jaccard,
    with_fingerprints,
)
from signalmill.llm.near_duplicates import (
    TensoredBanding,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from signalmill.llm.overlaps import compute_intersection_sizes, union_components
from signalmill.llm.words import mix64, hash_shingle_sets
from signalmill.sources.storage import scratch_tables
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    brute_force_components,
    jaccard,
    load_sample_texts,
    shingle_set,
    words,
)
from tests.support import assert_matches_sql, assert_same_rows, get_sample_data_dir


def expected_groups(texts: dict[int, str | None]) -> list[tuple]:
    components = brute_force_components(texts)
    return [
        (doc_id, len(shingle_set(texts[doc_id])), least, doc_id == least)
        for doc_id, least in components.items()
    ]


def make_near_duplicate_corpus() -> dict[int, str | None]:
    """Two related crowds of copies on both sides of the threshold, a chain, borderline pairs and odd texts."""
    draw, base = random.Random(0), words(90, 0)
    texts = []
    for original in (base, base[:65] + words(25, 1)):
        for _ in range(70):
            edited = list(original)
            for at in draw.sample(range(0, 90, 5), draw.randrange(6)):
                edited[at] = draw.choice(["x", "y"])
            texts.append(" ".join(edited))
    chain = words(400, 2)
    texts += [" ".join(chain[at : at + 100]) for at in range(0, 300, 12)]
    for seed, size in [(3, 79), (4, 78)]:
        texts += [" ".join(words(104, seed)), " ".join(words(size, seed))]
    texts += [
        "Tiny Text",
        "tiny\n text",
        "tiny text too",
        "É",
        "é",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return dict(zip(draw.sample(range(-500, 500), len(texts)), texts))


def test_crowds_chains_and_borderline_pairs_in_many_small_tiles(table, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_DOCUMENTS", 12)
    monkeypatch.setattr(linking, "CROWD", 12)
    texts = make_near_duplicate_corpus()
    assert_same_rows(
        find_near_duplicate_groups(table(DOCUMENTS_SCHEMA, texts.items())),
        expected_groups(texts),
    )


@pytest.mark.parametrize("size", [2000, 8000])
def test_a_crowd_needs_hardly_any_table_keys_and_is_compared_in_many_tiles(
    table, monkeypatch, size
):
    base, counted = words(140, 0), {}
    crowd = [
        [*base[:at], f"edit{number}", *base[at + 1 :]]
        for number in range(size)
        for at in [number % 140]
    ]
    # Copies with four edits share many half-keys with the crowd, and just miss the threshold.
    strays = [
        [f"{n}-{at}" if at % 35 == 5 + n % 20 else word for at, word in enumerate(base)]
        for n in range(200)
    ]
    # Beside a shortened copy, no bound on sizes can rule them out.
    texts = [" ".join(text) for text in [*crowd, *strays, base[:104]]]

    def counting(step, measure):
        def run(*arguments):
            rows = step(*arguments)
            counted[step.__name__] = measure(rows)
            return rows

        monkeypatch.setattr(linking, step.__name__, run)

    counting(linking._buckets, lambda rows: rows.count())
    counting(
        linking._tiles,
        lambda rows: [
            row["count"] for row in rows.groupBy("low", "high").count().collect()
        ],
    )
    groups = find_near_duplicate_groups(table(DOCUMENTS_SCHEMA, enumerate(texts)))
    sets = [shingle_set(text) for text in texts]
    # Copies that are edited at the same place are equally near to any other.
    alone = [
        n
        for n in range(size, len(texts))
        if all(jaccard(sets[n], other) < 0.75 for other in sets[:140])
    ]
    assert_same_rows(
        groups.filter("kept").select("doc_id"), [(doc_id,) for doc_id in [0, *alone]]
    )
    assert counted["_buckets"] < size and 0 < max(counted["_tiles"]) < size / 4


def test_two_documents_are_linked_through_keys_that_many_strangers_hold(table):
    class Planted(TensoredBanding):
        """Gives a text of 20 + n shingles the n-th pair of ten keys, so only texts of one length share a table key."""

        def keys(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
            return np.array(list(combinations(range(10), 2)))[np.diff(bounds) - 20]

    texts = [
        " ".join([*words(23 + number // 2, number // 2), f"end{number}"])
        for number in range(90)
    ]
    groups = find_near_duplicate_groups(
        table(DOCUMENTS_SCHEMA, enumerate(texts)), banding=Planted()
    )
    assert_same_rows(
        groups.select("doc_id", "component_id"),
        [(doc_id, doc_id // 2 * 2) for doc_id in range(90)],
    )


def test_every_two_half_keys_make_one_table_key():
    lists = [[1, 2, 3], [], [7], [2, 3], [5, 5, 5]]
    keys, owner = TensoredBanding().buckets(
        np.concatenate(lists).astype(np.int64), counts_to_offsets(list(map(len, lists)))
    )
    assert owner.tolist() == [0, 0, 0, 3, 4, 4, 4]
    assert len(set(keys[:3])) == 3 and keys[2] == keys[3] and len(set(keys[4:])) == 1


def test_fingerprint_groups_of_odd_rows(table, odd_documents):
    copies = odd_documents.unionByName(
        table(DOCUMENTS_SCHEMA, [(30, "ONE")]), allowMissingColumns=True
    )
    assert_same_rows(
        group_by_fingerprint(copies),
        [*((doc_id, doc_id) for doc_id in range(len(EDGE_CASE_TEXTS))), (30, 4)],
    )
    assert group_by_fingerprint(table(DOCUMENTS_SCHEMA, [])).isEmpty()


def test_the_sample_documents_with_salted_joins(spark, data, at_scale):
    assert_matches_sql(jobs.near_duplicates, jobs.near_duplicates(spark, data), data)


def test_fingerprint_bands_find_the_same_groups(spark):
    expected = brute_force_components(dict(enumerate(load_sample_texts())))
    assert_same_rows(
        jobs.fingerprint_groups(spark, get_sample_data_dir("sf0.001")), expected.items()
    )


def test_one_row_of_each_group_stays(table, odd_documents, odd_rows):
    long = " ".join(words(100_000, 1))
    more = table(
        DOCUMENTS_SCHEMA, [(30, "ONE"), (31, long), (32, f"{long} more"), (None, "one")]
    )
    kept = drop_near_duplicates(
        odd_documents.unionByName(more, allowMissingColumns=True)
    )
    assert kept.columns == odd_documents.columns
    assert_same_rows(
        kept.select("doc_id", "text"),
        [*enumerate(EDGE_CASE_TEXTS), odd_rows[-1], (31, long), (None, "one")],
    )
    assert find_near_duplicate_groups(table(DOCUMENTS_SCHEMA, [])).isEmpty()


def test_half_keys_collide_as_often_as_the_miss_chance_says():
    banding = TensoredBanding(half_keys=4, rows=3)
    pairs = 4000
    texts = [" ".join(words(size, seed)) for seed in range(pairs) for size in (24, 19)]
    keys = banding.keys(*hash_shingle_sets(pa.array(texts), 5))
    missed = np.mean((keys[::2] == keys[1::2]).sum(axis=1) < 2)
    assert (
        missed == pytest.approx(banding.miss_chance(0.75), abs=0.03)
        and TensoredBanding().miss_chance(0.75) < 1e-6
    )


def test_overlaps_count_common_and_rare_members_exactly():
    held = np.random.default_rng(0).random((400, 900)) < np.geomspace(0.9, 0.001, 900)
    probes = np.arange(300)
    targets = np.arange(250, 400)
    found = [
        shared
        for _, shared in compute_intersection_sizes(
            held.nonzero()[1], counts_to_offsets(held.sum(axis=1)), probes, targets
        )
    ]
    assert (np.vstack(found) == held[probes].astype(int) @ held[targets].T).all()
    assert union_components(
        np.arange(7), np.array([5, 1, 4, 6]), np.array([1, 4, 0, 3])
    ).tolist() == [0, 0, 2, 3, 0, 0, 3]


def test_a_long_path_becomes_one_tree(spark, table):
    path = random.Random(0).sample(range(40), 40)
    with scratch_tables(spark) as store:
        links = table("left long, right long", zip(path, path[1:]))
        forest = merge_components(
            table("node long, parent long", [(50, 39), (61, 60)]), links, store
        )
        assert_same_rows(
            forest, [*((node, 0) for node in range(1, 40)), (50, 0), (61, 60)]
        )


def test_a_fingerprint_is_the_least_permuted_shingle_also_of_a_very_long_text(table):
    texts = [*load_sample_texts()[:5], " ".join(words(50, 0) * 4000)]
    permutations = (mix64(np.arange(32)) >> 32).reshape(-1, 2).tolist()
    for row in with_fingerprints(
        table(DOCUMENTS_SCHEMA, enumerate(texts)), permutations=16
    ).collect():
        digests, _ = hash_shingle_sets(
            pa.array(map(" ".join, shingle_set(row.text))), 5
        )
        values = (mix64(digests) >> 32).tolist()
        least = [
            min(((factor | 1) * value + shift) % 2**32 for value in values)
            for factor, shift in permutations
        ]
        assert np.frombuffer(row.fingerprint, ">u4").tolist() == least


def test_likeness_estimates_the_jaccard_similarity(table):
    whole = words(400, 1)
    pairs = [
        (" ".join(whole), " ".join(whole[:shared] + words(400 - shared, 2)))
        for shared in range(0, 401, 50)
    ]
    rows = with_fingerprints(
        table("text string, other string", pairs), left="text", right="other"
    )
    for text, other, estimate in rows.select(
        "text", "other", estimate_jaccard("left", "right")
    ).collect():
        exact = jaccard(shingle_set(text), shingle_set(other))
        assert estimate == pytest.approx(
            exact, abs=4 * np.sqrt(exact * (1 - exact) / 128)
        )


def test_fingerprints_are_equal_exactly_for_equal_shingles(table, odd_documents):
    rows = with_fingerprints(odd_documents.repartition(3)).collect()
    assert len(rows) == odd_documents.count() and {
        len(row.fingerprint) for row in rows
    } == {512}
    for row in rows:
        assert all(
            (row.fingerprint == b.fingerprint)
            == (shingle_set(row.text) == shingle_set(b.text))
            for b in rows
        )
    assert with_fingerprints(table(DOCUMENTS_SCHEMA, [])).isEmpty()
