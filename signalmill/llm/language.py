"""Language identification using a nearest-centroid classifier with several TF-IDF centroids per language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, explode

from signalmill.functions.codes import recode
from signalmill.functions.columns import ColumnLike, as_column, alias_columns
from signalmill.functions.hashing import uniform
from signalmill.llm.batches import (
    flatten_lists,
    to_list_array,
    offsets_to_segment_ids,
    segment_sums,
    whole_text,
    with_kernel_columns,
)
from signalmill.llm.words import mix64
from signalmill.operators.ordered import top_k
from signalmill.runtime import collect_bounded, parallelism
from signalmill.sources.storage import scratch_tables

UNDETERMINED = "und"
MAX_MODEL_BYTES = 256 * 2**20
_MAX_KMEANS_ITERATIONS = 50
_OUTLIER_FRACTION = 0.05
# Odd multipliers that make the n-gram hash depend on character position.
_POSITION_MULTIPLIERS = (mix64(np.arange(3)) | 1).astype(np.uint32)


@dataclass(frozen=True)
class _Vectors:
    """Sparse vectors in CSR layout: row ``r`` spans ``bounds[r]:bounds[r + 1]`` of ``slots`` and ``values``."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def weighted(self, idf: np.ndarray) -> "_Vectors":
        """Convert counts to L2-normalized TF-IDF vectors with weights ``(1 + ln count) * idf``."""
        weights = (1 + np.log(self.values, dtype=np.float32)) * idf[self.slots]
        norms = np.sqrt(segment_sums(weights * weights, self.bounds, np.float32))
        return _Vectors(
            self.slots, weights / np.repeat(norms, np.diff(self.bounds)), self.bounds
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per centroid and one column per vector."""
        return np.array(
            [
                segment_sums(
                    centroid[self.slots] * self.values, self.bounds, np.float32
                )
                for centroid in centroids
            ]
        )


def _count_char_ngrams(texts: pa.Array, slot_bits: int) -> _Vectors:
    """Count hashed, lowercased character n-grams: each letter alone, with its predecessor, and with both neighbors.

    All non-letter characters map to the same word boundary symbol.
    """
    joined = " ".join(["", *texts.to_pylist(), ""])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
    distinct_points = np.flatnonzero(np.bincount(code_points))
    lowercased = np.array(
        [
            ord(chr(point).lower()[0]) if chr(point).isalpha() else 0
            for point in distinct_points.tolist()
        ]
    )
    hash_lookup = np.zeros(distinct_points[-1] + 1, np.uint32)
    hash_lookup[distinct_points] = np.where(
        lowercased > 0, mix64(lowercased).astype(np.uint32) | 1, 0
    )
    char_hashes = hash_lookup[code_points]

    is_letter = char_hashes[1:-1] != 0
    unigrams = char_hashes[1:-1][is_letter]
    prev_hashes = char_hashes[:-2][is_letter]
    next_hashes = char_hashes[2:][is_letter]
    bigrams = unigrams * _POSITION_MULTIPLIERS[0] + prev_hashes
    trigrams = (
        bigrams * _POSITION_MULTIPLIERS[1] + next_hashes * _POSITION_MULTIPLIERS[2]
    )
    key_type = np.uint32 if len(texts) << slot_bits < 2**32 else np.uint64
    row_start_keys = np.arange(len(texts) + 1, dtype=key_type) << slot_bits
    row_prefixes = np.repeat(row_start_keys[:-1], pc.utf8_length(texts).to_numpy() + 1)[
        :-1
    ][is_letter]
    keys = np.sort(
        np.concatenate(
            [
                row_prefixes | (ngrams >> (32 - slot_bits))
                for ngrams in (unigrams, bigrams, trigrams)
            ]
        )
    )
    is_run_start = np.ones(len(keys) + 1, bool)
    is_run_start[1:-1] = keys[1:] != keys[:-1]
    run_starts = np.flatnonzero(is_run_start)
    distinct_keys = keys[run_starts[:-1]]
    slots = (distinct_keys & (2**slot_bits - 1)).astype(np.intp)
    return _Vectors(
        slots, np.diff(run_starts), np.searchsorted(distinct_keys, row_start_keys)
    )


def _fit_spherical_kmeans(
    vectors: _Vectors, clusters: int, num_features: int
) -> np.ndarray:
    """Fit spherical k-means from a round-robin initial assignment and return the centroids of non-empty clusters."""
    assignments = np.arange(len(vectors.bounds) - 1) % clusters
    row_ids = offsets_to_segment_ids(vectors.bounds)
    for _ in range(_MAX_KMEANS_ITERATIONS):
        flat_indices = assignments[row_ids] * num_features + vectors.slots
        totals = np.bincount(
            flat_indices, vectors.values, clusters * num_features
        ).reshape(clusters, num_features)[np.unique(assignments)]
        centroids = (totals / np.linalg.norm(totals, axis=1, keepdims=True)).astype(
            np.float32
        )
        nearest = vectors.cosines(centroids).argmax(axis=0)
        if (nearest == assignments).all():
            break
        assignments = nearest
    return centroids


def _sample_training_texts(
    labeled: DataFrame, per_language: int, max_languages: int
) -> DataFrame:
    """Sample the ``per_language`` distinct texts with the smallest hashes from each language.

    Distinct counts give a hash cutoff per language, so only slightly more rows than the sample need to be ranked.
    """
    hashed = labeled.withColumn("draw", uniform("language sample", "text"))
    distinct_counts = collect_bounded(
        hashed.groupBy("lang").agg(count_distinct("draw")), max_languages, "languages"
    )
    oversample_size = per_language + 6 * per_language**0.5 + 20
    sample_fraction = recode(
        "lang",
        {language: oversample_size / count for language, count in distinct_counts},
        0.0,
    )
    sample = top_k(
        hashed.filter(col("draw") < sample_fraction).distinct(),
        ["lang"],
        ["draw"],
        per_language,
    ).drop("rank")
    return sample.repartition(parallelism(labeled.sparkSession), "draw")


@dataclass(frozen=True)
class LanguageModel:
    """Unit-length centroids, each with a language and a maximum cosine distance beyond which texts are rejected."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    max_distances: np.ndarray

    def classify(self, texts: pa.Array) -> dict:
        """Compute the output columns of :func:`identify_languages` for a batch of texts."""
        vectors = _count_char_ngrams(texts, len(self.idf).bit_length() - 1).weighted(
            self.idf
        )
        has_no_letters = np.diff(vectors.bounds) == 0
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
                "rejected": has_no_letters,
            }
        similarities = vectors.cosines(self.centroids)
        nearest = similarities.argmax(axis=0)
        score = similarities.max(axis=0).astype(float).clip(0, 1).round(6)
        return {
            "lang_pred": pc.if_else(
                has_no_letters, UNDETERMINED, pa.array(self.languages).take(nearest)
            ),
            "score": score,
            "rejected": has_no_letters | (1 - score > self.max_distances[nearest]),
        }


def fit_language_model(
    documents: DataFrame,
    sample_per_language: int = 1000,
    clusters: int = 4,
    slot_bits: int = 16,
    tolerance: float = 0.6,
    text: ColumnLike = "text",
    lang: ColumnLike = "lang",
) -> LanguageModel:
    """Fit up to ``clusters`` centroids per language over ``2 ** slot_bits`` hashed n-gram features.

    Training uses at most ``sample_per_language`` distinct full texts per language. They are sampled by hash, so
    duplicates and partitioning do not affect the model. Rows with a null language or no letters are ignored. At
    prediction time, a text is rejected if its cosine similarity is below ``tolerance`` times the 5th percentile
    similarity of the nearest language's sample. The model is serialized with the tasks, so an error is raised if
    there are too many languages to fit in ``MAX_MODEL_BYTES``.
    """
    num_features = 2**slot_bits
    labeled = documents.select(
        *alias_columns(lang=as_column(lang).cast("string"), text=whole_text(text))
    )
    labeled = labeled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample = _sample_training_texts(
        labeled, sample_per_language, MAX_MODEL_BYTES // (4 * clusters * num_features)
    )

    def extract_features(texts: pa.Array) -> dict:
        ngrams = _count_char_ngrams(texts, slot_bits)
        return {
            "slots": to_list_array(ngrams.slots, ngrams.bounds),
            "counts": to_list_array(ngrams.values, ngrams.bounds),
        }

    def fit_centroids(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        (slots, offsets), (counts, _) = (
            flatten_lists(group[name].combine_chunks()) for name in ("slots", "counts")
        )
        vectors = _Vectors(
            slots.to_numpy().astype(np.intp), counts.to_numpy(), offsets
        ).weighted(idf)
        centroids = _fit_spherical_kmeans(vectors, clusters, num_features)
        outlier_cutoff = np.quantile(
            vectors.cosines(centroids).max(axis=0), _OUTLIER_FRACTION
        )
        common_fields = {
            "lang": group["lang"][0].as_py(),
            "max_distance": 1 - tolerance * float(outlier_cutoff),
        }
        return pa.Table.from_pylist(
            [common_fields | {"centroid": centroid.tobytes()} for centroid in centroids]
        )

    with scratch_tables(documents.sparkSession) as store:
        features = store(
            with_kernel_columns(
                sample, extract_features, "slots array<int>, counts array<int>", "text"
            ).drop("text")
        )
        slot_counts = (
            features.select(explode("slots").alias("slot"))
            .groupBy("slot")
            .count()
            .toArrow()
        )
        doc_frequency = np.bincount(
            slot_counts["slot"].to_numpy(),
            slot_counts["count"].to_numpy(),
            num_features,
        )
        idf = (1 + np.log((1 + features.count()) / (1 + doc_frequency))).astype(
            np.float32
        )
        centroids_df = features.groupBy("lang").applyInArrow(
            fit_centroids, "lang string, max_distance double, centroid binary"
        )
        rows = sorted(centroids_df.collect())
    centroids = np.frombuffer(
        b"".join(row.centroid for row in rows), np.float32
    ).reshape(len(rows), num_features)
    return LanguageModel(
        idf,
        centroids,
        tuple(row.lang for row in rows),
        np.array([row.max_distance for row in rows]),
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: ColumnLike = "text"
) -> DataFrame:
    """Add the language (``lang_pred``) and cosine similarity (``score``) of the nearest centroid, and ``rejected``.

    ``rejected`` flags texts too far from every centroid for a reliable prediction. ``lang_pred`` is still the nearest
    language, with ties broken alphabetically. A text that is null or has no letters is labeled ``und``, scores 0 and
    is rejected. An empty model labels every text ``und`` and rejects only those without letters.

    Only the text column is read and there is no shuffle, so duplicate rows are preserved and other columns can have
    any type. Existing columns with the three output names are replaced. Empty input returns an empty DataFrame. Long
    texts are not truncated and need tens of bytes of memory per character.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return with_kernel_columns(documents, model.classify, schema, whole_text(text))
