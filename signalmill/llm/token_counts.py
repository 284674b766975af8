"""Token counting for a unigram vocabulary, without materialising the tokens."""

import heapq
import math
import re
from collections.abc import Callable, Mapping
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from signalmill.functions.columns import ColumnLike
from signalmill.llm.batches import (
    flatten_bytes,
    segment_sums,
    whole_text,
    with_kernel_columns,
)
from signalmill.llm.fragments import (
    TOKENISER_SLICE_BYTES,
    FragmentCache,
    split_into_fragments,
)

# SentencePiece's whitespace marker, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


def _find_space_run_starts(data: np.ndarray) -> np.ndarray:
    first, second, third = SPACE_MARKER.encode()
    marker_positions = np.flatnonzero(
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    return marker_positions[np.diff(marker_positions, prepend=-4) > 3]


class UnigramCounter:
    """Count the tokens in the highest-scoring segmentation of a text under a unigram tokenizer model.

    An Aho-Corasick automaton yields the pieces that end at each character, longest first. The Viterbi pass stores
    only the best score and its token count per position. A later candidate must score strictly higher, so ties go
    to the longest final piece. A character that is not in the vocabulary is unknown: with ``byte_fallback`` it
    counts as one token per UTF-8 byte, and otherwise consecutive unknowns count as one token. Scores are summed in
    double precision, as in the ``Unigram`` model of the ``tokenizers`` library.
    """

    def __init__(
        self,
        scores: Mapping[str, float],
        byte_fallback: bool,
        normalize: Callable[[str], str] = str,
    ):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, False))
        self._automaton.make_automaton()
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._unknown = (1, min(scores.values()) - UNKNOWN_PENALTY, True)
        self._byte_fallback = byte_fallback
        self._normalize = normalize
        # If no piece crosses from a word into the following space, counts can be computed and cached per word.
        self._by_word = (
            not any(
                re.search(f"[^{SPACE_MARKER}]{SPACE_MARKER}", piece) for piece in scores
            )
            and SPACE_MARKER in scores
        )
        self._cache = FragmentCache(pa.int64())

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> "UnigramCounter":
        """Build a counter from the non-reserved pieces, scores and normaliser of a SentencePiece model.

        The pieces are always treated as a unigram vocabulary. A BPE model tokenises by applying merges instead, so
        its own encoder gives different counts.
        """
        model = SentencePieceProcessor(model_file=str(path))
        piece_ids = range(model.get_piece_size())
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in piece_ids
            if not any(check(i) for check in reserved_checks)
        }
        return cls(scores, any(map(model.is_byte, piece_ids)), model.normalize)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, byte_offsets = flatten_bytes(
            pa.array(map(self._normalize, texts.to_pylist()), pa.large_string())
        )
        split_points = _find_space_run_starts(data) if self._by_word else byte_offsets
        fragments, fragment_offsets = split_into_fragments(
            data, byte_offsets, split_points
        )
        counts = self._cache.apply(
            lambda uncached: list(map(self._best_count, uncached)), fragments
        )
        return segment_sums(counts.to_numpy(), fragment_offsets)

    def _best_count(self, text: str) -> int:
        matches = self._automaton.iter(text)
        if not self._characters.issuperset(text):
            unknown_matches = (
                (i, self._unknown)
                for i, char in enumerate(text)
                if char not in self._characters
            )
            matches = heapq.merge(matches, unknown_matches, key=itemgetter(0))
        # Entry ``i`` is for the best segmentation ending at character ``i``; the last entry is for the empty prefix.
        best_scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * len(best_scores)
        unknown_ends = set()
        for end, (length, score, is_unknown) in matches:
            score += best_scores[end - length]
            if score > best_scores[end]:
                best_scores[end], counts[end] = score, counts[end - length] + 1
                if is_unknown and self._byte_fallback:
                    counts[end] += len(text[end].encode()) - 1
                elif is_unknown:
                    counts[end] -= end - 1 in unknown_ends
                    unknown_ends.add(end)
        return counts[-2]


def count_tokens(
    documents: DataFrame, counter: UnigramCounter, text: ColumnLike = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, overwriting any existing column with that name.

    Rows are processed independently, without a shuffle: duplicate rows are preserved and other columns can have any
    type. A null or empty text has 0 tokens. Time and memory are linear in the text length. Empty input produces
    empty output.
    """

    def count_batch(texts: pa.Array) -> dict:
        return {"n_tokens": counter.count(texts)}

    return with_kernel_columns(
        documents,
        count_batch,
        "n_tokens long",
        whole_text(text),
        slice_bytes=TOKENISER_SLICE_BYTES,
    )
