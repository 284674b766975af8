"""Pack tokenised documents into training windows using the minimum bin slack heuristic."""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalmill.functions.columns import alias_columns
from signalmill.llm.batches import (
    to_binary_array,
    slice_by_bytes,
    counts_to_offsets,
    flatten_bytes,
    map_batches,
    offsets_to_segment_ids,
    concat_ranges,
    to_record_batch,
    select_versioned_texts,
)
from signalmill.llm.bpe import ID_TYPE, BytePairCodec
from signalmill.llm.fragments import TOKENISER_SLICE_BYTES
from signalmill.runtime import shuffle_partitions, ensure_parallelism

# Pieces are packed in pools of at most this many bytes of token ids; each pool leaves at most one window underfilled.
POOL_BYTES = 16 * 2**20
SHARD_TEXT_BYTES = 4 * 2**20
_PLACEMENT_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> dict[int, int]:
    """Return how many of each available ``(length, count)`` to select to maximise the total within ``capacity``.

    Bit ``t`` of ``reachable`` is set if the lengths seen so far can sum to ``t``. The search stops at the first
    exact fit, and backtracking favours the lengths that come first.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        history.append((length, reachable))
        for _ in range(min(count, capacity // length)):
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total, selected = reachable.bit_length() - 1, {}
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] = selected.get(length, 0) + 1
            total -= length
        if not total:
            break
    return selected


class _PendingPieces:
    """Pieces not yet assigned to a window, indexed by length. Each item is ``(piece index, tokens already placed)``."""

    def __init__(self):
        self.lengths: list[int] = []
        self._items: dict[int, list[tuple[int, int]]] = {}

    def put(self, length: int, item: tuple[int, int]) -> None:
        if length not in self._items:
            insort(self.lengths, length)
        self._items.setdefault(length, []).append(item)

    def take(self, length: int) -> tuple[int, int]:
        item = self._items[length].pop()
        if not self._items[length]:
            del self._items[length], self.lengths[bisect_left(self.lengths, length)]
        return item

    def fitting(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Return ``(length, count)`` pairs up to ``max_length``, longest first to save short pieces for the last gaps."""
        lengths = reversed(self.lengths[: bisect_right(self.lengths, max_length)])
        return ((length, len(self._items[length])) for length in lengths)


def pack_windows(
    lengths: Iterable[int], capacity: int, max_slack: int
) -> Iterator[tuple[int, int, int, int, int]]:
    """Pack pieces of 1 to ``capacity`` tokens; yield ``(piece, start within piece, length, window, offset)``.

    Each window gets the longest pending piece, then the combination of pieces that best fills the remaining space.
    Another piece is split to fill the window only if more than ``max_slack`` tokens are still free.
    """
    pending, window = _PendingPieces(), 0
    for piece, length in enumerate(lengths):
        pending.put(length, (piece, 0))
    while pending.lengths:
        used = pending.lengths[-1]
        yield *pending.take(used), used, window, 0
        for length, count in solve_subset_sum(
            pending.fitting(capacity - used), capacity - used
        ).items():
            for _ in range(count):
                yield *pending.take(length), length, window, used
                used += length
        if (slack := capacity - used) > max_slack and pending.lengths:
            length = pending.lengths[-1]
            piece, start_in_piece = pending.take(length)
            pending.put(length - slack, (piece, start_in_piece + slack))
            yield piece, start_in_piece, slack, window, used
        window += 1


def _split_into_pieces(
    texts: DataFrame, codec: BytePairCodec, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document and split its ids into pieces of ``capacity`` tokens, plus a shorter one for any remainder."""

    def split_batch(doc_ids: pa.Array, batch: pa.Array) -> dict:
        ids, offsets = codec.encode(batch)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        token_counts = np.diff(offsets)
        piece_counts = -(-token_counts // capacity)
        doc_idx = offsets_to_segment_ids(counts_to_offsets(piece_counts))
        starts = concat_ranges(offsets[:-1], piece_counts, step=capacity)
        return {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts - offsets[doc_idx],
            "doc_tokens": token_counts[doc_idx],
            "ids": to_binary_array(ids, np.append(starts, len(ids))),
        }

    return map_batches(
        texts,
        split_batch,
        "doc_id long, start long, doc_tokens long, ids binary",
        TOKENISER_SLICE_BYTES,
    )


def _pack_shards(shards: DataFrame, capacity: int, max_slack: int) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(_PLACEMENT_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window_count = 0
        for pool in (
            pool for batch in batches for pool in slice_by_bytes(batch, POOL_BYTES)
        ):
            data, byte_offsets = flatten_bytes(pool["ids"])
            placements = sorted(
                pack_windows(
                    (np.diff(byte_offsets) // ID_TYPE.itemsize).tolist(),
                    capacity,
                    max_slack,
                )
            )
            piece, start_in_piece, length, window, offset = np.array(placements).T
            columns = {
                "doc_id": pool["doc_id"].take(piece),
                "start": pool["start"].to_numpy()[piece] + start_in_piece,
                "length": length,
                "doc_tokens": pool["doc_tokens"].take(piece),
                "sequence_id": (pool["shard"][0].as_py() << 32) + window_count + window,
                "offset": offset,
                "ids": to_binary_array(data.view(ID_TYPE), counts_to_offsets(length)),
            }
            window_count += window.max() + 1
            yield to_record_batch(columns, arrow_schema)

    return shards.mapInArrow(pack_partition, _PLACEMENT_SCHEMA)


def pack_documents(
    documents: DataFrame,
    codec: BytePairCodec,
    end_id: int,
    capacity: int = 2048,
    max_slack: int = 8,
) -> DataFrame:
    """Pack each document's tokens, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` within the document's ``doc_tokens``, its ``length``, its
    ``sequence_id``, its ``offset`` in that sequence (pieces are contiguous), and its packed ``ids``. Sequence ids are
    unique but not consecutive. Documents are split at multiples of ``capacity``, and elsewhere only if a window would
    otherwise have more than ``max_slack`` free tokens; set ``max_slack`` to ``capacity`` to disable the extra splits.

    Pieces are shuffled once, by a hash of their content and origin, so a large source or a long document is spread
    across all tasks. Each task packs bounded-size pools in a fixed order, so task retries are deterministic.

    A null or empty text produces only ``end_id``. Every row is packed, even with a null or duplicate ``doc_id``.
    Other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive and max_slack must not be negative")
    text_bytes = (
        coalesce(octet_length(col("text").cast("string")), lit(0)) + ID_TYPE.itemsize
    )
    total_bytes = documents.agg(F.sum(text_bytes)).first()[0] or 1
    num_shards = min(
        math.ceil(total_bytes / SHARD_TEXT_BYTES),
        shuffle_partitions(documents.sparkSession),
    )
    shards = (
        _split_into_pieces(
            ensure_parallelism(select_versioned_texts(documents).drop("version")),
            codec,
            end_id,
            capacity,
        )
        .withColumn("draw", xxhash64("doc_id", "start", "ids"))
        .withColumn("shard", pmod("draw", lit(num_shards)).cast("int"))
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("draw", "doc_id", "start", "doc_tokens")
    )
    return _pack_shards(shards, capacity, max_slack)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its packed ``ids``, unpadded ``length`` and piece ``offsets``.

    Sequences are padded to ``capacity`` unless their length is already a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        *alias_columns(length=F.sum("length"), parts=parts)
    )
    concatenated = aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_length = (
        when(bit_count("length") == 1, col("length")).otherwise(capacity).cast("int")
    )
    padded = rpad(
        concatenated,
        padded_length * ID_TYPE.itemsize,
        lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    return sequences.select(
        "sequence_id", "length", *alias_columns(offsets="parts.offset", ids=padded)
    )
