"""Running array kernels over text columns in slices of bounded size, and the array helpers that they share."""

import uuid
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalmill.functions.columns import ColumnLike, as_column

# Kernels keep some tens of bytes per byte of text, and run fastest while that fits the processor's cache.
SLICE_BYTES = 2**20

type Columns = Mapping[str, pa.Array | np.ndarray | list]
type Kernel = Callable[..., Columns]


def whole_text(text: ColumnLike = "text") -> Column:
    """A text as the operators read it: null is empty, and bytes that are not UTF-8 become U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def select_versioned_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and whole ``text``, with a ``version`` that tells apart different texts under one id."""
    texts = documents.select(col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.select("doc_id", xxhash64("text").alias("version"), "text")


def temp_column_name() -> str:
    """A column name that no table has."""
    return f"_{uuid.uuid4().int}"


def slice_by_bytes(
    batch: pa.Array | pa.RecordBatch, limit: int
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Consecutive slices of at most ``limit`` bytes; a longer row makes a slice of its own."""
    if len(batch) > 1 and batch.nbytes > limit:
        yield from slice_by_bytes(batch.slice(0, len(batch) // 2), limit)
        yield from slice_by_bytes(batch.slice(len(batch) // 2), limit)
    elif len(batch):
        yield batch


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """The named columns in the order and the types of a schema."""
    chosen = [columns[name] for name in schema.names]
    arrays = [
        values if isinstance(values, pa.Array) else pa.array(values)
        for values in chosen
    ]
    return pa.record_batch(
        [array.cast(field.type) for array, field in zip(arrays, schema)], schema=schema
    )


def with_kernel_columns(
    rows: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: ColumnLike,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``kernel`` computes from ``inputs``, replacing any columns of the same names.

    Only the inputs travel to Python, and nothing is shuffled.
    """
    fields = StructType.fromDDL(schema)
    layout = to_arrow_schema(fields)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slice_by_bytes(batch, slice_bytes):
                yield to_record_batch(kernel(*part.flatten()), layout).to_struct_array()

    arguments = struct(
        *[as_column(value).alias(f"_{place}") for place, value in enumerate(inputs)]
    )
    result = temp_column_name()
    # A later filter cannot be pushed below a generator, where it would run the kernel a second time.
    rows = rows.select(
        "*", explode(F.array(arrow_udf(run, fields)(arguments))).alias(result)
    )
    return rows.withColumns({name: col(result)[name] for name in fields.names}).drop(
        result
    )


def map_batches(
    rows: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """The rows, however many, that ``kernel`` makes of all columns of ``rows``. Nothing is shuffled."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_bytes(batch, slice_bytes):
                yield to_record_batch(kernel(*part.columns), layout)

    return rows.mapInArrow(run, schema)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The joined bytes of strings or binaries, and the ``len(values) + 1`` bounds between them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of an array between consecutive bounds, as binaries that share its memory."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The joined items of lists, and the bounds between the lists. A null list is empty."""
    return lists.flatten(), counts_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(items: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The inverse of :func:`items_of`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items)


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive stretches of the given lengths begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For every item, the number of the stretch that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """``counts[i]`` numbers from each ``starts[i]`` on, joined."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - step * bounds[:-1], counts) + np.arange(
        0, step * bounds[-1], step
    )


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each stretch of ``values``; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, dtype)
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=dtype)
    return sums


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the half-open spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def find_runs(marked: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the longest runs of marked places that cross none of the bounds."""
    joined = np.zeros(len(marked) + 1, bool)
    joined[1:-1] = marked[1:] & marked[:-1]
    joined[bounds] = False
    return (
        np.flatnonzero(marked & ~joined[:-1]),
        np.flatnonzero(marked & ~joined[1:]) + 1,
    )
