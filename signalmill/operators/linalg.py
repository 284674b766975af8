"""Linear algebra on tables of vectors. Spark partitions the work into bounded-size tiles and NumPy computes each one."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    sequence,
    sort_array,
    struct,
)

from signalmill.functions.columns import (
    ColumnLike,
    as_column,
    alias_columns,
    to_sql_double,
)
from signalmill.functions.hashing import random_below
from signalmill.operators.reshape import explode_tokens
from signalmill.runtime import parallelism
from signalmill.sources.storage import materialize

TILE_ENTRIES = 2_000_000
TILE_FLOATS = 16_000_000
# Entry limit for a tile that streams its entries instead of holding them in memory.
STREAMED_ENTRIES = 32_000_000
MAX_TILE_TASKS = 50_000
# Vectors up to this width are multiplied faster in the JVM than they can be sent to NumPy.
MAX_NARROW_WIDTH = 32
_FLOATS_PER_BATCH = 2**19
_SIGNS_PER_BATCH = 2**15


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        vectors.flatten()
        .to_numpy()
        .astype(dtype, copy=False)
        .reshape(len(vectors), width)
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def random_bits(ids: np.ndarray, width: int) -> np.ndarray:
    """Generate ``width`` deterministic pseudorandom 64-bit integers per id with the SplitMix64 finaliser.

    The high bits have the best statistical quality.
    """
    state = ids.astype(np.uint64)[:, None] + np.arange(
        1, width + 1, dtype=np.uint64
    ) * np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    return state


def random_signs(ids: np.ndarray, width: int) -> np.ndarray:
    """Generate ``width`` deterministic pseudorandom signs (+1 or -1) per id."""
    return (random_bits(ids, width) >> np.uint64(63)).astype(np.float32) * 2 - 1


def top_k_per_group(
    groups: np.ndarray, keys: np.ndarray, tie_breakers: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` entries with the smallest keys in each group."""
    order = np.lexsort((tie_breakers, keys, groups))
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < k
    ]


def batch_runs_by_length(
    starts: np.ndarray, lengths: np.ndarray, floats_per_row: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of equal-length runs of rows, each as the run indices and a matrix of their row indices.

    A single stacked matrix product can then process a whole batch. ``floats_per_row`` is used to limit the batch size.
    """
    order = np.argsort(lengths, kind="stable")
    for same_length_runs in (
        np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1)
        if len(order)
        else []
    ):
        length = lengths[same_length_runs[0]]
        batch_size = max(1, _FLOATS_PER_BATCH // (length * floats_per_row))
        for runs in np.split(
            same_length_runs, range(batch_size, len(same_length_runs), batch_size)
        ):
            yield runs, starts[runs, None] + np.arange(length)


def apply_to_tiles(
    left: DataFrame,
    right: DataFrame,
    tile: Column,
    num_tiles: int,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by tile and run ``kernel`` on each; ``tile`` is a row's zero-based tile id on either side.

    Tiles are assigned to partitions by id. Hash partitioning would give some tasks several tiles and others none, and
    adaptive execution coalesces by size in bytes, which would put many small but compute-heavy tiles into one task.
    """
    num_partitions = max(1, min(num_tiles, MAX_TILE_TASKS))
    left, right = (
        side.toDF(*side.columns)
        .withColumn("_tile", tile.cast("int"))
        .repartitionById(num_partitions, "_tile")
        .groupBy("_tile")
        for side in (left, right)
    )
    return left.cogroup(right).applyInArrow(kernel, schema)


def gram_matrix(rows: DataFrame, column: ColumnLike, width: int) -> np.ndarray:
    """Compute ``X.T @ X`` for a vector column. Each task sums its own rows, and only the final matrix is collected."""
    if width <= MAX_NARROW_WIDTH:
        sums = expr(
            f"array({', '.join(f'sum(double(col) * vector[{j}])' for j in range(width))})"
        )
        exploded = rows.select(as_column(column).alias("vector")).selectExpr(
            "vector", "posexplode_outer(vector)"
        )
        gram_rows = dict(exploded.groupBy("pos").agg(sums).collect())
        return np.array([gram_rows.get(row, [0.0] * width) for row in range(width)])

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            matrix = to_matrix(batch.column(0), width)
            gram += matrix.T @ matrix
        yield pa.record_batch(
            {"cell": np.arange(gram.size, dtype=np.int32), "value": gram.ravel()}
        )

    cells = (
        rows.select(column)
        .mapInArrow(compute_partial_gram, "cell int, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    gram = np.zeros(width * width)
    gram[cells.column(0).to_numpy()] = cells.column(1).to_numpy()
    return gram.reshape(width, width)


def principal_axes(
    gram: np.ndarray, count: int, tolerance: float = 1e-12
) -> tuple[np.ndarray, np.ndarray]:
    """Given ``X.T @ X``, return up to ``count`` top singular values of X and their right singular vectors as columns.

    Components beyond the rank of the matrix are dropped. Each vector's largest-magnitude entry is made positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.flatnonzero(eigenvalues > max(eigenvalues[-1], 0) * tolerance)[
        ::-1
    ][:count]
    eigenvectors = eigenvectors[:, top_indices]
    max_abs_rows = np.abs(eigenvectors).round(12).argmax(axis=0)
    return np.sqrt(eigenvalues[top_indices]), eigenvectors * np.sign(
        eigenvectors[max_abs_rows, np.arange(len(top_indices))]
    )


def project(column: str, matrix: np.ndarray) -> Column:
    """Multiply a column of wide vectors by a small matrix, one batch at a time, returning single-precision vectors."""

    @arrow_udf("array<float>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return to_vectors((to_matrix(vectors, len(matrix)) @ matrix).astype(np.float32))

    return multiply(column)


def svd_features(
    rows: DataFrame, key: str, column: str, width: int, count: int
) -> DataFrame:
    """Project each uncentred vector onto the top singular vectors, as ``(key, component, singular_value, value)``."""
    rows = materialize(rows.select(key, column))
    singular_values, axes = principal_axes(gram_matrix(rows, column, width), count)
    dot_products = [
        " + ".join(
            f"{column}[{j}] * {to_sql_double(weight)}" for j, weight in enumerate(axis)
        )
        for axis in axes.T
    ]
    projected = rows.selectExpr(
        key, f"cast(array({', '.join(dot_products)}) as array<double>) as {column}"
    )
    singular_value = get(
        lit(singular_values.tolist()).cast("array<double>"), "component"
    )
    exploded = explode_tokens(projected, [key], column, "value").withColumnRenamed(
        "at", "component"
    )
    return exploded.select(
        key, "component", singular_value.alias("singular_value"), "value"
    )


_PRODUCT_SCHEMA = "id bigint, weight double, vector array<float>"


def _weighted_sums(
    rows: np.ndarray,
    vector_indices: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
) -> tuple:
    """Return the distinct row ids and the weighted sum of each row's vectors, independent of input order."""
    order = np.lexsort((vector_indices, rows))
    return _presorted_weighted_sums(
        rows[order], vector_indices[order], weights[order], vectors
    )


def _presorted_weighted_sums(
    rows: np.ndarray,
    vector_indices: np.ndarray,
    weights: np.ndarray,
    vectors: np.ndarray,
) -> tuple:
    """Compute :func:`_weighted_sums` without sorting; each row's entries must be contiguous."""
    ids, starts, lengths = np.unique(rows, return_index=True, return_counts=True)
    sums = np.empty((len(ids), vectors.shape[1]), np.float32)
    for runs, entry_indices in batch_runs_by_length(starts, lengths, vectors.shape[1]):
        sums[runs] = (
            weights[entry_indices][:, None] @ vectors[vector_indices[entry_indices]]
        )[:, 0]
    return ids, sums


def _build_product_table(
    rows: np.ndarray, weights: np.ndarray, ids: np.ndarray, sums: np.ndarray
) -> pa.Table:
    row_weights = np.bincount(np.searchsorted(ids, rows), weights, len(ids)).astype(
        np.float64
    )
    return pa.table({"id": ids, "weight": row_weights, "vector": to_vectors(sums)})


def _multiply_streamed_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Multiply one tile, buffering only the vectors. These have null ``cols`` and must precede the matrix rows."""
    # A bytearray grows in place, whereas concatenating the batches would hold all vectors in memory twice.
    id_chunks = []
    vector_buffer = bytearray()
    index = None
    for batch in batches:
        if vector_count := batch["cols"].null_count:
            id_chunks.append(batch["id"][:vector_count].to_numpy().copy())
            vector_buffer += batch["numbers"][:vector_count].flatten().to_numpy().data
        batch = batch.slice(vector_count)
        if len(batch) and id_chunks:
            index = pd.Index(np.concatenate(id_chunks))
            id_chunks = []
            vectors = np.frombuffer(vector_buffer, np.float32).reshape(len(index), -1)
            unique_positions = np.flatnonzero(~index.duplicated())
            index = index[unique_positions]
        if len(batch) and index is not None:
            vector_indices = index.get_indexer(batch["cols"].flatten().to_numpy())
            matched = vector_indices >= 0
            rows = (
                batch["id"]
                .to_numpy()
                .repeat(batch["cols"].value_lengths().to_numpy())[matched]
            )
            weights = batch["numbers"].flatten().to_numpy()[matched]
            vector_indices = unique_positions[vector_indices[matched]]
            table = _build_product_table(
                rows,
                weights,
                *_presorted_weighted_sums(rows, vector_indices, weights, vectors),
            )
            yield from table.append_column(
                "tile", pa.repeat(batch["tile"][0], len(table))
            ).to_batches()


def _multiply_by_random_signs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Multiply entries sorted by row by the :func:`random_signs` of their columns, generated in small chunks."""
    pending = None
    chunk_size = max(1, _SIGNS_PER_BATCH // width)
    for batch in filter(len, batches):
        rows, cols, weights = (
            batch[name].to_numpy() for name in ("row", "col", "weight")
        )
        ids, row_indices = np.unique(rows, return_inverse=True)
        sums = np.zeros((len(ids), width))
        row_weights = np.bincount(row_indices, weights)
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            chunk_rows = np.arange(row_indices[chunk][0], row_indices[chunk][-1] + 1)
            sums[chunk_rows] += (
                (row_indices[chunk] == chunk_rows[:, None]) * weights[chunk]
            ) @ random_signs(cols[chunk], width)
        if pending is not None and pending[0][0] == ids[0]:
            row_weights[0] += pending[1][0]
            sums[0] += pending[2][0]
        elif pending is not None:
            ids, row_weights, sums = map(
                np.concatenate, zip(pending, (ids, row_weights, sums))
            )
        # Carry over the last row, since its entries may continue in the next batch.
        pending = ids[-1:], row_weights[-1:], sums[-1:]
        yield from _build_product_table(
            ids[:-1], row_weights[:-1], ids[:-1], sums[:-1].astype(np.float32)
        ).to_batches()
    if pending is not None:
        yield from _build_product_table(
            pending[0], pending[1], pending[0], pending[2].astype(np.float32)
        ).to_batches()


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix of ``(row, col, weight)`` entries with bigint ids, for multiplication by tables of vectors."""

    entries: DataFrame
    entry_count: int
    row_count: int
    _packed: dict[int, DataFrame] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def of(cls, entries: DataFrame) -> "SparseMatrix":
        """Materialise and count the entries, and estimate the number of rows."""
        entries = materialize(
            entries.selectExpr(
                "bigint(row) as row", "bigint(col) as col", "float(weight) as weight"
            )
        )
        return cls(
            entries, *entries.agg(F.count("*"), approx_count_distinct("row")).first()
        )

    def transposed(self, column_count: int) -> "SparseMatrix":
        """Return the transpose, given the approximate number of columns."""
        transposed_entries = self.entries.selectExpr(
            "col as row", "row as col", "weight"
        )
        return SparseMatrix(transposed_entries, self.entry_count, column_count)

    def times(self, vectors: DataFrame, vector_count: int, width: int) -> DataFrame:
        """Multiply by ``(id, vector)`` rows, returning ``(id, weight, vector)`` for every row with a matching vector.

        ``weight`` is the sum of the entries that matched a vector. Rows are hashed into blocks and the vectors are
        replicated to each block, so neither side is broadcast. Vectors that do not fit in one tile are split as well.
        """
        if vector_count * width > TILE_FLOATS:
            return self._times_in_slices(vectors, vector_count, width)
        min_tiles = max(
            parallelism(vectors.sparkSession), self.entry_count / TILE_ENTRIES
        )
        row_blocks = math.ceil(max(min_tiles, self.row_count * width / TILE_FLOATS))
        entries = self.entries.withColumn(
            "row_block", random_below(row_blocks, "rows", "row")
        )

        def multiply_tile(tile: pa.Table, vector_block: pa.Table) -> pa.Table:
            vector_block = vector_block.sort_by("id")
            ids = vector_block["id"].to_numpy()
            rows, cols, weights = (
                tile[name].to_numpy() for name in ("row", "col", "weight")
            )
            vector_indices = np.searchsorted(ids, cols)
            matched = vector_indices < len(ids)
            matched[matched] = ids[vector_indices[matched]] == cols[matched]
            rows = rows[matched]
            vector_indices = vector_indices[matched]
            weights = weights[matched]
            sums = _weighted_sums(
                rows,
                vector_indices,
                weights,
                to_matrix(vector_block["vector"], width, np.float32),
            )
            return _build_product_table(rows, weights, *sums)

        replicated = self._copies(vectors, vector_count, row_blocks)
        return apply_to_tiles(
            entries,
            replicated,
            col("row_block"),
            row_blocks,
            multiply_tile,
            _PRODUCT_SCHEMA,
        )

    def times_signs(self, ids: DataFrame, count: int, width: int) -> DataFrame:
        """Apply :meth:`times` to the :func:`random_signs` of ``ids``, whose ``count`` rows must cover every column id.

        Signs depend only on the id. If they do not fit in one tile, each task generates the ones it needs, which
        avoids shuffling them.
        """
        if count * width <= TILE_FLOATS:

            @arrow_udf("array<float>")
            def generate_signs(id_batch: pa.Array) -> pa.Array:
                return to_vectors(random_signs(id_batch.to_numpy(), width))

            return self.times(
                ids.select("id", generate_signs("id").alias("vector")), count, width
            )
        num_partitions = max(
            parallelism(ids.sparkSession), math.ceil(self.entry_count / TILE_ENTRIES)
        )
        sorted_entries = self.entries.repartition(
            min(num_partitions, MAX_TILE_TASKS), "row"
        ).sortWithinPartitions("row", "col")
        return sorted_entries.mapInArrow(
            lambda batches: _multiply_by_random_signs(batches, width), _PRODUCT_SCHEMA
        )

    def _copies(
        self, vectors: DataFrame, vector_count: int, row_blocks: int
    ) -> DataFrame:
        """Replicate each vector across the row blocks, as ``(id, vector, row_block)``.

        If the matrix has few entries, a vector is only replicated to the blocks that reference it.
        """
        if vector_count * row_blocks <= self.entry_count:
            block_ids = explode(sequence(lit(0).cast("long"), lit(row_blocks - 1)))
            return vectors.select("id", "vector", block_ids.alias("row_block"))
        referenced = self.entries.select(
            *alias_columns(id="col", row_block=random_below(row_blocks, "rows", "row"))
        ).distinct()
        return vectors.select("id", "vector").join(referenced, "id")

    def _cuts(self, vector_count: int, width: int, cores: int) -> tuple[int, int, int]:
        """Choose the slice width, column block count and row block count that minimise shuffle volume.

        Each slice costs a copy of the entries, each column block a partial result, and each row block a copy of
        the vectors. A tile does not buffer results, so it has room for ``2 * TILE_FLOATS`` vector values.
        """

        def evaluate_layout(slice_width: int) -> tuple[int, int, int, int]:
            num_slices = math.ceil(width / slice_width)
            col_blocks = math.ceil(vector_count * slice_width / (2 * TILE_FLOATS))
            row_blocks = math.ceil(
                max(cores / num_slices, self.entry_count / STREAMED_ENTRIES)
                / col_blocks
            )
            shuffled_rows = (
                min(rows, self.entry_count)
                for rows in (self.row_count * col_blocks, vector_count * row_blocks)
            )
            return (
                3 * self.entry_count * num_slices + width * sum(shuffled_rows),
                slice_width,
                col_blocks,
                row_blocks,
            )

        return min(map(evaluate_layout, range(1, width + 1)))[1:]

    def _rows(self, col_blocks: int) -> DataFrame:
        """Pack each row's entries per column block as ``(id, col_block, cols, numbers)``, cached across products."""
        if col_blocks not in self._packed:
            blocked = self.entries.withColumn(
                "col_block", random_below(col_blocks, "cols", "col")
            )
            num_partitions = max(
                parallelism(blocked.sparkSession),
                math.ceil(self.entry_count / TILE_ENTRIES),
            )
            grouped = blocked.repartition(
                min(num_partitions, MAX_TILE_TASKS), "row", "col_block"
            ).groupBy("row", "col_block")
            packed = grouped.agg(
                sort_array(collect_list(struct("col", "weight"))).alias("own")
            )
            output_columns = alias_columns(
                id="row", cols="own.col", numbers="own.weight"
            )
            self._packed[col_blocks] = materialize(
                packed.select("col_block", *output_columns)
            )
        return self._packed[col_blocks]

    def _times_in_slices(
        self, vectors: DataFrame, vector_count: int, width: int
    ) -> DataFrame:
        """Compute :meth:`times` tiled by row block, column block and slice of the vector dimensions.

        A tile fits many more narrow slices than whole vectors, so far fewer blocks are needed. A dense row is
        distributed across all column blocks.
        """
        cores = parallelism(vectors.sparkSession)
        slice_width, col_blocks, row_blocks = self._cuts(vector_count, width, cores)
        num_slices = math.ceil(width / slice_width)
        slice_ids = explode(sequence(lit(0), lit(num_slices - 1)))
        tile = (
            (col("row_block") * col_blocks + col("col_block")) * num_slices
            + col("slice")
        ).cast("int")
        rows = self._rows(col_blocks).withColumn(
            "row_block", random_below(row_blocks, "rows", "id")
        )
        rows = rows.withColumn("slice", slice_ids).select(
            "id", "cols", "numbers", tile.alias("tile")
        )
        vector_slices = (
            self._copies(
                vectors.withColumn("vector", col("vector").cast("array<float>")),
                vector_count,
                row_blocks,
            )
            .withColumn("col_block", random_below(col_blocks, "cols", "id"))
            .withColumn("slice", slice_ids)
            .select(
                "id",
                *alias_columns(
                    numbers=F.slice(
                        "vector", col("slice") * slice_width + 1, slice_width
                    ),
                    tile=tile,
                ),
            )
        )
        partial_products = (
            rows.unionByName(vector_slices, allowMissingColumns=True)
            .repartitionById(row_blocks * col_blocks * num_slices, "tile")
            .sortWithinPartitions(col("cols").isNotNull())
            .mapInArrow(_multiply_streamed_tile, f"{_PRODUCT_SCHEMA}, tile int")
        )

        def sum_partial_products(block: pa.Table) -> pa.Table:
            ids, row_indices = np.unique(block["id"].to_numpy(), return_inverse=True)
            tile_offsets = block["tile"].to_numpy() % (col_blocks * num_slices)
            sums = np.zeros((len(ids), width))
            partials = block["vector"].combine_chunks()
            order = tile_offsets.argsort()
            for indices in np.split(
                order, np.flatnonzero(np.diff(tile_offsets[order])) + 1
            ):
                start = tile_offsets[indices[0]] % num_slices * slice_width
                sums[row_indices[indices], start : start + slice_width] += to_matrix(
                    partials.take(indices), min(slice_width, width - start)
                )
            weights = block["weight"].to_numpy() * (tile_offsets % num_slices == 0)
            return _build_product_table(
                ids[row_indices[order]], weights[order], ids, sums.astype(np.float32)
            )

        total_floats = self.row_count * col_blocks * width
        num_partitions = min(
            max(cores, math.ceil(2 * total_floats / TILE_FLOATS)), MAX_TILE_TASKS
        )
        # Summing makes several in-memory copies of a block, so split each partition into many small blocks.
        num_blocks = num_partitions * (
            total_floats // (num_partitions * _FLOATS_PER_BATCH) + 1
        )
        blocked = partial_products.withColumn(
            "block", random_below(num_blocks, "sums", "id").cast("int")
        )
        grouped = blocked.repartitionById(num_partitions, "block").groupBy("block")
        return grouped.applyInArrow(sum_partial_products, _PRODUCT_SCHEMA)
