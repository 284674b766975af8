"""Joins beyond plain equi-joins: range lookups, as-of joins and key set comparisons."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    sequence,
    struct,
    xxhash64,
)

from signalmill.functions.columns import ColumnLike, alias_columns, quoted
from signalmill.functions.numeric import int_div
from signalmill.operators.ordered import Measure, OrderedGroups, number_rows
from signalmill.operators.skew import (
    KeyProfile,
    repartition_by_task_size,
    skew_join,
    skew_join_all,
)
from signalmill.runtime import fits_broadcast
from signalmill.sources.storage import materialize, materialize_for_join

# Maximum number of 64-bit words in a key bitmap, which keeps it safe to broadcast.
MAX_BITMAP_WORDS = 2**20
_KEYS_PER_WORD = 8


def left_join_tables(
    rows: DataFrame,
    tables: Iterable[tuple[Sequence[str], DataFrame]],
    row_id: str | None = None,
) -> DataFrame:
    """Left-join dimension or feature tables, given as ``(keys, table)`` pairs, to ``rows``.

    ``row_id`` optionally names the column that identifies each row. A single sample detects hot keys for all joins,
    and tables with the same join keys share a shuffle. Broadcast tables are joined last, so their columns are never
    shuffled; the result still has its columns in the given order.
    """
    tables_by_keys = defaultdict(list)
    for keys, table in tables:
        tables_by_keys[tuple(keys)].append(table)
    profile = KeyProfile(rows, [key for keys in tables_by_keys for key in keys], row_id)
    joined, broadcast_tables = rows, []
    for keys, table_group in tables_by_keys.items():
        large_tables = []
        for table in table_group:
            if fits_broadcast(table):
                broadcast_tables.append((keys, table))
            else:
                large_tables.append(table)
        if large_tables and keys == (row_id,) and not profile.hot_keys(keys):
            joined = repartition_by_task_size(joined, keys, profile.row_counts(keys)[0])
        joined = skew_join_all(joined, large_tables, keys, profile=profile)
    for keys, table in broadcast_tables:
        joined = skew_join(joined, table, keys, profile=profile)
    table_columns = [
        column
        for table_group in tables_by_keys.values()
        for table in table_group
        for column in table.columns
    ]
    return joined.selectExpr(*map(quoted, dict.fromkeys(rows.columns + table_columns)))


def bloom_prefilter(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key may be in a materialised table, using a Bloom filter instead of shuffling them.

    Use it before a join that would shuffle wide rows only to drop most of them. All matching rows are kept, and the
    false positive rate is about 1/8. The bitmap size is capped, so the rate rises beyond several million keys.
    The key must have the same type on both sides.
    """
    num_words = min(table.count() // _KEYS_PER_WORD + 1, MAX_BITMAP_WORDS)
    bit_position = f"pmod(xxhash64({quoted(key)}), {64 * num_words})"
    word_index = expr(f"{bit_position} div 64")
    bit_mask = expr(f"shiftleft(1L, int({bit_position} % 64))")
    bitmap = table.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return rows.join(
        broadcast(bitmap),
        [word_index == col("_word"), bit_mask.bitwiseAND(col("_bits")) != 0],
        "semi",
    )


def cross_join_options(rows: DataFrame, options: DataFrame) -> DataFrame:
    """Cross-join ``rows`` with ``options``, for results with one row per option, such as a score per category.

    The options are numbered, each row is exploded over those numbers within its partition, and an equi-join
    looks up the option. Spark broadcasts the options only if their measured size allows it.
    """
    numbered = materialize(
        number_rows(materialize_for_join(options), [], options.columns, "_option")
    )
    last_index = lit(max(numbered.count() - 1, 0)).cast("long")
    exploded = rows.withColumn(
        "_option", explode(sequence(lit(0).cast("long"), last_index))
    )
    return skew_join(exploded, numbered, ["_option"], "inner").drop("_option")


def range_lookup(
    rows: DataFrame,
    point: str,
    ranges: DataFrame,
    bounds: tuple[str, str],
    tie_breaker: str,
    payload: Sequence[str],
) -> DataFrame:
    """Add the ``payload`` of the narrowest inclusive integer range that contains ``point``, or null if none does.

    Ranges may nest and differ in width by many orders of magnitude. Each is indexed under at most five buckets of
    a size suited to its width (1, 4, 16, ...), and each distinct point probes one bucket per size in use.
    This turns the lookup into an equi-join whose candidates lie within one bucket width of the point. Among ranges
    that cover the same part of a bucket only the narrowest is indexed, so such overlaps add no cost per point.
    """
    lower, upper = map(col, bounds)

    def to_bucket(value: ColumnLike) -> Column:
        return call_function("shiftright", value, col("_bits"))

    bucket_bits = (int_div(length(F.bin(upper - lower)) - 1, 2) * 2).cast("int")
    ranges = ranges.filter(lower <= upper).withColumn("_bits", bucket_bits)
    distinct_bits = lit(
        [row[0] for row in ranges.select("_bits").distinct().collect()]
    ).cast("array<int>")
    clipped_bounds = {
        "_from": greatest(
            lower, call_function("shiftleft", col("_bucket"), col("_bits"))
        ),
        "_to": least(
            upper, call_function("shiftleft", col("_bucket") + 1, col("_bits")) - 1
        ),
    }
    segments = ranges.withColumn(
        "_bucket", explode(sequence(to_bucket(lower), to_bucket(upper)))
    ).withColumns(clipped_bounds)
    narrowest = F.min(
        struct((upper - lower).alias("_width"), tie_breaker, *payload)
    ).alias("_range")
    range_index = segments.groupBy("_bits", "_bucket", *clipped_bounds).agg(narrowest)
    probes = (
        rows.select(point)
        .distinct()
        .withColumn("_bits", explode(distinct_bits))
        .withColumn("_bucket", to_bucket(point))
    )
    matches = probes.join(range_index, ["_bits", "_bucket"]).filter(
        col(point).between(col("_from"), col("_to"))
    )
    best_matches = matches.groupBy(point).agg(
        *[F.min("_range")[column].alias(column) for column in payload]
    )
    return skew_join(rows, materialize(best_matches), [point])


def as_of_aggregate(
    events: DataFrame,
    actions: DataFrame,
    keys: Sequence[str],
    time: str,
    **measures: Measure,
) -> DataFrame:
    """As-of join: add to each event running measures over the strictly earlier actions with the same key.

    Both inputs are unioned and sorted once, so the cost is that of a sort however many actions match an event.
    Measures read action columns, which are null on event rows: ``running_sum`` counts earlier actions and
    ``fill_forward`` takes the latest. Columns present in both inputs can restrict a measure through ``within``.
    Aggregate duplicate action rows beforehand.
    """

    def add_sort_keys(rows: DataFrame, is_action: bool) -> DataFrame:
        return rows.withColumns(
            {"_is_action": lit(is_action), "_tie": xxhash64(*rows.columns)}
        )

    unioned = add_sort_keys(events, False).unionByName(
        add_sort_keys(actions, True), allowMissingColumns=True
    )
    scanned = (
        OrderedGroups.of(unioned, keys, [time, "_is_action", "_tie"])
        .scan(**measures)
        .rows
    )
    return scanned.filter(~col("_is_action")).select(*events.columns, *measures)


def key_overlap(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the distinct key counts ``left_only``, ``in_both`` and ``right_only``."""
    unioned = left.select(*keys, lit(1).alias("_side")).unionByName(
        right.select(*keys, lit(2).alias("_side"))
    )
    side_mask = col("_sides")
    return (
        unioned.groupBy(*keys)
        .agg(bit_or("_side").alias("_sides"))
        .agg(
            *alias_columns(
                left_only=count_if(side_mask == 1),
                in_both=count_if(side_mask == 3),
                right_only=count_if(side_mask == 2),
            )
        )
    )
