"""Connected components of an edge table, computed by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from signalmill.functions.columns import alias_columns
from signalmill.operators.skew import skew_join
from signalmill.sources.storage import Store


def map_to_parents(df: DataFrame, column: str, pointers: DataFrame) -> DataFrame:
    """Replace each value of ``column`` that matches a ``node`` in ``pointers`` with that node's ``parent``."""
    parents = pointers.select(*alias_columns(**{column: "node", "_parent": "parent"}))
    return (
        skew_join(df, parents, [column])
        .withColumn(column, coalesce("_parent", column))
        .select(*df.columns)
    )


def resolve_roots(forest: DataFrame, store: Store) -> DataFrame:
    """Set the ``parent`` of every ``node`` to its root. Each iteration doubles the distance a pointer spans."""
    while True:
        updated = store(
            map_to_parents(forest.withColumn("before", col("parent")), "parent", forest)
        )
        forest = updated.select("node", "parent")
        if updated.filter(col("parent") != col("before")).isEmpty():
            return forest


def merge_components(forest: DataFrame, edges: DataFrame, store: Store) -> DataFrame:
    """Merge the trees of a flattened forest along materialized ``(left, right)`` edges between their roots.

    Each iteration hooks every root onto its smallest neighbor with a lower id, then relabels the edges with the new
    roots. The number of roots with edges at least halves every two iterations. High-degree nodes are handled with
    an aggregation and a salted join, so no adjacency list is ever collected.
    """
    while not edges.isEmpty():
        edges_by_node = edges.groupBy(greatest("left", "right").alias("node"))
        new_roots = resolve_roots(
            store(edges_by_node.agg(F.min(least("left", "right")).alias("parent"))),
            store,
        )
        forest = store(
            map_to_parents(forest, "parent", new_roots).unionByName(new_roots)
        )
        relabeled_edges = map_to_parents(
            map_to_parents(edges, "left", new_roots), "right", new_roots
        )
        edges = store(relabeled_edges.filter(col("left") != col("right")).distinct())
    return forest
