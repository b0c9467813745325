"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from orderlens.operators.joins import lookup_join
from orderlens.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges in columns ``a`` and ``b``, label each non-isolated ``node`` with its component's representative.

    Each iteration contracts every node into the neighbour (itself included) that ranks first in a new random order.
    On average this removes at least a quarter of the nodes for any topology, so even long chains converge quickly.
    Edges of high-degree nodes are aggregated before the shuffle and salted in joins, and each iteration is
    materialized to shared storage.
    """
    mappings = []
    edges = _materialize_edges(edges)
    while not edges.isEmpty():
        hashes = [xxhash64(lit(len(mappings)), endpoint) for endpoint in "ab"]
        candidates = edges.select(
            explode(array("a", "b")).alias("node"),
            when(hashes[0] < hashes[1], col("a")).otherwise(col("b")).alias("label"),
            least(*hashes).alias("draw"),
        )
        mappings.append(
            materialize(
                candidates.groupBy("node").agg(min_by("label", "draw").alias("label"))
            )
        )
        edges = _materialize_edges(
            _relabel(
                _relabel(edges, "a", mappings[-1], edges), "b", mappings[-1], edges
            )
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        labels = materialize(_relabel(mapping, "label", labels, mapping))
    return labels.select("node", "label")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(undirected.where(col("a") != col("b")).distinct())


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Replace the node ids in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("new"))
    joined = lookup_join(df, lookup, column, "left", keys_like)
    return joined.withColumn(column, coalesce("new", column)).drop("new")
