"""Connected components of a graph held as a table of edges.

The edge table is rewritten until every component is a star around its
smallest id. Each round does two steps: every node hands its larger neighbours
to the smallest id it knows, then every node hands its smaller neighbours to
the smallest of them. Distances to the smallest id shrink by a constant factor
per round, so long chains take rounds in proportion to the logarithm of their
length. Nodes, edges and labels stay in tables: nothing is collected, and a
component of any size is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertwell.session import state_root

ROWS_PER_TASK = 200_000


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def _link_larger(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest id among itself and its neighbours."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _smallest_neighbour(both).select("u", F.least("u", "low").alias("low"))
    return both.join(low, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them; edges point down."""
    low = _smallest_neighbour(edges)
    moved = edges.join(low, "u").where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(low.select("u", F.col("low").alias("v"))).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every node that is not the smallest of its component.

    ``edges`` has two columns of one ordered type, in any direction, with
    repeats and self-links allowed; edges with a null end are ignored. A node
    missing from the result is its own component's smallest id. Both steps of
    a round are written to the shared checkpoint folder, so a lost executor
    costs a step's partitions at most, and in as many parts as their rows need.
    """
    state_root(edges.sparkSession)
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    links = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first()
        if state == seen or state[0] == 0:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component"))
        seen = state
        parts = 1 + state[0] // ROWS_PER_TASK
        larger = _link_larger(links.coalesce(parts)).coalesce(parts).checkpoint()
        links = _link_smaller(larger).coalesce(parts).checkpoint()
