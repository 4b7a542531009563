"""Connected components using randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node selects a leader: the node with the lowest hash among itself and its neighbours.
The graph is then contracted onto those leaders. An iteration removes a constant fraction of the nodes on average,
so even long chains need only a logarithmic number of progressively cheaper iterations. The first iteration ranks
by node id instead of hash, which immediately contracts any component whose nodes are all adjacent to its smallest
node. Each iteration is materialized to shared storage.
"""

from pyspark.sql import Column, DataFrame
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

from emberlake.scratch import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to another by an edge ``(a, b)``.

    Node ids are 64-bit integers. Each component is labelled with the id of one of its nodes.
    """
    with Scratch(edges.sparkSession, "components") as scratch:
        edges, leader_stack = scratch.keep(_normalize_edges(edges)), []
        while not leader_stack or not edges.isEmpty():
            leaders = scratch.keep(_select_leaders(edges, seed=len(leader_stack)))
            leader_stack.append(leaders)
            edges = scratch.keep(
                _normalize_edges(
                    _relabel_endpoint(
                        _relabel_endpoint(edges, "a", leaders), "b", leaders
                    )
                ).distinct()
            )

        labels = leader_stack.pop()
        while leader_stack:
            leader_labels = labels.select(
                col("node").alias("leader"), col("leader").alias("top")
            )
            joined = leader_stack.pop().join(leader_labels, "leader", "left")
            labels = joined.select("node", coalesce("top", "leader").alias("leader"))
            if leader_stack:
                labels = scratch.keep(labels)
        return materialize(labels.withColumnRenamed("leader", "component"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = (
        least("a", "b").cast("long").alias("a"),
        greatest("a", "b").cast("long").alias("b"),
    )
    return edges.filter("a <> b").select(*endpoints)


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank(node: str) -> Column:
        return xxhash64(lit(seed), node) if seed else col(node)

    min_endpoint = when(rank("a") < rank("b"), col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("leader")
        )
        .groupBy("node")
        .agg(min_by("leader", rank("leader")).alias("leader"))
    )


def _relabel_endpoint(edges: DataFrame, endpoint: str, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.withColumnRenamed("node", endpoint), endpoint)
        .drop(endpoint)
        .withColumnRenamed("leader", endpoint)
    )
