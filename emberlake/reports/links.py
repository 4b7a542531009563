"""Group incidents that belong to the same event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from emberlake.operators.components import connected_components
from emberlake.operators.hints import with_computed
from emberlake.scratch import Scratch, materialize


def find_linked_groups(records: DataFrame) -> DataFrame:
    """Assign each incident to a connected component of incidents linked by shared dispatch calls.

    ``group_id`` is the component's minimum incident number. Incidents are linked to their call's minimum incident
    rather than pairwise, so even a very large call yields one edge per incident, and unshared calls yield none.
    """
    incidents = with_computed(records, node=col("incident_number").cast("long")).filter(
        "node IS NOT NULL"
    )
    calls = incidents.filter("call_number <> ''")
    with Scratch(records.sparkSession, "links") as scratch:
        node_ranges = calls.groupBy("call_number").agg(
            F.min("node").alias("a"), F.max("node").alias("largest")
        )
        shared_calls = scratch.keep(node_ranges.filter("a < largest").drop("largest"))
        components = connected_components(
            calls.join(shared_calls, "call_number").selectExpr("a", "node AS b")
        )

    groups = components.groupBy("component").agg(
        F.min("node").alias("smallest"), count("*").alias("size")
    )
    return (
        incidents.select("node")
        .distinct()
        .join(components.join(materialize(groups), "component"), "node", "left")
        .selectExpr(
            "int(node) AS incident_number",
            "int(coalesce(smallest, node)) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )
