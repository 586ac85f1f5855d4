"""Connected components of a membership graph, by hooking smallest labels and pointer jumping.

Input is a bipartite edge list (node, key): two nodes are linked when they share a key.
Linking each node to its keys instead of to every other member keeps the edge list
linear in the input even when one key is shared by a third of all nodes, where pairing
members would be quadratic.

Every node starts with itself as label.  In each round a node learns the smallest label
among the members of its keys and passes it on to the node that names its old label; then
every node takes over the label of its label.  The second step halves the distance to the
smallest node, so a chain of n links needs about log n rounds.  The loop ends when no label
changes.  Labels are checkpointed every round, so the plan does not grow with the rounds.
Labels and edges grow with the nodes, so they meet in merge joins and are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulake.operators.joins import skew_safe_join
from menulake.workspace import checkpoint_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node of each node's component.

    ``nodes`` has column ``node`` (every node, linked or not); ``edges`` has ``node`` and
    ``key``.  Nodes must be orderable (the smallest one names the component).
    """
    checkpoint_root(nodes.sparkSession)
    e = edges.select("node", "key").distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        per_key = e.join(labels.hint("merge"), "node").groupBy("key").agg(F.min("label").alias("_low"))
        reached = e.join(per_key.hint("merge"), "key").groupBy("node").agg(F.min("_low").alias("_low"))
        lowered = labels.join(reached.hint("merge"), "node", "left").select(
            "node", "label", F.least("label", "_low").alias("_low"))
        hooked = lowered.select("node", "_low").unionByName(lowered.select(F.col("label").alias("node"), "_low"))
        hooked = hooked.groupBy("node").agg(F.min("_low").alias("label")).checkpoint()
        jumps = hooked.select(F.col("node").alias("label"), F.col("label").alias("_next"))
        new = hooked.join(jumps.hint("merge"), "label").select("node", F.least("label", "_next").alias("label")).checkpoint()
        old = labels.withColumnRenamed("label", "_old")
        if new.join(old.hint("merge"), "node").where(F.col("label") != F.col("_old")).isEmpty():
            return new.withColumnRenamed("label", "component")
        labels = new


def component_sizes(components: DataFrame) -> DataFrame:
    """(node, component, size): components with the number of nodes in each."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size")).withColumnRenamed(
        "component", "_c")
    joined = skew_safe_join(components, sizes.hint("merge"), "component", "_c")
    return joined.select("node", "component", "size")
