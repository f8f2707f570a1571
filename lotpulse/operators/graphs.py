"""Connected components over DataFrames, for dealer identity and transfer networks.

Each node starts labelled with itself. Every round takes the smallest label among a
node and its neighbours, then jumps each label to its own label (pointer jumping),
which roughly halves the remaining distance to the component's smallest node. At the
fixed point every node carries the smallest node of its component. Each round is a
pair of joins and a grouped minimum; the labels are checkpointed to the shared folder
so the lineage does not grow with the number of rounds.

Links that come from a shared attribute (a name, a phone number) are turned into a
star around the attribute's smallest node, never into all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotpulse.session import ensure_checkpoint_dir


def star_links(pairs: DataFrame, node: str, attribute: str) -> DataFrame:
    """Links from each node to the smallest node sharing an attribute value with it."""
    distinct = pairs.select(F.col(node).alias("node"), F.col(attribute).alias("value")).where(
        F.col("node").isNotNull() & F.col("value").isNotNull()
    ).distinct()
    hubs = distinct.groupBy("value").agg(F.min("node").alias("hub"))
    return distinct.join(hubs, "value").select(F.col("node").alias("src"), F.col("hub").alias("dst"))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node, ``component`` being the smallest node of its component.

    ``nodes`` has a ``node`` column; ``links`` has ``src`` and ``dst`` columns, read as
    undirected. Link ends that are not among ``nodes`` are added as nodes.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    edges = (
        links.select("src", "dst")
        .unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
        .distinct()
        .checkpoint()
    )
    ends = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node")))
    labels = (
        nodes.select("node")
        .unionByName(ends)
        .where(F.col("node").isNotNull())
        .distinct()
        .select("node", F.col("node").alias("label"))
        .checkpoint()
    )
    # Labels only ever decrease, so this ends.
    while True:
        neighbour = (
            edges.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("nl")), "dst")
            .groupBy("src")
            .agg(F.min("nl").alias("nl"))
        )
        stepped = labels.join(neighbour, labels["node"] == neighbour["src"], "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        parent = stepped.select(F.col("node").alias("p"), F.col("label").alias("pl"))
        jumped = stepped.join(parent, stepped["label"] == parent["p"], "left").select(
            "node", F.least("label", F.coalesce("pl", "label")).alias("label")
        ).checkpoint()
        changed = (
            jumped.join(labels.select("node", F.col("label").alias("old")), "node")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Each node with its component and the component's node count."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component")
