"""Dealer networks: codes that are one business, and dealers that pass cars between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.operators import graphs as gr
from lotpulse.operators import history as hs
from lotpulse.plans import base
from lotpulse.plans.base import DEALERS_SQL, LISTINGS_SQL
from lotpulse.plans.history import DEALER_TRANSFERS_SQL


def dealer_entity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Dealer codes grouped into entities linked by a shared name, phone number or website."""
    listings = base.listings(spark, root).select("dealerCd", "dealerMarketingName")
    dealers = base.dealers(spark, root).select("dealerCd", "phoneNumber", "webSite")
    nodes = (
        listings.select(F.col("dealerCd").alias("node"))
        .unionByName(dealers.select(F.col("dealerCd").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    links = (
        gr.star_links(listings, "dealerCd", "dealerMarketingName")
        .unionByName(gr.star_links(dealers, "dealerCd", "phoneNumber"))
        .unionByName(gr.star_links(dealers, "dealerCd", "webSite"))
    )
    groups = gr.component_sizes(gr.connected_components(nodes, links))
    return groups.select(
        F.col("node").alias("dealerCd"), F.col("component").alias("group_id"), F.col("size").alias("group_size")
    )


def transfer_networks(spark: SparkSession, root: str) -> DataFrame:
    """Dealers connected by car transfers, with their network and transfer counts."""
    transfers = hs.dealer_transfers(hs.car_days(base.listings(spark, root))).select(
        "from_dealerCd", "to_dealerCd"
    )
    links = transfers.select(F.col("from_dealerCd").alias("src"), F.col("to_dealerCd").alias("dst"))
    touching = (
        transfers.select(F.col("from_dealerCd").alias("node"))
        .unionAll(transfers.select(F.col("to_dealerCd").alias("node")))
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("transfers"))
    )
    networks = gr.component_sizes(gr.connected_components(touching.select("node"), links))
    return networks.join(touching, "node").select(
        F.col("node").alias("dealerCd"),
        F.col("component").alias("network_id"),
        F.col("size").alias("network_size"),
        "transfers",
    )


# ---------------------------------------------------------------- reference SQL

DEALER_ENTITY_GROUPS_SQL = f"""
WITH RECURSIVE l AS ({LISTINGS_SQL}), d AS ({DEALERS_SQL}),
nodes AS (SELECT dealerCd AS node FROM l WHERE dealerCd IS NOT NULL
          UNION SELECT dealerCd FROM d WHERE dealerCd IS NOT NULL),
pairs AS (SELECT DISTINCT a.dealerCd AS src, b.dealerCd AS dst FROM l a JOIN l b USING (dealerMarketingName)
          WHERE a.dealerCd IS NOT NULL AND b.dealerCd IS NOT NULL
          UNION SELECT a.dealerCd, b.dealerCd FROM d a JOIN d b USING (phoneNumber)
          UNION SELECT a.dealerCd, b.dealerCd FROM d a JOIN d b USING (webSite)),
reach(node, r) AS (SELECT node, node FROM nodes
                   UNION SELECT reach.node, pairs.dst FROM reach JOIN pairs ON reach.r = pairs.src),
g AS (SELECT node, min(r) AS group_id FROM reach GROUP BY node)
SELECT node AS dealerCd, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM g
"""

TRANSFER_NETWORKS_SQL = f"""
WITH RECURSIVE t AS ({DEALER_TRANSFERS_SQL}),
pairs AS (SELECT from_dealerCd AS src, to_dealerCd AS dst FROM t UNION SELECT to_dealerCd, from_dealerCd FROM t),
touch AS (SELECT node, count(*) AS transfers FROM (SELECT from_dealerCd AS node FROM t
          UNION ALL SELECT to_dealerCd FROM t) GROUP BY node),
reach(node, r) AS (SELECT node, node FROM touch
                   UNION SELECT reach.node, pairs.dst FROM reach JOIN pairs ON reach.r = pairs.src),
g AS (SELECT node, min(r) AS network_id FROM reach GROUP BY node)
SELECT g.node AS dealerCd, network_id, count(*) OVER (PARTITION BY network_id) AS network_size, touch.transfers
FROM g JOIN touch USING (node)
"""
