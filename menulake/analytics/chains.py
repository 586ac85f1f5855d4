"""Restaurant chains: listing ids linked by a shared name or a shared URL, transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from menulake.operators.components import component_sizes, connected_components


def _usable(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "NULL")


def chain_clusters(listings: DataFrame) -> DataFrame:
    """(id, chain_id, chain_size): chain_id is the smallest id of the id's component."""
    nodes = listings.select(F.col("id").alias("node")).where(F.col("node").isNotNull()).distinct()
    edges = (
        listings.where(_usable("name")).select(F.col("id").alias("node"),
                                               F.concat(F.lit("n:"), F.col("name")).alias("key"))
        .unionByName(listings.where(_usable("url")).select(F.col("id").alias("node"),
                                                             F.concat(F.lit("u:"), F.col("url")).alias("key")))
        .where(F.col("node").isNotNull())
    )
    comps = component_sizes(connected_components(nodes, edges))
    return comps.select(F.col("node").alias("id"), F.col("component").alias("chain_id"),
                        F.col("size").alias("chain_size"))


# Reference SQL (DuckDB) over the view ``restaurant_info``: transitive closure of shared keys.
CHAIN_CLUSTERS_SQL = """
WITH RECURSIVE edges AS (
  SELECT id AS node, 'n:' || name AS key FROM restaurant_info WHERE name IS NOT NULL AND name <> 'NULL' AND id IS NOT NULL
  UNION SELECT id, 'u:' || url FROM restaurant_info WHERE url IS NOT NULL AND url <> 'NULL' AND id IS NOT NULL),
links AS (SELECT DISTINCT a.node AS src, b.node AS dst FROM edges a JOIN edges b ON a.key = b.key
          UNION SELECT DISTINCT id, id FROM restaurant_info WHERE id IS NOT NULL),
reach(src, dst) AS (SELECT src, dst FROM links UNION SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src)
SELECT src AS id, min(dst) AS chain_id, CAST(count(DISTINCT dst) AS BIGINT) AS chain_size FROM reach GROUP BY src"""
