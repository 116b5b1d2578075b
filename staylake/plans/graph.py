"""Hosts linked through the listings they have held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.operators.components import connected_components


def host_listing_components(staged: DataFrame) -> DataFrame:
    """Hosts in connected components of two or more hosts, linked by listings held by both."""
    edges = staged.where(F.col("host_id").isNotNull() & F.col("listing_id").isNotNull()).select("host_id", "listing_id").distinct()
    comp = connected_components(edges, "host_id", "listing_id")
    sizes = comp.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    listings = edges.join(comp, "host_id").groupBy("component_id").agg(F.count_distinct("listing_id").alias("listings"))
    out = comp.join(sizes, "component_id").join(listings, "component_id").where(F.col("component_size") >= 2)
    return out.select("host_id", "component_id", "component_size", "listings")
