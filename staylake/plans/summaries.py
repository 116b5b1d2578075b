"""Distinct listings and hosts over any range of months, from small stored summaries of the delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import clean_name, month_ordinal
from staylake.plans.refresh import Warehouse

#: Sketches have 2 to this power registers: 8 KB each, and a standard error of about 1.2 %.
SKETCH_BITS = 13
NAME = "file_summaries"


def file_summaries(staged_rows: DataFrame) -> DataFrame:
    """Rows and sketches of the distinct listings and hosts, per file, month and neighbourhood as delivered."""
    return staged_rows.groupBy("source_file", "month_year", "listing_neighbourhood").agg(
        F.count("*").alias("staged_rows"),
        F.hll_sketch_agg("listing_id", SKETCH_BITS).alias("listings"),
        F.hll_sketch_agg("host_id", SKETCH_BITS).alias("hosts"),
    )


def store_summaries(warehouse: Warehouse, staged_rows: DataFrame, resume: bool = False) -> DataFrame:
    """The stored summaries of all files. With ``resume``, only files without one are read and added."""
    rows = staged_rows
    known = warehouse.read("history", NAME) if resume and warehouse.has("history", NAME) else None
    if known is not None:
        rows = rows.join(known.select("source_file").distinct(), "source_file", "left_anti")
    found = file_summaries(rows)
    warehouse.write("history", NAME, found if known is None else known.unionByName(found))
    return warehouse.read("history", NAME)


def distinct_counts_over_months(summaries: DataFrame) -> DataFrame:
    """Rows, and estimates of distinct listings and hosts, per area and range of months.

    Ranges that begin in the same month extend each other, so every sketch is
    merged once per possible beginning. Areas are cleaned names; null is one.
    """
    labels = summaries.select("month_year", month_ordinal("month_year").alias("o")).distinct().where("o is not null").orderBy("o").collect()
    months = F.array(*[F.struct(F.lit(i).alias("at"), F.lit(r["month_year"]).alias("to_month")) for i, r in enumerate(labels)])
    if not labels:
        months = F.array().cast("array<struct<at:int,to_month:string>>")
    areas = summaries.select("listing_neighbourhood").distinct().withColumn("area", clean_name("listing_neighbourhood"))
    named = summaries.join(areas, summaries["listing_neighbourhood"].eqNullSafe(areas["listing_neighbourhood"])).select("area", "month_year", "staged_rows", "listings", "hosts")
    merged = named.groupBy("area", F.col("month_year").alias("to_month")).agg(
        F.sum("staged_rows").alias("rows"), F.hll_union_agg("listings").alias("listings"), F.hll_union_agg("hosts").alias("hosts")
    )
    grid = areas.select("area").distinct().select("area", F.explode(months).alias("m")).select("area", "m.*")
    on = grid["area"].eqNullSafe(merged["area"]) & (grid["to_month"] == merged["to_month"])
    grid = grid.join(merged, on, "left").select(grid["area"], "at", grid["to_month"], "rows", "listings", "hosts")
    begins = grid.withColumn("begin", F.explode(F.sequence(F.lit(0), "at")))
    so_far = Window.partitionBy("area", "begin").orderBy("at")
    ranges = begins.select(
        "area",
        F.get(months, F.col("begin"))["to_month"].alias("from_month"),
        "to_month",
        F.sum("rows").over(so_far).alias("staged_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("listings").over(so_far)).alias("approx_listings"),
        F.hll_sketch_estimate(F.hll_union_agg("hosts").over(so_far)).alias("approx_hosts"),
    )
    return ranges.where("staged_rows > 0")
