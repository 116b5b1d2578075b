"""How a neighbourhood's monthly figures stood over time, as late and correction files restated them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.operators.upsert import latest_per_key

GROUP = ("listing_neighbourhood", "month_year")


def monthly_figures_vintages(staged_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per neighbourhood, month and UTC date on which its listings, booked nights or revenue changed.

    A listing's row of a month holds from the day it lands until a later file
    replaces it. So each delivery adds its own figures on that day and takes
    back those of the row it replaces, and running totals give every state
    without rebuilding it.
    """
    landed = manifest.where("landed_at is not null").select(F.col("path").alias("source_file"), "landed_at")
    rows = staged_rows.where("listing_id is not null").join(landed, "source_file")
    # a date in UTC, whatever the session's time zone
    rows = rows.withColumn("known_on", F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int")))
    daily = latest_per_key(rows, ("listing_id", "month_year", "known_on"), ("landed_at", "source_file"))
    nights = F.lit(30) - F.col("availability_30")
    versions = daily.select(
        "listing_id",
        "known_on",
        "month_year",
        F.struct(
            F.lower("listing_neighbourhood").alias("listing_neighbourhood"),
            F.when(F.col("has_availability") == "t", nights).cast("long").alias("nights"),
            (F.col("price").cast("long") * nights).alias("revenue"),
        ).alias("row"),
    )
    before = F.lag("row").over(Window.partitionBy("listing_id", "month_year").orderBy("known_on"))
    moves = F.array(F.struct(F.lit(1).alias("sign"), F.col("row")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("row")))
    changes = versions.withColumn("before", before).select("month_year", "known_on", F.explode(moves).alias("_m")).where("_m.row is not null")
    changes = changes.select("month_year", "known_on", "_m.sign", "_m.row.*")
    signed = lambda c: F.coalesce(F.sum(F.col(c) * F.col("sign")), F.lit(0))
    known = lambda c: F.sum(F.when(F.col(c).isNotNull(), F.col("sign")).otherwise(0))
    deltas = changes.groupBy(*GROUP, "known_on").agg(
        F.sum("sign").alias("d_rows"), signed("nights").alias("d_nights"), known("nights").alias("d_with_nights"), signed("revenue").alias("d_revenue"), known("revenue").alias("d_with_revenue")
    )
    dates = Window.partitionBy(*GROUP).orderBy("known_on")
    total = lambda c: F.sum(c).over(dates)
    states = deltas.select(
        *GROUP,
        "known_on",
        total("d_rows").alias("listings"),
        F.when(total("d_with_nights") > 0, total("d_nights")).alias("booked_nights"),
        F.when(total("d_with_revenue") > 0, total("d_revenue")).alias("revenue"),
    )
    figures = F.struct("listings", "booked_nights", "revenue")
    empty = F.struct(F.lit(0).cast("long").alias("listings"), F.lit(None).cast("long").alias("booked_nights"), F.lit(None).cast("long").alias("revenue"))
    states = states.withColumn("_before", F.coalesce(F.lag(figures).over(dates), empty)).where(~figures.eqNullSafe(F.col("_before")))
    return states.select(*GROUP, F.row_number().over(dates).alias("version"), "known_on", "listings", "booked_nights", "revenue")
