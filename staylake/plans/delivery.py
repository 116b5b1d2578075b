"""Delivery audits: which files landed when, what they fed, and how their lines fared."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import NULL_TOKENS, month_ordinal
from staylake.functions.dates import utc_moment
from staylake.plans.staging import typed_listing_rows
from staylake.sources.routing import route_files
from staylake.sources.tables import RAW_LISTING_FIELDS


def new_files_since(manifest: DataFrame, since: str = "2020-11-01 00:00:00", until: str = "2020-12-31 00:00:00") -> DataFrame:
    """Files landed in (since, until], with the raw table each feeds; late files count by landing time."""
    lo = utc_moment(since)
    hi = utc_moment(until)
    picked = manifest.where((F.col("landed_at") > lo) & (F.col("landed_at") <= hi))
    routed = route_files(picked).select("file_id", "raw_table")
    return picked.select("file_id", "path", "landed_at").join(routed, "file_id", "left")


def listing_files(manifest: DataFrame) -> DataFrame:
    """Landed listing files with their month and its calendar position."""
    routed = route_files(manifest).where(F.col("raw_table") == "listings").select("file_id", "month_year")
    files = manifest.select("file_id", "path", "landed_at").join(routed, "file_id")
    return files.withColumn("_o", month_ordinal("month_year"))


def file_load_audit(raw_listings: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per listing file: landing time, month, lines delivered, staged and quarantined, and lateness.

    A file is late when it landed after the first file of some later month.
    Line counts are aggregated per file before meeting the manifest.
    """
    files = listing_files(manifest)
    per_month = files.groupBy("_o").agg(F.min("landed_at").alias("_first"))
    later = Window.orderBy(F.col("_o").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_month = per_month.withColumn("_first_later", F.min("_first").over(later))
    counts = (
        typed_listing_rows(raw_listings)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("_valid")).alias("staged_lines"))
    )
    out = files.join(F.broadcast(per_month.select("_o", "_first_later")), "_o", "left").join(
        counts, files["path"] == counts["source_file"], "left"
    )
    lines = F.coalesce(F.col("lines"), F.lit(0))
    staged = F.coalesce(F.col("staged_lines"), F.lit(0))
    return out.select(
        "file_id",
        "path",
        "landed_at",
        "month_year",
        lines.cast("long").alias("lines"),
        staged.cast("long").alias("staged_lines"),
        (lines - staged).cast("long").alias("quarantined_lines"),
        F.coalesce(F.col("landed_at") > F.col("_first_later"), F.lit(False)).alias("late"),
    )


def on_time_monthly_counts(staged_rows: DataFrame, manifest: DataFrame, deadline_days: int = 14) -> DataFrame:
    """Staged lines per month that arrived by the month's deadline (first landing + 14 days) or after it."""
    files = listing_files(manifest)
    deadline = files.groupBy("month_year").agg((F.min("landed_at") + F.expr(f"INTERVAL {deadline_days} DAYS")).alias("deadline"))
    per_file = staged_rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"))
    f = files.join(per_file, files["path"] == per_file["source_file"], "inner").join(deadline, "month_year")
    late = F.col("landed_at") > F.col("deadline")
    return f.groupBy("month_year", "deadline").agg(
        F.sum(F.when(~late, F.col("_rows")).otherwise(0)).cast("long").alias("on_time_rows"),
        F.sum(F.when(late, F.col("_rows")).otherwise(0)).cast("long").alias("late_rows"),
        F.count_if(late).alias("late_files"),
    )


NULL_KINDS = ("null",) + NULL_TOKENS


def null_token_profile(raw_listings: DataFrame) -> DataFrame:
    """Per raw field and missing-value kind (a real null or one of the tokens): how many lines use it.

    One aggregate row holds all field x kind counts, then is unpivoted, so zero
    counts are kept and the lines are read once.
    """
    aggs = []
    for f in RAW_LISTING_FIELDS:
        for i, kind in enumerate(NULL_KINDS):
            cond = F.col(f).isNull() if kind == "null" else F.col(f) == F.lit(kind)
            aggs.append(F.count_if(cond).alias(f"{f}__{i}"))
    wide = raw_listings.agg(*aggs)
    cells = [
        F.struct(F.lit(f).alias("column_name"), F.lit(kind).alias("kind"), F.col(f"{f}__{i}").alias("rows"))
        for f in RAW_LISTING_FIELDS
        for i, kind in enumerate(NULL_KINDS)
    ]
    return wide.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*")
