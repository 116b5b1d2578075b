"""Listing and host history across the monthly snapshots.

``latest_listing_snapshot`` resolves repeated deliveries into one row per
listing and month; the other jobs read it (or the staged rows) and follow each
listing or host through the months in calendar order. Windows only ever run
per listing or per host after rows are reduced to one per month, so no window
partition grows beyond the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import dmy_date, month_ordinal
from staylake.operators.frequent import most_frequent
from staylake.operators.upsert import upsert_latest

SNAPSHOT_KEYS = ("listing_id", "month_year")
HOST_ATTRIBUTES = ("host_name", "host_since", "host_superhost", "host_neighbourhood")


def _ord(col: str = "month_year") -> Column:
    return month_ordinal(col)


def latest_listing_snapshot(staged_rows: DataFrame, manifest: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One row per (listing, month): the version from the file landed last (ties: greater path).

    ``staged_rows`` are staged rows with ``source_file``; rows without a listing
    id are left out. Passing the existing snapshot as ``current`` merges new
    deliveries into it; the result does not depend on the order files are merged.
    """
    landed = manifest.select(F.col("path").alias("source_file"), "landed_at")
    rows = staged_rows.where(F.col("listing_id").isNotNull()).join(landed, "source_file", "left")
    cols = [
        "listing_id",
        "month_year",
        "host_id",
        "host_name",
        "host_since",
        "host_superhost",
        "host_neighbourhood",
        "listing_neighbourhood",
        "property_type",
        "room_type",
        "accommodates",
        "price",
        "has_availability",
        "availability_30",
        "number_of_reviews",
        "review_scores_rating",
        "review_scores_accuracy",
        "review_scores_cleanliness",
        "review_scores_checkin",
        "review_scores_communication",
        "review_scores_value",
        "source_file",
        "landed_at",
    ]
    return upsert_latest(current, rows.select(*cols), SNAPSHOT_KEYS, ("landed_at", "source_file"))


def listing_month_duplicates(staged_rows: DataFrame) -> DataFrame:
    """(listing, month) pairs delivered more than once, with distinct versions and files."""
    rows = staged_rows.where(F.col("listing_id").isNotNull())
    version = F.struct(*[F.col(c) for c in rows.columns if c != "source_file"])
    out = rows.groupBy(*SNAPSHOT_KEYS).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(version).alias("distinct_versions"),
        F.count_distinct("source_file").alias("file_count"),
    )
    return out.where(F.col("row_count") > 1)


def listing_current_state(snapshot: DataFrame, landing: bool = False) -> DataFrame:
    """The latest known attributes of every listing, with first and last month seen.

    With ``landing``, also when the newest file with the listing landed (``landed_at``).
    """
    marks = ["landed_at"] if landing else []
    attrs = [
        "host_id",
        "listing_neighbourhood",
        "property_type",
        "room_type",
        "accommodates",
        "price",
        "has_availability",
        "number_of_reviews",
        "review_scores_rating",
    ]
    rows = snapshot.withColumn("_o", _ord())
    out = rows.groupBy("listing_id").agg(
        F.min_by("month_year", "_o").alias("first_month"),
        F.max_by("month_year", "_o").alias("last_month"),
        F.count(F.lit(1)).alias("months_present"),
        F.count_if(F.col("has_availability") == "t").alias("active_months"),
        F.max_by(F.struct(*attrs), "_o").alias("_last"),
        *[F.max(c).alias(c) for c in marks],
    )
    return out.select(
        "listing_id",
        "first_month",
        "last_month",
        "months_present",
        "active_months",
        *[F.lower(F.col(f"_last.{a}")).alias(a) if a == "listing_neighbourhood" else F.col(f"_last.{a}").alias(a) for a in attrs],
        *marks,
    )


def host_month_attributes(snapshot: DataFrame) -> DataFrame:
    """Per host and month: each host attribute's most frequent value that month, and distinct listings."""
    rows = snapshot.where(F.col("host_id").isNotNull())
    attrs = most_frequent(rows, ("host_id", "month_year"), HOST_ATTRIBUTES)
    listings = rows.groupBy("host_id", "month_year").agg(F.count_distinct("listing_id").alias("listings"))
    return attrs.join(listings, ["host_id", "month_year"], "inner")


def host_current_dim(snapshot: DataFrame) -> DataFrame:
    """One row per host with the attributes of their latest calendar month."""
    return latest_host_months(host_month_attributes(snapshot))


def latest_host_months(host_months: DataFrame) -> DataFrame:
    """The host dimension of :func:`host_current_dim`, from the rows of :func:`host_month_attributes`."""
    per_month = host_months.withColumn("_o", _ord())
    latest = per_month.groupBy("host_id").agg(F.max_by(F.struct(*per_month.columns), "_o").alias("_r"))

    def r(c: str) -> Column:
        return F.col(f"_r.{c}")

    return latest.select(
        "host_id",
        r("host_name").alias("host_name"),
        dmy_date(r("host_since")).alias("host_since"),
        r("host_superhost").alias("host_superhost"),
        F.lower(r("host_neighbourhood")).alias("host_neighbourhood"),
        r("month_year").alias("last_month"),
        r("listings").alias("listings"),
    )


def _changed(cols: list[str]) -> Column:
    """True when any column differs from the previous row's value, nulls equal."""
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(c).eqNullSafe(F.col(f"_prev_{c}"))
    return out


def host_scd2_history(snapshot: DataFrame) -> DataFrame:
    """Host versions: one per run of unchanged attributes over the host's months, with validity months."""
    return host_versions(host_month_attributes(snapshot))


def host_versions(host_months: DataFrame) -> DataFrame:
    """The host history of :func:`host_scd2_history`, from the rows of :func:`host_month_attributes`."""
    per_month = host_months.withColumn("host_neighbourhood", F.lower("host_neighbourhood")).withColumn("_o", _ord())
    w = Window.partitionBy("host_id").orderBy("_o")
    attrs = list(HOST_ATTRIBUTES)
    marked = per_month.select("*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in attrs], F.lag("_o").over(w).alias("_prev_o"))
    marked = marked.withColumn("_new", F.col("_prev_o").isNull() | _changed(attrs))
    versioned = marked.withColumn("version", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = versioned.groupBy("host_id", "version").agg(
        F.min_by("month_year", "_o").alias("valid_from"),
        F.max_by("month_year", "_o").alias("valid_to"),
        *[F.first(c).alias(c) for c in attrs],
    )
    last = Window.partitionBy("host_id")
    out = out.withColumn("is_current", F.col("version") == F.max("version").over(last))
    return out.select(
        "host_id",
        F.col("version").cast("int").alias("version"),
        "valid_from",
        "valid_to",
        "is_current",
        *attrs,
    )


def merge_host_month(history: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Merge one month of listing rows into a host history, closing the versions that changed.

    ``history`` has the columns of :func:`host_scd2_history`; ``snapshot`` holds
    a single month, not earlier than any in the history. ``change`` tells what
    became of each version: 'extended' to the new month, 'closed', 'opened' or
    'kept'. Merging the same month again leaves the history as it is.
    """
    return merge_host_versions(history, host_month_attributes(snapshot))


def merge_host_versions(history: DataFrame, host_months: DataFrame) -> DataFrame:
    """Merge one month, as :func:`merge_host_month` does, from its rows of :func:`host_month_attributes`."""
    attrs = list(HOST_ATTRIBUTES)
    month = host_months.withColumn("host_neighbourhood", F.lower("host_neighbourhood"))
    month = month.select("host_id", F.col("month_year").alias("_month"), F.struct(*attrs).alias("_new"))
    current = history.where("is_current").select("host_id", "version", "is_current", F.struct(*attrs).alias("_old"))
    met = month.join(current, "host_id", "left").withColumn("_same", F.col("_old").eqNullSafe(F.col("_new")) & F.col("version").isNotNull())
    kept = history.select("host_id", "version", "valid_from", "valid_to", "is_current", *attrs).join(
        met.where("version is not null").select("host_id", F.lit(True).alias("is_current"), "_month", "_same"), ["host_id", "is_current"], "left"
    )
    old = kept.select(
        "host_id",
        "version",
        "valid_from",
        F.when(F.col("_same"), F.col("_month")).otherwise(F.col("valid_to")).alias("valid_to"),
        (F.col("is_current") & F.coalesce("_same", F.lit(True))).alias("is_current"),
        *attrs,
        F.when(F.col("_same"), "extended").when(~F.col("_same"), "closed").otherwise("kept").alias("change"),
    )
    opened = met.where("not _same").select(
        "host_id",
        (F.coalesce("version", F.lit(0)) + 1).alias("version"),
        F.col("_month").alias("valid_from"),
        F.col("_month").alias("valid_to"),
        F.lit(True).alias("is_current"),
        "_new.*",
        F.lit("opened").alias("change"),
    )
    return old.unionByName(opened)


def differing_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that one table holds more often than the other, over the columns of ``right``; each table is read once."""
    columns = right.columns
    sides = left.select(*columns, F.lit(1).alias("_more")).unionByName(right.withColumn("_more", F.lit(-1)))
    return sides.groupBy(*columns).agg(F.sum("_more").alias("_more")).where("_more <> 0")


def listing_price_history(snapshot: DataFrame) -> DataFrame:
    """Runs of present months (gaps ignored) with an unchanged price per listing; null equals null."""
    rows = snapshot.select("listing_id", "month_year", "price").withColumn("_o", _ord())
    w = Window.partitionBy("listing_id").orderBy("_o")
    rows = rows.withColumn("_prev_o", F.lag("_o").over(w)).withColumn("_prev_price", F.lag("price").over(w))
    rows = rows.withColumn("_new", F.col("_prev_o").isNull() | ~F.col("price").eqNullSafe(F.col("_prev_price")))
    rows = rows.withColumn("run_no", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = rows.groupBy("listing_id", "run_no").agg(
        F.first("price").alias("price"),
        F.min_by("month_year", "_o").alias("from_month"),
        F.max_by("month_year", "_o").alias("to_month"),
        F.count(F.lit(1)).alias("months"),
    )
    return out.select("listing_id", F.col("run_no").cast("int").alias("run_no"), "price", "from_month", "to_month", "months")


def listing_price_changes(snapshot: DataFrame) -> DataFrame:
    """Month-over-month price changes per listing with the percent change; gaps skipped."""
    rows = snapshot.select("listing_id", "month_year", "price").withColumn("_o", _ord())
    w = Window.partitionBy("listing_id").orderBy("_o")
    rows = rows.select("*", F.lag("month_year").over(w).alias("previous_month"), F.lag("price").over(w).alias("previous_price"))
    rows = rows.where(F.col("price").isNotNull() & F.col("previous_price").isNotNull() & (F.col("price") != F.col("previous_price")))
    pct = F.when(F.col("previous_price") != 0, (F.col("price") - F.col("previous_price")) * 100.0 / F.col("previous_price"))
    return rows.select("listing_id", "month_year", "previous_month", "previous_price", "price", pct.alias("change_pct"))


def host_listing_transfers(snapshot: DataFrame) -> DataFrame:
    """Listings whose host differs from the host of their previous present month."""
    rows = snapshot.select("listing_id", "month_year", "host_id").withColumn("_o", _ord())
    w = Window.partitionBy("listing_id").orderBy("_o")
    rows = rows.select("*", F.lag("month_year").over(w).alias("previous_month"), F.lag("host_id").over(w).alias("previous_host_id"))
    rows = rows.where(F.col("host_id").isNotNull() & F.col("previous_host_id").isNotNull() & (F.col("host_id") != F.col("previous_host_id")))
    return rows.select("listing_id", "month_year", "previous_month", "previous_host_id", "host_id")


def _month_ranks(listing_months: DataFrame) -> DataFrame:
    """Position of each month label present, in calendar order (one row per month, so tiny)."""
    months = listing_months.select("month_year").distinct().withColumn("_o", _ord())
    return months.withColumn("_rank", F.dense_rank().over(Window.orderBy("_o")))


def _presence(staged: DataFrame) -> DataFrame:
    """Distinct (listing, month) pairs of staged rows with a listing id, with the month's calendar rank."""
    present = staged.where(F.col("listing_id").isNotNull()).select("listing_id", "month_year").distinct()
    return present.join(F.broadcast(_month_ranks(present)), "month_year")


def listing_churn_by_month(staged: DataFrame) -> DataFrame:
    """Listings present, new, returning after a gap, and departed since the previous month."""
    p = _presence(staged)
    w = Window.partitionBy("listing_id").orderBy("_rank")
    p = p.select("*", F.lag("_rank").over(w).alias("_prev"), F.lead("_rank").over(w).alias("_next"))
    per_month = p.groupBy("month_year", "_rank").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("_prev").isNull()).alias("new_listings"),
        F.count_if(F.col("_prev") < F.col("_rank") - 1).alias("returning_listings"),
        F.count_if(F.col("_next").isNull() | (F.col("_next") > F.col("_rank") + 1)).alias("_leaving"),
    )
    prev = per_month.select((F.col("_rank") + 1).alias("_rank"), F.col("_leaving").alias("departed_listings"))
    out = per_month.join(prev, "_rank", "left")
    return out.select(
        "month_year",
        "listings",
        "new_listings",
        "returning_listings",
        F.coalesce(F.col("departed_listings"), F.lit(0)).cast("long").alias("departed_listings"),
    )


def listing_gaps(staged: DataFrame) -> DataFrame:
    """Listings absent from at least one data month between their first and last appearance."""
    p = _presence(staged)
    out = p.groupBy("listing_id").agg(
        F.min_by("month_year", "_rank").alias("first_month"),
        F.max_by("month_year", "_rank").alias("last_month"),
        F.count(F.lit(1)).alias("months_present"),
        (F.max("_rank") - F.min("_rank") + 1 - F.count(F.lit(1))).cast("long").alias("missing_months"),
    )
    return out.where(F.col("missing_months") > 0)


def listing_lifetime(staged: DataFrame) -> DataFrame:
    """First and last month, months present and active, and distinct hosts per listing."""
    rows = staged.where(F.col("listing_id").isNotNull()).withColumn("_o", _ord())
    return rows.groupBy("listing_id").agg(
        F.min_by("month_year", "_o").alias("first_month"),
        F.max_by("month_year", "_o").alias("last_month"),
        F.count_distinct("month_year").alias("months_present"),
        F.count_distinct(F.when(F.col("has_availability") == "t", F.col("month_year"))).alias("active_months"),
        F.count_distinct("host_id").alias("hosts"),
    )


def superhost_transitions(snapshot: DataFrame) -> DataFrame:
    """Host months whose majority superhost flag differs from the host's previous flagged month."""
    rows = snapshot.where(F.col("host_id").isNotNull())
    flags = rows.groupBy("host_id", "month_year").agg(
        F.count_if(F.col("host_superhost") == "t").alias("_t"),
        F.count_if(F.col("host_superhost") == "f").alias("_f"),
    )
    flag = F.when(F.col("_t") > F.col("_f"), F.lit("t")).when(F.col("_f") > 0, F.lit("f"))
    flags = flags.withColumn("flag", flag).where(F.col("flag").isNotNull()).withColumn("_o", _ord())
    w = Window.partitionBy("host_id").orderBy("_o")
    flags = flags.select("*", F.lag("month_year").over(w).alias("previous_month"), F.lag("flag").over(w).alias("previous_flag"))
    out = flags.where(F.col("previous_flag").isNotNull() & (F.col("previous_flag") != F.col("flag")))
    return out.select("host_id", "month_year", "previous_month", "previous_flag", "flag", (F.col("flag") == "t").alias("gained"))
