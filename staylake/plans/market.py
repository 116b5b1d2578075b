"""Market analyses over the resolved snapshot and the staged rows.

Group-level statistics use combining aggregates (``percentile`` keeps one
counter per distinct value, ``percentile_approx`` a bounded sketch), so a
skewed neighbourhood is reduced map-side before any shuffle. Ranks and
top-k lists are computed over per-value or per-entity aggregates, never by
sorting raw rows of a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import correlation, dmy_date, month_ordinal, safe_ratio
from staylake.operators.ranking import join_on_groups, rank_desc_by_value

AREA_MONTH = ("listing_neighbourhood", "month_year")
ROOM_TYPES = (
    ("entire_home_share", "Entire home/apt"),
    ("private_room_share", "Private room"),
    ("shared_room_share", "Shared room"),
    ("hotel_room_share", "Hotel room"),
)


def _active() -> Column:
    return F.col("has_availability") == "t"


def _nights() -> Column:
    return F.lit(30) - F.col("availability_30")


def _area(rows: DataFrame) -> DataFrame:
    return rows.withColumn("listing_neighbourhood", F.lower("listing_neighbourhood"))


def active_prices(snapshot: DataFrame) -> DataFrame:
    """Active rows with a price, neighbourhood lower-cased."""
    return _area(snapshot).where(_active() & F.col("price").isNotNull())


def price_percentiles_by_area(snapshot: DataFrame) -> DataFrame:
    """Exact 10/25/50/75/90th price percentiles of active listings per neighbourhood and month."""
    qs = [0.10, 0.25, 0.50, 0.75, 0.90]
    out = active_prices(snapshot).groupBy(*AREA_MONTH).agg(
        F.count(F.lit(1)).alias("n"), F.percentile("price", qs).alias("_p")
    )
    return out.select(*AREA_MONTH, "n", *[F.col("_p")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(qs)])


def price_outliers(snapshot: DataFrame) -> DataFrame:
    """Active listings priced outside the group's interquartile fences (1.5 x IQR)."""
    rows = active_prices(snapshot)
    quart = rows.groupBy(*AREA_MONTH).agg(F.percentile("price", [0.25, 0.75]).alias("_q"))
    quart = quart.select(*AREA_MONTH, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))
    j = join_on_groups(rows, quart, AREA_MONTH)
    iqr = F.col("q3") - F.col("q1")
    direction = F.when(F.col("price") > F.col("q3") + 1.5 * iqr, "high").when(F.col("price") < F.col("q1") - 1.5 * iqr, "low")
    j = j.withColumn("direction", direction).where(F.col("direction").isNotNull())
    return j.select("listing_id", "month_year", "listing_neighbourhood", "price", "q1", "q3", "direction")


def price_rank_within_area(snapshot: DataFrame) -> DataFrame:
    """Competition rank of every active listing's price within its neighbourhood and month."""
    ranked = rank_desc_by_value(active_prices(snapshot), AREA_MONTH, "price")
    pct = F.when(F.col("_n") > 1, (F.col("_rank") - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return ranked.select(
        "listing_id",
        "month_year",
        "listing_neighbourhood",
        "price",
        F.col("_rank").cast("int").alias("price_rank"),
        pct.cast("double").alias("price_percent_rank"),
    )


def approx_price_quantiles(snapshot: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of active prices, rank error about n / accuracy."""
    out = active_prices(snapshot).groupBy(*AREA_MONTH).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_p")
    )
    return out.select(*AREA_MONTH, "n", F.col("_p")[0].alias("approx_p50"), F.col("_p")[1].alias("approx_p90"))


def approx_distinct_listings_by_area(staged: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct listings (HyperLogLog++) and exact row counts per neighbourhood and month."""
    return _area(staged).groupBy(*AREA_MONTH).agg(
        F.approx_count_distinct("listing_id", rsd).alias("approx_listings"), F.count(F.lit(1)).alias("exact_rows")
    )


def review_score_histogram(snapshot: DataFrame) -> DataFrame:
    """Rated listings per month in rating bands of ten, with each band's share of the month."""
    rows = snapshot.where(F.col("review_scores_rating").isNotNull())
    band = (F.floor(F.col("review_scores_rating") / 10) * 10).cast("long")
    out = rows.groupBy("month_year", band.alias("band_start")).agg(F.count(F.lit(1)).alias("listings"))
    total = F.sum("listings").over(Window.partitionBy("month_year"))
    return out.withColumn("share", F.col("listings") / total)


SUBSCORES = ("accuracy", "cleanliness", "checkin", "communication", "value")


def review_subscore_correlation(snapshot: DataFrame) -> DataFrame:
    """Pearson correlation of each review sub-score with the overall rating, per month."""
    rating = F.col("review_scores_rating").cast("double")
    scores = [correlation(rating, F.col(f"review_scores_{s}").cast("double")).alias(f"corr_{s}") for s in SUBSCORES]
    return snapshot.groupBy("month_year").agg(F.count("review_scores_rating").alias("rated"), *scores)


def room_type_mix_by_area(snapshot: DataFrame) -> DataFrame:
    """Share of each room type among listings per neighbourhood and month, as one wide row."""
    rt = F.col("room_type")
    aggs = [F.count(F.lit(1)).alias("listings")]
    aggs += [F.count_if(rt == v).alias(f"_{name}") for name, v in ROOM_TYPES]
    out = _area(snapshot).groupBy(*AREA_MONTH).agg(*aggs)
    known = sum((F.col(f"_{name}") for name, _ in ROOM_TYPES), F.lit(0))
    return out.select(
        *AREA_MONTH,
        "listings",
        *[(F.col(f"_{name}") / F.col("listings")).alias(name) for name, _ in ROOM_TYPES],
        ((F.col("listings") - known) / F.col("listings")).alias("other_share"),
    )


def revenue_rollup_area_room(snapshot: DataFrame) -> DataFrame:
    """Revenue by month, neighbourhood and room type with subtotals and a grand total.

    The finest level is aggregated first; the rollup then runs over those few
    rows, so grouping sets never multiply the listing rows.
    """
    rev = F.col("price") * _nights()
    base = _area(snapshot).where(rev.isNotNull()).groupBy("month_year", "listing_neighbourhood", "room_type").agg(
        F.sum(rev).alias("revenue"), F.count(F.lit(1)).alias("listing_months")
    )
    rolled = base.rollup("month_year", "listing_neighbourhood", "room_type").agg(
        F.sum("revenue").alias("revenue"), F.sum("listing_months").alias("listing_months"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(
        level.cast("int").alias("grouping_level"),
        "month_year",
        "listing_neighbourhood",
        "room_type",
        F.col("revenue").cast("long").alias("revenue"),
        F.col("listing_months").cast("long").alias("listing_months"),
    )


def top_hosts_by_revenue(snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts with the highest active revenue per month; ties at the boundary are all kept.

    The rank filter lets Spark keep only each partition's top candidates per
    month before the shuffle (window group limit).
    """
    rev = F.col("price") * _nights()
    rows = snapshot.where(_active() & F.col("host_id").isNotNull() & rev.isNotNull())
    per_host = rows.groupBy("month_year", "host_id").agg(
        F.sum(rev).alias("revenue"), F.count_distinct("listing_id").alias("listings")
    )
    w = Window.partitionBy("month_year").orderBy(F.col("revenue").desc())
    ranked = per_host.withColumn("revenue_rank", F.rank().over(w)).where(F.col("revenue_rank") <= k)
    return ranked.select("month_year", "host_id", "revenue", "listings", F.col("revenue_rank").cast("int").alias("revenue_rank"))


def top_neighbourhoods_by_revenue(revenue: DataFrame, k: int = 5) -> DataFrame:
    """The k neighbourhoods with the highest all-rows revenue per month, with the share of the month."""
    rows = revenue.where(F.col("listing_neighbourhood").isNotNull() & F.col("rev").isNotNull())
    rows = rows.withColumn("share", F.col("rev") / F.sum("rev").over(Window.partitionBy("month_year")))
    w = Window.partitionBy("month_year").orderBy(F.col("rev").desc())
    ranked = rows.withColumn("revenue_rank", F.rank().over(w)).where(F.col("revenue_rank") <= k)
    return ranked.select("month_year", "listing_neighbourhood", "rev", F.col("revenue_rank").cast("int").alias("revenue_rank"), "share")


def rolling_revenue_three_months(revenue: DataFrame) -> DataFrame:
    """Revenue of each neighbourhood-month and of the window of it and the two calendar months before."""
    rows = revenue.where(F.col("listing_neighbourhood").isNotNull())
    rows = rows.select("listing_neighbourhood", "month_year", F.coalesce(F.col("rev"), F.lit(0)).cast("long").alias("rev"))
    rows = rows.withColumn("_o", month_ordinal("month_year"))
    w = Window.partitionBy("listing_neighbourhood").orderBy("_o").rangeBetween(-2, 0)
    return rows.select(
        "listing_neighbourhood",
        "month_year",
        "rev",
        F.sum("rev").over(w).cast("long").alias("rev_3m"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_in_window"),
    )


def cumulative_stays_by_area(stays: DataFrame) -> DataFrame:
    """Running total of booked nights per neighbourhood over its months in calendar order."""
    rows = stays.where(F.col("listing_neighbourhood").isNotNull())
    rows = rows.select(
        "listing_neighbourhood", "month_year", F.coalesce(F.col("total_number_of_stays"), F.lit(0)).cast("long").alias("total_number_of_stays")
    ).withColumn("_o", month_ordinal("month_year"))
    w = Window.partitionBy("listing_neighbourhood").orderBy("_o").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(
        "listing_neighbourhood", "month_year", "total_number_of_stays", F.sum("total_number_of_stays").over(w).cast("long").alias("cumulative_stays")
    )


def occupancy_by_room_type(snapshot: DataFrame) -> DataFrame:
    """Booked share of the next 30 nights of active listings per room type and month."""
    a = F.col("availability_30")
    rows = snapshot.where(_active() & a.between(0, 30))
    out = rows.groupBy("room_type", "month_year").agg(F.count(F.lit(1)).alias("listings"), F.sum(_nights()).alias("booked_nights"))
    return out.withColumn("occupancy", F.col("booked_nights") / (F.col("listings") * 30))


def price_per_guest(snapshot: DataFrame) -> DataFrame:
    """Mean and median nightly price per guest by room type, capacity and month."""
    rows = snapshot.where(_active() & F.col("price").isNotNull() & (F.col("accommodates") > 0))
    ppg = F.col("price") / F.col("accommodates")
    return rows.groupBy("room_type", "accommodates", "month_year").agg(
        F.count(F.lit(1)).alias("listings"), F.avg(ppg).alias("mean_price_per_guest"), F.median(ppg).alias("median_price_per_guest")
    )


PORTFOLIO_BANDS = (("1", 1, 1), ("2-5", 2, 5), ("6-20", 6, 20), ("21-100", 21, 100), ("101+", 101, None))


def host_portfolio_size(staged: DataFrame) -> DataFrame:
    """Hosts and listings per month by portfolio size band, with each band's share of listings."""
    per_host = staged.where(F.col("host_id").isNotNull()).groupBy("month_year", "host_id").agg(
        F.count_distinct("listing_id").alias("_p")
    )
    band = F.lit(None).cast("string")
    for name, lo, hi in reversed(PORTFOLIO_BANDS):
        cond = F.col("_p") >= lo if hi is None else F.col("_p").between(lo, hi)
        band = F.when(cond, F.lit(name)).otherwise(band)
    out = per_host.withColumn("portfolio_band", band).where(F.col("portfolio_band").isNotNull())
    out = out.groupBy("month_year", "portfolio_band").agg(F.count(F.lit(1)).alias("hosts"), F.sum("_p").cast("long").alias("listings"))
    return out.withColumn("share_of_listings", F.col("listings") / F.sum("listings").over(Window.partitionBy("month_year")))


def host_tenure_cohorts(snapshot: DataFrame) -> DataFrame:
    """Hosts, listings and active listings per month by the year the host joined."""
    rows = snapshot.where(F.col("host_id").isNotNull())
    year = F.year(dmy_date("host_since")).cast("int")
    out = rows.groupBy(year.alias("since_year"), "month_year").agg(
        F.count_distinct("host_id").alias("hosts"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct(F.when(_active(), F.col("listing_id"))).alias("active_listings"),
    )
    return out.withColumn("active_share", safe_ratio(F.col("active_listings"), F.col("listings")))


def monthly_market_summary(staged: DataFrame) -> DataFrame:
    """Lines, listings, hosts, active listings, median active price and booked nights per month."""
    active = _active()
    return staged.groupBy("month_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct("host_id").alias("hosts"),
        F.count_distinct(F.when(active, F.col("listing_id"))).alias("active_listings"),
        F.median(F.when(active, F.col("price"))).alias("median_active_price"),
        F.sum(F.when(active, _nights())).alias("booked_nights"),
    )


def stratified_listing_sample(snapshot: DataFrame, fraction: float = 0.1, seed: int = 42, buckets: int = 4096) -> DataFrame:
    """Exactly ceil(fraction x n) random rows of every (neighbourhood, month) stratum, with weights n / k.

    Each row gets a seeded hash as its random key, and a stratum keeps its k
    smallest keys. The k-th key is found from per-bucket counts of the key
    range, so only the rows of one boundary bucket per stratum are ever ranked
    together; no stratum is sorted whole in one task. Same seed and input give
    the same sample.
    """
    rows = _area(snapshot).withColumn("_key", F.xxhash64(F.lit(seed), F.col("listing_id"), F.col("month_year")))
    rows = rows.withColumn("_bucket", F.floor((F.col("_key").cast("double") + 2.0**63) / (2.0**64) * buckets).cast("int"))
    counts = rows.groupBy(*AREA_MONTH, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*AREA_MONTH)
    counts = counts.withColumn("_n", F.sum("_c").over(w))
    counts = counts.withColumn("_k", F.ceil(F.col("_n") * F.lit(fraction) - F.lit(1e-9)).cast("long"))
    counts = counts.withColumn("_before", F.coalesce(F.sum("_c").over(w.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    counts = counts.where(F.col("_before") < F.col("_k"))
    j = join_on_groups(rows, counts, list(AREA_MONTH) + ["_bucket"])
    inner = Window.partitionBy(*AREA_MONTH, "_bucket").orderBy("_key", "listing_id")
    j = j.withColumn("_pos", F.col("_before") + F.row_number().over(inner)).where(F.col("_pos") <= F.col("_k"))
    return j.select(
        "listing_id", "month_year", "listing_neighbourhood", "price", "has_availability", (F.col("_n") / F.col("_k")).alias("weight")
    )
