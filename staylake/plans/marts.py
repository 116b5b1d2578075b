"""The monthly marts and the intermediate tables they are assembled from.

Every mart is written once with a ``keys`` argument: ``AREA`` gives the
neighbourhood tables (mart 1) and ``PROPERTY`` the property tables (mart 2).

The host/price tables are defined over the join fact -> listing -> host, where
the host dimension has one row per staged row and so repeats each listing row
once per row of its host, and the fact repeats it once per fact row of its
listing. Materialising that join is quadratic in rows per host (one agency
holds a tenth of all rows). The repeats only act as weights, so they are
counted instead: each listing row counts ``w = fact rows of its listing x host
rows of its host``, and means and medians are weighted by ``w``. Minima, maxima
and distinct counts do not depend on repeats.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import percent_change_text, round_ratio, safe_ratio

AREA = ("listing_neighbourhood",)
PROPERTY = ("property_type", "room_type", "accommodates")

SENTINEL = "0"  # the value counted for a joined host row that is not a superhost

PRICE_COLUMNS = (
    "true_min_price_active_listings",
    "true_max_price_active_listings",
    "true_avg_price_active_listings",
    "true_median_price_active_listings",
)


def _active() -> Column:
    return F.col("has_availability") == "t"


def _nights() -> Column:
    return F.lit(30) - F.col("availability_30")


# ---------------------------------------------------------------------------
# Listings, hosts and prices over the fact -> listing -> host join


def listing_fact_weights(fact: DataFrame) -> DataFrame:
    """Fact rows per listing id (``_fact_id``): how often the fact join repeats each row of that listing."""
    return fact.groupBy(F.col("listing_id").alias("_fact_id")).agg(F.count(F.lit(1)).alias("_fact_rows"))


def host_row_weights(hosting: DataFrame) -> DataFrame:
    """Per host id: its host-dimension rows, and whether any is flagged superhost or not."""
    flag = F.col("host_superhost")
    return (
        hosting.where(F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(
            F.count(F.lit(1)).alias("_host_rows"),
            F.bool_or(flag == "t").alias("_any_super"),
            F.bool_or(flag.isNull() | (flag != "t")).alias("_any_other"),
        )
    )


def weighted_host_prices(fact: DataFrame, listing: DataFrame, hosting: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The fact -> listing -> host join, as distinct host, active price and rating per (keys, month) with a repeat count ``_w``.

    Rows are counted per host, price and rating before they meet the host
    table. One host may hold a large part of all rows, but it has only so many
    prices and ratings, so its rows never gather in one task. Fact rows without
    a listing id match no listing row and fall under null keys, as the left
    join has it.
    """
    rows = listing_fact_weights(fact).join(listing.where(F.col("listing_id").isNotNull()).withColumnRenamed("listing_id", "_listing"), F.col("_fact_id") == F.col("_listing"), "left")
    active = _active()
    counted = rows.groupBy(
        *keys, "month_year", "host_id", F.when(active, F.col("price")).alias("_price"), F.when(active, F.col("review_scores_rating")).alias("_rating")
    ).agg(F.sum("_fact_rows").alias("_repeats"))
    joined = counted.join(host_row_weights(hosting), "host_id", "left")
    return joined.withColumn("_w", F.col("_repeats") * F.coalesce(F.col("_host_rows"), F.lit(1)))


def _exact(c: Column) -> Column:
    # weights grow with a host's rows, so their products can outgrow 64 bits
    return c.cast("decimal(19,0)")


def _weighted_mean(value: Column, weight: Column) -> Column:
    keep = value.isNotNull()
    total = F.sum(F.when(keep, _exact(value) * _exact(weight)))
    return total.cast("double") / F.sum(F.when(keep, _exact(weight))).cast("double")


def _host_and_price_figures(rows: DataFrame, group: tuple[str, ...]) -> DataFrame:
    """Distinct hosts and weighted price statistics per group, from the rows of :func:`weighted_host_prices`.

    Each row counts once for its host and once for its price. Hosts and prices
    are summed up on their own first, so the median sees one row per price and
    no row is kept for a host and a price together.
    """
    matched, any_super, w = F.col("_host_rows").isNotNull(), F.coalesce("_any_super", F.lit(False)), F.col("_w")
    rated = F.when(F.col("_rating").isNotNull(), _exact(w))
    of_host = {
        "_host": F.col("host_id"),
        "_matched": matched,
        "_super": any_super,
        "_other": ~matched | F.col("_any_other"),
        "_zero": any_super & (F.col("host_id") == SENTINEL),
    }
    of_price = {"_price": F.col("_price"), "_w": w, "_ratings": _exact(F.col("_rating")) * rated, "_rated": rated}
    types = rows.select(*[c.alias(n) for n, c in (of_host | of_price).items()]).schema

    def part(values: dict[str, Column]) -> Column:
        return F.struct(*[values.get(t.name, F.lit(None)).cast(t.dataType).alias(t.name) for t in types])

    parts = rows.select(*group, F.inline(F.array(part(of_host), part(of_price))))
    sums = [F.sum(c).alias(c) for c in ("_w", "_ratings", "_rated")]
    flags = [F.bool_or(c).alias(c) for c in ("_other", "_zero")]
    hosts = parts.groupBy(*group, "_host", "_price").agg(F.bool_or("_matched").alias("_matched"), F.bool_or("_super").alias("_super"), *flags, *sums)
    prices = hosts.groupBy(*group, "_price").agg(F.count_if("_matched").alias("_hosts"), F.count_if("_super").alias("_supers"), *flags, *sums)
    price = F.col("_price")
    return prices.groupBy(*group).agg(
        F.sum("_hosts").alias("total_distinct_hosts"),
        F.sum("_supers").alias("_supers"),
        F.bool_or("_other").alias("_has_other"),
        F.bool_or("_zero").alias("_super_is_zero"),
        F.min(price).alias(PRICE_COLUMNS[0]),
        F.max(price).alias(PRICE_COLUMNS[1]),
        _weighted_mean(price, w).alias(PRICE_COLUMNS[2]),
        F.percentile(price, F.lit(0.5), w).alias(PRICE_COLUMNS[3]),
        (F.sum("_ratings").cast("double") / F.sum("_rated").cast("double")).alias("true_avg_review_score_rating"),
    )


def superhost_price(
    fact: DataFrame, listing: DataFrame, hosting: DataFrame, keys: tuple[str, ...], measures: DataFrame | None = None
) -> DataFrame:
    """Listings, hosts, superhosts and active-price statistics per (keys, month) over the weighted join.

    ``total_superhost_count`` counts distinct superhost ids plus one for the
    value '0' that every non-superhost joined row contributes, so a group with
    any such row counts one more; a superhost whose id is '0' is that value.
    """
    out = _host_and_price_figures(weighted_host_prices(fact, listing, hosting, keys), (*keys, "month_year"))
    m = measures if measures is not None else listing_measures(listing, keys)
    listings = m.select(*[F.col(k).alias(f"_m_{k}") for k in (*keys, "month_year")], "_listings")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_m_{k}")) for k in (*keys, "month_year")])
    out = out.join(listings, same, "left").withColumn("total_listings", F.coalesce("_listings", F.lit(0).cast("long")))
    supers = F.col("_supers") + F.when(F.col("_has_other") & ~F.col("_super_is_zero"), 1).otherwise(0)
    out = out.withColumn("total_superhost_count", supers.cast("long"))
    rate = round_ratio(F.col("total_superhost_count") * 100, F.col("total_distinct_hosts"), 2)
    head = ("listing_neighbourhood", "month_year") if keys == AREA else ("month_year",) + tuple(keys)
    return out.select(
        rate.alias("superhost_rate"),
        *head,
        "total_listings",
        "total_distinct_hosts",
        "total_superhost_count",
        *PRICE_COLUMNS,
        "true_avg_review_score_rating",
    )


# ---------------------------------------------------------------------------
# Row counts, stays, activity and revenue over the listing dimension


def listing_measures(listing: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One pass over the listing dimension with every measure of the stays, change and revenue tables."""
    active = _active()
    nights = _nights()
    return listing.groupBy(*keys, "month_year").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("listing_id").alias("_listings"),
        F.sum(F.when(active, nights)).alias("total_number_of_stays"),
        F.count_if(active).alias("total_active_listings"),
        F.count_if(F.col("has_availability") == "f").alias("total_inactive_listings"),
        F.sum(F.col("price") * nights).alias("rev"),
    )


def total_stays(listing: DataFrame | None, keys: tuple[str, ...], measures: DataFrame | None = None) -> DataFrame:
    """Listing rows (repeats included) and booked nights of active rows per (keys, month)."""
    m = measures if measures is not None else listing_measures(listing, keys)
    return m.select(*keys, "month_year", F.col("_rows").alias("total_listings"), "total_number_of_stays")


def with_changes(measures: DataFrame, keys: tuple[str, ...], order: Column) -> DataFrame:
    """Measures with the active and inactive rows of the previous month in ``order``, and the percent changes."""
    w = Window.partitionBy(*keys).orderBy(order)
    kinds = ("active", "inactive")
    out = measures.select("*", *[F.lag(f"total_{k}_listings").over(w).alias(f"previous_total_{k}_listings") for k in kinds])
    return out.withColumns(
        {f"percentage_change_{k}": percent_change_text(F.col(f"total_{k}_listings"), F.col(f"previous_total_{k}_listings")) for k in kinds}
    )


def percent_change(listing: DataFrame | None, keys: tuple[str, ...], measures: DataFrame | None = None) -> DataFrame:
    """Active and inactive rows per (keys, month), with the previous month's counts and percent changes.

    The previous month is the nearest smaller label in text order within the
    same keys (nulls equal), so missing months are skipped.
    """
    m = measures if measures is not None else listing_measures(listing, keys)
    return with_changes(m, keys, F.col("month_year")).select(
        *keys,
        "month_year",
        "total_active_listings",
        "total_inactive_listings",
        "previous_total_active_listings",
        "previous_total_inactive_listings",
        "percentage_change_active",
        "percentage_change_inactive",
    )


def est_rev(listing: DataFrame | None, keys: tuple[str, ...], measures: DataFrame | None = None) -> DataFrame:
    """Distinct listings, revenue over all rows (active or not) and revenue per listing per (keys, month)."""
    m = measures if measures is not None else listing_measures(listing, keys)
    head = ("listing_neighbourhood", "month_year") if keys == AREA else ("month_year",) + tuple(keys)
    return m.select(
        *head,
        F.col("_listings").alias("total_listings"),
        "rev",
        safe_ratio(F.col("rev"), F.col("_listings")).alias("avg_rev"),
    )


MART_FIGURES = ("total_number_of_stays", "total_active_listings", "percentage_change_active", "percentage_change_inactive", "avg_rev")


def assemble_mart(host_price: DataFrame, figures: Sequence[DataFrame], keys: tuple[str, ...]) -> DataFrame:
    """A mart row per host/price row, with stays, changes and revenue joined on (keys, month).

    ``figures`` hold the columns ``MART_FIGURES`` between them, in one table or
    several. Null keys never match, so such a row keeps only its host/price
    values. ``active_listings_rate`` is active rows x 100 over distinct listings
    and can pass 100 when rows repeat.
    """
    on = (*keys, "month_year")
    j = host_price.alias("a")
    for i, table in enumerate(figures):
        side = table.select(*[F.col(k).alias(f"_{i}_{k}") for k in on], *[c for c in table.columns if c in MART_FIGURES and c not in j.columns])
        j = j.join(side, reduce(and_, [F.col(f"a.{k}") == F.col(f"_{i}_{k}") for k in on]), "left")
    rate = safe_ratio(F.col("total_active_listings") * 100, F.col("a.total_listings"))
    head = ("listing_neighbourhood", "month_year", "total_listings") if keys == AREA else ("month_year", "total_listings") + tuple(keys)
    return j.select(
        *[F.col(f"a.{h}").alias(h) for h in head],
        rate.alias("active_listings_rate"),
        *[F.col(f"a.{p}").alias(p) for p in PRICE_COLUMNS],
        F.col("a.total_distinct_hosts").alias("total_distinct_hosts"),
        F.col("a.total_superhost_count").alias("total_superhost_count"),
        F.col("a.true_avg_review_score_rating").alias("true_avg_review_score_rating"),
        "percentage_change_active",
        "percentage_change_inactive",
        "total_number_of_stays",
        "avg_rev",
    )


def build_mart(fact: DataFrame, listing: DataFrame, hosting: DataFrame, keys: tuple[str, ...], order: Column | None = None) -> DataFrame:
    """Mart 1 (``AREA``) or mart 2 (``PROPERTY``) from the star schema, in one plan.

    ``order`` says which month is the previous one; by default the label's text order does.
    """
    m = listing_measures(listing, keys)
    figures = with_changes(m, keys, F.col("month_year") if order is None else order)
    figures = figures.withColumn("avg_rev", safe_ratio(F.col("rev"), F.col("_listings")))
    return assemble_mart(superhost_price(fact, listing, hosting, keys, m), [figures], keys)


# ---------------------------------------------------------------------------
# Mart 3: hosts and active revenue by the area named in the host neighbourhood


def host_area_weights(hosting: DataFrame, lga: DataFrame) -> DataFrame:
    """Per (host id, matched area name): how many host-row x area-row pairs the join produces.

    A host neighbourhood equal to an area name matches each of that area's
    suburb rows; anything else (a suburb, other text, null) matches none and
    falls under a null area with one pair per host row.
    """
    per_name = hosting.where(F.col("host_id").isNotNull()).groupBy("host_id", "host_neighbourhood").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    area_rows = lga.where(F.col("lga_name").isNotNull()).groupBy("lga_name").agg(F.count(F.lit(1)).alias("_area_rows"))
    j = per_name.join(area_rows, per_name["host_neighbourhood"] == area_rows["lga_name"], "left")
    return j.groupBy("host_id", "lga_name").agg(F.sum(F.col("_rows") * F.coalesce(F.col("_area_rows"), F.lit(1))).alias("_pairs"))


def host_neighbourhood(listing: DataFrame, hosting: DataFrame, lga: DataFrame) -> DataFrame:
    """Mart 3: distinct hosts, active revenue and revenue per host by month and the host's area name.

    Revenue is summed per (month, host) first, then multiplied by the host's
    pair counts, which gives the join's repeated sum without building it.
    """
    revenue = F.when(_active(), F.col("price") * _nights())
    per_host = listing.groupBy("month_year", "host_id").agg(F.sum(revenue).alias("_rev"))
    weights = host_area_weights(hosting, lga)
    j = per_host.join(weights, "host_id", "left")
    pairs = F.coalesce(F.col("_pairs"), F.lit(1))
    out = j.groupBy("month_year", "lga_name").agg(
        F.count_distinct(F.when(F.col("_pairs").isNotNull(), F.col("host_id"))).alias("unique_hosts"),
        F.sum(F.col("_rev") * pairs).alias("estimated_revenue"),
    )
    return out.select(
        "month_year",
        "lga_name",
        "unique_hosts",
        "estimated_revenue",
        round_ratio(F.col("estimated_revenue"), F.col("unique_hosts"), 2).alias("estimated_revenue_per_host"),
    )
