"""Named jobs over a folder of delivered tables.

Each function takes a session and the folder holding the delivered Parquet
tables (``listing_snapshots``, ``landed_files``, ``lga_codes``,
``lga_suburbs``, ``census_g01``, ``census_g02``) and returns the job's result.
Jobs named for a staging, star-schema or mart table write it to the warehouse
and return what they read back; most others are lazy. They compose the plans in :mod:`staylake.plans`; a data
team calls the plans directly on their own sources.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from staylake.plans import (
    census, cleaning, delivery, disclosure, graph, history, keyed_tables, market, marts,
    refresh, relisting, staging, star, summaries, vintages,
)
from staylake.functions import month_ordinal
from staylake.functions.dates import utc_moment
from staylake.session import warehouse_dir
from staylake.sources.routing import route_files
from staylake.sources.tables import RawSources, read_raw_tables


class Star:
    """Staging and star-schema tables of one set of raw sources, built lazily."""

    def __init__(self, raw: RawSources):
        self.raw = raw

    @property
    def staged(self) -> DataFrame:
        return staging.stage_listings(self.raw.listings)

    @property
    def codes(self) -> DataFrame:
        return staging.stage_lga_codes(self.raw.codes)

    @property
    def suburbs(self) -> DataFrame:
        return staging.stage_lga_suburbs(self.raw.suburbs)

    @property
    def listing(self) -> DataFrame:
        return star.dim_listing(self.staged)

    @property
    def hosting(self) -> DataFrame:
        return star.dim_hosting(self.staged)

    @property
    def lga(self) -> DataFrame:
        return star.dim_lga(self.codes, self.suburbs)

    @property
    def fact(self) -> DataFrame:
        return star.fact_table(self.staged, self.lga)

    @property
    def staged_rows(self) -> DataFrame:
        return staging.staged_with_source(self.raw.listings)

    @property
    def snapshot(self) -> DataFrame:
        return history.latest_listing_snapshot(self.staged_rows, self.raw.manifest)


def _star(spark: SparkSession, folder: str) -> Star:
    return Star(read_raw_tables(spark, folder))


def _warehouse(spark: SparkSession, folder: str) -> refresh.Warehouse:
    """The warehouse of one source folder, under the session's warehouse directory."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]
    return refresh.Warehouse(spark, f"{warehouse_dir(spark)}/staylake/{tag}")


def _built(spark: SparkSession, folder: str, name: str, *others: str) -> DataFrame:
    """A table read back from the warehouse after building it, what it rests on, and ``others`` from the delivered files."""
    return refresh.build_tables(read_raw_tables(spark, folder), _warehouse(spark, folder), [name, *others])[name]


# Staging ------------------------------------------------------------------


def stage_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staging listing rows, one per valid delivered line, tagged with the month."""
    return _built(spark, folder, "staging_listing", "staging_listing_quarantine")


def quarantine_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered listing lines that fail typing, with the first bad field."""
    return _built(spark, folder, "staging_listing_quarantine")


def stage_lga_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Area code file as text."""
    return _built(spark, folder, "staging_code")


def stage_lga_suburbs(spark: SparkSession, folder: str) -> DataFrame:
    """Suburb file as text."""
    return _built(spark, folder, "staging_suburb")


def stage_census_g01(spark: SparkSession, folder: str) -> DataFrame:
    """Census population by sex and age as integer counts."""
    return _built(spark, folder, "staging_g01")


def stage_census_g02(spark: SparkSession, folder: str) -> DataFrame:
    """Census medians and averages rounded to integers."""
    return _built(spark, folder, "staging_g02")


# Star schema --------------------------------------------------------------


def dim_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Listing dimension."""
    return _built(spark, folder, "dim_listing")


def dim_hosting(spark: SparkSession, folder: str) -> DataFrame:
    """Host dimension, one row per staged row."""
    return _built(spark, folder, "dim_hosting")


def dim_lga(spark: SparkSession, folder: str) -> DataFrame:
    """Area dimension with suburbs."""
    return _built(spark, folder, "dim_lga")


def dim_censusg01(spark: SparkSession, folder: str) -> DataFrame:
    """Census population dimension keyed by the bare area code."""
    return _built(spark, folder, "dim_censusg01")


def dim_censusg02(spark: SparkSession, folder: str) -> DataFrame:
    """Census medians dimension keyed by the bare area code."""
    return _built(spark, folder, "dim_censusg02")


def fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (listing, host, area code) triples."""
    return _built(spark, folder, "fact_table")


def fact_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Five rows of the fact table for a quick look."""
    return _star(spark, folder).fact.limit(5)


# Marts --------------------------------------------------------------------


def dm_superhost_price(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts, superhosts and active prices per neighbourhood and month."""
    return _built(spark, folder, "dm_superhost_price")


def total_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and booked nights per neighbourhood and month."""
    return _built(spark, folder, "total_stays")


def percent_change(spark: SparkSession, folder: str) -> DataFrame:
    """Active/inactive counts and their change per neighbourhood and month."""
    return _built(spark, folder, "percent_change")


def est_rev(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and revenue per listing per neighbourhood and month."""
    return _built(spark, folder, "est_rev")


def dm_listing_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Mart 1: monthly key figures per listing neighbourhood."""
    return _built(spark, folder, "dm_listing_neighbourhood")


def dm_superhost_score(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts, superhosts and active prices per property type, room type, capacity and month."""
    return _built(spark, folder, "dm_superhost_score")


def property_total_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and booked nights per property group and month."""
    return _built(spark, folder, "property_total_stays")


def property_percent_change(spark: SparkSession, folder: str) -> DataFrame:
    """Active/inactive counts and their change per property group and month."""
    return _built(spark, folder, "property_percent_change")


def property_est_rev(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and revenue per listing per property group and month."""
    return _built(spark, folder, "property_est_rev")


def dm_property_type(spark: SparkSession, folder: str) -> DataFrame:
    """Mart 2: monthly key figures per property type, room type and capacity."""
    return _built(spark, folder, "dm_property_type")


def dm_host_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Mart 3: hosts and active revenue per month and host area."""
    return _built(spark, folder, "dm_host_neighbourhood")


# Snapshots and history ----------------------------------------------------


def latest_listing_snapshot(spark: SparkSession, folder: str, resume: bool = False) -> DataFrame:
    """One current row per listing and month, stored in the warehouse; the file landed last wins.

    With ``resume``, files that landed since the last load are merged into the stored table.
    """
    s = _star(spark, folder)
    return keyed_tables.merge_snapshot(_warehouse(spark, folder), s.staged_rows, s.raw.manifest, resume)


def listing_month_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Listing-months delivered more than once."""
    return history.listing_month_duplicates(_star(spark, folder).staged_rows)


def listing_current_state(spark: SparkSession, folder: str, resume: bool = False) -> DataFrame:
    """Latest attributes of every listing with first and last month seen, stored in the warehouse.

    With ``resume``, new files are merged into the stored snapshot, and only their listings are replaced.
    """
    snapshot = latest_listing_snapshot(spark, folder, resume) if resume else _star(spark, folder).snapshot
    return keyed_tables.merge_listing_state(_warehouse(spark, folder), snapshot, resume).drop("landed_at")


def host_current_dim(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicated host dimension, stored in the warehouse."""
    return keyed_tables.write_host_dim(_warehouse(spark, folder), _star(spark, folder).snapshot)


def host_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Slowly changing host dimension with validity months."""
    return history.host_scd2_history(_star(spark, folder).snapshot)


def listing_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of unchanged nightly price per listing."""
    return history.listing_price_history(_star(spark, folder).snapshot)


def listing_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month price changes per listing."""
    return history.listing_price_changes(_star(spark, folder).snapshot)


def host_listing_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Listings handed from one host to another."""
    return history.host_listing_transfers(_star(spark, folder).snapshot)


def listing_churn_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """New, returning and departed listings per month."""
    return history.listing_churn_by_month(_star(spark, folder).staged)


def listing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Listings missing from a month between their first and last."""
    return history.listing_gaps(_star(spark, folder).staged)


def listing_lifetime(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime summary per listing."""
    return history.listing_lifetime(_star(spark, folder).staged)


def superhost_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts whose superhost flag changed between their flagged months."""
    return history.superhost_transitions(_star(spark, folder).snapshot)


# Market -------------------------------------------------------------------


def price_percentiles_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Exact active price percentiles per neighbourhood and month."""
    return market.price_percentiles_by_area(_star(spark, folder).snapshot)


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Active listings outside their group's interquartile fences."""
    return market.price_outliers(_star(spark, folder).snapshot)


def price_rank_within_area(spark: SparkSession, folder: str) -> DataFrame:
    """Price rank of active listings within neighbourhood and month."""
    return market.price_rank_within_area(_star(spark, folder).snapshot)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of active prices."""
    return market.approx_price_quantiles(_star(spark, folder).snapshot)


def approx_distinct_listings_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct listings per neighbourhood and month."""
    return market.approx_distinct_listings_by_area(_star(spark, folder).staged)


def review_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings in bands of ten per month."""
    return market.review_score_histogram(_star(spark, folder).snapshot)


def review_subscore_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of review sub-scores with the rating per month."""
    return market.review_subscore_correlation(_star(spark, folder).snapshot)


def room_type_mix_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Room type shares per neighbourhood and month."""
    return market.room_type_mix_by_area(_star(spark, folder).snapshot)


def revenue_rollup_area_room(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue with subtotals by month, neighbourhood and room type."""
    return market.revenue_rollup_area_room(_star(spark, folder).snapshot)


def top_hosts_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest-revenue hosts per month."""
    return market.top_hosts_by_revenue(_star(spark, folder).snapshot)


def top_neighbourhoods_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Five highest-revenue neighbourhoods per month."""
    return market.top_neighbourhoods_by_revenue(marts.est_rev(_star(spark, folder).listing, marts.AREA))


def rolling_revenue_three_months(spark: SparkSession, folder: str) -> DataFrame:
    """Three-month rolling revenue per neighbourhood."""
    return market.rolling_revenue_three_months(marts.est_rev(_star(spark, folder).listing, marts.AREA))


def cumulative_stays_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Running booked nights per neighbourhood in calendar order."""
    return market.cumulative_stays_by_area(marts.total_stays(_star(spark, folder).listing, marts.AREA))


def occupancy_by_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """Booked share of the next 30 nights per room type and month."""
    return market.occupancy_by_room_type(_star(spark, folder).snapshot)


def price_per_guest(spark: SparkSession, folder: str) -> DataFrame:
    """Price per guest by room type, capacity and month."""
    return market.price_per_guest(_star(spark, folder).snapshot)


def host_portfolio_size(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts and listings by portfolio size band per month."""
    return market.host_portfolio_size(_star(spark, folder).staged)


def host_tenure_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts and listings by the year the host joined."""
    return market.host_tenure_cohorts(_star(spark, folder).snapshot)


def monthly_market_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-market figures per month."""
    return market.monthly_market_summary(_star(spark, folder).staged)


def stratified_listing_sample(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Reproducible stratified sample of listing-months with weights."""
    return market.stratified_listing_sample(_star(spark, folder).snapshot, fraction, seed)


# Census -------------------------------------------------------------------


def census_lga_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Area codes with census population and medians."""
    raw = read_raw_tables(spark, folder)
    return census.census_lga_profile(staging.stage_lga_codes(raw.codes), raw.census_g01, raw.census_g02)


def census_age_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Census age bands unpivoted with shares."""
    return census.census_age_shares(read_raw_tables(spark, folder).census_g01)


def census_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Failing sum checks of the census population table."""
    return census.census_consistency_check(read_raw_tables(spark, folder).census_g01)


def census_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Area codes missing from the code file or a census table."""
    raw = read_raw_tables(spark, folder)
    return census.census_code_coverage(raw.codes, raw.census_g01, raw.census_g02)


def listings_per_capita(spark: SparkSession, folder: str) -> DataFrame:
    """Active listings per thousand residents per area and month."""
    s = _star(spark, folder)
    return census.listings_per_capita(s.staged, s.codes, s.raw.census_g01)


def revenue_vs_rent(spark: SparkSession, folder: str) -> DataFrame:
    """Median listing revenue against median residential rent."""
    s = _star(spark, folder)
    return census.revenue_vs_rent(s.snapshot, s.codes, s.raw.census_g02)


# Deliveries ---------------------------------------------------------------


def route_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw table and month of every landed file."""
    return route_files(read_raw_tables(spark, folder).manifest)


def new_files_since(spark: SparkSession, folder: str, since: str = "2020-11-01 00:00:00", until: str = "2020-12-31 00:00:00") -> DataFrame:
    """Files a refresh at ``until`` sees that one at ``since`` did not."""
    return delivery.new_files_since(read_raw_tables(spark, folder).manifest, since, until)


def file_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Lines delivered, staged and quarantined per listing file."""
    raw = read_raw_tables(spark, folder)
    return delivery.file_load_audit(raw.listings, raw.manifest)


def on_time_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged lines per month landed on time versus late."""
    s = _star(spark, folder)
    return delivery.on_time_monthly_counts(s.staged_rows, s.raw.manifest)


def null_token_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How each raw listing field encodes missing values."""
    return delivery.null_token_profile(read_raw_tables(spark, folder).listings)


def marts_as_of_cutoff(spark: SparkSession, folder: str, cutoff: str = "2020-12-01 00:00:00") -> DataFrame:
    """Mart 1 as a refresh at ``cutoff`` would have built it from the files landed by then."""
    raw = read_raw_tables(spark, folder)
    landed = raw.manifest.where(F.col("landed_at") <= utc_moment(cutoff)).select(F.col("path").alias("source_file"))
    s = Star(raw.with_listings(raw.listings.join(landed.distinct(), "source_file", "left_semi")))
    return marts.build_mart(s.fact, s.listing, s.hosting, marts.AREA)


# Cleaning and corrected marts ---------------------------------------------


def neighbourhood_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw spellings of each neighbourhood."""
    return cleaning.neighbourhood_name_variants(_star(spark, folder).staged)


def unmatched_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhoods that match no area name."""
    s = _star(spark, folder)
    return cleaning.unmatched_neighbourhoods(s.listing, s.lga)


def host_area_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Host neighbourhoods resolved to area codes."""
    s = _star(spark, folder)
    return cleaning.host_area_resolution(s.staged, s.codes, s.suburbs)


def dm_host_neighbourhood_by_suburb(spark: SparkSession, folder: str) -> DataFrame:
    """Mart 3 with suburbs resolved and each row counted once."""
    s = _star(spark, folder)
    return cleaning.dm_host_neighbourhood_by_suburb(s.staged, s.codes, s.suburbs)


# Areas over time ----------------------------------------------------------


def monthly_figures_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of each neighbourhood's monthly figures as files landed."""
    s = _star(spark, folder)
    return vintages.monthly_figures_vintages(s.staged_rows, s.raw.manifest)


# Facts per listing and month ----------------------------------------------


def relisted_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that left the market and came back under a new id, with the probability that both are one place."""
    return relisting.relisted_listings(_star(spark, folder).snapshot)


def publishable_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month, area and room type with what must stay hidden left out."""
    return disclosure.publishable_revenue(_star(spark, folder).snapshot)


def distinct_counts_over_months(spark: SparkSession, folder: str, resume: bool = False) -> DataFrame:
    """Distinct listings and hosts per area over any range of months, from summaries stored per file.

    With ``resume``, only files without a stored summary are read.
    """
    stored = summaries.store_summaries(_warehouse(spark, folder), _star(spark, folder).staged_rows, resume)
    return summaries.distinct_counts_over_months(stored)


# Graph and models ---------------------------------------------------------


def host_listing_components(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts linked through shared listings."""
    return graph.host_listing_components(_star(spark, folder).staged)


def _model_path(spark: SparkSession, folder: str, name: str) -> str:
    return f"{_warehouse(spark, folder).root}/models/{name}"


# Refresh ------------------------------------------------------------------


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all tables from the delivered files into the session's warehouse; row count per table."""
    wh = _warehouse(spark, folder)
    return refresh.full_refresh(read_raw_tables(spark, folder), wh)


def host_scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the newest month into the stored host history, and check it against a full rebuild.

    The attributes of each host and month are worked out once and stored, and
    then the history of all earlier months. The merged table becomes current in
    the warehouse; a difference from the rebuild is an error.
    """
    wh, snapshot = _warehouse(spark, folder), _star(spark, folder).snapshot
    wh.write("history", "listing_snapshot", snapshot.withColumn("_month", month_ordinal("month_year")))
    snapshot = wh.read("history", "listing_snapshot")
    newest = F.lit(snapshot.agg(F.max("_month")).first()[0])
    wh.write("history", "host_months", history.host_month_attributes(snapshot))
    months, month = wh.read("history", "host_months"), month_ordinal("month_year")
    wh.write("history", "host_history", history.host_versions(months.where(month < newest)))
    wh.write("history", "host_history", history.merge_host_versions(wh.read("history", "host_history"), months.where(month == newest)))
    merged = wh.read("history", "host_history")
    if not history.differing_rows(merged, history.host_versions(months)).isEmpty():
        raise RuntimeError("the merged host history differs from a full rebuild")
    return merged


def property_mart_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Mart 2 read back from the warehouse, sorted by its keys (nulls last).

    Reads the table as last stored; builds it first if the warehouse has none yet.
    """
    wh = _warehouse(spark, folder)
    if not wh.has("datamart", "dm_property_type"):
        _built(spark, folder, "dm_property_type")
    mart = wh.read("datamart", "dm_property_type")
    cols = dm_property_type_columns()
    return mart.select(*cols).orderBy(*[F.asc_nulls_last(c) for c in ("property_type", "room_type", "accommodates", "month_year")])


def dm_property_type_columns() -> list[str]:
    """Column order of mart 2."""
    return [
        "month_year", "total_listings", "property_type", "room_type", "accommodates", "active_listings_rate",
        *marts.PRICE_COLUMNS, "total_distinct_hosts", "total_superhost_count", "true_avg_review_score_rating",
        "percentage_change_active", "percentage_change_inactive", "total_number_of_stays", "avg_rev",
    ]
