"""Star schema: listing, host and area dimensions, census dimensions and the fact table.

The dimensions keep the grain the marts were built on: ``dim_listing`` and
``dim_hosting`` hold one row per staged listing row (hosts are not
de-duplicated), and ``dim_lga`` holds one row per area and suburb.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions import dmy_date

DIM_LISTING_COLUMNS = (
    "listing_id",
    "host_id",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "price",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    "review_scores_rating",
    "month_year",
)


def dim_listing(staged: DataFrame) -> DataFrame:
    """Twelve columns of each staged row, the neighbourhood lower-cased (no trimming)."""
    return staged.select(
        *[F.lower("listing_neighbourhood").alias(c) if c == "listing_neighbourhood" else F.col(c) for c in DIM_LISTING_COLUMNS]
    )


def dim_hosting(staged: DataFrame) -> DataFrame:
    """Host attributes of each staged row, start date parsed, host neighbourhood lower-cased."""
    return staged.select(
        "host_id",
        "host_name",
        dmy_date("host_since").alias("host_since"),
        "host_superhost",
        F.lower("host_neighbourhood").alias("host_neighbourhood"),
    )


def dim_lga(codes: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Each area code with its suburbs, matched on lower-cased names; an area without suburbs keeps one row."""
    s = suburbs.select(F.lower("lga_name").alias("_name"), F.lower("suburb_name").alias("suburb_name"))
    c = codes.select("lga_code", F.lower("lga_name").alias("lga_name"))
    return c.join(s, c["lga_name"] == s["_name"], "left").select("lga_code", "lga_name", "suburb_name")


def _census_dim(staged: DataFrame) -> DataFrame:
    return staged.select(F.substring("lga_code", 4, 5).alias("clean_lga_code"), "*")


def dim_censusg01(staged_g01: DataFrame) -> DataFrame:
    """Census population keyed by the bare five-digit area code ('LGA10050' gives '10050')."""
    return _census_dim(staged_g01)


def dim_censusg02(staged_g02: DataFrame) -> DataFrame:
    """Census medians keyed by the bare five-digit area code."""
    return _census_dim(staged_g02)


def fact_table(staged: DataFrame, lga: DataFrame) -> DataFrame:
    """Distinct (listing, host, area code) triples, the area matched from the listing neighbourhood.

    The neighbourhood is matched to the lower-cased area name exactly; no match
    gives a null code. Only the distinct (name, code) pairs of the area
    dimension are joined, since suburbs would only repeat a triple. Nulls are
    equal values in the distinct, so a null listing id forms a triple. Census
    medians are keyed by code and can neither add nor remove a triple, so they
    are not joined.
    """
    names = lga.select("lga_name", "lga_code").distinct()
    rows = staged.select("listing_id", "host_id", F.lower("listing_neighbourhood").alias("_name"))
    joined = rows.join(names, rows["_name"] == names["lga_name"], "left")
    return joined.select("listing_id", "host_id", "lga_code").distinct()
