"""Name cleaning: spelling variants, unmatched neighbourhoods and host-area resolution.

Cleaning (NFC form, outer blanks removed, Unicode lower case) needs a Python
helper, so it is applied only to distinct delivered values, which stay few
however many rows there are; rows then meet the cleaned values in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import clean_name, nfc_strip, round_ratio


def neighbourhood_name_variants(staged: DataFrame) -> DataFrame:
    """Raw spellings of each listing neighbourhood under its cleaned name, with row counts."""
    raw = staged.where(F.col("listing_neighbourhood").isNotNull()).groupBy(F.col("listing_neighbourhood").alias("raw_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    named = raw.withColumn("normalized_name", clean_name("raw_value"))
    named = named.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("normalized_name")))
    return named.select("normalized_name", "raw_value", "rows", "variants")


def unmatched_neighbourhoods(listing: DataFrame, lga: DataFrame) -> DataFrame:
    """Lower-cased listing neighbourhoods that match no area name, and whether NFC + trimming would match."""
    values = listing.where(F.col("listing_neighbourhood").isNotNull()).groupBy("listing_neighbourhood").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("listing_id").alias("listings")
    )
    names = lga.where(F.col("lga_name").isNotNull()).select("lga_name").distinct()
    unmatched = values.join(names, values["listing_neighbourhood"] == names["lga_name"], "left_anti")
    cleaned_names = names.select(nfc_strip("lga_name").alias("_clean")).distinct()
    u = unmatched.withColumn("_clean", nfc_strip("listing_neighbourhood"))
    flagged = u.join(cleaned_names.withColumn("_hit", F.lit(True)), "_clean", "left")
    return flagged.select("listing_neighbourhood", "rows", "listings", F.coalesce(F.col("_hit"), F.lit(False)).alias("matches_after_cleaning"))


def _clean_values(rows: DataFrame, col: str) -> DataFrame:
    """Distinct non-null values of a column with their cleaned form and row counts."""
    raw = rows.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("_raw")).agg(F.count(F.lit(1)).alias("_rows"))
    return raw.withColumn("_clean", clean_name("_raw"))


def host_area_resolution(staged: DataFrame, codes: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Each cleaned host neighbourhood resolved to an area code by area name, else by a unique suburb."""
    values = _clean_values(staged, "host_neighbourhood")
    per_clean = values.groupBy("_clean").agg(F.sum("_rows").cast("long").alias("host_rows"))
    code_names = (
        codes.where(F.col("lga_name").isNotNull()).select("lga_code", clean_name("lga_name").alias("_area"))
    )
    by_name = code_names.groupBy("_area").agg(F.min("lga_code").alias("_lga_code"))
    sub = (
        suburbs.where(F.col("suburb_name").isNotNull() & F.col("lga_name").isNotNull()).select(
            clean_name("suburb_name").alias("_suburb"), clean_name("lga_name").alias("_area")
        )
    )
    sub_codes = sub.join(code_names, "_area").groupBy("_suburb").agg(
        F.count_distinct("lga_code").alias("_n_codes"), F.min("lga_code").alias("_sub_code")
    )
    out = per_clean.join(by_name, per_clean["_clean"] == by_name["_area"], "left").join(
        sub_codes, per_clean["_clean"] == sub_codes["_suburb"], "left"
    )
    kind = (
        F.when(F.col("_lga_code").isNotNull(), "lga")
        .when(F.col("_n_codes") == 1, "suburb")
        .when(F.col("_n_codes") > 1, "ambiguous")
        .otherwise("none")
    )
    code = F.when(F.col("_lga_code").isNotNull(), F.col("_lga_code")).when(F.col("_n_codes") == 1, F.col("_sub_code"))
    return out.select(F.col("_clean").alias("host_neighbourhood"), kind.alias("match_kind"), code.alias("lga_code"), "host_rows")


def dm_host_neighbourhood_by_suburb(staged: DataFrame, codes: DataFrame, suburbs: DataFrame) -> DataFrame:
    """Hosts and active revenue per month and resolved host area, each staged row counted once."""
    values = _clean_values(staged, "host_neighbourhood").select("_raw", "_clean")
    resolved = host_area_resolution(staged, codes, suburbs).select(F.col("host_neighbourhood").alias("_clean"), "lga_code")
    names = codes.where(F.col("lga_code").isNotNull()).groupBy("lga_code").agg(F.min(F.lower("lga_name")).alias("lga_name"))
    mapping = values.join(resolved, "_clean").join(names, "lga_code", "left").select("_raw", "lga_name")
    rows = staged.join(mapping, staged["host_neighbourhood"] == mapping["_raw"], "left")
    rev = F.when(F.col("has_availability") == "t", F.col("price") * (F.lit(30) - F.col("availability_30")))
    out = rows.groupBy("month_year", "lga_name").agg(
        F.count_distinct("host_id").alias("unique_hosts"), F.sum(rev).alias("estimated_revenue")
    )
    return out.withColumn("estimated_revenue_per_host", round_ratio(F.col("estimated_revenue"), F.col("unique_hosts"), 2))
