"""Census profiles and checks, and listings related to resident population.

The census tables are small and fixed per census; adaptive execution broadcasts
them by their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.functions import safe_ratio
from staylake.sources.landing import AGE_GROUPS

AGE_BANDS = AGE_GROUPS[1:]


def _code_names(codes: DataFrame) -> DataFrame:
    """Distinct area codes with their lower-cased name (copies of a code agree)."""
    return codes.groupBy("lga_code").agg(F.min(F.lower("lga_name")).alias("lga_name"))


def _census_key(col: str = "lga_code") -> F.Column:
    return F.concat(F.lit("LGA"), F.col(col))


def census_lga_profile(codes: DataFrame, g01: DataFrame, g02: DataFrame) -> DataFrame:
    """Each area code with its population and household medians from the raw census rows."""
    areas = _code_names(codes).withColumn("_ckey", _census_key())
    p = g01.select(F.col("lga_code").alias("_ckey"), "total_pop_p")
    m = (
        g02.select(
            F.col("lga_code").alias("_ckey"), "median_age", "median_rent_weekly", "median_tot_hhd_inc_weekly", "avg_household_size"
        )
    )
    out = areas.join(p, "_ckey", "left").join(m, "_ckey", "left")
    return out.select(
        "lga_code",
        "lga_name",
        F.col("total_pop_p").cast("long").alias("total_pop_p"),
        F.col("median_age").cast("long").alias("median_age"),
        F.col("median_rent_weekly").cast("long").alias("median_rent_weekly"),
        F.col("median_tot_hhd_inc_weekly").cast("long").alias("median_tot_hhd_inc_weekly"),
        F.col("avg_household_size").cast("double").alias("avg_household_size"),
    )


def census_age_shares(g01: DataFrame) -> DataFrame:
    """One row per area and age band with persons, males, females, share of total and male share."""
    bands = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(b).alias("age_band"),
                    F.col(f"{b}_p").cast("long").alias("persons"),
                    F.col(f"{b}_m").cast("long").alias("males"),
                    F.col(f"{b}_f").cast("long").alias("females"),
                )
                for b in AGE_BANDS
            ]
        )
    )
    rows = g01.select("lga_code", F.col("total_pop_p").cast("long").alias("_total"), bands.alias("_b")).select("lga_code", "_total", "_b.*")
    return rows.select(
        "lga_code",
        "age_band",
        "persons",
        "males",
        "females",
        safe_ratio(F.col("persons"), F.col("_total")).alias("share_of_total"),
        safe_ratio(F.col("males"), F.col("persons")).alias("male_share"),
    )


def census_consistency_check(g01: DataFrame) -> DataFrame:
    """Failing checks of the population table: m + f = p per group, and bands summing to totals."""
    checks = []
    for g in AGE_GROUPS:
        checks.append(
            F.struct(
                F.lit(f"sex_sum:{g}").alias("check"),
                F.col(f"{g}_p").cast("long").alias("expected"),
                (F.col(f"{g}_m") + F.col(f"{g}_f")).cast("long").alias("actual"),
            )
        )
    for s in ("m", "f", "p"):
        band_sum = sum((F.col(f"{b}_{s}") for b in AGE_BANDS), F.lit(0))
        checks.append(
            F.struct(
                F.lit(f"band_sum:{s}").alias("check"),
                F.col(f"total_pop_{s}").cast("long").alias("expected"),
                band_sum.cast("long").alias("actual"),
            )
        )
    rows = g01.select("lga_code", F.explode(F.array(*checks)).alias("_c")).select("lga_code", "_c.*")
    rows = rows.where(~F.col("actual").eqNullSafe(F.col("expected")))
    return rows.withColumn("difference", F.col("actual") - F.col("expected"))


def census_code_coverage(codes: DataFrame, g01: DataFrame, g02: DataFrame) -> DataFrame:
    """Area codes missing from at least one of the code file and the two census tables."""
    c = codes.select(F.col("lga_code").alias("code"), F.lit(1).alias("s"))
    a = g01.select(F.expr("substring(lga_code, 4)").alias("code"), F.lit(2).alias("s"))
    b = g02.select(F.expr("substring(lga_code, 4)").alias("code"), F.lit(3).alias("s"))
    flags = c.unionByName(a).unionByName(b).groupBy("code").agg(
        F.bool_or(F.col("s") == 1).alias("in_codes"),
        F.bool_or(F.col("s") == 2).alias("in_g01"),
        F.bool_or(F.col("s") == 3).alias("in_g02"),
    )
    flags = flags.where(~(F.col("in_codes") & F.col("in_g01") & F.col("in_g02")))
    names = _code_names(codes).withColumnRenamed("lga_code", "code")
    out = flags.join(names, "code", "left")
    return out.select(F.col("code").alias("lga_code"), "lga_name", "in_codes", "in_g01", "in_g02")


def _area_rows(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Rows matched to areas by exact lower-cased neighbourhood and area name."""
    names = codes.select("lga_code", F.lower("lga_name").alias("_name")).distinct()
    r = rows.withColumn("_name", F.lower("listing_neighbourhood"))
    return r.join(names, "_name", "inner")


def listings_per_capita(staged: DataFrame, codes: DataFrame, g01: DataFrame) -> DataFrame:
    """Active listings per thousand residents per area and month."""
    rows = _area_rows(staged, codes)
    out = rows.groupBy("lga_code", "_name", "month_year").agg(
        F.count_distinct(F.when(F.col("has_availability") == "t", F.col("listing_id"))).alias("active_listings")
    )
    pop = g01.select(F.expr("substring(lga_code, 4)").alias("lga_code"), F.col("total_pop_p").cast("long").alias("population"))
    pop = pop.where(F.col("lga_code").isNotNull())
    out = out.join(pop, "lga_code", "left")
    return out.select(
        "lga_code",
        F.col("_name").alias("lga_name"),
        "month_year",
        "active_listings",
        "population",
        safe_ratio(F.col("active_listings") * 1000, F.col("population")).alias("listings_per_1000"),
    )


def revenue_vs_rent(snapshot: DataFrame, codes: DataFrame, g02: DataFrame) -> DataFrame:
    """Median monthly revenue of an active listing against the area's median monthly rent."""
    rev = F.col("price") * (F.lit(30) - F.col("availability_30"))
    rows = snapshot.where((F.col("has_availability") == "t") & F.col("price").isNotNull() & F.col("availability_30").isNotNull())
    rows = _area_rows(rows.withColumn("_rev", rev), codes)
    out = rows.groupBy("lga_code", "month_year").agg(F.count(F.lit(1)).alias("listings"), F.median("_rev").alias("median_revenue"))
    rent = (
        g02.select(F.col("lga_code").alias("_ckey"), (F.col("median_rent_weekly").cast("double") * 52 / 12).alias("monthly_rent"))
    )
    out = out.withColumn("_ckey", _census_key()).join(rent, "_ckey", "left")
    return out.select(
        "lga_code", "month_year", "listings", "median_revenue", "monthly_rent", safe_ratio(F.col("median_revenue"), F.col("monthly_rent")).alias("revenue_to_rent")
    )
