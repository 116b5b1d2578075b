"""Census, delivery and name-cleaning jobs on small made-up rows, with missing codes, repeated lines and late files."""

import unicodedata
from datetime import datetime, timedelta, timezone

import pytest

from staylake.plans import census, cleaning, delivery
from staylake.sources.landing import AGE_GROUPS
from staylake.sources.routing import route_files
from staylake.sources.tables import MANIFEST_SCHEMA, RAW_LISTING_FIELDS, RAW_LISTING_SCHEMA


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _expect(df, *rows):
    assert _rows(df) == sorted(rows, key=repr)


@pytest.fixture(scope="module")
def codes(spark):
    return spark.createDataFrame([("1", "Alpha"), ("1", "Alpha"), ("2", "Béta"), ("3", "Gamma")], "lga_code string, lga_name string")


@pytest.fixture(scope="module")
def g01(spark):
    """Ten men and twelve women per age group; the totals of the first area fit, the second has none."""
    bands = len(AGE_GROUPS) - 1
    first = [n * (bands if g == AGE_GROUPS[0] else 1) for g in AGE_GROUPS for n in (10, 12, 22)]
    names = [f"{g}_{s} long" for g in AGE_GROUPS for s in "mfp"]
    return spark.createDataFrame([("LGA1", *first), ("LGA9", *[0] * 3, *first[3:])], ", ".join(["lga_code string", *names]))


@pytest.fixture(scope="module")
def g02(spark):
    return spark.createDataFrame(
        [("LGA1", 40, 300, 900, 2.5), ("LGA2", 35, 0, 800, 2.0)],
        "lga_code string, median_age long, median_rent_weekly long, median_tot_hhd_inc_weekly long, avg_household_size double",
    )


def test_census(codes, g01, g02):
    bands = len(AGE_GROUPS) - 1
    _expect(
        census.census_lga_profile(codes, g01, g02),
        ("1", "alpha", 22 * bands, 40, 300, 900, 2.5), ("2", "béta", None, 35, 0, 800, 2.0), ("3", "gamma", None, None, None, None, None),
    )
    shares = _rows(census.census_age_shares(g01))
    assert len(shares) == 2 * bands
    assert all(r[2:5] == (22, 10, 12) and r[5] == (1 / bands if r[0] == "LGA1" else None) and r[6] == 10 / 22 for r in shares)
    n = 10 * bands
    _expect(
        census.census_consistency_check(g01),
        ("LGA9", "band_sum:m", 0, n, n), ("LGA9", "band_sum:f", 0, 12 * bands, 12 * bands), ("LGA9", "band_sum:p", 0, 22 * bands, 22 * bands),
    )
    _expect(census.census_code_coverage(codes, g01, g02), ("2", "béta", True, False, True), ("3", "gamma", True, False, False), ("9", None, False, True, False))


def test_listings_against_census(spark, codes, g01, g02):
    rows = spark.createDataFrame(
        [("1", "ALPHA", "t", 100, 20), ("1", "alpha", "t", 100, 20), ("2", "Alpha", "f", 50, 0), ("3", "Béta", "t", 10, 0), ("4", "nowhere", "t", 10, 0)],
        "listing_id string, listing_neighbourhood string, has_availability string, price long, availability_30 long",
    ).selectExpr("*", "'10_2020' month_year")
    people = 22 * (len(AGE_GROUPS) - 1)
    _expect(census.listings_per_capita(rows, codes, g01), ("1", "alpha", "10_2020", 1, people, 1000 / people), ("2", "béta", "10_2020", 1, None, None))
    _expect(census.revenue_vs_rent(rows, codes, g02), ("1", "10_2020", 2, 1000.0, 1300.0, 1000 / 1300), ("2", "10_2020", 1, 300.0, 0.0, None))


START = datetime(2020, 11, 1, tzinfo=timezone.utc)
FILES = [("data/10_2020.csv", 0), ("data/11_2020.csv", 30), ("data/10_2020_2.csv", 31), ("data/12_2020.csv", 60), ("data/notes.txt", 61), ("data/NSW_LGA_CODE.csv", 5)]


@pytest.fixture(scope="module")
def manifest(spark):
    return spark.createDataFrame([(i, p, 10, START + timedelta(days=d)) for i, (p, d) in enumerate(FILES)], MANIFEST_SCHEMA)


def test_files(manifest):
    routed = {r["path"]: (r["raw_table"], r["month_year"]) for r in route_files(manifest).collect()}
    assert routed["data/10_2020_2.csv"] == ("listings", "10_2020") and routed["data/notes.txt"] == (None, None)
    assert routed["data/NSW_LGA_CODE.csv"][0] and routed["data/NSW_LGA_CODE.csv"][1] is None
    new = delivery.new_files_since(manifest, "2020-11-01 00:00:00", "2020-12-02 00:00:00")
    assert sorted(r["file_id"] for r in new.collect()) == [1, 2, 5]  # the first moment is out, the last one in


def test_line_counts(spark, manifest):
    good = ["1", "1", "2020-10-01", "7", "Ann", "1/2/2015", "t", "North", "Alpha", "Flat", "Entire", "2", "100", "t", "10", "3", "90", *["9"] * 5]
    bad = [*good[:12], "$1,250.00", *good[13:]]
    empty = [good[0], "NULL", None, *good[3:]]
    lines = [(FILES[0][0], *good), (FILES[0][0], *bad), (FILES[1][0], *good), (FILES[2][0], *empty), (FILES[2][0], *good)]
    raw = spark.createDataFrame(lines, RAW_LISTING_SCHEMA)
    audit = {r["path"]: (r["lines"], r["staged_lines"], r["quarantined_lines"], r["late"]) for r in delivery.file_load_audit(raw, manifest).collect()}
    assert audit == {FILES[0][0]: (2, 1, 1, False), FILES[1][0]: (1, 1, 0, False), FILES[2][0]: (2, 2, 0, True), FILES[3][0]: (0, 0, 0, False)}
    counts = delivery.on_time_monthly_counts(raw.where("price = '100'"), manifest).drop("deadline")
    _expect(counts, ("10_2020", 1, 2, 1), ("11_2020", 1, 0, 0))
    profile = delivery.null_token_profile(raw)
    assert profile.count() == len(RAW_LISTING_FIELDS) * len(delivery.NULL_KINDS)
    _expect(profile.where("rows > 0"), ("scrape_id", "NULL", 1), ("last_scraped", "null", 1))


def test_names(spark, codes):
    composed = "Béta"
    decomposed = unicodedata.normalize("NFD", composed)
    names = [("1", "Alpha"), ("1", "Alpha"), ("2", "ALPHA "), ("3", decomposed), ("4", composed), ("5", None), ("6", "nowhere")]
    rows = spark.createDataFrame(names, "listing_id string, listing_neighbourhood string")
    _expect(
        cleaning.neighbourhood_name_variants(rows),
        ("alpha", "Alpha", 2, 2), ("alpha", "ALPHA ", 1, 2), ("béta", decomposed, 1, 2), ("béta", composed, 1, 2), ("nowhere", "nowhere", 1, 1),
    )
    lower = lambda df, c: df.selectExpr("*", f"lower({c}) _l").drop(c).withColumnRenamed("_l", c)
    found = cleaning.unmatched_neighbourhoods(lower(rows, "listing_neighbourhood"), lower(codes, "lga_name"))
    _expect(found, ("alpha ", 1, 1, True), (decomposed.lower(), 1, 1, True), ("nowhere", 1, 1, False))
    suburbs = spark.createDataFrame([("ALPHA", "NORTH"), ("ALPHA", "BOTH"), ("GAMMA", "BOTH"), ("LOST", "FAR")], "lga_name string, suburb_name string")
    hosts = spark.createDataFrame(
        [("10", "north ", "t", 100), ("10", "NORTH", "t", 50), ("11", decomposed, "f", 10), ("12", "both", "t", 1), ("13", "far", "t", 2), ("14", None, "t", 3)],
        "host_id string, host_neighbourhood string, has_availability string, price long",
    ).selectExpr("*", "10L availability_30", "'10_2020' month_year")
    _expect(
        cleaning.host_area_resolution(hosts, codes, suburbs),
        ("north", "suburb", "1", 2), ("béta", "lga", "2", 1), ("both", "ambiguous", None, 1), ("far", "none", None, 1),
    )
    _expect(
        cleaning.dm_host_neighbourhood_by_suburb(hosts, codes, suburbs),
        ("10_2020", "alpha", 1, 3000, 3000.0), ("10_2020", "béta", 1, None, None), ("10_2020", None, 3, 120, 40.0),
    )
