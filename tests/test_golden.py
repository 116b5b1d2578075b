"""End-to-end check of the three marts on a small hand-made delivery.

All rows are invented for the test. Host 1 has four rows over the months and
host 3 two, so listing rows repeat in the host join; listing 104 changes area
spelling and so has two fact rows.
"""

import pytest

from staylake.plans import marts, staging, star
from staylake.sources.tables import RAW_LISTING_SCHEMA

FLAT = ("Flat", "Entire", "2")
HOUSE = ("House", "Private", "4")

# month, listing, host, superhost, host area, listing area, property, price, available, availability_30, rating
ROWS = [
    ("11_2020", "101", "1", "t", "Alpha", "Alpha", FLAT, "100", "t", "10", "90"),
    ("11_2020", "102", "1", "t", "Alpha", "ALPHA", FLAT, "200", "t", "20", "80"),
    ("11_2020", "103", "2", "f", "Northside", "Alpha", HOUSE, "400", "t", "0", "NULL"),
    ("12_2020", "101", "1", "f", "Alpha", "Alpha", FLAT, "120", "t", "5", "90"),
    ("12_2020", "103", "2", "f", "Northside", "Alpha", HOUSE, "400", "f", "10", "70"),
    ("12_2020", "104", "3", "t", "Beta", "Beta", FLAT, "50.5", "t", "30", "100"),
    ("01_2021", "101", "1", "f", "Alpha", "Alpha", FLAT, "150", "t", "15", "95"),
    ("01_2021", "104", "3", "t", "Beta", "\\N", FLAT, "60", "t", "25", "100"),
]


def _raw(spark):
    lines = []
    for month, lid, host, sup, harea, larea, prop, price, avail, a30, rating in ROWS:
        lines.append(
            (f"data/{month}.csv", lid, "1", "2020-01-01", host, f"Host {host}", "1/2/2015", sup, harea, larea, *prop, price, avail, a30, "3", rating, "9", "9", "9", "9", "9")
        )
    raw = spark.createDataFrame(lines, RAW_LISTING_SCHEMA)
    codes = spark.createDataFrame([("10010", "Alpha"), ("10020", "Beta")], "lga_code string, lga_name string")
    suburbs = spark.createDataFrame([("ALPHA", "NORTHSIDE"), ("ALPHA", "SOUTHSIDE")], "lga_name string, suburb_name string")
    return raw, codes, suburbs


@pytest.fixture(scope="module")
def star_tables(spark):
    raw, codes, suburbs = _raw(spark)
    staged = staging.stage_listings(raw)
    lga = star.dim_lga(staging.stage_lga_codes(codes), staging.stage_lga_suburbs(suburbs))
    return staged, star.dim_listing(staged), star.dim_hosting(staged), lga, star.fact_table(staged, lga)


def _rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_star_schema_sizes(star_tables):
    staged, listing, hosting, lga, fact = star_tables
    assert hosting.count() == 8 and lga.count() == 3
    assert sorted(map(tuple, fact.collect()), key=repr) == sorted(
        [("101", "1", "10010"), ("102", "1", "10010"), ("103", "2", "10010"), ("104", "3", "10020"), ("104", "3", None)], key=repr
    )
    assert staged.where("listing_id = '104' and month_year = '12_2020'").first()["price"] == 51


def test_mart_one(star_tables):
    _, listing, hosting, _, fact = star_tables
    mart = marts.build_mart(fact, listing, hosting, marts.AREA)
    cols = [
        "listing_neighbourhood", "month_year", "total_listings", "active_listings_rate", "true_min_price_active_listings",
        "true_max_price_active_listings", "true_avg_price_active_listings", "true_median_price_active_listings",
        "total_distinct_hosts", "total_superhost_count", "true_avg_review_score_rating", "percentage_change_active",
        "percentage_change_inactive", "total_number_of_stays", "avg_rev",
    ]
    got = {(r[0], r[1]): r for r in _rows(mart, cols)}
    expected = [
        ("alpha", "01_2021", 1, 100.0, 150, 150, 150.0, 150.0, 1, 2, 95.0, None, None, 15, 2250.0),
        ("alpha", "11_2020", 3, 100.0, 100, 400, 200.0, 200.0, 2, 2, 85.0, "200%", None, 60, 16000 / 3),
        ("alpha", "12_2020", 2, 50.0, 120, 120, 120.0, 120.0, 2, 2, 90.0, "-67%", None, 25, 5500.0),
        ("beta", "12_2020", 1, 100.0, 51, 51, 51.0, 51.0, 1, 1, 100.0, None, None, 0, 0.0),
        (None, "01_2021", 1, None, 60, 60, 60.0, 60.0, 1, 1, 100.0, None, None, None, None),
    ]
    assert len(got) == len(expected)
    for row in expected:
        assert got[(row[0], row[1])] == pytest.approx(row)
    rate = marts.superhost_price(fact, listing, hosting, marts.AREA).where("listing_neighbourhood = 'alpha' and month_year = '01_2021'")
    assert rate.first()["superhost_rate"] == 200.0


def test_mart_two(star_tables):
    _, listing, hosting, _, fact = star_tables
    mart = marts.build_mart(fact, listing, hosting, marts.PROPERTY)
    cols = [
        "property_type", "month_year", "total_listings", "active_listings_rate", "true_min_price_active_listings",
        "true_max_price_active_listings", "true_avg_price_active_listings", "true_median_price_active_listings",
        "total_distinct_hosts", "total_superhost_count", "true_avg_review_score_rating", "percentage_change_active",
        "percentage_change_inactive", "total_number_of_stays", "avg_rev",
    ]
    got = {(r[0], r[1]): r for r in _rows(mart, cols)}
    expected = [
        ("Flat", "01_2021", 2, 100.0, 60, 150, 105.0, 105.0, 2, 3, 97.5, None, None, 20, 1275.0),
        ("Flat", "11_2020", 2, 100.0, 100, 200, 150.0, 150.0, 1, 2, 85.0, "0%", None, 30, 2000.0),
        ("Flat", "12_2020", 2, 100.0, 51, 120, 85.5, 85.5, 2, 3, 95.0, "0%", None, 25, 1500.0),
        ("House", "11_2020", 1, 100.0, 400, 400, 400.0, 400.0, 1, 1, None, None, None, 30, 12000.0),
        ("House", "12_2020", 1, 0.0, None, None, None, None, 1, 1, None, "-100%", None, None, 8000.0),
    ]
    assert len(got) == len(expected)
    for row in expected:
        assert got[(row[0], row[1])] == pytest.approx(row)


def test_mart_three(star_tables):
    _, listing, hosting, lga, _ = star_tables
    mart = marts.host_neighbourhood(listing, hosting, lga)
    got = _rows(mart, ["month_year", "lga_name", "unique_hosts", "estimated_revenue", "estimated_revenue_per_host"])
    expected = [
        ("01_2021", "alpha", 1, 18000, 18000.0),
        ("01_2021", "beta", 1, 600, 600.0),
        ("11_2020", "alpha", 1, 32000, 32000.0),
        ("11_2020", None, 1, 24000, 24000.0),
        ("12_2020", "alpha", 1, 24000, 24000.0),
        ("12_2020", "beta", 1, 0, 0.0),
        ("12_2020", None, 1, None, None),
    ]
    assert got == sorted(expected, key=repr)


def test_stored_tables_assemble_the_same_mart(star_tables):
    _, listing, hosting, _, fact = star_tables
    keys = marts.AREA
    figures = [marts.total_stays(listing, keys), marts.percent_change(listing, keys), marts.est_rev(listing, keys)]
    mart = marts.assemble_mart(marts.superhost_price(fact, listing, hosting, keys), figures, keys)
    want = marts.build_mart(fact, listing, hosting, keys)
    assert mart.columns == want.columns and _rows(mart, want.columns) == _rows(want, want.columns)


def test_hosts_and_prices_are_summed_up_apart(star_tables):
    """No row is repeated for each distinct count, with a median to keep for each host."""
    _, listing, hosting, _, fact = star_tables
    figures = marts.superhost_price(fact, listing, hosting, marts.AREA)
    assert "Expand" not in figures._jdf.queryExecution().optimizedPlan().toString()
    row = figures.where("listing_neighbourhood = 'alpha' and month_year = '11_2020'").first()
    assert (row["total_distinct_hosts"], row["true_min_price_active_listings"], row["true_max_price_active_listings"]) == (2, 100, 400)
