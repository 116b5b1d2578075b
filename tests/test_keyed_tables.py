"""Stored keyed tables: merging files as they land equals one load of all files."""

from datetime import datetime, timedelta, timezone

import pytest

from staylake.plans import history, keyed_tables
from staylake.plans.refresh import Warehouse

# made up for the test: listing, month, host, price, file; file c corrects a month that file a delivered
ROWS = [
    ("1", "12_2020", "10", 100, "data/12_2020.csv"),
    ("2", "12_2020", "10", 80, "data/12_2020.csv"),
    ("2", "12_2020", "10", 80, "data/12_2020.csv"),
    (None, "12_2020", "10", 70, "data/12_2020.csv"),
    ("1", "01_2021", "11", None, "data/01_2021.csv"),
    ("3", "01_2021", "11", 60, "data/01_2021.csv"),
    ("2", "12_2020", "12", 90, "data/12_2020_2.csv"),
]
FILES = ["data/12_2020.csv", "data/01_2021.csv", "data/12_2020_2.csv"]
TEXTS = ("host_name", "host_since", "host_superhost", "host_neighbourhood", "listing_neighbourhood", "property_type", "room_type", "has_availability")
NUMBERS = ("accommodates", "availability_30", "number_of_reviews", *(f"review_scores_{x}" for x in ("rating", "accuracy", "cleanliness", "checkin", "communication", "value")))


def _staged(spark):
    rows = spark.createDataFrame(ROWS, "listing_id string, month_year string, host_id string, price long, source_file string")
    return rows.selectExpr("*", *[f"'t' {c}" for c in TEXTS], *[f"1L {c}" for c in NUMBERS])


def _manifest(spark, order):
    start = datetime(2021, 1, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(p, start + timedelta(days=i)) for i, p in enumerate(order)], "path string, landed_at timestamp")


def _same(a, b):
    return sorted(map(repr, a.select(*b.columns).collect())) == sorted(map(repr, b.collect()))


@pytest.mark.parametrize("order", [FILES, FILES[::-1]])
def test_merging_files_as_they_land(spark, scratch, order):
    wh, staged = Warehouse(spark, str(scratch / "wh")), _staged(spark)
    for n in (1, 2, 2, 3):  # the second merge runs twice
        landed = _manifest(spark, order[:n])
        here = staged.where(staged.source_file.isin(order[:n]))
        snapshot = keyed_tables.merge_snapshot(wh, here, landed, resume=True)
        state = keyed_tables.merge_listing_state(wh, snapshot, resume=True)
        whole = history.latest_listing_snapshot(here, landed)
        assert _same(snapshot, whole)
        assert _same(state, history.listing_current_state(whole))
    price = {(r.listing_id, r.month_year): r.price for r in snapshot.collect()}
    assert price == {("1", "12_2020"): 100, ("2", "12_2020"): 90 if order == FILES else 80, ("1", "01_2021"): None, ("3", "01_2021"): 60}
    hosts = {r.host_id: (r.last_month, r.listings) for r in keyed_tables.write_host_dim(wh, snapshot).collect()}
    assert hosts["11"] == ("01_2021", 2) and hosts["10"][0] == "12_2020" and ("12" in hosts) == (order == FILES)


def test_a_new_load_forgets_the_stored_table(spark, scratch):
    wh, staged = Warehouse(spark, str(scratch / "wh")), _staged(spark)
    keyed_tables.merge_snapshot(wh, staged, _manifest(spark, FILES))
    again = keyed_tables.merge_snapshot(wh, staged.where("listing_id = '3'"), _manifest(spark, FILES))
    assert [r.listing_id for r in again.collect()] == ["3"]
