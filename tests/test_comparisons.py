"""Area comparisons, figure vintages and the host history merge against plain Python on made-up rows."""

import math
import random
import unicodedata
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from staylake.plans import history, marts
from staylake.plans.vintages import monthly_figures_vintages

MONTHS = ["11_2020", "12_2020", "01_2021", "03_2021"]
NEXT = {"12_2020": "11_2020", "01_2021": "12_2020"}
SCHEMA = (
    "listing_id string, month_year string, host_id string, host_name string, host_since string, host_superhost string, host_neighbourhood string,"
    " listing_neighbourhood string, price long, has_availability string, availability_30 long, number_of_reviews long, source_file string"
)
NAMES = SCHEMA.replace(" string", "").replace(" long", "").replace(" ", "").split(",")


@pytest.fixture(scope="module")
def rows():
    """One row per listing and month, with spellings of one name, nulls, gaps and prices of zero."""
    rnd, out = random.Random(5), []
    for i in range(60):
        for m in MONTHS:
            if rnd.random() < 0.8:
                host = str(i % 7)
                out.append((
                    str(i), m, host, rnd.choice(["A", "B"]), None, rnd.choice("tf"), rnd.choice(["Bé", "Bé ", "north", "both", "nowhere", None]),
                    rnd.choice(["Bé", "BÉ", "alpha ", "Alpha", "twice", None]), rnd.choice([0, 50, 80, 120, None]), rnd.choice("tttf"),
                    rnd.choice([0, 10, 30, None]), rnd.choice([1, 2, 3, None]), f"data/{m}.csv",
                ))
    return out


def _clean(name):
    return None if name is None else unicodedata.normalize("NFC", name).strip().lower()


def _dicts(rows):
    return [dict(zip(NAMES, r)) for r in rows]


def test_monthly_figures_vintages(spark, rows):
    start = datetime(2021, 1, 1, 22, tzinfo=timezone.utc)
    files = {f"data/{m}.csv": start + timedelta(days=i) for i, m in enumerate(MONTHS)} | {"data/11_2020_2.csv": start + timedelta(days=9)}
    late = [(*r[:7], "Alpha", 999, *r[9:12], "data/11_2020_2.csv") for r in rows[::3] if r[1] == "11_2020"]
    manifest = spark.createDataFrame([(p, t) for p, t in files.items()], "path string, landed_at timestamp")
    want, last = set(), defaultdict(lambda: (0, None, None))
    number = defaultdict(int)
    for day in sorted({t.date() for t in files.values()}):
        state = {}
        for r in sorted((r for r in _dicts(rows + late) if files[r["source_file"]].date() <= day), key=lambda r: files[r["source_file"]]):
            state[r["listing_id"], r["month_year"]] = r
        groups = defaultdict(list)
        for r in state.values():
            groups[r["listing_neighbourhood"] and r["listing_neighbourhood"].lower(), r["month_year"]].append(r)
        for g in groups.keys() | last.keys():
            free = [r for r in groups.get(g, []) if r["availability_30"] is not None]
            nights = [30 - r["availability_30"] for r in free if r["has_availability"] == "t"]
            revenue = [r["price"] * (30 - r["availability_30"]) for r in free if r["price"] is not None]
            now = (len(groups.get(g, [])), sum(nights) if nights else None, sum(revenue) if revenue else None)
            if now != last[g]:
                number[g] += 1
                last[g] = now
                want.add((*g, number[g], day, *now))
    got = monthly_figures_vintages(spark.createDataFrame(rows + late, SCHEMA), manifest)
    assert set(map(tuple, got.collect())) == want and got.count() == len(want)


def test_host_month_merge(spark, rows):
    snapshot = spark.createDataFrame(rows, SCHEMA)
    merged = None
    for m in MONTHS:
        month = snapshot.where(f"month_year = '{m}'")
        if merged is None:
            merged = history.host_scd2_history(month)
        for _ in range(2):  # a repeated merge changes nothing
            merged = spark.createDataFrame(history.merge_host_month(merged, month).collect(), history.merge_host_month(merged, month).schema)
    want = history.host_scd2_history(snapshot)
    assert sorted(map(repr, merged.select(*want.columns).collect())) == sorted(map(repr, want.collect()))


def test_a_hot_host_is_counted_before_the_join(spark):
    listing = spark.range(4000).selectExpr(
        "cast(id as string) listing_id", "'05_2020' month_year", "if(id < 2000, 'hot', cast(id as string)) host_id", "'a' listing_neighbourhood",
        "100 + id % 5 price", "'t' has_availability", "10L availability_30", "90L review_scores_rating",
    )
    hosting = listing.selectExpr("host_id", "'t' host_superhost")
    joined = marts.weighted_host_prices(listing.select("listing_id"), listing, hosting, marts.AREA)
    hot = joined.where("host_id = 'hot'").collect()
    assert len(hot) == 5 and sum(r["_w"] for r in hot) == 2000 * 2000
