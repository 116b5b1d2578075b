"""Market analyses against plain Python on made-up rows with ties, nulls, odd values and mixed spellings."""

import random
from collections import defaultdict
from statistics import correlation, mean, median

import pytest

from staylake.plans import market

MONTHS = ["11_2020", "12_2020", "01_2021"]
SCHEMA = (
    "listing_id string, month_year string, host_id string, host_since string, listing_neighbourhood string, room_type string, accommodates long,"
    " price long, has_availability string, availability_30 long, review_scores_rating long, review_scores_accuracy long,"
    " review_scores_cleanliness long, review_scores_checkin long, review_scores_communication long, review_scores_value long"
)
NAMES = [c.split()[0] for c in SCHEMA.split(", ")]


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    out = []
    for i in range(150):
        for m in MONTHS:
            rating = rnd.choice([None, 20, 79, 80, 95, 100])
            out.append((
                str(i), m, rnd.choice(["1", "1", str(i % 40), None]), rnd.choice(["1/2/2015", "31/02/2017", "03/11/2016", None]),
                rnd.choice(["Alpha", "ALPHA", "Beta", None]), rnd.choice(["Entire home/apt", "Private room", "Tent", None]), rnd.choice([0, 2, 3, None]),
                rnd.choice([0, 50, 60, 60, 70, 80, 5000, None]), rnd.choice(["t", "t", "f", "T"]), rnd.choice([0, 10, 30, None]),
                rating, *(None if rating is None else rnd.choice([None, 2, 8, 10]) for _ in range(4)), 9,
            ))
    return [dict(zip(NAMES, r)) for r in out]


@pytest.fixture(scope="module")
def snapshot(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA).cache()


def _area(r):
    return r["listing_neighbourhood"] and r["listing_neighbourhood"].lower()


def _groups(rows, key, keep=lambda r: True):
    out = defaultdict(list)
    for r in rows:
        if keep(r):
            out[key(r)].append(r)
    return out


def _priced(r):
    return r["has_availability"] == "t" and r["price"] is not None


def _area_month(r):
    return _area(r), r["month_year"]


def _quantile(values, q):
    """Linear interpolation between the two nearest of the sorted values."""
    values, at = sorted(values), q * (len(values) - 1)
    low = int(at)
    return values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low])


def _same(got, keys, want):
    """Compare rows by their first ``keys`` columns, numbers nearly."""
    rows = [tuple(r) for r in got.collect()]
    found = {r[:keys]: r[keys:] for r in rows}
    assert len(found) == len(rows) and found.keys() == want.keys()
    for k, v in want.items():
        assert found[k] == pytest.approx(v), k


def test_price_statistics(snapshot, rows):
    groups = _groups(rows, _area_month, _priced)
    prices = {k: [r["price"] for r in g] for k, g in groups.items()}
    _same(market.price_percentiles_by_area(snapshot), 2, {k: (len(p), *(_quantile(p, q) for q in (0.1, 0.25, 0.5, 0.75, 0.9))) for k, p in prices.items()})
    outliers = {}
    for k, g in groups.items():
        q1, q3 = (_quantile(prices[k], q) for q in (0.25, 0.75))
        for r in g:
            far = 1.5 * (q3 - q1)
            if not q1 - far <= r["price"] <= q3 + far:
                outliers[r["listing_id"], r["month_year"], k[0], r["price"]] = (q1, q3, "high" if r["price"] > q3 else "low")
    assert outliers
    got = {tuple(r)[:4]: tuple(r)[4:] for r in market.price_outliers(snapshot).collect()}
    assert got == outliers
    for r in market.approx_price_quantiles(snapshot).collect():
        p = sorted(prices[r[0], r[1]])
        assert r["n"] == len(p) and r["approx_p50"] in p and abs(p.index(r["approx_p50"]) - len(p) / 2) <= p.count(r["approx_p50"]) + 1


def test_price_per_guest_and_occupancy(snapshot, rows):
    guests = _groups(rows, lambda r: (r["room_type"], r["accommodates"], r["month_year"]), lambda r: _priced(r) and r["accommodates"])
    each = {k: [r["price"] / r["accommodates"] for r in g] for k, g in guests.items()}
    _same(market.price_per_guest(snapshot), 3, {k: (len(v), mean(v), median(v)) for k, v in each.items()})
    free = _groups(rows, lambda r: (r["room_type"], r["month_year"]), lambda r: r["has_availability"] == "t" and r["availability_30"] is not None)
    nights = {k: [30 - r["availability_30"] for r in g] for k, g in free.items()}
    _same(market.occupancy_by_room_type(snapshot), 2, {k: (len(v), sum(v), sum(v) / len(v) / 30) for k, v in nights.items()})


def test_review_scores(snapshot, rows):
    rated = _groups(rows, lambda r: r["month_year"], lambda r: r["review_scores_rating"] is not None)
    bands = _groups(rows, lambda r: (r["month_year"], (r["review_scores_rating"] or 0) // 10 * 10), lambda r: r["review_scores_rating"] is not None)
    _same(market.review_score_histogram(snapshot), 2, {k: (len(g), len(g) / len(rated[k[0]])) for k, g in bands.items()})
    want = {}
    for m, g in rated.items():
        out = [len(g)]
        for s in market.SUBSCORES[:-1]:
            pairs = [(r["review_scores_rating"], r[f"review_scores_{s}"]) for r in g if r[f"review_scores_{s}"] is not None]
            out.append(correlation(*zip(*pairs)))
        want[m,] = (*out, None)  # the last score never varies
    _same(market.review_subscore_correlation(snapshot), 1, want)


def test_room_types_and_revenue(snapshot, rows):
    shares = {}
    for k, g in _groups(rows, _area_month).items():
        n = [sum(r["room_type"] == t for r in g) for _, t in market.ROOM_TYPES]
        shares[k] = (len(g), *(x / len(g) for x in n), (len(g) - sum(n)) / len(g))
    _same(market.room_type_mix_by_area(snapshot), 2, shares)
    paid = [(r, r["price"] * (30 - r["availability_30"])) for r in rows if r["price"] is not None and r["availability_30"] is not None]
    totals = defaultdict(lambda: [0, 0])
    for r, revenue in paid:
        keys = (r["month_year"], _area(r), r["room_type"])
        for level in range(4):
            total = totals[level, *keys[: 3 - level], *[None] * level]
            total[0] += revenue
            total[1] += 1
    _same(market.revenue_rollup_area_room(snapshot), 4, {k: tuple(v) for k, v in totals.items()})
    hosts = defaultdict(lambda: [0, set()])
    for r, revenue in paid:
        if r["host_id"] and r["has_availability"] == "t":
            hosts[r["month_year"], r["host_id"]][0] += revenue
            hosts[r["month_year"], r["host_id"]][1].add(r["listing_id"])
    top = {}
    for (m, h), (revenue, seen) in hosts.items():
        rank = 1 + sum(v[0] > revenue for k, v in hosts.items() if k[0] == m)
        if rank <= 10:
            top[m, h] = (revenue, len(seen), rank)
    _same(market.top_hosts_by_revenue(snapshot), 2, top)


def test_hosts(snapshot, rows):
    sizes = {k: len({r["listing_id"] for r in g}) for k, g in _groups(rows, lambda r: (r["month_year"], r["host_id"]), lambda r: r["host_id"]).items()}
    bands = defaultdict(list)
    for (m, _), n in sizes.items():
        bands[m, next(name for name, _, high in market.PORTFOLIO_BANDS if high is None or n <= high)].append(n)
    total = {m: sum(n for (k, _), n in sizes.items() if k == m) for m in MONTHS}
    _same(market.host_portfolio_size(snapshot), 2, {k: (len(v), sum(v), sum(v) / total[k[0]]) for k, v in bands.items()})
    year = {"1/2/2015": 2015, "03/11/2016": 2016}
    cohorts = {}
    for k, g in _groups(rows, lambda r: (year.get(r["host_since"]), r["month_year"]), lambda r: r["host_id"]).items():
        active = sum(r["has_availability"] == "t" for r in g)
        cohorts[k] = (len({r["host_id"] for r in g}), len(g), active, active / len(g))
    _same(market.host_tenure_cohorts(snapshot), 2, cohorts)


def test_market_summary(snapshot, rows):
    want = {}
    for m, g in _groups(rows, lambda r: r["month_year"]).items():
        active = [r for r in g if r["has_availability"] == "t"]
        nights = sum(30 - r["availability_30"] for r in active if r["availability_30"] is not None)
        prices = [r["price"] for r in active if r["price"] is not None]
        want[m,] = (len(g), len(g), len({r["host_id"] for r in g} - {None}), len(active), median(prices), nights)
    _same(market.monthly_market_summary(snapshot), 1, want)
    for r in market.approx_distinct_listings_by_area(snapshot).collect():
        n = sum(_area_month(x) == (r[0], r[1]) for x in rows)
        assert r["exact_rows"] == n and abs(r["approx_listings"] - n) <= 0.1 * n


def test_area_series(spark):
    # made up for the test: a gap in February, a month without revenue, a tie for the first place and a missing area
    series = [("a", "12_2020", 5), ("a", "01_2021", None), ("a", "03_2021", 7), ("a", "04_2021", 1), ("b", "12_2020", 5), ("c", "12_2020", 2), (None, "12_2020", 9)]
    revenue = spark.createDataFrame(series, "listing_neighbourhood string, month_year string, rev long")
    rolling = {("a", "12_2020"): (5, 5, 1), ("a", "01_2021"): (0, 5, 2), ("a", "03_2021"): (7, 7, 2), ("a", "04_2021"): (1, 8, 2), ("b", "12_2020"): (5, 5, 1), ("c", "12_2020"): (2, 2, 1)}
    _same(market.rolling_revenue_three_months(revenue), 2, rolling)
    running = {("a", "12_2020"): (5, 5), ("a", "01_2021"): (0, 5), ("a", "03_2021"): (7, 12), ("a", "04_2021"): (1, 13), ("b", "12_2020"): (5, 5), ("c", "12_2020"): (2, 2)}
    _same(market.cumulative_stays_by_area(revenue.withColumnRenamed("rev", "total_number_of_stays")), 2, running)
    top = {("12_2020", "a"): (5, 1, 5 / 12), ("12_2020", "b"): (5, 1, 5 / 12), ("03_2021", "a"): (7, 1, 1), ("04_2021", "a"): (1, 1, 1)}
    _same(market.top_neighbourhoods_by_revenue(revenue, 2), 2, top)
