"""Listing and host history against plain Python on made-up rows with gaps, ties, nulls and repeated lines."""

import random
from collections import Counter, defaultdict

import pytest

from staylake.plans import history

#: Calendar order; as text, the last two come first.
MONTHS = ["10_2020", "11_2020", "12_2020", "01_2021", "02_2021"]
SCHEMA = (
    "listing_id string, month_year string, host_id string, host_name string, host_since string, host_superhost string, host_neighbourhood string,"
    " price long, has_availability string, source_file string"
)
NAMES = [c.split()[0] for c in SCHEMA.split(", ")]


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    out = [
        (
            str(i), m, rnd.choice([str(i % 5), str(i % 5), "9", None]), rnd.choice(["A", "B", None]), None, rnd.choice(["t", "f", None]),
            rnd.choice(["North", "north"]), rnd.choice([0, 50, 80, None]), rnd.choice(["t", "f", "T"]), f"data/{m}.csv",
        )
        for i in range(40)
        for m in MONTHS
        if rnd.random() < 0.6
    ]
    return [dict(zip(NAMES, r)) for r in out]


@pytest.fixture(scope="module")
def snapshot(spark, rows):
    return spark.createDataFrame([tuple(r.values()) for r in rows], SCHEMA).cache()


@pytest.fixture(scope="module")
def by_listing(rows):
    out = defaultdict(list)
    for r in rows:  # already in calendar order
        out[r["listing_id"]].append(r)
    return out


def _same(got, want):
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


def test_price_runs_and_changes(snapshot, by_listing):
    runs, changes = [], []
    for i, seen in by_listing.items():
        mine = []
        for r in seen:
            if mine and mine[-1][2] == r["price"]:
                mine[-1][4:] = [r["month_year"], mine[-1][5] + 1]
            else:
                mine.append([i, len(mine) + 1, r["price"], r["month_year"], r["month_year"], 1])
        runs += map(tuple, mine)
        for a, b in zip(seen, seen[1:]):
            p, q = a["price"], b["price"]
            if None not in (p, q) and p != q:
                changes.append((i, b["month_year"], a["month_year"], p, q, (q - p) * 100.0 / p if p else None))
    _same(history.listing_price_history(snapshot), runs)
    _same(history.listing_price_changes(snapshot), changes)


def test_transfers_between_hosts(snapshot, by_listing):
    want = [
        (i, b["month_year"], a["month_year"], a["host_id"], b["host_id"])
        for i, seen in by_listing.items()
        for a, b in zip(seen, seen[1:])
        if a["host_id"] and b["host_id"] and a["host_id"] != b["host_id"]
    ]
    _same(history.host_listing_transfers(snapshot), want)


def test_presence(snapshot, by_listing):
    staged = snapshot.union(snapshot.where("price = 50"))  # repeated lines count once
    at = {i: [MONTHS.index(r["month_year"]) for r in seen] for i, seen in by_listing.items()}
    churn = []
    for k, m in enumerate(MONTHS):
        here = {i for i, seen in at.items() if k in seen}
        before = {i for i, seen in at.items() if k - 1 in seen}
        new = {i for i in here if at[i][0] == k}
        churn.append((m, len(here), len(new), len(here - before - new), len(before - here)))
    _same(history.listing_churn_by_month(staged), churn)
    gaps = [(i, MONTHS[s[0]], MONTHS[s[-1]], len(s), s[-1] - s[0] + 1 - len(s)) for i, s in at.items() if s[-1] - s[0] + 1 > len(s)]
    _same(history.listing_gaps(staged), gaps)
    life = [
        (i, s[0]["month_year"], s[-1]["month_year"], len(s), sum(r["has_availability"] == "t" for r in s), len({r["host_id"] for r in s} - {None}))
        for i, s in by_listing.items()
    ]
    _same(history.listing_lifetime(staged), life)


def _host_months(rows):
    out = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["host_id"]:
            out[r["host_id"]][r["month_year"]].append(r)
    return out


def test_superhost_transitions(snapshot, rows):
    want = []
    for host, months in _host_months(rows).items():
        last = None
        for m in [m for m in MONTHS if m in months]:
            n = Counter(r["host_superhost"] for r in months[m])
            flag = "t" if n["t"] > n["f"] else "f" if n["f"] else None
            if flag and last and last[1] != flag:
                want.append((host, m, *last, flag, flag == "t"))
            last = (m, flag) if flag else last
    _same(history.superhost_transitions(snapshot), want)


def test_host_versions(snapshot, rows):
    want = []
    for host, months in _host_months(rows).items():
        mine = []
        for m in [m for m in MONTHS if m in months]:
            values = []
            for c in history.HOST_ATTRIBUTES:
                n = Counter(r[c] for r in months[m] if r[c] is not None)
                values.append(min(n, key=lambda v: (-n[v], v)) if n else None)
            values[3] = values[3].lower()
            if mine and mine[-1][5:] == values:
                mine[-1][3] = m
            else:
                mine.append([host, len(mine) + 1, m, m, False, *values])
        mine[-1][4] = True
        want += map(tuple, mine)
    _same(history.host_scd2_history(snapshot), want)


def test_repeated_deliveries(spark):
    # made up for the test: a line repeated in one file, one changed by a second file, one delivered once, two without an id
    lines = [("1", "a", 5), ("1", "a", 5), ("2", "a", 5), ("2", "b", 6), ("3", "a", 5), (None, "a", 5), (None, "a", 5)]
    staged = spark.createDataFrame(lines, "listing_id string, source_file string, price long").selectExpr("*", "'10_2020' month_year")
    _same(history.listing_month_duplicates(staged), [("1", "10_2020", 2, 1, 1), ("2", "10_2020", 2, 2, 2)])


def test_differing_rows_counts_repeats_and_nulls(spark):
    table = lambda *rows: spark.createDataFrame(rows, "host_id string, version int")
    left = table(("a", 1), ("a", 1), (None, 2), ("b", None))
    assert history.differing_rows(left, table(("b", None), (None, 2), ("a", 1), ("a", 1))).isEmpty()
    rows = history.differing_rows(left, table(("a", 1), (None, 2), ("b", None), ("c", 3))).collect()
    assert {tuple(r) for r in rows} == {("a", 1, 1), ("c", 3, -1)}


def test_history_merge_works_out_host_months_once(spark, tmp_path, monkeypatch):
    from staylake import queries

    columns = "listing_id string, month_year string, host_id string, host_name string, host_since string, host_superhost string, host_neighbourhood string"
    rows = [("1", "12_2020", "7", "A", None, "t", "North"), ("1", "01_2021", "7", "B", None, "t", "North"), ("2", "01_2021", "8", "C", None, None, None)]
    snapshot, calls, real = spark.createDataFrame(rows, columns), [], history.host_month_attributes
    monkeypatch.setattr(queries, "_star", lambda *_: type("Star", (), {"snapshot": snapshot}))
    monkeypatch.setattr(history, "host_month_attributes", lambda table: calls.append(1) or real(table))
    merged = queries.host_scd2_merge(spark, str(tmp_path)).select("host_id", "version", "valid_from", "valid_to", "change").collect()
    assert {tuple(r) for r in merged} == {("7", 1, "12_2020", "12_2020", "closed"), ("7", 2, "01_2021", "01_2021", "opened"), ("8", 1, "01_2021", "01_2021", "opened")}
    assert len(calls) == 1
