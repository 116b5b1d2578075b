"""Jobs over listing-months and files against plain Python, on delivered lines made up here with gaps, ties, nulls and late files."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from staylake.plans import disclosure, history, summaries
from staylake.plans.refresh import Warehouse
from staylake.plans.staging import staged_with_source
from staylake.sources.tables import MANIFEST_SCHEMA, RAW_LISTING_SCHEMA
from staylake.streaming import alerts

MONTHS = ["10_2020", "11_2020", "12_2020", "01_2021", "02_2021"]
START = datetime(2020, 10, 3, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def delivered(spark):
    """Raw lines of a file a month and two late ones, and the manifest."""
    draw = random.Random(21)
    text = lambda v: None if v is None else str(v)
    files = [(f"data/{m}.csv", START + timedelta(days=31 * i)) for i, m in enumerate(MONTHS)]
    files += [("data/11_2020_2.csv", START + timedelta(days=75)), ("data/12_2020_2.csv", START + timedelta(days=95))]
    rows = []
    for path, _ in files:
        for i in range(60):
            if draw.random() < (0.75 if len(path) == 16 else 0.3):
                area = draw.choice(["North", "north ", "Süd", "Süd", None, "West"]) if draw.random() < 0.2 else ["North", "West", "Süd"][i % 3]
                line = dict(
                    listing_id=text(i) if i else None, host_id=draw.choice([text(i // 3), text(i // 3), "9", None]), host_superhost=draw.choice("tf"), listing_neighbourhood=area,
                    room_type=["Home", "Room", None][i % 7 % 3], property_type=draw.choice("ab"), accommodates="2", price=text(draw.choice([40 + i, 50, 80, None])),
                    has_availability=draw.choice("ttttfT"), availability_30=text(draw.choice([0, 5, 30, None])), review_scores_rating=text(draw.choice([80, 90, None])),
                )
                rows += [tuple([path, *[line.get(f.name) for f in RAW_LISTING_SCHEMA.fields[1:]]])] * (2 if i == 5 else 1)
    raw = spark.createDataFrame(rows, RAW_LISTING_SCHEMA).cache()
    manifest = spark.createDataFrame([(i, p, 1, t) for i, (p, t) in enumerate(files)], MANIFEST_SCHEMA).cache()
    return raw, manifest


@pytest.fixture(scope="module")
def snapshot(delivered):
    raw, manifest = delivered
    return history.latest_listing_snapshot(staged_with_source(raw), manifest).cache()


def _bag(rows):
    return sorted(repr(tuple(round(v, 9) if isinstance(v, float) else v for v in r)) for r in rows)


def _plain_facts(snapshot):
    return [r.asDict() | {"month": MONTHS.index(r["month_year"])} for r in snapshot.collect()]


def test_distinct_counts_over_months(spark, delivered, scratch):
    wh, staged = Warehouse(spark, str(scratch / "wh")), staged_with_source(delivered[0])
    summaries.store_summaries(wh, staged.where("source_file < 'data/12'"))
    stored = summaries.store_summaries(wh, staged, resume=True)
    assert stored.count() == summaries.file_summaries(staged).count()
    clean = lambda v: None if v is None else v.replace("ü", "ü").strip().lower()
    rows = [(clean(r["listing_neighbourhood"]), MONTHS.index(r["month_year"]), r["listing_id"], r["host_id"]) for r in staged.collect()]
    want = {}
    for area, a, b in itertools.product({r[0] for r in rows}, range(5), range(5)):
        inside = [r for r in rows if r[0] == area and a <= r[1] <= b]
        if inside:
            want[area, MONTHS[a], MONTHS[b]] = (len(inside), *(len({r[k] for r in inside} - {None}) for k in (2, 3)))
    got = {tuple(r[:3]): tuple(r[3:]) for r in summaries.distinct_counts_over_months(stored).collect()}
    assert got.keys() == want.keys()
    assert all(g[0] == want[k][0] and abs(g[1] - want[k][1]) <= 1 and abs(g[2] - want[k][2]) <= 1 for k, g in got.items())


def _follows(hidden, cells):
    """Hidden cells fixed by the shown ones: those that no solution of the sums can move."""
    rows, columns = ({c[i] for c in cells} for i in (0, 1))
    lines = [[(-1 if (c[0] is None) != (c[1] is None) else 1) * (c[i] == line) for c in hidden] for i, names in enumerate((rows, columns)) for line in names]
    _, size, free = np.linalg.svd(np.array(lines, float))
    free = free[(size > 1e-9).sum() :]
    return {c for i, c in enumerate(hidden) if np.abs(free[:, i]).max(initial=0) < 1e-9}


@pytest.mark.parametrize("seed", range(6))
def test_hidden_cells_stay_hidden_and_are_few(seed):
    draw = random.Random(seed)
    inner = [(a, r) for a in range(6) for r in "xyz" if draw.random() < 0.7]
    cells = list(dict.fromkeys([(None, None), *[(a, None) for a, _ in inner], *[(None, r) for _, r in inner], *inner]))
    sensitive = set(draw.sample(inner, 2 + seed % 3))
    hidden = disclosure.hidden_cells(cells, sensitive)
    assert sensitive <= hidden and not _follows(sorted(hidden, key=repr), cells) & sensitive
    for cell in hidden - sensitive:
        assert _follows(sorted(hidden - {cell}, key=repr), cells) & sensitive
    assert not disclosure.hidden_cells(cells, set())


def test_publishable_revenue(snapshot):
    rows = [r for r in _plain_facts(snapshot) if r["has_availability"] == "t" and None not in (r["price"], r["availability_30"], r["listing_neighbourhood"], r["room_type"])]
    revenue, hosts = Counter(), defaultdict(set)
    for r in rows:
        area = r["listing_neighbourhood"].replace("ü", "ü").strip().lower()
        for place in itertools.product([area, None], [r["room_type"], None]):
            revenue[r["month_year"], *place] += r["price"] * (30 - r["availability_30"])
            hosts[r["month_year"], *place] |= {r["host_id"]} - {None}
    got = {tuple(r[:3]): r[3] for r in disclosure.publishable_revenue(snapshot).collect()}
    assert got.keys() == revenue.keys()
    assert all(v is None or (v == revenue[k] and len(hosts[k]) >= 3) for k, v in got.items())


def test_delivery_alerts_come_once_and_survive_a_stop(spark, scratch):
    day = lambda m, d: datetime(2020, m, d, tzinfo=timezone.utc)
    landed = [
        ("data/06_2020.csv", day(6, 2)), ("data/06_2020_2.csv", day(6, 15)), ("x.tmp", day(7, 15)), ("data/07_2020.csv", day(7, 16)),  # July is late, and a part of it is missing
        ("data/13_2020.csv", day(8, 1)), ("data/09_2020.csv", day(9, 3)), ("x2.tmp", day(9, 20)), ("x3.tmp", day(10, 14)),  # nothing for August
    ]
    root = str(scratch / "events")

    def land(part):
        for path, at in part:
            spark.createDataFrame([(hash(path), path, 1, at)], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        rows = alerts.run_delivery_alerts(alerts.manifest_stream(spark, f"{root}/landing"), f"{root}/out", f"{root}/checkpoint").collect()
        return sorted((r["month_year"], r["files_by_due"], r["expected_files"], r["alert"]) for r in rows)

    first = [("06_2020", 2, 1, False), ("07_2020", 0, 2, True)]
    assert land(landed[:4]) == first
    assert land(landed[4:]) == first + [("08_2020", 0, 1, True), ("09_2020", 1, 1, False)]
    assert land([]) == first + [("08_2020", 0, 1, True), ("09_2020", 1, 1, False)]
