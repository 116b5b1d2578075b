"""Operators against brute-force versions on small rows built here, odd rows included."""

import itertools
import math

from pyspark.sql import functions as F

from staylake.operators.components import connected_components
from staylake.operators.upsert import upsert_latest
from staylake.plans.market import stratified_listing_sample


def test_upsert_is_order_independent(spark):
    schema = "k string, m string, at long, path string, v long"
    a = spark.createDataFrame([("1", "05", 1, "f1", 10), ("2", "05", 1, "f1", 20)], schema)
    b = spark.createDataFrame([("1", "05", 2, "f2", 11), ("1", "05", 2, "f2", 11)], schema)
    c = spark.createDataFrame([("2", "05", None, "f0", 99)], schema)
    results = set()
    for order in itertools.permutations([a, b, c]):
        cur = None
        for part in order:
            cur = upsert_latest(cur, part, ["k", "m"], ["at", "path"])
        results.add(tuple(sorted(map(tuple, cur.collect()))))
    assert results == {(("1", "05", 2, "f2", 11), ("2", "05", 1, "f1", 20))}


def test_components_match_brute_force(spark):
    edges = [("h1", "l1"), ("h2", "l1"), ("h2", "l2"), ("h3", "l2"), ("h4", "l3"), ("h5", "l4"), ("h6", "l4"), ("h1", "l9")]
    df = spark.createDataFrame(edges, "host string, listing string")
    got = {r["host"]: r["component_id"] for r in connected_components(df, "host", "listing").collect()}
    assert got == {"h1": "h1", "h2": "h1", "h3": "h1", "h4": "h4", "h5": "h5", "h6": "h5"}


def test_stratified_sample_sizes_and_weights(spark):
    rows = [(f"id{i}", "05_2020", "Area" if i % 3 else "AREA", 100 + i, "t") for i in range(95)]
    rows += [(f"n{i}", "06_2020", None, 5, "f") for i in range(7)]
    df = spark.createDataFrame(rows, "listing_id string, month_year string, listing_neighbourhood string, price long, has_availability string")
    s1 = stratified_listing_sample(df, 0.1, seed=3, buckets=8)
    s2 = stratified_listing_sample(df, 0.1, seed=3, buckets=8)
    got = s1.groupBy("listing_neighbourhood", "month_year").agg(F.count(F.lit(1)).alias("k"), F.sum("weight").alias("w")).collect()
    sizes = {(r[0], r[1]): (r["k"], r["w"]) for r in got}
    assert sizes[("area", "05_2020")][0] == math.ceil(0.1 * 95)
    assert sizes[(None, "06_2020")][0] == 1
    for k, w in sizes.values():
        assert w > 0
    assert abs(sizes[("area", "05_2020")][1] - 95) < 1e-9 and abs(sizes[(None, "06_2020")][1] - 7) < 1e-9
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))


def test_components_of_a_long_chain(spark):
    rows = [(f"h{i:03d}", f"l{j:03d}") for i in range(500) for j in (i, i + 1)] + [("x", "only"), (None, "l001")]
    got = connected_components(spark.createDataFrame(rows, "host string, listing string"), "host", "listing").collect()
    assert len(got) == 501
    assert {r["component_id"] for r in got if r["host"] != "x"} == {"h000"}
