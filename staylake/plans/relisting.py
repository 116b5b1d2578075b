"""Listings that left the market and came back under a new id."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.functions import month_label, month_ordinal

#: What two listings are compared by; prices agree within steps of about ten per cent.
FIELDS = ("host", "host_name", "area", "property_type", "room_type", "accommodates", "price_step")
#: A new listing is compared with the one that left last among those that share one of these sets of fields.
BLOCKS = (("host", "room_type"), ("host", "accommodates", "property_type"), ("host", "area", "price_step"), ("host_name", "area", "room_type"), ("area", "property_type", "room_type", "accommodates", "price_step"))


def _first_and_last(snapshot: DataFrame) -> DataFrame:
    """Every listing as it was in its first and in its last month."""
    profile = F.struct(
        F.col("host_id").alias("host"),
        F.lower("host_name").alias("host_name"),
        F.lower(F.btrim("listing_neighbourhood")).alias("area"),
        "property_type",
        "room_type",
        F.col("accommodates").cast("string").alias("accommodates"),
        F.when(F.col("price") > 0, F.round(F.log("price") * 10)).cast("string").alias("price_step"),
    )
    rows = snapshot.select("listing_id", month_ordinal("month_year").alias("month"), profile.alias("profile")).where("listing_id is not null and month is not null")
    return rows.groupBy("listing_id").agg(*[f(F.struct("month", "profile")).alias(n) for f, n in ((F.min, "first"), (F.max, "last"))])


def _departures_and_arrivals(spans: DataFrame) -> DataFrame:
    """One row per listing that left before the last month, and per one that came after the first."""
    start, end = spans.agg(F.min("first.month"), F.max("last.month")).first()
    event = lambda side, left: F.when(F.col(f"{side}.month") != F.lit(end if left else start), F.struct(F.lit(left).alias("left"), f"{side}.month", f"{side}.profile"))
    return spans.select("listing_id", F.explode(F.array_compact(F.array(event("first", False), event("last", True)))).alias("event")).select("listing_id", "event.left", "event.month", "event.profile.*")


def _own_agreement(spans: DataFrame) -> list[float]:
    """How often a listing agrees with itself, from its first month to its last, in each field."""
    same = [(F.col(f"first.profile.{f}") == F.col(f"last.profile.{f}")).cast("int") for f in FIELDS]
    # half a listing on either side keeps every weight finite
    return list(spans.where("first.month < last.month").agg(*[(F.coalesce(F.sum(c), F.lit(0)) + 0.5) / (F.count(c) + 1) for c in same]).first())


def _candidates(events: DataFrame) -> DataFrame:
    """Pairs of an arrival and the latest departure before it, in each block; linear in the number of listings."""
    keys = F.array_compact(F.array(*[F.concat(F.lit(f"{i}"), *[F.concat(F.lit("\x1f"), F.col(f)) for f in block]) for i, block in enumerate(BLOCKS)]))
    listing = F.struct("listing_id", "month", *FIELDS)
    order = Window.partitionBy("key").orderBy("month", "left", "listing_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = events.select("left", "month", "listing_id", listing.alias("new"), F.explode(keys).alias("key"))
    pairs = rows.withColumn("old", F.last(F.when(F.col("left"), F.col("new")), ignorenulls=True).over(order))
    pairs = pairs.where("not left and old is not null").select("old", "new").dropDuplicates()
    return pairs.select("old", "new", *[(F.col(f"old.{f}") == F.col(f"new.{f}")).alias(f) for f in FIELDS])


def _chance_agreement(events: DataFrame) -> tuple[dict[str, float], float]:
    """How often a departure and an arrival picked at random agree in each field, and how many such pairs there are."""
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in FIELDS]))
    sides = [F.sum(F.when(F.col("left") == side, 1.0).otherwise(0.0)).alias(name) for side, name in ((True, "old"), (False, "new"))]
    counts = events.select("left", values.alias("v")).where("v.value is not null").groupBy("v.field", "v.value").agg(*sides)
    sums = counts.groupBy("field").agg(F.sum(F.col("old") * F.col("new")), F.sum("old"), F.sum("new")).collect()
    old, new = events.agg(*sides).first()
    return {f: both / max(a * b, 1.0) for f, both, a, b in sums}, (old or 0.0) * (new or 0.0)


def fit_share(patterns: list[tuple[tuple[bool | None, ...], int]], agree: list[float], chance: list[float], pairs: float) -> float:
    """Share of all pairs that are one place, by expectation maximisation.

    ``patterns`` counts the candidate pairs by the fields they agree in (None:
    unknown); ``agree`` and ``chance`` are how often one place and unrelated
    listings agree.
    """
    ratios = [math.prod((m / u if a else (1 - m) / (1 - u)) for a, m, u in zip(p, agree, chance) if a is not None) for p, _ in patterns]
    share = 0.1 * sum(n for _, n in patterns) / pairs
    for _ in range(1000):
        odds = [share / (1 - share) * r for r in ratios]
        before, share = share, min(max(sum(n * o / (1 + o) for o, (_, n) in zip(odds, patterns)) / pairs, 1e-15), 0.5)
        if abs(share - before) <= 1e-9 * before:
            break
    return share


def relisted_listings(snapshot: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of a listing that left and a later one that is probably the same place.

    Compares host, area, kind, size and price. How much each agreement says is
    learnt from the data: from how often a listing agrees with itself at
    another time, and how often unrelated ones do. How common returns are is
    fitted to the candidates. Of the pairs with a probability of at least
    ``least``, those stay that are the best for both listings. A missing value
    speaks neither for nor against a pair.
    """
    spans = _first_and_last(snapshot).persist()
    events = _departures_and_arrivals(spans)
    pairs = _candidates(events).persist()
    found, total = _chance_agreement(events)
    chance = [min(max(found.get(f, 0.5), 1e-9), 1 - 1e-9) for f in FIELDS]
    patterns = [(tuple(r)[:-1], r[-1]) for r in pairs.groupBy(*FIELDS).count().collect()]
    agree = _own_agreement(spans)
    share = fit_share(patterns, agree, chance, total) if patterns else 0.5

    def weight(field: str, m: float, u: float) -> Column:
        return F.when(F.col(field), math.log(m / u)).when(~F.col(field), math.log((1 - m) / (1 - u))).otherwise(0.0)

    score = sum((weight(*w) for w in zip(FIELDS, agree, chance)), F.lit(math.log(share / (1 - share))))
    best = lambda side, other: F.row_number().over(Window.partitionBy(f"{side}.listing_id").orderBy(F.desc("probability"), F.desc("old.month"), f"{other}.listing_id"))
    rows = pairs.withColumn("probability", 1 / (1 + F.exp(-score))).where(F.col("probability") >= least)
    rows = rows.withColumns({"_a": best("old", "new"), "_b": best("new", "old")}).where("_a = 1 and _b = 1")
    return rows.select(
        F.col("old.listing_id").alias("old_listing_id"),
        F.col("new.listing_id").alias("new_listing_id"),
        month_label("old.month").alias("last_month"),
        month_label("new.month").alias("first_month"),
        (F.col("old.host") == F.col("new.host")).alias("same_host"),
        "probability",
    )
