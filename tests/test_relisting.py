"""Listings that return under a new id, on a market made up here."""

import random

from staylake.plans.relisting import relisted_listings

COLUMNS = "listing_id string, month_year string, host_id string, host_name string, listing_neighbourhood string, property_type string, room_type string, accommodates int, price long"
MONTHS = ["05_2020", "06_2020", "07_2020", "08_2020", "09_2020", "10_2020", "11_2020", "12_2020", "01_2021"]


def _market():
    draw = random.Random(4)
    place = lambda host: (f"h{host}", f"Name {host % 90}", f"Area {draw.randint(1, 12)}", draw.choice(["House", "Flat", "Loft"]), draw.choice(["Entire home", "Private room"]), draw.randint(1, 8), draw.randint(40, 600))
    rows, planted = [], set()

    def listed(name, what, first, last):
        rows.extend((name, MONTHS[m], *what) for m in range(first, last + 1))

    for i in range(400):  # come and go, each a place of its own
        first = draw.randint(0, 7)
        listed(f"a{i}", place(i), first, draw.randint(first, 8))
    for i in range(60):
        what, end = place(1000 + i), draw.randint(1, 4)
        listed(f"old{i}", what, 0, end)
        listed(f"new{i}", (*what[:-1], what[-1] if i % 4 else None), end + draw.randint(1, 3), 8)
        planted.add((f"old{i}", f"new{i}"))
    return rows, planted


def test_returned_places_are_found(spark):
    rows, planted = _market()
    odd = [(None, "05_2020", *[None] * 7), ("x", None, *[None] * 7), ("y", "06_2020", *[None] * 7), rows[0]]
    found = relisted_listings(spark.createDataFrame([*rows, *odd], COLUMNS)).collect()
    pairs = {(r["old_listing_id"], r["new_listing_id"]) for r in found}
    assert planted <= pairs and len(pairs - planted) <= 3
    assert all(MONTHS.index(r["last_month"]) < MONTHS.index(r["first_month"]) for r in found)


def test_no_listings(spark):
    assert relisted_listings(spark.createDataFrame([], COLUMNS)).count() == 0
