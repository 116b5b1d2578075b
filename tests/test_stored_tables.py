"""Census tables, the fact preview and the sorted mart, from a folder of rows made up here."""

import pytest

from staylake import queries as jobs
from staylake.sources.landing import G01_FIELDS, G02_FIELDS
from staylake.sources.tables import MANIFEST_SCHEMA, RAW_LISTING_SCHEMA


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("delivered"))
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{path}/{name}.parquet")

    def line(i, month, kind, room, guests):
        named = dict(listing_id=str(i), host_id=str(i % 3), listing_neighbourhood="North", property_type=kind, room_type=room, accommodates=guests, price="50", has_availability="t", availability_30="10")
        return tuple([f"data/{month}.csv", *[named.get(f.name) for f in RAW_LISTING_SCHEMA.fields[1:]]])

    kinds = [("flat", "Home", "2"), ("Flat", "Home", "10"), ("Flat", "Home", "9"), (None, "Home", "2"), ("flat", None, "2"), ("flat", "Home", None), ("Été", "Home", "2")]
    write("listing_snapshots", [line(i, m, *kind) for m in ("12_2020", "01_2021") for i, kind in enumerate(kinds)], RAW_LISTING_SCHEMA)
    write("landed_files", [], MANIFEST_SCHEMA)
    write("lga_codes", [("10050", "North")], "lga_code string, lga_name string")
    write("lga_suburbs", [("NORTH", "HILL")], "lga_name string, suburb_name string")
    write("census_g01", [("LGA10050", *range(36)), ("LGA19499", *[None] * 36)], "lga_code string, " + ", ".join(f"{c} long" for c in G01_FIELDS[1:]))
    halves = ["avg_num_psns_per_bedroom", "avg_household_size"]
    rows = [("LGA10050", *[2.5 if c in halves else 40 for c in G02_FIELDS[1:]]), ("LGA2", *[2.4 if c in halves else None for c in G02_FIELDS[1:]])]
    write("census_g02", rows, "lga_code string, " + ", ".join(f"{c} {'double' if c in halves else 'long'}" for c in G02_FIELDS[1:]))
    return path


def test_census_tables_are_whole_numbers_keyed_by_bare_code(spark, folder):
    people = [("LGA10050", *range(36)), ("LGA19499", *[None] * 36)]
    medians = [("LGA10050", 40, 40, 40, 40, 40, 3, 40, 3), ("LGA2", None, None, None, None, None, 2, None, 2)]
    got = lambda job: sorted(map(tuple, job(spark, folder).collect()), key=lambda r: r[:2])
    assert got(jobs.stage_census_g01) == people and got(jobs.stage_census_g02) == medians
    assert got(jobs.dim_censusg01) == [("10050", *people[0]), ("19499", *people[1])]
    assert got(jobs.dim_censusg02) == [("10050", *medians[0]), ("2", *medians[1])]
    assert jobs.dim_censusg02(spark, folder).columns == ["clean_lga_code", *G02_FIELDS]


def test_fact_preview_shows_five_different_rows(spark, folder):
    shown, facts = ([tuple(r) for r in job(spark, folder).collect()] for job in (jobs.fact_preview, jobs.fact_table))
    assert len(shown) == len(set(shown)) == 5 and set(shown) <= set(facts) and len(facts) == 7


def test_sorted_mart_has_nulls_last(spark, folder):
    rows = jobs.property_mart_sorted(spark, folder).select("property_type", "room_type", "accommodates", "month_year").collect()
    kinds = [("Flat", "Home", 9), ("Flat", "Home", 10), ("flat", "Home", 2), ("flat", "Home", None), ("flat", None, 2), ("Été", "Home", 2), (None, "Home", 2)]
    assert [tuple(r) for r in rows] == [(*k, m) for k in kinds for m in ("01_2021", "12_2020")]
