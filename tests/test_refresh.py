"""Full refresh: dependency order, repeatable tables, and safe replacement."""

import pytest
from pyspark.sql import functions as F

from staylake import queries as jobs
from staylake.plans.refresh import Warehouse, full_refresh
from staylake.sources.tables import read_raw_tables


def test_refresh_counts_match_jobs_and_rerun_is_identical(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    wh = Warehouse(spark, str(scratch / "wh"))
    first = {r["table_name"]: r["row_count"] for r in full_refresh(read_raw_tables(spark, folder), wh).collect()}
    assert len(first) == 22
    assert first["staging_listing"] == jobs.stage_listings(spark, folder).count()
    assert first["dm_listing_neighbourhood"] == jobs.dm_listing_neighbourhood(spark, folder).count()
    mart_1 = sorted(map(repr, wh.read("datamart", "dm_listing_neighbourhood").collect()))
    second = {r["table_name"]: r["row_count"] for r in full_refresh(read_raw_tables(spark, folder), wh).collect()}
    assert first == second
    assert sorted(map(repr, wh.read("datamart", "dm_listing_neighbourhood").collect())) == mart_1


def test_writers_leave_each_others_unfinished_entries_alone(spark, scratch):
    wh = Warehouse(spark, str(scratch / "wh"))
    unfinished = scratch / "wh" / "datamart" / "t" / "_versions" / "_temporary" / "0"
    unfinished.mkdir(parents=True)
    wh.write("datamart", "t", spark.range(3))
    wh.write("datamart", "t", spark.range(4))
    assert unfinished.exists() and wh.read("datamart", "t").count() == 4


def test_failed_write_keeps_previous_version(spark, scratch):
    wh = Warehouse(spark, str(scratch / "wh"))
    wh.write("datamart", "t", spark.range(3))
    before = wh.current_path("datamart", "t")
    bad = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        wh.write("datamart", "t", bad)
    assert wh.current_path("datamart", "t") == before
    assert wh.read("datamart", "t").count() == 3
