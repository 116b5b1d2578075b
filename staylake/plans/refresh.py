"""The stored tables: how each is built from the raw sources or from other tables, and how they are replaced.

``TABLES`` says for every staging, star-schema and mart table which tables it
reads. ``build_tables`` writes the tables asked for and those they rest on, in
order, each read back from what was just written, so every step starts from
stored data. ``full_refresh`` builds them all.

Tables are written under a warehouse root as ``<layer>/<table>/data/<version>``
and become current only when a row naming the version is appended to the
table's ``_versions`` log, after the data is completely written. A failed or
stopped build therefore leaves the previous version current, and a rerun on
the same files writes identical tables.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.plans import marts, staging, star
from staylake.sources.routing import route_files
from staylake.sources.tables import RawSources


@dataclass(frozen=True)
class Table:
    """One stored table: its layer, the tables it reads and how it is built from the raw sources and these."""

    layer: str
    reads: tuple[str, ...]
    build: Callable[..., DataFrame]
    partition_by: str | None = None


def _mart_tables(keys: tuple[str, ...], measures: str, names: tuple[str, str, str, str, str]) -> dict[str, Table]:
    """The tables of one mart: measures taken in one pass over the listings, four tables of figures, and the mart."""
    prices, stays, change, revenue, mart = names
    return {
        measures: Table("datawarehouse", ("dim_listing",), lambda raw, listing: marts.listing_measures(listing, keys)),
        prices: Table(
            "datamart",
            ("fact_table", "dim_listing", "dim_hosting", measures),
            lambda raw, fact, listing, hosting, m: marts.superhost_price(fact, listing, hosting, keys, m),
        ),
        stays: Table("datamart", (measures,), lambda raw, m: marts.total_stays(None, keys, m)),
        change: Table("datamart", (measures,), lambda raw, m: marts.percent_change(None, keys, m)),
        revenue: Table("datamart", (measures,), lambda raw, m: marts.est_rev(None, keys, m)),
        mart: Table("datamart", names[:4], lambda raw, prices, *figures: marts.assemble_mart(prices, figures, keys)),
    }


#: Every stored table, each after the tables it reads.
TABLES: dict[str, Table] = {
    "staging_listing": Table("staging", (), lambda raw: staging.stage_listings(raw.listings), "month_year"),
    "staging_listing_quarantine": Table("staging", (), lambda raw: staging.quarantine_listing_rows(raw.listings)),
    "staging_code": Table("staging", (), lambda raw: staging.stage_lga_codes(raw.codes)),
    "staging_suburb": Table("staging", (), lambda raw: staging.stage_lga_suburbs(raw.suburbs)),
    "staging_g01": Table("staging", (), lambda raw: staging.stage_census_g01(raw.census_g01)),
    "staging_g02": Table("staging", (), lambda raw: staging.stage_census_g02(raw.census_g02)),
    "dim_listing": Table("datawarehouse", ("staging_listing",), lambda raw, staged: star.dim_listing(staged), "month_year"),
    "dim_hosting": Table("datawarehouse", ("staging_listing",), lambda raw, staged: star.dim_hosting(staged)),
    "dim_lga": Table("datawarehouse", ("staging_code", "staging_suburb"), lambda raw, codes, suburbs: star.dim_lga(codes, suburbs)),
    "dim_censusg01": Table("datawarehouse", ("staging_g01",), lambda raw, g01: star.dim_censusg01(g01)),
    "dim_censusg02": Table("datawarehouse", ("staging_g02",), lambda raw, g02: star.dim_censusg02(g02)),
    "fact_table": Table("datawarehouse", ("staging_listing", "dim_lga"), lambda raw, staged, lga: star.fact_table(staged, lga)),
    **_mart_tables(
        marts.AREA, "area_measures", ("dm_superhost_price", "total_stays", "percent_change", "est_rev", "dm_listing_neighbourhood")
    ),
    **_mart_tables(
        marts.PROPERTY,
        "property_measures",
        ("dm_superhost_score", "property_total_stays", "property_percent_change", "property_est_rev", "dm_property_type"),
    ),
    "dm_host_neighbourhood": Table(
        "datamart", ("dim_listing", "dim_hosting", "dim_lga"), lambda raw, listing, hosting, lga: marts.host_neighbourhood(listing, hosting, lga)
    ),
}

#: Tables that serve the others and are not counted in a refresh.
HELPERS = ("staging_listing_quarantine", "area_measures", "property_measures")
#: Tables built at the same time, so that small ones don't leave the cluster idle.
AT_ONCE = 4


class Warehouse:
    """Versioned Parquet tables under one root, replaced only once a new version is complete."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _table(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def write(self, layer: str, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write a new version of a table, then make it current. Returns its data path."""
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._table(layer, name)}/data/{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        entry = [F.lit(version).alias("version"), F.lit(path).alias("path"), F.current_timestamp().alias("committed_at")]
        log = self.spark.range(1).select(*entry)
        # a folder for each entry: runs that write to one folder at once delete each other's unfinished files
        log.coalesce(1).write.parquet(f"{self._table(layer, name)}/_versions/{version}")
        return path

    def current_path(self, layer: str, name: str) -> str:
        """Data path of the table's current version (the last committed one)."""
        log = self.spark.read.schema("version string, path string").option("recursiveFileLookup", True).parquet(f"{self._table(layer, name)}/_versions")
        row = log.orderBy(F.col("version").desc()).select("path").first()
        if row is None:
            raise FileNotFoundError(f"no committed version of {layer}.{name}")
        return row["path"]

    def has(self, layer: str, name: str) -> bool:
        """Whether the table has a committed version."""
        try:
            self.current_path(layer, name)
        except (FileNotFoundError, AnalysisException):
            return False
        return True

    def read(self, layer: str, name: str) -> DataFrame:
        """The current version of a table."""
        return self.spark.read.parquet(self.current_path(layer, name))


def _needed(names: Iterable[str]) -> list[str]:
    """The named tables and all they rest on, in building order."""
    wanted = set(names)
    for name in reversed(TABLES):  # readers come after what they read
        if name in wanted:
            wanted.update(TABLES[name].reads)
    return [name for name in TABLES if name in wanted]


def build_tables(raw: RawSources, warehouse: Warehouse, names: Iterable[str]) -> dict[str, DataFrame]:
    """Build the named tables and all they rest on anew, and return them as read back from the warehouse.

    A table starts once those it reads are stored. If one fails, those that
    read it fail too and keep their old versions.
    """
    built: dict[str, Future[DataFrame]] = {}

    def build(table: Table, name: str) -> DataFrame:
        rows = table.build(raw, *[built[n].result() for n in table.reads])
        path = warehouse.write(table.layer, name, rows, table.partition_by)
        return warehouse.spark.read.schema(rows.schema).parquet(path)

    with ThreadPoolExecutor(AT_ONCE) as pool:
        for name in _needed(names):  # what a table reads is submitted, so also started, before it
            built[name] = pool.submit(build, TABLES[name], name)
    return {name: future.result() for name, future in built.items()}


def full_refresh(raw: RawSources, warehouse: Warehouse) -> DataFrame:
    """Rebuild all tables from the files that the manifest lists; returns (table_name, row_count) of each."""
    paths = route_files(raw.manifest).where(F.col("raw_table") == "listings").select(F.col("path").alias("source_file"))
    listed = raw.listings.join(paths.distinct(), "source_file", "left_semi")
    built = build_tables(raw.with_listings(listed), warehouse, TABLES)
    counts = [(name, rows.count()) for name, rows in built.items() if name not in HELPERS]
    return warehouse.spark.createDataFrame(counts, "table_name string, row_count bigint")
