"""The landing root: delivered CSV files, read by position, and their manifest.

Files of every source land under one root; a regex on the path relative to the
root picks the files of each raw table. Rows are read with an explicit all-text
schema, so nothing is inferred and fields keep their delivered text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylake.sources.routing import SOURCE_PATTERNS, full_match
from staylake.sources.tables import RAW_LISTING_FIELDS, RawSources

# Columns of the lookup and census files, in file order.
CODE_FIELDS = ("lga_code", "lga_name")
SUBURB_FIELDS = ("lga_name", "suburb_name")
AGE_GROUPS = (
    "total_pop",
    "age_0_4_yr",
    "age_5_14_yr",
    "age_15_19_yr",
    "age_20_24_yr",
    "age_25_34_yr",
    "age_35_44_yr",
    "age_45_54_yr",
    "age_55_64_yr",
    "age_65_74_yr",
    "age_75_84_yr",
    "age_85ov",
)
G01_FIELDS = ("lga_code",) + tuple(f"{g}_{s}" for g in AGE_GROUPS for s in ("m", "f", "p"))
G02_FIELDS = (
    "lga_code",
    "median_age",
    "median_mortgage_repay_monthly",
    "median_tot_prsnl_inc_weekly",
    "median_rent_weekly",
    "median_tot_fam_inc_weekly",
    "avg_num_psns_per_bedroom",
    "median_tot_hhd_inc_weekly",
    "avg_household_size",
)


def _pattern(raw_table: str) -> str:
    return dict(SOURCE_PATTERNS)[raw_table]


def _relative_path(spark: SparkSession, root: str, path: Column, encoded: bool) -> Column:
    """A file's path relative to the root.

    Spark reports absolute URIs, so the root is resolved by its file system in
    the same way, whether it was given relative, absolute or with a scheme.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    whole = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop)
    bare = r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*"
    prefix = re.sub(bare, "", whole.toUri().toString() if encoded else whole.toString()).rstrip("/") + "/"
    return F.regexp_replace(path, bare, "").substr(len(prefix) + 1, 1 << 20)


def csv_scan(spark: SparkSession, root: str, fields: tuple[str, ...], raw_table: str, multiline: bool = True) -> DataFrame:
    """Rows of the files under ``root`` routed to ``raw_table``, fields named by position.

    One header line per file is skipped; fields may be double-quoted, with
    doubled quotes and quoted newlines. ``multiline`` keeps quoted newlines
    whole but reads each file in one task; turn it off for large files known to
    have none, so Spark can split them. Short lines are padded with nulls and
    extra fields are dropped.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in fields])
    rows = (
        spark.read.schema(schema)
        .options(header=True, quote='"', escape='"', multiLine=multiline, recursiveFileLookup=True, mode="PERMISSIVE")
        .csv(root)
    )
    rel = _relative_path(spark, root, F.col("_metadata.file_path"), encoded=True)
    return rows.where(full_match(rel, _pattern(raw_table))).select(rel.alias("source_file"), *fields)


def read_listing_csv(spark: SparkSession, root: str, multiline: bool = True) -> DataFrame:
    """Raw listing lines: ``source_file`` and the 22 text fields."""
    return csv_scan(spark, root, RAW_LISTING_FIELDS, "listings", multiline)


def read_lookup_csv(spark: SparkSession, root: str, raw_table: str) -> DataFrame:
    """A lookup or census file as text columns."""
    fields = {"codes": CODE_FIELDS, "suburbs": SUBURB_FIELDS, "census_g01": G01_FIELDS, "census_g02": G02_FIELDS}[raw_table]
    return csv_scan(spark, root, fields, raw_table).drop("source_file")


def landing_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every file under the root: a stable id, the relative path, its size and when it became visible.

    The file contents are not read; only the listing is.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    rel = _relative_path(spark, root, F.col("path"), encoded=False)
    return files.select(
        F.xxhash64(rel).alias("file_id"),
        rel.alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("landed_at"),
    )


def read_landing(spark: SparkSession, root: str, multiline: bool = True) -> RawSources:
    """All raw sources of a landing root. Each call lists the root again."""
    return RawSources(
        listings=read_listing_csv(spark, root, multiline),
        manifest=landing_manifest(spark, root),
        codes=read_lookup_csv(spark, root, "codes"),
        suburbs=read_lookup_csv(spark, root, "suburbs"),
        census_g01=read_lookup_csv(spark, root, "census_g01"),
        census_g02=read_lookup_csv(spark, root, "census_g02"),
    )
