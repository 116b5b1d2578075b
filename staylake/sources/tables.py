"""The raw inputs of one refresh, from delivered Parquet tables or a CSV landing root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field names of a raw listing line, in file order (fields 1 to 22).
RAW_LISTING_FIELDS = (
    "listing_id",
    "scrape_id",
    "last_scraped",
    "host_id",
    "host_name",
    "host_since",
    "host_superhost",
    "host_neighbourhood",
    "listing_neighbourhood",
    "property_type",
    "room_type",
    "accommodates",
    "price",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
)

RAW_LISTING_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType())]
    + [T.StructField(n, T.StringType()) for n in RAW_LISTING_FIELDS]
)

MANIFEST_SCHEMA = "file_id bigint, path string, size_bytes bigint, landed_at timestamp"


@dataclass(frozen=True)
class RawSources:
    """Lazy raw tables of one refresh.

    ``listings`` has ``source_file`` (path relative to the landing root) and the
    22 text fields; ``manifest`` lists the landed files (file_id, path,
    size_bytes, landed_at). Lookups and census keep their delivered columns.
    """

    listings: DataFrame
    manifest: DataFrame
    codes: DataFrame
    suburbs: DataFrame
    census_g01: DataFrame
    census_g02: DataFrame

    def with_listings(self, listings: DataFrame) -> "RawSources":
        return RawSources(listings, self.manifest, self.codes, self.suburbs, self.census_g01, self.census_g02)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One delivered Parquet table of a folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, folder: str) -> RawSources:
    """Raw sources from a folder of delivered Parquet tables.

    A fresh reader is built on every call, so files added since the last call
    are listed again (an existing DataFrame keeps its old file list).
    """
    listings = read_table(spark, folder, "listing_snapshots").select(
        *[F.col(f.name).cast("string") for f in RAW_LISTING_SCHEMA.fields]
    )
    return RawSources(
        listings=listings,
        manifest=read_table(spark, folder, "landed_files"),
        codes=read_table(spark, folder, "lga_codes"),
        suburbs=read_table(spark, folder, "lga_suburbs"),
        census_g01=read_table(spark, folder, "census_g01"),
        census_g02=read_table(spark, folder, "census_g02"),
    )
