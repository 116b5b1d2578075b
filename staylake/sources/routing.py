"""Routing landed files to the raw table they feed, by a regex on the path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Raw table name and the path pattern of its files, in matching order. A path
# must match the whole pattern, case-sensitively; '.' is any character.
SOURCE_PATTERNS = (
    ("listings", r".*[0-9]_[0-9]*.csv"),
    ("census_g01", r".*2016Census_G01_NSW_LGA.csv"),
    ("census_g02", r".*2016Census_G02_NSW_LGA.csv"),
    ("suburbs", r".*NSW_LGA_SUBURB.csv"),
    ("codes", r".*NSW_LGA_CODE.csv"),
)

LISTINGS_PATTERN = SOURCE_PATTERNS[0][1]


def full_match(col: Column, pattern: str) -> Column:
    """True when the regex matches the whole text."""
    return col.rlike(rf"^(?:{pattern})\z")


def raw_table_of(path: Column) -> Column:
    """Name of the raw table whose pattern the path fully matches first; null if none."""
    out = F.lit(None).cast("string")
    for name, pattern in reversed(SOURCE_PATTERNS):
        out = F.when(full_match(path, pattern), F.lit(name)).otherwise(out)
    return out


def month_of_path(path: Column) -> Column:
    """Month label 'MM_YYYY': characters 6 to 12 of the path relative to the landing root."""
    return F.substring(path, 6, 7)


def route_files(landed: DataFrame) -> DataFrame:
    """Each landed file with the raw table it feeds and, for listing files, its month."""
    raw_table = raw_table_of(F.col("path"))
    return landed.select(
        "file_id",
        "path",
        raw_table.alias("raw_table"),
        F.when(raw_table == "listings", month_of_path(F.col("path"))).alias("month_year"),
    )
