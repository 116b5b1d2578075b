"""Staging: type raw delivered rows into the staging tables.

A listing line is typed by position. The four null tokens become nulls, integer
fields are rounded half away from zero, and a line whose integer, flag or date
field cannot be typed goes to the quarantine table with the first field at
fault, instead of failing the load or being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.functions import dmy_date, integer_text, null_tokens
from staylake.sources.landing import G01_FIELDS, G02_FIELDS
from staylake.sources.routing import LISTINGS_PATTERN, full_match, month_of_path
from staylake.sources.tables import RAW_LISTING_FIELDS

INTEGER_FIELDS = (
    "accommodates",
    "price",
    "availability_30",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_value",
)
FLAG_FIELDS = ("host_superhost", "has_availability")
DATE_FIELDS = ("host_since",)
DROPPED_FIELDS = ("scrape_id", "last_scraped")

# Staging listing columns in table order.
STAGED_LISTING_COLUMNS = tuple(f for f in RAW_LISTING_FIELDS if f not in DROPPED_FIELDS) + ("month_year",)

QUARANTINE_COLUMNS = ("source_file", "listing_id", "month_year", "reason", "raw_value")


def typed_listing_rows(raw: DataFrame) -> DataFrame:
    """Raw listing lines typed, with ``_valid`` and, for invalid lines, ``_reason`` and ``_raw_value``
    naming the first bad field.

    Only lines of listing files (path fully matching the listing pattern) are
    kept. The result has every staged column plus ``source_file``. Typing runs
    in three projections (null tokens, typed values, first fault) so each field
    is parsed once and the generated code stays small.
    """
    lines = raw.where(full_match(F.col("source_file"), LISTINGS_PATTERN))
    cleaned = lines.select("source_file", *[null_tokens(F.col(f)).alias(f) for f in RAW_LISTING_FIELDS])
    typed_cols = [F.col("source_file")]
    for f in RAW_LISTING_FIELDS:
        if f in INTEGER_FIELDS:
            typed_cols.append(integer_text(F.col(f)).alias(f"_t_{f}"))
        elif f in DATE_FIELDS:
            typed_cols.append(dmy_date(F.col(f)).alias(f"_t_{f}"))
        typed_cols.append(F.col(f))
    typed = cleaned.select(*typed_cols)
    checked = [f for f in RAW_LISTING_FIELDS if f in INTEGER_FIELDS + FLAG_FIELDS + DATE_FIELDS]

    def bad(f: str) -> Column:
        if f in FLAG_FIELDS:
            return F.col(f).isNotNull() & (F.length(f) > 1)
        return F.col(f).isNotNull() & F.col(f"_t_{f}").isNull()

    valid = F.lit(True)
    for f in checked:
        valid = valid & ~bad(f)
    reason = F.lit(None).cast("string")
    raw_value = F.lit(None).cast("string")
    for f in reversed(checked):
        reason = F.when(bad(f), F.lit(f)).otherwise(reason)
        raw_value = F.when(bad(f), F.col(f)).otherwise(raw_value)
    out = []
    for f in STAGED_LISTING_COLUMNS:
        if f == "month_year":
            out.append(month_of_path(F.col("source_file")).alias(f))
        elif f in INTEGER_FIELDS:
            out.append(F.col(f"_t_{f}").alias(f))
        else:
            out.append(F.col(f))
    return typed.select(F.col("source_file"), *out, valid.alias("_valid"), reason.alias("_reason"), raw_value.alias("_raw_value"))


def stage_listings(raw: DataFrame) -> DataFrame:
    """The staging listing table: one typed row per valid line, repeats kept, tagged with its month."""
    return typed_listing_rows(raw).where(F.col("_valid")).select(*STAGED_LISTING_COLUMNS)


def staged_with_source(raw: DataFrame) -> DataFrame:
    """Staged listing rows together with the path of the file each came from."""
    return typed_listing_rows(raw).where(F.col("_valid")).select("source_file", *STAGED_LISTING_COLUMNS)


def quarantine_listing_rows(raw: DataFrame) -> DataFrame:
    """Every listing line that fails typing, with the first field at fault and its raw text."""
    rows = typed_listing_rows(raw).where(~F.col("_valid"))
    return rows.select(
        "source_file",
        "listing_id",
        "month_year",
        F.col("_reason").alias("reason"),
        F.col("_raw_value").alias("raw_value"),
    )


def stage_lga_codes(codes: DataFrame) -> DataFrame:
    """Area codes and names as text, null tokens nulled, repeated lines kept."""
    return codes.select(*[null_tokens(F.col(c).cast("string")).alias(c) for c in ("lga_code", "lga_name")])


def stage_lga_suburbs(suburbs: DataFrame) -> DataFrame:
    """Area names and suburb names as text, null tokens nulled; no trimming or case change."""
    return suburbs.select(*[null_tokens(F.col(c).cast("string")).alias(c) for c in ("lga_name", "suburb_name")])


def _as_long(df: DataFrame, name: str) -> Column:
    """A census measure as a 64-bit integer, rounded half away from zero whatever its delivered type."""
    dtype = df.schema[name].dataType.typeName()
    c = F.col(name)
    if dtype in ("string", "varchar", "char"):
        return integer_text(null_tokens(c)).alias(name)
    if dtype in ("float", "double", "decimal"):
        return F.round(c, 0).cast("long").alias(name)
    return c.cast("long").alias(name)


def stage_census_g01(g01: DataFrame) -> DataFrame:
    """Population by sex and age band per census area, as 64-bit counts."""
    return g01.select(null_tokens(F.col("lga_code").cast("string")).alias("lga_code"), *[_as_long(g01, c) for c in G01_FIELDS[1:]])


def stage_census_g02(g02: DataFrame) -> DataFrame:
    """Census medians and averages per area, each rounded half away from zero to an integer."""
    return g02.select(null_tokens(F.col("lga_code").cast("string")).alias("lga_code"), *[_as_long(g02, c) for c in G02_FIELDS[1:]])
