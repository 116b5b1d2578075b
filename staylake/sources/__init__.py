"""Where rows come from: the delivered tables, the landing root and its manifest."""

from staylake.sources.landing import (
    landing_manifest,
    read_listing_csv,
    read_lookup_csv,
    read_landing,
)
from staylake.sources.routing import SOURCE_PATTERNS, route_files
from staylake.sources.tables import RAW_LISTING_FIELDS, RawSources, read_raw_tables

__all__ = [
    "RAW_LISTING_FIELDS",
    "RawSources",
    "SOURCE_PATTERNS",
    "landing_manifest",
    "read_landing",
    "read_listing_csv",
    "read_lookup_csv",
    "read_raw_tables",
    "route_files",
]
