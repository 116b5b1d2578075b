"""Stored tables with one current row per key: loaded once, then kept up to date by merging new files.

Each merge writes a whole new version of the table and makes it current last,
so a stopped run leaves the old version, and running it again gives the same
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.plans import history
from staylake.plans.refresh import Warehouse

LAYER = "history"


def _stored(warehouse: Warehouse, name: str, resume: bool) -> tuple[DataFrame | None, int | None]:
    """The stored table and when its newest file landed (microseconds), if there is one to go on from."""
    if not resume or not warehouse.has(LAYER, name):
        return None, None
    table = warehouse.read(LAYER, name)
    return table, table.agg(F.max(F.unix_micros("landed_at"))).first()[0]


def _put(warehouse: Warehouse, name: str, rows: DataFrame) -> DataFrame:
    warehouse.write(LAYER, name, rows)
    return warehouse.read(LAYER, name)


def merge_snapshot(warehouse: Warehouse, staged_rows: DataFrame, manifest: DataFrame, resume: bool = False) -> DataFrame:
    """The stored snapshot, one row per listing and month, with the delivered files merged in.

    With ``resume`` the stored table is kept, and only files that landed since
    its newest one are read (those of the same moment again, which changes
    nothing). Otherwise the table is loaded anew from all files. Files that the
    manifest lacks rank lowest and are read by a new load only.
    """
    current, since = _stored(warehouse, "latest_listing_snapshot", resume)
    if since is not None:
        fresh = manifest.where(F.unix_micros("landed_at") >= since).select(F.col("path").alias("source_file"))
        staged_rows = staged_rows.join(fresh, "source_file", "left_semi")
    return _put(warehouse, "latest_listing_snapshot", history.latest_listing_snapshot(staged_rows, manifest, current))


def merge_listing_state(warehouse: Warehouse, snapshot: DataFrame, resume: bool = False) -> DataFrame:
    """The stored current state, one row per listing.

    With ``resume`` only listings in files that landed since the newest one in
    the table are worked out anew, and replace their old rows.
    """
    current, since = _stored(warehouse, "listing_current_state", resume)
    if since is None:
        return _put(warehouse, "listing_current_state", history.listing_current_state(snapshot, landing=True))
    touched = snapshot.where(F.unix_micros("landed_at") >= since).select("listing_id").distinct()
    fresh = history.listing_current_state(snapshot.join(touched, "listing_id", "left_semi"), landing=True)
    return _put(warehouse, "listing_current_state", current.join(touched, "listing_id", "left_anti").unionByName(fresh))


def write_host_dim(warehouse: Warehouse, snapshot: DataFrame) -> DataFrame:
    """The stored host dimension, one row per host, written anew from the snapshot."""
    return _put(warehouse, "host_current_dim", history.host_current_dim(snapshot))
