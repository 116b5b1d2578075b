"""Keyed upsert where the latest version of a key wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` columns, then the greatest other columns.

    ``max`` of a struct is commutative and associative, so merging batches in
    any order, or merging the same batch twice, gives the same table, and the
    aggregate combines partially before the shuffle. Null order values rank
    lowest.
    """
    rest = [c for c in rows.columns if c not in keys and c not in order]
    packed = F.max(F.struct(*[F.col(c) for c in list(order) + rest])).alias("_v")
    return rows.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in list(order) + rest]).select(
        *rows.columns
    )


def upsert_latest(current: DataFrame | None, incoming: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Merge ``incoming`` into a keyed table, replacing versions of a key ranked lower by ``order``."""
    rows = incoming if current is None else current.unionByName(incoming)
    return latest_per_key(rows, keys, order)
