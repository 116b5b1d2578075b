"""Contiguous shards of nearly equal size in bytes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.common import stored


def shard_by_bytes(docs: DataFrame, shards: int = 8, doc_id: str = "doc_id", text: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """Cut the documents, in their stored order, into ``shards`` runs of nearly equal bytes.

    Every input partition reports its total bytes and rows; prefix sums over
    these totals give each partition its place in the whole, and a running sum
    inside the partition places each document. A document goes to the shard
    that its middle byte falls into, so a shard misses its equal target by at
    most one document at either end. No partition is ever gathered with
    another, and repeated ids or texts need no special care.

    Returns the ``keep`` columns (by default only the id), ``size`` (UTF-8
    bytes plus 1; a null text has none), ``text_crc32`` (of a null text: as of
    an empty one), ``shard`` and ``slot``, the place in the shard from 0 on.
    A document longer than a whole target can leave a shard empty.
    """
    keep = list(keep) or [doc_id]
    body = F.coalesce(F.col(text), F.lit(""))
    packed = docs.select(
        F.struct(*keep).alias("row"),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("crc"),
        F.monotonically_increasing_id().alias("place"),
    )
    rows = stored(packed).withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    starts = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("byte0"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("row0"),
    )
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(1))).first()[0]
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        rows.withColumn("upto", F.sum("size").over(inside))
        .withColumn("nth", F.row_number().over(Window.partitionBy("part").orderBy("place")))
        .join(starts, "part")
        .withColumn("middle", (F.col("byte0") + F.col("upto")).cast("decimal(38,0)") * 2 - F.col("size"))
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("middle") * shards / (2 * total))).cast("int"))
        .withColumn("nth", F.col("row0") + F.col("nth") - 1)
    )
    first = placed.groupBy("shard").agg(F.min("nth").alias("first"))  # one row per shard
    return placed.join(F.broadcast(first), "shard").select(
        "row.*", "size", F.col("crc").alias("text_crc32"), "shard", (F.col("nth") - F.col("first")).alias("slot")
    )
