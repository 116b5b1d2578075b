"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.session import stored

#: Characters that end a word or a line key: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
#: Text bytes that a Python worker holds at once, unless one text alone is longer.
BLOCK_BYTES = 4 << 20
#: Measured bytes up to which a small table is sent to every task.
BROADCAST_BYTES = 8 << 20


def release_shuffles(spark: SparkSession) -> None:
    """Free the disk that finished jobs hold: Spark deletes their shuffle files once the driver collects its garbage."""
    spark.sparkContext._jvm.System.gc()


def is_small(rows: DataFrame) -> bool:
    """Whether a stored table, by its measured size, may go to every task or lie in one."""
    return (rows.select(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0) <= BROADCAST_BYTES


def small_side(rows: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast if its measured size allows; otherwise leave the join to Spark."""
    return F.broadcast(rows) if is_small(rows) else rows


def row_key(doc_id: str, text: str) -> list[Column]:
    """Two columns, never null, that tell documents apart even where ids are null or repeated.

    Rows equal in id and text share a key: they count as one document and get the same result.
    """
    return [
        F.coalesce(F.col(doc_id).cast("long"), F.lit(-(2**63))).alias("_id"),
        F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("_text_hash"),
    ]


def blocks(batches: Iterator[pa.RecordBatch], text: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each has at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = total = 0
        for i, n in enumerate(size):
            if total + n > limit and i > start:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += n
        if start < len(size):
            yield batch.slice(start)
