"""Removal of lines that many documents share."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.common import BLANKS, blocks, row_key, stored

#: Code points from which a line counts, and documents that must share it.
MIN_CHARS = 40
MIN_DOCS = 5
_LOWER = {c: c + 32 for c in range(65, 91)}


def line_key(line: str) -> str:
    """What makes two lines equal: blanks at both ends and the case of A-Z are ignored."""
    return line.strip(BLANKS).translate(_LOWER)


def _line_hashes(docs: DataFrame, text: str, min_chars: int) -> DataFrame:
    """One row per long line: a 128-bit hash of its key in two halves, its document and its place."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            digests, rows, places = [], [], []
            for row, body in enumerate(block.column(text).to_pylist()):
                for place, line in enumerate((body or "").split("\n")):
                    if len(line) >= min_chars and len(key := line_key(line)) >= min_chars:
                        digests.append(hashlib.blake2b(key.encode(), digest_size=16).digest())
                        rows.append(row)
                        places.append(place)
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            take = pa.array(rows, pa.int64())
            columns = [pa.array(halves[:, 0]), pa.array(halves[:, 1]), block.column("_id").take(take), block.column("_text_hash").take(take), pa.array(places, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["h1", "h2", "_id", "_text_hash", "place"])

    return docs.select(*row_key("_doc", text), text).mapInArrow(hashes, "h1 long, h2 long, _id long, _text_hash long, place int")


def _starts_document(run: pd.DataFrame) -> np.ndarray:
    """1 for the first row of each document in each line's run, else 0."""
    keys = run[["h1", "h2", "_id", "_text_hash"]].to_numpy()
    return np.concatenate([[1], (keys[1:] != keys[:-1]).any(axis=1)]).astype(np.int32)


def _judge_runs(min_docs: int):
    """Stream rows sorted by hash and document; pass on the lines to drop.

    A run of one hash that touches either end of the partition may go on in a
    neighbour, so its rows are passed on undecided, with their hash. There,
    ``starts`` counts documents: it is null for the first and last document of
    a batch, which may go on in the next one.
    """

    def decided(run: pd.DataFrame) -> pd.DataFrame:
        docs = pd.Series(_starts_document(run), run.index).groupby([run["h1"], run["h2"]], sort=False).transform("sum")
        newest = run.groupby(["h1", "h2"], sort=False)["_id"].transform("first")
        return run[(docs >= min_docs) & (run["_id"] != newest)].assign(is_open=False, starts=None)

    def undecided(run: pd.DataFrame) -> pd.DataFrame:
        docs = run[["_id", "_text_hash"]].to_numpy()
        edge = (docs == docs[0]).all(axis=1) | (docs == docs[-1]).all(axis=1)
        return run.assign(is_open=True, starts=pd.Series(_starts_document(run), run.index).astype("Int32").mask(edge))

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # rows of the hash seen last
        first = True
        for frame in frames:
            if frame.empty:
                continue
            last = (frame["h1"] == frame["h1"].iloc[-1]) & (frame["h2"] == frame["h2"].iloc[-1])
            if held and last.all() and tuple(held[-1].iloc[-1][["h1", "h2"]]) == tuple(frame.iloc[-1][["h1", "h2"]]):
                held.append(frame)
                continue
            ready = pd.concat([*held, frame[~last]])
            held = [frame[last]]
            if ready.empty:
                continue
            same = (ready["h1"] == held[0]["h1"].iloc[0]) & (ready["h2"] == held[0]["h2"].iloc[0])
            if same.any():  # the run held so far goes on in this frame
                held, ready = [ready[same], *held], ready[~same]
            if first and len(ready):
                opening = (ready["h1"] == ready["h1"].iloc[0]) & (ready["h2"] == ready["h2"].iloc[0])
                yield undecided(ready[opening])
                ready, first = ready[~opening], False
            if len(ready):
                yield decided(ready)
        for rest in held:
            yield undecided(rest)

    return judge


def dropped_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Per document that loses lines, a compressed bitmap of the lines that stay.

    Line hashes are dealt out by range of hash, then document, newest first, so
    even a line found in a third of all documents is spread over many tasks.
    Each task streams its sorted rows: the first document of a run keeps the
    line, later ones lose it. Runs that cross a border between tasks, at most
    two a task, are settled from their combined counts.

    Returns ``_id`` and ``_text_hash`` (see :func:`row_key`) and ``keep``:
    zlib-compressed bits in line order, up to the last line dropped.
    """
    lines = _line_hashes(docs.select(F.col(doc_id).alias("_doc"), text), text, min_chars)
    order = [F.col("h1"), F.col("h2"), F.col("_id").desc(), F.col("_text_hash").desc(), F.col("place")]
    judged = stored(
        lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
            _judge_runs(min_docs), "h1 long, h2 long, _id long, _text_hash long, place int, is_open boolean, starts int"
        )
    )
    undecided = judged.where("is_open")
    # documents inside a batch are summed up in their task; only those at its edges, two a batch, are compared
    edge = F.when(F.col("starts").isNull(), F.struct("_id", "_text_hash"))
    docs_found = F.coalesce(F.sum("starts"), F.lit(0)) + F.count_distinct(edge)
    runs = undecided.groupBy("h1", "h2").agg(docs_found.alias("docs"), F.max("_id").alias("newest"))
    # at most two runs a task, so the table stays small at any size
    settled = undecided.join(F.broadcast(runs), ["h1", "h2"]).where((F.col("docs") >= min_docs) & (F.col("_id") < F.col("newest")))
    drops = judged.where("not is_open").select("_id", "_text_hash", "place").union(settled.select("_id", "_text_hash", "place"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for places in batch.column("places").to_pylist():
                keep = np.ones(-(-(max(places) + 1) // 8) * 8, bool)  # whole bytes, so no padding reads as dropped
                keep[places] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(maps, pa.binary())], names=["_id", "_text_hash", "keep"])

    return drops.groupBy("_id", "_text_hash").agg(F.collect_set("place").alias("places")).mapInArrow(pack, "_id long, _text_hash long, keep binary")


def kept_lines(text: str, keep: bytes | None) -> list[str]:
    """The lines of a text that its bitmap keeps."""
    lines = text.split("\n")
    if keep is None:
        return lines
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))
    return [line for i, line in enumerate(lines) if i >= len(bits) or bits[i]]


def line_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What shared lines leave of every document: ``n_lines``, ``n_dropped`` and ``kept_sha256``.

    A line whose key has at least 40 code points and occurs in at least five
    documents stays only in the one with the largest id. A null or empty text
    is one empty line.
    """
    maps = dropped_lines(docs, doc_id, text)
    rows = docs.select(F.col(doc_id), F.col(text).alias("_text"), *row_key(doc_id, text)).join(maps, ["_id", "_text_hash"], "left").select(doc_id, "_text", "keep")
    kind = docs.schema[doc_id].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text"):
            out = []
            for body, keep in zip(block.column("_text").to_pylist(), block.column("keep").to_pylist()):
                body = body or ""
                kept = kept_lines(body, keep)
                n = body.count("\n") + 1
                out.append((n, n - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
            n, dropped, sha = zip(*out)
            yield pa.RecordBatch.from_arrays([block.column(0), pa.array(n, pa.int64()), pa.array(dropped, pa.int64()), pa.array(sha)], names=[doc_id, "n_lines", "n_dropped", "kept_sha256"])

    return rows.mapInArrow(digest, f"{doc_id} {kind}, n_lines long, n_dropped long, kept_sha256 string")
