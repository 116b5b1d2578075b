"""Removal of long byte strings that occur more than once, by a run-length text index."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.common import blocks, release_shuffles, row_key, small_side, stored
from staylake.llm.hashing import gram_hashes

#: Bytes of a string that may occur only once.
LENGTH = 400
#: Bytes of the substrings that candidates are found by.
GRAM = 32
#: Strings with one candidate in common are compared in groups of this many neighbouring starts.
STEP = 64
_BLOCK = 1 << 20
#: Symbols that one index holds, give or take one core; the strings of cores with more are counted by hash.
_INDEX_SYMBOLS = 1 << 20
_PLACE = np.uint64((1 << 30) - 1)


def anchors(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The substring with the smallest hash in every string of ``length`` bytes.

    Returns its hash and place, and the first and last start of the strings
    that it stands for. Equal strings have equal anchors at equal distances, so
    a string occurs twice only if its anchor's hash does.
    """
    hashes, window = gram_hashes(data, GRAM), length - GRAM + 1
    n = len(hashes) - window + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    # the hash above, the place below, counted backwards: of equal hashes the last one wins
    key = (hashes & ~_PLACE) | (_PLACE - np.arange(len(hashes), dtype=np.uint64))
    rows = np.full(-(-len(key) // window) * window, np.iinfo(np.uint64).max, np.uint64)
    rows[: len(key)] = key
    rows = rows.reshape(-1, window)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    place = (_PLACE - (np.minimum(back[:n], ahead[window - 1 : window - 1 + n]) & _PLACE)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    return hashes[place[first]], place[first], first, np.concatenate([first[1:], [n]]) - 1


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start places of all suffixes, sorted by their first ``depth`` symbols or more, by doubling."""
    n = len(symbols)
    rank, reach = symbols.astype(np.int64), 1
    while True:
        after = np.zeros(n, np.int64)
        after[: n - reach] = rank[reach:] + 1
        key = rank * (int(rank.max()) + 2) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        reach *= 2
        if reach >= depth or rank[order[-1]] == n - 1:
            return order


class RunLengthIndex:
    """Matching statistics of a text against itself, from the runs of its Burrows-Wheeler transform.

    The common prefix of two neighbouring suffixes has to be measured only where
    a run of the transform ends or begins; those places are the samples. From a
    sample on, each step to the right in the text shortens the match by one,
    until the next sample. Repetitive texts have few runs, so little is
    compared. Symbols must end in distinct separators, at most ``depth`` apart.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols, self.depth = symbols, depth
        self.order = suffix_order(symbols, depth)
        self.transform = symbols[self.order - 1]
        self.heads = np.flatnonzero(self.transform[1:] != self.transform[:-1]) + 1

    def _common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at ``a`` and ``b``."""
        out, live = np.zeros(len(a), np.int64), np.arange(len(a))
        n, at = len(self.symbols), 0
        while len(live):
            x, y = a[live] + at, b[live] + at
            same = (x < n) & (y < n)
            same[same] = self.symbols[x[same]] == self.symbols[y[same]]
            live = live[same]
            out[live] += 1
            at += 1
        return out

    def longest_matches(self) -> np.ndarray:
        """For every place, the length of the longest string from there that also starts elsewhere."""
        n = len(self.symbols)
        low, high = self.order[self.heads - 1], self.order[self.heads]
        common = self._common(low, high)
        place = np.arange(n)
        best = np.zeros(n, np.int64)
        for sampled, edge in ((high, self.order[0]), (low, self.order[-1])):
            reach = np.zeros(n, np.int64)  # where the match that starts at or before a place ends
            reach[sampled] = common + sampled
            reach[edge] = edge
            best = np.maximum(best, np.maximum.accumulate(reach) - place)
        return best


def _repeated_starts(contexts: pd.DataFrame, length: int) -> np.ndarray:
    """Per context, a bit for each start from which ``length`` bytes occur in another context too.

    A context is a core that all its strings contain, with the bytes on either
    side. The core becomes one symbol, so each string is ``STEP`` symbols long.
    """
    n = len(contexts)
    core = pd.factorize(contexts["core"])[0] + n + 256
    pieces = []
    for i, (c, left, right) in enumerate(zip(core.tolist(), contexts["head"], contexts["tail"])):
        pieces += [np.frombuffer(left, np.uint8) + np.int64(n), np.array([c]), np.frombuffer(right, np.uint8) + np.int64(n), np.array([i])]
    symbols = np.concatenate(pieces)
    match = RunLengthIndex(symbols, 2 * STEP + 1).longest_matches() >= STEP
    heads = contexts["head"].str.len().to_numpy()
    ends = np.cumsum(heads + contexts["tail"].str.len().to_numpy() + 2)
    begins = np.concatenate([[0], ends[:-1]])
    out = np.zeros(n, np.uint64)
    for k in range(STEP):
        has = k <= heads
        out[has] |= match[begins[has] + k].astype(np.uint64) << np.uint64(k)
    return out.view(np.int64)


def _possible_starts(contexts: pd.DataFrame) -> np.ndarray:
    """Per context, a bit for each start whose string lies wholly inside; fewer than ``STEP`` at the ends of a text."""
    head = contexts["head"].str.len().to_numpy()
    last = head + np.minimum(contexts["tail"].str.len().to_numpy() - (STEP - 1), 0)
    ones = np.uint64(2**64 - 1) >> (np.uint64(STEP - 1) - np.clip(last, 0, STEP - 1).astype(np.uint64))
    return np.where(last >= 0, ones, np.uint64(0)).view(np.int64)


def repeated_contexts(contexts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Bits of the repeated starts of each distinct context (``context, core, head, tail, n``).

    Contexts with one core go to one task, where complete cores are indexed
    together up to a bounded number of symbols. All starts of a context found
    more than once are repeated.
    """

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def solve(rows: pd.DataFrame) -> pd.DataFrame:
            bits = np.where(rows["n"] > 1, _possible_starts(rows), 0)
            mixed = (rows.groupby("core")["core"].transform("size") > 1).to_numpy()
            if mixed.any():
                bits[mixed] |= _repeated_starts(rows[mixed], length)
            return pd.DataFrame({"context": rows["context"], "bits": bits})[bits != 0]

        held: list[pd.DataFrame] = []
        size = 0
        for frame in frames:
            while len(frame):
                part, frame = frame.iloc[:4096], frame.iloc[4096:]
                if size >= _INDEX_SYMBOLS:
                    rows = pd.concat([*held, part], ignore_index=True)
                    last = rows["core"] == rows["core"].iloc[-1]
                    if not last.all():
                        yield solve(rows[~last])
                        held, size = [rows[last]], 0
                        continue
                held.append(part)
                size += len(part) * 2 * STEP
        if held:
            yield solve(pd.concat(held, ignore_index=True))

    return contexts.repartition("core").sortWithinPartitions("core").mapInPandas(index, "context binary, bits long")


def counted_contexts(contexts: DataFrame) -> DataFrame:
    """The same bits as :func:`repeated_contexts`, from a count of every string's digest.

    This makes up to ``STEP`` rows per context, but no task has to hold the
    contexts of a core together, however many there are.
    """

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                out: list[list] = [[] for _ in range(4)]
                for context, core, head, tail, n in zip(*[c.to_pylist() for c in batch.slice(at, 4096).columns]):
                    for k in range(min(len(head), len(head) + len(tail) - STEP + 1) + 1):
                        left = len(head) - k
                        string = hashlib.blake2b(b"".join([core, bytes([left]), head[k:], tail[: STEP - 1 - left]]), digest_size=12).digest()
                        for column, value in zip(out, (context, string, k, n)):
                            column.append(value)
                types = (pa.binary(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=["context", "string", "k", "n"])

    rows = stored(contexts.select("context", "core", "head", "tail", "n").mapInArrow(strings, "context binary, string binary, k int, n long"))
    again = stored(rows.groupBy("string").agg(F.sum("n").alias("uses")).where("uses > 1").select("string"))
    return rows.join(again, "string").groupBy("context").agg(F.expr("bit_or(shiftleft(1L, k))").alias("bits"))


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Starts of repeated strings per document: lists of a first place and 64 bits for it and the places after it.

    1. Every document reports its anchors; those whose hash occurs once in the
       corpus are left out, as no string around them can be repeated.
    2. Around the others, strings are cut into a core and its two sides, and
       equal contexts are counted, so that copies are indexed once.
    3. A run-length index over the contexts of each core finds the repeats. For
       cores with more uses than one index may hold, strings are counted by hash.

    Returns ``_id`` and ``_text_hash`` (see :func:`row_key`), ``starts`` and ``bits``.
    """
    keyed = docs.select(*row_key(doc_id, text), F.col(text).cast("binary").alias("_text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text", _BLOCK):
            found, rows = [], []
            for i, body in enumerate(block.column("_text")):
                if body.is_valid and len(data := body.as_buffer()) >= length:
                    found.append(anchors(np.frombuffer(data, np.uint8), length))
                    rows.append(np.full(len(found[-1][0]), i))
            if found:
                take = pa.array(np.concatenate(rows))
                h, place, first, last = (np.concatenate(x) for x in zip(*found))
                spot = place << 24 | (place - last) << 12 | (place - first)  # both distances are below ``length``
                columns = [pa.array(h.view(np.int64)), block.column("_id").take(take), block.column("_text_hash").take(take), pa.array(spot)]
                yield pa.RecordBatch.from_arrays(columns, names=["hash", "_id", "_text_hash", "spot"])

    seen = stored(keyed.mapInArrow(find, "hash long, _id long, _text_hash long, spot long"))
    again = stored(seen.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"))
    spots = seen.join(again, "hash").groupBy("_id", "_text_hash").agg(F.collect_list("spot").alias("spots"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inner = length - STEP + 1
        digest = lambda *parts: hashlib.blake2b(b"".join(parts), digest_size=12).digest()
        for block in blocks(batches, "_text", _BLOCK):
            out: list[list] = [[] for _ in range(6)]
            for i, (body, spots) in enumerate(zip(block.column("_text").to_pylist(), block.column("spots").to_pylist())):
                at = {(s >> 24) - j * STEP for s in spots for j in range((s >> 12 & 4095) // STEP, (s & 4095) // STEP + 1)}
                for a in at:
                    start = max(0, a - STEP + 1)
                    head, tail = body[start:a], body[a + inner : a + inner + STEP - 1]
                    core = digest(body[a : a + inner])
                    row = (i, start, digest(core, bytes([len(head)]), head, tail), core, head, tail)
                    for column, value in zip(out, row):
                        column.append(value)
            take = pa.array(out[0], pa.int64())
            columns = [block.column("_id").take(take), block.column("_text_hash").take(take), pa.array(out[1], pa.int32()), *[pa.array(c, pa.binary()) for c in out[2:]]]
            yield pa.RecordBatch.from_arrays(columns, names=["_id", "_text_hash", "start", "context", "core", "head", "tail"])

    near = keyed.join(spots, ["_id", "_text_hash"]).select("_id", "_text_hash", "_text", "spots")
    uses = stored(near.mapInArrow(cut, "_id long, _text_hash long, start int, context binary, core binary, head binary, tail binary"))
    release_shuffles(docs.sparkSession)  # whole texts were shuffled, and will be once more
    common = stored(uses.groupBy("core").agg(F.count("*").alias("n")).where(F.col("n") > _INDEX_SYMBOLS // (2 * STEP)).select("core"))
    release_shuffles(docs.sparkSession)
    contexts = lambda rows: rows.groupBy("context").agg(F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("core", "head", "tail")])
    if common.isEmpty():
        repeated = stored(repeated_contexts(contexts(uses), length))
    else:
        split = lambda how: contexts(uses.join(small_side(common), "core", how))
        repeated = stored(repeated_contexts(split("left_anti"), length).union(counted_contexts(split("left_semi"))))
    release_shuffles(docs.sparkSession)
    hits = uses.select("_id", "_text_hash", "start", "context").join(repeated, "context")
    return hits.groupBy("_id", "_text_hash").agg(F.collect_list("start").alias("starts"), F.collect_list("bits").alias("bits"))


def removed_bytes(size: int, starts: list[int], bits: list[int], length: int = LENGTH) -> np.ndarray:
    """Which of ``size`` bytes are covered by the repeated strings that start as told."""
    shift = np.arange(STEP, dtype=np.uint64)
    on = (np.array(bits, np.int64).view(np.uint64)[:, None] >> shift) & np.uint64(1)
    begin = (np.array(starts)[:, None] + np.arange(STEP))[on.astype(bool)]
    begin = np.unique(begin[begin + length <= size])
    change = np.zeros(size + 1, np.int64)
    change[begin] += 1
    change[begin + length] -= 1
    return np.cumsum(change)[:size] > 0


def repeat_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """What is left of every text without its repeated strings: ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    A byte goes if some string of ``length`` bytes that covers it also starts
    anywhere else, in the same document or another. All copies go, the first
    included. A null text counts as empty.
    """
    spans = repeated_spans(docs, doc_id, text, length)
    rows = docs.select(doc_id, F.col(text).cast("binary").alias("_text"), *row_key(doc_id, text)).join(spans, ["_id", "_text_hash"], "left").select(doc_id, "_text", "starts", "bits")
    kind = docs.schema[doc_id].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "_text"):
            out = []
            for body, starts, bits in zip(*[block.column(i).to_pylist() for i in (1, 2, 3)]):
                body, gone, runs = body or b"", 0, 0
                if starts:
                    off = removed_bytes(len(body), starts, bits, length)
                    gone, runs = int(off.sum()), int(off[:1].sum() + (off[1:] & ~off[:-1]).sum())
                    kept = np.frombuffer(body, np.uint8)[~off].tobytes()
                else:
                    kept = body
                out.append((len(body), gone, runs, hashlib.sha256(kept).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 3 + [pa.string()])]
            yield pa.RecordBatch.from_arrays([block.column(0), *columns], names=[doc_id, "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return rows.mapInArrow(digest, f"{doc_id} {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
