"""Groups of spelling variants in the words of a corpus."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.common import blocks, stored
from staylake.llm.hashing import mix

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Every letter that a word can hold once A-Z are lower-cased.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
MIN_CHARS, MIN_COUNT = 6, 5
#: A word is a variant of a neighbour that is at least so many times as frequent.
RATIO = 5
#: One in so many runs of letters per document loses a letter, to give the corpus misspellings of known origin.
SLIPS = 199
_LOWER = {c: c + 32 for c in range(65, 91)}
#: Distinct words that a task counts before it passes them on.
_HELD_WORDS = 500_000
#: Filter blocks (64 bits) per word, blocks per slice, and bytes of filter that one pass sends to every task.
_BLOCKS_PER_WORD, _SLICE, FILTER_BYTES = 0.5, 1 << 12, 32 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def slipped(word: str, prefix: int) -> str:
    """The word, short of one letter if its checksum, going on from that of a prefix, says so."""
    h = crc32(word.encode(), prefix)
    if h % SLIPS:
        return word
    at = h % len(word)
    return word[:at] + word[at + 1 :]


def vocabulary(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): the words of all texts and how often each occurs.

    Words are runs of letters, A-Z in lower case. Every task adds up its own
    words first, so a frequent word costs one row a task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], names=["word", "n"])
        for block in blocks(batches, "text"):
            for name, body in zip(block.column("id").to_pylist(), block.column("text").to_pylist()):
                prefix = crc32(f"{name or ''}:".encode())
                for run, n in Counter(WORD.findall((body or "").translate(_LOWER))).items():
                    if len(run) >= min_chars and len(word := slipped(run, prefix)) >= min_chars:
                        total[word] += n
            if len(total) >= _HELD_WORDS:
                yield rows()
                total.clear()
        yield rows()

    words = docs.select(F.col(doc_id).cast("string").alias("id"), F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _codes(words: list[str], size: int) -> np.ndarray:
    """Code points of words of equal length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, size).astype(np.uint64)


def _powers(size: int) -> np.ndarray:
    out = np.full(size + 1, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _sums(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes; changing a letter changes the last one by a single term."""
    out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
    np.cumsum(codes * _powers(codes.shape[1])[:-1], axis=1, out=out[:, 1:])
    return out


def _spots(sums: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of each hash in a Bloom filter of 64-bit blocks."""
    h = mix(sums)
    one, six = np.uint64(1), np.uint64(63)
    bits = np.zeros_like(h)
    for shift in (0, 6, 12, 18, 24):
        bits |= one << ((h >> np.uint64(shift)) & six)
    return ((h >> np.uint64(32)) * np.uint64(n_blocks) >> np.uint64(32)).astype(np.int64), bits


class Filters:
    """Blocked Bloom filters of the words of each length, or of a part of their blocks."""

    def __init__(self, slices: list[tuple[int, int, int, bytes]]):
        self.parts: dict[int, tuple[int, np.ndarray, np.ndarray]] = {}
        for size, n_blocks, part, bits in slices:
            if size not in self.parts:
                self.parts[size] = (n_blocks, np.zeros(-(-n_blocks // _SLICE) * _SLICE, np.uint64))
            self.parts[size][1][part * _SLICE : (part + 1) * _SLICE] = np.frombuffer(bits, np.uint64)

    def maybe(self, size: int, sums: np.ndarray) -> np.ndarray:
        """Whether a word with each hash may exist; never false for one that does and that these blocks cover."""
        if size not in self.parts:
            return np.zeros(sums.shape, bool)
        n_blocks, filled = self.parts[size]
        block, bits = _spots(sums, n_blocks)
        return filled[block] & bits == bits


def _filter_slices(words: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """(size, part, bits): the filters of all word lengths, in slices of equal size, each built by one task from its own words."""

    def spots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("word").to_pandas()
            for size, group in found.groupby(found.str.len()):
                block, bits = _spots(_sums(_codes(group.tolist(), size))[:, -1], sizes[size])
                columns = [pa.array(np.full(len(block), size, np.int32)), pa.array((block // _SLICE).astype(np.int32)), pa.array(block % _SLICE), pa.array(bits.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["size", "part", "block", "bits"])

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        filled = np.zeros(_SLICE, np.uint64)
        np.bitwise_or.at(filled, rows["block"].to_numpy(), rows["bits"].to_numpy().view(np.uint64))
        return pd.DataFrame({"size": [key[0]], "part": [key[1]], "bits": [filled.tobytes()]})

    placed = words.select("word").mapInArrow(spots, "size int, part int, block long, bits long")
    return placed.groupBy("size", "part").applyInPandas(build, "size int, part int, bits binary")


def edits(words: list[str], filters: Filters, limit: int = 1 << 16) -> Iterator[tuple[int, str]]:
    """(index of a word, edited word) for words of equal length, where the filters know the result.

    Edits delete a letter or replace it with a later one, so that two
    neighbours are found from one side only.
    """
    size = len(words[0])
    step = max(1, limit // size)
    for at in range(0, len(words), step):
        codes = _codes(words[at : at + step], size)
        sums, power = _sums(codes), _powers(size)
        whole = sums[:, -1:]
        # in a run of equal letters, deleting any gives the same word: delete the first
        first = np.ones(codes.shape, bool)
        first[:, 1:] = codes[:, 1:] != codes[:, :-1]
        shorter = sums[:, :-1] + (whole - sums[:, 1:]) * _INVERSE
        for i, k in np.argwhere(first & filters.maybe(size - 1, shorter)).tolist():
            word = words[at + i]
            yield at + i, word[:k] + word[k + 1 :]
        for letter in LETTERS:
            changed = whole + (letter - codes) * power[:-1]
            for i, k in np.argwhere((codes < letter) & filters.maybe(size, changed)).tolist():
                word = words[at + i]
                yield at + i, word[:k] + chr(letter) + word[k + 1 :]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n): pairs of words that differ by one inserted, deleted or replaced letter, from both sides.

    Possible neighbours are generated and looked up in Bloom filters, one per
    word length, which all tasks hold; only what these know is joined with the
    vocabulary. A pass sends ``FILTER_BYTES`` of filters at most, and there are
    as many passes as the vocabulary needs. ``words`` (word, n) must be stored.
    """
    counts = words.groupBy(F.length("word").alias("size")).count().collect()  # one row per word length
    sizes = {r["size"]: int(r["count"] * _BLOCKS_PER_WORD) + 1 for r in counts}
    slices = stored(_filter_slices(words, sizes))
    where = [(r["size"], r["part"]) for r in slices.select("size", "part").orderBy("size", "part").toLocalIterator()]
    per_pass = FILTER_BYTES // (8 * _SLICE)
    found = None
    for at in range(0, len(where), per_pass):
        low, high = where[at], where[min(at + per_pass, len(where)) - 1]
        spot = F.struct("size", "part")
        inside = slices.where((spot >= F.struct(*map(F.lit, low))) & (spot <= F.struct(*map(F.lit, high))))
        filters = words.sparkSession.sparkContext.broadcast([(r["size"], sizes[r["size"]], r["part"], r["bits"]) for r in inside.collect()])
        reach = words.where(F.length("word").between(low[0], high[0] + 1))
        now = stored(reach.mapInArrow(_probe(filters), "word string, n long, near string"))
        found = now if found is None else found.union(now)
    if found is None:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n"))
    known = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return known.select("word", "near", "near_n").union(known.select("near", "word", "n"))


def _probe(filters):
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Filters(filters.value)
        for batch in batches:
            frame = batch.to_pandas()
            for _, group in frame.groupby(frame["word"].str.len()):
                pairs = list(edits(group["word"].tolist(), known))
                take = [i for i, _ in pairs]
                columns = [pa.array(group[c].iloc[take], t) for c, t in (("word", pa.string()), ("n", pa.int64()))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([w for _, w in pairs], pa.string())], names=["word", "n", "near"])

    return probe


def variant_roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain word, form, form of the form and so on, by doubling the steps.

    Counts rise from form to form, so chains are short and have no circles.
    """
    now = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        now = after.select("word", "root")
        if after.where("moved").isEmpty():
            return now


def spelling_variants(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every word of a corpus with the more frequent spelling that it is a variant of.

    Words have at least six letters and five occurrences; two are near if one
    letter is inserted, deleted or replaced. ``form`` is the most frequent near
    word (the first in code-point order of equally frequent ones) if it occurs
    at least five times as often, and ``root`` the last word reached from form
    to form, the word itself if it has none. ``n``, ``n_near`` and ``form_n``
    count occurrences, near words and the form's occurrences. A null text has
    no words, a null id counts as empty. A table without words gives no rows.
    """
    words = stored(vocabulary(docs, doc_id, text))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.rank") >= RATIO * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.rank")).alias("form_n"),
    )
    rows = stored(rows)
    roots = variant_roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
