"""Benchmark passages inside documents, found by a full-text index of each training shard."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from staylake.llm.common import blocks, small_side, stored
from staylake.llm.repeats import suffix_order

#: Consecutive words of an item that count as its text; a shorter item counts as a whole.
WINDOW = 13
#: Share of words in such windows from which a document is contaminated: one in twenty.
SHARE = 20
#: Benchmark text that is searched for in one pass over the documents.
_PASS_BYTES = 4 << 20
#: Suffix places are kept for one in so many words.
_SAMPLE = 8
#: Lower-cases A-Z and turns what isn't a digit, a letter or beyond ASCII into a blank.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def split_words(text: str | bytes | None) -> list[bytes]:
    """Words in lower case: runs of digits, letters and all characters beyond ASCII."""
    raw = text.encode() if isinstance(text, str) else text or b""
    return raw.translate(_WORD_BYTES).split()


class WaveletRanks:
    """How often a symbol occurs before a place, for many symbols and places at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self._levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit) & 1
            zeros = np.concatenate([[0], np.cumsum(1 - ones)])
            self._levels.append((bit, zeros))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        low = np.zeros_like(place)
        for bit, zeros in self._levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros[-1] + low - zeros[low], zeros[low])
            place = np.where(one, zeros[-1] + place - zeros[place], zeros[place])
        return place - low


class FMIndex:
    """Backward search over a sequence of small integers, with sampled suffix places."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.concatenate([symbols + 1, [0]])  # one end smaller than all else
        order = suffix_order(symbols, len(symbols))
        self._last = symbols[order - 1]
        self._ranks = WaveletRanks(self._last, int(symbols.max()).bit_length())
        self._before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        self._sampled = order % _SAMPLE == 0
        self._places = order[self._sampled]
        self._nth = np.cumsum(self._sampled) - 1

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Half-open ranges of suffixes that start with each phrase; all phrases have one length."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self._last))
        live = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[live, column].astype(np.int64) + 1
            known = symbol < len(self._before) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live] = self._before[symbol] + self._ranks.rank(symbol, low[live])
            high[live] = self._before[symbol] + self._ranks.rank(symbol, high[live])
            live = live[low[live] < high[live]]
        return low, np.maximum(low, high)

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Text places of suffixes, by stepping back to the nearest sampled one."""
        suffix, steps = suffix.copy(), np.zeros(len(suffix), np.int64)
        live = np.flatnonzero(~self._sampled[suffix])
        while len(live):
            symbol = self._last[suffix[live]]
            suffix[live] = self._before[symbol] + self._ranks.rank(symbol, suffix[live])
            steps[live] += 1
            live = live[~self._sampled[suffix[live]]]
        return self._places[self._nth[suffix]] + steps


class Phrases:
    """The windows of some benchmark items, as numbers of their words."""

    def __init__(self, items: list[tuple[str, list[bytes]]]):
        self.number: dict[bytes, int] = {}
        by_size: dict[int, dict[tuple, set[str]]] = {}
        for item, words in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words]
            size = min(WINDOW, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                by_size.setdefault(size, {}).setdefault(tuple(ids[i : i + size]), set()).add(item)
        self.groups = [(size, np.array(list(found)), list(found.values())) for size, found in by_size.items()]
        self.least = min(by_size, default=0)

    def search(self, texts: list[list[bytes]]) -> tuple[list[list[int]], list[set[str]]]:
        """Per text, the spans of words (start, end, start, end ...) that windows cover, and the items found.

        Words of no item are zeros; only stretches between them that are long
        enough for a window are indexed.
        """
        spans: list[list[int]] = [[] for _ in texts]
        items: list[set[str]] = [set() for _ in texts]
        parts, owner, offset, total = [], [], [], 0
        get = self.number.get
        for i, words in enumerate(texts):
            if not self.least or len(words) < self.least:
                continue
            ids = np.fromiter((get(w, 0) for w in words), np.int64, len(words))
            edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]])))
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                if b - a >= self.least:
                    parts += [ids[a:b], np.zeros(1, np.int64)]
                    owner.append(i)
                    offset.append((total, a))
                    total += b - a + 1
        if not parts:
            return spans, items
        index = FMIndex(np.concatenate(parts))
        begins = np.array([t for t, _ in offset])
        for size, phrases, names in self.groups:
            low, high = index.find(phrases)
            hits = high - low
            which = np.repeat(np.arange(len(phrases)), hits)
            suffix = np.repeat(low, hits) + np.arange(len(which)) - np.repeat(np.cumsum(hits) - hits, hits)
            places = index.locate(suffix)
            part = np.searchsorted(begins, places, "right") - 1
            for w, k, p in zip(which.tolist(), part.tolist(), places.tolist()):
                start = offset[k][1] + p - offset[k][0]
                spans[owner[k]] += [start, start + size]
                items[owner[k]] |= names[w]
        return [merge_spans(s) for s in spans], items


def merge_spans(spans: list[int]) -> list[int]:
    """Join spans (start, end, start, end ...) that touch or overlap."""
    out: list[int] = []
    for a, b in sorted(zip(spans[::2], spans[1::2])):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def _passes(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Benchmark items in groups of bounded size, each read when the one before is done with."""
    group, size = [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), text).where(F.col(item_id).isNotNull() & F.col(text).isNotNull()).toLocalIterator():
        group.append((row[0], split_words(row[1])))
        size += len(row[1])
        if size >= _PASS_BYTES:
            yield group
            group, size = [], 0
    if group:
        yield group


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents with ``_n_words``, ``_spans`` of words to remove and ``_items`` found.

    Every task indexes its shard of the documents and searches it for all
    windows of 13 consecutive words of the benchmark, and nothing is shuffled.
    A benchmark too large for one pass is searched in several. Each further
    pass stores what it finds, once per different text, before the next group
    of items is read; the finds are then joined to the documents by a hash of
    the text. A null text has no words; items without id or text are ignored.
    """
    search = lambda rows, group: _blank(rows).mapInArrow(_search(rows.sparkSession.sparkContext.broadcast(group), text), _blank(rows).schema)
    groups = _passes(benchmark, item_id, item_text)
    rows = search(docs, next(groups, []))
    mark = F.md5(F.col(text).cast("binary"))
    finds = [stored(search(docs.select(text), group).where(F.size("_items") > 0).select(mark.alias("_mark"), "_spans", "_items").dropDuplicates(["_mark"])) for group in groups]
    if not finds:
        return rows
    more = reduce(DataFrame.union, finds).groupBy("_mark").agg(F.flatten(F.collect_list("_spans")).alias("_more_spans"), F.flatten(F.collect_list("_items")).alias("_more_items"))
    none = lambda column: F.coalesce(column, F.array())
    both = rows.withColumn("_mark", mark).join(small_side(stored(more)), "_mark", "left")
    both = both.withColumn("_spans", _merged(F.concat("_spans", none("_more_spans")))).withColumn("_items", F.array_sort(F.array_union("_items", none("_more_items"))))
    return both.select(*rows.columns)


def _blank(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"_n_words": F.lit(0).cast("long"), "_spans": F.array().cast("array<int>"), "_items": F.array().cast("array<string>")})


@F.pandas_udf(ArrayType(IntegerType()))
def _merged(spans: pd.Series) -> pd.Series:
    return spans.map(lambda s: merge_spans(list(s)))


def _search(group, text: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases(group.value)
        for block in blocks(batches, text):
            texts = [split_words(t) for t in block.column(text).to_pylist()]
            spans, items = phrases.search(texts)
            new = {"_n_words": pa.array([len(t) for t in texts], pa.int64()), "_spans": pa.array(spans, pa.list_(pa.int32())), "_items": pa.array(map(sorted, items), pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(n, block.column(i)) for i, n in enumerate(block.schema.names)], names=block.schema.names)

    return search


def contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns with ``n_words``, ``n_hit`` (words inside windows), ``items`` and ``contaminated``.

    A document is contaminated if at least one word in twenty is hit.
    """
    found = find_contamination(docs.select(F.struct(*keep).alias("_row"), F.col(text).alias("_text")), benchmark, "_text")
    hit = F.aggregate(
        F.transform("_spans", lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, x: a + x
    )
    rows = found.select("_row", F.col("_n_words").alias("n_words"), hit.alias("n_hit"), F.col("_items").alias("items"))
    return rows.select("_row.*", "n_words", "n_hit", "items", ((F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def contamination_digests(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Contamination of every document, with the number of items found and the SHA-256 of their sorted, comma-joined ids."""
    rows = contamination(docs, benchmark, [doc_id], text)
    items = F.array_sort("items")
    return rows.select(doc_id, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")
