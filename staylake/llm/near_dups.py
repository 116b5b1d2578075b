"""Near-duplicate documents by weighted MinHash over five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.common import blocks, release_shuffles, small_side, stored
from staylake.llm.hashing import mix, span_hashes
from staylake.operators.components import component_labels

WORDS = 5
SIMILARITY = 0.8
#: Samples per signature: a pair at similarity 0.8 misses all bands with a chance of 2 in 10,000.
BANDS, ROWS = 12, 3
#: Samples that two texts must agree in before they are compared as a pair: one in 5,000 pairs at similarity 0.8 agrees in fewer.
AGREE = 19
#: Document frequencies are kept for this many groups of shingles (a power of two), whatever the corpus size.
_BITS = 18
_PARTS = 64
_POOL_BITS = 13
_BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BLOCK = 1 << 20
#: Error of a similarity by rounding.
_SLACK = 1e-5


def shingles(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text, the distinct hashes of its five-word shingles, in order, and how often each occurs.

    Words are what blanks separate, in lower case. A text of one to four words
    is one shingle; a text without words has none.
    """
    data = np.frombuffer(b"\n".join([*[(t or b"").translate(_LOWER) for t in texts], b""]), np.uint8)
    blank = np.concatenate([[True], _BLANK[data]])
    starts, ends = np.flatnonzero(blank[:-1] & ~blank[1:]), np.flatnonzero(~blank[:-1] & blank[1:])
    words = span_hashes(data, starts, ends)
    n = max(0, len(words) - WORDS + 1)
    spans = np.zeros(n, np.uint64)
    for i in range(WORDS):
        spans = mix(spans + words[i : i + n])
    stops = np.cumsum([len(t or b"") + 1 for t in texts])
    cuts = np.searchsorted(starts, np.concatenate([[0], stops]))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b - a >= WORDS:
            yield np.unique(spans[a : b - WORDS + 1], return_counts=True)
        elif b > a:
            short = np.array([b - a], np.uint64)
            for i in range(a, b):
                short = mix(short + words[i])
            yield short, np.array([1])
        else:
            yield np.zeros(0, np.uint64), np.zeros(0, np.int64)


def shingle_rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency, from 0.5 to 1, per group of shingles with one hash prefix.

    Every document is counted. The table has the same size for any corpus, so
    it fits in memory and can be sent to all tasks; the groups tell apart
    shingles found in more than a few in a thousand documents, which are the
    ones to weigh less. The lower bound keeps the text that a large family of
    copies shares from weighing next to nothing.
    """
    width = (1 << _BITS) // _PARTS
    schema = "part int, counts binary, docs long"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, docs = np.zeros(1 << _BITS, np.int64), 0
        for block in blocks(batches, "_text", _BLOCK):
            for found, _ in shingles(block.column(0).to_pylist()):
                total[np.unique(found >> np.uint64(64 - _BITS)).astype(np.int64)] += 1
                docs += 1
        parts = [total[i * width : (i + 1) * width].tobytes() for i in range(_PARTS)]
        yield _parts(range(_PARTS), parts, [docs] * _PARTS)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        docs: dict[int, int] = {}
        for batch in batches:
            for part, counts, n in zip(*[batch.column(i).to_pylist() for i in range(3)]):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
                docs[part] = docs.get(part, 0) + n
        yield _parts(list(sums), [v.tobytes() for v in sums.values()], list(docs.values()))

    rows = docs.select(F.col(text).cast("binary").alias("_text")).mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect()
    if not rows:
        return np.ones(1 << _BITS, np.float32)
    found = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["part"])])
    n = rows[0]["docs"]
    return (0.5 + 0.5 * np.log((n + 1) / (found + 1)) / np.log(n + 1)).astype(np.float32) if n else np.ones(1 << _BITS, np.float32)


def _parts(part, counts, docs) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(counts, pa.binary()), pa.array(docs, pa.int64())], names=["part", "counts", "docs"])


def weights(found: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Dampened term frequency times inverse document frequency."""
    return (1 + np.log(counts)).astype(np.float32) * rarity[(found >> np.uint64(64 - _BITS)).astype(np.int64)]


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones; each side has sorted shingles and their weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    both = float(np.minimum(a[1][i], b[1][j]).sum())
    union = float(a[1].sum()) + float(b[1].sum()) - both
    return both / union if union else 0.0


class ConsistentSampler:
    """Improved consistent weighted sampling.

    For each sample and shingle the method wants two gamma variates and a
    uniform one that depend on the shingle alone. They come from a pool indexed
    by a hash of the shingle; shingles that share an entry are told apart by
    the order of their hashes, which is the same in every text. Two texts then
    agree in a sample with the chance of their weighted Jaccard similarity.
    """

    def __init__(self, samples: int = BANDS * ROWS, seed: int = 7):
        draw = np.random.Generator(np.random.PCG64(seed))
        size = (samples, 1 << _POOL_BITS)
        r = draw.gamma(2.0, 1.0, size)
        self._r, self._inverse = r.astype(np.float32).ravel(), (1 / r).astype(np.float32).ravel()
        self._c, self._beta = np.log(draw.gamma(2.0, 1.0, size)).astype(np.float32).ravel(), draw.random(size).astype(np.float32).ravel()
        self._odd = draw.integers(0, 1 << 63, (samples, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self._row = np.arange(samples, dtype=np.uint64)[:, None] << np.uint64(_POOL_BITS)

    def samples(self, found: np.ndarray, weight: np.ndarray, step: int = 4096) -> np.ndarray:
        """One number per sample, made of the chosen shingle and its level."""
        best, chosen = None, None
        for at in range(0, len(found), step):
            h, logs = found[at : at + step], np.log(weight[at : at + step])
            entry = (((h * self._odd) >> np.uint64(64 - _POOL_BITS)) + self._row).astype(np.int64)
            r = self._r[entry]
            level = np.floor(logs * self._inverse[entry] + self._beta[entry])
            score = self._c[entry] - r * (level - self._beta[entry] + 1)
            i = score.argmin(1)[:, None]
            low = np.take_along_axis(score, i, 1)[:, 0]
            now = mix(h[i[:, 0]] + np.take_along_axis(level, i, 1)[:, 0].astype(np.int64).astype(np.uint64))
            chosen = now if best is None else np.where(low < best, now, chosen)
            best = low if best is None else np.minimum(best, low)
        return chosen

    def bands(self, samples: np.ndarray) -> np.ndarray:
        """One hash per band; texts that share one are candidates."""
        rows = samples.reshape(BANDS, ROWS)
        out = np.arange(BANDS, dtype=np.uint64)
        for i in range(ROWS):
            out = mix(out + rows[:, i])
        return out.view(np.int64)


def _signatures(docs: DataFrame, rarity) -> DataFrame:
    """Per document, the digest of its text, its band hashes and its samples; none for a text without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = ConsistentSampler()
        number = np.arange(BANDS * ROWS, dtype=np.uint64)
        for block in blocks(batches, "_text", _BLOCK):
            bands, samples = [], []
            for found, counts in shingles(block.column("_text").to_pylist()):
                chosen = sampler.samples(found, weights(found, counts, rarity.value)) if len(found) else None
                bands.append([] if chosen is None else sampler.bands(chosen))
                # with its number in it, a sample only equals the same one of another text
                samples.append([] if chosen is None else (mix(chosen + number) >> np.uint64(32)).astype(np.uint32).view(np.int32))
            columns = [pa.array(bands, pa.list_(pa.int64())), pa.array(samples, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays([block.column(0), block.column(1), *columns], names=["_id", "_key", "bands", "samples"])

    rows = docs.select("_id", "_key", F.col("_text").cast("binary").alias("_text"))
    return rows.mapInArrow(sign, "_id long, _key binary, bands array<long>, samples array<int>")


def _compared(pairs: DataFrame, bodies: DataFrame, rarity) -> DataFrame:
    """The pairs (a, b) of text numbers with their weighted Jaccard ``similarity``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, center = None, None
        for block in blocks(batches, "text_a", _BLOCK):
            found_similarity = []
            keys, others = block.column("b").to_pylist(), block.column("text_b")
            for i, (found, counts) in enumerate(shingles(block.column("text_a").to_pylist())):
                if keys[i] != last:
                    f, n = next(shingles([others[i].as_py()]))
                    last, center = keys[i], (f, weights(f, n, rarity.value))
                found_similarity.append(weighted_jaccard((found, weights(found, counts, rarity.value)), center))
            yield pa.RecordBatch.from_arrays([block.column("a"), block.column("b"), pa.array(found_similarity, pa.float64())], names=["a", "b", "similarity"])

    side = lambda k: bodies.select(F.col("text").alias(k), F.col("_text").cast("binary").alias(f"text_{k}"))
    rows = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return rows.mapInArrow(compare, "a long, b long, similarity double")


def _pairs_apart(compared: DataFrame, labels: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) with a common centre that lie in different components and may be close.

    One minus the similarity is a distance, so two texts can't be close if one
    is much farther from the centre than the other. Of the rest, those that
    agree in ``AGREE`` samples are worth a comparison of the texts.
    """
    known = compared.select(F.col("a").alias("text"), F.col("b").alias("center"), "similarity").join(labels.withColumnRenamed("node", "text"), "text", "left")
    known = known.withColumn("component", F.coalesce("component", "text"))
    mixed = known.groupBy("center").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("center")
    known = stored(known.join(mixed, "center").join(texts.select("text", "samples"), "text"))
    a, b = (known.select("center", *[F.col(c).alias(f"{c}_{k}") for c in ("text", "component", "similarity", "samples")]) for k in "ab")
    as_far = F.abs(F.col("similarity_a") - F.col("similarity_b")) <= 1 - similarity + _SLACK
    agree = F.size(F.array_intersect("samples_a", "samples_b")) >= AGREE
    pairs = a.join(b, "center").where((F.col("component_a") < F.col("component_b")) & as_far & agree)
    return pairs.select(F.col("text_a").alias("a"), F.col("text_b").alias("b")).distinct()


def _with_key_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows whose ``_key`` is in a table, and few others, without a shuffle.

    The keys set bits in a table of at most 2^18 words, which every task holds.
    """
    bit = F.xxhash64("_key").bitwiseAND((1 << 24) - 1)
    word, mask = F.shiftright(bit, 6), F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))
    bits = stored(wanted.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits")))
    return rows.withColumn("_word", word).join(F.broadcast(bits), "_word").where(F.col("_bits").bitwiseAND(mask) != 0).select(*rows.columns)


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Class of near duplicates of every document, and the number of documents in it.

    Texts are compared by the TF-IDF weights of their five-word shingles.
    Equal texts are one node. Texts that share a band are in one bucket, and
    those that share two neighbouring bands in a narrower one as well. In every
    bucket each text is compared with the most central one, whose other buckets
    are largest: in a family of edited copies, that is the original. This links
    most of a large family without a list of its pairs. Other pairs with a
    common centre that are still apart are compared after that, if their
    distances to it and their samples allow them to be close. Linked texts form
    a class.

    Returns the id, ``class_id`` (smallest id in the class) and ``class_size``.
    Texts without words, null ones included, are equal texts. A null id is
    classed like any other and counts as smallest only if all ids are null.
    """
    low = F.lit(-(2**63))
    keyed = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), low).alias("_id"), F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")))).alias("_key"), F.col(text).alias("_text")
    )
    rarity = docs.sparkSession.sparkContext.broadcast(shingle_rarity(docs, text))
    signed = stored(_signatures(keyed, rarity))
    texts = signed.groupBy("_key").agg(F.max("_id").alias("_id"), *[F.first(c).alias(c) for c in ("bands", "samples")])
    texts = stored(texts.withColumn("text", F.monotonically_increasing_id()))  # fixed once written
    # a bucket per band, and a narrower one per pair of neighbouring bands
    after = lambda i: F.get("bands", (i + 1) % BANDS)
    narrow = F.transform("bands", lambda x, i: F.xxhash64(x, after(i)))
    member = texts.where(F.size("bands") > 0).select("text", F.explode(F.concat("bands", narrow)).alias("bucket"))
    shared = member.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    member = stored(member.join(shared, "bucket"))
    score = member.groupBy("text").agg(F.sum(F.log2("n")).alias("score"))
    centers = stored(member.join(score, "text").groupBy("bucket").agg(F.max(F.struct("score", "text"))["text"].alias("center")))
    pairs = stored(member.join(centers, "bucket").where("text <> center").select(F.col("text").alias("a"), F.col("center").alias("b")).distinct())
    wanted = stored(pairs.select(F.col("a").alias("text")).union(pairs.select("b")).distinct().join(texts.select("text", "_key", "_id"), "text"))
    bodies = stored(_with_key_in(keyed, wanted).join(wanted, ["_key", "_id"]).select("text", "_text"))
    compared = stored(_compared(pairs, bodies, rarity))
    release_shuffles(docs.sparkSession)
    links = compared.where(F.col("similarity") >= similarity)
    labels = stored(component_labels(links, "a", "b"))
    apart = stored(_pairs_apart(compared, labels, texts, similarity))
    more = stored(_compared(apart, bodies, rarity).where(F.col("similarity") >= similarity))
    if not more.isEmpty():
        labels = stored(component_labels(links.union(more), "a", "b"))
    release_shuffles(docs.sparkSession)
    known = texts.join(labels.withColumnRenamed("node", "text"), "text", "left").select("_key", F.coalesce("component", "text").alias("component"))
    known = stored(signed.select("_id", "_key").join(known, "_key").select("_id", "component"))
    classes = known.groupBy("component").agg(F.min(F.when(F.col("_id") > low, F.col("_id"))).alias("class_id"), F.count("*").alias("class_size"))
    return known.join(classes, "component").select(F.when(F.col("_id") > low, F.col("_id")).cast(docs.schema[doc_id].dataType).alias(doc_id), "class_id", "class_size")


def one_per_class(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with the smallest id of their class; documents without an id all stay."""
    classes = near_duplicate_classes(docs, doc_id, text)
    copies = stored(classes.where(F.col(doc_id) != F.col("class_id")).select(doc_id).distinct())
    return docs.join(small_side(copies), doc_id, "left_anti")
