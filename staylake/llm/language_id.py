"""The language of documents, by a sparse linear model on character n-grams."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.common import blocks, stored

#: Lengths of the n-grams, and the number of groups (a power of two) that hashing puts them in.
SIZES = (2, 3, 4)
_BITS = 17
#: Labelled documents to train and calibrate on, about; every fifth one calibrates.
SAMPLE = 8000
#: Languages to tell apart at most: the commonest ones of the sample.
LANGUAGES = 200
UNKNOWN = "und"
#: Step size and its damping, and the two penalties on weights.
ALPHA, BETA, L1, L2 = 10.0, 0.01, 1e-3, 1e-4
_BLOCK = 1 << 20
_STEP = np.uint32(0x9E3779B1)


@functools.cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(texts: Sequence[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram length: the groups of all n-grams, which of them count, and where each text begins.

    Texts are lower-cased, and whatever stands between letters is one blank. So
    is a text's begin and end, and no n-gram reaches over it.
    """
    whole = "\0".join(["", *[(t or "").replace("\0", " ").lower() for t in texts], ""])
    codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    border = codes == 0
    codes[~_letters()[codes]] = 32
    keep = border | (codes != 32)
    keep[1:] |= codes[:-1] != 32
    codes, border = codes[keep], border[keep]
    starts = np.flatnonzero(border)[:-1]
    for size in SIZES:
        n = max(len(codes) - size + 1, 0)
        hashes, inside = np.full(n, size, np.uint32), np.ones(n, bool)
        for i in range(size):
            hashes = (hashes ^ codes[i : i + n]) * _STEP
            hashes ^= hashes >> np.uint32(15)
            if 0 < i < size - 1:
                inside &= ~border[i : i + n]
        yield hashes >> np.uint32(32 - _BITS), inside, starts


def _text_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram groups of one text, and how often each occurs."""
    found = [h[inside] for h, inside, _ in grams([text])]
    return np.unique(np.concatenate(found), return_counts=True)


def gram_rarity(docs: DataFrame, text: str, n: int) -> np.ndarray:
    """Inverse document frequency of every n-gram group over all ``n`` documents; its size is the same for any corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = np.zeros(1 << _BITS, np.int64), np.zeros(1 << _BITS, bool)
        for block in blocks(batches, text, _BLOCK):
            for body in block.column(text).to_pylist():
                for found, inside, _ in grams([body]):
                    seen[found[inside]] = True
                hits = np.flatnonzero(seen)
                total[hits] += 1
                seen[hits] = False
        hits = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(hits.astype(np.int32)), pa.array(total[hits])], names=["gram", "docs"])

    rows = docs.select(text).mapInArrow(count, "gram int, docs long").groupBy("gram").agg(F.sum("docs").alias("docs")).toArrow()
    found = np.zeros(1 << _BITS)
    found[rows.column("gram").to_numpy()] = rows.column("docs").to_numpy()
    return np.log((n + 1) / (found + 1)).astype(np.float32)


class Learner:
    """Multinomial logistic regression, trained one text at a time by following the regularised leader."""

    def __init__(self, languages: int):
        self.z, self.n = np.zeros((2, (1 << _BITS) + 1, languages))  # the last row is the intercept

    def weights(self, rows: np.ndarray | slice) -> np.ndarray:
        """Current weights: zero where the gradients don't outweigh the first penalty."""
        z, n = self.z[rows], self.n[rows]
        return -np.sign(z) * np.maximum(np.abs(z) - L1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, rows: np.ndarray, values: np.ndarray, language: int) -> None:
        """One step on a text with these features."""
        w = self.weights(rows)
        error = softmax(values @ w)
        error[language] -= 1
        gradient = np.outer(values, error)
        before = self.n[rows]
        self.n[rows] = after = before + gradient * gradient
        self.z[rows] += gradient - (np.sqrt(after) - np.sqrt(before)) / ALPHA * w


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis."""
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def temperature(scores: np.ndarray, truth: np.ndarray) -> float:
    """The number to divide scores by so that probabilities fit the truth best; 1 without any."""
    if not len(scores):
        return 1.0
    loss = lambda t: -np.log(np.maximum(softmax(scores / t)[np.arange(len(truth)), truth], 1e-300)).mean()
    tries = np.geomspace(0.05, 20, 25)
    for _ in range(4):
        best = tries[np.argmin([loss(t) for t in tries])]
        step = tries[1] / tries[0]
        tries = np.geomspace(best / step, best * step, 9)
    return float(best)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the n-gram groups with weights, these weights (rarity included, one column a language) and intercepts."""

    languages: list[str]
    found: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray

    def table(self) -> np.ndarray:
        """Weights of every n-gram group, a row per language."""
        out = np.zeros((len(self.languages), 1 << _BITS), np.float32)
        out[:, self.found] = self.weights.T
        return out

    def scores(self, texts: Sequence[str | None], table: np.ndarray) -> np.ndarray:
        """Calibrated scores of every text for every language."""
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for found, inside, starts in grams(texts):
            if len(found):
                # short texts at the end may begin where no n-gram of this length fits any more
                last = np.minimum(starts, len(found) - 1)
                real = starts < len(found)
                count += np.add.reduceat(inside, last, dtype=np.int64) * real
                for k, row in enumerate(table):
                    total[:, k] += np.add.reduceat(np.where(inside, row[found], 0), last, dtype=np.float64) * real
        return total / np.maximum(count, 1)[:, None] + self.intercepts


def _features(text: str | None, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, counts = _text_grams(text)
    return np.append(found.astype(np.int64), 1 << _BITS), np.append(counts / max(counts.sum(), 1) * rarity[found], 1.0)


def train_language_model(docs: DataFrame, lang: str, text: str, order: Column, sample: int = SAMPLE, languages: int = LANGUAGES) -> LanguageModel | None:
    """Fit on labelled documents; null if there are none.

    Document frequencies count all of them. The weights are learnt from about
    ``sample`` documents, drawn by the hash ``order`` and read once, in its
    order, by a single task; it holds the model and one text at a time.
    """
    docs = docs.select(F.col(lang).cast("string").alias("_lang"), F.col(text).alias("_text"), order.alias("_order")).where("_lang is not null and _text is not null")
    n = docs.count()
    share = min(1.0, sample / n) if n else 0.0
    picked = stored(docs.where((F.col("_order") / 2.0**63) <= 2 * share - 1))
    known = picked.groupBy("_lang").count().orderBy(F.desc("count"), "_lang").limit(languages).collect()
    names = sorted(r["_lang"] for r in known)
    if not names:
        return None
    rarity = docs.sparkSession.sparkContext.broadcast(gram_rarity(docs, "_text", n))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner, number = Learner(len(names)), {name: i for i, name in enumerate(names)}
        scores, truth, seen = [], [], 0
        for block in blocks(batches, "_text", _BLOCK):
            for name, body in zip(block.column("_lang").to_pylist(), block.column("_text").to_pylist()):
                if name in number:
                    rows, values = _features(body, rarity.value)
                    seen += 1
                    if seen % 5:
                        learner.learn(rows, values, number[name])
                    else:
                        scores.append(values @ learner.weights(rows))
                        truth.append(number[name])
        weights = learner.weights(slice(None)) / temperature(np.array(scores), np.array(truth))
        found = np.flatnonzero(np.abs(weights[:-1]).max(1))
        sent = (weights[found] * rarity.value[found, None]).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (found, sent, weights[-1])], names=["found", "weights", "intercepts"])

    ordered = picked.repartition(1).sortWithinPartitions("_order", "_text", "_lang").select("_lang", "_text")
    row = ordered.mapInArrow(train, "found binary, weights binary, intercepts binary").first()
    return LanguageModel(names, np.frombuffer(row["found"], np.int64), np.frombuffer(row["weights"], np.float32).reshape(-1, len(names)), np.frombuffer(row["intercepts"]))


def identify_languages(docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not ``held_out``.

    Predictions read the text alone. Returns the id, ``held_out``,
    ``lang_pred`` and ``score``, its calibrated probability. A null text, or
    one without letters, is ``und`` with a score of 0, and so is every text
    when no document has a label. Languages count as text.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    model = train_language_model(rows.where("not held_out"), "lang", "text", F.xxhash64("id", F.lit(11)), sample)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[doc_id].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        table = model.table() if model else None
        for block in blocks(batches, "text", _BLOCK):
            texts = block.column("text").to_pylist()
            readable = np.array([model is not None and any(map(str.isalpha, t or "")) for t in texts])
            names, best = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if readable.any():
                odds = softmax(model.scores(texts, table))
                names[readable] = np.array(model.languages, object)[odds.argmax(1)][readable]
                best[readable] = odds.max(1)[readable]
            yield pa.RecordBatch.from_arrays([block.column("id"), block.column("held_out"), pa.array(names, pa.string()), pa.array(best)], names=[doc_id, "held_out", "lang_pred", "score"])

    return rows.select("id", "held_out", "text").mapInArrow(predict, f"`{doc_id}` {kind}, held_out boolean, lang_pred string, score double")
