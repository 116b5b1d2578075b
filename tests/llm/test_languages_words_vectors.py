"""Language identification, spelling variants and whitening, on input made up here."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylake.llm import language_id, spelling, whitening

SYLLABLES = {"aa": "ka lo mi nu pe".split(), "bb": "sch ung ein eit ver".split(), "cc": "ção ñe ría que ll".split()}


def _sentence(draw, lang, words):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 4))) for _ in range(words))


def test_languages_of_held_out_texts(spark):
    draw = random.Random(4)
    rows = [(i, _sentence(draw, lang := draw.choice(list(SYLLABLES)), draw.randint(3, 80)), lang) for i in range(400)]
    odd = [(400, None, "aa"), (401, "", "aa"), (402, "12 $ 34 \0", "bb"), (403, rows[0][1], None), (None, "ka lo", "aa"), (405, _sentence(draw, "bb", 40_000), None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + odd], "doc_id long, text string, lang string, held_out string")
    got = language_id.identify_languages(docs, F.col("doc_id") % 4 == 2).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    said = {r.doc_id: r.lang_pred for r in got}
    held = [r for r in rows if r[0] % 4 == 2]
    assert sum(said[i] == lang for i, _, lang in held) >= 0.97 * len(held)
    assert said[400] == said[401] == said[402] == "und" and said[403] == rows[0][2] and said[405] == "bb"
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language_id.identify_languages(unlabelled, F.lit(False)).collect()} == {"und"}
    assert language_id.identify_languages(docs.limit(0), F.lit(False)).count() == 0


def test_labels_of_held_out_texts_have_no_effect(spark):
    draw = random.Random(5)
    rows = [(i, _sentence(draw, lang := draw.choice(list(SYLLABLES)), 20), lang) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    held = F.col("doc_id") % 3 == 0
    wrong = docs.withColumn("lang", F.when(held, F.lit("zz")).otherwise(F.col("lang")))
    result = lambda d: sorted(tuple(r) for r in language_id.identify_languages(d, held).collect())
    assert result(docs) == result(wrong)


def test_ngrams_end_at_the_borders_of_a_text():
    texts = ["Ab, ab", "", None, "c", "ab ab"]
    each = {size: [] for size in language_id.SIZES}
    for size, (found, inside, starts) in zip(language_id.SIZES, language_id.grams(texts)):
        ends = [*starts[1:], None]
        each[size] = [sorted(found[a:b][inside[a:b]].tolist()) for a, b in zip(starts, ends)]
    for rows in each.values():
        assert rows[0] == rows[4] and len(rows[1]) <= 1 and rows[1] == rows[2]
    assert [len(rows[3]) for rows in each.values()] == [2, 1, 0]


def _plain_variants(rows):
    """Spelling variants by comparing all pairs of words."""
    counts = Counter()
    for doc_id, text in rows:
        for run in spelling.WORD.findall(text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            counts[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 199 == 0 else run] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def is_near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    near = {w: [v for v in words if is_near(v, w)] for w in words}
    form = {w: next((v for v in sorted(near[w], key=lambda v: (-words[v], v))[:1] if words[v] >= 5 * words[w]), None) for w in words}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


@pytest.mark.parametrize("filter_bytes", [spelling.FILTER_BYTES, 8 << 12])
def test_spelling_variants_equal_comparing_all_pairs(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(spelling, "FILTER_BYTES", filter_bytes)  # the smaller one needs a pass per word length
    draw = random.Random(6)
    words = ["".join(draw.choices("abÀéz", k=draw.randint(5, 9))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "x" * 3000]
    words += [w[:3] + draw.choice("abéÿ") + w[4:] for w in words[:40]] + [w[:2] + w[3:] for w in words[:40]]
    weight = [draw.choice((1, 1, 8, 60, 400)) for _ in words]
    rows = [(i, " ".join(w if draw.random() < 0.5 else w.capitalize() for w in draw.choices(words, weight, k=300))) for i in range(100)]
    rows += [(100, None), (101, ""), (None, rows[0][1]), (102, rows[1][1]), (103, rows[1][1])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n long")
    got = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    want = _plain_variants(rows)
    assert set(got) == want and len(got) == len(want)
    assert any(form and form != root for _, form, root, *_ in want)
    assert spelling.spelling_variants(docs.limit(0)).count() == 0


def _by_numpy(vectors):
    x = np.floor(256 * np.array(vectors, float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    centre = fit.mean(0)
    values, found = np.linalg.eigh((fit - centre).T @ (fit - centre) / len(fit))
    values, found = values[::-1][:4], found[:, ::-1][:, :4]
    return (x - centre) @ found / np.sqrt(values), ((len(fit) * x - fit.sum(0)) ** 2).sum(1), len(fit), values


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(7)
    vectors = (draw.standard_normal((300, 12)) @ draw.standard_normal((12, 12))).astype(np.float32).tolist()
    vectors += vectors[:50]  # copies
    bad = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] + [0.0] * 11, [1e30] + [0.0] * 11, [1.0] * 5]
    rows = [(i, v, 1) for i, v in enumerate(vectors + bad)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component int")
    got = whitening.whiten(table).toPandas()
    white, deviation, n, values = _by_numpy(vectors)
    assert len(got) == 4 * len(vectors) and (got["n"] == n).all() and (got["identity_error"] < 1e-9).all()
    found = np.zeros((len(vectors), 4))
    found[got["vec_id"], got["component"] - 1] = got["whitened"]
    assert np.allclose(np.abs(found), np.abs(white), atol=1e-9)
    assert (got["deviation"] == deviation[got["vec_id"]]).all()
    assert whitening.whiten(table.where("vec_id = 3")).count() == 0 and whitening.whiten(table.limit(0)).count() == 0


@pytest.mark.parametrize("values", [[5, 5, 5, 5, 1], [3, 2, 0, 0, 0], [1, 1 - 1e-9, 0.5, 1e-12, 0], [7], [0, 0, 0]])
def test_leading_components_with_ties_and_without_variance(values):
    turn, _ = np.linalg.qr(np.random.default_rng(8).standard_normal((len(values),) * 2))
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.leading_components((matrix + matrix.T) / 2, 4)
    want = [v for v in sorted(values, reverse=True)[:4] if v > 1e-13]
    assert np.allclose(found, want, atol=1e-14) and np.allclose(vectors @ vectors.T, np.eye(len(want)), atol=1e-9)
