"""All pipeline stages in a row, on documents made up here with odd rows and columns named like those of the operators."""

import random

import pytest

import corpus_pipeline

EXTRA = "n_words long, size long, shard string, slot long, items string, kept boolean, topic string, row string, _text string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(3000)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passage, copied, long = text(60), text(200), text(30_000)
    texts = [text(draw.randint(30, 300)) for _ in range(150)] + [copied] * 5 + [copied + " end"] * 3 + [long, passage + " " + text(10), text(5), "", None]
    rows = [(i, t, ["en", "de", None][i % 3], f"host{i % 4}", i, 7, "old", 1, "x", False, "t", "r", "z") for i, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([*rows, rows[0]], f"doc_id long, text string, lang string, source string, {EXTRA}").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("b1", passage), ("b2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, rows


def test_every_stage_keeps_documents_as_they_are(spark, folder):
    path, rows = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    known, columns = {r[0]: r for r in rows}, docs.columns
    left = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, path))
        got = docs.select(*columns).collect()
        assert all(tuple(r) == known[r["doc_id"]] for r in got), name
        left.append({r["doc_id"] for r in got})
    rules, single, clean, mixed, sharded = left
    assert rules == set(range(160))  # the last three have fewer than 20 words
    assert rules - single == set(range(151, 158)) and single - clean == {159}
    assert mixed < clean and sharded == mixed
    assert docs.columns == [*columns, "size_", "text_crc32", "shard_", "slot_"]


def test_empty_tables_pass_through(spark, folder, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{folder[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
