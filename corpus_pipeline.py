"""From raw documents to shards for training, in five stages.

Each stage takes (session, documents, folder of tables), and its result is
written and read back before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import decontaminate, host_rules, mixing, near_dups, sharding
from staylake.llm.common import stored
from staylake.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """What the operators read of the documents, and each whole document in ``row``, where its columns can't meet theirs."""
    return docs.select("doc_id", "text", "source", "lang", F.struct("*").alias("row"))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and those of failing hosts."""
    return host_rules.judge_documents(_packed(docs), keep=["row"]).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dups.one_per_class(docs).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with benchmark passages in at least one word of twenty."""
    benchmark = read_table(spark, folder, "benchmark")
    return decontaminate.contamination(_packed(docs), benchmark, ["row"]).where("not contaminated").select("row.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics meet their target shares of tokens."""
    return mixing.mix_to_targets(_packed(docs), keep=["row"]).where("kept").select("row.*")


def cut_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add size, text_crc32, shard and slot: eight contiguous shards of nearly equal bytes.

    Where the documents have a column of such a name, it stays, and the new one gets an underscore at its end.
    """
    rows = sharding.shard_by_bytes(_packed(docs), 8, keep=["row"])
    names = {c.lower() for c in docs.columns}
    new = []
    for column in rows.columns[1:]:
        name = column
        while name in names:
            name += "_"
        names.add(name)
        new.append(F.col(column).alias(name))
    return rows.select("row.*", *new)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix_to_targets),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
