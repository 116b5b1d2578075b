"""Quality rules on documents, and verdicts on the hosts that keep failing them.

Everything here is Spark SQL expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.common import BLANKS, small_side, stored

#: Words in a window that counts as repeated text.
WINDOW = 8
#: Shrunk failure rate from which a whole host is rejected.
HOST_LIMIT = 0.5
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def quality_signals(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Counts that the rules judge, per document, from the whole text.

    ``n_words`` and ``word_chars`` (code points in words), ``n_symbols`` (the
    characters ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an
    earlier line) and ``n_repeat_words`` (words inside eight-word windows that
    occur twice or more in the text, first occurrence included). A null text
    counts as empty: all zeros.

    Windows are hashed by doubling: words to pairs, to fours, to eights. Only
    texts with a repeated hash are sorted to find the words covered.
    """
    body = F.coalesce(F.col("_text"), F.lit(""))
    tail = lambda column, start: F.slice(column, start, F.size(column))
    pairs = lambda column, step: F.zip_with(column, tail(column, step + 1), lambda a, b: F.xxhash64(a, b))
    lines = F.filter(F.split(body, "\n", -1), lambda x: F.length(F.btrim(x, F.lit(BLANKS))) > 0)
    rows = docs.select(F.struct(*keep).alias("_row"), F.col(text).alias("_text"))
    rows = rows.select(
        "_row",
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.array_remove(F.split(body, "[\\x20\\x09-\\x0D]+", -1), "").alias("_words"),
        lines.alias("_lines"),
    )
    rows = rows.select(
        "_row",
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.transform("_words", lambda w: F.xxhash64(w)).alias("_h"),
    )
    for step in (1, 2, 4):
        rows = rows.withColumn("_h", pairs("_h", step))
    rows = rows.withColumn("_h", F.slice("_h", 1, F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)).cast("int")))
    # windows by hash, then place; null where no window is repeated
    rows = rows.withColumn(
        "_s",
        F.when(F.size(F.array_distinct("_h")) < F.size("_h"), F.sort_array(F.transform("_h", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )
    same = lambda e, i: (e["h"] == F.get("_s", i - 1)["h"]) | (e["h"] == F.get("_s", i + 1)["h"])
    rows = rows.withColumn("_p", F.sort_array(F.transform(F.filter("_s", same), lambda e: e["i"])))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
    covered = F.aggregate(
        "_p",
        start,
        lambda a, p: F.struct((a["n"] + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")),
        lambda a: a["n"],
    )
    return rows.select("_row.*", *SIGNALS[:4], F.coalesce(covered, F.lit(0)).alias("n_repeat_words"))


def host_verdicts(signals: DataFrame, host: str) -> DataFrame:
    """Per host: documents, failures, and the failure rate shrunk towards the rate of all hosts.

    The beta prior comes from the mean and variance of the hosts' own rates, so
    a host with few documents is judged mostly by what is usual. ``signals``
    must be stored: it is read twice.
    """
    hosts = signals.groupBy(host).agg(F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed"))
    rate = F.col("n_failed") / F.col("n_docs")
    m, v = hosts.agg(F.avg(rate), F.var_pop(rate)).first()
    m = 0.5 if m is None else min(max(m, 1e-6), 1 - 1e-6)
    # equal rates have no variance: the prior is then as firm as a thousand documents
    strength = min(max(m * (1 - m) / v - 1, 1.0), 1000.0) if v else 1000.0
    return hosts.withColumn("shrunk_rate", (F.col("n_failed") + m * strength) / (F.col("n_docs") + strength))


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text", keep: Sequence[str] = ("doc_id",), host_limit: float = HOST_LIMIT) -> DataFrame:
    """Signals, ``base_failed`` and ``kept`` for every document.

    A document fails by itself with fewer than 20 words, or with over 30 % of
    its words in repeated windows. A host whose shrunk failure rate reaches
    ``host_limit`` loses all its documents. Documents without a host form a
    host of their own. An empty table gives an empty result.
    """
    rows = quality_signals(docs.withColumn("_host", F.coalesce(F.col(host), F.lit(""))), text, [*keep, "_host"])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = stored(rows.withColumn("base_failed", failed))
    rejected = host_verdicts(rows, "_host").where(F.col("shrunk_rate") >= host_limit).select("_host", F.lit(True).alias("_bad"))
    out = rows.join(small_side(stored(rejected)), "_host", "left")
    return out.select(*keep, *SIGNALS, "base_failed", (~F.col("base_failed") & F.col("_bad").isNull()).alias("kept"))
