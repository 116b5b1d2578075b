"""Mixing of sources, languages and topics to target weights by raking.

Everything here is Spark SQL expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.common import is_small, small_side, stored
from staylake.llm.topics import with_topics

#: Without given targets, the tokens of each cell are raised to this power to find some: below 1 it lifts small groups.
TEMPER = 0.7
#: Share of all tokens in the wrong group of a marginal at which raking ends.
TOLERANCE = 1e-6
#: Missing sources and languages form this group.
NONE = "(none)"
DIMS = ("source", "lang", "topic")


def rake(cells: DataFrame, dims: Sequence[str], targets: Mapping[str, Mapping[str, float]] | None = None, temper: float = TEMPER) -> DataFrame:
    """Fit the ``tokens`` of each cell to target marginals by iterative proportional fitting.

    ``cells`` has one row per combination of ``dims``. With ``targets``, the
    marginals named there are fitted and the others are left free; values
    missing from a target get nothing. Without, the targets are the marginals
    of the same cells with their tokens raised to ``temper``, which can always
    be met together. Adds ``weight`` (fitted tokens). Sweeps go on until the
    marginals fit, or until they no longer come closer, which happens when
    empty cells make given targets impossible; the last marginal then fits and
    the others are as near as raking gets.
    """
    tokens = F.col("tokens").cast("double")
    dims_fitted = [d for d in dims if not targets or d in targets]
    cells = cells.select(*dims, "tokens").checkpoint()
    total, lifted = cells.agg(F.sum(tokens), F.sum(tokens**temper)).first()
    # a small table lies in one partition, so that sweeps shuffle nothing
    placed = (lambda table: table.coalesce(1)) if is_small(cells) else (lambda table: table)
    rows = placed(cells).withColumn("weight", tokens)
    for d in dims_fitted:
        if targets:
            whole = sum(targets[d].values())
            given = F.create_map(*[F.lit(x) for k, v in targets[d].items() for x in (k, v / whole)])
            want = F.coalesce(F.element_at(given, F.col(d)), F.lit(0.0))
        else:
            want = F.sum(tokens**temper).over(Window.partitionBy(d)) / F.lit(lifted or 1.0)
        rows = rows.withColumn(f"_t_{d}", want * F.lit(float(total or 1)))
    gap = None
    while dims_fitted:
        for _ in range(4):
            for d in dims_fitted:
                group = Window.partitionBy(d)
                rows = rows.withColumn("_sum", F.sum("weight").over(group)).withColumn(f"_g_{d}", F.abs(F.col("_sum") - F.col(f"_t_{d}")) / F.count("*").over(group))
                rows = rows.withColumn("weight", F.when(F.col("_sum") > 0, F.col("weight") * F.col(f"_t_{d}") / F.col("_sum")).otherwise(0.0))
        rows = placed(rows.checkpoint())
        now = max(g or 0.0 for g in rows.select([f"_g_{d}" for d in dims_fitted]).groupBy().sum().first()) / (total or 1)
        if now <= TOLERANCE or (gap is not None and gap - now < TOLERANCE / 10):
            break
        gap = now
    return rows.select(*dims, "tokens", "weight")


def _scale(cells: DataFrame, lift: Column, share: float) -> float:
    """Factor on ``lift`` at which probabilities, one at most, keep ``share`` of all tokens."""
    scale = share
    while True:
        full = lift * scale >= 1
        whole, rest, total = cells.agg(F.sum(F.when(full, F.col("tokens"))), F.sum(F.when(~full, F.col("weight"))), F.sum("tokens")).first()
        if not rest or (after := (share * total - (whole or 0)) / rest) <= scale * (1 + 1e-9):
            return scale
        scale = after


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    share: float = 0.5,
    seed: int = 17,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    lang: str = "lang",
    topic: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Sampling probability and decision of every document, so that kept tokens meet the target shares.

    Tokens are summed per source, language and topic, raked to the targets, and
    a document is kept with the probability of its cell, its fitted over its
    real tokens, scaled so that ``share`` of all tokens is expected to stay.
    Cells too small for what the targets ask of them are kept whole. The
    decision is a hash of the id (of the text where the id is null). A document
    without words weighs one token. ``topic`` names a column of topics; without
    it, topics are found by clustering (see :func:`with_topics`). As their words
    belong to a language, found topics are told apart by language.

    Returns the ``keep`` columns, the cell, ``n_tokens``, ``probability`` and ``kept``.
    """
    group = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(NONE))
    body = F.btrim(F.coalesce(F.col(text), F.lit("")))
    draw = F.coalesce(F.when(F.col(doc_id).isNotNull(), F.xxhash64(doc_id, F.lit(seed))), F.xxhash64(text, F.lit(seed)))
    groups = [group(source).alias("source"), group(lang).alias("lang")] + ([group(topic).alias("topic")] if topic else [])
    rows = docs.select(F.struct(*keep).alias("row"), *groups, F.size(F.split(body, "[\\x20\\x09-\\x0D]+", -1)).cast("long").alias("n_tokens"), (F.pmod(draw, F.lit(1 << 53)) / F.lit(float(1 << 53))).alias("draw"), F.col(text).alias("_text"))
    if not topic:
        rows = with_topics(rows, "_text").withColumn("topic", F.concat_ws(" ", "lang", "topic"))
    rows = stored(rows.drop("_text"))
    cells = stored(rake(rows.groupBy(*DIMS).agg(F.sum("n_tokens").alias("tokens")), DIMS, targets))
    lift = F.col("weight") / F.col("tokens")
    odds = stored(cells.select(*DIMS, F.least(F.lit(1.0), lift * _scale(cells, lift, share)).alias("probability")))
    out = rows.join(small_side(odds), list(DIMS))
    clash = [c for c in (*DIMS, "n_tokens", "probability", "kept") if c not in keep]
    return out.withColumn("kept", F.col("draw") < F.col("probability")).select("row.*", *clash)
