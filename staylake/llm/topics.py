"""Topics of documents, found by clustering their words. No Python runs on the executors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.common import stored

#: Topics to find, and how many words tell them apart.
TOPICS = 8
VOCABULARY = 4096
#: Topic of texts without a letter.
NO_TOPIC = "(none)"
#: Languages whose most common words say nothing about a topic.
_STOP_LANGUAGES = "danish dutch english finnish french german hungarian italian norwegian portuguese russian spanish swedish turkish".split()


def with_topics(docs: DataFrame, text: str = "text", topics: int = TOPICS, vocabulary: int = VOCABULARY, seed: int = 17) -> DataFrame:
    """Add ``topic`` to every document: the number of its cluster and the words that mark it most.

    The clusters are fitted on all texts, where equal texts count once. Each
    text is the set of its words among the ``vocabulary`` most widespread ones,
    weighted by rarity. Every document then joins the nearest cluster, by its whole text. A null text, or one
    without letters, has the topic ``(none)``.
    """
    letters = F.coalesce(F.col(text), F.lit("")).rlike(r"\p{L}")
    rows = docs.withColumn("_words", F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}]+"))
    texts = rows.where(letters).select(F.xxhash64(text).alias("_mark"), F.array_distinct("_words").alias("_words"))
    texts = stored(texts.dropDuplicates(["_mark"]).select("_words"))
    stop = {w.lower() for name in _STOP_LANGUAGES for w in StopWordsRemover.loadDefaultStopWords(name)}
    spread = texts.select(F.explode("_words").alias("word")).where("length(word) > 2").groupBy("word").count()
    known = [r[0] for r in spread.where(~F.col("word").isin(*stop)).orderBy(F.desc("count"), "word").limit(vocabulary).collect()]
    if not known:
        return docs.withColumn("topic", F.when(letters, F.lit("0")).otherwise(NO_TOPIC))

    found = CountVectorizerModel.from_vocabulary(known, inputCol="_words", outputCol="_found").setBinary(True)
    texts = stored(found.transform(texts).select("_found"))
    rarity = IDF(inputCol="_found", outputCol="_rare").fit(texts)
    unit = Normalizer(inputCol="_rare", outputCol="_point")
    points = lambda vectors: unit.transform(rarity.transform(vectors))
    clusters = KMeans(k=max(topics, 2), featuresCol="_point", predictionCol="_cluster", seed=seed).fit(points(texts).select("_point"))
    names = [f"{i}: {' '.join(known[w] for w in (-centre).argsort()[:3])}" for i, centre in enumerate(clusters.clusterCenters())]
    name = F.element_at(F.array(*map(F.lit, names)), F.col("_cluster") + 1)
    return clusters.transform(points(found.transform(rows))).select(*docs.columns, F.when(letters, name).otherwise(NO_TOPIC).alias("topic"))
