"""Toxicity by a linear classifier over character n-grams with naive Bayes scaling.

A text's features are the hashed character n-grams it contains.  Each is
scaled by its naive Bayes log-count ratio, the log of how much more often
toxic texts contain it than others do, and a logistic regression learns a
weight for each scaled feature (Wang and Manning, 2012).  Only n-grams whose
ratio stands out from chance are used: in long texts the others would drown
them.

Near copies of a text together count as one text.  Otherwise the n-grams of a
toxic text that was copied often would take the places of all other insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.common import fold, hash_order, read_table, staged

#: Folds of the labels; rows of fold 0 are held out of training.
LABEL_FOLDS = 5
ORDERS = (3, 4, 5, 6)
BITS = 20
#: Two texts that share a fraction ``s`` of their 16-byte passages agree in one band with probability ``s ** BAND_HASHES``.
BANDS, BAND_HASHES = 8, 3
BAND_SEEDS = np.random.default_rng(0).integers(0, 1 << 31, (BANDS, BAND_HASHES), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def ngrams(text: str | None) -> np.ndarray:
    """Hashed n-grams at every position of a whole text, over its lower-case UTF-8 bytes."""
    data = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    found, value = [], data
    for n in range(2, max(ORDERS) + 1):
        value = value[:-1] * np.uint32(16777619) + data[n - 1:] if len(data) >= n else value[:0]
        if n in ORDERS:
            found.append((value * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(32 - BITS))
    return np.concatenate(found)


def bands(text: str | None) -> list[int]:
    """Min-hashes of a text's 16-byte passages, joined into one number per band; near copies share most bands."""
    value = np.frombuffer((text or "").lower().encode("utf-8", "replace").ljust(16), np.uint8).astype(np.uint32)
    for n in (1, 2, 4, 8):
        value = value[:-n] * np.uint32(pow(16777619, n, 1 << 32)) + value[n:]
    value = (value ^ (value >> np.uint32(15))) * np.uint32(2246822519)
    value ^= value >> np.uint32(13)
    least = [[int((value * seed).min()) for seed in band] for band in BAND_SEEDS]
    return [hash((i, *band)) for i, band in enumerate(least)]


def weighted(rows: DataFrame) -> DataFrame:
    """``text`` and ``label`` of stored ``rows`` with a ``weight``: one over the number of near copies, itself included.

    A text's near copies are the texts in the fullest of its ``bands``.
    """
    crowded = rows.select(F.explode("bands").alias("band")).groupBy("band").count().where("count > 1")
    sizes = rows.sparkSession.sparkContext.broadcast({r["band"]: r["count"] for r in crowded.collect()})

    @F.pandas_udf("double")
    def weight(each: pd.Series) -> pd.Series:
        return each.map(lambda found: 1 / max(sizes.value.get(band, 1) for band in found)).astype(float)

    return rows.select("text", "label", weight("bands").alias("weight"))


def ngram_counts(rows: DataFrame) -> DataFrame:
    """(``gram``, ``other``, ``toxic``): the weight of the texts of each label that contain each n-gram."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, 1 << BITS))
        for batch in batches:
            for text, label, weight in zip(batch["text"], batch["label"], batch["weight"]):
                counts[int(label), np.unique(ngrams(text))] += weight
        for part in np.array_split(np.flatnonzero(counts.any(axis=0)), 16):
            yield pd.DataFrame({"gram": part, "other": counts[0, part], "toxic": counts[1, part]})

    each = rows.select("text", "label", "weight").mapInPandas(count, "gram long, other double, toxic double")
    return each.groupBy("gram").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))


@dataclass(frozen=True)
class ToxicityModel:
    """``slot`` gives the place of a hashed n-gram in ``weights``; place 0 stands for those not used."""

    slot: np.ndarray
    weights: np.ndarray
    intercept: float

    def places(self, text: str | None) -> np.ndarray:
        """Places of the used n-grams that the text contains, each once."""
        found = self.slot[ngrams(text)]
        return np.unique(found[found > 0])

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        return float(1 / (1 + np.exp(-self.intercept - self.weights[self.places(text)].sum())))


def fit(rows: DataFrame, max_features: int = 500, least_z: float = 3.5, penalty: float = 0.003) -> ToxicityModel:
    """Learn from ``rows`` with ``text`` and ``label`` (0 or 1).

    Uses the ``max_features`` n-grams whose log-count ratio is the most
    standard errors from 0, and at least ``least_z``.  With one class only,
    every score is that class's share.  Near copies count once in all of this.
    """
    @F.pandas_udf("array<long>")
    def banded(texts: pd.Series) -> pd.Series:
        return texts.map(bands)

    rows = weighted(staged(rows.select("text", "label", banded("text").alias("bands")), "toxicity_sample"))
    n = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.sum("weight").alias("n")).collect()}
    bad, good = n.get(1, 0), n.get(0, 0)
    used = np.zeros(0)
    if bad and good:
        ratio = F.log((F.col("toxic") + 1) / (bad + 2)) - F.log((F.col("other") + 1) / (good + 2))
        strength = F.abs("ratio") / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
        # rounded, as sums of weights differ in their last digits with the order of the rows
        used = (ngram_counts(rows).withColumn("ratio", ratio).withColumn("z", F.round(strength, 6)).where(F.col("z") >= least_z)
                .orderBy(F.desc("z"), "gram").limit(max_features).select("gram", "ratio").toPandas().to_numpy())
    slot = np.zeros(1 << BITS, np.int16)
    if not len(used):
        return ToxicityModel(slot, np.zeros(1), float(np.log((bad + 0.5) / (good + 0.5))))
    slot[used[:, 0].astype(int)] = np.arange(1, len(used) + 1)
    model = ToxicityModel(slot, np.concatenate([[0.0], used[:, 1]]), 0.0)

    @F.pandas_udf("array<double>")
    def scaled(texts: pd.Series) -> pd.Series:
        def one(text):
            out, at = np.zeros(len(model.weights)), model.places(text)
            out[at] = model.weights[at]
            return out
        return texts.map(one)

    data = staged(rows.select(F.col("label").cast("double").alias("label"), "weight", scaled("text").alias("f")), "toxicity_features")
    learned = LogisticRegression(regParam=penalty, standardization=False, maxIter=50, weightCol="weight").fit(
        data.select("label", "weight", array_to_vector("f").alias("features")))
    return ToxicityModel(slot, model.weights * learned.coefficients.toArray(), float(learned.intercept))


def train_toxicity(spark: SparkSession, base: str, max_rows: int = 20_000) -> ToxicityModel:
    """Fit on at most ``max_rows`` different labelled texts outside the held-out fold, in a fixed random order.

    A text that several documents carry has the label that most of them have.
    """
    labels = (read_table(spark, base, "labels").where(F.col("toxic").isNotNull() & (fold("doc_id", LABEL_FOLDS) != 0))
              .select("doc_id", F.col("toxic").alias("label")))
    docs = read_table(spark, base, "documents").select("doc_id", "text", F.xxhash64("text").alias("content"))
    sample = (docs.select("doc_id", "content").join(labels, "doc_id").groupBy("content")
              .agg(F.min("doc_id").alias("doc_id"), (F.avg("label") >= 0.5).cast("int").alias("label"))
              .orderBy(hash_order("content"), "content").limit(max_rows))
    return fit(docs.join(sample, ["doc_id", "content"]).select("text", "label"))


def toxicity_scores(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Every document with its toxicity score; ``predicted`` is 1 from ``threshold`` on."""
    model = spark.sparkContext.broadcast(train_toxicity(spark, base))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.value.score).astype(float)

    return (read_table(spark, base, "documents")
            .select("doc_id", (fold("doc_id", LABEL_FOLDS) == 0).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
