"""Mix documents to target token shares by raking, then sample by calibrated probabilities.

Documents fall into cells of source, language and topic.  Iterative
proportional fitting scales the cells' token weights until every marginal
meets its target shares.  A cell's sampling probability is proportional to
fitted over present tokens, scaled so that no document is needed twice.

Topics are learned from the texts themselves.  Only DataFrame operations and
Spark's own learners are used.  Texts are read once, for their words; raking
works on one row per cell.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from parcelframe.llm.common import hash_order, read_table, staged
from parcelframe.session import ensure_checkpoint_dir

# A marginal's target: an exponent applied to the present shares (1 keeps them,
# 0 makes all values equal), or fixed shares of some values.
DEFAULT_TARGETS: dict[str, float | Mapping[str, float]] = {"source": 0.7, "lang": 0.7, "topic": 0.8}


def with_features(docs: DataFrame, features: int = 1 << 14) -> DataFrame:
    """Add ``_source``, ``_lang`` (null values become ``unknown``), ``_tokens`` (words, 1 at least) and ``_words``.

    ``_words`` marks which words of three letters or more a text holds, each at
    a place of a sparse vector that its hash gives; ``_worded`` tells whether any.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\P{L}+"), lambda word: F.length(word) > 2)
    placed = docs.withColumns({
        "_source": F.coalesce("source", F.lit("unknown")), "_lang": F.coalesce("lang", F.lit("unknown")),
        "_tokens": F.greatest(F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)), F.lit(1)).cast("long"),
        "_split": words}).withColumn("_worded", F.size("_split") > 0)
    return HashingTF(inputCol="_split", outputCol="_words", numFeatures=features, binary=True).transform(placed).drop("_split")


def with_topics(docs: DataFrame, topics: int = 12, seed: int = 11) -> DataFrame:
    """Learn topics from all texts and put each text's one in ``_topic``, in place of ``_words``.

    Topics are clusters of texts that share words; a word counts the less, the
    more texts hold it.  As languages share few words, a topic mostly keeps to
    one language.  Texts without words have the topic ``none``.  ``docs`` comes
    from :func:`with_features` and is read several times, so it should be stored.
    """
    filled = docs.where("_worded").select("_words")
    if filled.isEmpty():
        return docs.withColumn("_topic", F.lit("none")).drop("_words", "_worded")
    weigh = Pipeline(stages=[IDF(inputCol="_words", outputCol="_weighted"), Normalizer(inputCol="_weighted", outputCol="_point")]).fit(filled)
    # the row solver also copes with fewer different texts than topics
    model = KMeans(featuresCol="_point", predictionCol="_cluster", k=topics, maxIter=10, seed=seed, solver="row").fit(weigh.transform(filled))
    placed = model.transform(weigh.transform(docs))
    named = F.when(F.col("_worded"), F.concat(F.lit("topic "), F.col("_cluster"))).otherwise("none")
    return placed.withColumn("_topic", named).drop("_words", "_worded", "_weighted", "_point", "_cluster")


def _target_shares(cells: DataFrame, column: str, target: float | Mapping[str, float]) -> DataFrame:
    present = cells.groupBy(column).agg(F.sum("tokens").alias("n"))
    if isinstance(target, Mapping):
        listed = F.create_map(*[F.lit(x) for kv in target.items() for x in kv])[F.col(column)]
        rest = max(0.0, 1.0 - sum(target.values()))
        others = present.where(listed.isNull()).agg(F.sum("n")).first()[0] or 1
        weight = F.coalesce(listed, F.col("n") * rest / others)
    else:
        weight = F.pow("n", F.lit(float(target)))
    shares = present.select(column, weight.alias("w"))
    total = shares.agg(F.sum("w")).first()[0] or 1.0
    return shares.select(column, (F.col("w") / total).alias(f"goal{column}"))


def rake(cells: DataFrame, targets: Mapping[str, float | Mapping[str, float]], tolerance: float = 1e-4,
         sweeps: int = 6) -> DataFrame:
    """Fit ``weight`` of every cell so that each column's marginal has its target shares.

    ``cells`` has one row per combination and its ``tokens``.  A sweep scales
    the cells to each marginal in turn.  ``sweeps`` of them run between two
    looks at the largest gap to a target; fitting ends when the gap is within
    ``tolerance`` or no longer shrinks, as it does when missing combinations
    make the targets unreachable.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    fitted = cells
    for column, target in targets.items():
        fitted = fitted.join(_target_shares(cells, column, target), column)
    fitted = fitted.withColumn("weight", F.col("tokens").cast("double")).checkpoint()
    share = lambda column: F.sum("weight").over(W.Window.partitionBy(column))
    last = float("inf")
    while True:
        for column in list(targets) * sweeps:
            fitted = fitted.withColumn("weight", F.when(share(column) > 0, F.col("weight") * F.col(f"goal{column}") / share(column))
                                       .otherwise(0.0))
        fitted = fitted.checkpoint()
        gaps = [fitted.groupBy(c).agg(F.abs(F.sum("weight") - F.first(f"goal{c}")).alias("gap")).agg(F.max("gap")).first()[0]
                for c in targets]
        gap = max(g or 0.0 for g in gaps)
        if gap <= tolerance or gap > 0.9 * last:
            return fitted.drop(*[f"goal{c}" for c in targets])
        last = gap


def sample_to_targets(docs: DataFrame, targets: Mapping[str, float | Mapping[str, float]] = DEFAULT_TARGETS,
                      max_tokens: int | None = None, shortfall: float = 0.05, seed: int = 11) -> DataFrame:
    """Sample ``docs`` so that tokens follow the target shares; adds ``_probability``.

    ``docs`` comes from :func:`with_topics`.  No document is repeated, so scarce
    cells are kept whole and may fall short of their weight; the sample is the
    largest in which such cells hold at most the share ``shortfall`` of all
    weight, or is scaled down to ``max_tokens`` expected tokens.  A document's
    draw depends on its id alone, so a rerun keeps the same documents.
    Repeated rows share one draw, and an empty input gives an empty sample.
    """
    dims = [f"_{name}" for name in targets]
    cells = staged(docs.groupBy(*dims).agg(F.sum("_tokens").alias("tokens")), "mix_cells")
    fitted = rake(cells, {f"_{name}": t for name, t in targets.items()}).withColumn("ratio", F.col("weight") / F.col("tokens"))
    parts = F.ceil(F.col("weight") * 1_000_000).cast("long")  # weights sum to 1
    most, total = fitted.where("weight > 0").agg(F.percentile("ratio", F.lit(1 - shortfall), parts), F.sum("weight")).first()
    scale = 1.0 / most if most else 0.0
    if max_tokens is not None and total:
        scale = min(scale, max_tokens / total)
    rates = fitted.select(*dims, F.least(F.col("ratio") * scale, F.lit(1.0)).alias("_probability")).checkpoint()
    draw = (F.shiftrightunsigned(hash_order("doc_id", seed), 11) / float(1 << 53))
    return docs.join(rates, dims).where(draw < F.col("_probability"))


def mixed_sample(spark: SparkSession, base: str) -> DataFrame:
    """The sampled documents with their cell, tokens and sampling probability."""
    features = staged(with_features(read_table(spark, base, "documents"))
                      .select("doc_id", "_source", "_lang", "_tokens", "_words", "_worded"), "mix_features")
    return sample_to_targets(with_topics(features)).select(
        "doc_id", F.col("_source").alias("source"), F.col("_lang").alias("lang"), F.col("_topic").alias("topic"),
        F.col("_tokens").alias("tokens"), F.col("_probability").alias("probability"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents that the mix keeps, with their own columns only."""
    row = docs.select(F.struct("*").alias("row"), "doc_id", "text", "source", "lang")
    return sample_to_targets(with_topics(staged(with_features(row).drop("text"), "mix_features"))).select("row.*")
