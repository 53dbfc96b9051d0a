"""Text quality by a sparse ensemble of rules that compile to Spark columns.

Trees are grown over a few statistics of each text.  Every path from a root
to a node is a conjunctive rule.  Logistic regression with an L1 penalty
keeps the few rules that matter, and the model becomes one Spark expression
over the statistics: scoring needs neither Python nor a join.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.common import fold, hash_order, read_table, staged

#: Folds of the labels; rows of fold 0 are held out of training.
LABEL_FOLDS = 5


def text_statistics(text: Column) -> dict[str, Column]:
    """Named statistics of a whole text, each a double; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    words = F.split(text, " ")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    return {k: v.cast("double") for k, v in {
        "log_chars": F.log1p(F.length(text)),
        "word_chars": chars / F.greatest(F.size(words), F.lit(1)),
        "distinct_words": F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)),
        "distinct_lines": F.size(F.array_distinct(F.split(text, "\n"))) / F.greatest(F.size(F.split(text, "\n")), F.lit(1)),
        "upper": count(r"\p{Lu}") / chars,
        "digits": count("[0-9]") / chars,
        "symbols": count(r"[^\p{L}\p{N}\s.,]") / chars,
        "stops": count("[.,]") / chars,
    }.items()}


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; a rule is a conjunction of (statistic, ``<=`` or ``>``, threshold)."""

    intercept: float
    rules: tuple[tuple[float, tuple[tuple[str, str, float], ...]], ...]

    def score(self) -> Column:
        """Probability of good quality, over columns named as the statistics."""
        total = sum((F.lit(w) * holds(rule).cast("double") for w, rule in self.rules), F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def holds(rule: tuple[tuple[str, str, float], ...]) -> Column:
    """The rule as a Spark condition."""
    out = F.lit(True)
    for name, side, limit in rule:
        out = out & ((F.col(name) <= limit) if side == "<=" else (F.col(name) > limit))
    return out


def tree_paths(description: str, names: list[str]) -> list[tuple[tuple[str, str, float], ...]]:
    """Every root-to-node path in a Spark tree model's printed form, each once."""
    paths, stack = {}, []
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", line):
            stack = [x for x in stack if x[0] < len(m[1])] + [(len(m[1]), (names[int(m[2])], m[3], float(m[4])))]
            paths[tuple(sorted({x[1] for x in stack}))] = None
        elif line.lstrip().startswith("Tree"):
            stack = []
    return list(paths)


def log_odds(p: float) -> float:
    """Log-odds of a probability."""
    return math.log(p / (1 - p))


def fit_rules(rows: DataFrame, names: list[str], label: str = "label", trees: int = 12, depth: int = 3,
              penalty: float = 2e-3, seed: int = 5) -> RuleModel:
    """Grow trees on ``rows``, turn their paths into rules and keep those with a lasso weight.

    With one class only, the model is that class's share, without rules.
    """
    ones, n = rows.agg(F.sum(label), F.count("*")).first()
    share = ((ones or 0) + 0.5) / (n + 1)
    constant = RuleModel(log_odds(share), ())
    if not ones or ones == n:
        return constant
    data = rows.select(F.col(label).cast("double").alias("label"), *names,
                       array_to_vector(F.array(*names)).alias("features")).persist()
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="0.5").fit(data)
    rules = tree_paths(forest.toDebugString, names)
    if not rules:
        data.unpersist()
        return constant
    fired = data.select("label", array_to_vector(F.array(*[holds(r).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(fired)
    data.unpersist()
    weights = [(float(w), r) for w, r in zip(lasso.coefficients, rules) if w]
    return RuleModel(float(lasso.intercept), tuple(weights))


def train_quality(spark: SparkSession, base: str, statistics: DataFrame, max_rows: int = 20_000) -> RuleModel:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold, in a fixed random order.

    ``statistics`` has ``doc_id`` and the columns of :func:`text_statistics`.
    """
    labels = (read_table(spark, base, "labels").where(F.col("quality").isNotNull() & (fold("doc_id", LABEL_FOLDS) != 0))
              .select("doc_id", F.col("quality").alias("label"))
              .orderBy(hash_order("doc_id"), "doc_id").limit(max_rows))
    names = [c for c in statistics.columns if c != "doc_id"]
    return fit_rules(statistics.join(labels, "doc_id"), names)


def _measures() -> list[Column]:
    return [v.alias(k) for k, v in text_statistics(F.col("text")).items()]


def _statistics(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", *_measures())


def quality_scores(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Every document with its quality score; ``predicted`` is 1 from ``threshold`` on."""
    stats = staged(_statistics(read_table(spark, base, "documents")), "quality_statistics")
    model = train_quality(spark, base, stats)
    return (stats.select("doc_id", (fold("doc_id", LABEL_FOLDS) == 0).alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def keep_good(spark: SparkSession, docs: DataFrame, base: str, threshold: float = 0.3) -> DataFrame:
    """The documents whose quality score reaches ``threshold``, with their own columns only.

    Each text is judged by itself, also where ids are null or repeated.
    """
    content = lambda text: F.xxhash64(text)
    stats = staged(docs.select("doc_id", content(F.col("text")).alias("content"), *_measures()), "quality_statistics")
    model = train_quality(spark, base, stats.drop("content"))
    rejected = stats.where(model.score() < threshold).select("doc_id", "content").distinct()
    same = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (content(docs["text"]) == rejected["content"])
    return docs.join(rejected, same, "left_anti")
