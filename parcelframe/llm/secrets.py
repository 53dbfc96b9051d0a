"""Secret scanning with an incremental ledger of scanned contents.

Every version of a text is addressed by the SHA-256 of its content (its
*blob*).  The ledger holds one row per blob and rule version that was ever
scanned, with the spans found.  A new run scans only the pairs of blob and
rule version that the ledger lacks, once per blob however many paths carry
it, and findings join back to all paths.

Only Spark SQL functions are used.  The text is shuffled once, to reach the
one row per blob that is scanned; everything else moves ids and digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.llm.common import read_table, staged

LEDGER_SCHEMA = "blob string, kind string, rule_version int, spans array<struct<start:int,end:int>>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern (Java syntax) whose match counts when ``group`` has ``min_chars`` characters.

    ``hint`` is a pattern that every text with a counted match contains; texts
    without it need no further work.  Raise ``version`` with every change, so
    that contents scanned before are scanned again.
    """

    kind: str
    pattern: str
    min_chars: int
    hint: str
    group: int = 0
    version: int = 1


DEFAULT_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6,
               r"(?i)(password|passwd|secret|token|api_?key)", 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20, r"AKIA[A-Z0-9]{16}"),
    SecretRule("hex", r"[0-9a-f]+", 24, r"[0-9a-f]{24}"),
)


def spans_of(text: Column, rule: SecretRule) -> Column:
    """Leftmost non-overlapping matches as (start, end) in code points, end exclusive.

    The parts between matches and the matches themselves alternate, so a
    running sum of their lengths gives every position.
    """
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.length).alias("hit"),
        F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(acc: Column, part: Column) -> Column:
        begin = acc["at"] + part["gap"]
        end = begin + F.coalesce(part["hit"], F.lit(0))
        found = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"),
                        F.when(part["value"] >= rule.min_chars, F.concat(acc["spans"], found))
                        .otherwise(acc["spans"]).alias("spans"))

    found = F.aggregate(parts, start, step, lambda acc: acc["spans"])
    return F.when(text.rlike(rule.hint), found).otherwise(start["spans"])


def address(versions: DataFrame, path: str = "doc_id", text: str = "text") -> DataFrame:
    """(path, blob) of every version; a null text counts as empty."""
    return versions.select(F.col(path).alias("path"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("blob"))


def scan_unseen(versions: DataFrame, addressed: DataFrame, ledger: DataFrame | None = None,
                rules: Sequence[SecretRule] = DEFAULT_RULES, path: str = "doc_id", text: str = "text") -> DataFrame:
    """Ledger rows for every pair of blob and rule version that ``ledger`` lacks.

    ``addressed`` is :func:`address` of the same versions, stored.  Each blob
    is read from the version with its smallest path, or from one without a path
    if no other has it.  An empty input gives no rows, and a blob without
    findings gives rows with empty spans.
    """
    spark = versions.sparkSession
    known = ledger if ledger is not None else spark.createDataFrame([], LEDGER_SCHEMA)
    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("rule_version")) for r in rules])
    unseen = (addressed.groupBy("blob").agg(F.min("path").alias("path"))
              .select("blob", "path", F.inline(current))
              .join(known.select("blob", "kind", "rule_version"), ["blob", "kind", "rule_version"], "left_anti")
              .groupBy("blob", "path").agg(F.collect_set("kind").alias("kinds")))
    texts = (versions.select(F.col(path).alias("_path"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
             .withColumn("_blob", F.sha2("_text", 256)))
    scanned = unseen.join(texts, (F.col("blob") == F.col("_blob")) & F.col("path").eqNullSafe(F.col("_path")))
    rows = F.filter(F.array(*[
        F.when(F.array_contains("kinds", r.kind),
               F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("rule_version"),
                        spans_of(F.col("_text"), r).alias("spans")))
        for r in rules]), lambda x: x.isNotNull())
    # several versions without a path, or repeated rows, can carry the same blob
    return scanned.select("blob", F.inline(rows)).dropDuplicates(["blob", "kind", "rule_version"])


def findings_by_blob(ledger: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES) -> DataFrame:
    """Blobs with findings under the current rules: ``spans`` by start, then by the order of the rules."""
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (f"{r.kind}:{r.version}", i)])
    rank = order[F.concat_ws(":", "kind", "rule_version")]
    return (ledger.withColumn("rank", rank).where(F.col("rank").isNotNull() & (F.size("spans") > 0))
            .select("blob", "kind", "rank", F.inline("spans"))
            .groupBy("blob")
            .agg(F.array_sort(F.collect_set(F.struct("start", "rank", "end", "kind"))).alias("spans")))


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None, rules: Sequence[SecretRule] = DEFAULT_RULES,
                  path: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Scan what is new and join all findings back to their paths.

    Returns (findings, new ledger rows).  Findings have one row per row of
    ``versions``: ``path`` and ``spans``, an empty list where nothing was
    found.  Append the ledger rows to the stored ledger to skip them next time.
    """
    addressed = staged(address(versions, path, text), "secret_blobs")
    fresh = staged(scan_unseen(versions, addressed, ledger, rules, path, text), "secret_ledger")
    everything = fresh if ledger is None else fresh.unionByName(ledger.select(*fresh.columns))
    found = staged(findings_by_blob(everything, rules), "secret_findings")
    empty = F.array().cast(found.schema["spans"].dataType)
    return (addressed.join(found, "blob", "left")
            .select("path", "blob", F.coalesce("spans", empty).alias("spans")), fresh)


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by ``<secret>``; overlapping spans become one."""
    def step(acc: Column, s: Column) -> Column:
        kept = F.substr(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        mark = F.when(s["start"] >= acc["at"], F.lit("<secret>")).otherwise(F.lit(""))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], kept, mark).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, begin, step,
                       lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1, F.length(text))))


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its number of secrets per kind and the digest of their places."""
    findings, _ = scan_versions(read_table(spark, base, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return findings.select(F.col("path").alias("doc_id"), count("assign").alias("n_assign"),
                           count("access").alias("n_access"), count("hex").alias("n_hex"),
                           F.sha2(_listing(F.col("spans")), 256).alias("base_sha256"),
                           _listing(F.col("spans")).alias("spans"), "blob")


def redact_documents(docs: DataFrame) -> DataFrame:
    """The documents with their secrets replaced by a mark; ``n_chars`` follows the new text.

    Documents without secrets, also those with a null text, stay as they are.
    Ids may be null or repeated: each text is cut at the spans of its own content.
    """
    findings, _ = scan_versions(docs)
    hit = staged(findings.where(F.size("spans") > 0).select(F.col("path").alias("_path"), F.col("blob").alias("_blob"),
                                                            F.col("spans").alias("_secrets"))
                 .dropDuplicates(["_path", "_blob"]), "secret_paths")
    found = F.col("_secrets").isNotNull()
    # the id beside the digest spreads the copies of a common text over the tasks
    same = (F.col("_content") == F.col("_blob")) & F.col("doc_id").eqNullSafe(F.col("_path"))
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    # other columns travel in one, so that their names cannot clash with those used here
    addressed = docs.select("doc_id", "text", "n_chars", F.struct(F.lit(0).alias("_"), *rest).alias("rest"),
                            F.sha2(F.coalesce("text", F.lit("")), 256).alias("_content"))
    joined = addressed.join(hit, same, "left").withColumn(
        "text", F.when(found, redact(F.col("text"), F.col("_secrets"))).otherwise(F.col("text")))
    return joined.withColumn("n_chars", F.when(found, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(
        *[F.col("rest")[c].alias(c) if c in rest else c for c in docs.columns])
