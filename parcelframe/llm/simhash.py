"""Near-duplicate documents by SimHash fingerprints and an index over their bytes.

A fingerprint bit is the majority of that bit over the hashes of all word
shingles.  Two fingerprints that differ in at most ``d`` bits agree in at
least ``8 - d`` of their 8 byte positions.  The inverted index files every
distinct fingerprint under its bytes at a few sets of positions, chosen so that
linked fingerprints meet in some posting.  For each pair that meets, the bytes
shared at the same positions are counted; pairs with the guaranteed number are
then checked by their differing bits.

Exact copies collapse to one fingerprint before the index, so a group of
copies costs one entry however large it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelframe.llm.common import read_table, staged
from parcelframe.operators.components import components_of_links

BYTES = 8


def fingerprint(text: bytes, words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of a UTF-8 text: ASCII letters in lower case, words split at ASCII white space.

    Fewer words than a shingle form one shingle; a text without words gives 0.
    """
    parts = text.lower().split()
    if not parts:
        return 0
    size = min(words, len(parts))
    shingles = map(b" ".join, zip(*[parts[i:] for i in range(size)])) if size > 1 else parts
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, len(parts) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        block = hashes[at:at + 4096].astype("<u8").view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, path: str = "doc_id", text: str = "text", kept: tuple[str, ...] = ()) -> DataFrame:
    """(``node``, ``print``) of every document and the columns ``kept``; a null text counts as empty."""
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda x: fingerprint(x or b"", words)).astype("int64")

    return docs.select(F.col(path).alias("node"), *kept, simhash(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("print"))


def shared_bytes(a: Column, b: Column) -> Column:
    """How many of the 8 byte positions hold the same value in both."""
    differ = a.bitwiseXOR(b)
    return sum((F.shiftright(differ, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(BYTES))


def posting_positions(max_bits: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any ``max_bits`` positions leave at least one set untouched.

    The 14 sets of four positions that cancel out under XOR do this for up to
    three bits; more need pairs or single positions.
    """
    fours = [p for p in combinations(range(BYTES), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]
    for sets in (fours, list(combinations(range(BYTES), 2)), [(i,) for i in range(BYTES)]):
        if all(any(not set(p) & set(hit) for p in sets) for hit in combinations(range(BYTES), max_bits)):
            return sets
    raise ValueError("fingerprints are linked by at most 7 differing bits")


def linked_prints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct fingerprints with at most ``max_bits`` differing bits."""
    keep = [sum(255 << (8 * i) for i in positions) for positions in posting_positions(max_bits)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in keep]
    postings = distinct.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in signed]))
                               .alias("positions", "bytes"))
    a = postings.select("positions", "bytes", F.col("print").alias("a"))
    b = postings.select("positions", "bytes", F.col("print").alias("b"))
    near = ((F.col("a") < F.col("b")) & (shared_bytes(F.col("a"), F.col("b")) >= BYTES - max_bits)
            & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    return (a.join(b, (a["positions"] == b["positions"]) & (a["bytes"] == b["bytes"]) & near)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, path: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """(``node``, ``print``, ``component``) of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component`` is the smallest id reachable over links.  Texts
    without words share fingerprint 0 and so one component.  A repeated row
    comes back as often as it came in, and an empty table gives no rows.
    """
    prints = staged(fingerprints(docs, words, path, text), "simhash_prints")
    classes = staged(prints.groupBy("print").agg(F.min("node").alias("first")), "simhash_classes")
    links = linked_prints(classes, max_bits)
    found = components_of_links(links, "a", "b").withColumnRenamed("node", "print")
    # a component is named by its smallest document, not by its smallest fingerprint
    grouped = classes.join(found, "print", "left").select("print", "first", F.coalesce("component", "print").alias("group"))
    smallest = staged(grouped.groupBy("group").agg(F.min("first").alias("component")), "simhash_smallest")
    labels = staged(grouped.join(smallest, "group").select("print", "component"), "simhash_labels")
    return prints.join(labels, "print").select("node", "print", "component")


def simhash_components(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near duplicates."""
    return near_duplicates(read_table(spark, base, "documents")).select(
        F.col("node").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id, then the smallest digest.

    Texts are told apart by their content, so ids may be null (they come last)
    or stand for several texts.  Equal rows of id and text count as one.
    """
    content = lambda text: F.sha2(F.coalesce(text, F.lit("")), 256)
    prints = fingerprints(docs.select("doc_id", content(F.col("text")).alias("content"), "text"), kept=("content",))
    rows = staged(prints.groupBy("node", "content", "print").count(), "simhash_rows")
    found = components_of_links(linked_prints(rows.select("print").distinct(), 2), "a", "b").withColumnRenamed("node", "print")
    first = F.struct(F.col("node").isNull(), "node", "content")
    chosen = staged(rows.join(found, "print", "left").groupBy(F.coalesce("component", "print").alias("group"))
                    .agg(F.min_by(F.struct("node", "content", "count"), first).alias("row")).select("row.*"), "simhash_chosen")
    picked = lambda some: docs.join(some, docs["doc_id"].eqNullSafe(some["node"]) & (content(docs["text"]) == some["content"]), "left_semi")
    again = chosen.where("count > 1")
    if again.isEmpty():
        return picked(chosen)
    return picked(chosen.where("count = 1")).unionByName(picked(again).dropDuplicates(["doc_id", "text"]))
