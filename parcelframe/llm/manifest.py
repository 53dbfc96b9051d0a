"""A Merkle manifest of a dataset: one root digest, and a proof for every document.

The leaves of a source ascend by document id.  Their places come from bitmaps
instead of a sort: the ids of a source are set bits, kept as the 64-bit words
that are not zero, and a directory of running bit counts turns an id into its
rank.  Runs of three digests become the digest of their text, level by level,
until a source has one; the sources' digests then form a tree of their own.

Nodes are gathered in arrays keyed by place, a few levels to an array, so a
tree over billions of leaves takes a handful of rounds.  On the way back each
array hands its nodes the siblings above them.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import window as W

from parcelframe.llm.common import staged

#: Digests that are joined at each level, the levels that one array holds, and its nodes.
FAN, LEVELS = 3, 5
WIDTH = FAN ** LEVELS
#: Ids of one bitmap block, and entries of one directory span, in powers of two.
BLOCK_BITS, SPAN_BITS = 10, 16
LOWEST_ID = -(1 << 63)


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as ``-`` if null, else its UTF-8 length, ``:`` and its text."""
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
             for v in (value.cast("string") for value in values)]
    return F.sha2(F.concat(*parts), 256)


def running_before(counts: DataFrame, key: str) -> DataFrame:
    """Add ``before``: the sum of ``n`` over the smaller keys of each ``tree``.

    A directory of sums over spans of keys stands above the counts, another one
    above that, and so on, so no window holds more than one span's entries.
    """
    low, high = counts.agg(F.min(key), F.max(key)).first()
    few = low is None or high - low < 1 << SPAN_BITS
    span = F.lit(0).cast("long") if few else F.shiftright(key, SPAN_BITS)
    inside = W.Window.partitionBy("tree", "sub", "span").orderBy(key).rowsBetween(W.Window.unboundedPreceding, -1)
    out = counts.withColumn("span", span).withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    if few:
        return out.drop("span")
    spans = staged(out.groupBy("tree", "sub", "span").agg(F.sum("n").alias("n")), "manifest_directory")
    above = running_before(spans.withColumnRenamed("span", "at"), "at").select("tree", "sub", F.col("at").alias("span"), F.col("before").alias("above"))
    return out.join(above, ["tree", "sub", "span"]).withColumn("before", F.col("before") + F.col("above")).drop("span", "above")


def ranked(rows: DataFrame) -> DataFrame:
    """Add ``rank``: the sum of ``n`` over the smaller keys of a row's ``tree`` and ``sub``.

    ``rows`` is stored and holds each whole-numbered ``key`` once.  Bitmaps tell
    which keys there are; those with an ``n`` above 1 are listed beside them.
    """
    word, block = F.shiftright("key", 6), F.shiftright("key", BLOCK_BITS)
    bit = F.expr("shiftleft(1L, CAST(key & 63 AS INT))")
    smaller = F.expr("~shiftleft(-1L, CAST(key & 63 AS INT))")
    surplus = F.when(F.col("n") > 1, F.struct("key", (F.col("n") - 1).alias("more")))
    words = rows.groupBy("tree", "sub", word.alias("word")).agg(
        F.bit_or(bit).alias("bits"), F.collect_list(surplus).alias("surplus"), F.sum("n").alias("n"))
    blocks = staged(words.groupBy("tree", "sub", F.shiftright("word", BLOCK_BITS - 6).alias("block")).agg(
        F.collect_list(F.struct("word", "bits")).alias("words"), F.flatten(F.collect_list("surplus")).alias("surplus"),
        F.sum("n").alias("n")), "manifest_bitmaps")
    index = running_before(blocks, "block").drop("n")
    total = lambda items, value: F.aggregate(items, F.lit(0).cast("long"), lambda a, x: a + value(x))
    set_bits = total(F.filter("words", lambda w: w["word"] <= word), lambda w: F.bit_count(
        F.when(w["word"] == word, w["bits"].bitwiseAND(smaller)).otherwise(w["bits"])))
    more = total(F.filter("surplus", lambda s: s["key"] < F.col("key")), lambda s: s["more"])
    return (rows.withColumn("block", block).join(index, ["tree", "sub", "block"])
            .withColumn("rank", F.col("before") + set_bits + more).select(*rows.columns, "rank"))


def levels_of(size: int) -> int:
    """Levels until ``size`` nodes have become one."""
    levels = 0
    while size > 1:
        size, levels = -(-size // FAN), levels + 1
    return levels


def levels_above(nodes: list[str], size: int) -> list[list[str]]:
    """An array's nodes and the levels over them; every run of ``FAN`` becomes the digest of its text.

    ``size`` is the number of nodes of the whole tree on this level.
    """
    out = [list(nodes)]
    for _ in range(min(LEVELS, levels_of(size))):
        below = out[-1]
        out.append([sha256("".join(below[i:i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
    return out


def proofs(nodes: list[str], size: int, above: str) -> list[str]:
    """For each node its siblings up to the root: ``left.right,`` on every level, the dot standing for the node itself.

    ``above`` is the part of the proof over this array.
    """
    tree = levels_above(nodes, size)
    paths = [above]
    for below in reversed(tree[:-1]):
        runs = [i - i % FAN for i in range(len(below))]
        paths = [f"{''.join(below[run:i])}.{''.join(below[i + 1:run + FAN])},{paths[i // FAN]}" for i, run in enumerate(runs)]
    return paths


def folded(node: str, proof: str) -> str:
    """The root that a digest leads to with the siblings of a proof."""
    for level in proof.split(",")[:-1]:
        node = sha256(level.replace(".", node).encode()).hexdigest()
    return node


def top_digests(nodes: pd.Series, size: pd.Series) -> pd.Series:
    """The node that each array of nodes ends in."""
    return pd.Series([levels_above(d, n)[-1][0] for d, n in zip(nodes, size)], dtype=object)


def array_proofs(nodes: pd.Series, size: pd.Series, above: pd.Series) -> pd.Series:
    """The proofs of each array's nodes."""
    return pd.Series([proofs(d, n, a) for d, n, a in zip(nodes, size, above)], dtype=object)


def folded_rows(nodes: pd.Series, size: pd.Series, above: pd.Series, slots: pd.Series, received: pd.Series) -> pd.Series:
    """For each row of an array: the digest of its proof's siblings, and where its received digest leads."""
    out = []
    for d, n, a, places, digests in zip(nodes, size, above, slots, received):
        found = proofs(d, n, a)
        only = [sha256(p.replace(".", "").replace(",", "").encode()).hexdigest() for p in found]
        out.append([{"proof_sha256": only[i], "folded_root": folded(r, found[i])} for i, r in zip(places, digests)])
    return pd.Series(out, dtype=object)


def gathered(nodes: DataFrame) -> DataFrame:
    """Nodes (``tree``, ``size``, ``place``, ``digest``) in arrays of neighbours, keyed by place."""
    slot = F.struct((F.col("place") % WIDTH).alias("slot"), "digest")
    return staged(nodes.groupBy("tree", "size", F.floor(F.col("place") / WIDTH).alias("place"))
                  .agg(F.array_sort(F.collect_list(slot))["digest"].alias("nodes")), "manifest_nodes")


def climb(arrays: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The arrays of every round from the leaves up, and the root of each tree (``tree``, ``digest``)."""
    top = F.pandas_udf(top_digests, "string")
    rounds, most = [arrays], arrays.agg(F.max("size")).first()[0] or 0
    while True:
        tops = rounds[-1].select("tree", F.ceil(F.col("size") / WIDTH).alias("size"), "place", top("nodes", "size").alias("digest"))
        most = -(-most // WIDTH)
        if most <= 1:
            return rounds, tops.select("tree", "digest")
        rounds.append(gathered(tops))


def descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest arrays with the proof ``above`` each, given that above each tree."""
    above = above.withColumn("place", F.lit(0).cast("long"))
    for arrays in reversed(rounds[1:]):
        above = each_proof(arrays.join(above, ["tree", "place"]))
    return rounds[0].join(above, ["tree", "place"])


def each_proof(arrays: DataFrame) -> DataFrame:
    """(``tree``, ``place``, ``above``) of every node in the arrays."""
    each = F.pandas_udf(array_proofs, "array<string>")
    found = arrays.select("tree", "place", F.posexplode(each("nodes", "size", "above")).alias("slot", "above"))
    return staged(found.select("tree", (F.col("place") * WIDTH + F.col("slot")).alias("place"), "above"), "manifest_proofs")


def numbered(rows: DataFrame, column: str) -> DataFrame:
    """Add ``place``, a row's number in the order of ``column``, by a range sort and one count for each partition."""
    rows = staged(rows.orderBy(column).withColumn("id", F.monotonically_increasing_id()), "manifest_sources")
    part, before, starts = F.shiftright("id", 33), 0, []
    for r in rows.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts += [F.lit(r["part"]), F.lit(before)]
        before += r["count"]
    first = F.create_map(*starts)[part] if starts else F.lit(0)
    return rows.withColumn("place", (first + F.col("id").bitwiseAND(F.lit((1 << 33) - 1))).cast("long")).drop("id")


def placed_leaves(leaves: DataFrame) -> DataFrame:
    """Each different row once, with its number of ``copies``, its ``place`` in its source's ``tree`` and that tree's ``size``."""
    # the empty name of the null source comes before all marked ones, in the order of UTF-8 bytes
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = staged(leaves.groupBy(tree.alias("tree"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID)).alias("key"),
                                 "doc_id", "leaf", "received").agg(F.count("*").alias("copies")), "manifest_leaves")
    ids = staged(rows.groupBy("tree", F.lit(0).cast("long").alias("sub"), "key").agg(F.count_distinct("leaf").alias("n")), "manifest_ids")
    places = ranked(ids).select("tree", "key", F.col("rank").alias("place"))
    shared = ids.where("n > 1").select("tree", "key")
    out = rows.join(places, ["tree", "key"])
    if not shared.isEmpty():
        # the different leaves of one id ascend by the first 60 bits of their digests
        digest = F.conv(F.substring("leaf", 1, 15), 16, 10).cast("long")
        again = staged(rows.join(shared, ["tree", "key"]).select("tree", F.col("key").alias("sub"), digest.alias("key"), "leaf")
                       .distinct().withColumn("n", F.lit(1).cast("long")), "manifest_shared_ids")
        inner = ranked(again).select("tree", F.col("sub").alias("key"), "leaf", "rank")
        out = (out.join(inner, ["tree", "key", "leaf"], "left")
               .withColumn("place", F.col("place") + F.coalesce("rank", F.lit(0))).drop("rank"))
    return out.join(ids.groupBy("tree").agg(F.sum("n").alias("size")), "tree")


def prove_documents(leaves: DataFrame) -> DataFrame:
    """Every row with its ``subroot``, the ``root``, ``proof_sha256``, ``folded_root`` and whether it is ``verified``.

    ``leaves`` has ``source``, ``doc_id``, ``leaf`` (see :func:`leaf_digest`)
    and ``received``, the digest of the document as it arrived; other columns
    are left out.  ``received`` is folded with the leaf's siblings, which gives
    the root only if nothing was changed.  ``proof_sha256`` is the digest of
    these siblings, level by level.

    Null sources form a source of their own before all others, and null ids
    stand before all others in theirs.  Equal rows are one leaf and come back
    as often as they came in; different leaves of one id ascend by digest.  An
    empty table gives no rows.
    """
    row = F.struct((F.col("place") % WIDTH).cast("int").alias("slot"), "leaf", "received", "doc_id", "copies")
    arrays = (placed_leaves(leaves).groupBy("tree", "size", F.floor(F.col("place") / WIDTH).alias("place"))
              .agg(F.array_sort(F.collect_list(row)).alias("rows")))
    # rows that differ only in what was received share a leaf
    once = F.array_distinct(F.transform("rows", lambda r: F.struct(r["slot"], r["leaf"])))
    rounds, subroots = climb(staged(arrays.withColumn("nodes", once["leaf"]), "manifest_arrays"))
    sources = numbered(subroots, "tree")
    count = F.lit(sources.count()).cast("long")
    over, top = climb(gathered(sources.select(F.lit("").alias("tree"), count.alias("size"), "place", "digest")))
    nothing = leaves.sparkSession.range(1).select(F.lit("").alias("tree"), F.lit("").alias("above"))
    above = each_proof(descend(over, nothing)).drop("tree").join(sources, "place").drop("place")
    fold_back = F.pandas_udf(folded_rows, "array<struct<proof_sha256:string,folded_root:string>>")
    found = fold_back("nodes", "size", "above", "rows.slot", "rows.received")
    rows = (descend(rounds, above.drop("digest")).withColumn("found", found)
            .select("tree", F.inline(F.arrays_zip("rows", "found"))).join(sources.select("tree", F.col("digest").alias("subroot")), "tree"))
    root = top.first()
    return (rows.select("rows.doc_id", "rows.leaf", "subroot", F.lit(root["digest"] if root else None).alias("root"), "found.*",
                        F.explode(F.array_repeat(F.lit(0), F.col("rows.copies").cast("int"))).alias("copy"))
            .drop("copy").withColumn("verified", F.col("folded_root") == F.col("root")))
