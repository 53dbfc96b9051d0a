"""The dataset manifest against trees built in plain Python, on small rows made for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from parcelframe.llm import manifest


RNG = random.Random(1)
SPARSE = list({RNG.randrange(-2**62, 2**62) >> i % 50 for i in range(300)})


def digest(text):
    return sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest("".join(levels[-1][i:i + 3])) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, place):
    out = []
    for level in levels[:-1]:
        run = place - place % 3
        out += [*level[run:place], *level[place + 1:run + 3]]
        place //= 3
    return out


def proved(spark, rows):
    """Rows of (source, id, text) with their manifest; an upper-case text arrives in lower case."""
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string").withColumn("root", F.lit("another column"))
    leaf = lambda text: manifest.leaf_digest(F.col("doc_id"), text)
    return manifest.prove_documents(docs.withColumns({"leaf": leaf(F.col("text")), "received": leaf(F.lower("text"))})).collect()


def expected(rows):
    by_source = {}
    for source, doc_id, text in sorted(set(rows), key=repr):
        by_source.setdefault(source, []).append((doc_id is not None, doc_id or 0, digest(field(doc_id) + field(text))))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([x[2] for x in sorted(by_source[s])]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    out = []
    for source, doc_id, text in rows:
        leaf = digest(field(doc_id) + field(text))
        path = siblings(trees[source], trees[source][0].index(leaf)) + siblings(top, names.index(source))
        out.append((doc_id, leaf, trees[source][-1][0], top[-1][0], digest("".join(path)), text is None or text == text.lower()))
    return out


@pytest.mark.parametrize("ids", [range(600), SPARSE], ids=["dense", "sparse"])
def test_proofs_equal_plain_trees(spark, ids):
    rows = [(("hot", "hot", "é", "Z", "", None)[i % 6], doc_id, f"Text {i}" if i % 4 == 0 else f"text {i}") for i, doc_id in enumerate(ids)]
    rows += [("alone", 5, None)]
    got = [(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in proved(spark, rows)]
    assert sorted(got) == sorted(expected(rows))


def test_null_repeated_and_reused_ids(spark):
    rows = [("a", None, f"text {i % 7}") for i in range(40)] + [("a", 3, "one"), ("a", 3, "two"), ("a", 3, "two"), ("a", 4, "x" * 100_000)]
    got = proved(spark, rows)
    assert len(got) == len(rows) and all(r["verified"] and r["folded_root"] == r["root"] for r in got)
    key = lambda r: (str(r[0]), *r[1:])
    assert sorted([(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in got], key=key) == sorted(expected(rows), key=key)


def test_one_leaf_and_no_leaf(spark):
    only = proved(spark, [(None, 1, "A")])[0]
    assert only["leaf"] == only["subroot"] == only["root"] and only["proof_sha256"] == digest("") and not only["verified"]
    assert proved(spark, []) == []
