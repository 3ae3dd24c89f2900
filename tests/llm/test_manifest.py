import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tasador.llm import manifest
from tasador.llm.manifest import build_manifest, fold_proof, proof_digest, row_digest


def digest(text):
    return sha256(text.encode()).hexdigest()


def climb(leaves, fanout):
    """The top of a tree, and for each leaf the siblings on its way, by plain recursion over whole levels."""
    proofs, nodes, below = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for a in runs:
            for i in range(a, min(a + fanout, len(nodes))):
                for leaf in below[i]:
                    proofs[leaf].append(("".join(nodes[a:i]), "".join(nodes[i + 1 : a + fanout])))
        nodes, below = [digest("".join(nodes[a : a + fanout])) for a in runs], [sum(below[a : a + fanout], []) for a in runs]
    return nodes[0], proofs


def plain_manifest(rows, fanout):
    """(group, key, digest, subroot, root, proof) of each row."""
    groups = {}
    for group, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf))
    trees = {g: climb([leaf for _, leaf in members], fanout) for g, members in groups.items()}
    root, upper = climb([top for top, _ in trees.values()], fanout)
    return [(g, key, leaf, trees[g][0], root, proof + more) for (g, members), more in zip(groups.items(), upper)
            for (key, leaf), proof in zip(members, trees[g][1])]


@pytest.mark.parametrize("fanout,block", [(2, 256), (2, 4), (3, 9), (5, 2)])
def test_equals_plain_hashing(spark, monkeypatch, fanout, block):
    monkeypatch.setattr(manifest, "BLOCK", block)
    random.seed(fanout)
    # One group holds most rows; keys repeat and are null, some rows are equal in all.
    rows = [(random.choice(["big", "big", "big", "é", "", None]), random.choice([None, *range(200)]), digest(str(random.randrange(150)))) for _ in range(300)]
    rows += [("alone", 1, digest("x")), ("two", 1, digest("x")), ("two", 2, digest("y"))]
    df = spark.createDataFrame([(*r, "kept") for r in rows], "tree string, place long, digest string, proof string").repartition(5)
    got = build_manifest(df, "tree", "place", fanout)
    key = lambda r: tuple((x is not None, x) for x in r[:3]) + (str(r[5]),)
    found = [(r["tree"], r["place"], r["digest"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in got.collect()]
    assert sorted(found, key=key) == sorted(plain_manifest(rows, fanout), key=key)


def test_a_changed_row_misses_the_root(spark):
    docs = spark.createDataFrame([(i, f"text {i}", None if i % 3 else "x") for i in range(40)], "doc_id long, text string, lang string")
    made = build_manifest(docs.withColumn("digest", row_digest("doc_id", "text", "lang")), "lang", "doc_id")
    changed = made.withColumn("text", F.when(F.col("doc_id") == 7, "changed").otherwise(F.col("text")))
    holds = fold_proof(row_digest("doc_id", "text", "lang"), F.col("proof")) == F.col("root")
    assert [r["doc_id"] for r in changed.where(~holds).collect()] == [7]
    assert changed.where(holds).count() == 39


def test_row_digest_tells_null_empty_and_shifted_values_apart(spark):
    rows = [("a", "é"), (None, "a"), ("", "a"), ("a", None), ("a1:", ""), ("", None)]
    want = [digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in r)) for r in rows]
    df = spark.createDataFrame(rows, "`a.b` string, c string").coalesce(1)
    assert [r[0] for r in df.select(row_digest("a.b", "c")).collect()] == want and len(set(want)) == len(rows)


def test_proof_digest_and_single_row(spark):
    df = spark.createDataFrame([(1, "x", digest("r"))], "doc_id long, lang string, digest string")
    row = build_manifest(df, "lang", "doc_id").withColumn("all", proof_digest(F.col("proof"))).first()
    assert row["root"] == row["subroot"] == digest("r") and row["proof"] == [] and row["all"] == digest("")


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, lang string, digest string")
    assert build_manifest(df, "lang", "doc_id").count() == 0
