import random

import pytest

from tasador.llm import decontamination
from tasador.llm.decontamination import find_candidates, find_leaks


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


@pytest.mark.parametrize("limit", [0, 500_000])
def test_equals_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BROADCAST_HASHES", limit)
    random.seed(2)
    word = lambda: random.choice("abcdefghijklmnopqrst") + random.choice("aeiou")
    items = [(i, " ".join(word() for _ in range(random.randint(3, 60)))) for i in range(40)]
    items += [(40, None), (None, "a b c d e f"), (41, ""), items[3], (42, items[4][1].upper())]
    docs = []
    for d in range(300):
        w = [word() for _ in range(random.randint(0, 300))]
        for _ in range(random.choice([0, 1, 1, 2])):
            passage = random.choice(items[:40])[1].split()
            for _ in range(random.choice([0, 0, 1, 2])):
                passage[random.randrange(len(passage))] = "zz"
            at = random.randint(0, len(w))
            w[at:at] = passage
        docs.append((d, random.choice([" ", "\n", "  "]).join(w)))
    docs += [(500, None), (None, docs[0][1]), docs[1], (501, "")]
    want = {}
    for d, t in docs:
        for i, q in items:
            if d is not None and i is not None and shingles(q):
                c = len(shingles(q) & shingles(t)) / len(shingles(q))
                if c >= 0.8:
                    want[d, i] = c
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item_id", "2 as hash")
    got = find_leaks(df, spark.createDataFrame(items, "item_id long, text string"))
    rows = got.collect()
    assert len(want) > 100 and len(rows) == len(want)
    assert {(r[0], r[1]): r[2] for r in rows} == pytest.approx(want)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    assert find_leaks(docs, items).count() == find_leaks(some, items).count() == 0


def test_a_shared_opening_makes_no_candidates(spark):
    # Made-up test items that all start with the same instruction.
    opening = "read the text below and choose the one answer that fits it best of all"
    items = [(i, opening + " " + " ".join(f"w{i}x{k}" for k in range(12))) for i in range(2000)]
    docs = [(d, f"{opening} and then something else {d}") for d in range(50)] + [(100 + i, "so " + items[i][1]) for i in range(0, 2000, 100)]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    leaks = {(100 + i, i) for i in range(0, 2000, 100)}
    assert {tuple(r) for r in find_candidates(docs, items).collect()} == leaks
    assert {tuple(r)[:2] for r in find_leaks(docs, items).collect()} == leaks
