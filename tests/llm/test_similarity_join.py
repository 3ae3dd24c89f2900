import random
import re

import pytest

from tasador.llm import similarity_join
from tasador.llm.similarity_join import linked_groups


def shingles(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


def brute_force(rows, n, percent):
    sets = [(d, shingles(t, n)) for d, t in rows]
    root = {d: d for d, _ in sets if d is not None}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, s) in enumerate(sets):
        for b, t in sets[:i]:
            if a is not None and b is not None and s and t and 100 * len(s & t) >= percent * len(s | t):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted(((d, len(s), None if d is None else find(d)) for d, s in sets), key=str)


def corpus(seed, n_docs=260):
    random.seed(seed)
    bases = [[random.choice("abcdefghijklmnopqrstuvwxyz") * random.randint(1, 2) for _ in range(random.choice(
        [1, 2, 3, 4, 8, 11, 12, 13, 20, 21, 60, 200]))] for _ in range(30)]
    rows = []
    for d in range(n_docs):
        w = list(random.choice(bases))
        for _ in range(random.choice([0, 0, 1, 1, 2, 3, 5])):
            at = random.randrange(len(w))
            w[at : at + random.choice([0, 1])] = random.choice([[], ["New"], [random.choice("abc")]])
            w = w or ["x"]
        rows.append((n_docs - d, random.choice([" ", "\n"]).join(w)))
    return rows + [(0, None), (-1, ""), (None, rows[0][1]), (None, None), (-5, " \t"), rows[3], (-7, rows[4][1].upper())]


@pytest.mark.parametrize("n,percent,block", [(3, 90, 4000), (3, 90, 5), (5, 80, 4000), (1, 80, 7), (2, 50, 4000)])
def test_equals_brute_force(spark, monkeypatch, n, percent, block):
    monkeypatch.setattr(similarity_join, "BLOCK_SETS", block)
    rows = corpus(n * percent)
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as set_id", "2 as group")
    assert sorted((tuple(r) for r in linked_groups(df, n, percent).collect()), key=str) == brute_force(rows, n, percent)


def test_empty_table(spark):
    assert linked_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
