import random
import re

import pytest

from tasador.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, width):
    words = [(d, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in rows]
    first = {}
    for d, w in words:
        if d is not None:
            for i in range(len(w) - width + 1):
                k = tuple(w[i : i + width])
                first[k] = min(first.get(k, d), d)
    out = []
    for d, w in words:
        gone = set()
        if d is not None:
            for i in range(len(w) - width + 1):
                if first[tuple(w[i : i + width])] < d:
                    gone.update(range(i, i + width))
        out.append((d, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("width", [1, 2, 5, 8])
def test_equals_brute_force(spark, width):
    random.seed(width)
    passages = [[random.choice("abcdefghij") for _ in range(random.randint(3, 30))] for _ in range(12)]
    rows = []
    for d in range(150):
        words = [w for _ in range(random.randint(0, 5)) for w in random.choice(
            [*passages, [random.choice("abcé") + str(random.randint(0, 50)) for _ in range(9)]])]
        rows.append((random.randint(0, 130), "".join(w + random.choice([" ", "\n", "\t  ", "\r\n"]) for w in words)))
    rows += [(5, None), (None, " ".join(passages[0])), (None, None), (7, ""), (8, " \n"), rows[0], (900, " x y")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as start", "2 as n", "3 as anchor")
    got = sorted((tuple(r) for r in remove_repeated_passages(df, width).collect()), key=str)
    assert got == brute_force(rows, width)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
