import hashlib
import random
import re

from tasador.llm import conversation_trie
from tasador.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    """Nodes of the trie of {conv_id: [(role, text), ...]}, by plain recursion over all members."""
    count = lambda text: len(re.findall("[^\x20\x09-\x0d]+", text))

    def visit(prefix, members, parent):
        own = min(members)
        groups = {}
        for c in members:
            if len(conversations[c]) > len(prefix):
                groups.setdefault(conversations[c][len(prefix)], []).append(c)
        below = [visit([*prefix, turn], some, own) for turn, some in groups.items()]
        leaves = sum(rows[0][5] for rows in below) or 1
        saved = sum(rows[0][6] for rows in below) + ((len(members) - 1) * count(prefix[-1][1]) if prefix else 0)
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(prefix))
        row = (own, len(prefix), parent, len(members), len(groups), leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
        return [row, *(r for rows in below for r in rows)]

    return visit([], list(conversations), None) if conversations else []


def ordered(rows):
    said = {}
    for conv, _, role, text in sorted((r for r in rows if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        said.setdefault(conv, []).append((role or "", text or ""))
    return said


# Made-up chat turns.
def made_up_turns():
    random.seed(6)
    rows = [(c, t, random.choice(["user", "assistant"]), random.choice(["hi there", "a\tb c", ""])) for c in range(60) for t in range(random.randint(1, 6))]
    rows += [(c, t, "user", "the same words") for c in range(100, 130) for t in range(3)]
    rows += [(7, None, None, None), (8, 1, "user", "tie"), (8, 1, "user", "tie"), (None, 0, "user", "nobody"), (-5, 0, "user", "hi there")]
    return rows + [(200, t, "user", "long") for t in range(3000)]


def test_equals_plain_recursion(spark, monkeypatch):
    monkeypatch.setattr(conversation_trie, "JOINED", 4)
    rows = made_up_turns()
    said = ordered([r for r in rows if r[0] != 200])
    turns = spark.createDataFrame([(*r, 0) for r in rows if r[0] != 200], SCHEMA + ", depth int").repartition(5)
    assert sorted(tuple(r) for r in prefix_trie(turns).collect()) == sorted(plain_trie(said))
    silent = spark.createDataFrame([(900,), (-900,), (900,), (7,), (None,)], "conv_id long").union(turns.select("conv_id"))
    got = [tuple(r) for r in prefix_trie(turns, silent).collect()]
    assert sorted(got, key=str) == sorted(plain_trie(said | {900: [], -900: []}), key=str)


def test_long_conversation_and_empty_table(spark):
    turns = spark.createDataFrame([r for r in made_up_turns() if r[0] == 200], SCHEMA)
    rows = prefix_trie(turns.union(turns.where("turn < 2000").selectExpr("conv_id + 1", "turn", "role", "text"))).collect()
    assert len(rows) == 3001 and {r["n_leaves"] for r in rows} == {1} and max(r["saved_tokens"] for r in rows) == 2000
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
