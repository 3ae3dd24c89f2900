import itertools
import math
import os
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tasador.llm import hidden_markov as hm


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


@pytest.mark.parametrize("head", [1 << 15, 300, 50])
def test_frequencies_equal_brute_force_and_the_model_beats_them(spark, data_root, monkeypatch, head):
    monkeypatch.setattr(hm, "HEAD", head)
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    docs = docs.select("doc_id", "text", (F.col("doc_id") % 5 == 0).alias("held_out"), F.lit(1).alias("row"))
    rows = docs.collect()
    counts = Counter(w for r in rows if not r["held_out"] for w in tokens(r["text"]))
    n = sum(counts.values())
    got = {r["doc_id"]: r for r in hm.score_texts(docs).collect()}
    assert len(got) == len(rows)
    for r in rows:
        g, w = got[r["doc_id"]], tokens(r["text"])
        assert (g["n_tokens"], g["n_known"], g["train_tokens"]) == (len(w), sum(x in counts for x in w), n)
        assert g["base_score"] == pytest.approx(sum(math.log10((counts[x] + 1) / (n + len(counts) + 1)) for x in w))
    held = [g for g in got.values() if g["held_out"]]
    assert sum(g["score"] for g in held) > sum(g["base_score"] for g in held)


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    norm = lambda x, axis: x / x.sum(axis, keepdims=True)
    model = hm.Model(norm(rng.random(2), 0), norm(rng.random((2, 2)), 1), norm(rng.random((3, 2)), 0))
    texts = [[0], [1, 2, 0], [2, 2, 1, 0, 1]]
    want = [sum(math.prod([model.start[p[0]], *(model.moves[a, b] for a, b in zip(p, p[1:])), *(model.emits[w, s] for w, s in zip(t, p))])
                for p in itertools.product(range(2), repeat=len(t))) for t in texts]
    got = hm.forward(model, np.array(sum(texts, [])), np.cumsum([0, *map(len, texts)]))
    assert 10**got == pytest.approx(want)


def test_every_text_counts_in_the_first_guess(spark, monkeypatch):
    started = []
    monkeypatch.setattr(hm, "first_guess", lambda blocks, overall, guess=hm.first_guess: started.append((guess(blocks, overall), overall)) or started[0][0])
    docs = [(i, f"own{i} common{i % 7}", False) for i in range(500)]
    hm.score_texts(spark.createDataFrame(docs, "doc_id long, text string, held_out boolean"))
    model, overall = started[0]
    rows = (model.emits / model.emits[-1])[:-1][overall[:-1] == overall[-1]]
    assert len(rows) == 500 and (rows.max(1) > 2 * rows.min(1)).all()


def test_states_tell_rare_words_apart(spark, monkeypatch):
    monkeypatch.setattr(hm, "HEAD", 3)
    rng = np.random.default_rng(3)
    text = lambda side: " ".join(f"{side}{'' if rng.random() < 0.2 else rng.integers(60)}" for _ in range(50))
    docs = [(i, text("ab"[i % 2]), i % 5 == 0) for i in range(600)]
    rows = hm.score_texts(spark.createDataFrame(docs, "doc_id long, text string, held_out boolean")).where("held_out").collect()
    # Knowing which half of the words a text draws from doubles the probability of each.
    assert np.mean([(r["score"] - r["base_score"]) / r["n_tokens"] for r in rows]) > 0.8 * math.log10(2)


def test_training_goes_on_while_the_likelihood_rises(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(hm, "scratch_path", lambda spark, name, path=hm.scratch_path: tables.append(name) or path(spark, name))
    rng = np.random.default_rng(4)
    docs = [(i, " ".join(f"{'abc'[i % 3]}{rng.integers(40)}" for _ in range(30)), False) for i in range(200)]
    passes = []
    for tolerance in (10.0, 1e-6):
        monkeypatch.setattr(hm, "TOLERANCE", tolerance)
        tables.clear()
        hm.score_texts(spark.createDataFrame(docs, "doc_id long, text string, held_out boolean"))
        passes.append(tables.count("expected-counts"))
    assert passes[0] == 3 and passes[1] > 4


def test_empty_and_tiny_tables(spark):
    kind = "doc_id long, text string, held_out boolean"
    assert hm.score_texts(spark.createDataFrame([], kind)).count() == 0
    rows = hm.score_texts(spark.createDataFrame([(1, None, False), (1, "a A", True), (None, "b", None)], kind)).collect()
    assert sorted((r["n_tokens"], r["n_known"]) for r in rows) == [(1, 1), (2, 2), (3, 1)]


def test_more_blocks_mean_more_tasks_not_larger_ones(spark):
    blocks = spark.range(100).withColumnRenamed("id", "block")
    stored = SimpleNamespace(rows=blocks.selectExpr("0 AS part", "block", "binary('x') AS counts"))
    joined = hm._with_counts(blocks, stored)
    assert joined.rdd.getNumPartitions() == math.ceil(100 / hm.TOGETHER)
    assert joined.where("size(sent) = 1").count() == 100
