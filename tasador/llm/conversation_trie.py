"""The prefix tree of a set of conversations: what they share from their first turn on.

A node is a distinct sequence of first turns. It is known by a running sum of
hashes of its turns, each hashed with its place, so a window over the turns
gives all prefixes of a conversation without holding it in memory.

Identical conversations collapse into one weighted sequence. An anti-join with
the proper prefixes of all sequences leaves those that nobody continues, the
leaves. Prefixes of the weighted sequences are then summed up per node. Words
of a node that several sequences pass through count for one leaf below it, its
owner; what a leaf owns is always the end of its path, so one number per leaf
says which words it stands for.
"""

from __future__ import annotations

import hashlib
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tasador.llm.text_columns import words
from tasador.session import land, scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ids of a list that are joined before they are sent to where the list is hashed.
JOINED = 50_000
ROOT = "0.0"


def _steps(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, n_words, words_to) per turn; ``words_to`` counts the words up to and including it."""
    order = W.partitionBy("conv_id").orderBy("turn", "role", "text")
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("depth", F.row_number().over(order).cast("long"))
    wide = lambda seed: F.xxhash64(F.lit(seed), "depth", "role", "text").cast("decimal(20,0)")
    hashed = turns.select("conv_id", "turn", "role", "text", "depth", wide(1).alias("a"), wide(2).alias("b"),
                          F.size(words(F.col("text"))).cast("long").alias("n_words"))
    to = lambda c: F.sum(c).over(order.rowsBetween(W.unboundedPreceding, 0))
    summed = hashed.select("conv_id", "depth", "a", "b", "n_words", to("a").alias("sa"), to("b").alias("sb"), to("n_words").alias("words_to"))
    name = lambda a, b: F.concat_ws(".", a.cast("string"), b.cast("string"))
    return summed.select("conv_id", "depth", name(F.col("sa"), F.col("sb")).alias("node"),
                         name(F.col("sa") - F.col("a"), F.col("sb") - F.col("b")).alias("parent"), "n_words", "words_to")


def _join_ids(batches):
    """Runs of ids of one node as text, from rows in order of node and id."""
    for batch in batches:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        out, start = [], 0
        for i in range(1, len(nodes) + 1):
            if i == len(nodes) or nodes[i] != nodes[start] or i - start == JOINED:
                out.append((nodes[start], ids[start], ",".join(map(str, ids[start:i]))))
                start = i
        yield pa.record_batch([pa.array(c) for c in zip(*out)], ["node", "first", "listed"]) if out else pa.record_batch(
            {"node": pa.array([], pa.string()), "first": pa.array([], pa.int64()), "listed": pa.array([], pa.string())})


def _hash_lists(batches):
    """SHA-256 of each node's comma-joined runs, which come in order; one digest is open at a time."""
    node, digest = None, None
    for batch in batches:
        nodes, digests = [], []
        for name, listed in zip(batch.column("node").to_pylist(), batch.column("listed").to_pylist()):
            if name == node:
                digest.update(b",")
            else:
                if digest:
                    nodes.append(node)
                    digests.append(digest.hexdigest())
                node, digest = name, hashlib.sha256()
            digest.update(listed.encode())
        yield pa.record_batch({"node": pa.array(nodes, pa.string()), "ends_sha256": pa.array(digests, pa.string())})
    if digest:
        yield pa.record_batch({"node": pa.array([node]), "ends_sha256": pa.array([digest.hexdigest()])})


def _end_lists(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): a digest of the ids of the conversations that end at each node, however many."""
    runs = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_join_ids, "node string, first long, listed string")
    return runs.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hash_lists, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix tree of ``turns`` (conv_id, turn, role, text).

    Returns conv_id (the smallest whose conversation starts with the node's
    turns), depth, parent_conv_id (null for the root), n_convs, n_children,
    n_leaves (nodes without children in its subtree, itself included),
    saved_tokens (words that need not be stored twice, over its subtree) and
    ends_sha256 (of the comma-joined ids of the conversations that end here,
    ascending). A conversation's smallest id and the depth name a node.

    Turns go by ``turn``, null first, ties by role and text; every row counts,
    repeated ones too. A null role or text is empty. ``conversations``
    (conv_id) adds those without a turn, which end at the root. Rows without a
    conv_id are left out. Without any conversation there is no node.
    """
    spark = turns.sparkSession
    steps = land(_steps(turns), scratch_path(spark, "conversation-steps"))
    last = steps.groupBy("conv_id").agg(F.max(F.struct("depth", "node", "words_to")).alias("last")).select("conv_id", "last.*")
    if conversations is not None:
        last = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(last, "conv_id", "left")
    ends = land(last.select("conv_id", F.coalesce("depth", F.lit(0)).alias("length"), F.coalesce("node", F.lit(ROOT)).alias("node"),
                            F.coalesce("words_to", F.lit(0)).alias("total")), scratch_path(spark, "conversation-ends"))
    # Identical conversations become one sequence, told by the smallest of them.
    sequences = ends.groupBy("node", "length", "total").agg(F.count("*").alias("weight"), F.min("conv_id").alias("told_by"))
    inner = steps.select(F.col("parent").alias("node")).distinct()
    leaves = sequences.join(inner, "node", "left_anti").select("told_by", F.lit(True).alias("leaf"))
    sequences = land(sequences.join(leaves, "told_by", "left"), scratch_path(spark, "conversation-sequences"))
    # Every prefix of every sequence, with the words that follow from its last turn on.
    told = sequences.select("told_by", "weight", "leaf", "total")
    prefixes = told.join(steps.withColumnRenamed("conv_id", "told_by"), "told_by").select(
        "told_by", "weight", "leaf", "depth", "node", "parent", (F.col("total") - F.col("words_to") + F.col("n_words")).alias("words_on"))
    prefixes = land(prefixes.unionByName(told.select(
        "told_by", "weight", "leaf", F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
        F.col("total").alias("words_on"))), scratch_path(spark, "conversation-prefixes"))
    owner = F.min(F.when(F.col("leaf"), F.struct("told_by", "words_on")))
    nodes = land(prefixes.groupBy("node", "parent", "depth").agg(
        F.min("told_by").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.sum(F.col("weight") * F.col("words_on")).alias("all_words"), owner.alias("owner")), scratch_path(spark, "conversation-nodes"))
    owned = nodes.groupBy(F.col("owner.told_by").alias("told_by")).agg(F.max("owner.words_on").alias("owned"))
    stored = prefixes.where("leaf").join(owned, "told_by").groupBy("node").agg(F.sum(F.least("words_on", "owned")).alias("stored"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    out = nodes.join(stored, "node").join(children, "node", "left").join(_end_lists(ends.select("node", "conv_id")), "node", "left")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return out.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("all_words") - F.col("stored")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
