"""A Merkle tree over the rows of a table, to prove which rows a dataset held.

Each row is a leaf, its digest. The leaves of a group form a tree in which
every ``fanout`` neighbours are hashed to their parent; the trees' tops form
one more tree, whose top is the root. A row's proof lists its siblings on the
way to the root, so one row can be checked without reading any other.

Leaves are numbered within their tree and cut into aligned blocks, and a block
is one window partition however large its tree is. Per level, lag and lead
columns at fixed offsets supply the siblings, masked by slot and run length,
and the first row below each parent hashes them. The tops of the blocks then
go through the same steps until each tree has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tasador.session import land, scratch_path

#: A block of leaves is one window partition; its size is the largest power of the fanout up to this.
BLOCK = 256
#: Digests of a node's siblings on its left and on its right, each side joined.
STEP = "struct<left:string,right:string>"


def row_digest(*columns: str) -> Column:
    """SHA-256 (hex) of a row: each column in turn as ``-`` if null, else its length in UTF-8 bytes, ``:`` and its text."""
    text = lambda c: F.col(f"`{c}`").cast("string")
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text(c)).cast("string"), F.lit(":"), text(c)), F.lit("-"))
                             for c in columns]), 256)


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; the manifest's own root if both are unchanged."""
    return F.aggregate(proof, digest, lambda d, s: F.sha2(F.concat(s["left"], d, s["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (hex) of all siblings of a proof, from the leaf's up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` from 0, by ``order``, and the tree's ``size``.

    The rows are range-partitioned, so places are those within a part plus the sizes of the parts before it.
    """
    spark = nodes.sparkSession
    keys = [F.col("tree"), *[F.col(c) for c in order]]
    # Equal rows can stand in any order; the row number lets the ranges split them.
    ranged = nodes.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys, "tie").sortWithinPartitions(*keys, "tie")
    parts = land(ranged.drop("tie").withColumn("part", F.spark_partition_id()).withColumn("line", F.monotonically_increasing_id()),
                 scratch_path(spark, "manifest-rows"))
    sizes = parts.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("line").alias("first"))
    tree = W.partitionBy("tree")  # One row per part.
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    starts = land(sizes.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")),
                  scratch_path(spark, "manifest-parts"))
    return parts.join(starts, ["tree", "part"]).withColumn("place", F.col("line") + F.col("shift")).drop("part", "line", "shift")


def _climb(nodes: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` (tree, place, size, digest and more) with their tree's ``top`` and the ``proof`` that leads to it."""
    spark = nodes.sparkSession
    levels = 1
    while fanout ** (levels + 1) <= BLOCK:
        levels += 1
    width = fanout ** levels
    block = F.floor(F.col("place") / width)
    rows = W.partitionBy("tree", "block").orderBy("place")
    out = nodes.withColumn("block", block).withColumn("d0", F.col("digest"))
    for level in range(levels):
        step = fanout ** level
        index = F.floor(F.col("place") / step)  # of the node, in its level of the tree
        slot, count = index % fanout, F.ceil(F.col("size") / step)
        run = F.least(F.lit(fanout), count - index + slot)
        below = F.col(f"d{level}")
        left = [F.when(slot >= j, F.lag(below, j * step).over(rows)).otherwise("") for j in range(fanout - 1, 0, -1)]
        right = [F.when(slot + j < run, F.lead(below, j * step).over(rows)).otherwise("") for j in range(1, fanout)]
        # Nodes stand on the first of their rows; a tree of one node is done.
        node = (F.col("place") % step == 0) & (count > 1)
        out = out.withColumn(f"s{level}", F.when(node, F.struct(F.concat(*left).alias("left"), F.concat(*right).alias("right"))))
        parent = F.when(count > 1, F.sha2(F.concat(below, F.col(f"s{level}.right")), 256)).otherwise(below)
        out = out.withColumn(f"d{level + 1}", F.when(F.col("place") % (step * fanout) == 0, parent))
    steps = [F.last(f"s{level}", ignorenulls=True).over(rows.rowsBetween(W.unboundedPreceding, 0)) for level in range(levels)]
    out = out.withColumn("steps", F.array(*steps)).select(
        *nodes.columns, "block", F.array_compact("steps").alias("proof"), F.col(f"d{levels}").alias("above"))
    out = land(out, scratch_path(spark, "manifest-levels"))
    tops = out.where(F.col("above").isNotNull()).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / width).alias("size"), F.col("above").alias("digest"))
    if tops.where("size > 1").isEmpty():
        upper = tops.select("tree", F.col("place").alias("block"), F.col("digest").alias("top"), F.array().cast(f"array<{STEP}>").alias("more"))
    else:
        upper = _climb(tops, fanout).select("tree", F.col("place").alias("block"), "top", F.col("proof").alias("more"))
    return out.drop("above").join(upper, ["tree", "block"]).withColumn("proof", F.concat("proof", "more")).drop("block", "more")


def build_manifest(rows: DataFrame, group: str, order: str, fanout: int = 2) -> DataFrame:
    """``rows``, which hold their ``digest``, with ``subroot``, ``root`` and ``proof`` (an array of ``STEP``, from the leaf up).

    The rows of one value of the column ``group`` form a tree, null being a
    value like others, in ascending ``order``, null first, ties by digest.
    Trees go by the text of their value, null first. The last run of a level
    may be shorter, even a single node, which is hashed all the same; a tree
    of one row is its digest. Repeated rows are leaves of their own. A null
    digest counts as empty text. An empty table gives no row. Columns named
    like the added ones are replaced.
    """
    spark = rows.sparkSession
    kept = [c for c in rows.columns if c not in ("digest", "subroot", "root", "proof")]
    # A mark before the text tells an empty one from null and keeps the order.
    tree = F.coalesce(F.concat(F.lit(":"), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), tree.alias("tree"), F.col(f"`{order}`").alias("key"),
                         F.coalesce("digest", F.lit("")).alias("digest"))
    # Digests are taken in one pass over the data; what follows reads only them.
    leaves = land(leaves, scratch_path(spark, "manifest-leaves"))
    trees = land(_climb(_numbered(leaves, ["key", "digest"]), fanout), scratch_path(spark, "manifest-trees"))
    tops = trees.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("digest"))
    root = land(_climb(_numbered(tops, ["key"]), fanout).select(F.col("key").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("more")),
                scratch_path(spark, "manifest-root"))
    return trees.join(root, "tree").select(
        "row.*", "digest", F.col("top").alias("subroot"), "root", F.concat("proof", "more").alias("proof"))
