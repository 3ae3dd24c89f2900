"""Search for benchmark items inside documents.

An item leaks into a document that holds at least ``percent`` of its distinct
five-word shingles. Each item is represented by its smallest shingle hashes (a
bottom-k MinHash sketch), one more than the item may lack, so a document that
holds the item shares at least one of them. Shingles that many items share,
such as a common opening sentence, come last in that order: a document that
holds only those is no candidate. One upper bound serves items of all
sizes: no document shingle above the highest sketch hash needs to be looked up.
Candidates are verified on the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.llm.text_columns import words

SHINGLE = 5
#: Up to so many sketch hashes go to every executor (about 16 MB); beyond, the lookup is a shuffled join.
BROADCAST_HASHES = 500_000


def _folded(text: Column) -> Column:
    return words(F.lower(text))


def _positions(w: Column) -> Column:
    n = F.size(w) - (SHINGLE - 1)
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _hashes(w: str) -> Column:
    """Hashes of all shingles; those that would run past the end are left out."""
    every = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, SHINGLE)]))
    return F.slice(every, 1, F.greatest(F.size(w) - (SHINGLE - 1), F.lit(0)))


def _shingles(w: str) -> Column:
    return F.array_distinct(F.transform(_positions(F.col(w)), lambda i: F.array_join(F.slice(w, i + 1, SHINGLE), " ")))


def item_sketches(items: DataFrame, percent: int = 80) -> DataFrame:
    """(item_id, partition, hash): the smallest hashes of each item, one more than it may lack of its shingles.

    Hashes that eight or more items hold rank behind rarer ones.
    """
    hashed = items.select("item_id", _folded(F.col("text")).alias("w")).select("item_id", F.array_distinct(_hashes("w")).alias("h")).distinct()
    single = hashed.select("item_id", F.size("h").alias("size"), F.xxhash64("h").alias("sketch"), F.explode("h").alias("hash"))
    common = single.groupBy("hash").count().where("count >= 8").select("hash", F.floor(F.log2("count") / 3).alias("commonness"))
    rank = F.row_number().over(Window.partitionBy("item_id", "sketch").orderBy("commonness", "hash"))
    return (single.join(common, "hash", "left").fillna(0, ["commonness"]).withColumn("rank", rank)
            .where(F.col("rank") <= F.floor(F.col("size") * (100 - percent) / 100) + 1)
            .select("item_id", F.floor(F.log2("size")).cast("int").alias("partition"), "hash"))


def find_candidates(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, item_id): documents that share a sketch hash with an item; no leak is missing."""
    sketches = item_sketches(items, percent)
    bounds = sketches.groupBy("partition").agg(F.max("hash").alias("bound"), F.count("*").alias("n")).collect()
    highest = max((r["bound"] for r in bounds), default=-(1 << 63))
    lookup = sketches.select("hash", "item_id").distinct()
    if sum(r["n"] for r in bounds) <= BROADCAST_HASHES:
        lookup = F.broadcast(lookup)
    low = F.filter("h", lambda x: x <= F.lit(highest))
    return (docs.select("doc_id", _folded(F.col("text")).alias("w")).select("doc_id", _hashes("w").alias("h"))
            .select("doc_id", F.explode(low).alias("hash")).join(lookup, "hash").select("doc_id", "item_id").distinct())


def find_leaks(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, containment) for every document that holds at least ``percent`` of an item's shingles.

    Case is ignored. Items under five words have no shingle and leak nowhere;
    null texts and ids match nothing. Rows that repeat a doc_id or item_id
    count as one, with the highest containment.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    items = items.select("item_id", "text").where("item_id is not null and text is not null")
    candidates = find_candidates(docs, items, percent)
    whole = items.select("item_id", _folded(F.col("text")).alias("w")).select("item_id", _shingles("w").alias("item"))
    # A document is taken apart once, whatever the number of its candidates.
    by_doc = candidates.join(whole, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item")).alias("found"))
    shared = docs.join(by_doc, "doc_id").select("doc_id", "found", _folded(F.col("text")).alias("w")).select(
        "doc_id", "found", _shingles("w").alias("s")).select("doc_id", F.explode(F.transform("found", lambda x: F.struct(
            x["item_id"].alias("item_id"), (F.size(F.array_intersect(x["item"], "s")) / F.size(x["item"])).alias("c")))).alias("x"))
    return (shared.where(F.col("x.c") >= percent / 100).groupBy("doc_id", F.col("x.item_id").alias("item_id"))
            .agg(F.max("x.c").alias("containment")))


def drop_leaks(docs: DataFrame, items: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    return docs.join(find_leaks(docs, items, percent).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
