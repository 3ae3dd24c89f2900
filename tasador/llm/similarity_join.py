"""Exact set-similarity join of documents on their word n-grams, joined into groups of linked documents.

Two documents link when the Jaccard similarity of their sets of distinct
n-grams reaches ``percent``. Candidates come from a size-aware join:

* *Light* sets can differ from a partner by one n-gram at most. A set names
  itself and all its subsets that lack one n-gram; linked sets share a name.
* *Heavy* sets are cut by hash range into more parts than linked sets can
  differ in, so linked sets agree on whole parts. Each part is the key of an
  inverted list. A part with a single n-gram would list all documents that
  share a licence line; it is left out where others are sure to agree.
* The boundary lies where naming subsets costs more keys than ``SUBSET_COST``.

Documents that share a key fall into one candidate group. Groups are compared
in blocks of bounded size, first by digests of 64 hash ranges, then exactly;
a pair that is already connected is skipped. Copies count as one set
throughout. Set and n-gram identities are 64-bit hashes.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tasador.llm import text_arrays as ta
from tasador.llm.components import connected_components
from tasador.session import cut_lineage, land, scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUBSET_COST = 20
#: Tenths by which heavy sets have more parts than they can differ in.
SPARE_PARTS = 3
#: A block of a candidate group holds about so many sets and n-grams.
BLOCK_SETS, BLOCK_GRAMS = 4000, 2_000_000
ZONES = "array<struct<zone:int,blocks:int>>"
DIGESTS = 64


def most_different(size: int, percent: int) -> int:
    """In how many n-grams a linked pair can differ when the smaller set has ``size``."""
    return (100 - percent) * size // percent


def light_limit(percent: int) -> int:
    """The largest size at which sets differ by one n-gram at most and have few enough subsets."""
    size = 0
    while size < SUBSET_COST and most_different(size + 1, percent) <= 1:
        size += 1
    return size


def size_classes(largest: int, percent: int) -> np.ndarray:
    """First size of each class of heavy sets; linked sets are in the same or in neighbouring classes."""
    firsts = [light_limit(percent) + 1]
    while firsts[-1] <= largest:
        firsts.append(100 * firsts[-1] // percent + 1)
    return np.array(firsts)


def ngram_sets(texts: pa.Array, n: int):
    """Each text's sorted distinct n-gram hashes; a text with fewer words has its whole word sequence as one."""
    words = ta.find_words(texts)
    hashes = ta.word_hashes(words, fold_case=True)
    sizes = np.diff(words.first)
    starts, counts = ta.window_starts(words.first, n)
    short = (sizes > 0) & (sizes < n)
    grams = ta.window_hashes(hashes, starts, n)
    whole = ta.window_hashes(hashes, words.first[:-1][short], sizes[short])
    ends = np.cumsum(counts)
    k = 0
    for i, end in enumerate(ends):
        if short[i]:
            yield whole[k : k + 1]
            k += 1
        else:
            yield np.unique(grams[end - counts[i] : end])


def _parts(grams: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums of scrambled n-grams over n equal ranges of the hash space, and the number of n-grams in each."""
    edges = np.arange(1, n, dtype=np.uint64) * np.uint64((1 << 64) // n)
    bounds = np.concatenate([[0], np.searchsorted(grams, edges), [len(grams)]])
    sums = np.zeros(len(grams) + 1, np.uint64)
    np.cumsum(ta.mix(grams), out=sums[1:])
    return np.diff(sums[bounds]), np.diff(bounds)


def _name(values, kind: int) -> np.ndarray:
    return ta.mix(np.asarray(values, np.uint64) + ta.mix(np.array([kind], np.uint64)))


def candidate_keys(grams: np.ndarray, total: np.uint64, percent: int, firsts: np.ndarray) -> np.ndarray:
    """Keys of one set such that linked sets, unless equal, share at least one."""
    size, limit, keys = len(grams), light_limit(percent), []
    if size <= limit:
        keys.append(_name([total], 1))
    if 1 < size <= limit + 1:
        keys.append(_name(total - ta.mix(grams), 1))
    if size > limit:
        own = int(np.searchsorted(firsts, size, "right")) - 1
        for k in (own, own - 1):
            if k >= 0:
                most = most_different(100 * int(firsts[k]) // percent, percent)
                n = most + most * SPARE_PARTS // 10 + 1
                sums, counts = _parts(grams, n)
                names = _name(sums + np.arange(n, dtype=np.uint64), 2 + k)
                # At least so many parts agree with any linked set; with fewer small parts, one of them is not small.
                agree = n - min(most, most_different(size, percent))
                keys.append(names[counts > 1] if (counts <= 1).sum() < agree else names)
    return np.concatenate(keys)


def _describe(n: int, percent: int):
    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            for part in ta.slices(batch):
                sizes, names, keys = [], [], []
                firsts = size_classes(1 << 31, percent)
                for grams in ngram_sets(part.column("text"), n):
                    total = ta.mix(grams).sum(dtype=np.uint64)
                    name = int(total.view(np.int64)) if len(grams) else None
                    sizes.append(len(grams))
                    names.append(name)
                    new = name is not None and name not in seen
                    seen.add(name)
                    keys.append(candidate_keys(grams, total, percent, firsts).view(np.int64) if new else None)
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                    "set_id": pa.array(names, pa.int64()), "keys": pa.array(keys, pa.list_(pa.int64()))})

    return run


def _load_sets(n: int):
    """The sorted n-grams and range digests of chosen documents; another text under the same id is passed over."""

    def run(batches):
        for batch in batches:
            for part in ta.slices(batch):
                wanted = part.column("set_id").to_pylist()
                rows, grams, digests = [], [], []
                for i, g in enumerate(ngram_sets(part.column("text"), n)):
                    if len(g) and int(ta.mix(g).sum(dtype=np.uint64).view(np.int64)) == wanted[i]:
                        rows.append(i)
                        grams.append(g.tobytes())
                        digests.append((ta.mix(_parts(g, DIGESTS)[0]) >> np.uint64(48)).astype(np.uint16).tobytes())
                out = part.select(["set_id", "n_shingles", "group", "zones"]).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*out.columns, pa.array(grams, pa.binary()), pa.array(digests, pa.binary())],
                    [*out.schema.names, "grams", "digests"])

    return run


def _link(percent: int):
    """Links that connect the similar sets of one pair of blocks, each checked exactly."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_shingles", "ascending"), ("set_id", "ascending")])
        names, sizes, block = (table[c].to_numpy() for c in ("set_id", "n_shingles", "block"))
        same = table["low"][0] == table["high"][0]
        digests = np.frombuffer(b"".join(table["digests"].to_pylist()), np.uint16).reshape(-1, DIGESTS)
        grams = [np.frombuffer(x, np.uint64) for x in table["grams"].to_pylist()]
        label = np.arange(len(names))
        u, v = [], []
        for i in range(len(names) - 1):
            end = np.searchsorted(sizes, 100 * sizes[i] // percent, "right")
            near = (digests[i + 1 : end] != digests[i]).sum(1) <= most_different(int(sizes[i]), percent)
            for j in np.flatnonzero(near) + i + 1:
                if label[i] == label[j] or names[i] == names[j] or not same and block[i] == block[j]:
                    continue
                at = np.minimum(np.searchsorted(grams[j], grams[i]), len(grams[j]) - 1)
                common = int((grams[j][at] == grams[i]).sum())
                if 100 * common >= percent * (int(sizes[i]) + int(sizes[j]) - common):
                    label[label == label[j]] = label[i]
                    u.append(names[i])
                    v.append(names[j])
        return pa.table({"u": pa.array(u, pa.int64()), "v": pa.array(v, pa.int64())})

    return run


def _with_zones(members: DataFrame, percent: int) -> DataFrame:
    """``members`` with the ``zones`` in which to compare each set, and into how many blocks each zone is cut.

    A group that fits one block is one zone. A larger one has a zone per size
    class, where the sets of that class and the next one meet.
    """
    need = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_GRAMS)).cast("int")
    firsts = F.array(*[F.lit(int(x)) for x in size_classes(1 << 31, percent)])
    own = F.size(F.filter(firsts, lambda x: x <= F.col("n_shingles")))
    zones = F.when(F.col("need") > 1, F.array(own, own - 1)).otherwise(F.array(F.lit(-1)))
    zoned = members.join(members.groupBy("group").agg(need.alias("need")), "group").withColumn("zone", F.explode(zones))
    blocks = zoned.groupBy("group", "zone").agg(need.alias("blocks"))
    return zoned.join(blocks, ["group", "zone"]).groupBy("set_id", "doc_id", "n_shingles", "group").agg(
        F.collect_list(F.struct("zone", "blocks")).alias("zones"))


def linked_groups(docs: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id reachable through links.

    A to Z count as a to z. Texts that are null or have no word have an empty
    set, which links with nothing. Rows without a doc_id get no component;
    rows that repeat a doc_id count as one document whose texts are linked.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = land(docs.mapInArrow(_describe(n, percent), "doc_id long, n_shingles long, set_id long, keys array<long>"),
                scratch_path(spark, "ngram-sets"))
    keyed = sets.where("keys is not null").select(F.explode("keys").alias("key"), "set_id")
    hubs = (keyed.withColumn("hub", F.min("set_id").over(W.partitionBy("key"))).where("hub < set_id")
            .select(F.col("hub").alias("u"), F.col("set_id").alias("v")))
    chosen = sets.where("set_id is not null").groupBy("set_id", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    members = cut_lineage(
        connected_components(hubs).select(F.col("node").alias("set_id"), F.col("component").alias("group"))
        .join(chosen, "set_id"))
    loaded = docs.join(_with_zones(members, percent), "doc_id").select("text", "set_id", "n_shingles", "group", "zones").mapInArrow(
        _load_sets(n), f"set_id long, n_shingles long, group long, zones {ZONES}, grams binary, digests binary")
    block = F.pmod(F.xxhash64("set_id"), F.col("zone.blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("zone.blocks") - 1))
    links = (loaded.withColumn("zone", F.explode("zones")).drop("zones").withColumn("block", block).withColumn("other", other)
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .groupBy("group", "zone", "low", "high").applyInArrow(_link(percent), "u long, v long"))
    # Documents that share an id or a set are connected as well: nodes are the smallest ids of sets.
    first = sets.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    a, b = (first.select(F.col("set_id").alias(c), F.col("first_id").alias(f"{c}_id")) for c in "uv")
    by_id = (sets.where("doc_id is not null").join(first, "set_id").where("doc_id != first_id")
             .select(F.col("first_id").alias("u"), F.col("doc_id").alias("v")))
    by_link = cut_lineage(links).join(a, "u").join(b, "v").select(F.col("u_id").alias("u"), F.col("v_id").alias("v"))
    groups = connected_components(by_link.union(by_id)).withColumnRenamed("node", "doc_id")
    return sets.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each linked group, that with the smallest doc_id; rows without an id stay."""
    groups = linked_groups(docs, n, percent)
    return docs.join(groups.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
