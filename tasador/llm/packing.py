"""Packing of documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut into full sequences and one shorter
first piece. Pieces are then placed by best fit, longest first: each goes into
the sequence with the smallest gap that still holds it.

Pieces of one length are interchangeable, and so are sequences with the same
gap. A step therefore matches a whole class of pieces with the successor among
the gap classes; where pieces compete, their rank decides, gaps are updated,
and the sweep goes on. These sweeps need only the number of pieces per length,
which is at most one number per token of a sequence. All that grows with the
corpus, encoding, ranking and placing, is spread over the cluster.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tasador.llm import text_arrays as ta
from tasador.llm.token_ids import Encoder, checksums
from tasador.session import land, scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _pieces(tokenizer: str, end_id: int, capacity: int):
    def run(batches):
        encoder, part = Encoder(tokenizer), TaskContext.get().partitionId()
        ranks = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for rows in ta.slices(batch):
                ids, offsets = encoder.encode(rows.column("text"), end_id)
                sizes = np.diff(offsets)
                counts = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), counts)
                piece = ta.spread(np.zeros(len(sizes), np.int64), counts)
                first = sizes - (counts - 1) * capacity
                start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
                length = np.where(piece == 0, first[doc], capacity)
                # The rank of a piece among those of its length in this task.
                order = np.argsort(length, kind="stable")
                seen = np.bincount(length, minlength=capacity + 1)
                rank = np.empty(len(length), np.int64)
                rank[order] = ta.spread(ranks, seen)
                ranks += seen
                at = offsets[doc] + start
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(start), "length": pa.array(length), "ids_crc32": checksums(ids, at, at + length),
                    "part": pa.array(np.full(len(doc), part, np.int32)), "rank": pa.array(rank),
                })

    return run


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Rows of (length, rank, sequence, offset): pieces of a length from this rank on fill one sequence each from this one on."""
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    placed, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left, gap = 0, counts[length], length
        while left:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap > capacity:
                new = -(-left // (capacity // length))
                gaps[capacity].append((sequences, new))
                sequences, gap = sequences + new, capacity
            first, n = gaps[gap].pop()
            used = min(n, left)
            if used < n:
                gaps[gap].append((first + used, n - used))
            placed.append((length, rank, first, capacity - gap))
            rank, left = rank + used, left - used
            gaps[gap - length].append((first, used))
            gap = max(length, gap - length) if gap - length >= length else gap
    return np.array(placed, np.int64).reshape(-1, 4)


def _place(plan: np.ndarray):
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]

    def run(batches):
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            at = np.searchsorted(keys, (length << 48) + rank, "right") - 1
            yield pa.record_batch({
                **{c: batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")},
                "sequence_id": pa.array(plan[at, 2] + rank - plan[at, 1]), "offset": pa.array(plan[at, 3])})

    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.

    Each text is encoded with a tokenizer file and followed by ``end_id``; a
    null text is empty. ``start`` is the piece's place in its document and
    ``offset`` that in its sequence, which has no gaps before its end. Every
    row of ``docs`` (doc_id, text) is packed, repeated ones too.
    """
    pieces = land(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pieces(tokenizer, end_id, capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long"),
        scratch_path(docs.sparkSession, "pieces"))
    by_part = pieces.groupBy("length", "part").count()
    counts = {r[0]: r[1] for r in by_part.groupBy("length").agg(F.sum("count")).collect()}
    before = by_part.select("length", "part", (
        F.sum("count").over(W.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "rank").mapInArrow(
        _place(best_fit(counts, capacity)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
