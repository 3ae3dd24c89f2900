"""Removal of passages that an earlier document already holds.

Every window of ``width`` consecutive words is identified by its Rabin-Karp
hash. A word goes if it lies in a window that also starts in a document with a
smaller id; overlapping windows merge into maximal removal intervals.

Shuffling one row per word would move more than the corpus. So each window
belongs to an *anchor*, the smallest hash of the half-width word runs inside
it: equal windows have equal anchors, and neighbours mostly share theirs.
Runs of windows with one anchor are counted as one row, and copied runs are
settled whole. Only where one anchor occurs in different surroundings are
single windows counted. No window is left out by this.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador.llm import text_arrays as ta
from tasador.session import land, scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTH = 50
_KEY = ["doc_id", "text_key"]


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """Minimum of each n neighbours, by doubling."""
    out, have = values, 1
    while have < n:
        step = min(have, n - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out


def _window_runs(width: int):
    gram = (width + 1) // 2

    def run(batches):
        for batch in batches:
            for part in ta.slices(batch):
                words = ta.find_words(part.column("text"))
                hashes = ta.word_hashes(words)
                starts, counts = ta.window_starts(words.first, width)
                if not len(starts):
                    continue
                grams = ta.window_hashes(hashes, np.arange(len(hashes) - gram + 1), gram)
                anchor = sliding_min(grams, width - gram + 1)[starts]
                row = np.repeat(np.arange(len(counts)), counts)
                new = np.ones(len(starts), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
                at = np.flatnonzero(new)
                n = np.diff(np.append(at, len(starts)))
                rows = row[at]
                yield pa.record_batch({
                    "anchor": ta.signed(anchor[at]),
                    "run": ta.signed(ta.window_hashes(hashes, starts[at], n + width - 1)),
                    "doc_id": part.column("doc_id").take(pa.array(rows)),
                    "text_key": part.column("text_key").take(pa.array(rows)),
                    "start": pa.array((starts[at] - words.first[rows]).astype(np.int32)),
                    "n": pa.array(n.astype(np.int32)),
                })

    return run


def _ranges(part: pa.RecordBatch, column: str, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word and number of windows or words of every (start, n) in a list column."""
    lists = part.column(column)
    counts = np.diff(np.frombuffer(lists.buffers()[1], np.int32)[lists.offset : lists.offset + len(lists) + 1])
    flat = lists.flatten()
    rows = np.repeat(np.arange(len(lists)), counts)
    start, n = (flat.field(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
    return rows, start + first[rows], n


def _single_windows(width: int):
    def run(batches):
        for batch in batches:
            for part in ta.slices(batch):
                words = ta.find_words(part.column("text"))
                hashes = ta.word_hashes(words)
                rows, begins, n = _ranges(part, "runs", words.first)
                wanted = np.zeros(len(hashes) + 1, bool)
                wanted[ta.spread(begins, n)] = True
                starts = np.flatnonzero(wanted)
                rows = np.searchsorted(words.first, starts, "right") - 1
                yield pa.record_batch({
                    "a": ta.signed(ta.window_hashes(hashes, starts, width)),
                    "b": ta.signed(ta.window_hashes(hashes, starts, width, 1)),
                    "doc_id": part.column("doc_id").take(pa.array(rows)),
                    "text_key": part.column("text_key").take(pa.array(rows)),
                    "start": pa.array((starts - words.first[rows]).astype(np.int32)),
                })

    return run


def _keep_words(batches):
    """Drop the words in ``cuts`` (word positions and counts) and join the rest with single blanks."""
    for batch in batches:
        for part in ta.slices(batch):
            words = ta.find_words(part.column("text"))
            total = len(words.starts)
            _, begins, n = _ranges(part, "cuts", words.first)
            depth = np.zeros(total + 1, np.int64)
            np.add.at(depth, begins, 1)
            np.add.at(depth, begins + n, -1)
            kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
            bounds = np.searchsorted(kept, words.first)
            lengths = words.ends[kept] - words.starts[kept] + 1  # with the blank after it
            lengths[bounds[1:][np.diff(bounds) > 0] - 1] -= 1
            sizes = np.concatenate([[0], np.cumsum(lengths)])
            # A kept word that is not its text's last is followed by a white-space byte, which becomes the blank.
            data = words.data.copy()
            after = words.ends[words.ends < len(data)]
            blank = np.isin(data[after], np.frombuffer(ta.SPACES, np.uint8))
            data[after[blank]] = 32
            text = data[ta.spread(words.starts[kept], lengths)]
            yield pa.record_batch({
                "doc_id": part.column("doc_id"),
                "n_words": pa.array(np.diff(words.first)),
                "n_removed": pa.array(np.diff(words.first) - np.diff(bounds)),
                "text": pa.LargeStringArray.from_buffers(part.num_rows, pa.py_buffer(sizes[bounds].astype(np.int64)),
                                                         pa.py_buffer(text)).cast(pa.string()),
            })


def repeated_ranges(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, text_key, start, n): words to remove, from rows of doc_id, text_key and text."""
    spark = docs.sparkSession
    runs = land(
        docs.where("doc_id is not null and text is not null").mapInArrow(
            _window_runs(width), "anchor long, run long, doc_id long, text_key int, start int, n int"),
        scratch_path(spark, "window-runs"))
    shared = runs.groupBy("anchor").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    runs = land(runs.join(shared.select("anchor"), "anchor"), scratch_path(spark, "shared-runs"))
    firsts = runs.groupBy("anchor", "run").agg(F.min("doc_id").alias("first_id"))
    varied = firsts.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1").select("anchor")
    runs = runs.join(firsts, ["anchor", "run"])
    copied = runs.where("doc_id > first_id").select(*_KEY, "start", (F.col("n") + (width - 1)).alias("n"))
    open_runs = runs.where("doc_id = first_id").join(varied, "anchor", "left_semi")
    by_doc = open_runs.groupBy(*_KEY).agg(F.collect_list(F.struct("start", "n")).alias("runs"))
    windows = land(
        docs.join(by_doc, _KEY).select(*_KEY, "text", "runs").mapInArrow(
            _single_windows(width), "a long, b long, doc_id long, text_key int, start int"),
        scratch_path(spark, "windows"))
    seen = windows.groupBy("a", "b").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi")
    single = windows.join(seen, ["a", "b"]).where("doc_id > lo").select(*_KEY, "start", F.lit(width).alias("n"))
    return copied.unionByName(single)


def remove_repeated_passages(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and ``text``, the kept words joined by one blank.

    Windows are judged on the input, not on what is left. A null text has no
    words. Rows without a doc_id keep all words and take none from others;
    rows that repeat a doc_id count as one document. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("text_key"), "text")
    cuts = repeated_ranges(docs, width).groupBy(*_KEY).agg(F.collect_list(F.struct("start", "n")).alias("cuts"))
    none = F.array().cast("array<struct<start:int,n:int>>")
    return (docs.join(cuts, _KEY, "left").select("doc_id", "text", F.coalesce("cuts", none).alias("cuts"))
            .mapInArrow(_keep_words, "doc_id long, n_words long, n_removed long, text string"))
