"""Token ids of a corpus in ORC files, in the order of document ids.

ORC keeps the ids as bit-packed integer runs. Stripes can be read in parallel;
row indexes and Bloom filters on ``doc_id`` let a reader skip whatever does
not hold the wanted documents. Each row knows its file's place in the order
and its offset there, so global positions follow from one small sum per file.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tasador.llm import text_arrays as ta
from tasador.llm.token_ids import Encoder, checksums

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
}

STORED = "doc_id long, part int, place long, n_tokens long, ids array<int>"


def _encode(tokenizer: str, end_id: int):
    def run(batches):
        encoder, part, place = Encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in ta.slices(batch):
                ids, offsets = encoder.encode(rows.column("text"), end_id)
                yield pa.record_batch({
                    "doc_id": rows.column("doc_id"),
                    "part": pa.array(np.full(rows.num_rows, part, np.int32)),
                    "place": pa.array(place + offsets[:-1]),
                    "n_tokens": pa.array(np.diff(offsets)),
                    "ids": pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32))),
                })
                place += len(ids)

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) with a tokenizer file, each text followed by ``end_id``, to new ORC files at ``path``.

    Rows are in ascending doc_id, null ids first; rows with the same id are in
    the order of their texts. A null text is empty. Other columns are ignored.
    """
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_encode(tokenizer, end_id), STORED)
     .write.options(**ORC_OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, part, place, n_tokens, ids) as stored; conditions on doc_id reach the files' indexes and filters."""
    return spark.read.schema(STORED).orc(path)


def _digest(batches):
    for batch in batches:
        lists = batch.column("ids")
        offsets = np.asarray(lists.offsets)
        yield pa.record_batch({
            **{c: batch.column(c) for c in ("doc_id", "part", "place", "n_tokens")},
            "ids_crc32": checksums(lists.values.to_numpy(), offsets[:-1], offsets[1:]),
        })


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each stored document; ``start`` counts the ids of all documents before it."""
    rows = read_tokens(spark, path).mapInArrow(_digest, "doc_id long, part int, place long, n_tokens long, ids_crc32 long")
    sizes = read_tokens(spark, path).groupBy("part").agg(F.max(F.col("place") + F.col("n_tokens")).alias("size"))
    # One row per file.
    before = sizes.select("part", (F.sum("size").over(W.orderBy("part")) - F.col("size")).alias("before"))
    return rows.join(before, "part").select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
