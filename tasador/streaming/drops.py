"""Structured Streaming over delivered export files.

Sources: a folder (or glob) where whole CSV files land, read with
``wholetext``, or a table of deliveries (file_name, arrived_at, content)
landed as Parquet files. Both give a stream of whole files.

Ingest (``ingest_drops``) runs ``foreachBatch``: within a micro-batch a file
name counts once (earliest arrival), names ingested by earlier epochs are
skipped, records are parsed and split into landed and quarantined rows. Every
output of epoch N is written to its own ``epoch=N`` folder with overwrite, and
the registry of ingested names is read only from epochs before N, so a
micro-batch replayed after a failure rewrites the same rows: no loss, no
repeats. The checkpoint folder records which files each epoch covers.

An ingest can pass each epoch's new records on, to value new listings or to
keep the listing state; what follows is written per epoch in the same way.

Running counters (``FileCounters``) keep one small row per delivered file. A
file name counts by its earliest delivery, so one that arrived earlier but is
seen later replaces the other, and totals do not depend on the order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tasador import config
from tasador.sources import drops as D

DROP_SCHEMA = "drop_id BIGINT, file_name STRING, arrived_at TIMESTAMP, content STRING"


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file, so a file stream source can watch a single file."""
    return path[:-1] + f"[{path[-1]}]"


def drops_from_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of deliveries landed as Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(DROP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def drops_from_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of whole CSV files landing in ``folder``: name, modification time and text."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(folder)
    return stream.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("content"),
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class DropIngest:
    """Idempotent micro-batch writer of landed records, quarantine and the file registry.

    ``then`` is called with the records that an epoch landed and the epoch's number; repeating a call must change nothing.
    """

    def __init__(self, out_dir: str, then: Callable[[DataFrame, int], None] | None = None):
        base = out_dir.rstrip("/")
        self.then = then
        self.landed = f"{base}/landed"
        self.quarantine = f"{base}/quarantine"
        self.registry = f"{base}/registry"

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        firsts = D.first_deliveries(batch)
        seen = _read_or_none(spark, self.registry)
        if seen is not None:
            # Only names from earlier epochs: a replay of this epoch sees the same registry.
            earlier = seen.where(F.col("epoch") < epoch_id).select("file_name")
            firsts = firsts.join(earlier, "file_name", "left_anti")
        firsts = firsts.cache()
        good, bad = D.parse_deliveries(firsts)
        suffix = f"epoch={epoch_id}"
        good.write.mode("overwrite").parquet(f"{self.landed}/{suffix}")
        bad.write.mode("overwrite").parquet(f"{self.quarantine}/{suffix}")
        if self.then:
            self.then(spark.read.parquet(f"{self.landed}/{suffix}"), epoch_id)
        firsts.select("file_name", "arrived_at").write.mode("overwrite").parquet(f"{self.registry}/{suffix}")
        firsts.unpersist()

    def landed_table(self, spark: SparkSession) -> DataFrame:
        df = _read_or_none(spark, self.landed)
        if df is None:
            return spark.createDataFrame([], typed_schema())
        return df.drop("epoch").select(*D.PARSED_COLUMNS)

    def quarantine_table(self, spark: SparkSession) -> DataFrame:
        df = _read_or_none(spark, self.quarantine)
        if df is None:
            return spark.createDataFrame([], "file_name STRING, record BIGINT, arrived_at TIMESTAMP, raw_record STRING, reason STRING")
        return df.drop("epoch")


def append_epochs(path: str, derive: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Append what ``derive`` makes of each epoch's records to a table at ``path``; a replayed epoch replaces its rows."""
    return lambda records, epoch_id: derive(records).write.mode("overwrite").parquet(f"{path}/epoch={epoch_id}")


def typed_schema() -> str:
    cols = ["file_name STRING", "record BIGINT", "arrived_at TIMESTAMP"]
    for c in config.RAW_COLUMNS:
        cols.append(f"{c} {'DOUBLE' if c in config.NUMERIC_COLUMNS else 'STRING'}")
    return ", ".join(cols)


def ingest_drops(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                 then: Callable[[DataFrame, int], None] | None = None) -> tuple[StreamingQuery, DropIngest]:
    """Start the ingest of a delivery stream; with ``available_now`` it stops when caught up."""
    sink = DropIngest(out_dir, then)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), sink


def null_counters() -> list[Column]:
    """The number of records and of nulls per listing column."""
    return [F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in config.RAW_COLUMNS]]


class FileCounters:
    """Micro-batch writer of counters per delivered file, and their totals."""

    def __init__(self, out_dir: str, counters: list[Column]):
        self.path = f"{out_dir.rstrip('/')}/file_counts"
        self.counters = counters

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        place = F.struct("arrived_at", *[c for c in ("drop_id",) if c in batch.columns])
        files = batch.groupBy("file_name").agg(F.min(place).alias("delivery"))
        good, _ = D.parse_deliveries(batch)
        # Files without a good record keep a row, since they can be the earliest of their name.
        counts = files.join(good.groupBy("file_name").agg(*self.counters), "file_name", "left")
        counts.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch_id}")

    def totals(self, spark: SparkSession) -> DataFrame:
        """One row: each counter summed over all file names, 0 before the first delivery."""
        counts = spark.read.parquet(self.path)
        names = [c for c in counts.columns if c not in ("file_name", "delivery", "epoch")]
        earliest = counts.groupBy("file_name").agg(F.min_by(F.struct(*names), F.col("delivery")).alias("first"))
        return earliest.select("first.*").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names])


def run_counters(stream: DataFrame, counters: list[Column], out_dir: str) -> DataFrame:
    """Count the records of a delivery stream until it is caught up, from where the last run stopped; returns the totals."""
    sink = FileCounters(out_dir, counters)
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink.totals(stream.sparkSession)


def null_counts_as_rows(counts: DataFrame) -> DataFrame:
    """Reshape per-column null counters into (column_name, nulls, null_pct)."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("nulls")) for c in config.RAW_COLUMNS]
    )
    return counts.select("_rows", F.inline(entries)).select(
        "column_name", "nulls", F.bround(F.try_divide(F.col("nulls") * 100.0, F.col("_rows")), 2).alias("null_pct")
    )
