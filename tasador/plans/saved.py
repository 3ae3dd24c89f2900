"""Tables and stream progress that outlast a session.

They lie under ``saved`` in the shared work folder, one folder per input
folder. A table gets a new version when its input files change; older versions
stay, so their readers are not disturbed, and while nothing changes the newest
version is returned as it is.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tasador.plans.memo import folder_state, once
from tasador.session import land, work_dir
from tasador.sources.tables import table_path

#: Raise this when a change of the code alters what saved tables hold.
CONTENT = 2


def _digest(*values) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def saved_folder(spark: SparkSession, data_dir: str, name: str) -> str:
    """The lasting folder of one table or stream made from ``data_dir``, beside the folders of single sessions."""
    shared = work_dir(spark).rstrip("/").rsplit("/", 1)[0]
    return f"{shared}/saved/{_digest(data_dir.rstrip('/'))}/{name}"


def stream_folder(spark: SparkSession, data_dir: str, table: str, name: str) -> str:
    """The lasting folder of a stream over ``table``, with its progress.

    A table that is a folder grows by files, so it keeps one folder. A table
    that is a single file is another table once that file changes.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    state = "" if status.isDirectory() else (status.getLen(), status.getModificationTime())
    return f"{saved_folder(spark, data_dir, name)}/{_digest(state, CONTENT)}"


def table_state(spark: SparkSession, data_dir: str, table: str) -> str:
    """A short name for the present content of one input table, which changes with its files."""
    path = table_path(data_dir, table)
    return _digest([f for f in folder_state(spark, data_dir)[2] if path.split("/")[-1] in f[0].split("/")], CONTENT)


def newest_version(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest completely written version under ``folder``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    done = spark._jvm.org.apache.hadoop.fs.Path(folder + "/*/_SUCCESS")
    return max((f.getPath().getParent().toString() for f in fs.globStatus(done)), default=None)


def saved_path(spark: SparkSession, data_dir: str, name: str, write: Callable[[str], None]) -> str:
    """Path of what is saved for the present input files; ``write`` fills a new one only if they changed since the newest version."""
    inputs = folder_state(spark, data_dir)

    def path() -> str:
        folder, state = saved_folder(spark, data_dir, name), _digest(inputs[1:], CONTENT)
        newest = newest_version(spark, folder)
        if newest is None or not newest.endswith(state):
            newest = f"{folder}/{time.time_ns()}-{state}"
            write(newest)
        return newest

    return once(("saved", name, inputs), path)


def saved_table(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The saved table for the present input files; built and written only if they changed since its newest version."""
    return spark.read.parquet(saved_path(spark, data_dir, name, lambda path: land(build(), path)))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Mark a folder that Spark wrote in several steps as completely written."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(done).close()
