"""Once-per-session results shared by jobs that may run in concurrent threads."""

from __future__ import annotations

import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

_VALUES: dict[tuple, Any] = {}
_LOCKS: dict[tuple, threading.Lock] = {}
_GUARD = threading.Lock()


def once(key: tuple, build: Callable[[], Any]) -> Any:
    """Return the value stored under ``key``, building it once even if several threads ask at once."""
    with _GUARD:
        if key in _VALUES:
            return _VALUES[key]
        lock = _LOCKS.setdefault(key, threading.Lock())
    with lock:
        if key not in _VALUES:
            value = build()
            with _GUARD:
                _VALUES[key] = value
        return _VALUES[key]


def folder_state(spark: SparkSession, data_dir: str) -> tuple:
    """Session, folder, and size and time of its tables' files: a key under which results stay valid while no file changes."""
    path = spark._jvm.org.apache.hadoop.fs.Path(data_dir.rstrip("/"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = []
    for table in fs.listStatus(path):
        for f in fs.listStatus(table.getPath()) if table.isDirectory() else [table]:
            files.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return spark.sparkContext.applicationId, str(path), tuple(sorted(files))
