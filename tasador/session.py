"""Session helpers: the shared work folder, lineage cuts and table landing.

Intermediate tables go to the folder the cluster names in
``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder, so tests run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "tasador", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for tests and single-node runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and landed tables.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir``. A local
    session with neither gets a fresh temporary folder; a cluster session must
    name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tasador-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared work folder and drop its lineage.

    A reliable checkpoint survives the loss of executors, unlike a local one.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def dealt_out(df: DataFrame) -> DataFrame:
    """``df`` for joins that spread it over the tasks by key instead of sending all of it through the driver to each task.

    Spark goes by the compressed size, at which a table of many narrow rows looks small enough to send.
    """
    return df.hint("merge")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work folder for one run's table."""
    base = work_dir(spark).rstrip("/")
    return f"{base}/tables/{name}-{uuid.uuid4().hex[:12]}"


def land(df: DataFrame, path: str, mode: str = "error", options: dict[str, int] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, with ``options`` of the format, and return the table read back."""
    df.write.mode(mode).options(**(options or {})).parquet(path)
    return df.sparkSession.read.parquet(path)
