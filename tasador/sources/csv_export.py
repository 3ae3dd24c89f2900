"""Reader of raw listing exports delivered as CSV files, and their landing as Parquet.

Export files carry free text with line breaks, commas and doubled quotes, so
they are read with ``multiLine`` (one task per file, not split). Every field
is read as text and matched by the header of its own file, since files differ
in the order of their columns; null tokens are normalised and numeric columns cast with ``try_cast`` so junk
becomes null instead of failing the job. ``row_id`` keeps the input order: files
in name order, records in file order. Landing the result as Parquet restores
parallel, column-pruned reads for every later job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tasador import config
from tasador.sources.drops import header_problem

# Text that means "missing" in an export: empty, NA and nan spellings.
NULL_TOKENS = ["", "NA", "N/A", "NaN", "nan", "NULL", "null"]


def read_export_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw listings from CSV export files at ``path`` (a file, folder or glob), typed, with ``row_id``.

    A file whose header lacks or repeats a listing column fails the job.
    """
    places = [f"_{i}" for i in range(len(config.RAW_COLUMNS))]
    raw = (
        spark.read.schema(StructType([StructField(c, StringType(), True) for c in places]))
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    # Position inside each file, then file order: a per-file window keeps the sort local to the file.
    located = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.monotonically_increasing_id().alias("_pos"),
        F.array(*places).alias("_fields"),
    )
    in_file = Window.partitionBy("_file").orderBy("_pos")
    names = F.transform(F.first("_fields").over(in_file), lambda x: F.replace(x, F.lit("\ufeff"), F.lit("")))
    ranked = located.withColumn("_header", names).withColumn("_n", F.row_number().over(in_file) - 1).where("_n > 0")
    problem = header_problem(F.col("_header"))
    ranked = ranked.withColumn("_header", F.when(problem.isNull(), F.col("_header")).otherwise(
        F.raise_error(F.concat("_file", F.lit(": "), problem)).cast("array<string>")))
    by_name = F.map_from_arrays("_header", "_fields")
    cols = []
    for c in config.RAW_COLUMNS:
        value = F.element_at(by_name, F.lit(c))
        value = F.when(~value.isin(NULL_TOKENS), value)
        cols.append((value.try_cast("double") if c in config.NUMERIC_COLUMNS else value).alias(c))
    # One row per file; the join strategy is left to adaptive execution, which broadcasts it when small.
    files = located.select("_file").distinct().withColumn("_f", F.dense_rank().over(Window.orderBy("_file")))
    with_file = ranked.join(files, "_file")
    row_id = (F.col("_f").cast("bigint") * F.lit(1 << 32) + F.col("_n")).alias("row_id")
    return with_file.select(row_id, *cols)


def land_export(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Read CSV exports and land them as a Parquet listings table; returns the landed table."""
    read_export_csv(spark, csv_path).write.mode("error").parquet(table_path)
    return spark.read.parquet(table_path)
