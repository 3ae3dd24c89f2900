"""Readers of the landed tables: listings, support, column roles, cleaning steps.

Every reader takes the folder that holds the tables as ``<name>.parquet`` and
returns a lazy DataFrame, so filters and projections of later operators reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import config
from tasador.functions.columns import nans_to_nulls


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_listings(spark: SparkSession, data_dir: str, nan_as_null: bool = True) -> DataFrame:
    """Raw listings with ``row_id`` (input order) and the 25 export columns.

    NaN surfaces or prices are read as missing values unless ``nan_as_null`` is off.
    """
    df = read_table(spark, data_dir, "listings").select("row_id", *config.RAW_COLUMNS)
    return nans_to_nulls(df, config.NUMERIC_COLUMNS) if nan_as_null else df


def read_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second listing source, keeping the identifier, area and price, typed as doubles."""
    df = read_table(spark, data_dir, "support")
    return nans_to_nulls(
        df.select(
            F.col("support_id").cast("bigint"),
            F.col("area").cast("double"),
            F.col("price").cast("double"),
        )
    )


def read_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "column_roles")


def read_cleaning_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cleaning_steps")
