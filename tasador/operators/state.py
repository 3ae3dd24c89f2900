"""Current state of every listing: the export rows merged with delivered records.

Versions of a listing are its export rows (in row_id order) followed by its
delivered records (in arrival, file and record order). The latest version
wins as a whole record. The merge is one grouped aggregation keyed by id with
``max_by`` over a version-order struct, so partial aggregation absorbs ids
with many versions before the shuffle. What it returns can be merged again
with newer versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador import config
from tasador.operators.cleaning import CleaningRun, run_cleaning

STATE_COLUMNS = [
    "id", "start_date", "end_date", "lat", "lon", "l1", "l2", "l3", "l4", "rooms", "bedrooms", "bathrooms",
    "surface_total", "surface_covered", "price", "currency", "price_period", "property_type", "operation_type",
]

CURRENT_CLEAN_COLUMNS = [
    "id", "is_active", "days_listed", "area", "price_m", "price_per_m2", "is_house", "city", "zone",
    "bedrooms", "bathrooms",
]


def export_versions(listings: DataFrame) -> DataFrame:
    """Each exported row with its place in the order of versions."""
    return listings.where(F.col("id").isNotNull()).select(
        *config.RAW_COLUMNS,
        F.struct(
            F.lit(0).alias("src"), F.col("row_id").alias("row_id"),
            F.lit(None).cast("timestamp").alias("arrived_at"), F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("bigint").alias("record"),
        ).alias("version"),
    )


def delivered_versions(records: DataFrame) -> DataFrame:
    """Each delivered record with its place in the order of versions, after all exported rows."""
    return records.where(F.col("id").isNotNull()).select(
        *config.RAW_COLUMNS,
        F.struct(
            F.lit(1).alias("src"), F.lit(None).cast("bigint").alias("row_id"),
            F.col("arrived_at").cast("timestamp").alias("arrived_at"), F.col("file_name"),
            F.col("record").cast("bigint").alias("record"),
        ).alias("version"),
    )


def as_states(versions: DataFrame) -> DataFrame:
    """Each version as the state of a listing that has no other."""
    return versions.select(
        *STATE_COLUMNS, F.col("version").alias("last_version"), F.col("version").alias("first_version"), F.lit(1).cast("bigint").alias("versions"))


def latest_states(states: DataFrame) -> DataFrame:
    """One row per id from any states of it: the latest version's values, first and last version and the number of versions."""
    return states.groupBy("id").agg(
        F.max_by(F.struct(*[c for c in STATE_COLUMNS if c != "id"]), F.col("last_version")).alias("_last"),
        F.max("last_version").alias("last_version"), F.min("first_version").alias("first_version"), F.sum("versions").alias("versions"),
    ).select("id", "_last.*", "last_version", "first_version", "versions")


def with_source(states: DataFrame) -> DataFrame:
    """``states`` with ``source``: whether the latest version was exported or delivered."""
    return states.withColumn("source", F.when(F.col("last_version.src") == 0, "export").otherwise("drop"))


def price_changes(listings: DataFrame, records: DataFrame) -> DataFrame:
    """Every change of a listing's asking price from one version to the next, numbered per id.

    Versions without a price are passed over. A new currency or price period
    is no price change, nor is a version that repeats the price before it. An
    id's versions pass through one task in order, as a stream of few columns.
    """
    versions = export_versions(listings).unionByName(delivered_versions(records)).select("id", "version", "price", "currency", "price_period")
    by_version = Window.partitionBy("id").orderBy("version")
    terms = F.struct("price", "currency", "price_period")
    changed = (
        versions.where(F.col("price").isNotNull() & ~F.isnan("price")).withColumn("old", F.lag(terms).over(by_version))
        .where((F.col("old.price") != F.col("price")) & F.col("old.currency").eqNullSafe(F.col("currency"))
               & F.col("old.price_period").eqNullSafe(F.col("price_period")))
    )
    difference = F.lit(100.0) * (F.col("price") - F.col("old.price"))
    return changed.select(
        "id", F.row_number().over(by_version).cast("bigint").alias("change_no"),
        F.col("old.price").alias("old_price"), F.col("price").alias("new_price"),
        F.try_divide(difference, F.col("old.price")).alias("change_pct"),
        F.when(F.col("version.src") == 0, "export").otherwise("drop").alias("source"), F.col("version.arrived_at").alias("known_at"),
    )


def clean_current_state(state: DataFrame, materialize, land_clean=None) -> CleaningRun:
    """The thirteen cleaning rules over the current state, ordered by each id's first version."""
    return run_cleaning(
        state, materialize, land_clean=land_clean, order="first_version", columns=CURRENT_CLEAN_COLUMNS
    )
