"""The cleaning path as a job: raw listings in, landed clean table and audit counts out.

A run is kept per session and input folder, so the reports, models and
segments of one session share a single clean table instead of re-running the
thirteen rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tasador.operators.audit import cleaning_audit
from tasador.plans.memo import folder_state, once
from tasador.operators.cleaning import CleaningRun, run_cleaning
from tasador.plans.saved import saved_table
from tasador.session import cut_lineage
from tasador.sources.tables import read_cleaning_steps, read_listings


def clean_run(spark: SparkSession, data_dir: str, approximate: bool = False) -> CleaningRun:
    """Clean the listings of ``data_dir`` once per session; the clean table is saved beyond it."""
    key = ("clean", folder_state(spark, data_dir), approximate)

    def build() -> CleaningRun:
        raw = read_listings(spark, data_dir, nan_as_null=False)
        name = "clean_listings_approx" if approximate else "clean_listings"
        return run_cleaning(
            raw, cut_lineage, approximate=approximate, land_clean=lambda df: saved_table(spark, data_dir, name, lambda: df)
        )

    return once(key, build)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of home sales for ``data_dir``."""
    return clean_run(spark, data_dir).clean


def audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning audit for ``data_dir``: one row per ordered rule."""
    run = clean_run(spark, data_dir)
    return cleaning_audit(spark, read_cleaning_steps(spark, data_dir), run.rows_left)
