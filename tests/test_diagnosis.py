import os

import pytest
from pyspark.sql import functions as F

from tasador.operators import quality
from tasador.plans import jobs, reports
from tasador.sources.tables import read_listings


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summary_holds_the_single_reports(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    row = reports.diagnosis_summary(spark, data_dir).first()
    rows = lambda df: [tuple(r) for r in df.collect()]
    tables = {"columns": jobs.column_catalog, "nulls": jobs.null_profile, "rules": jobs.rule_violations, "preview": jobs.listing_preview}
    for name, job in tables.items():
        assert sorted(map(repr, map(tuple, row[name]["rows"]))) == sorted(map(repr, rows(job(spark, data_dir)))), name
    for name, job in {"duplicates": jobs.duplicate_counts, "area": jobs.area_coverage, "redundant": jobs.redundant_columns}.items():
        assert tuple(row[name]) == rows(job(spark, data_dir))[0], name
    assert tuple(row["overview"])[:4] == rows(jobs.dataset_overview(spark, data_dir))[0]
    assert row["text"]["with_phone"] == jobs.phone_mentions(spark, data_dir).where("has_phone").count()
    assert row["text"]["mentions_area"] == jobs.area_mentions(spark, data_dir).where("mentions_area").count()


def test_one_scan_serves_the_counting_diagnoses(spark, data_root):
    counts = quality.diagnosis_counts(read_listings(spark, os.path.join(data_root, "sf0.01")))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.split("Initial Plan")[0].count("FileScan parquet") == 1
    assert counts.select(F.col("rules._rows")).first()[0] == 10_000
