import os
import shutil

import pytest

from tasador.plans import jobs
from tasador.plans.saved import newest_version, saved_folder
from tasador.sources.tables import read_table
from tasador.streaming import drops as streams

JOBS = [
    jobs.clean_listings, jobs.read_listing_csv, jobs.upsert_listing_state, jobs.clean_current_state,
    jobs.ingest_listing_drops, jobs.streaming_rule_violations, jobs.streaming_null_profile,
]


@pytest.fixture
def tables(data_root, tmp_path):
    return shutil.copytree(os.path.join(data_root, "sf0.001"), tmp_path / "tables", copy_function=shutil.copyfile)


def _rows(df):
    return sorted(map(repr, df.collect()))


def _tables_of(folder):
    return {root for root, _, files in os.walk(folder) if "_SUCCESS" in files}


def test_second_call_changes_nothing(spark, tables):
    first = [_rows(job(spark, str(tables))) for job in JOBS]
    folder = os.path.dirname(saved_folder(spark, str(tables), "any")).removeprefix("file:")
    before = _tables_of(folder)
    names = {os.path.relpath(path, folder).split(os.sep)[0] for path in before}
    assert {"clean_listings", "cleaning_audit", "listing_state", "clean_current", "clean_current_audit"} <= names
    assert [_rows(job(spark, str(tables))) for job in JOBS] == first
    assert _tables_of(folder) == before


def test_changed_listings_give_a_new_version(spark, tables):
    folder = saved_folder(spark, str(tables), "clean_listings")
    old = jobs.clean_listings(spark, str(tables))
    n, version = old.count(), newest_version(spark, folder)
    gone = old.first()["row_id"]
    listings = read_table(spark, str(tables), "listings").toPandas()
    listings[listings.row_id != gone].to_parquet(tables / "listings.parquet", index=False)
    new = jobs.clean_listings(spark, str(tables))
    assert gone not in {r.row_id for r in new.select("row_id").collect()}
    assert newest_version(spark, folder) > version
    assert old.count() == n


def test_counters_resume_without_double_counting(spark, data_root, tmp_path):
    deliveries = read_table(spark, os.path.join(data_root, "sf0.01"), "listing_drops").orderBy("arrived_at").toPandas()
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    half = len(deliveries) // 2

    def counts():
        return streams.run_counters(streams.drops_from_table(spark, source + "/*"), streams.null_counters(), out).first()["_rows"]

    def deliver(rows, name):
        spark.createDataFrame(rows, streams.DROP_SCHEMA).coalesce(1).write.parquet(f"{source}/{name}")

    deliver(deliveries[:half], "a")
    first = counts()
    assert counts() == first
    deliver(deliveries[half - 1:], "b")  # one file comes again
    assert first < counts() == jobs.read_listing_csv(spark, os.path.join(data_root, "sf0.01")).count()
