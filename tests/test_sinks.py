import glob
import os
import tempfile

from tasador.plans import jobs, reports


def test_summary_document_round_trip(spark, sf001):
    out = tempfile.mkdtemp(prefix="summary-", dir="/tmp") + "/doc"
    doc = reports.write_summary_document(spark, sf001, out)
    row = doc.first()
    assert row["cleaning"]["totals"]["initial"] == 10000
    audit = row["cleaning"]["audit"]["rows"]
    assert [r["step"] for r in audit] == list(range(14))
    assert len(row["exploration"]["cities"]["rows"]) <= 8
    assert {r["price_status"] for r in row["valuation"]["statuses"]["rows"]} == {
        "Por debajo del valor estimado", "Por encima del valor estimado", "Cerca del valor estimado"
    }
    assert len(row["segmentation"]["select_k"]["rows"]) == 7


def test_market_statistics_run_sections(spark, sf001):
    row = reports.market_statistics_run(spark, sf001).first()
    assert row["quality"]["overview"]["rows"] == 10000
    assert len(row["quality"]["rules"]["rows"]) == 12
    assert row["exploration"]["active"]["listings"] == jobs.clean_listings(spark, sf001).count()


def test_results_follow_changed_tables(spark, tmp_path, sf001):
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    for part in ("cleaning_steps", "support"):
        spark.read.parquet(f"{sf001}/{part}.parquet").write.parquet(f"{tmp_path}/{part}.parquet")
    listings.write.parquet(f"{tmp_path}/listings.parquet")
    first = jobs.clean_listings(spark, str(tmp_path)).count()
    assert jobs.clean_listings(spark, str(tmp_path)).count() == first > 0
    listings.where("row_id % 2 = 0").write.mode("overwrite").parquet(f"{tmp_path}/listings.parquet")
    assert 0 < jobs.clean_listings(spark, str(tmp_path)).count() < first
