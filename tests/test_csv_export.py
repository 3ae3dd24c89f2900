import os
import tempfile

import pandas as pd
import pytest

from tasador import config
from tasador.sources.csv_export import read_export_csv
from tasador.sources.tables import read_listings


def test_export_round_trip_keeps_text_order_and_nulls(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    listings = read_listings(spark, data_dir, nan_as_null=False).orderBy("row_id").limit(400).toPandas()
    # Made-up awkward text for the test: quotes, commas and line breaks inside fields.
    listings.loc[0, "description"] = 'Con "comillas", comas\ny saltos de línea'
    listings.loc[1, "title"] = "NA"
    folder = tempfile.mkdtemp(prefix="export-", dir="/tmp")
    path = os.path.join(folder, "export.csv")
    listings[config.RAW_COLUMNS].to_csv(path, index=False, na_rep="NA")
    back = read_export_csv(spark, path).orderBy("row_id").toPandas()
    assert len(back) == len(listings)
    assert back.row_id.is_monotonic_increasing and back.row_id.is_unique
    assert back.loc[0, "description"] == 'Con "comillas", comas\ny saltos de línea'
    assert pd.isna(back.loc[1, "title"])
    for c in ["id", "l3", "price", "surface_total", "end_date"]:
        a, b = back[c], listings[c]
        same = (a == b) | (a.isna() & b.isna())
        assert same.all(), c


def test_landed_export_feeds_the_jobs(spark, data_root):
    from tasador.plans import jobs
    from tasador.sources.csv_export import land_export

    data_dir = os.path.join(data_root, "sf0.01")
    listings = read_listings(spark, data_dir, nan_as_null=False).orderBy("row_id").toPandas()
    folder = tempfile.mkdtemp(prefix="landed-", dir="/tmp")
    csv_path = os.path.join(folder, "export.csv")
    listings[config.RAW_COLUMNS].to_csv(csv_path, index=False)
    land_export(spark, csv_path, os.path.join(folder, "tables", "listings.parquet"))
    landed_dir = os.path.join(folder, "tables")
    got = jobs.dataset_overview(spark, landed_dir).first()
    want = jobs.dataset_overview(spark, data_dir).first()
    assert got == want
    assert jobs.rule_violations(spark, landed_dir).collect() == jobs.rule_violations(spark, data_dir).collect()


def test_each_file_is_read_by_its_own_header(spark, data_root, tmp_path):
    listings = read_listings(spark, os.path.join(data_root, "sf0.001"), nan_as_null=False).orderBy("row_id").limit(60).toPandas()
    listings[:30][config.RAW_COLUMNS].to_csv(tmp_path / "a.csv", index=False)
    listings[30:][config.RAW_COLUMNS[::-1]].to_csv(tmp_path / "b.csv", index=False, encoding="utf-8-sig")
    back = read_export_csv(spark, str(tmp_path)).orderBy("row_id").toPandas()
    assert list(back.id) == list(listings.id) and list(back.property_type) == list(listings.property_type)
    assert back.price.fillna(-1).tolist() == listings.price.fillna(-1).tolist()
    (tmp_path / "c.csv").write_text(",".join(["precio", *config.RAW_COLUMNS[1:]]) + "\n" + "," * 24 + "\n")
    with pytest.raises(Exception, match="header lacks id"):
        read_export_csv(spark, str(tmp_path)).collect()
