import csv
import datetime
import io
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tasador import config
from tasador.operators import quality, state
from tasador.plans import jobs
from tasador.sources import drops as D
from tasador.sources.tables import read_listings, read_table
from tasador.streaming import drops as streams

DROP_SCHEMA = "drop_id BIGINT, file_name STRING, arrived_at TIMESTAMP, content STRING"


def _row(**values):
    base = {c: "" for c in config.RAW_COLUMNS}
    base.update(values)
    return base


def _csv(rows, header=None, crlf=False, bom=False):
    header = header or config.RAW_COLUMNS
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\r\n" if crlf else "\n")
    writer.writerow(header)
    for r in rows:
        writer.writerow([r.get(c, "") for c in header])
    text = buf.getvalue()
    return ("\ufeff" + text) if bom else text


def test_split_records_handles_quotes_newlines_and_bom():
    # Made-up listing texts for the test.
    rows = [_row(id="A", description='Line one\nline "two", with comma', price="NA"),
            _row(id="B", title="Casa", price="100.5", lat="nan")]
    header, records = D.split_records(_csv(rows, crlf=True, bom=True))
    assert header == config.RAW_COLUMNS
    assert len(records) == 2
    assert records[0][0][config.RAW_COLUMNS.index("description")] == 'Line one\nline "two", with comma'


def test_parse_maps_by_header_and_types_values(spark):
    header = list(reversed(config.RAW_COLUMNS))
    rows = [_row(id="A", price="NA", lat="nan", surface_total="", rooms="tres", l1=" Colombia ", description='a "b"\nc'),
            _row(id="B", price="250000000", bedrooms="3.0")]
    content = _csv(rows, header=header) + "corrupto,fila\n"
    drops = spark.createDataFrame(
        [(1, "f1.csv", datetime.datetime(2021, 1, 1), content)], DROP_SCHEMA
    )
    good, bad = D.parse_deliveries(drops)
    got = {r.id: r for r in good.collect()}
    assert got["A"].price is None and got["A"].lat is None and got["A"].rooms is None
    assert got["A"].l1 == " Colombia " and got["A"].description == 'a "b"\nc'
    assert got["B"].price == 250000000.0 and got["B"].bedrooms == 3.0 and got["B"].record == 2
    quarantined = bad.collect()
    assert len(quarantined) == 1 and quarantined[0].record == 3 and quarantined[0].raw_record == "corrupto,fila"


def test_bad_header_quarantines_whole_file_and_redelivery_counts_once(spark):
    rows = [_row(id="A"), _row(id="B")]
    header = [c if c != "price" else "precio" for c in config.RAW_COLUMNS]
    drops = spark.createDataFrame(
        [
            (1, "bad.csv", datetime.datetime(2021, 1, 1), _csv(rows, header=header)),
            (2, "good.csv", datetime.datetime(2021, 1, 2), _csv(rows)),
            (3, "good.csv", datetime.datetime(2021, 1, 9), _csv(rows)),
        ],
        DROP_SCHEMA,
    )
    good, bad = D.parse_deliveries(drops)
    assert good.count() == 2
    assert {r.file_name for r in good.collect()} == {"good.csv"}
    assert {r.file_name for r in bad.collect()} == {"bad.csv"} and bad.count() == 2
    assert all(r.arrived_at == datetime.datetime(2021, 1, 2) for r in good.collect())


def _write_batches(spark, drops_pdf, folder, parts):
    for i, part in enumerate(parts):
        spark.createDataFrame(drops_pdf.iloc[part], DROP_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"batch_{i}")
        )


def test_ingest_resumes_without_loss_or_repeats(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    drops_pdf = read_table(spark, data_dir, "listing_drops").orderBy("arrived_at").toPandas()
    expected = jobs.read_listing_csv(spark, data_dir).toPandas()
    work = tempfile.mkdtemp(prefix="ingest-", dir="/tmp")
    source_dir, out_dir = os.path.join(work, "source"), os.path.join(work, "out")
    os.makedirs(source_dir)
    half = len(drops_pdf) // 2
    # First run sees the first half of the deliveries, the second run (same checkpoint) the rest,
    # including a repeated delivery of an already ingested file.
    _write_batches(spark, drops_pdf, source_dir, [list(range(half))])
    q, sink = streams.ingest_drops(streams.drops_from_table(spark, source_dir + "/*"), out_dir, out_dir + "/_ck")
    q.awaitTermination()
    first_count = sink.landed_table(spark).count()
    redelivery = pd.concat([drops_pdf.iloc[half:], drops_pdf.iloc[[0]]])
    spark.createDataFrame(redelivery, DROP_SCHEMA).coalesce(1).write.parquet(os.path.join(source_dir, "batch_1"))
    q, sink = streams.ingest_drops(streams.drops_from_table(spark, source_dir + "/*"), out_dir, out_dir + "/_ck")
    q.awaitTermination()
    landed = sink.landed_table(spark).toPandas()
    assert 0 < first_count < len(landed)
    key = ["file_name", "record"]
    assert not landed.duplicated(key).any()
    assert len(landed) == len(expected)
    merged = landed.merge(expected, on=key, suffixes=("", "_e"))
    assert len(merged) == len(expected)
    assert (merged["id"] == merged["id_e"]).all()
    assert sink.quarantine_table(spark).count() == 2


def test_streaming_counters_equal_batch(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    records = jobs.read_listing_csv(spark, data_dir)
    batch = quality.rule_violations(records).toPandas().set_index("rule")
    streamed = jobs.streaming_rule_violations(spark, data_dir).toPandas().set_index("rule")
    assert (batch.listings == streamed.listings).all() and (batch.pct == streamed.pct).all()
    nulls = jobs.streaming_null_profile(spark, data_dir).toPandas().set_index("column_name")
    pdf = records.toPandas()
    for c in config.RAW_COLUMNS:
        assert nulls.loc[c, "nulls"] == pdf[c].isna().sum()


def test_upsert_keeps_latest_whole_version(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    listings = read_listings(spark, data_dir).toPandas()
    records = jobs.read_listing_csv(spark, data_dir).toPandas()
    got = jobs.upsert_listing_state(spark, data_dir).toPandas().set_index("id")
    listings["_o"] = list(zip([0] * len(listings), listings.row_id, [pd.Timestamp(0)] * len(listings), [""] * len(listings), [0] * len(listings)))
    records["_o"] = list(zip([1] * len(records), [0] * len(records), records.arrived_at, records.file_name, records.record))
    allv = pd.concat([listings[config.RAW_COLUMNS + ["_o"]], records[config.RAW_COLUMNS + ["_o"]]])
    allv = allv[allv.id.notna()]
    last = allv.loc[allv.groupby("id")["_o"].transform("max") == allv["_o"]].set_index("id")
    assert len(got) == allv.id.nunique()
    counts = allv.groupby("id").size()
    assert (got.versions == counts.loc[got.index]).all()
    for c in ["price", "end_date", "l3"]:
        a, b = got[c], last.loc[got.index, c]
        assert ((a == b) | (a.isna() & b.isna())).all()
    from_drop = last.loc[got.index, "_o"].map(lambda o: "drop" if o[0] == 1 else "export")
    assert (got.source == from_drop).all()


def test_clean_current_state_has_unique_ids(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    cur = jobs.clean_current_state(spark, data_dir).toPandas()
    assert cur.id.is_unique and len(cur) > 0
    assert cur.price_m.between(30, 5000).all() and cur.area.between(20, 1000).all()


def test_ingest_from_a_folder_of_csv_files(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    drops_pdf = read_table(spark, data_dir, "listing_drops").orderBy("arrived_at").toPandas()
    work = tempfile.mkdtemp(prefix="folder-", dir="/tmp")
    landing, out_dir = os.path.join(work, "landing"), os.path.join(work, "out")
    os.makedirs(landing)
    for name, content in zip(drops_pdf.file_name, drops_pdf.content):
        with open(os.path.join(landing, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(content)
    q, sink = streams.ingest_drops(streams.drops_from_folder(spark, landing, max_files_per_trigger=1), out_dir, out_dir + "/_ck")
    q.awaitTermination()
    landed = sink.landed_table(spark).toPandas()
    expected = jobs.read_listing_csv(spark, data_dir).toPandas()
    assert len(landed) == len(expected)
    merged = landed.merge(expected, on=["file_name", "record"], suffixes=("", "_e"))
    assert len(merged) == len(expected) and (merged.price.fillna(-1) == merged.price_e.fillna(-1)).all()


def test_worker_side_parsing_runs_outside_the_package_folder(data_root, tmp_path):
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    data_dir = os.path.join(data_root, "sf0.01")
    code = (
        f"import sys; sys.path.insert(0, {repo!r})\n"
        "from tasador.session import build_session\n"
        "from tasador.sources.tables import read_table\n"
        "from tasador.sources import drops\n"
        "spark = build_session(app_name='outside', cores=2)\n"
        "spark.sparkContext.setLogLevel('ERROR')\n"
        f"good, bad = drops.parse_deliveries(read_table(spark, {data_dir!r}, 'listing_drops'))\n"
        "print('records', good.count())\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True,
                         timeout=600)
    lines = [line for line in out.stdout.splitlines() if line.startswith("records")]
    assert lines == ["records 388"], out.stderr[-2000:]


def test_odd_files_do_not_stop_the_job(spark):
    import datetime

    from tasador import config
    from tasador.sources import drops

    names = list(config.RAW_COLUMNS)

    def record(**values):
        return ",".join(values.get(n, "") for n in names)

    # Deliberately odd deliveries, made up for the test.
    files = {
        "long": [",".join(names), record(id="a", description="x" * 200_000)],
        "wide": [",".join([*names, "extra"]), record(id="b")],
        "numbers": [",".join(names), record(id="c", price="NaN", lat="3d", lon="-7.5e1", rooms="12f")],
        "return": [",".join(names), record(id="d", title="one\rtwo")],
    }
    rows = [(i, name, datetime.datetime(2021, 1, 1), "\r\n".join(lines)) for i, (name, lines) in enumerate(files.items())]
    good, bad = drops.parse_deliveries(spark.createDataFrame(rows, "drop_id long, file_name string, arrived_at timestamp, content string"))
    found = {r["file_name"]: r for r in good.collect()}
    assert set(found) == {"long", "numbers", "return"}
    assert len(found["long"]["description"]) == 200_000 and found["return"]["title"] == "one\rtwo"
    assert [found["numbers"][c] for c in ("price", "lat", "lon", "rooms")] == [None, None, -75.0, None]
    assert [(r["file_name"], r["reason"]) for r in bad.collect()] == [("wide", "header has an unknown column")]
