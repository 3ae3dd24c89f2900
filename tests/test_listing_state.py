import datetime
import os

from tasador import config
from tasador.operators.state import as_states, delivered_versions, export_versions, latest_states
from tasador.plans import jobs
from tasador.sources.tables import read_listings, read_table
from tasador.streaming import drops as streams
from tasador.streaming.listing_state import ListingState


def rows(df):
    return sorted(map(repr, df.select(sorted(set(df.columns) - {"part", "epoch"})).collect()))


def merged_at_once(listings, records):
    return latest_states(as_states(export_versions(listings).unionByName(delivered_versions(records))))


def test_small_delivery_rewrites_few_parts(spark, data_root, tmp_path):
    listings = read_listings(spark, os.path.join(data_root, "sf0.01"))
    table = ListingState(str(tmp_path / "state"), parts=64)
    table.start(listings)
    before = table.current_parts(spark)
    assert len(before) == 64 and rows(table.current(spark)) == rows(merged_at_once(listings, jobs.read_listing_csv(spark, os.path.join(data_root, "sf0.01")).limit(0)))
    ids = [r["id"] for r in listings.orderBy("row_id").limit(2).collect()]
    columns = ", ".join(f"{c} {'double' if c in config.NUMERIC_COLUMNS else 'string'}" for c in config.RAW_COLUMNS)
    # Made-up records: two known listings, a new one, and one without an id.
    records = spark.createDataFrame(
        [("f", i, datetime.datetime(2022, 1, 1), *[{"id": x, "price": 7.0}.get(c) for c in config.RAW_COLUMNS]) for i, x in enumerate([*ids, "new", None])],
        f"file_name string, record long, arrived_at timestamp, {columns}")
    for _ in range(2):  # a replayed epoch changes nothing
        table(records, 5)
        after = table.current_parts(spark)
        assert 1 <= sum(after[p] != before[p] for p in before) <= 3
        assert rows(table.current(spark)) == rows(merged_at_once(listings, records))


def test_deliveries_in_steps_equal_one_merge(spark, data_root, tmp_path):
    data_dir = os.path.join(data_root, "sf0.1")
    listings = read_listings(spark, data_dir)
    deliveries = read_table(spark, data_dir, "listing_drops").orderBy("arrived_at").toPandas()
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    table = ListingState(out + "/state", parts=8)
    table.start(listings)
    third = len(deliveries) // 3
    for i, part in enumerate([deliveries[:third], deliveries[third - 2 : 2 * third], deliveries[2 * third - 5 :]]):
        spark.createDataFrame(part, streams.DROP_SCHEMA).coalesce(1).write.parquet(f"{source}/{i}")
        query, _ = streams.ingest_drops(streams.drops_from_table(spark, source + "/*"), out, out + "/_checkpoint", then=table)
        query.awaitTermination()
    assert rows(table.current(spark)) == rows(merged_at_once(listings, jobs.read_listing_csv(spark, data_dir)))
