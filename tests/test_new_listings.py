import datetime
import itertools
import os

import pytest
from pyspark.sql import functions as F

from tasador import config
from tasador.operators import modeling
from tasador.operators.cleaning import FILTER_RANGES_SQL
from tasador.operators.valuation import value_new_listings
from tasador.plans import jobs
from tasador.sources.tables import read_listings, read_table
from tasador.streaming import drops as streams
from tests.helpers import duck_rows


@pytest.fixture(scope="module")
def model(spark, data_root, tmp_path_factory):
    """A small model, saved and loaded again."""
    features = modeling.model_features(jobs.clean_listings(spark, os.path.join(data_root, "sf0.1")))
    fitted = modeling.fit_boosted(features, with_city=True, rounds=12)
    path = str(tmp_path_factory.mktemp("model") / "saved")
    modeling.save_boosted(fitted, path)
    loaded = modeling.load_boosted(path)
    sample = features.where("row_id % 50 = 0")
    score = lambda m: sorted((r["row_id"], r["prediction"]) for r in m.predict(sample).collect())
    assert score(loaded) == score(fitted) and loaded.details["cities"] == fitted.details["cities"]
    return loaded


def test_new_listings_that_pass_the_rules_are_valued(spark, data_root, model, tmp_path):
    data_dir = os.path.join(data_root, "sf0.1")
    records = jobs.read_listing_csv(spark, data_dir)
    got = value_new_listings(records, read_listings(spark, data_dir), model).toPandas()
    # The same rules by SQL, over the records of unknown ids.
    ids = {r["id"] for r in read_listings(spark, data_dir).select("id").collect()}
    plain = records.toPandas()
    plain = plain[plain.id.notna() & ~plain.id.isin(ids)].reset_index(names="row_id")
    plain.drop(columns=["arrived_at"]).to_parquet(tmp_path / "listings.parquet", index=False)
    _, kept = duck_rows(str(tmp_path), FILTER_RANGES_SQL)
    want = plain.set_index("row_id").loc[[k for k, in kept]]
    assert len(want) and sorted(zip(got.file_name, got.record)) == sorted(zip(want.file_name, want.record))
    cities = {r["city_ml"] for r in jobs.lump_rare_cities(spark, data_dir).select("city_ml").distinct().collect()}
    assert set(got.city_ml) <= cities | {config.OTHER} and (got.estimate > -1).all()
    gap = 100 * (got.price_m - got.estimate) / got.estimate
    assert (abs(gap - got.gap_pct) < 1e-6).all()
    assert (got.price_status == gap.map(lambda g: config.BELOW if g < -15 else config.ABOVE if g > 15 else config.NEAR)).all()
    median = jobs.clean_listings(spark, data_dir).agg(F.median("price_m")).first()[0]
    assert abs(got.estimate - got.price_m).mean() < abs(median - got.price_m).mean()


def test_a_restart_between_files_loses_and_repeats_nothing(spark, data_root, model, tmp_path):
    data_dir = os.path.join(data_root, "sf0.1")
    listings = read_listings(spark, data_dir)
    deliveries = read_table(spark, data_dir, "listing_drops").orderBy("arrived_at").toPandas()
    source, out = str(tmp_path / "source"), str(tmp_path / "out")

    def deliver(rows, name):
        spark.createDataFrame(rows, streams.DROP_SCHEMA).coalesce(1).write.parquet(f"{source}/{name}")
        value = lambda records: value_new_listings(records, listings, model)
        query, _ = streams.ingest_drops(streams.drops_from_table(spark, source + "/*"), out, out + "/_checkpoint",
                                        then=streams.append_epochs(out + "/valued", value))
        query.awaitTermination()
        return sorted(map(repr, spark.read.parquet(out + "/valued").drop("epoch").collect()))

    half = len(deliveries) // 2
    first = deliver(deliveries[:half], "a")
    both = deliver(deliveries[half - 3:], "b")  # three files come again
    assert 0 < len(first) < len(both) and set(first) < set(both)
    assert both == sorted(map(repr, value_new_listings(jobs.read_listing_csv(spark, data_dir), listings, model).collect()))


def test_counters_take_the_earliest_delivery_in_any_order(spark, tmp_path):
    # Made-up deliveries of one file name with different content.
    header = ",".join(config.RAW_COLUMNS)
    content = lambda n: "\n".join([header, *["x" + "," * 24] * n])
    deliveries = [(1, "a.csv", datetime.datetime(2021, 1, 5), content(3)), (2, "a.csv", datetime.datetime(2021, 1, 1), content(1)),
                  (3, "a.csv", datetime.datetime(2021, 1, 1), content(5)), (4, "b.csv", datetime.datetime(2021, 1, 9), content(2)),
                  (5, "b.csv", datetime.datetime(2021, 1, 3), "no header\n")]
    for i, order in enumerate(itertools.islice(itertools.permutations(deliveries), 0, 120, 40)):
        source, out = str(tmp_path / f"source{i}"), str(tmp_path / f"out{i}")
        for row in order:
            spark.createDataFrame([row], streams.DROP_SCHEMA).coalesce(1).write.parquet(f"{source}/{row[0]}")
            total = streams.run_counters(streams.drops_from_table(spark, source + "/*"), streams.null_counters(), out).first()
        assert total["_rows"] == 1 and total["price"] == 1 and total["id"] == 0
