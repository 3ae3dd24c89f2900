import os
import statistics

import pytest

from tasador.operators.feature_gain import support_features
from tasador.plans import jobs


def test_gain_over_the_base_features(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    got = {r["feature_set"]: r for r in jobs.gain_from_missing_features(spark, data_dir).collect()}
    assert set(got) == {"base", "zone", "stratum", "age", "all"} and got["base"]["mae_gain_pct"] == 0
    prices = [r["price_m"] for r in support_features(jobs.read_table(spark, data_dir, "support")).collect()]
    assert {r["test_rows"] for r in got.values()} == {-(-len(prices) // 5)}
    middle = statistics.median(prices)
    for r in got.values():
        assert r["mae"] < 0.9 * statistics.fmean(abs(p - middle) for p in prices)
        assert r["mae_gain_pct"] == pytest.approx(100 * (1 - r["mae"] / got["base"]["mae"]))


def test_repeated_advertisements_count_once(spark):
    rows = [(i, "Casa", None, 3, 50.0, 1e8, float("nan"), 1.0, "Nuevo") for i in range(3)] + [(3, "Casa", "A", 3, 5.0, 1e8, 1.0, 1.0, "Nuevo")]
    df = spark.createDataFrame(rows, "support_id long, property_kind string, neighbourhood string, stratum long, area double, price double, "
                                     "bedrooms double, bathrooms double, age_band string")
    (row,) = support_features(df).collect()
    assert row["row_id"] == 0 and row["bedrooms"] == -1 and row["is_house"] == 1 and row["price_m"] == 100
