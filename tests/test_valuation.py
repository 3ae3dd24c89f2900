import pandas as pd
import pytest

from tasador import config
from tasador.operators import valuation as V
from tasador.plans import jobs


def test_contiguous_folds_in_row_order(spark):
    df = spark.createDataFrame([(i * 10,) for i in range(12)], "row_id BIGINT").repartition(3)
    folds = V.assign_folds(df).toPandas().sort_values("row_id")
    assert list(folds.fold) == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 5]


def test_shuffled_folds_balanced(spark):
    df = spark.range(103).withColumnRenamed("id", "row_id")
    sizes = V.assign_folds(df, shuffled=True).groupBy("fold").count().toPandas().set_index("fold")["count"]
    assert sorted(sizes.index) == [1, 2, 3, 4, 5] and sizes.max() - sizes.min() <= 1
    again = V.assign_folds(df.repartition(4), shuffled=True).toPandas().sort_values("row_id")
    first = V.assign_folds(df, shuffled=True).toPandas().sort_values("row_id")
    assert list(again.fold) == list(first.fold)


def test_price_status_thresholds(spark):
    rows = [(1, 84.0, 100.0), (2, 85.0, 100.0), (3, 115.0, 100.0), (4, 116.0, 100.0), (5, 10.0, 0.0)]
    df = spark.createDataFrame(rows, "row_id BIGINT, price_m DOUBLE, estimate DOUBLE")
    got = {r.row_id: r.price_status for r in V.price_status(df).collect()}
    assert got == {1: config.BELOW, 2: config.NEAR, 3: config.NEAR, 4: config.ABOVE, 5: config.NEAR}


def test_overpriced_margin_is_strict(spark):
    rot = spark.createDataFrame([(config.ABOVE, 35.0), (config.NEAR, 30.0)], "price_status STRING, median_days DOUBLE")
    assert V.overpriced_slower(rot).first()["slower"] is False
    rot = spark.createDataFrame([(config.ABOVE, 35.5), (config.NEAR, 30.0)], "price_status STRING, median_days DOUBLE")
    assert V.overpriced_slower(rot).first()["slower"] is True
    rot = spark.createDataFrame([(config.NEAR, 30.0)], "price_status STRING, median_days DOUBLE")
    assert V.overpriced_slower(rot).first()["slower"] is None


def test_out_of_fold_estimates_laws(spark, sf001):
    est = jobs.out_of_fold_estimates(spark, sf001).toPandas()
    clean = jobs.clean_listings(spark, sf001).toPandas()
    assert est.row_id.is_unique and set(est.row_id) == set(clean.row_id)
    assert (est.estimate > -1).all()
    sizes = est.groupby("fold").size()
    n = len(clean)
    assert list(sizes) == [n // 5 + (1 if f < n % 5 else 0) for f in range(5)]
    ordered = est.sort_values("row_id")
    assert ordered.fold.is_monotonic_increasing
    merged = clean.merge(est, on="row_id")
    mae_model = (merged.estimate - merged.price_m).abs().mean()
    mae_median = (merged.price_m - merged.price_m.median()).abs().mean()
    assert mae_model < mae_median


def test_alerts_and_counts(spark, sf001):
    alerts = jobs.valuation_alerts(spark, sf001).toPandas()
    gap = 100 * (alerts.price_m - alerts.estimate) / alerts.estimate
    assert (gap - alerts.gap_pct).abs().max() < 1e-9
    counts = jobs.status_counts(spark, sf001).toPandas()
    assert list(counts.price_status) == config.STATUSES
    assert counts.listings.sum() == len(alerts)
    for status, n in zip(counts.price_status, counts.listings):
        assert n == (alerts.price_status == status).sum()
    top = jobs.most_underpriced(spark, sf001).toPandas()
    below = alerts[alerts.price_status == config.BELOW].sort_values(["gap_pct", "row_id"]).head(5)
    assert list(top.row_id) == list(below.row_id) and list(top["rank"]) == list(range(1, len(top) + 1))


def test_time_on_market_by_status(spark, sf001):
    alerts = jobs.valuation_alerts(spark, sf001).toPandas()
    clean = jobs.clean_listings(spark, sf001).toPandas()
    rows = clean[(~clean.is_active) & (clean.days_listed >= 0)].merge(alerts[["row_id", "price_status"]], on="row_id")
    got = jobs.time_on_market_by_status(spark, sf001).toPandas().set_index("price_status")
    for status, grp in rows.groupby("price_status"):
        assert got.loc[status, "listings"] == len(grp)
        assert got.loc[status, "median_days"] == pytest.approx(round(grp.days_listed.median(), 1))


def test_price_ranges_hold_their_share_without_using_the_own_error(spark):
    import numpy as np

    from tasador.operators.valuation import valuation_ranges

    rng = np.random.default_rng(1)
    rows = []
    for city, n, spread in [("calm", 3000, 0.1), ("wild", 3000, 0.6), ("few", 60, 0.3)]:
        estimate = rng.lognormal(6, 0.8, n)
        price = estimate * np.exp(rng.normal(0, spread, n))
        rows += [(len(rows) + i, int(i % 5) + 1, city, float(p), float(e)) for i, (p, e) in enumerate(zip(price, estimate))]
    schema = "row_id long, fold int, city_ml string, price_m double, estimate double"
    got = valuation_ranges(spark.createDataFrame(rows, schema)).toPandas()
    assert len(got) == len(rows) and (got.low <= got.high).all()
    inside = got.price_m.between(got.low, got.high)
    assert inside.groupby(got.city_ml).mean()[["calm", "wild"]].between(0.88, 0.92).all()
    assert ((got.price_status == "Cerca del valor estimado") == inside).all()
    # Another price for one listing leaves its own range as it is.
    changed = [(*rows[0][:3], 1e9, rows[0][4]), *rows[1:]]
    again = valuation_ranges(spark.createDataFrame(changed, schema)).where("row_id = 0").first()
    first = got[got.row_id == 0].iloc[0]
    assert (again["low"], again["high"]) == (first.low, first.high)


def test_each_quarter_is_estimated_from_earlier_ones(spark, data_root):
    import os

    from tasador.operators import modeling
    from tasador.operators.valuation import forward_model_test
    from tasador.plans import jobs

    clean = jobs.clean_listings(spark, os.path.join(data_root, "sf0.1"))
    got = forward_model_test(clean, lambda train: modeling.fit_boosted(train, with_city=True, rounds=12)).toPandas()
    plain = clean.select("start_date", "price_m").dropna(subset=["start_date"]).toPandas()
    quarter = pd.to_datetime(plain.start_date).dt.to_period("Q")
    assert [str(q) for q in got.quarter] == [str(q.start_time.date()) for q in sorted(quarter.unique())[1:]]
    for row in got.itertuples():
        q = pd.Period(row.quarter, "Q")
        earlier, own = plain.price_m[quarter < q], plain.price_m[quarter == q]
        assert (row.train_rows, row.test_rows) == (len(earlier), len(own))
        assert row.baseline_mae == pytest.approx((own - earlier.median()).abs().mean())
        assert row.train_rows < 1000 or row.mae < row.baseline_mae
    none = forward_model_test(clean.where("start_date is null"), None)
    assert none.count() == 0 and len(none.columns) == 8
