import numpy as np
import pytest
from pyspark.sql import functions as F

from tasador.operators import modeling as M
from tasador.plans import jobs
from tasador.plans.model_run import model_run


@pytest.fixture(scope="module")
def run(spark, sf001):
    return model_run(spark, sf001)


def test_split_is_exact_and_partition_independent(spark, sf001, run):
    clean = jobs.clean_listings(spark, sf001)
    n = clean.count()
    split = run.features.select("row_id", "split").toPandas()
    assert (split.split == "test").sum() == M.test_size(n) == -(-n // 5)
    again = M.assign_split(M.model_features(clean.repartition(7)), count=n).select("row_id", "split").toPandas()
    merged = split.merge(again, on="row_id")
    assert len(merged) == n and (merged.split_x == merged.split_y).all()


def test_test_size_uses_exact_share():
    assert M.test_size(1150) == 230
    assert M.test_size(1151) == 231
    assert M.test_size(0) == 0


def test_lump_rare_keeps_twenty_most_frequent(spark, sf001):
    clean = jobs.clean_listings(spark, sf001).toPandas()
    lumped = jobs.lump_rare_cities(spark, sf001).toPandas().merge(clean[["row_id", "city"]], on="row_id")
    counts = clean.groupby("city").size().reset_index(name="n").sort_values(["n", "city"], ascending=[False, True])
    kept = set(counts.city.head(20))
    expected = lumped.city.where(lumped.city.isin(kept), "Otras")
    assert (lumped.city_ml == expected).all()


def test_baselines_match_pandas(spark, sf001, run):
    train = run.train.toPandas()
    med = jobs.median_baseline(spark, sf001).toPandas()
    assert med.prediction.nunique() == 1
    assert med.prediction.iloc[0] == pytest.approx(train.price_m.median())
    logm = jobs.log_median_baseline(spark, sf001).toPandas()
    assert logm.prediction.iloc[0] == pytest.approx(np.expm1(np.log1p(train.price_m).median()))
    assert set(med.row_id) == set(run.test.toPandas().row_id)


def test_linear_matches_least_squares(spark, sf001, run):
    train = run.train.toPandas()
    x = np.column_stack([np.ones(len(train))] + [train[c] for c in ["area", "bedrooms", "bathrooms", "is_house"]])
    beta, *_ = np.linalg.lstsq(x, train.price_m.to_numpy(), rcond=None)
    test = run.test.toPandas().sort_values("row_id")
    xt = np.column_stack([np.ones(len(test))] + [test[c] for c in ["area", "bedrooms", "bathrooms", "is_house"]])
    got = jobs.linear_price_model(spark, sf001).toPandas().sort_values("row_id")
    assert np.allclose(got.prediction.to_numpy(), xt @ beta, rtol=1e-7, atol=1e-6)
    neg = jobs.negative_predictions(spark, sf001).first()
    assert neg["test_rows"] == len(test) and neg["negative"] == int((xt @ beta < 0).sum())


def test_linear_minimum_norm_on_collinear_features(spark):
    rows = [(float(i), float(2 * i), 1.0, 0.0, 3.0 * i + 1.0) for i in range(1, 30)]
    df = spark.createDataFrame(rows, "area DOUBLE, bedrooms DOUBLE, bathrooms DOUBLE, is_house DOUBLE, price_m DOUBLE")
    model = M.fit_linear(df)
    pred = model.predict(df).toPandas()
    assert np.allclose(pred.prediction, pred.price_m)
    coefs = model.details["coefficients"]
    assert coefs["area"] == pytest.approx(0.6) and coefs["bedrooms"] == pytest.approx(1.2)


def test_metrics_match_formulas(spark, sf001):
    models = jobs.compare_models(spark, sf001).toPandas()
    assert len(models) == 4
    assert sorted(models.r2_rank) == [1, 2, 3, 4] and sorted(models.mae_rank) == [1, 2, 3, 4]
    scored = jobs.linear_price_model(spark, sf001).toPandas()
    e = scored.prediction - scored.price_m
    lin = models.set_index("model").loc["Regresión lineal"]
    assert lin.r2 == pytest.approx(1 - (e ** 2).sum() / ((scored.price_m - scored.price_m.mean()) ** 2).sum())
    assert lin.rmse == pytest.approx(np.sqrt((e ** 2).mean()))
    assert lin.mae == pytest.approx(e.abs().mean())
    assert lin.mape == pytest.approx(100 * (e.abs() / scored.price_m).mean())


def test_boosted_models_beat_baseline(spark, sf001):
    models = jobs.compare_models(spark, sf001).toPandas().set_index("model")
    base = models.loc["Línea base (predice la mediana)"].r2
    assert models.loc["Gradient Boosting (sin ciudad)"].r2 > base + 0.1
    assert models.loc["Gradient Boosting (con ciudad)"].r2 > base + 0.1
    preds = jobs.boosted_price_model_city(spark, sf001).toPandas()
    assert (preds.prediction > -1).all()


def test_best_round_waits_for_patience():
    assert M.best_round([5, 4, 3, 3.5, 3.4, 2], patience=3) == 6
    assert M.best_round([5, 4, 3, 3.5, 3.4, 3.3, 2], patience=3) == 3
    assert M.best_round([3, 2, 1], patience=3) == 3
    assert M.best_round([1, 1, 1, 1], patience=2) == 1


def test_early_stop_keeps_the_best_rounds(spark, monkeypatch):
    monkeypatch.setattr(M.config, "BOOST_EARLY_STOP_ROWS", 100)
    # The price does not depend on the features, so further rounds only learn noise.
    df = spark.range(600).selectExpr(
        "id AS row_id", "double(id % 37) AS area", "double(id % 3) AS bedrooms", "double(id % 2) AS bathrooms",
        "0D AS is_house", "double(pmod(xxhash64(id), 1000)) AS price_m")
    model = M.fit_boosted(df, rounds=14)
    assert 1 <= model.details["trees"] < 14
    assert model.predict(df).where("prediction > -1").count() == 600


def test_early_stop_needs_a_single_fit(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(M.config, "BOOST_EARLY_STOP_ROWS", 100)
    fits = []

    class Recorder(M.GBTRegressor):
        def _fit(self, data):
            fits.append((self.copy(), data.toPandas(), super()._fit(data)))
            return fits[-1][2]

    monkeypatch.setattr(M, "GBTRegressor", Recorder)
    df = spark.range(600).selectExpr(
        "id AS row_id", "double(id % 37) AS area", "double(id % 3) AS bedrooms", "double(id % 2) AS bathrooms",
        "0D AS is_house", "double(pmod(xxhash64(id), 1000)) AS price_m")
    model = M.fit_boosted(df, rounds=14)
    assert len(fits) == 1 and model.details["trees"] < 14
    settings, data, _ = fits[0]
    again = settings.setMaxIter(model.details["trees"])._fit(spark.createDataFrame(data).coalesce(1))
    expected = again.transform(model.details["prep"].transform(df)).orderBy("row_id").toPandas()._log_pred
    got = model.predict(df).orderBy("row_id").toPandas().prediction
    assert np.allclose(got, np.expm1(expected))
    M.save_boosted(model, str(tmp_path / "model"))
    assert np.allclose(M.load_boosted(str(tmp_path / "model")).predict(df).orderBy("row_id").toPandas().prediction, got)


def test_holdout_metrics_by_city_rows(spark, sf001, run):
    by_city = jobs.holdout_metrics_by_city(spark, sf001).toPandas()
    test = run.test.toPandas()
    assert by_city.rows.sum() == len(test)
    assert by_city[by_city.rows == 1].r2.isna().all()


def test_importance_and_shares(spark, sf001):
    imp = jobs.permutation_importance(spark, sf001).toPandas().sort_values("rank")
    assert list(imp.feature)[0] == "area"
    shares = jobs.importance_share(spark, sf001).toPandas()
    assert (shares.share_pct >= 0).all() and shares.share_pct.sum() == pytest.approx(100)


def test_predicted_vs_actual_limit(spark, sf001, run):
    pva = jobs.predicted_vs_actual(spark, sf001).toPandas()
    assert pva.actual_p99.nunique() == 1
    assert pva.actual_p99.iloc[0] == pytest.approx(run.test.toPandas().price_m.quantile(0.99))


@pytest.mark.parametrize("name,sql", [("lump_rare_cities", M.LUMP_RARE_CITIES_SQL), ("model_features", M.MODEL_FEATURES_SQL)])
def test_features_match_equivalent_sql(spark, sf001, name, sql):
    from tests.helpers import assert_same

    assert_same(getattr(jobs, name)(spark, sf001), sf001, sql, ["row_id"])


def test_trees_grow_on_bins_not_on_single_listings(spark, monkeypatch):
    sizes = []

    class Recorder(M.GBTRegressor):
        def _fit(self, data):
            sizes.append(data.count())
            return super()._fit(data)

    monkeypatch.setattr(M, "GBTRegressor", Recorder)
    df = spark.range(8000).selectExpr(
        "id AS row_id", "20 + id / 10D AS area", "double(id % 3) AS bedrooms", "1D AS bathrooms", "0D AS is_house", "100 + id / 10D AS price_m")
    model = M.fit_boosted(df, rounds=30)
    assert sizes[0] <= 3 * M.config.BOOST_BINS
    assert M.r2_value(model.predict(df)) > 0.95
    assert set(model.predict(df).columns) == {*df.columns, "prediction"}


def test_leaves_hold_at_least_twenty_listings(spark):
    df = spark.range(60).selectExpr(
        "id AS row_id", "double(if(id < 19, 1, 2)) AS area", "1D AS bedrooms", "1D AS bathrooms", "0D AS is_house", "double(if(id < 19, 50, 900)) AS price_m")
    assert M.fit_boosted(df, rounds=2).predict(df).select("prediction").distinct().count() == 1
    twenty = df.withColumn("area", F.when(F.col("row_id") < 20, 1.0).otherwise(2.0))
    assert M.fit_boosted(twenty, rounds=2).predict(twenty).select("prediction").distinct().count() == 2
