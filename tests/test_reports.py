import threading

import pytest

from tasador.operators import market as M
from tasador.operators import quality as Q
from tasador.operators import rentals, supply
from tasador.plans import jobs
from tests.helpers import assert_same, duck_rows

CASES = [
    ("price_by_city", M.PRICE_BY_CITY_SQL, ["city"]),
    ("price_by_zone", M.PRICE_BY_ZONE_SQL, ["zone"]),
    ("target_correlations", M.TARGET_CORRELATIONS_SQL, ["feature"]),
    ("support_correlation", M.SUPPORT_CORRELATION_SQL, None),
    ("read_support_table", M.READ_SUPPORT_SQL, ["support_id"]),
    ("time_on_market_by_city", M.TIME_ON_MARKET_BY_CITY_SQL, ["city"]),
    ("price_by_city_and_type", M.PRICE_BY_CITY_AND_TYPE_SQL, ["city", "property_type"]),
    ("listings_published_by_month", supply.LISTINGS_PUBLISHED_BY_MONTH_SQL, ["month", "city"]),
    ("property_time_offered", supply.PROPERTY_TIME_OFFERED_SQL, ["row_id"]),
    ("active_share", M.ACTIVE_SHARE_SQL, None),
    ("dataset_overview", Q.DATASET_OVERVIEW_SQL, None),
    ("listing_preview", Q.LISTING_PREVIEW_SQL, ["row_id"]),
    ("column_catalog", Q.COLUMN_CATALOG_SQL, ["column_name"]),
    ("null_profile", Q.NULL_PROFILE_SQL, ["column_name"]),
    ("duplicate_counts", Q.DUPLICATE_COUNTS_SQL, None),
    ("rule_violations", Q.RULE_VIOLATIONS_SQL, ["rule"]),
    ("phone_mentions", Q.PHONE_MENTIONS_SQL, ["row_id"]),
    ("area_mentions", Q.AREA_MENTIONS_SQL, ["row_id"]),
    ("area_coverage", Q.AREA_COVERAGE_SQL, None),
    ("redundant_columns", Q.REDUNDANT_COLUMNS_SQL, None),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, data_root, folder, name, sql, key):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, sql, key)


def test_approx_price_by_city_within_rank_error(spark, sf001):
    clean = jobs.clean_listings(spark, sf001).toPandas()
    approx = jobs.approx_price_by_city(spark, sf001).toPandas()
    for _, row in approx.iterrows():
        values = sorted(clean.loc[clean.city == row.city, "price_per_m2"] / 1e6)
        n = len(values)
        ranks = [i for i, v in enumerate(values) if abs(v - row.m2_price) <= 1e-12 * max(1, abs(v))]
        assert ranks and min(abs(r - (n - 1) / 2) for r in ranks) <= 0.01 * n + 0.5


def test_approx_duplicate_counts_close(spark, sf001):
    exact = jobs.duplicate_counts(spark, sf001).first()
    approx = jobs.approx_duplicate_counts(spark, sf001).first()
    assert approx["rows"] == exact["rows"]
    for col in ("duplicate_rows", "duplicate_ids"):
        distinct_exact = exact["rows"] - exact[col]
        distinct_approx = approx["rows"] - approx[col]
        assert abs(distinct_approx - distinct_exact) <= 0.02 * distinct_exact + 1


def test_scatter_sample_size_and_limits(spark, sf001):
    clean_n = jobs.clean_listings(spark, sf001).count()
    sample = jobs.scatter_sample(spark, sf001).toPandas()
    assert len(sample) == min(4000, clean_n)
    assert sample.row_id.is_unique
    assert sample.area_p99.nunique() == 1
    assert sample.area_p99.iloc[0] == pytest.approx(sample.area.quantile(0.99))
    assert sample.price_p99.iloc[0] == pytest.approx(sample.price_m.quantile(0.99))
    again = jobs.scatter_sample(spark, sf001).toPandas()
    assert set(again.row_id) == set(sample.row_id)


def test_text_flags_on_edge_rows(spark):
    # Made-up texts for the test: phone spellings and area mentions.
    rows = [
        (1, "Llame al 300 555 0100", None), (2, "573005550100", None), (3, "80 M2", ""),
        (4, "8 m2", None), (5, None, "300.555.0100"), (6, "Área 120 metros cuadrados", None),
    ]
    df = __import__("pyspark").sql.SparkSession.getActiveSession().createDataFrame(
        rows, "row_id BIGINT, title STRING, description STRING"
    )
    phones = {r.row_id: r.has_phone for r in Q.flag_phones(df).collect()}
    areas = {r.row_id: r.mentions_area for r in Q.flag_area_mentions(df).collect()}
    assert phones == {1: True, 2: False, 3: False, 4: False, 5: True, 6: False}
    assert areas == {1: False, 2: False, 3: True, 4: False, 5: False, 6: True}


def test_grouped_medians_equal_pandas(spark, data_root):
    from pyspark.sql import functions as F

    clean = jobs.clean_listings(spark, f"{data_root}/sf0.1")
    got = M.grouped_stats(clean, ["city"], [F.count("*").alias("n")], {"m": "price_per_m2", "d": "days_listed"}).toPandas()
    groups = clean.toPandas().groupby("city")
    got = got.set_index("city").sort_index()
    assert (got.n == groups.size()).all()
    for name, c in {"m": "price_per_m2", "d": "days_listed"}.items():
        expected = groups[c].median()
        assert ((got[name] - expected).abs() <= 1e-9 * expected.abs()).eq(expected.notna()).all()


def test_approx_trim_keeps_the_inner_band(spark, data_root):
    import numpy as np

    data_dir = f"{data_root}/sf0.1"
    priced = jobs.unit_prices(spark, data_dir).toPandas()
    kept = set(jobs.approx_trim_tails(spark, data_dir).toPandas().row_id)
    values = priced.price_per_m2.to_numpy()
    inner = priced[(values >= np.quantile(values, 0.011)) & (values <= np.quantile(values, 0.989))]
    outer = priced[(values < np.quantile(values, 0.009)) | (values > np.quantile(values, 0.991))]
    assert set(inner.row_id) <= kept
    assert not (set(outer.row_id) & kept)


def test_approx_time_on_market_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    clean = jobs.clean_listings(spark, data_dir).toPandas()
    closed = clean[(~clean.is_active) & (clean.days_listed >= 0) & (clean.city != "Sin dato")]
    approx = jobs.approx_time_on_market_by_city(spark, data_dir).toPandas()
    exact = jobs.time_on_market_by_city(spark, data_dir).toPandas().set_index("city")
    assert set(approx.city) == set(exact.index)
    for _, row in approx.iterrows():
        days = sorted(closed.loc[closed.city == row.city, "days_listed"])
        n = len(days)
        ranks = [i for i, v in enumerate(days) if v == row.median_days]
        assert ranks and min(abs(r - (n - 1) / 2) for r in ranks) <= 0.01 * n + 0.5
        assert row.closed == exact.loc[row.city, "closed"] and row.slow_pct == pytest.approx(exact.loc[row.city, "slow_pct"])


def test_rental_yields_equal_sql_where_cities_have_enough_rentals(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    sql = rentals.RENTAL_YIELD_BY_CITY_SQL.replace(">= 100", ">= 30")
    homes = rentals.clean_rentals(jobs.read_listings(spark, data_dir), jobs.cut_lineage)
    got = rentals.rental_yield_by_city(homes, jobs.clean_listings(spark, data_dir), min_n=30)
    assert_same(got, data_dir, sql, ["city"])
    assert got.count() > 0
    assert_same(jobs.rental_yield_by_city(spark, data_dir), data_dir, rentals.RENTAL_YIELD_BY_CITY_SQL, ["city"])


def test_headline_models_are_built_side_by_side(spark, sf001, monkeypatch):
    meeting = threading.Barrier(2, timeout=30)

    def report(rows, schema):
        def build(*_):
            meeting.wait()
            return spark.createDataFrame(rows, schema)
        return build

    monkeypatch.setattr(jobs, "compare_models", report([("Gradient Boosting (con ciudad)", 0.5, 9.0, 8.0)], "model STRING, r2 DOUBLE, mae DOUBLE, mape DOUBLE"))
    monkeypatch.setattr(jobs, "status_counts", report([("Por debajo del valor estimado", 7)], "price_status STRING, listings BIGINT"))
    kpis = jobs.headline_kpis(spark, sf001).first()
    assert (kpis["r2_with_city"], kpis["mae_with_city"], kpis["below_count"]) == (0.5, 9.0, 7)
