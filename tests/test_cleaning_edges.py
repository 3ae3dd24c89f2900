
from tasador import config
from tasador.operators import cleaning as C

SCHEMA = ", ".join(
    ["row_id BIGINT"] + [f"{c} {'DOUBLE' if c in config.NUMERIC_COLUMNS else 'STRING'}" for c in config.RAW_COLUMNS]
)

def listing(row_id, **values):
    # Made-up listing rows for the test; unspecified fields take plausible defaults.
    base = {
        "id": f"L{row_id}", "ad_type": "Propiedad", "start_date": "2021-01-01", "end_date": "2021-02-01",
        "created_on": "2021-01-01", "lat": 4.6, "lon": -74.1, "l1": "Colombia", "l2": "D", "l3": "C1",
        "l4": None, "l5": None, "l6": None, "rooms": None, "bedrooms": 2.0, "bathrooms": 1.0,
        "surface_total": 80.0, "surface_covered": 70.0, "price": 200e6, "currency": "COP",
        "price_period": None, "title": "t", "description": "d", "property_type": "Casa", "operation_type": "Venta",
    }
    base.update(values)
    return (row_id, *[base[c] for c in config.RAW_COLUMNS])

def test_universe_null_handling(spark):
    rows = [listing(1), listing(2, currency=None), listing(3, l1=None), listing(4, price_period="Mensual")]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = {r.row_id for r in C.filter_universe(df).collect()}
    assert kept == {1}

def test_incoherent_values_are_nulled_together(spark):
    rows = [
        listing(1, surface_covered=90.0, surface_total=80.0),
        listing(2, bedrooms=3.0, rooms=None),
        listing(3, bedrooms=3.0, rooms=2.0),
        listing(4, lat=4.6, lon=None),
        listing(5, surface_total=None, surface_covered=70.0),
    ]
    out = {r.row_id: r for r in C.with_area(C.nullify_incoherent(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert out[1].surface_total is None and out[1].surface_covered is None and out[1].area is None
    assert out[2].bedrooms == 3.0
    assert out[3].bedrooms is None
    assert out[4].lat is None and out[4].lon is None
    assert out[5].area == 70.0

def test_range_bounds_are_inclusive(spark):
    rows = [
        listing(1, price=30e6), listing(2, price=5e9), listing(3, surface_total=20.0, surface_covered=None),
        listing(4, surface_total=1000.0, surface_covered=None), listing(5, price=29_999_999.0),
        listing(6, bathrooms=None),
    ]
    df = C.with_area(spark.createDataFrame(rows, SCHEMA))
    kept = {r.row_id for r in C.filter_ranges(df).collect()}
    assert kept == {1, 2, 3, 4}

def test_first_failed_step_tags_in_rule_order(spark):
    rows = [listing(1, operation_type="Arriendo", currency=None), listing(2, currency="USD"),
            listing(3, price=None), listing(4)]
    df = C.prepare_rows(spark.createDataFrame(rows, SCHEMA)).withColumn("fail", C.first_failed_step())
    assert {r.row_id: r.fail for r in df.collect()} == {1: 1, 2: 5, 3: 7, 4: None}

def test_repost_key_matches_nulls_and_keeps_first(spark):
    rows = [listing(5, l4=None, property_type="Apartamento", start_date="2021-03-01"),
            listing(2, l4=None, property_type="Casa", start_date="2020-09-01"),
            listing(9, l4="Z1")]
    df = C.with_area(spark.createDataFrame(rows, SCHEMA))
    kept = {r.row_id for r in C.dedupe_reposts(df).collect()}
    assert kept == {2, 9}

def test_lifetime_flags_and_days(spark):
    rows = [listing(1, end_date="9999-12-31"), listing(2, end_date="sin fecha"),
            listing(3, start_date="2021-01-10", end_date="2021-01-05"), listing(4, end_date="2021-02-30")]
    out = {r.row_id: r for r in C.listing_lifetime(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[1].is_active and out[1].end_date is None and out[1].days_listed is None
    assert not out[2].is_active and out[2].days_listed is None
    assert out[3].days_listed == -5
    assert out[4].end_date is None

def test_nan_is_read_as_missing_in_the_run(spark):
    rows = [listing(i, price=float(100e6 + i * 1e6)) for i in range(1, 40)] + [listing(99, surface_total=float("nan"), surface_covered=None)]
    raw = spark.createDataFrame(rows, SCHEMA)
    run = C.run_cleaning(raw, lambda df: df.cache())
    assert run.rows_left[0] == 40 and run.rows_left[7] == 39
    assert 99 not in {r.row_id for r in run.clean.select("row_id").collect()}
