import datetime
import os

import numpy as np
import pandas as pd
import pytest

from tasador.operators.price_index import price_index_by_month
from tasador.plans import jobs

TRAITS = ["area", "bedrooms", "bathrooms", "is_house"]


def plain_index(clean, city):
    """Least squares over all rows at once; None where a month's difference from the first is open."""
    clean = clean[clean.start_date.notna()]
    month = pd.to_datetime(clean.start_date).dt.to_period("M")
    x = np.hstack([pd.get_dummies(month).to_numpy(float), pd.get_dummies(city[clean.index]).to_numpy(float),
                   clean[TRAITS].assign(area=np.log(clean.area)).to_numpy(float)])
    months = sorted(month.unique())
    effects = np.linalg.lstsq(x, np.log(clean.price_per_m2), rcond=None)[0]
    spanned, out = np.linalg.pinv(x) @ x, {}
    for i, m in enumerate(months):
        contrast = np.eye(x.shape[1])[i] - np.eye(x.shape[1])[0]
        known = np.abs(contrast @ spanned - contrast).max() < 1e-6
        out[m.start_time.date()] = (int((month == m).sum()), clean.price_per_m2[month == m].median() / 1e6, 100 * np.exp(effects[i] - effects[0]) if known else None)
    return out


def check(df, city_of):
    clean = df.toPandas()
    want = plain_index(clean, city_of(clean))
    got = {r["month"]: tuple(r)[1:] for r in price_index_by_month(df).collect()}
    assert set(got) == set(want)
    for month, (n, median, index) in want.items():
        assert got[month][0] == n and got[month][1] == pytest.approx(median)
        assert got[month][2] == (None if index is None else pytest.approx(index, rel=1e-6)), month
    return got


def test_index_equals_plain_least_squares(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    labels = {r["row_id"]: r["city_ml"] for r in jobs.lump_rare_cities(spark, data_dir).collect()}
    got = check(jobs.clean_listings(spark, data_dir), lambda clean: clean.row_id.map(labels))
    assert got[min(got)][2] == 100 and len(got) > 6


def test_a_month_with_a_city_of_its_own_is_open(spark):
    day = lambda m: datetime.date(2021, m, 3)
    # Made-up listings: nothing links the last month with the others.
    rows = [(i, "A" if i % 2 else "B", day(1 + i % 3), 50.0 + i, 1.0 + i % 4, 1.0 + i % 5, i % 2, 2e6 + 1e4 * i) for i in range(60)]
    rows += [(100 + i, "C", day(6), 60.0 + i, 2.0, 1.0, 0, 3e6 + i) for i in range(5)]
    df = spark.createDataFrame(rows, "row_id long, city string, start_date date, area double, bedrooms double, bathrooms double, is_house int, price_per_m2 double")
    got = check(df, lambda clean: clean.city)
    assert got[datetime.date(2021, 6, 1)][2] is None and got[datetime.date(2021, 2, 1)][2] is not None
