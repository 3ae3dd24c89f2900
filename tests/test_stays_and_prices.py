import datetime
import os
import random
from collections import defaultdict

import pytest

from tasador import config
from tasador.operators.market import time_on_market_with_live
from tasador.operators.state import price_changes
from tasador.plans import jobs
from tasador.sources.tables import read_listings

DAY = datetime.date(2021, 1, 1)


def plain_survival(rows, min_n):
    """Per city the product over all lengths of stay, straight from its definition."""
    latest = max((start for _, _, start, _ in rows if start), default=None)
    stays = defaultdict(list)
    for city, live, start, days in rows:
        if city != "Sin dato" and (start is not None if live else days is not None and days >= 0):
            stays[city].append(((latest - start).days if live else days, live))
    out = {}
    for city, some in stays.items():
        if len(some) >= min_n:
            def share(t):
                product = 1.0
                for u in {n for n, live in some if not live and n <= t}:
                    product *= 1 - sum(n == u and not live for n, live in some) / sum(n >= u for n, _ in some)
                return product

            median = min((t for t, live in some if not live and share(t) <= 0.5 + 1e-9), default=None)
            out[city] = (len(some), sum(live for _, live in some), median, pytest.approx(100 * share(180), abs=1e-9))
    return out


def test_live_listings_count_as_unfinished_stays(spark):
    random.seed(3)
    rows = []
    for city, live_share in [("A", 0.2), ("B", 0.9), ("Sin dato", 0.5), ("C", 0.0), ("D", 1.0)]:
        for _ in range(120):
            live, days = random.random() < live_share, random.choice([None, -3, 0, 5, 5, 30, 180, 181, 400])
            rows.append((city, live, None if random.random() < 0.1 else DAY + datetime.timedelta(random.randrange(300)), None if live else days))
    rows += [("few", False, DAY, 3), ("half", False, DAY, 10), ("half", False, DAY, 20)]
    rows += [("open", True, DAY, None), ("open", True, DAY, None), ("open", False, DAY, 1)]
    df = spark.createDataFrame(rows, "city string, is_active boolean, start_date date, days_listed int")
    for min_n in (2, 50):
        want = plain_survival(rows, min_n)
        assert {r["city"]: tuple(r)[1:] for r in time_on_market_with_live(df, min_n).collect()} == want
    assert plain_survival(rows, 2)["open"][2] is None and plain_survival(rows, 2)["half"][2] == 10
    assert time_on_market_with_live(df.limit(0)).count() == 0


def test_survival_of_clean_listings(spark, data_root):
    clean = jobs.clean_listings(spark, os.path.join(data_root, "sf0.01"))
    rows = [tuple(r) for r in clean.select("city", "is_active", "start_date", "days_listed").collect()]
    got = {r["city"]: tuple(r)[1:] for r in time_on_market_with_live(clean, min_n=10).collect()}
    assert got == plain_survival(rows, 10) and got


def plain_changes(versions):
    """(id, change_no, old, new, source, known_at) from (id, order, price, currency, period, arrived_at)."""
    said, out = defaultdict(list), []
    for v in sorted((v for v in versions if v[0] is not None and v[2] is not None and v[2] == v[2]), key=lambda v: (v[0], v[1])):
        said[v[0]].append(v)
    for i, some in said.items():
        n = 0
        for old, new in zip(some, some[1:]):
            if old[2] != new[2] and old[3:5] == new[3:5]:
                n += 1
                out.append((i, n, old[2], new[2], "drop" if new[5] else "export", new[5]))
    return out


def test_price_changes_follow_the_versions(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    listings = read_listings(spark, data_dir).collect()
    records = jobs.read_listing_csv(spark, data_dir).collect()
    versions = [(r["id"], (0, r["row_id"]), r["price"], r["currency"], r["price_period"], None) for r in listings]
    versions += [(r["id"], (1, r["arrived_at"], r["file_name"], r["record"]), r["price"], r["currency"], r["price_period"], r["arrived_at"]) for r in records]
    got = [tuple(r) for r in jobs.listing_price_changes(spark, data_dir).collect()]
    assert sorted((g[:4] + g[5:] for g in got), key=str) == sorted(plain_changes(versions), key=str) and got
    assert all(g[4] == pytest.approx(100 * (g[3] - g[2]) / g[2]) if g[2] else g[4] is None for g in got)


def test_price_changes_on_odd_versions(spark):
    columns = ", ".join(f"{c} {'double' if c in config.NUMERIC_COLUMNS else 'string'}" for c in config.RAW_COLUMNS)
    row = lambda **v: tuple(v.get(c) for c in config.RAW_COLUMNS)
    prices = [0.0, 5.0, None, 5.0, float("nan"), 6.0]
    export = [(i, *row(id="a", price=p, currency="COP")) for i, p in enumerate(prices)] + [(9, *row(id=None, price=1.0)), (10, *row(id=None, price=2.0))]
    # One listing with very many versions.
    export += [(100 + i, *row(id="b", price=float(i % 2 + 1))) for i in range(30_000)]
    arrived = datetime.datetime(2021, 5, 1)
    drops = [("f", 1, arrived, *row(id="a", price=7.0, currency="USD")), ("f", 2, arrived, *row(id="a", price=8.0, currency="USD"))]
    got = price_changes(spark.createDataFrame(export, f"row_id long, {columns}"),
                        spark.createDataFrame(drops, f"file_name string, record long, arrived_at timestamp, {columns}")).collect()
    assert [tuple(r) for r in sorted(got, key=lambda r: r["change_no"]) if r["id"] == "a"] == [
        ("a", 1, 0.0, 5.0, None, "export", None), ("a", 2, 5.0, 6.0, 20.0, "export", None), ("a", 3, 7.0, 8.0, pytest.approx(100 / 7), "drop", arrived)]
    assert sum(r["id"] == "b" for r in got) == 29_999
