import math
import os
import random
import statistics
import unicodedata
from collections import Counter

import pytest

from tasador.operators.comparables import value_by_comparables
from tasador.operators.locations import recover_locations
from tasador.plans import jobs


def km(a, b):
    lat, lon, la, lo = map(math.radians, (*a, *b))
    h = math.sin((la - lat) / 2) ** 2 + math.cos(lat) * math.cos(la) * math.sin((lo - lon) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def key(name):
    return unicodedata.normalize("NFC", name).strip().lower()


def plain_locations(rows):
    """Every pair of listings compared."""
    spelling = []
    for c in (3, 4):
        counts = Counter(r[c] for r in rows if r[c] is not None)
        best = {}
        for name, n in sorted(counts.items(), key=lambda x: (-x[1], x[0])):
            best.setdefault(key(name), name)
        spelling.append(best)
    inside = [r for r in rows if r[1] is not None and r[2] is not None and -4.3 <= r[1] <= 13.5 and -79.1 <= r[2] <= -66.8]
    out = {}
    for r in rows:
        if r[3] is None or r[4] is None:
            near = [o for o in inside if abs(o[1] - r[1]) < 0.005 and km(r[1:3], o[1:3]) <= 0.5] if r in inside else []
            found = [{key(o[c]) for o in near if o[c] is not None} if r[c] is None else set() for c in (3, 4)]
            out[r[0]] = tuple(best[min(f)] if len(f) == 1 else None for f, best in zip(found, spelling))
    return out


def test_locations_equal_all_pairs(spark):
    random.seed(5)
    rows = []
    for i in range(3000):
        lat, lon = (4.6 + random.random() * 0.05, -74.1 + random.random() * 0.05) if i % 3 else (4.62, -74.08)
        # Cities part along a slanted line, and zones along a grid; names come in several spellings.
        city = random.choice(["Bogotá", "BOGOTÁ ", "Bogotá"]) if lat - 4.6 < lon + 74.1 else "Soacha"
        zone = f"Zona {int(lat * 80)}"
        rows.append((i, lat, lon, random.choice([None, city]), random.choice([None, None, None, zone])))
    rows += [(3000, None, -74.0, None, None), (3001, 80.0, -74.0, None, "Zona 1"), (3002, 80.0, -74.0, "Soacha", None), (3003, 13.5, -66.8, None, None)]
    df = spark.createDataFrame(rows, "row_id long, lat double, lon double, l3 string, l4 string")
    got = {r[0]: tuple(r)[1:] for r in recover_locations(df).collect()}
    want = plain_locations(rows)
    assert got == want
    assert sum(c is not None for c, _ in want.values()) > 300 and sum(z is None for _, z in want.values()) > 100
    assert recover_locations(df.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_locations_of_listings(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    rows = [tuple(r) for r in jobs.read_listings(spark, data_dir).select("row_id", "lat", "lon", "l3", "l4").collect()]
    assert {r[0]: tuple(r)[1:] for r in jobs.recover_locations(spark, data_dir).collect()} == plain_locations(rows)


def check_comparables(got, homes):
    """``homes``: row_id, city, property_type, bedrooms, lat, lon, area, price_m, price_per_m2."""
    homes = [h for h in homes if None not in h[4:6] and h[1] != "Sin dato"]
    assert len(got) == len(homes)
    got = {r["row_id"]: r for r in got}
    for h in homes:
        near = sorted((km(h[4:6], o[4:6]), o[0], o[8]) for o in homes if o[1:4] == h[1:4] and o[0] != h[0])[:10]
        r = got[h[0]]
        assert [km_id[1] for km_id in near] == r["comparables"], h
        if near:
            m2 = statistics.median(n[2] for n in near) / 1e6
            value = m2 * h[6]
            assert (r["m2_price"], r["comparable_value"], r["gap_pct"]) == pytest.approx((m2, value, 100 * (h[7] - value) / value))
        else:
            assert r["m2_price"] is r["comparable_value"] is r["gap_pct"] is None


def test_comparables_equal_all_pairs(spark):
    random.seed(6)
    homes = []
    for i in range(1500):
        spread = random.choice([0.0, 0.0, 0.002, 0.05, 2.0])
        lat, lon = 4.6 + random.gauss(0, 1) * spread, -74.1 + random.gauss(0, 1) * spread
        city = random.choice(["A"] * 9 + ["B", "Sin dato"])
        price = random.uniform(100, 900)
        area = random.uniform(30, 200)
        homes.append((i, city, random.choice(["Casa", "Apartamento"]), random.choice([1.0, 2.0]), lat, lon, area, price, price * 1e6 / area))
    homes += [(2000, "C", "Casa", 1.0, 5.0, -74.0, 50.0, 100.0, 2e6), (2001, "A", "Casa", 1.0, None, None, 50.0, 100.0, 2e6)]
    df = spark.createDataFrame(homes, "row_id long, city string, property_type string, bedrooms double, lat double, lon double, "
                                      "area double, price_m double, price_per_m2 double")
    check_comparables(value_by_comparables(df).collect(), homes)
    assert value_by_comparables(df.limit(0)).count() == 0


def test_comparables_of_listings(spark, sf001):
    clean = jobs.clean_listings(spark, sf001).select(
        "row_id", "city", "property_type", "bedrooms", "lat", "lon", "area", "price_m", "price_per_m2")
    check_comparables(jobs.value_by_comparables(spark, sf001).collect(), [tuple(r) for r in clean.collect()])


def test_places_are_not_sent_whole_to_every_task(spark, sf001):
    found = jobs.recover_locations(spark, sf001)
    # Only the spellings of names, which do not grow with the listings, may be sent.
    assert found._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange") <= 1
