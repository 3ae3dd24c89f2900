"""Market statistics on the clean table: prices by city and zone, correlations,
time on the market and the chart sample.

Grouped medians come in two forms. The exact form brackets each group's
middle ranks with a bounded sketch and reads the exact values off
(group, value, count) pairs inside the bracket, so a city holding a large
share of the rows never lands whole in one task (``grouped_median``). The
approximate form is a single ``percentile_approx`` per group with a
guaranteed rank error, for when one pass matters more than exactness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador import config
from tasador.functions.columns import pct, seeded_key
from tasador.functions.order_stats import grouped_median

# Relative rank accuracy of approximate medians: error at most count / accuracy.
APPROX_ACCURACY = 1000


def _approx_median(c: str) -> Column:
    return F.percentile_approx(F.col(c), 0.5, APPROX_ACCURACY).cast("double")


def grouped_stats(df: DataFrame, keys: list[str], aggs: list[Column], medians: dict[str, str],
                  approximate: bool = False) -> DataFrame:
    """Per-group aggregates plus medians (output name -> value column), exact unless ``approximate``.

    ``keys`` hold no nulls. No task has to merge a hot group whole.
    """
    if approximate:
        return df.groupBy(*keys).agg(*aggs, *[_approx_median(c).alias(name) for name, c in medians.items()])
    result = df.groupBy(*keys).agg(*aggs)
    for name, c in medians.items():
        result = result.join(grouped_median(df, keys, c, out=name), keys, "left")
    return result


def _ranked(df: DataFrame, order: list[Column], top: int | None = None) -> DataFrame:
    """Add a 1-based rank over a small aggregated table and keep the first ``top``."""
    ranked = df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.orderBy("rank")


def price_by_city(clean: DataFrame, min_n: int = config.CITY_MIN_LISTINGS, top: int | None = config.TOP_CITIES,
                  approximate: bool = False) -> DataFrame:
    """Known cities ranked by median price per m2 (millions), with count and median price."""
    rows = clean.where(F.col("city") != config.UNKNOWN)
    stats = grouped_stats(
        rows, ["city"], [F.count(F.lit(1)).cast("bigint").alias("listings")],
        {"_m2": "price_per_m2", "median_price": "price_m"}, approximate,
    ).where(F.col("listings") >= min_n)
    stats = stats.select("city", "listings", (F.col("_m2") / F.lit(1_000_000.0)).alias("m2_price"), "median_price")
    return _ranked(stats, [F.desc("m2_price"), F.asc("city")], top)


def price_by_city_and_type(clean: DataFrame, min_n: int = config.CITY_MIN_LISTINGS) -> DataFrame:
    """Median price per m2 (millions) per known city and property type, ranked within the type, with the city's overall rank."""
    rows = clean.where(F.col("city") != config.UNKNOWN)
    stats = grouped_stats(
        rows, ["city", "property_type"], [F.count(F.lit(1)).cast("bigint").alias("listings")], {"_m2": "price_per_m2"},
    ).where(F.col("listings") >= min_n).withColumn("m2_price", F.col("_m2") / F.lit(1_000_000.0))
    place = F.row_number().over(Window.partitionBy("property_type").orderBy(F.desc("m2_price"), F.asc("city"))).cast("int")
    # A city with enough listings of one type has enough of both.
    cities = price_by_city(clean, min_n, top=None).select("city", F.col("rank").alias("city_rank"))
    return stats.withColumn("type_rank", place).join(cities, "city").select(
        "city", "property_type", "listings", "m2_price", "type_rank", "city_rank")


def price_by_zone(clean: DataFrame, city: str = config.CAPITAL, min_n: int = config.ZONE_MIN_LISTINGS,
                  approximate: bool = False) -> DataFrame:
    """Zones of one city ranked from cheapest to dearest median price per m2 (millions)."""
    rows = clean.where((F.col("city") == city) & (F.col("zone") != config.UNKNOWN))
    stats = grouped_stats(
        rows, ["zone"], [F.count(F.lit(1)).cast("bigint").alias("listings")], {"_m2": "price_per_m2"}, approximate,
    ).where(F.col("listings") >= min_n)
    stats = stats.select("zone", "listings", (F.col("_m2") / F.lit(1_000_000.0)).alias("m2_price"))
    return _ranked(stats, [F.asc("m2_price"), F.asc("zone")])


def _pearson(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are present; null for a constant column or fewer than two rows."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def target_correlations(clean: DataFrame, target: str = config.LABEL,
                        features: list[str] | None = None) -> DataFrame:
    """Correlation of the target with itself and each feature, 3 decimals half to even."""
    feats = features if features is not None else [target, "area", "bedrooms", "bathrooms"]
    agg = clean.agg(*[_pearson(F.col(target).cast("double"), F.col(f).cast("double")).alias(f) for f in feats])
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("r")) for f in feats])
    return agg.select(F.inline(entries)).select("feature", F.bround("r", 3).alias("r"))


def support_correlation(support: DataFrame) -> DataFrame:
    """Area-price correlation on the second source, within the cleaning's price and area bounds."""
    kept = support.where(
        F.col("area").between(*config.AREA_RANGE) & F.col("price").between(*config.PRICE_RANGE)
    )
    return kept.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.bround(_pearson(F.col("area"), F.col("price")), 3).alias("r"),
    )


def bounded_quantile(values: Column, q: float) -> Column:
    """Interpolated quantile of a sorted array column (position q × (n − 1))."""
    n = F.size(values)
    pos = F.lit(q) * (n - F.lit(1))
    lo = F.floor(pos).cast("int")
    frac = pos - lo
    lo_v = F.element_at(values, lo + 1)
    hi_v = F.element_at(values, F.least(lo + 2, n))
    return F.when(n > 0, F.when(frac == 0, lo_v).otherwise(lo_v + (hi_v - lo_v) * frac))


def sample_rows(clean: DataFrame, n: int, seed: int = config.SEED) -> DataFrame:
    """Exactly min(n, rows) distinct rows, uniform without replacement under a seed.

    Rows are ranked by a seeded hash of row_id, so the sample does not depend on
    partitioning; each task keeps at most n candidates (a bounded top-n).
    """
    keyed = clean.withColumn("_key", seeded_key(seed, "row_id"))
    return keyed.orderBy("_key", "row_id").limit(n).drop("_key")


def scatter_sample(clean: DataFrame, n: int = config.SCATTER_ROWS, seed: int = config.SEED) -> DataFrame:
    """A fixed-size sample for area-against-price charts, with the sample's 99th percentiles."""
    sample = sample_rows(clean.select("row_id", "area", "price_m"), n, seed)
    limits = sample.agg(
        F.sort_array(F.collect_list("area")).alias("a"), F.sort_array(F.collect_list("price_m")).alias("p")
    ).select(bounded_quantile(F.col("a"), 0.99).alias("area_p99"), bounded_quantile(F.col("p"), 0.99).alias("price_p99"))
    # The limits are one row computed from at most n rows.
    return sample.crossJoin(F.broadcast(limits)).select("row_id", "area", "price_m", "area_p99", "price_p99")


def closed_listings(clean: DataFrame) -> DataFrame:
    """Listings already withdrawn with a non-negative number of days on the portal."""
    return clean.where((~F.col("is_active")) & (F.col("days_listed") >= 0))


def time_on_market(clean: DataFrame, by: str = "city", min_n: int = config.CITY_MIN_LISTINGS,
                   slow: int = config.SLOW_DAYS, approximate: bool = False) -> DataFrame:
    """Per known city: closed listings, median days on the portal and share slower than ``slow`` days."""
    rows = closed_listings(clean).where(F.col(by) != config.UNKNOWN)
    stats = grouped_stats(
        rows, [by],
        [F.count(F.lit(1)).cast("bigint").alias("closed"),
         pct(F.count_if(F.col("days_listed") > slow), F.count(F.lit(1))).alias("slow_pct")],
        {"median_days": "days_listed"}, approximate,
    ).where(F.col("closed") >= min_n).select(by, "closed", "median_days", "slow_pct")
    return _ranked(stats, [F.desc("median_days"), F.asc(by)])


def time_on_market_with_live(clean: DataFrame, min_n: int = config.CITY_MIN_LISTINGS, slow: int = config.SLOW_DAYS) -> DataFrame:
    """Per known city: the median days on the portal and the share expected to stay longer than ``slow`` days.

    Listings still live have lasted from their start to the latest start of
    all, and count among those on offer up to then, but not as closed (the
    Kaplan-Meier estimate). Of each city only its distinct lengths of stay,
    with their counts, are put in order.
    """
    # One row, computed before cities are left out.
    latest = clean.agg(F.max("start_date").alias("latest"))
    lasted = F.when(F.col("is_active"), F.datediff("latest", "start_date")).otherwise(F.when(F.col("days_listed") >= 0, F.col("days_listed")))
    stays = clean.crossJoin(F.broadcast(latest)).where(F.col("city") != config.UNKNOWN).select("city", "is_active", lasted.alias("days"))
    lengths = stays.where(F.col("days").isNotNull()).groupBy("city", "days").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(F.col("is_active")).alias("live"))
    ended = F.col("stays") - F.col("live")
    upwards = Window.partitionBy("city").orderBy("days")
    staying = F.sum("stays").over(upwards.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    steps = lengths.withColumn("ended", ended).withColumn("kept", 1 - ended / staying)
    steps = steps.withColumn("share", F.product("kept").over(upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    half = (F.col("ended") > 0) & (F.col("share") <= 0.5 + 1e-9)
    return steps.groupBy("city").agg(
        F.sum("stays").alias("stays"), F.sum("live").alias("live"), F.min(F.when(half, F.col("days"))).cast("int").alias("median_days"),
        (100 * F.coalesce(F.product(F.when(F.col("days") <= slow, F.col("kept"))), F.lit(1.0))).alias("slow_pct"),
    ).where(F.col("stays") >= min_n)


def active_share(clean: DataFrame) -> DataFrame:
    """Clean listings and the share still live (1 decimal, half to even)."""
    return clean.agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        pct(F.count_if(F.col("is_active")), F.count(F.lit(1)), 1).alias("active_pct"),
    )


def _on_clean(body: str) -> str:
    from tasador.operators.cleaning import CLEANING_STEPS_SQL

    return "WITH " + CLEANING_STEPS_SQL + "\n" + body


# Equivalent SQL (DuckDB dialect), used to test the Spark result, over the ``listings`` and ``support`` views.
PRICE_BY_CITY_SQL = _on_clean("""
SELECT city, CAST(count(*) AS BIGINT) AS listings, median(price_per_m2) / 1000000.0 AS m2_price,
       median(price_m) AS median_price,
       CAST(row_number() OVER (ORDER BY median(price_per_m2) / 1000000.0 DESC, city) AS INTEGER) AS rank
FROM clean WHERE city <> 'Sin dato' GROUP BY city HAVING count(*) >= 100 QUALIFY rank <= 8""")

PRICE_BY_ZONE_SQL = _on_clean("""
SELECT zone, CAST(count(*) AS BIGINT) AS listings, median(price_per_m2) / 1000000.0 AS m2_price,
       CAST(row_number() OVER (ORDER BY median(price_per_m2) / 1000000.0, zone) AS INTEGER) AS rank
FROM clean WHERE city = 'Bogotá D.C' AND zone <> 'Sin dato' GROUP BY zone HAVING count(*) >= 30""")

TARGET_CORRELATIONS_SQL = _on_clean("""
, r AS (
  SELECT corr(price_m, price_m) AS price_m, corr(price_m, area) AS area,
         corr(price_m, bedrooms) AS bedrooms, corr(price_m, bathrooms) AS bathrooms FROM clean
)
SELECT feature, round_even(CASE WHEN isnan(r) THEN NULL ELSE r END, 3) AS r FROM (
  SELECT 'price_m' AS feature, price_m AS r FROM r UNION ALL SELECT 'area', area FROM r
  UNION ALL SELECT 'bedrooms', bedrooms FROM r UNION ALL SELECT 'bathrooms', bathrooms FROM r)""")

SUPPORT_CORRELATION_SQL = """
WITH s AS (
  SELECT CASE WHEN isnan(area) THEN NULL ELSE area END AS area,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price FROM support
)
SELECT CAST(count(*) AS BIGINT) AS rows,
       round_even(CASE WHEN isnan(corr(area, price)) THEN NULL ELSE corr(area, price) END, 3) AS r
FROM s WHERE area BETWEEN 20 AND 1000 AND price BETWEEN 30000000 AND 5000000000"""

TIME_ON_MARKET_BY_CITY_SQL = _on_clean("""
SELECT city, CAST(count(*) AS BIGINT) AS closed, CAST(median(days_listed) AS DOUBLE) AS median_days,
       100.0 * count(*) FILTER (WHERE days_listed > 180) / count(*) AS slow_pct,
       CAST(row_number() OVER (ORDER BY median(days_listed) DESC, city) AS INTEGER) AS rank
FROM clean WHERE NOT is_active AND days_listed >= 0 AND city <> 'Sin dato'
GROUP BY city HAVING count(*) >= 100""")

ACTIVE_SHARE_SQL = _on_clean("""
SELECT CAST(count(*) AS BIGINT) AS listings, round_even(100.0 * count(*) FILTER (WHERE is_active) / count(*), 1) AS active_pct
FROM clean""")

READ_SUPPORT_SQL = """
SELECT support_id, CASE WHEN isnan(area) THEN NULL ELSE area END AS area,
       CASE WHEN isnan(price) THEN NULL ELSE price END AS price FROM support"""

PRICE_BY_CITY_AND_TYPE_SQL = _on_clean("""
, known AS (SELECT * FROM clean WHERE city <> 'Sin dato'),
cities AS (
  SELECT city, CAST(row_number() OVER (ORDER BY median(price_per_m2) / 1000000.0 DESC, city) AS INTEGER) AS city_rank
  FROM known GROUP BY city HAVING count(*) >= 100
),
types AS (
  SELECT city, property_type, count(*) AS listings, median(price_per_m2) / 1000000.0 AS m2_price
  FROM known GROUP BY city, property_type HAVING count(*) >= 100
)
SELECT city, property_type, listings, m2_price,
       CAST(row_number() OVER (PARTITION BY property_type ORDER BY m2_price DESC, city) AS INTEGER) AS type_rank, city_rank
FROM types JOIN cities USING (city)""")
