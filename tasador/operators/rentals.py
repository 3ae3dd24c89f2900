"""Rentals, which the price analysis sets aside, cleaned on their own and set against the sales of the same city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasador import config
from tasador.functions.columns import is_true
from tasador.operators import cleaning as C
from tasador.operators.market import grouped_stats


def clean_rentals(listings: DataFrame, materialize) -> DataFrame:
    """Homes for rent through the cleaning rules of the sales, with any price above 0; ``materialize`` as in ``run_cleaning``.

    A sale with a monthly price is a rental posted as a sale. Every price counts as monthly.
    """
    monthly_sale = (F.col("operation_type") == config.SALE) & F.col("price_period").eqNullSafe(config.MONTHLY)
    rentals = listings.where(is_true((F.col("operation_type") == config.RENT) | monthly_sale))
    for step, keep in C.universe_rules():
        if step in (2, 3, 5):
            rentals = rentals.where(keep)
    rentals = C.require_price_area(C.nullify_incoherent(C.drop_unused(rentals))).where(F.col("price") > 0)
    for step, keep in C.range_rules():
        if step in (9, 10):
            rentals = rentals.where(keep)
    return C.derive_features(C.trim_tails(materialize(C.unit_prices(C.dedupe_reposts(C.dedupe_first(rentals))))))


def rental_yield_by_city(rentals: DataFrame, sales: DataFrame, min_n: int = config.CITY_MIN_LISTINGS) -> DataFrame:
    """Known cities ranked by a year's median rent per m2 as a share of the median sale price per m2."""
    def per_city(homes: DataFrame, count: str, median: str) -> DataFrame:
        return grouped_stats(homes.where(F.col("city") != config.UNKNOWN), ["city"], [F.count(F.lit(1)).alias(count)],
                             {median: "price_per_m2"}).where(F.col(count) >= min_n)

    both = per_city(rentals, "rentals", "rent_m2").join(per_city(sales, "sales", "sale_m2"), "city")
    both = both.withColumn("yield_pct", 100 * 12 * F.col("rent_m2") / F.col("sale_m2"))
    rank = F.row_number().over(Window.orderBy(F.desc("yield_pct"), "city")).cast("int")
    return both.select("city", "rentals", "sales", "rent_m2", "sale_m2", "yield_pct", rank.alias("rank"))


# Equivalent SQL (DuckDB dialect), used to test the Spark result: the steps of the sales with the rules for rentals in place.
RENTAL_STEPS_SQL = (
    C.CLEANING_STEPS_SQL.replace("operation_type = 'Venta'", "operation_type = 'Arriendo' OR (operation_type = 'Venta' AND price_period = 'Mensual')")
    .replace("price_period IS DISTINCT FROM 'Mensual'", "true").replace("price BETWEEN 30000000 AND 5000000000", "price > 0")
)
RENTAL_YIELD_BY_CITY_SQL = f"""
WITH rent AS (
  SELECT city, count(*) AS rentals, median(price_per_m2) AS rent_m2
  FROM (WITH {RENTAL_STEPS_SQL} SELECT * FROM clean) GROUP BY city HAVING count(*) >= 100
),
sale AS (
  SELECT city, count(*) AS sales, median(price_per_m2) AS sale_m2
  FROM (WITH {C.CLEANING_STEPS_SQL} SELECT * FROM clean) GROUP BY city HAVING count(*) >= 100
)
SELECT city, rentals, sales, rent_m2, sale_m2, 1200 * rent_m2 / sale_m2 AS yield_pct,
       CAST(row_number() OVER (ORDER BY 1200 * rent_m2 / sale_m2 DESC, city) AS INTEGER) AS rank
FROM rent JOIN sale USING (city) WHERE city <> 'Sin dato'"""
