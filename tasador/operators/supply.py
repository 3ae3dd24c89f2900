"""What was on offer and when: listings published and withdrawn by month, and whole stays of reposted properties."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador import config
from tasador.operators.cleaning import CLEANING_STEPS_SQL, listing_lifetime


def listings_published_by_month(listings: DataFrame) -> DataFrame:
    """Listings published and withdrawn per calendar month and city, of all kinds, before any cleaning.

    An id counts once, by its first exported row. Each row gives up to two
    dated events; dates that cannot be read give none.
    """
    first = F.min_by(F.struct("start_date", "end_date", "l3"), "row_id").alias("first")
    once = listing_lifetime(listings.groupBy("id").agg(first).select("first.*"))
    event = lambda day, published: F.struct(F.trunc(day, "month").alias("month"), F.lit(published).alias("published"))
    events = once.select(F.coalesce("l3", F.lit(config.UNKNOWN)).alias("city"), F.inline(F.array(event("start_date", True), event("end_date", False))))
    return events.where(F.col("month").isNotNull()).groupBy("month", "city").agg(
        F.count_if(F.col("published")).alias("published"), F.count_if(~F.col("published")).alias("withdrawn"))


def property_time_offered(postings: DataFrame) -> DataFrame:
    """One row per property from its postings (rows with one repost key): the span from its first start to its last end.

    Gaps between postings count as time on offer. The span is null while any
    posting is live, or if no posting has the date.
    """
    stays = postings.groupBy(*config.REPOST_KEY).agg(
        F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("postings"), F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"), F.bool_or("is_active").alias("is_active"))
    offered = F.when(~F.col("is_active"), F.datediff("last_end", "first_start"))
    return stays.select("row_id", "postings", "first_start", "last_end", "is_active", offered.alias("days_offered"))


# Equivalent SQL (DuckDB dialect), used to test the Spark result, over a ``listings`` view.
LISTINGS_PUBLISHED_BY_MONTH_SQL = "WITH " + CLEANING_STEPS_SQL + """,
once AS (SELECT * FROM life QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id) = 1),
events AS (
  SELECT date_trunc('month', start_date)::DATE AS month, l3, 1 AS published FROM once
  UNION ALL SELECT date_trunc('month', end_date)::DATE, l3, 0 FROM once
)
SELECT month, coalesce(l3, 'Sin dato') AS city, count(*) FILTER (published = 1) AS published, count(*) FILTER (published = 0) AS withdrawn
FROM events WHERE month IS NOT NULL GROUP BY ALL"""

PROPERTY_TIME_OFFERED_SQL = "WITH " + CLEANING_STEPS_SQL + """,
stays AS (
  SELECT min(row_id) AS row_id, count(*) AS postings, min(start_date) AS first_start, max(end_date) AS last_end, bool_or(is_active) AS is_active
  FROM s11 GROUP BY l3, l4, area, bedrooms, bathrooms, price
)
SELECT *, CASE WHEN NOT is_active THEN CAST(last_end - first_start AS INTEGER) END AS days_offered FROM stays"""
