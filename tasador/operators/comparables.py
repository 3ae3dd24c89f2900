"""The value of a home by the nearest similar homes on offer.

The map is cut into cells, each level twice as wide as the one before. A home
is searched for around the smallest cell that holds enough similar homes: the
nearest ones then lie no farther than its farthest corner, so the search looks
at few homes in a city centre, however many are on offer there, and still
reaches far in the country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador import config
from tasador.functions.geo import DEGREE_KM, cells, distance_km
from tasador.operators.market import bounded_quantile
from tasador.session import cut_lineage, dealt_out

COMPARABLES = 10
SIMILAR = ["city", "property_type", "bedrooms"]
#: Degrees of the smallest cells (about 2 m, so that even crowded ones hold few places), and the level at which one cell holds the country.
CELL, TOP_LEVEL = 0.0025 / 128, 20


def _at_level(level: str) -> list:
    return [F.expr(f"shiftright({c}, {level})").alias(f"c{c}") for c in ("x", "y")]


def _search_levels(offers: DataFrame, enough: int) -> DataFrame:
    """Per group and smallest cell: the lowest level at which its cell holds ``enough`` offers, or the top level."""
    leaf = offers.groupBy(*SIMILAR, "x", "y").count()
    levels = leaf.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL - 1)))).select("*", *_at_level("level"))
    wide = [*SIMILAR, "level", "cx", "cy"]
    full = levels.groupBy(*wide).agg(F.sum("count").alias("n")).where(F.col("n") >= enough).drop("n")
    lowest = levels.join(dealt_out(full), wide).groupBy(*SIMILAR, "x", "y").agg(F.min("level").alias("level"))
    return leaf.drop("count").join(dealt_out(lowest), [*SIMILAR, "x", "y"], "left").fillna(TOP_LEVEL, ["level"])


def _farthest_corner() -> Column:
    """Kilometres, at most, from a place to the corners of its cell at ``level``."""
    width = F.lit(CELL) * F.pow(F.lit(2.0), "level")
    def reach(c: str, cell: str, bounds: tuple[float, float]) -> Column:
        low = F.lit(bounds[0]) + F.expr(f"shiftright({cell}, level)") * width
        return F.greatest(F.col(c) - low, low + width - F.col(c))

    return F.hypot(reach("lat", "x", config.LAT_RANGE), reach("lon", "y", config.LON_RANGE)) * DEGREE_KM * 1.0001


def nearest_offers(offers: DataFrame, n: int) -> DataFrame:
    """Per place (group, lat, lon): ``near``, its ``n`` nearest offers of the group as (km, row_id, price_per_m2), nearest first."""
    place = [*SIMILAR, "lat", "lon"]
    cell = [*SIMILAR, "level", "cx", "cy"]
    step = lambda: F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1)))
    # A place goes by the number of its first offer, which is shorter than its columns.
    places = cut_lineage(offers.groupBy(*place, "x", "y").agg(F.min("row_id").alias("place"))
                         .join(dealt_out(_search_levels(offers, n)), [*SIMILAR, "x", "y"])
                         .withColumn("reach", F.when(F.col("level") < TOP_LEVEL, _farthest_corner())))
    # Cells one level up are twice as wide, so the nine around a place hold all that lies within reach.
    asked = (places.withColumn("level", F.col("level") + 1).select(*place, "place", "reach", "level", *_at_level("level"))
             .withColumn("dx", step()).withColumn("dy", step())
             .select(*place, "place", "reach", "level", (F.col("cx") + F.col("dx")).alias("cx"), (F.col("cy") + F.col("dy")).alias("cy")))
    offered = offers.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(TOP_LEVEL + 1)))).select(
        *SIMILAR, "level", *_at_level("level"), F.col("lat").alias("olat"), F.col("lon").alias("olon"), "row_id", "price_per_m2")
    km = distance_km(F.col("lat"), F.col("lon"), F.col("olat"), F.col("olon"))
    pairs = asked.join(dealt_out(offered), cell).where(F.col("reach").isNull() | (km <= F.col("reach"))).select(
        "place", km.alias("km"), "row_id", "price_per_m2")
    rank = F.row_number().over(Window.partitionBy("place").orderBy("km", "row_id"))
    near = pairs.withColumn("rank", rank).where(F.col("rank") <= n).groupBy("place").agg(
        F.sort_array(F.collect_list(F.struct("km", "row_id", "price_per_m2"))).alias("near"))
    return places.select(*place, "place").join(dealt_out(near), "place").drop("place")


def value_by_comparables(clean: DataFrame, k: int = COMPARABLES) -> DataFrame:
    """Each located home valued at the median price per m2 of the ``k`` nearest of its city, type and bedrooms.

    Homes without coordinates or city are left out. ``comparables`` holds the
    row_ids, nearest first and the lower row_id first at equal distance; the
    home itself is never among them. Without any, the values are null.
    """
    homes = clean.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("city") != config.UNKNOWN))
    place = [*SIMILAR, "lat", "lon"]
    # Of the homes at one spot, only the first k and one more, the home itself, can be among the k nearest of any.
    first = F.row_number().over(Window.partitionBy(*place).orderBy("row_id"))
    offers = cut_lineage(homes.select(*place, "row_id", "price_per_m2").withColumn("rank", first).where(F.col("rank") <= k + 1)
                         .drop("rank").withColumns(cells(CELL)))
    near = F.slice(F.filter(F.coalesce("near", F.array()), lambda o: o["row_id"] != F.col("row_id")), 1, k)
    valued = homes.select(*place, "row_id", "area", "price_m").join(dealt_out(nearest_offers(offers, k + 1)), place, "left").select(
        "row_id", "area", "price_m", near.alias("near"))
    median = bounded_quantile(F.sort_array(F.col("near.price_per_m2")), 0.5) / 1_000_000
    return valued.withColumn("m2_price", median).withColumn("comparable_value", F.col("m2_price") * F.col("area")).select(
        "row_id", F.col("near.row_id").alias("comparables"), "m2_price", "comparable_value",
        (100 * (F.col("price_m") - F.col("comparable_value")) / F.col("comparable_value")).alias("gap_pct"))
