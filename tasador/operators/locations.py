"""Missing cities and zones, found from the listings around.

A name is found only if all neighbours that carry one agree. So a place needs
no list of its neighbours, only the least and the greatest name among them,
and those two can be taken over whole map cells. Single points are compared
only where the cells at the rim of the searched circle disagree with its core.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tasador import config
from tasador.functions.columns import in_range
from tasador.functions.geo import DEGREE_KM, cells, distance_km
from tasador.session import cut_lineage, dealt_out

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NEAR_KM = 0.5
#: Column of the listings behind each kind of name.
NAMES = {"city": "l3", "zone": "l4"}
#: Cells around the own one that a circle can touch. Between 14° south and north, a degree of longitude is at least 0.97 of one of latitude.
REACH = 3


@F.pandas_udf(StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Equal for names that differ only in case, outer white space or the encoding of accents."""
    composed = lambda s: unicodedata.normalize("NFC", s)
    return names.map({n: composed(composed(n).strip().casefold()) for n in names.dropna().unique()}).astype(object)


def _names(listings: DataFrame) -> DataFrame:
    """Each listing's names, one row per kind."""
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("name")) for kind, c in NAMES.items()])
    return listings.select("lat", "lon", F.inline(kinds))


def _agreed_names(points: DataFrame, km: float) -> DataFrame:
    """(kind, lat, lon, key): places with an unnamed listing where all names within ``km`` are the same."""
    here, there = ["kind", "x", "y"], ["kind", "nx", "ny"]
    named = points.where("lo is not null").select("kind", F.col("x").alias("nx"), F.col("y").alias("ny"), "lo", "hi",
                                                  F.col("lat").alias("nlat"), F.col("lon").alias("nlon"))
    offsets = F.sequence(F.lit(-REACH), F.lit(REACH))
    around = (points.where("unnamed").select(*here).distinct().withColumn("dx", F.explode(offsets)).withColumn("dy", F.explode(offsets))
              .select(*here, (F.col("x") + F.col("dx")).alias("nx"), (F.col("y") + F.col("dy")).alias("ny"),
                      (F.greatest(F.abs("dx"), F.abs("dy")) <= 1).alias("core"))
              .join(dealt_out(named.groupBy(*there).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))), there))
    # The core lies wholly inside every circle around a point of the middle cell; two names there settle the matter.
    core = around.groupBy(*here).agg(F.min(F.when(F.col("core"), F.col("lo"))).alias("core_lo"),
                                     F.max(F.when(F.col("core"), F.col("hi"))).alias("core_hi")).where("core_lo <=> core_hi")
    core = dealt_out(cut_lineage(core.select(*here, F.col("core_lo").alias("core_name"))))
    asked = points.where("unnamed").select(*here, "lat", "lon").join(core, here)
    agrees = F.col("lo").eqNullSafe(F.col("core_name")) & F.col("hi").eqNullSafe(F.col("core_name"))
    rim = around.where("not core").join(core, here).where(~agrees).select(*here, "nx", "ny")
    others = (asked.join(dealt_out(rim), here).join(dealt_out(named), there)
              .where(distance_km(F.col("lat"), F.col("lon"), F.col("nlat"), F.col("nlon")) <= km)
              .groupBy("kind", "lat", "lon").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")))
    least, greatest = F.least("core_name", "lo"), F.greatest("core_name", "hi")
    return asked.join(dealt_out(others), ["kind", "lat", "lon"], "left").where(least == greatest).select("kind", "lat", "lon", least.alias("key"))


def recover_locations(listings: DataFrame, km: float = NEAR_KM) -> DataFrame:
    """City and zone of every listing that lacks one, where all listings within ``km`` that have one agree.

    One row per listing without city or zone. A name comes in its most frequent
    spelling. It is null if the column is filled, no neighbour has a name, the
    neighbours differ, or the listing's coordinates are missing or outside the
    country. Found names are no evidence for others.
    """
    # Two neighbouring cells span at most the radius, so the own cell and the eight around it need no distances.
    size = km / (2 * 2 ** 0.5 * DEGREE_KM) * 0.99
    inside = in_range(F.col("lat"), config.LAT_RANGE) & in_range(F.col("lon"), config.LON_RANGE)
    points = cut_lineage(_names(listings.where(inside)).withColumn("key", name_key("name")).groupBy("kind", "lat", "lon").agg(
        F.min("key").alias("lo"), F.max("key").alias("hi"), F.max(F.col("name").isNull()).alias("unnamed")).withColumns(cells(size)))
    counts = _names(listings).where("name is not null").groupBy("kind", "name").count()
    spelling = counts.withColumn("key", name_key("name")).groupBy("kind", "key").agg(
        F.min(F.struct(-F.col("count"), "name"))["name"].alias("name"))
    found = _agreed_names(points, km).join(spelling, ["kind", "key"]).groupBy("lat", "lon").agg(
        *[F.max(F.when(F.col("kind") == kind, F.col("name"))).alias(kind) for kind in NAMES])
    lacking = listings.where("l3 is null or l4 is null")
    placed = lacking.where(inside).join(dealt_out(found), ["lat", "lon"], "left").select(
        "row_id", *[F.when(F.col(c).isNull(), F.col(kind)).alias(f"found_{kind}") for kind, c in NAMES.items()])
    return placed.unionByName(lacking.where(~inside).select("row_id"), allowMissingColumns=True)
