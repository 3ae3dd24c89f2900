"""A monthly price index for a constant mix of homes.

Monthly medians also move with what happens to be on offer. Here the log price
per m2 is explained by month, city and traits of the home in one least-squares
fit, and the index follows the months' effects. The fit needs only sums per
month and city, which Spark takes in one aggregation.
"""

from __future__ import annotations

import datetime
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador import config
from tasador.operators.market import grouped_stats
from tasador.operators.modeling import lump_rare

TRAITS = ["ln_area", "bedrooms", "bathrooms", "is_house"]
#: Up to this share of a month's effect may come from directions that the rows leave open.
OPEN = 1e-6


def _moments(rows: DataFrame) -> list:
    """Per month and city: the rows, and sums of the traits, the log price and all their products."""
    cols = [*TRAITS, "y"]
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    # Centred, so that little precision is lost in the products.
    means = rows.agg(*[F.avg(c).alias(c) for c in cols]).first()
    centred = rows.select("month", config.CITY_FEATURE, *[(F.col(c) - F.lit(means[c])).alias(c) for c in cols])
    return centred.groupBy("month", config.CITY_FEATURE).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in cols],
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs]).collect()


def month_effects(cells: list) -> dict[datetime.date, float | None]:
    """Each month's effect on the log price against the earliest month; None where the rows leave it undetermined."""
    months, cities = sorted({c["month"] for c in cells}), sorted({c[config.CITY_FEATURE] for c in cells})
    m, size = len(months), len(months) + len(cities) + len(TRAITS)
    a, b = np.zeros((size, size)), np.zeros(size)
    for cell in cells:
        groups = [months.index(cell["month"]), m + cities.index(cell[config.CITY_FEATURE])]
        a[np.ix_(groups, groups)] += cell["n"]
        b[groups] += cell["y"]
        for i, t in enumerate(TRAITS, start=size - len(TRAITS)):
            a[groups, i] += cell[t]
            a[i, groups] += cell[t]
            b[i] += cell[f"{t}*y"]
            for j, u in enumerate(TRAITS[i - size + len(TRAITS):], start=i):
                a[i, j] += cell[f"{t}*{u}"]
                a[j, i] = a[i, j]
    scale = np.sqrt(np.where(np.diag(a) > 0, np.diag(a), 1.0))
    scaled = a / np.outer(scale, scale)
    inverse = np.linalg.pinv(scaled, rcond=1e-11, hermitian=True)
    effects = inverse @ (b / scale) / scale
    # A difference is determined if it lies in the space that the rows span.
    spanned = (inverse @ scaled) * scale[None, :] / scale[:, None]
    out = {}
    for i, month in enumerate(months):
        contrast = np.zeros(size)
        contrast[i] += 1
        contrast[0] -= 1
        out[month] = float(effects[i] - effects[0]) if np.abs(contrast @ spanned - contrast).max() < OPEN else None
    return out


def price_index_by_month(clean: DataFrame) -> DataFrame:
    """Per month of publication: listings, median price per m2 (millions) and the index, 100 in the earliest month."""
    rows = lump_rare(clean).where(F.col("start_date").isNotNull()).select(
        F.trunc("start_date", "month").alias("month"), config.CITY_FEATURE, F.log("area").alias("ln_area"), F.col("bedrooms").cast("double"),
        F.col("bathrooms").cast("double"), F.col("is_house").cast("double"), F.log("price_per_m2").alias("y"), "price_per_m2")
    # One effect per month: no more than the export has months.
    effects = month_effects(_moments(rows))
    index = clean.sparkSession.createDataFrame(
        [(month, None if e is None else 100 * math.exp(e)) for month, e in effects.items()], "month DATE, price_index DOUBLE")
    stats = grouped_stats(rows, ["month"], [F.count(F.lit(1)).alias("listings")], {"m2": "price_per_m2"})
    return stats.join(F.broadcast(index), "month").select("month", "listings", (F.col("m2") / 1_000_000).alias("m2_price"), "price_index")
