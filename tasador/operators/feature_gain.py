"""What a price estimate gains from traits that the main export lacks.

The second listing source records zone, stratum and building age. The same
boosted model is fitted on it with and without them, on one split.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasador import config
from tasador.functions.columns import nans_to_nulls
from tasador.operators.modeling import assign_split, fit_boosted, regression_metrics
from tasador.session import cut_lineage

BASE = ["area", "bedrooms", "bathrooms", "is_house"]
#: Numeric and text columns that each set of features adds to the base.
ADDED = {
    "base": ([], []),
    "zone": ([], ["neighbourhood"]),
    "stratum": (["stratum"], []),
    "age": ([], ["age_band"]),
    "all": (["stratum"], ["neighbourhood", "age_band"]),
}
#: Stands for a missing number. It lies below every real one, so a tree can set these rows apart.
MISSING = -1.0


def support_features(support: DataFrame) -> DataFrame:
    """Traits and price (millions) of the homes within the cleaning's bounds; repeated advertisements count once."""
    homes = nans_to_nulls(support).where(F.col("area").between(*config.AREA_RANGE) & F.col("price").between(*config.PRICE_RANGE))
    once = homes.groupBy(*[c for c in homes.columns if c != "support_id"]).agg(F.min("support_id").alias("row_id"))
    number = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(c)
    return once.select("row_id", *[number(c) for c in ("area", "bedrooms", "bathrooms", "stratum")],
                       F.col("property_kind").eqNullSafe(config.HOUSE).cast("double").alias("is_house"),
                       "neighbourhood", "age_band", (F.col("price") / 1_000_000).alias(config.LABEL))


def _frequent(train: DataFrame, column: str) -> DataFrame:
    """``train`` with the values of ``column`` that fill no leaf of a tree set to null, as unseen values are later.

    Trees sort values by the prices of their rows, so rare ones would only teach them those prices by heart.
    """
    frequent = train.groupBy(column).count().where(F.col("count") >= config.BOOST_MIN_LEAF).select(column, F.col(column).alias("_known"))
    return train.join(frequent, column, "left").drop(column).withColumnRenamed("_known", column)


def gain_from_missing_features(support: DataFrame) -> DataFrame:
    """Holdout error of the boosted price model per set of features, and its gain over the base set in percent."""
    homes = cut_lineage(assign_split(support_features(support)))
    test = homes.where("split = 'test'")
    train = homes.where("split = 'train'")
    for column in ("neighbourhood", "age_band"):
        train = _frequent(train, column)
    train = cut_lineage(train)

    def scored(name: str) -> DataFrame:
        numbers, texts = ADDED[name]
        model = fit_boosted(train, features=BASE + numbers, categories=texts)
        return model.predict(test).select(F.lit(name).alias("feature_set"), config.LABEL, "prediction")

    with ThreadPoolExecutor(len(ADDED)) as pool:
        sets = list(pool.map(scored, ADDED))
    rows = sets[0]
    for other in sets[1:]:
        rows = rows.unionByName(other)
    # One row per set of features.
    metrics = cut_lineage(regression_metrics(rows, ["feature_set"]))
    base = metrics.where("feature_set = 'base'").select(F.col("mae").alias("base_mae"))
    return metrics.crossJoin(F.broadcast(base)).select(
        "feature_set", F.col("rows").alias("test_rows"), "r2", "mae", "mape",
        (100 * F.try_divide(F.col("base_mae") - F.col("mae"), F.col("base_mae"))).alias("mae_gain_pct"))
