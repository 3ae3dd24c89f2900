"""Valuation: out-of-fold price estimates, price status and the alerts built on them.

Folds are assigned without a global sort: contiguous folds cut the row_id
order at exact ranks, shuffled folds cut a seeded hash order the same way. The
fold models are independent, so they are fitted concurrently from driver
threads (each fit is itself a distributed Spark job).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador import config
from tasador.functions.columns import pct, seeded_key
from tasador.functions.order_stats import bucket_by_cuts, fold_cut_ranks, interpolated_quantiles, rank_cuts
from tasador.operators.cleaning import derive_features, first_failed_step, prepare_rows, unit_prices
from tasador.operators.market import closed_listings, grouped_stats
from tasador.operators.modeling import FittedModel, metric_columns, model_features
from tasador.session import dealt_out, land, scratch_path


def assign_folds(df: DataFrame, folds: int = config.FOLDS, shuffled: bool = False, seed: int = config.SEED,
                 count: int | None = None) -> DataFrame:
    """Add ``fold`` (1..folds). Contiguous in row_id order, or in a seeded hash order.

    Sizes follow the contiguous rule (the first n mod folds are one row larger)
    and do not depend on partitioning.
    """
    n = count if count is not None else df.count()
    key = "_fold_key"
    keyed = df.withColumn(key, seeded_key(seed, "row_id") if shuffled else F.col("row_id"))
    cuts = rank_cuts(keyed, key, "row_id", fold_cut_ranks(n, folds), count=n) if n else []
    fold = bucket_by_cuts(key, "row_id", cuts) if cuts else F.lit(1)
    return keyed.withColumn("fold", fold.cast("int")).drop(key)


def out_of_fold(features: DataFrame, fit, folds: int = config.FOLDS, parallelism: int = config.FOLDS) -> DataFrame:
    """Estimate every row with a model fitted on the other folds only.

    ``features`` carries ``fold``; ``fit(train_df)`` returns a fitted model with
    ``predict``. Returns row_id, fold and estimate (the model's prediction).
    """
    def one(f: int) -> DataFrame:
        model = fit(features.where(F.col("fold") != f))
        return model.predict(features.where(F.col("fold") == f)).select(
            "row_id", "fold", F.col("prediction").alias("estimate")
        )

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(one, range(1, folds + 1)))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def price_status(df: DataFrame, threshold: float = config.GAP_THRESHOLD) -> DataFrame:
    """gap_pct = 100 × (price − estimate) / estimate, and below / near / above at ±threshold."""
    gap = F.try_divide(F.lit(100.0) * (F.col("price_m") - F.col("estimate")), F.when(F.col("estimate") != 0, F.col("estimate")))
    status = (
        F.when(gap < -threshold, config.BELOW).when(gap > threshold, config.ABOVE).otherwise(config.NEAR)
    )
    return df.withColumn("gap_pct", gap).withColumn("price_status", status)


def city_label(city: Column, model: FittedModel) -> Column:
    """A city as the model knows it: by name, or as one of the others."""
    return F.when(city.isin(model.details["cities"]), city).otherwise(config.OTHER)


def forward_model_test(clean: DataFrame, fit, parallelism: int = config.FOLDS) -> DataFrame:
    """Per quarter of publication but the first: how well a model fitted on all earlier quarters estimates its listings.

    ``fit`` makes a model from training features. ``drift_pct`` is the median
    gap between price and estimate; above 0, prices outgrew the model.
    """
    rows = clean.where(F.col("start_date").isNotNull()).withColumn("quarter", F.trunc("start_date", "quarter"))
    sizes = dict(rows.groupBy("quarter").count().orderBy("quarter").collect())

    def one(quarter) -> tuple:
        train = model_features(rows.where(F.col("quarter") < quarter))
        model, (median,) = fit(train), interpolated_quantiles(train, config.LABEL, [0.5])
        own = rows.where(F.col("quarter") == quarter).withColumn(config.CITY_FEATURE, city_label(F.col("city"), model))
        scored = land(model.predict(own).select(config.LABEL, "prediction"), scratch_path(clean.sparkSession, "quarter_estimates"))
        quality = scored.agg(*metric_columns(), F.avg(F.abs(F.col(config.LABEL) - median)).alias("baseline")).first()
        gaps = price_status(scored.withColumnRenamed("prediction", "estimate"))
        (drift,) = interpolated_quantiles(gaps, "gap_pct", [0.5])
        earlier = sum(n for q, n in sizes.items() if q < quarter)
        return quarter, earlier, sizes[quarter], quality["r2"], quality["mae"], quality["mape"], quality["baseline"], drift

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        tested = list(pool.map(one, list(sizes)[1:]))
    return clean.sparkSession.createDataFrame(
        tested, "quarter DATE, train_rows BIGINT, test_rows BIGINT, r2 DOUBLE, mae DOUBLE, mape DOUBLE, baseline_mae DOUBLE, drift_pct DOUBLE")


def value_new_listings(records: DataFrame, listings: DataFrame, model: FittedModel) -> DataFrame:
    """Estimate and price status of delivered records whose id is not among the ``listings``.

    Only records that pass the row-wise cleaning rules are valued. ``model``
    knows its cities by name and takes all others as one.
    """
    ids = records.where(F.col("id").isNotNull()).select("id").distinct()
    # The few delivered ids go to the many listings, not the other way round.
    known = listings.select("id").join(ids, "id", "left_semi").distinct()
    new = records.where(F.col("id").isNotNull()).join(known, "id", "left_anti")
    kept = derive_features(unit_prices(prepare_rows(new).where(first_failed_step().isNull())))
    valued = model.predict(kept.withColumn(config.CITY_FEATURE, city_label(F.col("city"), model))).withColumnRenamed("prediction", "estimate")
    return price_status(valued).select(
        "file_name", "record", "id", config.CITY_FEATURE, "area", "price_m", "estimate", "gap_pct", "price_status")


def valuation_ranges(estimates: DataFrame, share: float = config.RANGE_SHARE, min_rows: int = config.RANGE_MIN_ROWS) -> DataFrame:
    """A price range around each out-of-fold estimate that about ``share`` of such homes keep to, and the price status by it.

    ``estimates`` has row_id, fold, city_ml, price_m and estimate. The ranges
    of a fold follow the errors on the log scale in the other folds, of the
    same city where those are at least ``min_rows``, else of all cities.
    """
    error = F.log1p("price_m") - F.log1p("estimate")
    folds = estimates.select("fold").distinct().withColumnRenamed("fold", "for_fold")
    # A few folds: each error counts for all but its own.
    others = estimates.select("fold", config.CITY_FEATURE, error.alias("error")).join(F.broadcast(folds), F.col("fold") != F.col("for_fold"))
    tails = [(1 - share) / 2, (1 + share) / 2]

    def bounds(*keys: str) -> DataFrame:
        # At most a row per fold and city.
        return others.groupBy(F.col("for_fold").alias("fold"), *keys).agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("error", tails, 10_000).alias("bounds"))

    own = bounds(config.CITY_FEATURE).where(F.col("n") >= min_rows).select("fold", config.CITY_FEATURE, F.col("bounds").alias("own"))
    ranged = estimates.join(F.broadcast(own), ["fold", config.CITY_FEATURE], "left").join(F.broadcast(bounds()), "fold", "left")
    bound = lambda i: F.expm1(F.log1p("estimate") + F.coalesce("own", "bounds")[i])
    ranged = ranged.withColumn("low", bound(0)).withColumn("high", bound(1))
    status = F.when(F.col("price_m") < F.col("low"), config.BELOW).when(F.col("price_m") > F.col("high"), config.ABOVE).otherwise(config.NEAR)
    return ranged.select("row_id", config.CITY_FEATURE, "price_m", "estimate", "low", "high", status.alias("price_status"))


def status_counts(alerts: DataFrame) -> DataFrame:
    """Listings and share per price status; all three statuses always appear."""
    spark = alerts.sparkSession
    statuses = spark.createDataFrame([(s, i) for i, s in enumerate(config.STATUSES)], "price_status STRING, _o INT")
    counts = alerts.groupBy("price_status").agg(F.count(F.lit(1)).alias("_n"))
    total = alerts.agg(F.count(F.lit(1)).alias("_total"))
    # Both sides are at most three rows and one row.
    joined = statuses.join(F.broadcast(counts), "price_status", "left").crossJoin(F.broadcast(total))
    return joined.select(
        "price_status",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("listings"),
        pct(F.coalesce(F.col("_n"), F.lit(0)), F.col("_total")).alias("share_pct"),
    ).orderBy("_o")


def most_underpriced(alerts: DataFrame, clean: DataFrame, n: int = 5) -> DataFrame:
    """The n listings priced furthest below their estimate (ties by row_id)."""
    below = alerts.where(F.col("price_status") == config.BELOW).select("row_id", "estimate", "gap_pct")
    top = below.orderBy("gap_pct", "row_id").limit(n)
    joined = F.broadcast(top).join(clean.select("row_id", "city", "zone", "area", "bedrooms", "price_m"), "row_id")
    return joined.select(
        "row_id", "city", "zone", "area", "bedrooms", "price_m", "estimate", "gap_pct",
        F.row_number().over(Window.orderBy("gap_pct", "row_id")).cast("int").alias("rank"),
    ).orderBy("rank")


def time_on_market_by_status(alerts: DataFrame, clean: DataFrame, slow: int = config.SLOW_DAYS) -> DataFrame:
    """Closed listings per price status: count, median days and share slower than ``slow`` (1 decimal)."""
    rows = closed_listings(clean.select("row_id", "is_active", "days_listed")).join(
        dealt_out(alerts.select("row_id", "price_status")), "row_id"
    )
    stats = grouped_stats(
        rows, ["price_status"],
        [F.count(F.lit(1)).cast("bigint").alias("listings"),
         pct(F.count_if(F.col("days_listed") > slow), F.count(F.lit(1)), 1).alias("slow_pct")],
        {"_median": "days_listed"},
    )
    return stats.select("price_status", "listings", F.bround("_median", 1).alias("median_days"), "slow_pct")


def overpriced_slower(rotation: DataFrame, margin: float = config.SLOWER_MARGIN_DAYS) -> DataFrame:
    """Whether listings above their estimate stay clearly longer than those near it."""
    agg = rotation.agg(
        F.max(F.when(F.col("price_status") == config.ABOVE, F.col("median_days"))).alias("above_days"),
        F.max(F.when(F.col("price_status") == config.NEAR, F.col("median_days"))).alias("near_days"),
    )
    return agg.select(
        "above_days", "near_days", ((F.col("above_days") - F.col("near_days")) > margin).alias("slower")
    )


def headline_kpis(spark: SparkSession, cities: DataFrame, zones: DataFrame, rotation: DataFrame,
                  metrics: DataFrame, statuses: DataFrame, audit: DataFrame) -> DataFrame:
    """The figures behind the written conclusions, in one row (null where a source is empty)."""
    one = [
        cities.agg(F.min_by("city", "rank").alias("top_city"), F.min_by("m2_price", "rank").alias("top_city_m2")),
        zones.agg(
            F.max_by("zone", "rank").alias("dearest_zone"), F.max_by("m2_price", "rank").alias("dearest_zone_m2"),
            F.min_by("zone", "rank").alias("cheapest_zone"), F.min_by("m2_price", "rank").alias("cheapest_zone_m2"),
        ),
        rotation.agg(F.min_by("city", "rank").alias("slowest_city"),
                     F.min_by("median_days", "rank").alias("slowest_city_days")),
        metrics.agg(
            F.max(F.when(F.col("model") == config.MODEL_BOOSTED_CITY, F.col("r2"))).alias("r2_with_city"),
            F.max(F.when(F.col("model") == config.MODEL_BOOSTED, F.col("r2"))).alias("r2_without_city"),
            F.max(F.when(F.col("model") == config.MODEL_BOOSTED_CITY, F.col("mae"))).alias("mae_with_city"),
            F.max(F.when(F.col("model") == config.MODEL_BOOSTED_CITY, F.col("mape"))).alias("mape_with_city"),
        ),
        statuses.agg(F.max(F.when(F.col("price_status") == config.BELOW, F.col("listings"))).cast("bigint")
                     .alias("below_count")),
        audit.agg(pct(F.max_by("rows_left", "step"), F.min_by("rows_left", "step")).alias("kept_pct")),
    ]
    row = one[0]
    # Every part is a single-row aggregate.
    for part in one[1:]:
        row = row.crossJoin(part)
    return row
