"""Price models on the clean table: features, an exact seeded split, baselines,
least squares, gradient-boosted trees, holdout metrics and feature importance.

Scale notes
- The split ranks rows by a seeded 64-bit hash of ``row_id`` and finds the
  exact cut-off with bracketed order statistics, so it needs no global sort,
  is independent of partitioning and gives exactly ceil(share × n) test rows.
- Least squares is solved from distributed second moments (``covar_pop``, one
  pass, partial aggregation); only the 5 × 5 system reaches the Spark driver.
- Boosting is MLlib's ``GBTRegressor``; the city enters as a nominal feature
  (category-set splits), not as one-hot columns.
- Permutation importance works on a capped, fixed set of holdout rows, as the
  method prescribes, and scores every shuffled copy in one ``transform``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
from pyspark import SparkContext
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador import config
from tasador.functions.columns import seeded_key
from tasador.functions.order_stats import interpolated_quantiles, order_statistics
from tasador.session import cut_lineage


# ---------------------------------------------------------------- features

def lump_rare(clean: DataFrame, col: str = "city", keep: int = config.KEEP_CITIES, other: str = config.OTHER,
              out: str = config.CITY_FEATURE) -> DataFrame:
    """Keep the ``keep`` most frequent values of ``col`` (ties by name) and lump the rest as ``other``."""
    counts = clean.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    # At most ``keep`` rows: a bounded broadcast side.
    top = counts.orderBy(F.desc("_n"), F.asc(col)).limit(keep).select(F.col(col), F.col(col).alias("_kept"))
    return clean.join(F.broadcast(top), col, "left").withColumn(
        out, F.coalesce(F.col("_kept"), F.lit(other))
    ).drop("_kept")


def model_features(clean: DataFrame) -> DataFrame:
    """Numeric features, the lumped city label and the price label for each clean row."""
    lumped = lump_rare(clean)
    return lumped.select(
        "row_id",
        F.col("area").cast("double"),
        F.col("bedrooms").cast("double"),
        F.col("bathrooms").cast("double"),
        F.col("is_house").cast("double"),
        config.CITY_FEATURE,
        F.col(config.LABEL).cast("double"),
    )


# ---------------------------------------------------------------- split

def test_size(n: int, share: float = config.TEST_SHARE) -> int:
    """ceil(share × n) computed exactly on the decimal share."""
    frac = Fraction(str(share))
    return -((-n * frac.numerator) // frac.denominator)


def assign_split(df: DataFrame, share: float = config.TEST_SHARE, seed: int = config.SEED,
                 count: int | None = None) -> DataFrame:
    """Add ``split`` ('test' or 'train') and ``split_key``: exactly ceil(share × n) test rows.

    Rows are ranked by a seeded hash of row_id (ties by row_id); the first k are
    the test rows. The k-th key is found with bracketed order statistics.
    """
    n = count if count is not None else df.count()
    k = test_size(n, share)
    keyed = df.withColumn("split_key", seeded_key(seed, "row_id"))
    if k == 0:
        return keyed.withColumn("split", F.lit("train"))
    if k >= n:
        return keyed.withColumn("split", F.lit("test"))
    (cut,) = order_statistics(keyed, "split_key", [k - 1], count=n)
    below = keyed.where(F.col("split_key") < cut).count()
    # Rows sharing the cut-off key: keep the lowest row_ids (a 64-bit tie is very rare).
    at_cut = keyed.where(F.col("split_key") == cut)
    (last_id,) = order_statistics(at_cut, "row_id", [k - below - 1])
    is_test = (F.col("split_key") < cut) | ((F.col("split_key") == cut) & (F.col("row_id") <= last_id))
    return keyed.withColumn("split", F.when(is_test, "test").otherwise("train"))


# ---------------------------------------------------------------- models

@dataclass
class FittedModel:
    """A fitted price model: ``predict`` adds a ``prediction`` column (price in millions)."""

    name: str
    predict: object
    details: dict = field(default_factory=dict)


def fit_median(train: DataFrame, label: str = config.LABEL, log_target: bool = False) -> FittedModel:
    """Baseline predicting the training median; on the log scale if ``log_target``."""
    target = "_y"
    values = train.select(F.log1p(label).alias(target) if log_target else F.col(label).alias(target))
    (m,) = interpolated_quantiles(values, target, [0.5])
    value = math.expm1(m) if (log_target and m is not None) else m

    def predict(df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", F.lit(value).cast("double"))

    return FittedModel("median_log" if log_target else "median", predict, {"value": value})


def fit_linear(train: DataFrame, features: list[str] | None = None, label: str = config.LABEL) -> FittedModel:
    """Ordinary least squares with intercept; the minimum-norm solution when features are collinear."""
    feats = features if features is not None else config.NUMERIC_FEATURES
    cols = feats + [label]
    aggs = [F.count(F.lit(1)).alias("n")] + [F.avg(c).alias(f"m_{c}") for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_pop(a, b).alias(f"c_{a}__{b}"))
    row = train.agg(*aggs).first()
    p = len(feats)
    cov = np.zeros((p, p))
    xy = np.zeros(p)
    for i, a in enumerate(feats):
        for j, b in enumerate(feats):
            key = f"c_{a}__{b}" if i <= j else f"c_{b}__{a}"
            cov[i, j] = row[key] or 0.0
        xy[i] = row[f"c_{a}__{label}"] or 0.0
    coef = np.linalg.pinv(cov) @ xy
    means = np.array([row[f"m_{c}"] or 0.0 for c in feats])
    intercept = float((row[f"m_{label}"] or 0.0) - means @ coef)
    expr = F.lit(intercept)
    for c, b in zip(feats, coef):
        expr = expr + F.col(c) * F.lit(float(b))

    def predict(df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", expr.cast("double"))

    return FittedModel("linear", predict, {"intercept": intercept, "coefficients": dict(zip(feats, coef.tolist()))})


def right_size(df: DataFrame, rows: int, rows_per_partition: int = 200_000) -> DataFrame:
    """Repartition a training table so each task holds about ``rows_per_partition`` rows.

    Iterative learners launch several jobs per round; fewer, fuller tasks keep
    the per-round overhead low on small inputs while large inputs keep full
    parallelism.
    """
    target = max(1, math.ceil(rows / rows_per_partition))
    return df.repartition(target) if df.rdd.getNumPartitions() != target else df


def best_round(errors: list[float], patience: int = config.BOOST_PATIENCE) -> int:
    """Rounds to keep: up to the smallest validation error before ``patience`` rounds in a row brought none smaller."""
    best = 0
    for i, error in enumerate(errors):
        if error < errors[best]:
            best = i
        elif i - best >= patience:
            break
    return best + 1


def first_rounds(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The boosted model as it was after ``rounds`` rounds: later trees change no earlier one."""
    fitted, context = model._java_obj, SparkContext._active_spark_context
    regression = context._jvm.org.apache.spark.ml.regression
    trees = context._gateway.new_array(regression.DecisionTreeRegressionModel, rounds)
    weights = context._gateway.new_array(context._jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(fitted.trees()[:rounds], fitted.treeWeights()[:rounds])):
        trees[i], weights[i] = tree, weight
    kept = GBTRegressionModel(regression.GBTRegressionModel(fitted.uid(), trees, weights, fitted.numFeatures()))
    return kept.setFeaturesCol(model.getFeaturesCol()).setPredictionCol(model.getPredictionCol())


def _bin_cuts(train: DataFrame, features: list[str]) -> dict[str, list[float]]:
    """Quantiles that part each feature with more than ``BOOST_BINS`` values into so many bins, one of them for missing values."""
    inner = config.BOOST_BINS - 1
    found = train.agg(*[F.struct(F.approx_count_distinct(c), F.percentile_approx(F.col(c).cast("double"), [i / inner for i in range(1, inner)])).alias(c)
                        for c in features]).first() if features else {}
    many = {c: {v for v in found[c][1] if not math.isnan(v)} for c in features if found[c][0] > config.BOOST_BINS}
    return {c: [-math.inf, *sorted(cuts), math.inf] for c, cuts in many.items() if cuts}


def fit_boosted(train: DataFrame, with_city: bool = False, label: str = config.LABEL, seed: int = config.SEED,
                rounds: int = config.BOOST_ROUNDS, count: int | None = None, features: list[str] | None = None,
                categories: list[str] | None = None) -> FittedModel:
    """Gradient-boosted trees on ln(1 + price) from the numeric features, optionally with the city.

    ``features`` and ``categories`` name other numeric and text columns to learn from.

    Predictions are mapped back with exp(x) − 1, without bias correction.
    Rows that fall into the same bins in every feature lead to the same trees
    as one row with their mean and number. So the trees grow on those, and a
    round costs no more for many listings than for few.
    Above ``BOOST_EARLY_STOP_ROWS`` training rows a seeded 10 % validation
    share decides how many rounds to keep.
    """
    n = count if count is not None else train.count()
    feats = features if features is not None else config.NUMERIC_FEATURES
    texts = categories if categories is not None else [config.CITY_FEATURE] * with_city
    indexers = [StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc").fit(train)
                for c in texts]
    cuts = _bin_cuts(train, feats)
    binned = {c: f"_{c}_bin" for c in cuts}
    bins = [Bucketizer(inputCols=list(cuts), outputCols=list(binned.values()), splitsArray=list(cuts.values()), handleInvalid="keep")] * bool(cuts)
    inputs = [*[binned.get(c, c) for c in feats], *[i.getOutputCol() for i in indexers]]
    assembler = VectorAssembler(inputCols=inputs, outputCol="_features", handleInvalid="keep")
    prep = PipelineModel(stages=[*indexers, *bins, assembler])
    early_stop = n > config.BOOST_EARLY_STOP_ROWS
    validation = F.pmod(seeded_key(seed + 1, "row_id"), F.lit(1000)) < int(config.BOOST_VALIDATION_SHARE * 1000)
    rows = train.withColumns({"_target": F.log1p(F.col(label)), "_weight": F.lit(1.0)})
    learned = PipelineModel(stages=[*indexers, *bins]).transform(rows.where(~validation) if early_stop else rows)
    # The sum drops the mark of a category that a bin number carries: bins have an order.
    alike = learned.groupBy(*[(F.col(c) + 0).alias(c) if c in binned.values() else F.col(c) for c in inputs]).agg(
        F.avg("_target").alias("_target"), F.sum("_weight").alias("_weight")).cache()
    groups, weight = alike.agg(F.count(F.lit(1)), F.coalesce(F.sum("_weight"), F.lit(0.0))).first()
    data = right_size(assembler.transform(alike).select("_features", "_target", "_weight"), groups).cache()
    least = config.BOOST_MIN_LEAF
    gbt = GBTRegressor(
        featuresCol="_features", labelCol="_target", weightCol="_weight", predictionCol="_log_pred",
        maxIter=rounds, stepSize=config.BOOST_RATE,
        # A leaf's rows are counted by weight; with too few rows for two leaves, the tree is a single one.
        maxDepth=config.BOOST_DEPTH if weight >= 2 * least else 0, minWeightFractionPerNode=min(0.5, (least - 0.5) / max(weight, 1.0)), seed=seed,
        maxBins=max([config.BOOST_BINS, *[len(i.labels) + 1 for i in indexers]]),
        lossType="squared", subsamplingRate=1.0,
    )
    try:
        model = gbt.fit(data)
        if early_stop:
            held_out = prep.transform(rows.where(validation)).select("_features", "_target", "_weight")
            kept = best_round(model.evaluateEachIteration(held_out, "squared"))
            if kept < model.getNumTrees:
                model = first_rounds(model, kept)
    finally:
        data.unpersist()
        alike.unpersist()

    return _boosted_model(prep, model)


def _boosted_model(prep: PipelineModel, model: GBTRegressionModel) -> FittedModel:
    indexers = [stage for stage in prep.stages if isinstance(stage, StringIndexerModel)]
    bins = [column for stage in prep.stages if isinstance(stage, Bucketizer) for column in stage.getOutputCols()]

    def predict(df: DataFrame) -> DataFrame:
        scored = model.transform(prep.transform(df))
        return scored.withColumn("prediction", F.expm1(F.col("_log_pred"))).drop(
            "_features", "_log_pred", *bins, *[i.getOutputCol() for i in indexers])

    cities = [label for i in indexers for label in i.labels]
    return FittedModel("boosted_city" if cities else "boosted", predict,
                       {"trees": model.getNumTrees, "prep": prep, "model": model, "cities": cities})


def save_boosted(model: FittedModel, path: str) -> None:
    """Write a boosted model to a new folder, for later sessions."""
    PipelineModel(stages=[model.details["prep"], model.details["model"]]).save(path)


def load_boosted(path: str) -> FittedModel:
    return _boosted_model(*PipelineModel.load(path).stages)


# ---------------------------------------------------------------- metrics

def metric_columns(label: str = config.LABEL, pred: str = "prediction") -> list[Column]:
    """R², RMSE, MAE and MAPE (%) on the price scale; R² is null for one row or a constant label."""
    e = F.col(pred) - F.col(label)
    n = F.count(F.lit(1))
    sst = F.var_pop(label) * n
    return [
        n.cast("bigint").alias("rows"),
        F.when(n > 1, F.lit(1.0) - F.try_divide(F.sum(e * e), F.when(sst > 0, sst))).alias("r2"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.lit(100.0) * F.avg(F.try_divide(F.abs(e), F.col(label)))).alias("mape"),
    ]


def regression_metrics(scored: DataFrame, by: list[str] | None = None) -> DataFrame:
    return scored.groupBy(*(by or [])).agg(*metric_columns())


def r2_value(scored: DataFrame) -> float | None:
    return regression_metrics(scored).first()["r2"]


# ---------------------------------------------------------------- importance

def permutation_importance(model: FittedModel, test: DataFrame, features: list[str] | None = None,
                           repeats: int = config.IMPORTANCE_REPEATS, cap: int = config.IMPORTANCE_ROWS,
                           seed: int = config.SEED, label: str = config.LABEL) -> DataFrame:
    """Mean R² drop when each feature is shuffled among the first ``cap`` holdout rows.

    ``test`` must carry ``split_key`` (the holdout order). All shuffled copies
    are built with seeded hash ranks and scored in one pass, then R² is
    computed per (feature, repeat).
    """
    feats = features if features is not None else config.NUMERIC_FEATURES + [config.CITY_FEATURE]
    base = test.orderBy("split_key", "row_id").limit(cap)
    # At most ``cap`` rows: windows without a partition key stay bounded.
    base = cut_lineage(base.withColumn("_pos", F.row_number().over(Window.orderBy("split_key", "row_id"))))
    copies = [base.withColumn("_feature", F.lit(None).cast("string")).withColumn("_repeat", F.lit(-1))]
    for f in feats:
        for r in range(repeats):
            shuffled = base.select(
                F.row_number().over(Window.orderBy(seeded_key(seed * 1000 + r, "row_id"), "row_id")).alias("_pos"),
                F.col(f).alias("_value"),
            )
            copy = (
                base.join(shuffled, "_pos")
                .withColumn(f, F.col("_value"))
                .drop("_value")
                .withColumn("_feature", F.lit(f))
                .withColumn("_repeat", F.lit(r))
            )
            copies.append(copy)
    stacked = copies[0]
    for c in copies[1:]:
        stacked = stacked.unionByName(c)
    scored = model.predict(stacked)
    r2 = scored.groupBy("_feature", "_repeat").agg(*metric_columns(label))
    baseline = r2.where(F.col("_feature").isNull()).select(F.col("r2").alias("_base"))
    drops = (
        r2.where(F.col("_feature").isNotNull())
        .crossJoin(F.broadcast(baseline))
        .groupBy("_feature")
        .agg(F.avg(F.col("_base") - F.col("r2")).alias("importance"))
    )
    return drops.select(
        F.col("_feature").alias("feature"),
        "importance",
        F.row_number().over(Window.orderBy(F.desc("importance"), "_feature")).cast("int").alias("rank"),
    ).orderBy("rank")


def importance_share(importance: DataFrame) -> DataFrame:
    """Each feature's share of the positive importance total, in percent."""
    positive = F.greatest(F.col("importance"), F.lit(0.0))
    total = F.sum(positive).over(Window.partitionBy())
    return importance.select(
        "feature", "importance",
        (F.lit(100.0) * F.try_divide(positive, F.when(total > 0, total))).alias("share_pct"),
    )


def _features_sql() -> str:
    from tasador.operators.cleaning import CLEANING_STEPS_SQL

    return "WITH " + CLEANING_STEPS_SQL + """,
counts AS (SELECT city, count(*) AS n FROM clean GROUP BY city),
kept AS (SELECT city FROM counts ORDER BY n DESC, city LIMIT 20),
features AS (
  SELECT c.row_id, CAST(c.area AS DOUBLE) AS area, CAST(c.bedrooms AS DOUBLE) AS bedrooms,
         CAST(c.bathrooms AS DOUBLE) AS bathrooms, CAST(c.is_house AS DOUBLE) AS is_house,
         coalesce(k.city, 'Otras') AS city_ml, c.price_m
  FROM clean c LEFT JOIN kept k ON k.city = c.city
)"""


# Equivalent SQL (DuckDB dialect), used to test the Spark result, over a ``listings`` view.
LUMP_RARE_CITIES_SQL = _features_sql() + "\nSELECT row_id, city_ml FROM features"
MODEL_FEATURES_SQL = _features_sql() + "\nSELECT * FROM features"
