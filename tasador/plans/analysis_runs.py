"""Valuation and segmentation runs shared by the reports of one session."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador import config
from tasador.operators import modeling as M
from tasador.operators import segmentation as S
from tasador.operators import valuation as V
from tasador.plans.cleaning_run import clean_table
from tasador.plans.memo import folder_state, once
from tasador.plans.model_run import model_run
from tasador.session import dealt_out, land, scratch_path


def _key(spark: SparkSession, data_dir: str, *extra) -> tuple:
    return ("analysis", folder_state(spark, data_dir), *extra)


def fold_estimates(spark: SparkSession, data_dir: str, shuffled: bool = False) -> DataFrame:
    """row_id, fold and out-of-fold estimate of the downstream boosted model, landed once."""
    def build() -> DataFrame:
        run = model_run(spark, data_dir)
        feats = run.features.drop("split", "split_key")
        folded = V.assign_folds(feats, shuffled=shuffled, count=run.rows)
        folded = land(folded, scratch_path(spark, "folded_features"))
        estimates = V.out_of_fold(folded, lambda train: M.fit_boosted(train, with_city=True))
        return land(estimates, scratch_path(spark, "fold_estimates"))

    return once(_key(spark, data_dir, "folds", shuffled), build)


def valuation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean listing with its estimate, gap and price status."""
    def build() -> DataFrame:
        clean = clean_table(spark, data_dir).select("row_id", "id", "price_m")
        est = fold_estimates(spark, data_dir).select("row_id", "estimate")
        alerts = V.price_status(clean.join(dealt_out(est), "row_id")).select(
            "row_id", "id", "price_m", "estimate", "gap_pct", "price_status"
        )
        return land(alerts, scratch_path(spark, "valuation_alerts"))

    return once(_key(spark, data_dir, "alerts"), build)


@dataclass
class SegmentRun:
    z: DataFrame
    labels: DataFrame
    centres: list
    inertia: float
    names: DataFrame
    stats: DataFrame


def segment_run(spark: SparkSession, data_dir: str, k: int = config.SEGMENT_K) -> SegmentRun:
    """Standardised variables, the best of ten K-Means fits, and the named profile."""
    def build() -> SegmentRun:
        clean = clean_table(spark, data_dir)
        z = standardized(spark, data_dir)
        labels, centres, inertia = S.kmeans(z, k=k)
        labels = land(labels, scratch_path(spark, f"kmeans_{k}"))
        stats = land(S.segment_profile_stats(clean, labels), scratch_path(spark, f"profile_{k}"))
        names = S.name_segments(spark, stats) if k == config.SEGMENT_K else None
        return SegmentRun(z, labels, centres, inertia, names, stats)

    return once(_key(spark, data_dir, "segments", k), build)


def standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """The z-scores of the segmentation variables, landed once per session."""
    return once(
        _key(spark, data_dir, "z"),
        lambda: land(S.standardize(clean_table(spark, data_dir)), scratch_path(spark, "standardized")),
    )


def silhouette_by_k(spark: SparkSession, data_dir: str, ks: list[int] | None = None) -> DataFrame:
    """Inertia on all rows and mean silhouette on the shared sample, per k."""
    ks = ks if ks is not None else config.K_RANGE
    z = standardized(spark, data_dir)
    sample = S.silhouette_sample_rows(z)
    # The sweeps for different k are independent: fit them side by side.
    with ThreadPoolExecutor(max_workers=len(ks)) as pool:
        runs = dict(zip(ks, pool.map(lambda k: segment_run(spark, data_dir, k), ks)))
    inertias = {}
    for k in ks:
        run = runs[k]
        inertias[k] = run.inertia
        # The sample is capped; the labels are as many as the listings.
        sample = F.broadcast(sample).join(run.labels.withColumnRenamed("cluster", f"k{k}"), "row_id")
    scores = S.silhouette_scores(sample, [f"k{k}" for k in ks])
    means = scores.agg(*[F.avg(f"s_k{k}").alias(f"k{k}") for k in ks]).first()
    rows = [(k, float(inertias[k]), float(means[f"k{k}"]) if means[f"k{k}"] is not None else None) for k in ks]
    return spark.createDataFrame(rows, "k INT, inertia DOUBLE, silhouette DOUBLE")
