"""Report assembly: the quality section, the market path, and the full analysis
with its BI feed and summary document.

Every section is built from small report tables (top-k lists, per-rule and
per-column counts, per-cluster profiles), folded into one row; no listing
rows are collected.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasador.operators import market, quality
from tasador.plans import jobs
from tasador.plans.cleaning_run import clean_table
from tasador.plans.model_run import model_run
from tasador.session import land, scratch_path
from tasador.sources import sinks
from tasador.sources.tables import read_column_roles, read_listings, table_path


def _one_row(**tables: DataFrame) -> DataFrame:
    """Fold several report tables (arrays) and one-row tables (structs) into one row."""
    parts = {}
    for name, df in tables.items():
        parts[name] = df
    return sinks.summary_document(parts)


def _array(df: DataFrame, order: list[str] | None = None) -> DataFrame:
    return sinks.table_as_array(df, order)


def diagnosis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten quality diagnoses of the raw listings, as one summary row.

    One pass over the listings counts for most of them; duplicates and the preview read the values as stored.
    """
    raw = read_listings(spark, data_dir)
    raw_as_stored = read_listings(spark, data_dir, nan_as_null=False)
    counts = land(quality.diagnosis_counts(raw), scratch_path(spark, "diagnosis"))
    of = lambda name: counts.select(f"{name}.*")
    size = quality.input_size_mb(spark, table_path(data_dir, "listings"))
    return _one_row(
        overview=of("overview").withColumn("input_mb", F.round(F.lit(size), 1)),
        preview=_array(quality.listing_preview(raw_as_stored), ["row_id"]),
        columns=_array(quality.column_catalog(raw, read_column_roles(spark, data_dir), of("missing")), ["column_name"]),
        nulls=_array(quality.null_profile(raw, counts=of("missing")), ["rank"]),
        duplicates=quality.duplicate_counts(raw_as_stored),
        rules=_array(quality.violations_as_rows(of("rules")), ["rule"]),
        text=of("text"),
        area=quality.coverage_report(of("area")),
        redundant=quality.redundancy_report(of("redundant")),
    )


def market_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven market reports on the clean table, as one summary row."""
    clean = clean_table(spark, data_dir)
    return _one_row(
        cities=_array(market.price_by_city(clean), ["rank"]),
        zones=_array(market.price_by_zone(clean), ["rank"]),
        correlations=_array(market.target_correlations(clean), ["feature"]),
        support=jobs.support_correlation(spark, data_dir),
        sample_limits=market.scatter_sample(clean).select("area_p99", "price_p99").limit(1),
        rotation=_array(market.time_on_market(clean), ["rank"]),
        active=market.active_share(clean),
    )


def cleaning_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_row(
        audit=_array(jobs.cleaning_audit(spark, data_dir), ["step"]),
        totals=jobs.cleaning_totals(spark, data_dir),
        top_rules=_array(jobs.top_rules(spark, data_dir), ["rank"]),
        by_cause=_array(jobs.audit_by_cause(spark, data_dir), ["cause"]),
    )


def market_statistics_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnose the raw listings, clean them and produce the market reports: one nested row."""
    return _one_row(
        quality=diagnosis_summary(spark, data_dir),
        cleaning=cleaning_section(spark, data_dir),
        exploration=market_statistics(spark, data_dir),
    )


def model_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_row(
        metrics=_array(jobs.compare_models(spark, data_dir), ["r2_rank"]),
        negative=jobs.negative_predictions(spark, data_dir),
        importance=_array(jobs.importance_share(spark, data_dir), ["feature"]),
        by_city=_array(jobs.holdout_metrics_by_city(spark, data_dir), ["city_ml"]),
    )


def segmentation_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_row(
        select_k=_array(jobs.select_k(spark, data_dir), ["k"]),
        profile=_array(jobs.segment_profile(spark, data_dir), ["order_no"]),
    )


def valuation_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return _one_row(
        statuses=_array(jobs.status_counts(spark, data_dir), ["price_status"]),
        underpriced=_array(jobs.most_underpriced(spark, data_dir), ["rank"]),
        rotation=_array(jobs.time_on_market_by_status(spark, data_dir), ["price_status"]),
        overpriced_slower=jobs.overpriced_slower(spark, data_dir),
    )


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported figure and table of the analysis in one nested row.

    The clean table and the split are built first; the sections are then
    independent and are computed side by side (each is a set of Spark jobs).
    """
    on_clean = {
        "cleaning": cleaning_section,
        "exploration": market_statistics,
        "segmentation": segmentation_section,
    }
    on_split = {"models": model_section, "valuation": valuation_section}
    with ThreadPoolExecutor(max_workers=1 + len(on_clean) + len(on_split)) as pool:
        # Each section starts as soon as its input exists: the raw diagnosis at once,
        # clean-table sections after cleaning, model sections after the split.
        futures = {"quality": pool.submit(diagnosis_summary, spark, data_dir)}
        jobs.clean_listings(spark, data_dir)
        futures.update({name: pool.submit(build, spark, data_dir) for name, build in on_clean.items()})
        model_run(spark, data_dir)
        futures.update({name: pool.submit(build, spark, data_dir) for name, build in on_split.items()})
        order = ["quality", "cleaning", "exploration", "models", "segmentation", "valuation"]
        sections = {name: futures[name].result() for name in order}
    sections["kpis"] = jobs.headline_kpis(spark, data_dir)
    return _one_row(**sections)


def write_summary_document(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the summary document as JSON and return it read back."""
    target = path or scratch_path(spark, "summary")
    sinks.write_summary(summary(spark, data_dir), target)
    return sinks.read_summary(spark, target)


def export_bi(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the BI feed CSV and return the feed."""
    # Segments and out-of-fold estimates are independent: build them side by side.
    with ThreadPoolExecutor(max_workers=2) as pool:
        segments = pool.submit(jobs.listing_segmentation, spark, data_dir)
        alerts = pool.submit(jobs.valuation_alerts, spark, data_dir)
        feed = sinks.bi_feed(clean_table(spark, data_dir), segments.result(), alerts.result())
    sinks.write_bi_csv(feed, path or scratch_path(spark, "bi_feed"))
    return feed


def full_analysis_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All three paths, then the BI feed and the summary document; returns the summary row."""
    base = out_dir.rstrip("/") if out_dir else scratch_path(spark, "analysis")
    # The summary computes every section side by side; the feed then reuses its segments and estimates.
    summary_doc = write_summary_document(spark, data_dir, f"{base}/summary")
    export_bi(spark, data_dir, f"{base}/bi_feed")
    return summary_doc
