"""One job per report or table: each takes a session and the folder holding the
input tables (``<name>.parquet``) and returns the result as a DataFrame.

Jobs that need the clean table share one cleaning run per session and folder
(see ``cleaning_run``), so a session that produces many reports cleans once.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tasador.functions.order_stats import interpolated_quantiles
from tasador.operators import audit as audit_ops
from tasador.operators import cleaning as C
from tasador.operators import market, modeling, quality, rentals, segmentation, supply, text_areas as areas, valuation
from tasador.operators import comparables, feature_gain, locations
from tasador.operators import price_index as index
from tasador.plans.analysis_runs import fold_estimates, segment_run, silhouette_by_k
from tasador.plans.analysis_runs import valuation_alerts as alerts_table
from tasador.plans.cleaning_run import audit_table, clean_run, clean_table
from tasador.plans.memo import folder_state, once
from tasador.plans.model_run import MODEL_NAMES, model_run
from tasador.plans.saved import mark_complete, newest_version, saved_path, saved_table, stream_folder, table_state
from tasador.operators import state
from tasador.session import cut_lineage, dealt_out, land, scratch_path
from tasador.sources import drops
from tasador.sources.tables import (
    read_cleaning_steps, read_column_roles, read_listings, read_support, read_table, table_path,
)
from tasador.streaming import drops as streams
from tasador.streaming.listing_state import ListingState

#: The listing state has at least so many parts, and more where they would exceed so many megabytes of exported listings.
STATE_PARTS, STATE_PART_MB = 16, 256



# ---------------------------------------------------------------- cleaning stages

def _stage(spark: SparkSession, data_dir: str, upto: int) -> DataFrame:
    """Listings after the cleaning rules up to ``upto`` (1 to 13), applied in order."""
    df = C.listing_lifetime(read_listings(spark, data_dir))
    df = C.filter_universe(df)
    if upto >= 6:
        df = C.nullify_incoherent(df)
    if upto >= 7:
        df = C.require_price_area(df)
    if upto >= 10:
        df = C.filter_ranges(df)
    if upto >= 11:
        df = C.dedupe_first(df)
    if upto >= 12:
        df = C.dedupe_reposts(df)
    if upto >= 13:
        df = C.unit_prices(df)
    return df


def listing_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.listing_lifetime(read_listings(spark, data_dir)).select(
        "row_id", "is_active", "start_date", "end_date", "days_listed"
    )


def filter_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, 5).select("row_id")


def nullify_incoherent(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, 6).select("row_id", "surface_total", "surface_covered", "bedrooms", "lat", "lon")


def nulled_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contradicting areas and impossible coordinates among the home sales, which cleaning sets to null."""
    return C.nulled_value_counts(C.filter_universe(read_listings(spark, data_dir)))


def require_price_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, 7).select("row_id", "area")


def filter_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, 10).select("row_id")


def dedupe_first_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, 11).select("row_id")


def dedupe_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, 12).select("row_id")


def unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stage(spark, data_dir, 13).select("row_id", "price_m", "price_per_m2")


def trim_price_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir).select("row_id")


def approx_trim_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail trimming with cut-offs from a bounded quantile sketch."""
    return clean_run(spark, data_dir, approximate=True).clean.select("row_id")


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_table(spark, data_dir).select("row_id", "is_house", "city", "zone")


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table: the thirteen rules in order, with derived columns; saved once, with its audit."""
    saved_table(spark, data_dir, "cleaning_audit", lambda: audit_table(spark, data_dir))
    return clean_table(spark, data_dir)


def text_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.text_areas(read_listings(spark, data_dir))


def text_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.text_area_check(read_listings(spark, data_dir))


def clean_with_text_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table with areas recovered from the texts, saved with the check of those areas and no free text."""
    def build() -> DataFrame:
        raw = areas.with_text_area(read_listings(spark, data_dir, nan_as_null=False))
        return areas.with_area_source(C.run_cleaning(raw, cut_lineage).clean)

    saved_table(spark, data_dir, "text_area_check", lambda: text_area_check(spark, data_dir))
    return saved_table(spark, data_dir, "clean_with_text_areas", build)


def recover_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and zone of the listings that lack one, where their neighbours on the map agree."""
    return locations.recover_locations(read_listings(spark, data_dir))


# ---------------------------------------------------------------- audit

def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_table(spark, data_dir)


def top_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.top_rules(audit_table(spark, data_dir))


def audit_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.audit_by_cause(audit_table(spark, data_dir), read_cleaning_steps(spark, data_dir))


def cleaning_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_ops.cleaning_totals(audit_table(spark, data_dir))


# ---------------------------------------------------------------- market reports

def price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_by_city(clean_table(spark, data_dir))


def price_by_city_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_by_city_and_type(clean_table(spark, data_dir))


def approx_price_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_by_city(clean_table(spark, data_dir), approximate=True)


def price_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_by_zone(clean_table(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.target_correlations(clean_table(spark, data_dir))


def read_support_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_support(spark, data_dir)


def support_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.support_correlation(read_support(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.scatter_sample(clean_table(spark, data_dir))


def support_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.support_overview(read_table(spark, data_dir, "support"))


def segment_scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chart sample of clean listings with the segment of each one."""
    run = segment_run(spark, data_dir)
    segments = segmentation.attach_segments(run.labels, run.names).select("row_id", "segment")
    return F.broadcast(scatter_sample(spark, data_dir)).join(segments, "row_id").select(
        "row_id", "area", "price_m", "segment", "area_p99", "price_p99")


def time_on_market_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.time_on_market(clean_table(spark, data_dir))


def time_on_market_with_live(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.time_on_market_with_live(clean_table(spark, data_dir))


def rental_yield_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    homes = rentals.clean_rentals(read_listings(spark, data_dir), cut_lineage)
    return rentals.rental_yield_by_city(homes, clean_table(spark, data_dir))


def price_index_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.price_index_by_month(clean_table(spark, data_dir))


def listings_published_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.listings_published_by_month(read_listings(spark, data_dir))


def property_time_offered(spark: SparkSession, data_dir: str) -> DataFrame:
    return supply.property_time_offered(_stage(spark, data_dir, 11))


def approx_time_on_market_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.time_on_market(clean_table(spark, data_dir), approximate=True)


def active_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.active_share(clean_table(spark, data_dir))


# ---------------------------------------------------------------- raw-data diagnosis

def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_overview(read_listings(spark, data_dir))


def listing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.listing_preview(read_listings(spark, data_dir, nan_as_null=False))


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_catalog(read_listings(spark, data_dir, nan_as_null=False), read_column_roles(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(read_listings(spark, data_dir, nan_as_null=False))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_counts(read_listings(spark, data_dir, nan_as_null=False))


def approx_duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_duplicate_counts(read_listings(spark, data_dir, nan_as_null=False))


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.rule_violations(read_listings(spark, data_dir))


def phone_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_phones(read_listings(spark, data_dir))


def area_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_area_mentions(read_listings(spark, data_dir))


def area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.area_coverage(read_listings(spark, data_dir))


def redundant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.redundant_columns(read_listings(spark, data_dir))



# ---------------------------------------------------------------- price models

def lump_rare_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.lump_rare(clean_table(spark, data_dir)).select("row_id", "city_ml")


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.model_features(clean_table(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_run(spark, data_dir).features.select("row_id", "split")


def _holdout(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return model_run(spark, data_dir).scored(model).select("row_id", "price_m", "prediction")


def median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout(spark, data_dir, "median")


def log_median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout(spark, data_dir, "median_log")


def linear_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout(spark, data_dir, "linear")


def boosted_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout(spark, data_dir, "boosted")


def boosted_price_model_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout(spark, data_dir, "boosted_city")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four models on one split, score the holdout and rank them; the metrics are landed."""
    return once(("metrics", folder_state(spark, data_dir)),
                lambda: _compare_models(spark, data_dir))


def _compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    run = model_run(spark, data_dir)
    names = list(MODEL_NAMES)
    # The two boosted fits are independent Spark jobs: run them side by side.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        list(pool.map(run.model, names))
    scored = None
    for key in names:
        part = run.scored(key).select(F.lit(MODEL_NAMES[key]).alias("model"), "price_m", "prediction")
        scored = part if scored is None else scored.unionByName(part)
    metrics = modeling.regression_metrics(scored, by=["model"])
    ranked = metrics.select(
        "model", "r2", "rmse", "mae", "mape",
        F.row_number().over(Window.orderBy(F.desc_nulls_last("r2"), "model")).cast("int").alias("r2_rank"),
        F.row_number().over(Window.orderBy(F.asc_nulls_last("mae"), "model")).cast("int").alias("mae_rank"),
        F.lit(run.train_rows).cast("bigint").alias("train_rows"),
        F.lit(run.test_rows).cast("bigint").alias("test_rows"),
    )
    return land(ranked, scratch_path(spark, "model_metrics"))


def negative_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_run(spark, data_dir).scored("linear").agg(
        F.count(F.lit(1)).cast("bigint").alias("test_rows"),
        F.count_if(F.col("prediction") < 0).cast("bigint").alias("negative"),
    )


def holdout_metrics_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = model_run(spark, data_dir).scored("boosted_city")
    return modeling.regression_metrics(scored, by=["city_ml"]).select("city_ml", "rows", "r2", "rmse", "mae", "mape")


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    def build() -> DataFrame:
        run = model_run(spark, data_dir)
        result = modeling.permutation_importance(run.model("boosted_city"), run.test)
        return land(result, scratch_path(spark, "permutation_importance"))

    return once(("importance", folder_state(spark, data_dir)), build)


def importance_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return modeling.importance_share(permutation_importance(spark, data_dir))


def predicted_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    run = model_run(spark, data_dir)
    (p99,) = interpolated_quantiles(run.test, "price_m", [0.99], count=run.test_rows)
    return run.scored("boosted_city").select(
        "row_id", "price_m", "prediction", F.lit(p99).cast("double").alias("actual_p99")
    )


# ---------------------------------------------------------------- segmentation

def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_run(spark, data_dir).z


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    run = segment_run(spark, data_dir)
    return run.labels.withColumn("inertia", F.lit(run.inertia).cast("double"))


def silhouette_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    run = segment_run(spark, data_dir)
    sample = F.broadcast(segmentation.silhouette_sample_rows(run.z)).join(run.labels, "row_id")
    scores = segmentation.silhouette_scores(sample, ["cluster"])
    return sample.select("row_id", "cluster").join(scores, "row_id").select(
        "row_id", "cluster", F.col("s_cluster").alias("s")
    )


def select_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return silhouette_by_k(spark, data_dir)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    run = segment_run(spark, data_dir)
    return segmentation.segment_profile(run.stats, run.names)


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return segment_run(spark, data_dir).names


def listing_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and segment name of every clean listing; the named profile is landed alongside."""
    run = segment_run(spark, data_dir)
    land(segmentation.segment_profile(run.stats, run.names), scratch_path(spark, "segment_profile"))
    return segmentation.attach_segments(run.labels, run.names).select("row_id", "cluster", "segment")


# ---------------------------------------------------------------- valuation

def out_of_fold_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_estimates(spark, data_dir)


def shuffled_fold_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_estimates(spark, data_dir, shuffled=True)


def valuation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listing estimate and price status; the status counts are saved alongside."""
    alerts = alerts_table(spark, data_dir)
    saved_table(spark, data_dir, "status_counts", lambda: valuation.status_counts(alerts))
    return alerts


def forward_model_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price model with cities, tested on each quarter after those it learned from."""
    return valuation.forward_model_test(clean_table(spark, data_dir), lambda train: modeling.fit_boosted(train, with_city=True))


def valuation_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listing's out-of-fold estimate with the price range that fits the model's errors on other listings."""
    features = model_run(spark, data_dir).features.select("row_id", "city_ml", "price_m")
    return valuation.valuation_ranges(features.join(dealt_out(fold_estimates(spark, data_dir)), "row_id"))


def value_by_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every located home valued by the nearest similar homes, to retrace a price alert."""
    return comparables.value_by_comparables(clean_table(spark, data_dir))


def gain_from_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much zone, stratum and age, which the main export lacks, would improve a price estimate."""
    return feature_gain.gain_from_missing_features(read_table(spark, data_dir, "support"))


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.status_counts(alerts_table(spark, data_dir))


def most_underpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.most_underpriced(alerts_table(spark, data_dir), clean_table(spark, data_dir))


def time_on_market_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.time_on_market_by_status(alerts_table(spark, data_dir), clean_table(spark, data_dir))


def overpriced_slower(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.overpriced_slower(time_on_market_by_status(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_table(spark, data_dir)
    # The compared models and the estimates of the folds are independent: build them beside the market reports.
    with ThreadPoolExecutor(max_workers=2) as pool:
        metrics = pool.submit(compare_models, spark, data_dir)
        statuses = pool.submit(status_counts, spark, data_dir)
        market_reports = market.price_by_city(clean), market.price_by_zone(clean), market.time_on_market(clean)
        return valuation.headline_kpis(spark, *market_reports, metrics.result(), statuses.result(), audit_table(spark, data_dir))


# ---------------------------------------------------------------- deliveries and listing state

def _deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_drops")


def read_listing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every delivered file (each file name once), saved in arrival order."""
    return saved_table(spark, data_dir, "drop_records", lambda: drops.read_listing_csv(_deliveries(spark, data_dir)))


def ingest_listing_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files delivered since the last call into a landed table and a quarantine; returns the landed table."""
    out_dir = stream_folder(spark, data_dir, "listing_drops", "drop_ingest")
    source = streams.drops_from_table(spark, streams.single_file_glob(table_path(data_dir, "listing_drops")))
    query, sink = streams.ingest_drops(source, out_dir, f"{out_dir}/_checkpoint")
    query.awaitTermination()
    return sink.landed_table(spark)


def streaming_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations over all delivered records; counting resumes where the last call stopped."""
    out_dir = stream_folder(spark, data_dir, "listing_drops", "rule_violation_stream")
    source = streams.drops_from_table(spark, streams.single_file_glob(table_path(data_dir, "listing_drops")))
    counts = streams.run_counters(source, quality.violation_counters(), out_dir)
    return quality.violations_as_rows(counts)


def streaming_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column over all delivered records; counting resumes where the last call stopped."""
    out_dir = stream_folder(spark, data_dir, "listing_drops", "null_count_stream")
    source = streams.drops_from_table(spark, streams.single_file_glob(table_path(data_dir, "listing_drops")))
    counts = streams.run_counters(source, streams.null_counters(), out_dir)
    return streams.null_counts_as_rows(counts)


def price_model(spark: SparkSession, data_dir: str) -> modeling.FittedModel:
    """The boosted price model with cities, fitted on the whole clean table and saved for later sessions."""
    def fit(path: str) -> None:
        features = modeling.model_features(clean_table(spark, data_dir))
        modeling.save_boosted(modeling.fit_boosted(features, with_city=True), path)
        mark_complete(spark, path)

    return modeling.load_boosted(saved_path(spark, data_dir, "price_model", fit))


def value_new_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value the new listings of the files delivered since the last call with the saved model; returns all valued so far."""
    model = price_model(spark, data_dir)
    out_dir = stream_folder(spark, data_dir, "listing_drops", "new_listing_values")
    source = streams.drops_from_table(spark, streams.single_file_glob(table_path(data_dir, "listing_drops")))
    value = lambda records: valuation.value_new_listings(records, read_listings(records.sparkSession, data_dir), model)
    query, _ = streams.ingest_drops(source, out_dir, f"{out_dir}/_checkpoint", then=streams.append_epochs(f"{out_dir}/valued", value))
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/valued").drop("epoch")


def _current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current listing table, after it took in the files delivered since the last call; a new export starts a new one."""
    out_dir = f"{stream_folder(spark, data_dir, 'listing_drops', 'listing_state')}/{table_state(spark, data_dir, 'listings')}"
    parts = max(STATE_PARTS, math.ceil(quality.input_size_mb(spark, table_path(data_dir, "listings")) / STATE_PART_MB))
    table = ListingState(f"{out_dir}/state", parts)
    if newest_version(spark, f"{out_dir}/state") is None:
        table.start(read_listings(spark, data_dir))
    source = streams.drops_from_table(spark, streams.single_file_glob(table_path(data_dir, "listing_drops")))
    query, _ = streams.ingest_drops(source, out_dir, f"{out_dir}/_checkpoint", then=table)
    query.awaitTermination()
    return state.with_source(table.current(spark))


def upsert_listing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known state of every listing id, from the current listing table."""
    return _current_state(spark, data_dir).select(*state.STATE_COLUMNS, "source", "versions")


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of an asking price across the export and the delivered files."""
    return state.price_changes(read_listings(spark, data_dir), read_listing_csv(spark, data_dir))


def clean_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table rebuilt from the current state of every listing, saved with a new audit."""
    run = once(("current", folder_state(spark, data_dir)), lambda: state.clean_current_state(
        _current_state(spark, data_dir), cut_lineage,
        land_clean=lambda df: saved_table(spark, data_dir, "clean_current", lambda: df)))
    saved_table(spark, data_dir, "clean_current_audit", lambda: audit_ops.cleaning_audit(
        spark, read_cleaning_steps(spark, data_dir), run.rows_left))
    return run.clean
