"""Cleaning of raw listings into the clean table of home sales.

Thirteen ordered rules, each seeing only the survivors of the ones before:

1-5   universe filters (sale, house or apartment, country, not monthly, pesos)
6     incoherent values set to null (removes no row)
7     price and area present
8-10  price, area, bedroom and bathroom ranges
11    first row per listing id
12    first row per repost key
13    price per m2 within its global 1st-99th percentiles

Rules 1 to 10 are row-local, so they are evaluated in one narrow stage as a
"first failed step" tag instead of thirteen materialised tables. The two
deduplications are grouped aggregations that keep the lowest ``row_id`` with
``min_by``: partial aggregation runs before the shuffle, so a key that holds a
large share of the rows is reduced on the map side instead of landing whole in
one task. The trim uses exact quantiles found by bracketing (no global sort).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasador import config
from tasador.functions.columns import in_range, is_true, nans_to_nulls
from tasador.functions.order_stats import interpolated_quantiles

# Columns of the clean table, in order.
CLEAN_COLUMNS = [
    "row_id", "id", "start_date", "end_date", "lat", "lon", "l1", "l2", "l3", "l4",
    "rooms", "bedrooms", "bathrooms", "surface_total", "surface_covered", "price",
    "currency", "price_period", "property_type", "operation_type",
    "is_active", "days_listed", "area", "price_m", "price_per_m2", "is_house", "city", "zone",
]


def drop_unused(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Drop the constant, copied, near-empty and free-text columns."""
    return df.drop(*(cols if cols is not None else config.UNUSED_COLUMNS))


def parse_day(text: Column) -> Column:
    """A date from text of exactly the form YYYY-MM-DD naming a real day, else null."""
    return F.when(text.rlike(config.DATE_TEXT_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def listing_lifetime(df: DataFrame, sentinel: str = config.LIVE_SENTINEL) -> DataFrame:
    """Live flag from the raw end_date text, typed dates and days on the portal.

    The flag is read before parsing: a live listing has no end date, and junk
    dates become null rather than failing the job. Days may be negative.
    """
    is_active = is_true(F.col("end_date").startswith(sentinel))
    start = parse_day(F.col("start_date"))
    end = F.when(~is_active, parse_day(F.col("end_date")))
    return df.withColumns(
        {
            "is_active": is_active,
            "start_date": start,
            "end_date": end,
            "days_listed": F.datediff(end, start),
        }
    )


def universe_rules() -> list[tuple[int, Column]]:
    """Cleaning rules 1 to 5 as (step, keep) predicates; a missing value fails unless noted."""
    return [
        (1, is_true(F.col("operation_type") == config.SALE)),
        (2, is_true(F.col("property_type").isin(config.HOME_TYPES))),
        (3, is_true(F.col("l1") == config.COUNTRY)),
        # A missing price period is kept: "not monthly" is null-safe.
        (4, ~F.col("price_period").eqNullSafe(config.MONTHLY)),
        (5, is_true(F.col("currency") == config.CURRENCY)),
    ]


def filter_universe(df: DataFrame) -> DataFrame:
    """Keep home sales in the country, priced once and in pesos (rules 1 to 5)."""
    for _, keep in universe_rules():
        df = df.where(keep)
    return df


def incoherent_values() -> dict[str, Column]:
    """Rule 6 as one projection: every test reads the values before any change."""
    covered_over_total = is_true(F.col("surface_covered") > F.col("surface_total"))
    bad_bedrooms = is_true(F.col("bedrooms") == 0) | is_true(F.col("bedrooms") > F.col("rooms"))
    inside_box = is_true(
        F.col("lat").between(*config.LAT_RANGE) & F.col("lon").between(*config.LON_RANGE)
    )
    outside = F.col("lat").isNotNull() & ~inside_box
    return {
        "surface_total": F.when(~covered_over_total, F.col("surface_total")),
        "surface_covered": F.when(~covered_over_total, F.col("surface_covered")),
        "bedrooms": F.when(~bad_bedrooms, F.col("bedrooms")),
        "lat": F.when(~outside, F.col("lat")),
        "lon": F.when(~outside, F.col("lon")),
    }


def nulled_value_counts(df: DataFrame) -> DataFrame:
    """One row: how many areas and coordinates ``nullify_incoherent`` would set to null, each row counted once."""
    inside_box = is_true(F.col("lat").between(*config.LAT_RANGE) & F.col("lon").between(*config.LON_RANGE))
    return df.agg(
        F.count_if(F.col("surface_covered") > F.col("surface_total")).alias("areas"),
        F.count_if(F.col("lat").isNotNull() & ~inside_box).alias("coordinates"),
    )


def nullify_incoherent(df: DataFrame) -> DataFrame:
    """Set contradicting surfaces, bedrooms and coordinates to null; removes no row."""
    return df.withColumns(incoherent_values())


def with_area(df: DataFrame) -> DataFrame:
    """area is the total surface, else the covered one, else ``text_area`` if ``df`` has that column."""
    return df.withColumn("area", F.coalesce(*[c for c in ("surface_total", "surface_covered", "text_area") if c in df.columns]))


def price_area_rule() -> tuple[int, Column]:
    return 7, F.col("price").isNotNull() & F.col("area").isNotNull()


def require_price_area(df: DataFrame) -> DataFrame:
    """Build area and drop rows without price or area (rule 7)."""
    return with_area(df).where(price_area_rule()[1])


def range_rules() -> list[tuple[int, Column]]:
    """Rules 8 to 10, inclusive bounds; a missing value fails."""
    return [
        (8, in_range(F.col("price"), config.PRICE_RANGE)),
        (9, in_range(F.col("area"), config.AREA_RANGE)),
        (10, in_range(F.col("bedrooms"), config.ROOM_RANGE) & in_range(F.col("bathrooms"), config.ROOM_RANGE)),
    ]


def filter_ranges(df: DataFrame) -> DataFrame:
    for _, keep in range_rules():
        df = df.where(keep)
    return df


def row_local_rules() -> list[tuple[int, Column]]:
    """Rules 1 to 10 over a table that already carries nulled values and area."""
    return universe_rules() + [price_area_rule()] + range_rules()


def prepare_rows(raw: DataFrame) -> DataFrame:
    """Apply the row-local projections (lifetime, rule 6, area) to every raw row.

    The projections do not remove rows, and rules 1 to 5 do not read the
    columns rule 6 changes, so evaluating them on all rows gives the same
    survivors as applying the rules in order.
    """
    return with_area(nullify_incoherent(listing_lifetime(drop_unused(raw))))


def survivor_prefilter(needs_surface: bool = True) -> Column:
    """Necessary conditions of rules 1 to 10 on the raw columns, in a form Parquet can use.

    Plain comparisons on stored columns are pushed to the scan (row-group
    statistics and dictionaries skip data that cannot survive). A NaN fails
    every range test, so the filter can run before NaN becomes null. It only
    narrows the input; the exact rules still run afterwards.
    """
    sized = F.col("surface_total").isNotNull() | F.col("surface_covered").isNotNull()
    return (
        (F.col("operation_type") == config.SALE)
        & F.col("property_type").isin(config.HOME_TYPES)
        & (F.col("l1") == config.COUNTRY)
        & (F.col("currency") == config.CURRENCY)
        & F.col("price").between(*config.PRICE_RANGE)
        & F.col("bedrooms").between(*config.ROOM_RANGE)
        & F.col("bathrooms").between(*config.ROOM_RANGE)
        & (sized if needs_surface else F.lit(True))
    )


def first_failed_step(rules: list[tuple[int, Column]] | None = None) -> Column:
    """The number of the first rule a row fails, or null if it passes them all."""
    expr = None
    for step, keep in reversed(rules if rules is not None else row_local_rules()):
        expr = F.when(~keep, F.lit(step)).otherwise(expr if expr is not None else F.lit(None).cast("int"))
    return expr


def keep_first(df: DataFrame, keys: list[str], order: str = "row_id", count_as: str | None = None,
               carry_sums: list[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the lowest ``order`` value; missing key values match each other.

    Implemented as a grouped ``min_by`` so partial aggregation runs before the
    shuffle. ``count_as`` adds the number of input rows per key and
    ``carry_sums`` sums counters carried from an earlier deduplication, so a
    chain of deduplications yields every audit count without extra passes.
    """
    payload = [c for c in df.columns if c not in (count_as,) and c not in (carry_sums or [])]
    aggs = [F.min_by(F.struct(*payload), F.col(order)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    for c in carry_sums or []:
        aggs.append(F.sum(c).alias(c))
    grouped = df.groupBy(*keys).agg(*aggs)
    extra = ([count_as] if count_as else []) + list(carry_sums or [])
    return grouped.select("_first.*", *extra)


def dedupe_first(df: DataFrame, keys: list[str] | None = None, order: str = "row_id") -> DataFrame:
    """Keep the first exported row per listing id (rule 11)."""
    return keep_first(df, keys or ["id"], order)


def dedupe_reposts(df: DataFrame, keys: list[str] | None = None, order: str = "row_id") -> DataFrame:
    """Keep the first row per property posted again under a new id (rule 12)."""
    return keep_first(df, keys or config.REPOST_KEY, order)


def unit_prices(df: DataFrame) -> DataFrame:
    """Price in millions and price per m2 in pesos."""
    return df.withColumns(
        {
            "price_m": F.col("price") / F.lit(1_000_000.0),
            "price_per_m2": F.try_divide(F.col("price"), F.col("area")),
        }
    )


def tail_bounds(df: DataFrame, col: str = "price_per_m2", lo: float = config.TRIM_QUANTILES[0],
                hi: float = config.TRIM_QUANTILES[1], count: int | None = None) -> tuple[float | None, float | None]:
    """Exact, linearly interpolated lower and upper quantiles of ``col``."""
    low, high = interpolated_quantiles(df, col, [lo, hi], count=count)
    return low, high


def trim_tails(df: DataFrame, col: str = "price_per_m2", lo: float = config.TRIM_QUANTILES[0],
               hi: float = config.TRIM_QUANTILES[1], bounds: tuple[float, float] | None = None) -> DataFrame:
    """Keep rows whose ``col`` lies within its global lo-hi quantiles, inclusive (rule 13)."""
    low, high = bounds if bounds is not None else tail_bounds(df, col, lo, hi)
    if low is None:
        return df.where(F.lit(False))
    return df.where(F.col(col).between(F.lit(low), F.lit(high)))


def approx_tail_bounds(df: DataFrame, col: str = "price_per_m2", lo: float = config.TRIM_QUANTILES[0],
                       hi: float = config.TRIM_QUANTILES[1], accuracy: int = 10_000) -> tuple[float, float]:
    """Cut-offs from one bounded-memory quantile sketch; rank error at most n / accuracy."""
    row = df.agg(F.percentile_approx(col, [lo, hi], accuracy).alias("b")).first()["b"]
    return (row[0], row[1]) if row else (None, None)


def derive_features(df: DataFrame) -> DataFrame:
    """House flag, and city and zone labels with missing values named."""
    return df.withColumns(
        {
            "is_house": (is_true(F.col("property_type") == config.HOUSE)).cast("int"),
            "city": F.coalesce(F.col("l3"), F.lit(config.UNKNOWN)),
            "zone": F.coalesce(F.col("l4"), F.lit(config.UNKNOWN)),
        }
    )


@dataclass
class CleaningRun:
    """The clean table and the row counts behind the cleaning audit."""

    clean: DataFrame
    rows_left: dict[int, int]
    tail_bounds: tuple[float | None, float | None]


def run_cleaning(raw: DataFrame, materialize, approximate: bool = False, land_clean=None, order: str = "row_id",
                 columns: list[str] | None = None) -> CleaningRun:
    """Run the thirteen rules, counting the rows left after each step.

    ``raw`` may hold NaN in its numeric columns (they are read as missing);
    passing the stored values lets the survivor prefilter reach the scan. A
    column ``text_area`` in it stands in where both surfaces are missing.

    ``materialize`` cuts lineage for the deduplicated table (which feeds the
    quantiles, the trim and the counts); pass ``tasador.session.cut_lineage``
    or a function that lands the table. ``land_clean``, if given, writes the
    clean table once and returns it read back. ``order`` names the input-order
    column used by the two first-row rules (any orderable type).
    """
    numeric = [c for c in config.NUMERIC_COLUMNS if c in raw.columns]
    prepared = prepare_rows(nans_to_nulls(raw, numeric)).withColumn("_fail", first_failed_step())
    fails = {r["_fail"]: r["count"] for r in prepared.groupBy("_fail").count().collect()}
    total = sum(fails.values())
    rows_left = {0: total}
    left = total
    for step in range(1, 11):
        left -= fails.get(step, 0)
        rows_left[step] = left

    narrowed = nans_to_nulls(raw.where(survivor_prefilter(needs_surface="text_area" not in raw.columns)), numeric)
    survivors = prepare_rows(narrowed).where(first_failed_step().isNull())
    by_id = keep_first(survivors, ["id"], order=order, count_as="_n_in")
    by_key = keep_first(by_id, config.REPOST_KEY, order=order, count_as="_n_ids", carry_sums=["_n_in"])
    deduped = materialize(unit_prices(by_key))
    sums = deduped.agg(F.sum("_n_in").alias("a"), F.sum("_n_ids").alias("b"), F.count(F.lit(1)).alias("c")).first()
    n_dedup = sums["c"]
    # Every survivor of rule 10 falls into exactly one id group, and every id group into one repost group.
    rows_left[11] = int(sums["b"] or 0)
    rows_left[12] = int(n_dedup)
    if rows_left[10] != int(sums["a"] or 0):
        raise AssertionError("deduplication lost rows")
    deduped = deduped.drop("_n_in", "_n_ids")
    if approximate:
        bounds = approx_tail_bounds(deduped)
    else:
        bounds = tail_bounds(deduped, count=n_dedup)
    trimmed = trim_tails(deduped, bounds=bounds)
    clean = derive_features(trimmed).select(*(columns if columns is not None else CLEAN_COLUMNS))
    if land_clean is not None:
        clean = land_clean(clean)
    rows_left[13] = clean.count()
    return CleaningRun(clean=clean, rows_left=rows_left, tail_bounds=bounds)


# Equivalent SQL (DuckDB dialect), used to test the Spark result, for the clean table, over a ``listings`` view.
# Each rule is a separate step so the row counts of the audit can be read off.
CLEANING_STEPS_SQL = """
raw AS (
  SELECT row_id, id, start_date AS start_text, end_date AS end_text, l1, l2, l3, l4,
         CASE WHEN isnan(lat) THEN NULL ELSE lat END AS lat,
         CASE WHEN isnan(lon) THEN NULL ELSE lon END AS lon,
         CASE WHEN isnan(rooms) THEN NULL ELSE rooms END AS rooms,
         CASE WHEN isnan(bedrooms) THEN NULL ELSE bedrooms END AS bedrooms,
         CASE WHEN isnan(bathrooms) THEN NULL ELSE bathrooms END AS bathrooms,
         CASE WHEN isnan(surface_total) THEN NULL ELSE surface_total END AS surface_total,
         CASE WHEN isnan(surface_covered) THEN NULL ELSE surface_covered END AS surface_covered,
         CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
         currency, price_period, property_type, operation_type
  FROM listings
),
life AS (
  SELECT *,
         coalesce(starts_with(end_text, '9999'), false) AS is_active,
         CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(start_text, '%Y-%m-%d')::DATE END AS start_date,
         CASE WHEN NOT coalesce(starts_with(end_text, '9999'), false)
               AND regexp_full_match(end_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(end_text, '%Y-%m-%d')::DATE END AS end_date
  FROM raw
),
s1 AS (SELECT * FROM life WHERE operation_type = 'Venta'),
s2 AS (SELECT * FROM s1 WHERE property_type IN ('Casa', 'Apartamento')),
s3 AS (SELECT * FROM s2 WHERE l1 = 'Colombia'),
s4 AS (SELECT * FROM s3 WHERE price_period IS DISTINCT FROM 'Mensual'),
s5 AS (SELECT * FROM s4 WHERE currency = 'COP'),
s6 AS (
  SELECT * REPLACE (
           CASE WHEN coalesce(surface_covered > surface_total, false) THEN NULL ELSE surface_total END AS surface_total,
           CASE WHEN coalesce(surface_covered > surface_total, false) THEN NULL ELSE surface_covered END AS surface_covered,
           CASE WHEN coalesce(bedrooms = 0, false) OR coalesce(bedrooms > rooms, false) THEN NULL ELSE bedrooms END AS bedrooms,
           CASE WHEN lat IS NOT NULL AND NOT coalesce(lat BETWEEN -4.3 AND 13.5 AND lon BETWEEN -79.1 AND -66.8, false)
                THEN NULL ELSE lat END AS lat,
           CASE WHEN lat IS NOT NULL AND NOT coalesce(lat BETWEEN -4.3 AND 13.5 AND lon BETWEEN -79.1 AND -66.8, false)
                THEN NULL ELSE lon END AS lon)
  FROM s5
),
s7 AS (
  SELECT * FROM (SELECT *, coalesce(surface_total, surface_covered) AS area FROM s6)
  WHERE price IS NOT NULL AND area IS NOT NULL
),
s8 AS (SELECT * FROM s7 WHERE price BETWEEN 30000000 AND 5000000000),
s9 AS (SELECT * FROM s8 WHERE area BETWEEN 20 AND 1000),
s10 AS (SELECT * FROM s9 WHERE bedrooms BETWEEN 1 AND 10 AND bathrooms BETWEEN 1 AND 10),
s11 AS (SELECT * FROM s10 QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id) = 1),
s12 AS (
  SELECT * FROM s11
  QUALIFY row_number() OVER (PARTITION BY l3, l4, area, bedrooms, bathrooms, price ORDER BY row_id) = 1
),
priced AS (SELECT *, price / 1000000.0 AS price_m, price / area AS price_per_m2 FROM s12),
bounds AS (
  SELECT quantile_cont(price_per_m2, 0.01) AS p1, quantile_cont(price_per_m2, 0.99) AS p99 FROM priced
),
s13 AS (SELECT priced.* FROM priced, bounds WHERE price_per_m2 BETWEEN p1 AND p99),
clean AS (
  SELECT row_id, id, start_date, end_date, lat, lon, l1, l2, l3, l4, rooms, bedrooms, bathrooms,
         surface_total, surface_covered, price, currency, price_period, property_type, operation_type,
         is_active, CAST(end_date - start_date AS INTEGER) AS days_listed, area, price_m, price_per_m2,
         CASE WHEN property_type = 'Casa' THEN 1 ELSE 0 END AS is_house,
         coalesce(l3, 'Sin dato') AS city, coalesce(l4, 'Sin dato') AS zone
  FROM s13
)"""

CLEAN_LISTINGS_SQL = "WITH " + CLEANING_STEPS_SQL + "\nSELECT * FROM clean"

LISTING_LIFETIME_SQL = (
    "WITH " + CLEANING_STEPS_SQL
    + "\nSELECT row_id, is_active, start_date, end_date, CAST(end_date - start_date AS INTEGER) AS days_listed FROM life"
)
FILTER_UNIVERSE_SQL = "WITH " + CLEANING_STEPS_SQL + "\nSELECT row_id FROM s5"
NULLIFY_INCOHERENT_SQL = (
    "WITH " + CLEANING_STEPS_SQL + "\nSELECT row_id, surface_total, surface_covered, bedrooms, lat, lon FROM s6"
)
REQUIRE_PRICE_AREA_SQL = "WITH " + CLEANING_STEPS_SQL + "\nSELECT row_id, area FROM s7"
FILTER_RANGES_SQL = "WITH " + CLEANING_STEPS_SQL + "\nSELECT row_id FROM s10"
DEDUPE_FIRST_ID_SQL = "WITH " + CLEANING_STEPS_SQL + "\nSELECT row_id FROM s11"
DEDUPE_REPOSTS_SQL = "WITH " + CLEANING_STEPS_SQL + "\nSELECT row_id FROM s12"
UNIT_PRICES_SQL = "WITH " + CLEANING_STEPS_SQL + "\nSELECT row_id, price_m, price_per_m2 FROM priced"
TRIM_PRICE_TAILS_SQL = "WITH " + CLEANING_STEPS_SQL + "\nSELECT row_id FROM s13"
DERIVE_FEATURES_SQL = "WITH " + CLEANING_STEPS_SQL + "\nSELECT row_id, is_house, city, zone FROM clean"
NULLED_VALUE_COUNTS_SQL = "WITH " + CLEANING_STEPS_SQL + f"""
SELECT count(*) FILTER (surface_covered > surface_total) AS areas,
       count(*) FILTER (lat IS NOT NULL AND NOT coalesce(lat BETWEEN {config.LAT_RANGE[0]} AND {config.LAT_RANGE[1]}
                                                         AND lon BETWEEN {config.LON_RANGE[0]} AND {config.LON_RANGE[1]}, false)) AS coordinates
FROM s5"""
