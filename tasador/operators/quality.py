"""Profiling and data-quality diagnoses of the raw listing export.

Each diagnosis is one aggregation pass (partial aggregates per task, a tiny
final merge), reshaped into rows with ``inline`` only after aggregation, so
the work stays proportional to the input and the Spark driver only sees a handful of
numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tasador import config
from tasador.functions.columns import is_true, listing_text, pct
from tasador.session import cut_lineage, land, scratch_path


def _raw_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c != "row_id"]


def overview_counters(df: DataFrame, date_col: str = "start_date") -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.lit(len(_raw_columns(df))).cast("int").alias("columns"),
        F.min(date_col).alias("first_start"),
        F.max(date_col).alias("last_start"),
    ]


def dataset_overview(df: DataFrame, date_col: str = "start_date") -> DataFrame:
    """Rows, number of raw columns, and first and last publication day compared as text."""
    return df.agg(*overview_counters(df, date_col))


def input_size_mb(spark, path: str) -> float:
    """Stored size of a table in megabytes, from file-system metadata (no data is read)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getContentSummary(hadoop_path).getLength() / 1_000_000.0


def listing_preview(df: DataFrame, n: int = 3, hidden: list[str] | None = None) -> DataFrame:
    """The first n rows in input order, without the free-text columns."""
    return df.drop(*(hidden if hidden is not None else config.TEXT_COLUMNS)).orderBy("row_id").limit(n)


def _missing(df: DataFrame, name: str) -> Column:
    """True for a missing value; NaN counts as missing in floating columns."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if isinstance(dtype, (DoubleType, FloatType)) else c.isNull()


def missing_counters(df: DataFrame) -> list[Column]:
    """The row count and the number of missing values per raw column."""
    return [F.count(F.lit(1)).alias("_rows"), *[F.count_if(_missing(df, c)).alias(c) for c in _raw_columns(df)]]


def _null_shares(df: DataFrame, counts: DataFrame | None) -> DataFrame:
    """One row per raw column: column_name, data_type and null_pct (2 decimals, half to even)."""
    columns = _raw_columns(df)
    agg = counts if counts is not None else df.agg(*missing_counters(df))
    types = {f.name: f.dataType.simpleString().lower() for f in df.schema.fields}
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(types[c]).alias("data_type"),
                F.col(c).cast("bigint").alias("nulls"),
            )
            for c in columns
        ]
    )
    return agg.select(F.col("_rows"), F.inline(entries)).select(
        "column_name", "data_type", "nulls", pct(F.col("nulls"), F.col("_rows"), 2).alias("null_pct")
    )


def column_catalog(df: DataFrame, roles: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Per raw column: its type, its share of missing values and its declared role.

    ``counts`` is the row of ``missing_counters``, if it is known already.
    """
    shares = _null_shares(df, counts)
    # The role table has one row per raw column: a fixed, tiny broadcast side.
    role = roles.select(F.col("column_name"), F.col("role"))
    return shares.join(F.broadcast(role), "column_name", "left").select(
        "column_name", "data_type", "null_pct", "role"
    )


def null_profile(df: DataFrame, top: int = 12, counts: DataFrame | None = None) -> DataFrame:
    """Columns with missing values ranked by share, the worst ``top`` banded high, medium or low."""
    shares = _null_shares(df, counts).where(F.col("null_pct") > 0)
    ranked = shares.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("null_pct"), "column_name")).cast("int")
    )
    band = (
        F.when(F.col("rank") > top, F.lit(None).cast("string"))
        .when(F.col("null_pct") >= 90, "high")
        .when(F.col("null_pct") >= 20, "medium")
        .otherwise("low")
    )
    return ranked.select("column_name", "null_pct", "rank", band.alias("band")).orderBy("rank")


def duplicate_counts(df: DataFrame, key: str = "id") -> DataFrame:
    """Surplus copies of whole rows (row_id excluded) and of ids; first occurrences are not counted.

    Read the raw values (NaN kept) so NaN matches NaN but not a missing value.
    Rows are counted by a 64-bit hash first. Only those whose hash repeats are
    compared in full, so the text of all others is never shuffled.
    """
    columns = [c for c in df.columns if c != "row_id"]
    hashed = df.withColumn("_hash", F.xxhash64(*columns))
    counts = cut_lineage(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")))
    rows = int(counts.agg(F.sum("_n")).first()[0] or 0)
    # Stored, so that Spark knows its size and broadcasts it only when small.
    repeated = land(counts.where("_n > 1").select("_hash"), scratch_path(df.sparkSession, "repeated_hashes"))
    compared = hashed.join(repeated, "_hash", "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    surplus = int(compared.agg(F.sum(F.col("_n") - 1)).first()[0] or 0)
    distinct_ids = df.select(key).distinct().count()
    spark = df.sparkSession
    return spark.createDataFrame(
        [(rows, surplus, rows - distinct_ids)],
        "rows BIGINT, duplicate_rows BIGINT, duplicate_ids BIGINT",
    )


def _row_fingerprint(df: DataFrame, columns: list[str]) -> Column:
    """A 64-bit hash of the row in which a missing value differs from every stored value."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in columns]
    return F.xxhash64(*parts)


def approx_duplicate_counts(df: DataFrame, key: str = "id", rsd: float = 0.005) -> DataFrame:
    """Duplicate counts from HyperLogLog++ distinct estimates: one pass, bounded memory."""
    columns = [c for c in df.columns if c != "row_id"]
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(_row_fingerprint(df, columns), rsd).alias("d_rows"),
        F.approx_count_distinct(F.col(key), rsd).alias("d_ids"),
    )
    return agg.select(
        F.col("rows").cast("bigint"),
        F.greatest(F.col("rows") - F.col("d_rows"), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.greatest(F.col("rows") - F.col("d_ids"), F.lit(0)).cast("bigint").alias("duplicate_ids"),
    )


def violation_rules() -> list[tuple[str, Column]]:
    """Twelve overlapping common-sense rules; a comparison with a missing value is false unless noted."""
    inside_box = is_true(F.col("lat").between(*config.LAT_RANGE) & F.col("lon").between(*config.LON_RANGE))
    return [
        ("price_zero", is_true(F.col("price") == 0)),
        ("price_over_5e9", is_true(F.col("price") > config.PRICE_MAX)),
        ("monthly_sale", is_true((F.col("operation_type") == config.SALE) & (F.col("price_period") == config.MONTHLY))),
        ("covered_over_total", is_true(F.col("surface_covered") > F.col("surface_total"))),
        ("total_over_1000", is_true(F.col("surface_total") > config.SURFACE_MAX)),
        ("bedrooms_zero", is_true(F.col("bedrooms") == 0)),
        ("bedrooms_over_rooms", is_true(F.col("bedrooms") > F.col("rooms"))),
        ("bathrooms_over_10", is_true(F.col("bathrooms") > config.BATHROOMS_MAX)),
        # A present latitude with a missing longitude counts as outside.
        ("coords_outside", F.col("lat").isNotNull() & ~inside_box),
        ("foreign_currency", F.col("currency").isNotNull() & ~is_true(F.col("currency") == config.CURRENCY)),
        # A missing country counts as foreign.
        ("foreign_country", ~is_true(F.col("l1") == config.COUNTRY)),
        ("live_listing", is_true(F.col("end_date").startswith(config.LIVE_SENTINEL))),
    ]


def violation_counters() -> list[Column]:
    """The row count and the number of rows breaking each rule (one aggregate per rule)."""
    return [F.count(F.lit(1)).alias("_rows"), *[F.count_if(cond).alias(name) for name, cond in violation_rules()]]


def violation_counts(df: DataFrame) -> DataFrame:
    return df.agg(*violation_counters())


def violations_as_rows(counts: DataFrame) -> DataFrame:
    """Reshape per-rule counters (one column per rule plus ``_rows``) into rule rows."""
    names = [name for name, _ in violation_rules()]
    entries = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).cast("bigint").alias("listings")) for n in names])
    return counts.select("_rows", F.inline(entries)).select(
        "rule", "listings", pct(F.col("listings"), F.col("_rows"), 2).alias("pct")
    )


def rule_violations(df: DataFrame) -> DataFrame:
    """Count and share of rows breaking each of the twelve rules, in one pass."""
    return violations_as_rows(violation_counts(df))


def has_phone(text: Column | None = None) -> Column:
    return (text if text is not None else listing_text()).rlike(config.PHONE_PATTERN)


def mentions_area(text: Column | None = None) -> Column:
    return (text if text is not None else listing_text()).rlike(config.AREA_PATTERN)


def flag_phones(df: DataFrame) -> DataFrame:
    """Flag rows whose title or description holds a mobile phone number."""
    return df.select("row_id", has_phone().alias("has_phone"))


def flag_area_mentions(df: DataFrame) -> DataFrame:
    """Flag rows whose title or description mentions an area in square metres."""
    return df.select("row_id", mentions_area().alias("mentions_area"))


def coverage_counters() -> list[Column]:
    """House and apartment sales, those with an area, and those that only mention one in text."""
    home = is_true((F.col("operation_type") == config.SALE) & F.col("property_type").isin(config.HOME_TYPES))
    has_area = F.col("surface_total").isNotNull() | F.col("surface_covered").isNotNull()
    return [
        F.count_if(home).alias("universe"),
        F.count_if(home & has_area).alias("with_area"),
        F.count_if(home & ~has_area & mentions_area()).alias("recoverable"),
    ]


def coverage_report(counts: DataFrame) -> DataFrame:
    without = F.col("universe") - F.col("with_area")
    return counts.select(
        F.col("universe").cast("bigint"),
        F.col("with_area").cast("bigint"),
        without.cast("bigint").alias("without_area"),
        pct(without, F.col("universe"), 2).alias("without_area_pct"),
        F.col("recoverable").cast("bigint"),
    )


def area_coverage(df: DataFrame) -> DataFrame:
    """Among house and apartment sales: how many carry an area, and how many mention one in text."""
    return coverage_report(df.agg(*coverage_counters()))


def redundancy_counters() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("ad_type").alias("ad_type_values"),
        F.count_if(is_true(F.col("created_on") == F.col("start_date"))).alias("_same"),
        F.count_if(F.col("l5").isNull()).alias("_l5"),
        F.count_if(F.col("l6").isNull()).alias("_l6"),
        # The report lists these values, so they are few.
        F.sort_array(F.collect_set("price_period")).alias("price_period_values"),
    ]


def redundancy_report(counts: DataFrame) -> DataFrame:
    return counts.select(
        F.col("ad_type_values").cast("bigint"),
        pct(F.col("_same"), F.col("_rows"), 2).alias("created_on_same_pct"),
        pct(F.col("_l5"), F.col("_rows"), 2).alias("l5_null_pct"),
        pct(F.col("_l6"), F.col("_rows"), 2).alias("l6_null_pct"),
        "price_period_values",
    )


def redundant_columns(df: DataFrame) -> DataFrame:
    """Evidence for dropping the constant, copied and near-empty columns."""
    return redundancy_report(df.agg(*redundancy_counters()))


def text_counters() -> list[Column]:
    """Listings whose text holds a phone number, and those whose text mentions an area."""
    return [F.count_if(has_phone()).alias("with_phone"), F.count_if(mentions_area()).alias("mentions_area")]


def diagnosis_counts(df: DataFrame) -> DataFrame:
    """All diagnoses that need no order or comparison of rows, from one pass over the listings: a struct of counters each."""
    counters = {
        "overview": overview_counters(df), "missing": missing_counters(df), "rules": violation_counters(),
        "text": text_counters(), "area": coverage_counters(), "redundant": redundancy_counters(),
    }
    return df.agg(*[F.struct(*some).alias(name) for name, some in counters.items()])


# Equivalent SQL (DuckDB dialect), used to test the Spark result, over a ``listings`` view (and ``column_roles``).
def _shares_sql() -> str:
    parts = []
    for c in config.RAW_COLUMNS:
        numeric = c in config.NUMERIC_COLUMNS
        missing = f"({c} IS NULL OR isnan({c}))" if numeric else f"{c} IS NULL"
        kind = "double" if numeric else "string"
        parts.append(
            f"SELECT '{c}' AS column_name, '{kind}' AS data_type, "
            f"round_even(100.0 * count(*) FILTER (WHERE {missing}) / count(*), 2) AS null_pct FROM listings"
        )
    return "shares AS (\n  " + "\n  UNION ALL ".join(parts) + "\n)"


DATASET_OVERVIEW_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(25 AS INTEGER) AS columns,
       min(start_date) AS first_start, max(start_date) AS last_start FROM listings"""

LISTING_PREVIEW_SQL = "SELECT * EXCLUDE (title, description) FROM listings ORDER BY row_id LIMIT 3"

COLUMN_CATALOG_SQL = "WITH " + _shares_sql() + """
SELECT s.column_name, s.data_type, s.null_pct, r.role
FROM shares s LEFT JOIN column_roles r ON r.column_name = s.column_name"""

NULL_PROFILE_SQL = "WITH " + _shares_sql() + """
SELECT column_name, null_pct, CAST(rank AS INTEGER) AS rank,
       CASE WHEN rank > 12 THEN NULL WHEN null_pct >= 90 THEN 'high' WHEN null_pct >= 20 THEN 'medium' ELSE 'low' END AS band
FROM (SELECT column_name, null_pct, row_number() OVER (ORDER BY null_pct DESC, column_name) AS rank
      FROM shares WHERE null_pct > 0)"""

DUPLICATE_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(config.RAW_COLUMNS)} FROM listings)) AS BIGINT)
         AS duplicate_rows,
       CAST(count(*) - count(DISTINCT id) AS BIGINT) AS duplicate_ids
FROM listings"""

_NAN_FREE_LISTINGS_SQL = (
    "l AS (SELECT * REPLACE ("
    + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in config.NUMERIC_COLUMNS)
    + ") FROM listings)"
)

_VIOLATION_PREDICATES_SQL = [
    ("price_zero", "price = 0"),
    ("price_over_5e9", "price > 5e9"),
    ("monthly_sale", "operation_type = 'Venta' AND price_period = 'Mensual'"),
    ("covered_over_total", "surface_covered > surface_total"),
    ("total_over_1000", "surface_total > 1000"),
    ("bedrooms_zero", "bedrooms = 0"),
    ("bedrooms_over_rooms", "bedrooms > rooms"),
    ("bathrooms_over_10", "bathrooms > 10"),
    ("coords_outside", "lat IS NOT NULL AND NOT coalesce(lat BETWEEN -4.3 AND 13.5 AND lon BETWEEN -79.1 AND -66.8, false)"),
    ("foreign_currency", "currency IS NOT NULL AND currency <> 'COP'"),
    ("foreign_country", "NOT coalesce(l1 = 'Colombia', false)"),
    ("live_listing", "starts_with(end_date, '9999')"),
]


def violations_sql(source: str) -> str:
    """Rule-violation counts over the rows of ``source`` (a view or CTE with listing columns)."""
    parts = [
        f"SELECT '{name}' AS rule, CAST(count(*) FILTER (WHERE coalesce({cond}, false)) AS BIGINT) AS listings, "
        f"round_even(100.0 * count(*) FILTER (WHERE coalesce({cond}, false)) / count(*), 2) AS pct FROM {source}"
        for name, cond in _VIOLATION_PREDICATES_SQL
    ]
    return "\nUNION ALL ".join(parts)


RULE_VIOLATIONS_SQL = "WITH " + _NAN_FREE_LISTINGS_SQL + "\n" + violations_sql("l")

# RE2 has no look-around and an ASCII \s: digits are \p{Nd} and white space adds the
# Unicode separators, vertical tab and next-line.
_WS = r"[\s\p{Z}\x0B\x{85}]"
_TEXT_SQL = "coalesce(title, '') || ' ' || coalesce(description, '')"
PHONE_MENTIONS_SQL = (
    f"SELECT row_id, regexp_matches({_TEXT_SQL}, "
    + r"'(^|[^\p{Nd}])3\p{Nd}{2}(" + _WS + r"|[.\-])?\p{Nd}{3}(" + _WS + r"|[.\-])?\p{Nd}{4}($|[^\p{Nd}])'"
    + ") AS has_phone FROM listings"
)
_AREA_RE_SQL = r"'(?i)\p{Nd}{2,4}" + _WS + r"*(m2|m²|mts2|metros cuadrados)'"
AREA_MENTIONS_SQL = f"SELECT row_id, regexp_matches({_TEXT_SQL}, {_AREA_RE_SQL}) AS mentions_area FROM listings"

AREA_COVERAGE_SQL = "WITH " + _NAN_FREE_LISTINGS_SQL + f""",
u AS (
  SELECT surface_total IS NOT NULL OR surface_covered IS NOT NULL AS has_area,
         regexp_matches({_TEXT_SQL}, {_AREA_RE_SQL}) AS mentions
  FROM l WHERE operation_type = 'Venta' AND property_type IN ('Casa', 'Apartamento')
)
SELECT CAST(count(*) AS BIGINT) AS universe, CAST(count(*) FILTER (WHERE has_area) AS BIGINT) AS with_area,
       CAST(count(*) FILTER (WHERE NOT has_area) AS BIGINT) AS without_area,
       round_even(100.0 * count(*) FILTER (WHERE NOT has_area) / nullif(count(*), 0), 2) AS without_area_pct,
       CAST(count(*) FILTER (WHERE NOT has_area AND mentions) AS BIGINT) AS recoverable
FROM u"""

REDUNDANT_COLUMNS_SQL = """
SELECT CAST(count(DISTINCT ad_type) AS BIGINT) AS ad_type_values,
       round_even(100.0 * count(*) FILTER (WHERE created_on = start_date) / count(*), 2) AS created_on_same_pct,
       round_even(100.0 * count(*) FILTER (WHERE l5 IS NULL) / count(*), 2) AS l5_null_pct,
       round_even(100.0 * count(*) FILTER (WHERE l6 IS NULL) / count(*), 2) AS l6_null_pct,
       coalesce(list_sort(list(DISTINCT price_period) FILTER (WHERE price_period IS NOT NULL)), []) AS price_period_values
FROM listings"""


def support_overview(support: DataFrame) -> DataFrame:
    """One row: size of the second listing source and its share of missing areas."""
    missing = F.count_if(F.col("area").isNull() | F.isnan("area"))
    return support.agg(
        F.count("*").alias("rows"),
        F.lit(len(support.columns)).alias("columns"),
        F.bround(100 * missing / F.nullif(F.count("*"), F.lit(0)), 1).alias("missing_area_pct"),
    )


SUPPORT_OVERVIEW_SQL = """
SELECT count(*) AS rows, 12 AS columns,
       round_even(100.0 * count(*) FILTER (area IS NULL OR isnan(area)) / nullif(count(*), 0), 1) AS missing_area_pct
FROM support"""
