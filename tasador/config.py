"""Constants of the listing analysis: rule bounds, labels, patterns and column lists.

Every operator takes these as keyword defaults, so a caller can override any
threshold without touching code.
"""

from __future__ import annotations

# The 25 raw columns of a listing export, in export order.
RAW_COLUMNS = [
    "id", "ad_type", "start_date", "end_date", "created_on",
    "lat", "lon", "l1", "l2", "l3", "l4", "l5", "l6",
    "rooms", "bedrooms", "bathrooms", "surface_total", "surface_covered",
    "price", "currency", "price_period", "title", "description",
    "property_type", "operation_type",
]

# Raw columns stored as numbers; every other raw column is text.
NUMERIC_COLUMNS = [
    "lat", "lon", "rooms", "bedrooms", "bathrooms",
    "surface_total", "surface_covered", "price",
]

# Free-text columns, dropped for privacy before any table is written.
TEXT_COLUMNS = ["title", "description"]

# Columns the cleaning drops as unused or private.
UNUSED_COLUMNS = ["ad_type", "created_on", "l5", "l6", "title", "description"]

# Universe of the analysis (cleaning rules 1 to 5).
SALE = "Venta"
RENT = "Arriendo"
HOME_TYPES = ["Casa", "Apartamento"]
HOUSE = "Casa"
COUNTRY = "Colombia"
MONTHLY = "Mensual"
CURRENCY = "COP"

# Bounding box of the country: latitude and longitude, inclusive.
LAT_RANGE = (-4.3, 13.5)
LON_RANGE = (-79.1, -66.8)

# Inclusive ranges of cleaning rules 8 to 10.
PRICE_RANGE = (30_000_000.0, 5_000_000_000.0)
AREA_RANGE = (20.0, 1000.0)
ROOM_RANGE = (1.0, 10.0)

# Thresholds of the raw-data rule violations.
PRICE_MAX = 5e9
SURFACE_MAX = 1000.0
BATHROOMS_MAX = 10.0

# end_date text that marks a listing still live.
LIVE_SENTINEL = "9999"

# Key of a property posted again under a new id (cleaning rule 12).
REPOST_KEY = ["l3", "l4", "area", "bedrooms", "bathrooms", "price"]

# Quantiles of price per m2 kept by tail trimming (cleaning rule 13).
TRIM_QUANTILES = (0.01, 0.99)

# Label for a missing city or zone, and for cities lumped together for modelling.
UNKNOWN = "Sin dato"
OTHER = "Otras"

# Mobile phone number and area mention, as Java regular expressions.
# (?U) makes \d and \s Unicode-aware, so a no-break space separates.
PHONE_PATTERN = r"(?U)(?<!\d)3\d{2}[\s.\-]?\d{3}[\s.\-]?\d{4}(?!\d)"
AREA_PATTERN = r"(?iU)\d{2,4}\s*(?:m2|m²|mts2|metros cuadrados)"
# The number of an area mention; digits that continue a longer number, such as 1.200 or 85,50, are none.
AREA_NUMBER_PATTERN = r"(?iU)(?<!\d)(?<!\d[.,])(\d{2,4})\s*(?:m2|m²|mts2|metros cuadrados)"

# Text of a valid calendar date.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Market reports.
CAPITAL = "Bogotá D.C"
CITY_MIN_LISTINGS = 100
ZONE_MIN_LISTINGS = 30
TOP_CITIES = 8
SLOW_DAYS = 180

# Price status labels of the valuation alerts, and the gap threshold in percent.
BELOW = "Por debajo del valor estimado"
ABOVE = "Por encima del valor estimado"
NEAR = "Cerca del valor estimado"
STATUSES = [BELOW, ABOVE, NEAR]
GAP_THRESHOLD = 15.0
# Share of listings whose price should lie within its range, and the rows a city needs for errors of its own.
RANGE_SHARE = 0.9
RANGE_MIN_ROWS = 200
SLOWER_MARGIN_DAYS = 5.0

# Names of the four compared price models.
MODEL_MEDIAN = "Línea base (predice la mediana)"
MODEL_LINEAR = "Regresión lineal"
MODEL_BOOSTED = "Gradient Boosting (sin ciudad)"
MODEL_BOOSTED_CITY = "Gradient Boosting (con ciudad)"

# Model inputs.
NUMERIC_FEATURES = ["area", "bedrooms", "bathrooms", "is_house"]
CITY_FEATURE = "city_ml"
LABEL = "price_m"
KEEP_CITIES = 20
TEST_SHARE = 0.2
SEED = 42
FOLDS = 5

# Boosting settings: 100 rounds, rate 0.1, at least 20 rows per leaf, 255 bins,
# early stopping on a 10 % validation share above 10,000 training rows.
BOOST_ROUNDS = 100
BOOST_RATE = 0.1
BOOST_DEPTH = 5
BOOST_MIN_LEAF = 20
BOOST_BINS = 255
BOOST_VALIDATION_SHARE = 0.1
BOOST_EARLY_STOP_ROWS = 10_000
BOOST_PATIENCE = 10

# Permutation importance.
IMPORTANCE_ROWS = 4000
IMPORTANCE_REPEATS = 5

# Segmentation.
SEGMENT_FEATURES = ["area", "price_per_m2", "bedrooms", "bathrooms"]
SEGMENT_K = 4
SEGMENT_RESTARTS = 10
SILHOUETTE_ROWS = 5000
K_RANGE = list(range(2, 9))
SCATTER_ROWS = 4000

# Segment names, in the order they are assigned: largest mean area, then dearest
# mean m2 price of the rest, then the cheaper and the dearer of the last two.
SEGMENT_LARGE = "Grandes propiedades"
SEGMENT_COMPACT = "Compactos en zona cara"
SEGMENT_BUDGET = "Económicos estándar"
SEGMENT_SPACIOUS = "Amplios de precio alto"

# Null tokens of delivered CSV files.
CSV_NULL_TOKENS = ["", "NA", "nan"]
