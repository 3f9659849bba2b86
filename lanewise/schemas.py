"""Schemas for the input tables and the enriched training table."""

from collections.abc import Collection

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG = BooleanType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


ORDER_LINES = _build_schema(
    line_id=_LONG,
    order_id=_LONG,
    payment_type=_TEXT,
    shipping_mode=_TEXT,
    category=_TEXT,
    region=_TEXT,
    city=_TEXT,
    country=_TEXT,
    market=_TEXT,
    segment=_TEXT,
    department=_TEXT,
    quantity=_INT,
    unit_price=_DOUBLE,
    discount_rate=_DOUBLE,
    origin_lat=_DOUBLE,
    origin_lon=_DOUBLE,
    scheduled_days=_INT,
    order_time=_TEXT,
    item_total=_DOUBLE,
    order_profit=_DOUBLE,
    remark=_TEXT,
)

DELIVERY_SCENARIOS = _build_schema(
    scenario_id=_LONG,
    requested_at=_TIME,
    origin_lat=_TEXT,
    origin_lon=_TEXT,
    country=_TEXT,
    city=_TEXT,
    shipping_mode=_TEXT,
    scheduled_days=_TEXT,
    category=_TEXT,
    quantity=_TEXT,
    unit_price=_TEXT,
    discount_rate=_TEXT,
)

PLACE_KEY = ("city_key", "country_key")
GEOCODE_STORE = _build_schema(
    city_key=_TEXT, country_key=_TEXT, lat=_DOUBLE, lon=_DOUBLE
)

PLACE_DAY_KEY = ("lat_e4", "lon_e4", "obs_date")
WEATHER_STORE = _build_schema(
    lat_e4=_LONG, lon_e4=_LONG, obs_date=_DATE, temp_c=_DOUBLE, rain_mm=_DOUBLE
)

# `provisional` flags an estimate, which is treated as a missing reading. It is null otherwise.
SAVED_WEATHER = StructType([*WEATHER_STORE, StructField("provisional", _FLAG)])

GEOCODE_REPLIES = _build_schema(
    reply_id=_LONG,
    fetched_at=_TIME,
    city=_TEXT,
    country=_TEXT,
    http_status=_INT,
    body=_TEXT,
)

WEATHER_REPLIES = _build_schema(
    reply_id=_LONG,
    fetched_at=_TIME,
    lat=_DOUBLE,
    lon=_DOUBLE,
    obs_date=_DATE,
    http_status=_INT,
    body=_TEXT,
)

HOLDOUT_SCORES = _build_schema(
    shipment_id=_LONG,
    run_id=_LONG,
    split_name=_TEXT,
    fold=_INT,
    label=_INT,
    probability=_DOUBLE,
)

COUNTRY_NAMES = _build_schema(spelling=_TEXT, kind=_TEXT, country=_TEXT)

COUNTRY_STATS = _build_schema(
    country=_TEXT,
    stats_year=_INT,
    gdp_ppp=_DOUBLE,
    lpi=_DOUBLE,
    inflation=_DOUBLE,
    tariff_zone=_TEXT,
)

GEO_AREAS = _build_schema(
    area_name=_TEXT,
    area_level=_TEXT,
    lat=_DOUBLE,
    lon=_DOUBLE,
    default_market=_TEXT,
    default_region=_TEXT,
)

FUEL_PRICES = _build_schema(price_year=_INT, price_month=_INT, price=_DOUBLE)

MODEL_FEATURE = _build_schema(name=_TEXT, categorical=_FLAG, train_median=_DOUBLE)

MODEL_NODE = _build_schema(
    tree=_INT,
    node=_INT,
    feature=_TEXT,
    cut=_DOUBLE,
    levels=ArrayType(_TEXT),
    yes_node=_INT,
    no_node=_INT,
    leaf=_DOUBLE,
    gain=_DOUBLE,
    cover=_DOUBLE,
)

# The last three columns are written by training and read as null from tables without them.
SAVED_MODELS = _build_schema(
    model_id=_LONG,
    threshold=_DOUBLE,
    base_margin=_DOUBLE,
    features=ArrayType(MODEL_FEATURE),
    nodes=ArrayType(MODEL_NODE),
    fills_gaps=_FLAG,
    levels_path=_TEXT,
    metrics=MapType(_TEXT, _DOUBLE),
)

# A trained model's encoding for each level of its categorical features.
MODEL_LEVELS = _build_schema(
    feature=_TEXT, level_text=_TEXT, line_count=_LONG, score=_DOUBLE
)

ENRICHED_LINES = _build_schema(
    line_id=_LONG,
    payment_type=_TEXT,
    shipping_mode=_TEXT,
    category=_TEXT,
    region=_TEXT,
    city=_TEXT,
    country=_TEXT,
    market=_TEXT,
    segment=_TEXT,
    department=_TEXT,
    quantity=_DOUBLE,
    unit_price=_DOUBLE,
    discount_rate=_DOUBLE,
    origin_lat=_DOUBLE,
    origin_lon=_DOUBLE,
    scheduled_days=_DOUBLE,
    distance_km=_DOUBLE,
    fuel_price=_DOUBLE,
    gdp_ppp=_DOUBLE,
    lpi=_DOUBLE,
    temp_c=_DOUBLE,
    rain_mm=_DOUBLE,
    order_month=_INT,
    is_peak_season=_INT,
    order_day_of_week=_INT,
    is_weekend_order=_INT,
    order_quarter=_INT,
    price_per_km=_DOUBLE,
    discount_x_qty=_DOUBLE,
    fuel_x_distance=_DOUBLE,
    ship_sla_rank=_INT,
    ship_cost_per_km=_DOUBLE,
    gdp_x_lpi=_DOUBLE,
    inflation_risk=_INT,
    is_cold=_INT,
    is_heavy_rain=_INT,
    dest_lat_abs=_DOUBLE,
    cross_hemisphere=_INT,
    label=_INT,
)

FEATURES = tuple(
    name for name in ENRICHED_LINES.names if name not in ("line_id", "label")
)
TEXT_FEATURES = tuple(
    name for name in FEATURES if ENRICHED_LINES[name].dataType == _TEXT
)

# Numeric features passed through unchanged from the order line.
RAW_NUMERIC_FEATURES = (
    "quantity",
    "unit_price",
    "discount_rate",
    "origin_lat",
    "origin_lon",
    "scheduled_days",
)
# The only features that can have missing values; all others have a default.
IMPUTED_FEATURES = (*RAW_NUMERIC_FEATURES, "dest_lat_abs")
WEATHER_FEATURES = ("temp_c", "rain_mm", "is_cold", "is_heavy_rain")
PENALTIES = ("distance_penalty", "weather_penalty", "tariff_penalty", "total_penalty")
PROFIT_FIGURES = (*PENALTIES, "adjusted_profit", "label")


def select_feature_names(columns: Collection[str]) -> list[str]:
    """Return the declared features in `columns`. Only these are used for training and scoring."""
    return [name for name in FEATURES if name in columns]
