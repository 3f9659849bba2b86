"""Destination weather enrichment from stored readings, falling back to climate estimates."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise import rules, schemas
from lanewise.functions import climate
from lanewise.functions.geo import from_e4, to_e4
from lanewise.functions.numbers import flag, nan_to_null, round_to_tenth
from lanewise.functions.pricing import is_wet
from lanewise.operators.joins import SkewSpec, lookup, lookup_daily, same_names
from lanewise.operators.layout import split_generated_code


@cache
def point_keys(lat: str = "weather_lat", lon: str = "weather_lon") -> dict[str, Column]:
    """Build the coordinate columns of the weather store's join key."""
    return {"lat_e4": to_e4(F.col(lat)), "lon_e4": to_e4(F.col(lon))}


def with_provisional_flag(weather_store: DataFrame) -> DataFrame:
    """Default `provisional` to false where it is null or the column is missing."""
    provisional = (
        F.col("provisional") if "provisional" in weather_store.columns else F.lit(None)
    )
    return weather_store.withColumn(
        "provisional", F.coalesce(provisional, F.lit(False))
    )


def lacks_reading() -> Column:
    """Return a predicate for store rows with a missing-value sentinel or provisional estimate."""
    return climate.is_missing_weather_sentinel(
        F.col("temp_c"), F.col("rain_mm")
    ) | F.col("provisional")


def filter_observed_readings(weather_store: DataFrame) -> DataFrame:
    observed_df = with_provisional_flag(weather_store).filter(~lacks_reading())
    return observed_df.select(*schemas.WEATHER_STORE.names)


def with_estimate(df: DataFrame, lat: Column, month: Column) -> DataFrame:
    """Add `estimated_temp_c` and `estimated_rain_mm`, to one decimal; null if an input is null."""
    df = df.withColumns({"_lat": lat, "_month": month})
    for step in _estimate_steps():
        df = df.withColumns(step)
    return df.drop("_lat", "_month")


def with_estimate_for_key(df: DataFrame) -> DataFrame:
    """Apply `with_estimate` using the weather store's key columns."""
    return with_estimate(df, from_e4(F.col("lat_e4")), F.month("obs_date"))


def with_weather(
    df: DataFrame,
    weather_store: DataFrame,
    skew: SkewSpec | None = None,
    responses: DataFrame | None = None,
) -> DataFrame:
    """Add the weather at `weather_lat`, `weather_lon` on `order_date`, plus cold and rain flags.

    `weather_source` is `store` for an observed reading, `estimate` if the store has none, and
    `default` if the row has no coordinates or date. `responses` holds the best service response per
    backlog key: a successful one yields `service`, and an empty one for an absent key `default`.
    """
    readings = filter_observed_readings(weather_store)
    store_source = {"weather_source": F.lit("store")}
    join_keys = {**same_names("lat_e4", "lon_e4"), "obs_date": F.col("order_date")}
    df = split_generated_code(df).withColumns(point_keys())
    if responses is None:
        df = lookup_daily(df, readings, join_keys, "obs_date", skew).withColumns(
            store_source
        )
    else:
        is_unavailable = F.expr("outcome = 'empty' AND reason = 'absent'")
        source = F.when(F.col("outcome") == "ok", "service").when(
            is_unavailable, "default"
        )
        usable_df = responses.withColumn("weather_source", source).dropna(
            subset="weather_source"
        )
        readings = readings.withColumns(store_source)
        df = lookup(
            df,
            readings.union(usable_df.select(*readings.columns)),
            join_keys,
            skew=skew,
        )
    df = with_estimate(df, F.col("weather_lat"), F.month("order_date"))
    return split_generated_code(df).withColumns(_weather_columns())


def monthly_climate(geocode_store: DataFrame) -> DataFrame:
    """Compute monthly climate estimates for every stored place that has a latitude."""
    places_df = geocode_store.filter(nan_to_null("lat").isNotNull())
    monthly_df = places_df.withColumn(
        "climate_month", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    return with_estimate(monthly_df, F.col("lat"), F.col("climate_month")).select(
        *schemas.PLACE_KEY,
        "climate_month",
        F.col("estimated_temp_c").alias("temp_c"),
        F.col("estimated_rain_mm").alias("rain_mm"),
    )


def estimate_error(weather_store: DataFrame) -> DataFrame:
    """Measure estimate error against observed readings by latitude band, hemisphere and month."""
    lat = from_e4(F.col("lat_e4"))
    errors_df = with_estimate_for_key(filter_observed_readings(weather_store)).select(
        climate.by_latitude_band(lat, "low", "middle", "high").alias("band"),
        F.when(lat >= 0, "north").otherwise("south").alias("hemisphere"),
        F.month("obs_date").alias("obs_month"),
        (F.col("estimated_temp_c") - F.col("temp_c")).alias("temp_error"),
        (F.col("estimated_rain_mm") - F.col("rain_mm")).alias("rain_error"),
        (is_wet(F.col("estimated_rain_mm")) != is_wet(F.col("rain_mm"))).alias(
            "wrong_penalty"
        ),
    )
    return errors_df.groupBy("band", "hemisphere", "obs_month").agg(
        F.count("*").alias("reading_count"),
        F.avg("temp_error").alias("temp_bias"),
        F.avg(F.abs("temp_error")).alias("temp_mae"),
        F.avg("rain_error").alias("rain_bias"),
        F.avg(F.abs("rain_error")).alias("rain_mae"),
        F.count_if("wrong_penalty").alias("penalty_mismatch_count"),
    )


@cache
def _estimate_steps() -> tuple[dict[str, Column], ...]:
    """Build separate estimate and rounding projections, as rounding reads its input repeatedly."""
    unrounded = {
        "estimated_temp_c": climate.seasonal_temp_c(F.col("_lat"), F.col("_month")),
        "estimated_rain_mm": climate.seasonal_rain_mm(F.col("_lat"), F.col("_month")),
    }
    rounded = {
        "estimated_temp_c": round_to_tenth(F.col("estimated_temp_c")),
        # Some months hit a rounding tie. Pre-round so float error in the cosine cannot decide it.
        "estimated_rain_mm": F.rint(F.rint(F.col("estimated_rain_mm") * 1e9) / 1e8)
        / 10,
    }
    return unrounded, rounded


@cache
def _weather_columns() -> dict[str, Column]:
    temp_c = F.coalesce("temp_c", "estimated_temp_c", F.lit(rules.DEFAULT_TEMP_C))
    rain_mm = F.coalesce("rain_mm", "estimated_rain_mm", F.lit(rules.DEFAULT_RAIN_MM))
    source = (
        F.when(F.col("rain_mm").isNotNull(), F.col("weather_source"))
        .when(
            F.col("weather_lat").isNotNull() & F.col("order_date").isNotNull(),
            "estimate",
        )
        .otherwise("default")
    )
    return {
        "temp_c": temp_c,
        "rain_mm": rain_mm,
        "weather_source": source,
        "is_cold": flag(temp_c < 0),
        "is_heavy_rain": flag(rain_mm > rules.HEAVY_RAIN_MM),
    }
