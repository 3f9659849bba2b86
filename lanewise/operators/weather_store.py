"""Weather store maintenance: find missing readings and upsert new ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.operators.joins import lookup, outer_join, same_names
from lanewise.operators.replies import best_replies
from lanewise.operators.weather import (
    lacks_reading,
    point_keys,
    with_estimate_for_key,
    with_provisional_flag,
)
from lanewise.schemas import PLACE_DAY_KEY, SAVED_WEATHER


def aggregate_place_days(
    routed_df: DataFrame, count_cols: Sequence[str] = ("line_count",)
) -> DataFrame:
    """Sum `count_cols` by weather store key, skipping rows without coordinates or a date."""
    valid_df = routed_df.filter("weather_lat IS NOT NULL AND order_date IS NOT NULL")
    keyed_df = valid_df.withColumns({**point_keys(), "obs_date": F.col("order_date")})
    return keyed_df.groupBy(*PLACE_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def backlog(place_days: DataFrame, store: DataFrame) -> DataFrame:
    """Return place-days missing from the store (`absent`) or stored as placeholders (`marker`)."""
    stored_df = with_provisional_flag(store).select(
        *PLACE_DAY_KEY, lacks_reading().alias("_marker")
    )
    reason = F.when(F.col("_marker").isNull(), "absent").when(
        F.col("_marker"), "marker"
    )
    return (
        lookup(place_days, stored_df, same_names(*PLACE_DAY_KEY))
        .select(
            *PLACE_DAY_KEY,
            reason.alias("reason"),
            *place_days.drop(*PLACE_DAY_KEY).columns,
        )
        .filter("reason IS NOT NULL")
    )


def build_estimate_rows(place_days: DataFrame) -> DataFrame:
    """Build store rows with climate estimates for the given keys."""
    return with_estimate_for_key(place_days).select(
        *PLACE_DAY_KEY,
        F.col("estimated_temp_c").alias("temp_c"),
        F.col("estimated_rain_mm").alias("rain_mm"),
    )


def with_stand_ins(place_days: DataFrame, store: DataFrame) -> DataFrame:
    """Return the full store after offline enrichment, with estimates for missing readings."""
    return _merge_readings(
        store,
        build_estimate_rows(place_days).withColumn("note", F.lit(None).cast("string")),
    )


def readings_from_replies(parsed_responses: DataFrame) -> DataFrame:
    """Return the first observed reading per key, falling back to an estimate marked `estimated`."""
    best_responses = with_estimate_for_key(
        best_replies(parsed_responses, PLACE_DAY_KEY)
    )
    is_observed = F.col("outcome") == "ok"
    return best_responses.select(
        *PLACE_DAY_KEY,
        F.when(is_observed, F.col("temp_c"))
        .otherwise(F.col("estimated_temp_c"))
        .alias("temp_c"),
        F.when(is_observed, F.col("rain_mm"))
        .otherwise(F.col("estimated_rain_mm"))
        .alias("rain_mm"),
        F.when(~is_observed, "estimated").alias("note"),
        "fetched_at",
        "reply_id",
    )


def refreshed(
    store: DataFrame, parsed_responses: DataFrame, provisional: bool = False
) -> DataFrame:
    """Upsert fetched weather into the store and record the `action` taken for each key.

    Estimates for unusable responses are treated as observed readings from then on, unless
    `provisional` is set.
    """
    return _merge_readings(store, readings_from_replies(parsed_responses), provisional)


def _merge_readings(
    store: DataFrame, incoming_df: DataFrame, provisional: bool = False
) -> DataFrame:
    """Insert new keys and overwrite placeholders. Existing observed readings are always `kept`."""
    updates_df = incoming_df.select(
        *PLACE_DAY_KEY, F.struct("temp_c", "rain_mm", "note").alias("offer")
    )
    stored_df = with_provisional_flag(store).select(*SAVED_WEATHER.names)
    joined_df = outer_join(stored_df, updates_df, PLACE_DAY_KEY)
    update_is_provisional = F.col("offer.note").isNotNull() & F.lit(provisional)
    is_new = F.col("temp_c").isNull()
    should_upsert = F.col("offer").isNotNull() & (is_new | lacks_reading())
    action = F.coalesce("offer.note", F.when(is_new, "inserted").otherwise("replaced"))
    return joined_df.select(
        *PLACE_DAY_KEY,
        F.when(should_upsert, F.col("offer.temp_c"))
        .otherwise(F.col("temp_c"))
        .alias("temp_c"),
        F.when(should_upsert, F.col("offer.rain_mm"))
        .otherwise(F.col("rain_mm"))
        .alias("rain_mm"),
        F.when(should_upsert, update_is_provisional)
        .otherwise(F.col("provisional"))
        .alias("provisional"),
        F.when(should_upsert, action).otherwise("kept").alias("action"),
    )
