"""Streaming upserts of weather API responses into the weather store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise import schemas
from lanewise.operators.replies import parse_weather_replies
from lanewise.operators.weather import lacks_reading, with_provisional_flag
from lanewise.operators.weather_store import readings_from_replies
from lanewise.sources.scratch import materialize
from lanewise.sources.tables import Tables
from lanewise.streaming.job import StreamingJob

_REAL_AT_START, _FROM_REPLY, _ESTIMATED, _LACKING = range(4)


class RefreshWeather(StreamingJob):
    """Keeps a copy of the weather store up to date, preserving its initial observed readings.

    A stored row is overwritten only by a response whose `origin` sorts lower. An earlier response
    that arrives late therefore still takes precedence, and no streaming state is needed.
    """

    schema = schemas.WEATHER_REPLIES
    result_name = "weather_store"
    result_key = schemas.PLACE_DAY_KEY

    def __init__(self, tables: Tables, output: str):
        super().__init__(tables, output)
        if not self.result.exists():
            order_cols = ("fetched_at", "reply_id")
            null_order_cols = {
                name: F.lit(None).cast(self.schema[name].dataType)
                for name in order_cols
            }
            initial_df = with_provisional_flag(tables.weather_store).withColumns(
                null_order_cols
            )
            priority = F.when(lacks_reading(), _LACKING).otherwise(_REAL_AT_START)
            self.result.replace(_with_origin(initial_df, priority))

    def read(self) -> DataFrame:
        return self.result.read().select(*schemas.WEATHER_STORE.names)

    def process(self, batch_df: DataFrame, tag: str) -> None:
        join_keys = list(self.result_key)
        updates_df = with_provisional_flag(
            readings_from_replies(parse_weather_replies(batch_df))
        )
        priority = F.when(F.col("note").isNull(), _FROM_REPLY).otherwise(_ESTIMATED)
        updates_df = materialize(_with_origin(updates_df, priority), "answers")
        existing_df = self.result.read().join(updates_df, join_keys, "left_semi")
        joined_df = updates_df.join(
            existing_df.select(*join_keys, F.col("origin").alias("stored")),
            join_keys,
            "left",
        )
        self.result.upsert(
            joined_df.filter("stored IS NULL OR origin < stored").drop("stored"), tag
        )


def _with_origin(df: DataFrame, priority: Column) -> DataFrame:
    origin = F.struct(priority.alias("kind"), "fetched_at", "reply_id")
    return df.select(*schemas.SAVED_WEATHER.names, origin.alias("origin"))
