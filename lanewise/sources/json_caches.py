"""Readers for geocode and weather caches stored as one multi-entry JSON object per file.

A geocode entry looks like `"city|country": [lat, lon]`, with a bare NaN for a missing coordinate.
A weather entry looks like `"-0.0420_12.5000_2017-03-09": {"temp": 21.4, "rain": 0.6}`. Files are
parsed in parallel, each by a single task, because a JSON object is not splittable.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.functions.geo import E4_SCALE, from_e4
from lanewise.functions.numbers import nan_to_null
from lanewise.schemas import PLACE_DAY_KEY, PLACE_KEY
from lanewise.sources import files
from lanewise.sources.tables import empty_table

GEOCODE_VALUE_TYPE = "array<double>"
WEATHER_VALUE_TYPE = "struct<temp: double, rain: double>"


def geocode_key() -> Column:
    """Format the geocode store key columns as a cache key."""
    return F.concat_ws("|", *PLACE_KEY)


def weather_key() -> Column:
    """Format the weather store key columns as a cache key."""
    lat = from_e4(F.col("lat_e4"))
    lon = from_e4(F.col("lon_e4"))
    return F.format_string("%.4f_%.4f_%s", lat, lon, F.col("obs_date").cast("string"))


def read_entries(spark: SparkSession, path: str, value_type: str) -> DataFrame:
    """Read a cache into one (`file`, `cache_key`, `value`) row per entry.

    A missing cache yields no rows. A corrupt file yields a single row with a null key.
    """
    if not files.exists(spark, path):
        schema_ddl = f"file string, cache_key string, value {value_type}"
        return empty_table(spark, StructType.fromDDL(schema_ddl))
    # Spark's parser ignores content after the first JSON value. Wrap the text and append its hash
    # as a checksum field, which matches only if the file is exactly one complete object.
    checksum = F.xxhash64("value")
    wrapped_json = F.format_string('{"entries": %s, "seal": %s}', "value", checksum)
    schema_ddl = f"entries map<string, {value_type}>, seal long"
    document = F.from_json(wrapped_json, schema_ddl, {"allowNonNumericNumbers": "true"})
    raw_df = spark.read.text(path, wholetext=True)
    parsed_df = raw_df.select(
        "_metadata.file_path", "value", F.inline(F.array(document))
    ).select(
        F.col("file_path").alias("file"),
        F.when(F.col("seal") == checksum, F.col("entries")).alias("entries"),
    )
    exploded_df = parsed_df.withColumn("corrupt", F.col("entries").isNull()).select(
        "file", "corrupt", F.explode_outer("entries").alias("cache_key", "value")
    )
    return exploded_df.filter("corrupt OR cache_key IS NOT NULL").drop("corrupt")


def corrupt_files(entries_df: DataFrame) -> DataFrame:
    return entries_df.filter("cache_key IS NULL").select("file")


def is_geocode() -> Column:
    """Check whether an entry's key has the `city|country` format."""
    return F.col("cache_key").contains("|")


def is_reading() -> Column:
    """Check whether an entry has non-null coordinates, date, temperature and rainfall."""
    return reduce(and_, (field.isNotNull() for field in _reading_fields().values()))


def geocodes(entries_df: DataFrame) -> DataFrame:
    """Parse geocode entries into store rows with their `cache_key`. City names may contain `|`."""
    geocodes_df = entries_df.filter(is_geocode()).select(
        "file",
        "cache_key",
        F.regexp_extract("cache_key", r"(?s)\A(.*)\|", 1).alias("city_key"),
        F.substring_index("cache_key", "|", -1).alias("country_key"),
        nan_to_null(F.get("value", 0)).alias("lat"),
        nan_to_null(F.get("value", 1)).alias("lon"),
    )
    return _deduplicate_by_key(geocodes_df, PLACE_KEY)


def parse_readings(entries_df: DataFrame) -> DataFrame:
    """Parse weather entries into store rows with their `cache_key`, dropping incomplete ones."""
    readings_df = (
        entries_df.filter(is_reading()).withColumns(_reading_fields()).drop("value")
    )
    return _deduplicate_by_key(readings_df, PLACE_DAY_KEY)


def _reading_fields() -> dict[str, Column]:
    parts = F.split("cache_key", "_")
    return {
        "lat_e4": _degrees_to_e4(F.get(parts, 0)),
        "lon_e4": _degrees_to_e4(F.get(parts, 1)),
        "obs_date": F.get(parts, 2).try_cast("date"),
        "temp_c": F.col("value.temp"),
        "rain_mm": F.col("value.rain"),
    }


def _degrees_to_e4(degrees: Column) -> Column:
    return (degrees.try_cast("decimal(18, 4)") * E4_SCALE).cast("long")


def _deduplicate_by_key(df: DataFrame, key_cols: tuple[str, ...]) -> DataFrame:
    """Keep one row per key, taken from the file whose path sorts last."""
    value_cols = [name for name in df.columns if name not in (*key_cols, "file")]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(F.struct("file", *value_cols)).alias("latest")
    )
    return latest_df.select(*key_cols, "latest.*").drop("file")
