"""Jobs that keep the geocode and weather stores up to date."""

import logging
import re

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise import schemas
from lanewise.operators import geocode_store, weather_store
from lanewise.operators.enrichment import Enrichment
from lanewise.operators.layout import repartition_if_small
from lanewise.operators.replies import parse_geocode_replies, parse_weather_replies
from lanewise.session import run_concurrently
from lanewise.sources import files, json_caches
from lanewise.sources.scratch import materialize_with_metrics
from lanewise.sources.tables import Tables, empty_table, read_table
from lanewise.sources.versioned import VersionedTable, publish

logger = logging.getLogger(__name__)

# Patterns that distinguish read errors caused by corrupt files from those caused by unavailable ones.
_CORRUPTION_ERROR_PATTERN = re.compile(
    r"can not read class org\.apache\.parquet|COLUMN_DATA_TYPE_MISMATCH|org\.xerial\.snappy"
    r"|(ParquetDecoding|Checksum|ZstdIO|Zstd|Zip|LZ4|MalformedInput|EOF)Exception"
    r"|java\.(lang|nio)\.\w+Exception.*\n(\tat java.*\n)*\tat org\.apache\.[\w.]*parquet\."
)
_OUTAGE_ERROR_PATTERN = re.compile(
    r"(AccessControl|AccessDenied|BlockMissing|Connect|FileNotFound|InterruptedIO|Socket|Timeout"
    r"|UnknownHost)Exception"
)


class Stores:
    """The geocode and weather stores persisted under one folder.

    The stores in the input tables are only seed data. They are never written to, and are no longer
    read once the corresponding store has been saved here.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.geocodes = VersionedTable(
            spark,
            files.join(folder, "geocode_store"),
            schemas.GEOCODE_STORE,
            schemas.PLACE_KEY,
        )
        self.weather = VersionedTable(
            spark,
            files.join(folder, "weather_store"),
            schemas.SAVED_WEATHER,
            schemas.PLACE_DAY_KEY,
        )

    def apply_to(self, tables: Tables) -> Tables:
        """Return `tables` with its stores overridden by any that have been saved here."""
        saved = {"geocode_store": self.geocodes, "weather_store": self.weather}
        return tables.replace(
            **{name: t.read() for name, t in saved.items() if t.exists()}
        )

    def record_places(self, enrichment: Enrichment) -> None:
        """Upsert fallback geocodes for places first seen during an enrichment run."""
        tables = enrichment.tables
        places = geocode_store.aggregate_places(enrichment.destinations)
        new_rows = geocode_store.build_fallback_rows(
            places, tables.geocode_store, tables.geo_areas
        )
        _save_changes(self.geocodes, tables.geocode_store, new_rows)

    def record_estimates(self, enrichment: Enrichment) -> None:
        """Upsert the climate estimates that an enrichment run used as fallbacks.

        They are marked provisional: later runs recompute them from each line's unrounded latitude.
        """
        store = enrichment.tables.weather_store
        missing = weather_store.backlog(
            enrichment.place_days, store.drop("provisional")
        )
        estimates = weather_store.build_estimate_rows(missing).withColumn(
            "provisional", F.lit(True)
        )
        _save_changes(self.weather, store, estimates)


def write_back_geocodes(tables: Tables, stores: Stores) -> DataFrame:
    """Rewrite the geocode store to cover every place in the order lines, and return it."""
    tables = stores.apply_to(tables)
    places = geocode_store.extract_order_places(
        tables.order_lines, tables.country_names
    )
    backfilled = geocode_store.with_fallback_rows(
        places, tables.geocode_store, tables.geo_areas
    )
    return _replace_store(stores.geocodes, backfilled)


def write_back_weather(tables: Tables, stores: Stores) -> DataFrame:
    """Rewrite the weather store to cover every place-day in the order lines, and return it."""
    tables = stores.apply_to(tables)
    backfilled = weather_store.with_stand_ins(
        Enrichment(tables).place_days, tables.weather_store
    )
    return _replace_store(stores.weather, backfilled)


def refresh_geocodes(tables: Tables, stores: Stores) -> DataFrame:
    """Merge the logged geocoding replies into the store, and return it."""
    tables = stores.apply_to(tables)
    parsed = parse_geocode_replies(
        repartition_if_small(tables.geocode_replies, "reply_id")
    )
    replies = _materialize_and_log_replies(parsed, "geocode")
    merged = geocode_store.merge_replies(
        tables.geocode_store, replies, tables.geo_areas
    )
    return _replace_store(stores.geocodes, merged)


def refresh_weather(
    tables: Tables, stores: Stores, provisional: bool = False
) -> DataFrame:
    """Merge the logged weather replies into the store, and return it.

    A corrupt store is treated as empty. Its files are left in place as a backup.
    """
    tables = stores.apply_to(tables)
    parsed = parse_weather_replies(
        repartition_if_small(tables.weather_replies, "reply_id")
    )
    replies = _materialize_and_log_replies(parsed, "weather")
    try:
        merged = weather_store.refreshed(tables.weather_store, replies, provisional)
        return _replace_store(stores.weather, merged)
    except (Py4JJavaError, PySparkException) as error:
        if not is_corruption_error(tables.weather_store, error):
            raise
    corrupt_paths = [commit.folder for commit in stores.weather.current()] or [
        tables.path("weather_store")
    ]
    logger.error(
        "Starting an empty weather store; the damaged one is kept at %s",
        ", ".join(corrupt_paths),
    )
    empty_store = empty_table(tables.spark, schemas.WEATHER_STORE)
    return _replace_store(
        stores.weather, weather_store.refreshed(empty_store, replies, provisional)
    )


def is_corruption_error(df: DataFrame, error: Exception) -> bool:
    """Return whether the error or its causes indicate a corrupt input file of `df`."""
    message = str(error)
    if not _CORRUPTION_ERROR_PATTERN.search(message) or _OUTAGE_ERROR_PATTERN.search(
        message
    ):
        return False
    return any(uri.partition(":")[2].lstrip("/") in message for uri in df.inputFiles())


def import_caches(geocode_cache: str, weather_cache: str, stores: Stores) -> DataFrame:
    """Upsert the contents of JSON cache files into both stores, and return the imported entries.

    Corrupt files are left untouched, skipped, and listed in a `corrupt_<store>_files` table. Entries
    with an invalid key or a missing value are listed in a `skipped_<store>_entries` table.
    """

    def load_cache(
        name: str, path: str, value_type: str, is_valid: Column
    ) -> DataFrame:
        entries, counts = materialize_with_metrics(
            json_caches.read_entries(stores.spark, path, value_type),
            f"{name}-cache",
            corrupt=F.count_if(F.col("cache_key").isNull()),
            skipped=F.count(F.when(~is_valid, F.col("cache_key"))),
        )
        if counts["skipped"]:
            report_path = files.join(stores.folder, f"skipped_{name}_entries")
            publish(
                entries.filter(~is_valid).select("file", "cache_key").dropna(),
                report_path,
            )
            logger.warning(
                "Skipped %d unusable cache entries; see %s",
                counts["skipped"],
                report_path,
            )
        if counts["corrupt"]:
            report_path = files.join(stores.folder, f"corrupt_{name}_files")
            publish(json_caches.corrupt_files(entries), report_path)
            logger.error(
                "Skipped %d corrupt cache files; see %s", counts["corrupt"], report_path
            )
        return entries

    def import_geocodes() -> DataFrame:
        is_valid = json_caches.is_geocode()
        entries = load_cache(
            "geocode", geocode_cache, json_caches.GEOCODE_VALUE_TYPE, is_valid
        )
        return _upsert_rows(stores.geocodes, json_caches.geocodes(entries)).selectExpr(
            "'geocode' AS store_name", "cache_key", *schemas.GEOCODE_STORE.names
        )

    def import_weather() -> DataFrame:
        is_valid = json_caches.is_reading()
        entries = load_cache(
            "weather", weather_cache, json_caches.WEATHER_VALUE_TYPE, is_valid
        )
        coord_exprs = ["lat_e4 / 10000 AS lat", "lon_e4 / 10000 AS lon"]
        readings = json_caches.parse_readings(entries).withColumn(
            "provisional", F.lit(False)
        )
        return _upsert_rows(stores.weather, readings).selectExpr(
            "'weather' AS store_name",
            "cache_key",
            *coord_exprs,
            "obs_date",
            "temp_c",
            "rain_mm",
        )

    geocodes, weather = run_concurrently(
        stores.spark, [import_geocodes, import_weather]
    )
    return geocodes.unionByName(weather, allowMissingColumns=True)


def _save_changes(
    table: VersionedTable, seed_df: DataFrame, updates_df: DataFrame
) -> None:
    if not table.exists():
        table.replace(seed_df)
    table.upsert(updates_df)


def _replace_store(store: VersionedTable, df: DataFrame) -> DataFrame:
    """Overwrite a store and return the rows as written. The previous version stays readable."""
    store.replace(df)
    return read_table(store.spark, store.path, df.drop("provisional").schema)


def _upsert_rows(table: VersionedTable, df: DataFrame) -> DataFrame:
    """Upsert `df` and return the rows as written."""
    table.upsert(df)
    return read_table(table.spark, table.commits()[-1].folder, df.schema)


def _materialize_and_log_replies(parsed: DataFrame, service: str) -> DataFrame:
    """Deduplicate and materialize the parsed replies, and log the failed and malformed counts."""
    error_metrics = {
        name: F.count_if(F.col("outcome") == name) for name in ("failed", "malformed")
    }
    deduped = parsed.distinct()
    replies, counts = materialize_with_metrics(
        deduped, "replies", all=F.count("*"), **error_metrics
    )
    logger.log(
        logging.WARNING if counts["failed"] or counts["malformed"] else logging.INFO,
        "%d %s replies: %d failed, %d malformed",
        counts["all"],
        service,
        counts["failed"],
        counts["malformed"],
    )
    return replies
