"""Readers for the input tables in a data directory."""

import copy
import re
from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanewise import schemas
from lanewise.errors import MissingInputError
from lanewise.sources import files
from lanewise.sources.versioned import VersionedTable

_UNCOMMITTED_OR_HIDDEN_PATTERN = re.compile(r"v\d{8}-[0-9a-f]{8}.*|[_.].*")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Check whether a table exists, ignoring uncommitted files from an interrupted first write."""
    names = files.list_names(spark, path)
    has_files = any(
        not _UNCOMMITTED_OR_HIDDEN_PATTERN.fullmatch(name) for name in names
    )
    return has_files or VersionedTable(spark, path).exists()


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    key: Sequence[str] = (),
) -> DataFrame:
    """Read plain Parquet or the current snapshot of a versioned table."""
    versioned_table = VersionedTable(spark, path, schema, key)
    if versioned_table.exists():
        return versioned_table.read()
    if not table_exists(spark, path):
        raise MissingInputError(f"There is no table at {path}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer estimates as small."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*columns)


def small_table(
    spark: SparkSession, rows: list[dict], schema_ddl: str | None = None
) -> DataFrame:
    """Create a single-partition DataFrame, optionally projected and cast to `schema_ddl`."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl)) if schema_ddl else None
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(1)


class Tables:
    """Input tables at `<data_dir>/<name>.parquet`, loaded lazily with their declared schemas.

    A job requires only the tables it accesses. The two lookup stores are treated as empty when
    missing; any other missing table raises an error.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = str(data_dir)

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables replaced by the given DataFrames."""
        if unknown := [name for name in overrides if not hasattr(Tables, name)]:
            raise TypeError(f"Unknown tables: {', '.join(unknown)}")
        updated = copy.copy(self)
        vars(updated).update(overrides)
        return updated

    def path(self, name: str) -> str:
        return files.join(self.folder, f"{name}.parquet")

    @cached_property
    def order_lines(self) -> DataFrame:
        return self._required("order_lines", schemas.ORDER_LINES)

    @property
    def order_history(self) -> DataFrame:
        """The order lines, or an empty DataFrame if missing, for jobs where history is optional."""
        try:
            return self.order_lines
        except MissingInputError:
            return empty_table(self.spark, schemas.ORDER_LINES)

    @cached_property
    def delivery_scenarios(self) -> DataFrame:
        return self._required("delivery_scenarios", schemas.DELIVERY_SCENARIOS)

    @cached_property
    def geocode_store(self) -> DataFrame:
        return self._store("geocode_store", schemas.GEOCODE_STORE, schemas.PLACE_KEY)

    @cached_property
    def weather_store(self) -> DataFrame:
        return self._store(
            "weather_store", schemas.SAVED_WEATHER, schemas.PLACE_DAY_KEY
        )

    @cached_property
    def geocode_replies(self) -> DataFrame:
        return self._required("geocode_replies", schemas.GEOCODE_REPLIES)

    @cached_property
    def weather_replies(self) -> DataFrame:
        return self._required("weather_replies", schemas.WEATHER_REPLIES)

    @cached_property
    def geocode_recordings(self) -> DataFrame:
        return self._required("geocode_recordings", schemas.GEOCODE_REPLIES)

    @cached_property
    def weather_recordings(self) -> DataFrame:
        return self._required("weather_recordings", schemas.WEATHER_REPLIES)

    @cached_property
    def holdout_scores(self) -> DataFrame:
        return self._required("holdout_scores", schemas.HOLDOUT_SCORES)

    @cached_property
    def country_names(self) -> DataFrame:
        return self._required("country_names", schemas.COUNTRY_NAMES)

    @cached_property
    def country_stats(self) -> DataFrame:
        return self._required("country_stats", schemas.COUNTRY_STATS)

    @cached_property
    def geo_areas(self) -> DataFrame:
        return self._required("geo_areas", schemas.GEO_AREAS)

    @cached_property
    def fuel_prices(self) -> DataFrame:
        return self._required("fuel_prices", schemas.FUEL_PRICES)

    @cached_property
    def saved_models(self) -> DataFrame:
        return self._required("saved_models", schemas.SAVED_MODELS)

    def _required(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)

    def _store(self, name: str, schema: StructType, key: Sequence[str]) -> DataFrame:
        try:
            return read_table(self.spark, self.path(name), schema, key)
        except MissingInputError:
            return empty_table(self.spark, schema)
