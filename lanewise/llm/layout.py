"""Helpers to materialize intermediate tables and join without shuffling text where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators.layout import fits_broadcast
from lanewise.session import broadcast_bytes, shuffle_partitions
from lanewise.sources.files import estimate_size_bytes
from lanewise.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MiB unless the session already configures a size.

    With Spark's 64 MiB default, the JVM and Python buffers use hundreds of megabytes off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and clean up its shuffle files.

    Spark otherwise retains shuffle files until garbage collection, so disk usage would
    accumulate across all steps of a job.
    """
    conf = df.sparkSession.conf
    previous_setting = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def deduplicate_by_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Keep the row with the greatest `order_col` per `key_col`, and all rows with a null key.

    If there are no duplicates, only the keys are shuffled.
    """
    non_null_df = df.filter(F.col(key_col).isNotNull())
    if non_null_df.groupBy(key_col).count().filter("count > 1").isEmpty():
        return df
    sort_key = F.struct(order_col, F.xxhash64(F.to_json(F.struct("*"))))
    packed_df = non_null_df.select(
        key_col, F.struct("*").alias("row"), sort_key.alias("preference")
    )
    deduplicated_df = packed_df.groupBy(key_col).agg(
        F.max_by("row", "preference").alias("row")
    )
    return deduplicated_df.select("row.*").union(df.filter(F.col(key_col).isNull()))


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows that match a materialized key table, broadcasting it if it is small enough."""
    return _filter_by_keys(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return rows with no match in `keys_df` (the complement of `semi_join`)."""
    return _filter_by_keys(df, keys_df, "left_anti")


def with_hash_join_hint(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a materialized table if its partitions are small enough.

    This avoids sorting the other side of the join, which contains the text.
    """
    spark = df.sparkSession
    fits_in_memory = (
        estimate_size_bytes(df) // shuffle_partitions(spark)
        <= broadcast_bytes(spark) // 2
    )
    return df.hint("shuffle_hash") if fits_in_memory else df


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    lookup_df = keys_df.select(*(F.col(name).alias(name) for name in keys_df.columns))
    lookup_df = (
        F.broadcast(lookup_df)
        if fits_broadcast(lookup_df)
        else with_hash_join_hint(lookup_df)
    )
    join_conditions = [
        F.col(f"rows.{name}") == F.col(f"wanted.{name}") for name in keys_df.columns
    ]
    return df.alias("rows").join(lookup_df.alias("wanted"), join_conditions, how)
