"""Size checks and execution plan tuning. None of these helpers modify the data."""

from pyspark.sql import DataFrame

from lanewise.session import broadcast_bytes, range_bytes
from lanewise.sources.files import estimate_size_bytes

_PARTITION_COUNT_UPPER_BOUND = 1 << 24
# Spark does not divide a scan into input splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 128 << 10


def fits_broadcast(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= broadcast_bytes(df.sparkSession)


def fits_one_task(df: DataFrame) -> bool:
    """Check whether `df` is small enough to sort in a single task."""
    return estimate_size_bytes(df) <= range_bytes(df.sparkSession)


def split_generated_code(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without a shuffle.

    Spark fuses a chain of broadcast joins and projections into one Java method, and the JVM does
    not JIT-compile methods over 8000 bytes. The full enrichment exceeds that limit and runs much
    slower as a single method. Coalescing to more partitions than exist only splits the codegen
    stage and has no other effect.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def repartition_if_small(df: DataFrame, row_id: str) -> DataFrame:
    """Repartition `df` for parallelism if it is too small to give every core an input split."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    should_repartition = (
        num_partitions > 1 and size_bytes < num_cores * _MIN_SPLIT_BYTES
    )
    return df.repartition(num_partitions, row_id) if should_repartition else df
