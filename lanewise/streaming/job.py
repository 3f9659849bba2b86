"""Base class for streaming jobs: file source, checkpointing and exactly-once output."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lanewise.sources import files
from lanewise.sources.scratch import scratch_scope
from lanewise.sources.tables import Tables
from lanewise.sources.versioned import VersionedTable


class StreamingJob(ABC):
    """Incrementally updates the table at `<output>/<result_name>`.

    Each micro-batch runs through the batch operators, reusing their size checks and skew handling.
    Writes are tagged with the batch ID, so replaying a batch after a restart is idempotent. The
    checkpoint is stored under `output` because batch IDs are specific to a checkpoint.
    """

    schema: StructType
    result_name: str
    result_key: Sequence[str] = ()

    def __init__(self, tables: Tables, output: str):
        self.tables, self.output = tables, output
        self.result = self.table(self.result_name, self.result_key)

    def table(self, name: str, key: Sequence[str] = ()) -> VersionedTable:
        return VersionedTable(self.tables.spark, files.join(self.output, name), key=key)

    def start(
        self,
        source: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Poll for new files every `interval`, or if unset, process available files and stop."""
        reader = self.tables.spark.readStream.schema(self.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = files.join(self.output, f"_checkpoint_{self.result_name}")
        return (
            self.prepare(reader.parquet(source))
            .writeStream.foreachBatch(self._handle)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, source: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files and return the result table."""
        self.start(source, files_per_batch).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Read the current snapshot of the result table."""
        return self.result.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches `foreachBatch`."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, tag: str) -> None:
        """Write one micro-batch of the prepared stream, passing `tag` to every write."""

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.tables.spark):
            self.process(batch_df, f"batch-{batch_id}")
