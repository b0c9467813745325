"""Stream Parquet or JSON Lines files from a folder and start queries that can resume from a checkpoint."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlens import files
from orderlens.runtime import session_settings, short_lived_scratch, get_unset_defaults
from orderlens.schemas import SCHEMAS

# State is retained for arbitrarily late data, so it is kept on disk and each batch checkpoints only its changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default Spark silently skips files over a week older than the newest one, which can drop late-arriving copies.
_UNLIMITED_AGE = "36500d"


@dataclass(frozen=True)
class StreamConfig:
    """A stream's output folder, progress (checkpoint and state) folder and trigger settings.

    The two folders are paired: restart with both, or start from scratch with neither. A mismatch raises an error.
    Without a trigger ``interval``, such as ``"1 minute"``, the stream processes all available data and then stops.
    """

    output: str
    progress: str
    files_per_batch: int = 1000
    interval: str | None = None
    file_format: str = "parquet"

    def read(self, spark: SparkSession, folder: str, table: str) -> DataFrame:
        """Read the files arriving in a folder as a stream with the given table's schema."""
        reader = spark.readStream.schema(SCHEMAS[table]).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.load(
            folder, self.file_format, maxFileAge=_UNLIMITED_AGE, mode="FAILFAST"
        )

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        self._pair_folders(spark)
        writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        with session_settings(spark, get_unset_defaults(spark, _STATE_DEFAULTS)):
            return writer.start(checkpointLocation=f"{self.progress}/checkpoint")

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handler`` with each micro-batch and a label that stays the same if it is replayed after a restart."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(batch_df.sparkSession):
                handler(batch_df, f"batch-{batch_id}")

        return self.start(
            stream.sparkSession,
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def _pair_folders(self, spark: SparkSession) -> None:
        """Mark both folders with the same stream ID, since batch IDs are only meaningful within one stream."""
        checkpoint = f"{self.progress}/checkpoint"
        checkpoint_ids, output_ids = (
            [
                marker.rpartition("/")[2]
                for marker in files.glob_paths(spark, f"{folder}/_stream/*")
            ]
            for folder in (checkpoint, self.output)
        )
        if checkpoint_ids != output_ids and (
            output_ids or files.glob_paths(spark, f"{checkpoint}/offsets/*")
        ):
            raise ValueError(
                f"{self.output} was not written by the stream whose progress is in {self.progress}."
            )
        stream_id = checkpoint_ids[0] if checkpoint_ids else uuid.uuid4().hex
        for folder in (checkpoint, self.output):
            files.try_create_marker(spark, f"{folder}/_stream/{stream_id}")
