"""Base classes and helpers for streaming jobs, with checkpointing and idempotent micro-batch writes."""

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlens.functions.predicates import unusable_reason
from sensorlens.functions.times import END_OF_TIME, to_micros
from sensorlens.session import get_rows_per_task, scratch_scope
from sensorlens.sources.folders import Folder
from sensorlens.stores.table import Table, collect_date_partitions

# Keep state on disk and upload only each batch's changes. Explicit session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# With many more partitions than cores, each state store must release its memory when its task ends.
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Cost of a state store row relative to a row in a sort. It is higher because the row is copied repeatedly.
_STATE_ROW_WEIGHT = 4

_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and output under ``location``.

    Spark replays a batch if the job stopped while processing it. Writes are idempotent: each is
    tagged with its batch ID, and tables skip batches they have already committed.
    """

    output_mode = "append"
    # Whether the last rows stay buffered until the input is closed.
    holds_rows_back = False
    # Whether correctness requires batches to arrive in `received_at` order.
    needs_arrival_order = True
    output: Table

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def expect(self, batch_rows: int) -> None:
        """Record the expected batch size, used to partition state. Ignored once set or after the job has started."""
        folder = Folder(self.spark, self.location)
        if not (folder.has("batch_rows") or folder.has("checkpoint")):
            folder.create_text("batch_rows", str(batch_rows))

    @property
    def batch_rows(self) -> int:
        """The expected rows per batch recorded by :meth:`expect`, or 0 if unset."""
        folder = Folder(self.spark, self.location)
        return int(folder.read_text("batch_rows")) if folder.has("batch_rows") else 0

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of the prepared stream and write the results."""

    def result(self) -> DataFrame:
        """Return the output written so far."""
        return self.output.read()

    def start(self, *streams: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job, passing keyword arguments to ``DataStreamWriter.trigger``."""

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(batch_df, batch_id)

        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .foreachBatch(run_batch)
        )
        with _scoped_state_settings(self.spark, self.batch_rows):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def table(self, name: str, **options: object) -> Table:
        return Table(self.spark, f"{self.location}/{name}", **options)

    def state(self, name: str, partition_by: str | None = None) -> Table:
        """Return a state table private to this job. Its old versions are cleaned up automatically."""
        return Table(
            self.spark, f"{self.location}/state/{name}", partition_by, tidy=True
        )


class StatefulQueryJob(StreamJob):
    """A job built entirely on Spark's stateful operators, so each batch only needs to be written."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.output = self.table("output", tidy=self.output_mode == "complete")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.output.has(batch_id):
            # A replayed batch must still be executed for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        elif self.output_mode == "complete":
            self.output.replace(batch_df, batch_id)
        else:
            self.output.append(batch_df, batch_id)


def stream_rejection_reason(lateness: timedelta) -> Column:
    """Return the rejection reason for a reading that is unusable or delayed by more than ``lateness``, else null."""
    return F.coalesce(
        unusable_reason(),
        F.when(F.col("received_at") > F.col("timestamp") + lateness, "late"),
    )


def anti_join_existing(
    table: Table, df: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return the rows whose ``keys`` are not yet in the table, using null-safe equality.

    Rows with equal keys must have the same ``time_column``, by which the table is partitioned. This
    allows pruning to the date partitions in ``df`` while still deduplicating against the full history.
    """
    if not table.exists:
        return df
    existing_df = table.read(collect_date_partitions(df, time_column))
    return df.join(
        existing_df, [df[key].eqNullSafe(existing_df[key]) for key in keys], "left_anti"
    )


def max_arrival_micros(batch_df: DataFrame) -> int:
    """Return the batch's latest ``received_at`` in microseconds, or ``-END_OF_TIME`` if there is none."""
    return batch_df.agg(
        F.coalesce(to_micros(F.max("received_at")), F.lit(-END_OF_TIME))
    ).first()[0]


@contextmanager
def _scoped_state_settings(spark: SparkSession, batch_rows: int) -> Iterator[None]:
    """Temporarily apply the state store settings, which a query copies from its session at startup.

    Adaptive query execution cannot coalesce or split state partitions. The partition count therefore defaults
    to one per core, and is raised as needed, even above the session's setting, to bound the rows per task.
    """
    min_partitions = math.ceil(
        batch_rows * _STATE_ROW_WEIGHT / get_rows_per_task(spark)
    )
    with _query_start_lock:
        cores = spark.sparkContext.defaultParallelism
        defaults = STATE_SETTINGS | (
            MANY_PARTITIONS_SETTINGS if min_partitions > cores else {}
        )
        settings = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        settings[_SHUFFLE_PARTITIONS_SETTING] = max(
            min_partitions,
            int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None) or cores),
        )
        # A job with two watermarks must follow the slower one to produce correct results.
        settings["spark.sql.streaming.multipleWatermarkPolicy"] = "min"
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
