"""Feeds (streaming file sources written in ``received_at`` order) and replay of landed tables.

Streaming jobs track time using ``received_at``, never a device's own clock, which may run ahead.
When a source is idle, a *heartbeat*, a row containing only ``received_at``, advances that time.
A heartbeat at ``END_OF_TIME`` closes the feed and flushes all buffered rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlens.functions.times import END_OF_TIME, from_micros, time_literal
from sensorlens.session import materialize
from sensorlens.sources.arrivals import arrival_period_filters
from sensorlens.sources.folders import Folder
from sensorlens.streaming.job import StreamJob, max_arrival_micros

REPLAY_BATCHES = 3


class FeedError(ValueError):
    """Raised when a feed cannot accept rows because the consuming job would lose them."""


class Feed:
    """A directory of Parquet files, possibly in subdirectories, with an explicit schema."""

    def __init__(self, spark: SparkSession, location: str, schema: StructType | str):
        self._spark = spark
        self._location = location
        self._schema = schema
        self._folder = Folder(spark, location)

    def stream(self) -> DataFrame:
        return (
            self._spark.readStream.schema(self._schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._location)
        )

    def land(self, name: str, rows: DataFrame) -> None:
        """Atomically write a batch to the feed, unless a batch with that name already exists."""
        if self._folder.has(name):
            return
        if self._folder.has("closed"):
            raise FeedError(
                f"{self._location} is closed and takes no more rows; use a new folder for the job"
            )
        with self._folder.drafting(name) as staging_path:
            rows.write.parquet(staging_path)

    def land_next(self, rows: DataFrame) -> None:
        self.land(f"load-{len(self._folder.names()) + 1}", rows)

    def lacking(self, table: DataFrame, require_order: bool) -> DataFrame | None:
        """Return the rows of ``table`` not yet in the feed, keyed by its first column, or None if all are present.

        With ``require_order``, raise :class:`FeedError` if a new row was received before the feed's latest arrival.
        """
        if not self._folder.names():
            return table
        existing = (
            self._spark.read.schema(self._schema)
            .option("recursiveFileLookup", "true")
            .parquet(self._location)
        )
        new_rows = materialize(table.join(existing, table.columns[0], "left_anti"))
        if require_order and (
            out_of_order_count := new_rows.where(
                F.col("received_at") < from_micros(max_arrival_micros(existing))
            ).count()
        ):
            raise FeedError(
                f"{out_of_order_count} new rows were received before others that {self._location} already has"
            )
        return None if new_rows.isEmpty() else new_rows

    def heartbeat(self, timestamp: datetime) -> None:
        self._land_time(
            f"heartbeat-{timestamp:%Y%m%d%H%M%S%f}", time_literal(timestamp)
        )

    def close(self) -> None:
        self._land_time("closed", from_micros(END_OF_TIME))

    def _land_time(self, name: str, timestamp: Column) -> None:
        self.land(
            name,
            self._spark.range(0, 1, numPartitions=1).select(
                timestamp.alias("received_at")
            ),
        )


def replay(
    job: StreamJob,
    tables: Sequence[DataFrame],
    batches: int = REPLAY_BATCHES,
    close: bool = True,
) -> DataFrame:
    """Replay landed tables through a job in arrival order, for backfills or testing, and return its result.

    The job stops after each batch and resumes from its checkpoint for the next. Each call writes only the
    rows missing from the job's feeds, so it both resumes an interrupted replay and picks up new rows.

    A job that buffers rows emits its final output only once the feeds are closed, after which new rows raise
    :class:`FeedError`. With ``close=False`` that output stays buffered, and the tables can keep growing.
    """
    feeds = [
        Feed(job.spark, f"{job.location}/feed-{index}", table.schema)
        for index, table in enumerate(tables)
    ]
    pending = {
        feed: feed.lacking(table, job.needs_arrival_order)
        for feed, table in zip(feeds, tables)
    }
    pending = {feed: rows for feed, rows in pending.items() if rows is not None}
    period_filters = (
        arrival_period_filters(next(iter(pending.values())), batches) if pending else []
    )
    if period_filters:
        job.expect(
            sum(rows.count() for rows in pending.values()) // len(period_filters)
        )
    for index, period_filter in enumerate(period_filters):
        if index:
            job.catch_up(*(feed.stream() for feed in feeds))
        for feed, rows in pending.items():
            feed.land_next(rows.where(period_filter))
    if close and job.holds_rows_back:
        for feed in feeds:
            feed.close()
    job.catch_up(*(feed.stream() for feed in feeds))
    return job.result()
