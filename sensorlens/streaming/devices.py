"""Streaming jobs that track the current state of each device."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlens.functions.times import (
    END_OF_TIME,
    HOUR,
    to_utc_instant,
    floor_time,
    from_micros,
)
from sensorlens.operators.features import usable
from sensorlens.operators.membership import KeyBloomFilter
from sensorlens.operators.rolling import (
    WEIGHT_COLUMN,
    compact_history,
    with_default_weight,
)
from sensorlens.operators.shards import salted_join
from sensorlens.schema import READING_ID, TIME_ORDER
from sensorlens.session import materialize
from sensorlens.streaming.job import (
    StatefulQueryJob,
    StreamJob,
    max_arrival_micros,
    stream_rejection_reason,
)


class LatestFeatures(StreamJob):
    """Maintain a lookup table of each device's features as of its latest reading, using all usable readings.

    A device's latest timestamp never decreases, so readings an hour or more older are compacted into one aggregate.
    Each batch appends state and output rows only for the devices it contains. A device's current output row is
    the one with the highest reading count. Superseded rows are removed every ``compact_every`` batches.
    """

    needs_arrival_order = False

    def __init__(self, spark: SparkSession, location: str, compact_every: int = 32):
        super().__init__(spark, location)
        self.compact_every = compact_every
        self.output = self.table("output", tidy=True)
        self._recent = self.state("recent")

    def result(self) -> DataFrame:
        revisions = self.output.read()
        current = F.max(F.struct(*revisions.columns[1:])).alias("current")
        return (
            revisions.groupBy("device_id").agg(current).select("device_id", "current.*")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_readings = with_default_weight(usable(batch).select(*READING_ID, "value"))
        self._recent.append(_compact_old_readings(new_readings), batch_id)
        history = materialize(
            KeyBloomFilter(new_readings, ["device_id"])(self._recent.read())
        )
        latest = F.max(F.struct(*TIME_ORDER, "value"))
        window_value = F.when(~F.col("is_old"), F.col("value"))
        baseline = F.sum(F.col("value") * F.col(WEIGHT_COLUMN)) / F.sum(WEIGHT_COLUMN)
        updated_features = (
            _with_is_old(history)
            .groupBy("device_id")
            .agg(
                F.sum(WEIGHT_COLUMN).alias("reading_rows"),
                latest["row_id"].alias("row_id"),
                latest["timestamp"].alias("timestamp"),
                latest["value"].alias("rms_value"),
                F.avg(window_value).alias("rolling_mean_1h"),
                F.coalesce(F.stddev_samp(window_value), F.lit(0.0)).alias(
                    "rolling_std_1h"
                ),
                (latest["value"] - baseline).alias("deviation_from_baseline"),
            )
        )
        self.output.append(updated_features, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self._recent.replace(_compact_old_readings(self._recent.read()))
            self.output.replace(self.result())


def _with_is_old(readings: DataFrame) -> DataFrame:
    """Add an ``is_old`` flag for readings at least an hour older than their device's latest reading."""
    latest_timestamps = readings.groupBy("device_id").agg(
        F.max("timestamp").alias("newest")
    )
    joined = salted_join(readings, latest_timestamps, ["device_id"], "row_id")
    return joined.withColumn("is_old", F.col("timestamp") <= F.col("newest") - HOUR)


def _compact_old_readings(readings: DataFrame) -> DataFrame:
    return compact_history(_with_is_old(readings), F.col("is_old")).select(
        *readings.columns
    )


class HourlyVibration(StatefulQueryJob):
    """Aggregate vibration per device in hourly tumbling windows, emitted once the allowed lateness has passed.

    Spark emits a group when the watermark reaches its window's close time. With a watermark on that time alone,
    one device clock running ahead would close the windows of all devices. A second watermark therefore tracks
    arrival time, and Spark uses the minimum of the two.
    """

    holds_rows_back = True

    def __init__(self, spark: SparkSession, location: str, lateness: timedelta = HOUR):
        super().__init__(spark, location)
        self.lateness = lateness

    def prepare(self, readings: DataFrame) -> DataFrame:
        with_hour = readings.withColumn(
            "hour_start", floor_time(F.col("timestamp"), HOUR)
        )
        received_at = F.col("received_at")
        is_accepted = stream_rejection_reason(self.lateness).isNull()
        close_time = F.when(
            is_accepted, F.col("hour_start") + (HOUR + self.lateness)
        ).otherwise(received_at)
        by_close_time, by_arrival_time = (
            with_hour.withColumn("clock", to_utc_instant(watermark_time)).withWatermark(
                "clock", "0 seconds"
            )
            for watermark_time in (close_time, received_at)
        )
        return (
            by_close_time.union(by_arrival_time)
            # Keep only accepted readings. Filtering on the watermark column prevents predicate pushdown,
            # so the other rows advance the watermarks before they are dropped.
            .where(F.col("clock") > to_utc_instant(received_at))
            .groupBy("device_id", "hour_start", "clock")
            .agg(
                F.count("*").alias("reading_rows"),
                F.avg("value").alias("mean_value"),
                F.coalesce(F.stddev_samp("value"), F.lit(0.0)).alias("std_value"),
                F.max("value").alias("max_value"),
            )
            .drop("clock")
        )


class DeviceInactivityMonitor(StreamJob):
    """Detect gaps longer than ``timeout`` in which no rows were received from a device.

    The output is partitioned by status: ``ended`` gaps, ``ongoing`` gaps, and ``heard`` for the last-seen time
    of each active device. A batch appends to the first partition and overwrites the other two in one commit.
    """

    def __init__(self, spark: SparkSession, location: str, timeout: timedelta = HOUR):
        super().__init__(spark, location)
        self.patience = timeout
        self.output = self.table("output", partition_by="status")

    def result(self) -> DataFrame:
        return self.output.read({"ended", "ongoing"}).drop("status")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        received_at = F.col("received_at")
        last_seen = F.col("last_heard_at")
        resumed_at = F.col("resumed_at")
        # A gap cannot fit inside a time bucket as wide as the timeout, so only each bucket's first and last arrival
        # matter. This reduces even the busiest device to one row per bucket for the window function below.
        buckets = (
            batch.dropna(subset="device_id")
            .groupBy("device_id", floor_time(received_at, self.patience))
            .agg(
                F.min(received_at).alias("first_heard_at"),
                F.max(received_at).alias("last_heard_at"),
            )
            .select("device_id", "first_heard_at", "last_heard_at")
        )
        open_partitions = {"ongoing", "heard"}
        previous_state = self.output.read(open_partitions, like=buckets).select(
            "device_id", last_seen.alias("first_heard_at"), last_seen
        )
        watermark_micros = max(
            self.output.properties().get("clock", -END_OF_TIME),
            max_arrival_micros(batch),
        )
        status = (
            F.when(resumed_at > last_seen + self.patience, "ended")
            .when(
                resumed_at.isNull()
                & (from_micros(watermark_micros) > last_seen + self.patience),
                "ongoing",
            )
            .when(resumed_at.isNull(), "heard")
        )
        device_window = Window.partitionBy("device_id").orderBy(
            "first_heard_at", last_seen
        )
        rows = (
            previous_state.union(buckets)
            .select(
                "device_id",
                last_seen,
                F.lead("first_heard_at").over(device_window).alias("resumed_at"),
            )
            .withColumn("status", status)
            .dropna(subset="status")
        )
        self.output.replace(
            rows, batch_id, open_partitions, {"clock": watermark_micros}
        )
