"""Stream-stream join of readings and labels, which may arrive days apart."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.predicates import is_usable
from sensorlens.functions.times import (
    END_OF_TIME,
    SECOND,
    to_utc_instant,
    duration_to_micros,
    to_micros,
)
from sensorlens.operators.labels import to_binary_label
from sensorlens.schema import READING_KEY
from sensorlens.streaming.job import StatefulQueryJob

# Spark's stream-stream join reads and writes the state store several times per row, so it only suits small batches.
MAX_STATE_STORE_BATCH = 500_000


class LabelJoin(StatefulQueryJob):
    """Joins usable readings to the labels that arrive within ``max_delay`` of them, before or after.

    Uses Spark's watermarked stream-stream outer join. A match is written as soon as both rows have arrived. An
    unmatched reading is written as unlabelled, and therefore normal, once both streams have advanced by more than
    ``max_delay``. After a restart, each stream must deliver a row or a heartbeat before that happens.

    If the expected batch size exceeds ``MAX_STATE_STORE_BATCH``, the job keeps the same semantics but buffers
    pending rows in a table and runs a batch join against them.

    The join key includes the timestamp as well as the device, which spreads a hot device across all tasks. If a
    single key is still skewed, ``lanes`` sets the number of salt buckets: readings are distributed across the
    buckets and each label is replicated to all of them.
    """

    holds_rows_back = True

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_delay: timedelta = timedelta(hours=48),
        lanes: int = 1,
    ):
        super().__init__(spark, location)
        self.patience, self.lanes = max_delay, lanes
        self._waiting = self.state("waiting")

    @property
    def _in_bulk(self) -> bool:
        return self.batch_rows > MAX_STATE_STORE_BATCH

    def prepare(self, readings: DataFrame, labels: DataFrame) -> DataFrame:
        readings = readings.withColumns(
            {"lane": F.pmod("row_id", F.lit(self.lanes)), "usable": is_usable()}
        )
        labels = labels.withColumn("lane", F.explode(F.lit(list(range(self.lanes)))))
        if self._in_bulk:
            common_columns = (
                *READING_KEY,
                "lane",
                to_micros(F.col("received_at")).alias("received"),
            )
            reading_side = readings.select(
                *common_columns,
                "row_id",
                "value",
                "usable",
                F.lit(False).alias("is_label"),
            )
            label_side = labels.select(
                *common_columns, "label_id", "is_anomaly", F.lit(True).alias("is_label")
            )
            has_key = F.col("device_id").isNotNull() & F.col("timestamp").isNotNull()
            return reading_side.unionByName(
                label_side.withColumn("usable", has_key), allowMissingColumns=True
            )
        reading_side = _with_join_key_and_watermark(
            readings,
            "reading",
            F.col("usable"),
            "row_id",
            *READING_KEY,
            "value",
            "usable",
        )
        label_side = _with_join_key_and_watermark(
            labels, "label", F.lit(True), "label_id", "is_anomaly"
        )
        # Spark derives state eviction from the join's range conditions. Keep those simple, in whole seconds
        # of the watermarked columns, and express the exact check as an equality.
        arrival_gap = F.abs(F.col("label_received") - F.col("reading_received"))
        within_max_delay = F.least(arrival_gap, F.lit(self.patience)) == arrival_gap
        reading_seconds = F.col("reading_clock").cast("bigint")
        delay_seconds = math.ceil(self.patience.total_seconds())
        range_condition = (
            F.col("label_clock")
            .cast("bigint")
            .between(reading_seconds - delay_seconds, reading_seconds + delay_seconds)
        )
        return reading_side.join(
            label_side,
            (F.col("reading_key") == F.col("label_key"))
            & range_condition
            & within_max_delay,
            "left",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._in_bulk:
            super().process(
                _select_labelled_columns(batch_df.where("usable")), batch_id
            )
        elif not self._waiting.has(batch_id):
            self._join_with_waiting(batch_df, batch_id)

    def _join_with_waiting(self, batch_df: DataFrame, batch_id: int) -> None:
        """Join a batch with the buffered rows, write the results and evict expired rows.

        Labels are retained twice as long as readings, so an expiring reading still finds its earlier matches.
        """
        received = F.col("received")
        is_label = F.col("is_label")
        delay_micros = duration_to_micros(self.patience)
        previous_watermarks = self._waiting.properties().get(
            "watermarks", [-END_OF_TIME] * 2
        )
        batch_watermarks = (
            F.max(F.when(side, received)) - duration_to_micros(SECOND)
            for side in (~is_label, is_label)
        )
        watermarks = list(
            batch_df.agg(
                *(
                    F.greatest(new, F.lit(old))
                    for new, old in zip(batch_watermarks, previous_watermarks)
                )
            ).first()
        )
        is_expired = received + F.when(is_label, 2 * delay_micros).otherwise(
            delay_micros
        ) < min(watermarks)

        incoming_df = batch_df.where(
            F.col("usable") & (received > min(previous_watermarks))
        ).drop("usable")
        buffered_df = self._waiting.read(like=incoming_df).withColumn(
            "is_new", F.lit(False)
        )
        combined_df = buffered_df.unionByName(
            incoming_df.withColumn("is_new", F.lit(True))
        )
        join_keys = (*READING_KEY, "lane")
        readings = (
            combined_df.where(~is_label)
            .drop("label_id", "is_anomaly")
            .withColumn("is_over", is_expired)
        )
        label_columns = (
            F.col(name).alias(f"label_{name}")
            for name in (*join_keys, "received", "is_new")
        )
        labels = combined_df.where(is_label).select(
            *label_columns, "label_id", "is_anomaly"
        )
        within_max_delay = F.abs(F.col("label_received") - received) <= delay_micros
        joined_df = readings.join(
            labels,
            [
                *(F.col(key) == F.col(f"label_{key}") for key in join_keys),
                within_max_delay,
            ],
            "left",
        )
        output_df = joined_df.where(
            "if(label_received IS NULL, is_over, is_new OR label_is_new)"
        )
        self.output.append(_select_labelled_columns(output_df), batch_id)
        self._waiting.replace(
            combined_df.where(~is_expired).drop("is_new"),
            batch_id,
            properties={"watermarks": watermarks},
        )


def _select_labelled_columns(joined_df: DataFrame) -> DataFrame:
    return joined_df.select(
        "row_id",
        "label_id",
        *READING_KEY,
        "value",
        to_binary_label(F.col("is_anomaly")).alias("is_anomaly"),
    )


def _with_join_key_and_watermark(
    df: DataFrame, side: str, is_joinable: Column, id_column: str, *other_columns: str
) -> DataFrame:
    """Add the join key and watermark to one side of the join.

    Heartbeats and other rows that cannot match get a non-null placeholder key. With a null key, Spark would
    filter them out before they advanced the watermark.
    """
    composite_key = F.concat(
        "lane", F.lit(" "), to_micros(F.col("timestamp")), F.lit(" "), "device_id"
    )
    join_key = F.coalesce(
        F.when(is_joinable, composite_key), F.concat_ws(" ", F.lit(side), id_column)
    )
    join_columns = {
        "key": join_key,
        "received": F.col("received_at"),
        "clock": to_utc_instant(F.col("received_at")),
    }
    keyed_df = df.select(
        id_column,
        *other_columns,
        *(column.alias(f"{side}_{name}") for name, column in join_columns.items()),
    )
    # The delay allows the next batch to contain more rows with the same arrival time.
    return keyed_df.withWatermark(f"{side}_clock", "1 second")
