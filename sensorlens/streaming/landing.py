"""Streaming ingestion jobs: deduplication, data contract monitoring and delivery validation."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.predicates import is_in_range, is_bad_value
from sensorlens.operators.contracts import ANOMALY_RATE_RANGE
from sensorlens.schema import ARRIVAL_ORDER, READING_COLUMNS, READINGS_SCHEMA
from sensorlens.sources.deliveries import Deliveries
from sensorlens.stores.datasets import DatasetStore
from sensorlens.streaming.job import (
    StatefulQueryJob,
    StreamJob,
    anti_join_existing,
    stream_rejection_reason,
)


class ReadingDeduplicator(StreamJob):
    """Deduplicates readings resent by gateways, keeping the first arrival of each."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        lateness: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, location)
        self.lateness = lateness
        self.output = self.table("output", partition_by="timestamp")
        self.set_aside = self.table("set_aside")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = batch_df.where(F.col("row_id").isNotNull()).withColumn(
            "reason", stream_rejection_reason(self.lateness)
        )
        self.set_aside.append(validated_df.where("reason IS NOT NULL"), batch_id)
        deduplicated_df = (
            validated_df.where("reason IS NULL")
            .groupBy(*READING_COLUMNS)
            .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("first"))
            .select(*READING_COLUMNS, "first.*")
        )
        self.output.append(
            anti_join_existing(
                self.output, deduplicated_df, READING_COLUMNS, "timestamp"
            ).select(*READINGS_SCHEMA),
            batch_id,
        )


class ContractMonitor(StatefulQueryJob):
    """Checks the value and anomaly-rate contracts for each arrival date. State is one row per day."""

    output_mode = "complete"
    needs_arrival_order = False

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rate_band: tuple[float, float] = ANOMALY_RATE_RANGE,
    ):
        super().__init__(spark, location)
        self.rate_band = rate_band

    def prepare(self, readings: DataFrame, labels: DataFrame) -> DataFrame:
        value_checks_df = readings.dropna(subset="row_id").select(
            "received_at", is_bad_value(F.col("value")).alias("is_bad")
        )
        anomaly_flags_df = labels.dropna(subset="label_id").select(
            "received_at", "label_id", "is_anomaly"
        )
        return (
            value_checks_df.unionByName(anomaly_flags_df, allowMissingColumns=True)
            .groupBy(F.col("received_at").cast("date").alias("arrival_date"))
            .agg(
                F.count("is_bad").alias("sensor_rows"),
                F.count_if("is_bad").alias("bad_values"),
                (F.count_if("is_bad") == 0).alias("values_ok"),
                F.count("label_id").alias("label_rows"),
                F.avg("is_anomaly").alias("anomaly_rate"),
                is_in_range(F.avg("is_anomaly"), self.rate_band).alias("rate_ok"),
            )
        )


class DeliveryPublisher(StreamJob):
    """Validates each incoming delivery and publishes it if it passes. The store records rejections."""

    def __init__(self, spark: SparkSession, location: str, store: DatasetStore):
        super().__init__(spark, location)
        self.store = store

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.publish(Deliveries.from_table(batch_df))

    def result(self) -> DataFrame:
        """Return the delivery count, rejection count and current version of each dataset."""
        published_df = self.store.register().where(F.col("asset") == "readings")
        return (
            published_df.unionByName(self.store.rejections(), allowMissingColumns=True)
            .groupBy("dataset_name")
            .agg(
                F.count("*").alias("delivered"),
                F.count("failed_rule").alias("rejected"),
                F.max("dataset_version").alias("current_version"),
                F.max_by("delivery_id", "dataset_version").alias("current_delivery_id"),
                F.max_by("row_count", "dataset_version").alias("current_rows"),
            )
        )
