"""Streaming jobs that process scoring requests."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlens.functions.predicates import RISK_THRESHOLD
from sensorlens.functions.times import HOUR, floor_time
from sensorlens.models.trees import TreeModel
from sensorlens.operators.features import usable
from sensorlens.operators.membership import KeyBloomFilter
from sensorlens.operators.requests import accepted, respond, validate_requests
from sensorlens.operators.rolling import compact_history, with_default_weight
from sensorlens.schema import READING_ID
from sensorlens.session import materialize
from sensorlens.stores.table import collect_date_partitions
from sensorlens.streaming.job import StreamJob, anti_join_existing


class RequestJob(StreamJob):
    """Processes each request exactly once, however late or often the log redelivers it.

    A watermark would drop late requests, so deduplication uses a ledger of processed request IDs instead.
    """

    needs_arrival_order = False

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._ledger = self.table("ledger", partition_by="received_at")

    @abstractmethod
    def handle(self, requests: DataFrame, batch_id: int) -> None:
        """Process validated, previously unseen requests and write the results."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._ledger.has(batch_id):
            return
        validated_df = materialize(
            validate_requests(batch_df.dropna(subset="request_id"))
        )
        new_requests = anti_join_existing(
            self._ledger, validated_df, ["request_id"], "received_at"
        )
        self.handle(new_requests, batch_id)
        self._ledger.append(new_requests.select("request_id", "received_at"), batch_id)


class ScoringService(RequestJob):
    """Scores requests against a history snapshot taken when the job first starts, and writes JSON responses.

    The history is partitioned by date and sorted by device, and stored with hourly and daily aggregates
    per device. A batch uses raw readings only for the hours that overlap its requests' windows, and
    aggregates for the rest of those devices' history. Other devices are filtered out on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        history: DataFrame,
        model: TreeModel,
        threshold: float = RISK_THRESHOLD,
    ):
        super().__init__(spark, location)
        self._model, self._threshold = model, threshold
        self.output = self.table("responses", file_format="json")
        self._readings = self.table(
            "history", partition_by="timestamp", sort_by=["device_id", "timestamp"]
        )
        self._hour_totals = self.table(
            "hour_totals", partition_by="timestamp", sort_by=["device_id"]
        )
        self._day_totals = self.table("day_totals", sort_by=["device_id"])
        self._readings.replace(
            with_default_weight(usable(history).select(*READING_ID, "value")), "start"
        )
        with_hour_df = self._readings.read().withColumn(
            "hour", floor_time(F.col("timestamp"), HOUR)
        )
        self._hour_totals.replace(
            compact_history(with_hour_df, F.lit(True), ["device_id", "hour"]), "start"
        )
        with_day_df = (
            self._hour_totals.read()
            .withColumn("day", F.col("hour").cast("date").cast("string"))
            .drop("hour")
        )
        self._day_totals.replace(
            compact_history(with_day_df, F.lit(True), ["device_id", "day"]), "start"
        )

    def handle(self, requests: DataFrame, batch_id: int) -> None:
        history = materialize(self.history_for(accepted(requests)))
        self.output.append(
            respond(requests, history, self._model, self._threshold), batch_id
        )

    def history_for(self, requests: DataFrame) -> DataFrame:
        """Return the minimal history that gives these requests the same features as the full history."""
        hour = floor_time(F.col("timestamp"), HOUR)
        join_keys = ["device_id", "hour"]
        window_hours = F.explode(F.array(hour - HOUR, hour)).alias("hour")
        device_hours_df = materialize(
            requests.select("device_id", window_hours).distinct()
        )
        partition_dates = collect_date_partitions(device_hours_df, "hour")
        device_filter = KeyBloomFilter(device_hours_df, ["device_id"])
        readings = (
            device_filter(self._readings.read(partition_dates))
            .withColumn("hour", hour)
            .join(device_hours_df, join_keys, "left_semi")
        )
        hourly_totals = device_filter(self._hour_totals.read(partition_dates)).join(
            device_hours_df, join_keys, "left_anti"
        )
        daily_totals = device_filter(self._day_totals.read()).where(
            ~F.col("day").isin(sorted(partition_dates))
        )
        return (
            readings.unionByName(hourly_totals)
            .drop("hour")
            .unionByName(daily_totals.drop("day"))
        )


class RequestOutcomes(RequestJob):
    """Counts requests by arrival hour and outcome: the validation error, or ``valid``."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.output = self.table("output", tidy=True)

    def handle(self, requests: DataFrame, batch_id: int) -> None:
        outcomes_df = requests.select(
            floor_time(F.col("received_at"), HOUR).alias("hour_start"),
            F.coalesce("error", F.lit("valid")).alias("outcome"),
            F.lit(1).cast("bigint").alias("requests"),
        )
        counts_df = (
            self.output.read(like=outcomes_df)
            .select(*outcomes_df.columns)
            .union(outcomes_df)
            .groupBy("hour_start", "outcome")
            .agg(F.sum("requests").alias("requests"))
            .withColumn(
                "hour_share",
                F.col("requests")
                / F.sum("requests").over(Window.partitionBy("hour_start")),
            )
        )
        self.output.replace(counts_df, batch_id)
