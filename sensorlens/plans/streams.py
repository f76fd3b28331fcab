"""Streaming job entry points.

By default, a job replays the landed tables in a few micro-batches by arrival time and then stops, which is
useful for backfills and backtests. A rerun processes the rows that have landed since the previous run. With
``TriggerConfig(follow="1 minute")`` it instead monitors the table locations for new files until stopped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sensorlens.models.registry import MAIN_MODEL
from sensorlens.schema import to_ddl
from sensorlens.sources.landed import TABLE_SCHEMAS, DataLocation
from sensorlens.streaming.devices import (
    HourlyVibration,
    LatestFeatures,
    DeviceInactivityMonitor,
)
from sensorlens.streaming.feeds import REPLAY_BATCHES, Feed, replay
from sensorlens.streaming.job import StreamJob
from sensorlens.streaming.label_join import LabelJoin
from sensorlens.streaming.landing import (
    ReadingDeduplicator,
    ContractMonitor,
    DeliveryPublisher,
)
from sensorlens.streaming.ordered import AlertStream, ControlChartStream, FeatureStream
from sensorlens.streaming.serving import RequestOutcomes, ScoringService
from sensorlens.workspace import Workspace


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings: replay in ``batches`` micro-batches, or read live sources at the ``follow`` interval.

    A replay closes its input when it finishes, which flushes the job's buffered rows. Set ``keep_open`` if
    more rows will be appended to the tables and the job should resume later.
    """

    batches: int = REPLAY_BATCHES
    follow: str | None = None
    keep_open: bool = False

    def run(self, job: StreamJob, workspace: Workspace, *tables: str) -> DataFrame:
        if self.follow is None:
            return replay(
                job,
                [workspace.table(name) for name in tables],
                self.batches,
                close=not self.keep_open,
            )
        streams = (
            Feed(
                workspace.spark, workspace.location(name), to_ddl(TABLE_SCHEMAS[name])
            ).stream()
            for name in tables
        )
        job.start(*streams, processingTime=self.follow).awaitTermination()
        return job.result()


def stream_features(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Compute model features as readings arrive, allowing readings to be up to one hour late."""
    workspace = Workspace(spark, data, out_dir)
    return pace.run(
        FeatureStream(spark, workspace.path("streams/features")), workspace, "readings"
    )


def stream_latest_features(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain a lookup table of the latest features for each device."""
    workspace = Workspace(spark, data, out_dir)
    return pace.run(
        LatestFeatures(spark, workspace.path("streams/latest_features")),
        workspace,
        "readings",
    )


def stream_control_chart(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Flag readings outside their device's three-sigma limits, without a model or lookahead."""
    workspace = Workspace(spark, data, out_dir)
    return pace.run(
        ControlChartStream(spark, workspace.path("streams/control_chart")),
        workspace,
        "readings",
    )


def stream_hourly_vibration(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Aggregate each device's vibration readings in hourly tumbling windows."""
    workspace = Workspace(spark, data, out_dir)
    return pace.run(
        HourlyVibration(spark, workspace.path("streams/hourly_vibration")),
        workspace,
        "readings",
    )


def stream_silent_devices(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Report devices that are inactive for over an hour, after which their rolling features reset."""
    workspace = Workspace(spark, data, out_dir)
    return pace.run(
        DeviceInactivityMonitor(spark, workspace.path("streams/silent_devices")),
        workspace,
        "readings",
    )


def stream_drop_resends(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Deduplicate readings resent by gateways and write the result to a clean table."""
    workspace = Workspace(spark, data, out_dir)
    return pace.run(
        ReadingDeduplicator(spark, workspace.path("streams/clean_readings")),
        workspace,
        "readings",
    )


def stream_label_join(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Join streaming readings to labels that arrive within two days."""
    workspace = Workspace(spark, data, out_dir)
    return pace.run(
        LabelJoin(spark, workspace.path("streams/label_join")),
        workspace,
        "readings",
        "anomaly_labels",
    )


def stream_contract_monitor(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Monitor the value and anomaly-rate data contracts for each arrival date."""
    workspace = Workspace(spark, data, out_dir)
    return pace.run(
        ContractMonitor(spark, workspace.path("streams/contract_monitor")),
        workspace,
        "readings",
        "anomaly_labels",
    )


def stream_publish_deliveries(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Validate each delivery on arrival and publish valid deliveries exactly once."""
    workspace = Workspace(spark, data, out_dir)
    return pace.run(
        DeliveryPublisher(
            spark, workspace.path("streams/publisher"), workspace.datasets
        ),
        workspace,
        "deliveries",
    )


def stream_request_errors(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Track hourly counts of rejected scoring requests by reason."""
    workspace = Workspace(spark, data, out_dir)
    return pace.run(
        RequestOutcomes(spark, workspace.path("streams/request_outcomes")),
        workspace,
        "endpoint_requests",
    )


def stream_live_alerts(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Score readings as they arrive and raise an alert when a device becomes anomalous."""
    workspace = Workspace(spark, data, out_dir)
    location = workspace.path("streams/alerts")
    job = AlertStream(spark, location, workspace.registry.resolve_once(model, location))
    return pace.run(job, workspace, "readings")


def score_request_stream(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    model: str = MAIN_MODEL,
    pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Serve scoring requests from a stream, responding to each exactly once across restarts."""
    workspace = Workspace(spark, data, out_dir)
    location = workspace.path("streams/scoring")
    job = ScoringService(
        spark,
        location,
        workspace.readings,
        workspace.registry.resolve_once(model, location),
    )
    return pace.run(job, workspace, "endpoint_requests")
