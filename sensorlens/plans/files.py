"""Ingestion jobs that read CSV files from storage rather than from the deliveries table.

``data`` provides the ``readings`` and ``anomaly_labels`` paths.
"""

from pyspark.sql import DataFrame, SparkSession

from sensorlens.operators.contracts import (
    ROW_COUNT_RANGE,
    VERDICT_COLUMNS,
    validate_deliveries,
    log_verdicts,
)
from sensorlens.schema import LABEL_COLUMNS, READING_COLUMNS
from sensorlens.session import collect_to_local_df
from sensorlens.sources.csv_files import CsvFiles, parse_labels, typed_readings
from sensorlens.sources.deliveries import Deliveries
from sensorlens.sources.landed import DataLocation, Landed
from sensorlens.workspace import Workspace


def gate_files(
    spark: SparkSession,
    data: DataLocation,
    *,
    row_band: tuple[int, int] = ROW_COUNT_RANGE,
) -> DataFrame:
    """Validate one readings file and one labels file against the six data contracts."""
    delivery = Deliveries.from_paths(
        spark, *_get_input_paths(Landed(spark, data)), row_band=row_band
    )
    return log_verdicts(
        collect_to_local_df(validate_deliveries(delivery).select(*VERDICT_COLUMNS))
    )


def publish_files(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    dataset: str,
    delivery_id: int,
    row_band: tuple[int, int] = ROW_COUNT_RANGE,
) -> DataFrame:
    """Publish a pair of files as the next dataset version if they pass validation and ``delivery_id`` is new."""
    ws = Workspace(spark, data, out_dir)
    delivery = Deliveries.from_paths(
        spark, *_get_input_paths(ws), delivery_id, dataset, row_band
    )
    return log_verdicts(ws.datasets.publish(delivery).select(*VERDICT_COLUMNS))


def ingest_readings_files(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Load a directory of readings files into one typed table. Headers may differ between files."""
    ws = Workspace(spark, data, out_dir)
    files = CsvFiles.from_path(spark, ws.location("readings"), READING_COLUMNS)
    return ws.output("file_readings").replace(typed_readings(files.lines)).read()


def ingest_labels_files(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Load a directory of label files into one typed table. Headers may differ between files."""
    ws = Workspace(spark, data, out_dir)
    files = CsvFiles.from_path(spark, ws.location("anomaly_labels"), LABEL_COLUMNS)
    return ws.output("file_labels").replace(parse_labels(files.lines)).read()


def _get_input_paths(landing: Landed) -> tuple[str, str]:
    return landing.location("readings"), landing.location("anomaly_labels")
