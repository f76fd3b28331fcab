"""Jobs that validate, parse and publish delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.operators.contracts import (
    VERDICT_COLUMNS,
    find_column_mismatches,
    validate_deliveries,
    log_verdicts,
)
from sensorlens.operators.revisions import diff_versions
from sensorlens.schema import READING_COLUMNS
from sensorlens.sources.csv_files import parse_labels, typed_readings
from sensorlens.sources.deliveries import Deliveries
from sensorlens.sources.landed import DataLocation, Landed
from sensorlens.stores.datasets import DatasetStore
from sensorlens.workspace import Workspace


def contract_gate(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Validate each delivery against the six data contracts and log its first violation or its row counts."""
    ws = Workspace(spark, data, out_dir)
    verdicts = validate_deliveries(Deliveries.from_table(ws.deliveries))
    return log_verdicts(
        ws.output("gate_log").replace(verdicts).read().select(*VERDICT_COLUMNS)
    )


def missing_columns_report(spark: SparkSession, data: DataLocation) -> DataFrame:
    """Report the missing required columns and the extra columns in each delivered file."""
    return find_column_mismatches(Deliveries.from_table(Landed(spark, data).deliveries))


def ingest_readings_csv(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Load all delivered readings files, including those that fail validation, into one typed table."""
    ws = Workspace(spark, data, out_dir)
    lines = Deliveries.from_table(ws.deliveries).readings.lines
    return ws.output("delivered_readings").replace(typed_readings(lines)).read()


def ingest_labels_csv(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Load all delivered label files, including those that fail validation, into one typed table."""
    ws = Workspace(spark, data, out_dir)
    lines = Deliveries.from_table(ws.deliveries).labels.lines
    return ws.output("delivered_labels").replace(parse_labels(lines)).read()


def publish_datasets(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Publish deliveries that pass validation as numbered versions and return the dataset registry.

    Rejected deliveries are stored with the rule they violated in the workspace's ``datasets/rejections`` table.
    """
    return publish_and_get_store(Workspace(spark, data, out_dir)).register()


def read_pinned_dataset(
    spark: SparkSession,
    data: DataLocation,
    out_dir: str | None = None,
    *,
    dataset: str | None = None,
    version: int = 1
) -> DataFrame:
    """Publish deliveries, then return a pinned version's readings exactly as stored, for one or all datasets."""
    lines = publish_and_get_store(Workspace(spark, data, out_dir)).read(
        dataset, version, "readings"
    )
    return lines.select("dataset_name", F.col("line_no").cast("int"), *READING_COLUMNS)


def dataset_version_diff(
    spark: SparkSession, data: DataLocation, out_dir: str | None = None
) -> DataFrame:
    """Publish deliveries, then count the readings added, removed or changed in each version."""
    store = publish_and_get_store(Workspace(spark, data, out_dir))
    return diff_versions(
        store.read_all("readings"), store.register().where(F.col("asset") == "readings")
    )


def publish_and_get_store(ws: Workspace) -> DatasetStore:
    """Publish the landed deliveries, log any rejections and return the workspace's dataset store."""
    log_verdicts(ws.datasets.publish(Deliveries.from_table(ws.deliveries)))
    return ws.datasets
