"""Read landing zone tables and conform them to their declared schemas."""

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens import schema
from sensorlens.functions.times import from_micros
from sensorlens.operators import running
from sensorlens.operators.shards import Shards
from sensorlens.session import materialize
from sensorlens.sources.csv_files import CsvFiles, parse_labels, typed_readings
from sensorlens.sources.folders import Folder
from sensorlens.sources.text_files import read_numbered_lines
from sensorlens.stores.table import Table

# A folder containing each table as `<name>.parquet`, or a mapping of table names to locations.
DataLocation = str | Mapping[str, str]

TABLE_SCHEMAS = {
    "readings": schema.READINGS_SCHEMA,
    "anomaly_labels": schema.LABELS_SCHEMA,
    "devices": schema.DEVICES_SCHEMA,
    "deliveries": schema.DELIVERIES_SCHEMA,
    "endpoint_requests": schema.REQUESTS_SCHEMA,
    "observations": schema.OBSERVATIONS_SCHEMA,
    "model_versions": schema.MODEL_VERSIONS_SCHEMA,
}


class MissingColumns(ValueError):
    """Raised when a source is missing columns required by its schema."""


class Landed:
    """Reader for a job's input tables: plain Parquet, or output tables of other jobs.

    Readings, labels and devices may also be ``.csv`` files, and requests may be ``.jsonl`` files. CSV
    timestamps must be in ISO format or match one of ``time_formats``.
    """

    def __init__(
        self, spark: SparkSession, data: DataLocation, time_formats: Sequence[str] = ()
    ):
        self.spark = spark
        self._data = data
        self._time_formats = time_formats

    def location(self, name: str) -> str:
        if not isinstance(self._data, Mapping):
            return f"{str(self._data).rstrip('/')}/{name}.parquet"
        if name not in self._data:
            raise FileNotFoundError(f"no location was given for the table {name}")
        return self._data[name]

    def has(self, name: str) -> bool:
        if isinstance(self._data, Mapping):
            return name in self._data
        return Folder(self.spark, str(self._data)).has(f"{name}.parquet")

    def as_landed(self, name: str) -> DataFrame:
        """Read a table without conforming it to its declared schema."""
        path = self.location(name)
        if path.endswith(".parquet"):
            return self.spark.read.parquet(path)
        if not path.endswith((".csv", ".jsonl")):
            upstream_table = Table(self.spark, path)
            return (
                upstream_table.read()
                if upstream_table.exists
                else self.spark.read.parquet(path)
            )
        match name, path.rpartition(".")[2]:
            case "readings", "csv":
                lines_df = typed_readings(
                    _read_csv_lines(self.spark, path, schema.READING_COLUMNS),
                    self._time_formats,
                )
            case "anomaly_labels", "csv":
                lines_df = parse_labels(
                    _read_csv_lines(self.spark, path, schema.LABEL_COLUMNS),
                    self._time_formats,
                )
            case "endpoint_requests", "jsonl":
                lines_df = read_numbered_lines(self.spark, path).withColumnRenamed(
                    "line", "body"
                )
            case "devices", "csv":
                return _read_csv_lines(self.spark, path, tuple(schema.DEVICES_SCHEMA))
            case _:
                raise ValueError(f"the table {name} cannot be read from {path}")
        return _with_arrival_metadata(
            lines_df, path, id_name=next(iter(TABLE_SCHEMAS[name]))
        )

    def fingerprint(self, *names: str) -> int:
        """Hash the file metadata of the given tables for change detection, without opening any files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        files_df = reader.load([self.location(name) for name in names])
        return (
            files_df.agg(
                F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
            ).first()[0]
            or 0
        )

    def table(self, name: str) -> DataFrame:
        return conform_to_schema(
            self.as_landed(name), TABLE_SCHEMAS[name], self.location(name)
        )

    @cached_property
    def readings(self) -> DataFrame:
        return self.table("readings")

    @cached_property
    def labels(self) -> DataFrame:
        return self.table("anomaly_labels")

    @cached_property
    def devices(self) -> DataFrame:
        return self.table("devices")

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.table("deliveries")

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("endpoint_requests")

    @cached_property
    def observations(self) -> DataFrame:
        return self.table("observations")

    @cached_property
    def model_versions(self) -> DataFrame:
        return self.table("model_versions")


def conform_to_schema(
    df: DataFrame, target_schema: Mapping[str, str], source: str
) -> DataFrame:
    """Select the schema's columns by name and cast them to their declared types. Extra columns are dropped."""
    dtypes = dict(df.dtypes)
    if missing := [name for name in target_schema if name not in dtypes]:
        raise MissingColumns(f"{source} lacks the columns {missing}")
    return df.select(
        *(
            name if dtypes[name] == dtype else F.col(name).cast(dtype)
            for name, dtype in target_schema.items()
        )
    )


def _read_csv_lines(
    spark: SparkSession, path: str, columns: tuple[str, ...]
) -> DataFrame:
    files = CsvFiles.from_path(spark, path, columns)
    missing_cols_df = files.headers.select(
        "file", F.array_except(F.lit(list(columns)), "header").alias("names")
    )
    if violation := missing_cols_df.where(F.array_size("names") > 0).first():
        raise MissingColumns(f"{violation.file} lacks the columns {violation.names}")
    return files.lines


def _with_arrival_metadata(lines_df: DataFrame, path: str, id_name: str) -> DataFrame:
    """Add the metadata raw files lack: sequential IDs, and the latest file modification time as ``received_at``."""
    files_df = lines_df.sparkSession.read.format("binaryFile").load(path)
    (mtime_micros,) = files_df.agg(F.unix_micros(F.max("modificationTime"))).first()
    counts_df = materialize(
        lines_df.groupBy("file").agg(
            F.count("*").alias("lines"), F.max("line_no").alias("last_line")
        )
    )
    last_ids_df = running.with_running_aggregates(
        Shards.of(counts_df, [], ["file"]), last_id=running.total(F.col("lines"))
    ).rows
    joined_df = lines_df.join(
        materialize(
            last_ids_df.select("file", F.expr("last_id - last_line").alias("shift"))
        ),
        "file",
    )
    landed_df = joined_df.withColumns(
        {
            id_name: F.expr("line_no + shift"),
            "received_at": from_micros(mtime_micros or 0),
        }
    )
    return materialize(landed_df.drop("file", "line_no", "shift"))
