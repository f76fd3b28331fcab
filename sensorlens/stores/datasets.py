"""Published datasets: numbered, immutable versions of a readings file and its labels."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlens.operators.contracts import validate_deliveries
from sensorlens.operators.ranking import with_row_position
from sensorlens.schema import (
    LABEL_COLUMNS,
    LABELS_SCHEMA,
    READING_COLUMNS,
    READINGS_SCHEMA,
    to_ddl,
)
from sensorlens.session import materialize, create_small_df, estimate_task_count
from sensorlens.sources.csv_files import parse_labels, typed_readings
from sensorlens.sources.deliveries import Deliveries
from sensorlens.stores.table import Table

_VERSION_SCHEMA = {"dataset_name": "string", "dataset_version": "int"}
_REGISTRY_SCHEMA = _VERSION_SCHEMA | {
    "asset": "string",
    "delivery_id": "bigint",
    "row_count": "bigint",
    "location": "string",
}
_REJECTION_SCHEMA = "delivery_id bigint, dataset_name string, received_at timestamp_ntz, failed_rule int, detail string"
_LINE_SCHEMA = _VERSION_SCHEMA | {"delivery_id": "bigint", "line_no": "bigint"}
ASSET_SCHEMAS = {
    "readings": _LINE_SCHEMA
    | {name: READINGS_SCHEMA[name] for name in READING_COLUMNS},
    "labels": _LINE_SCHEMA | {name: LABELS_SCHEMA[name] for name in LABEL_COLUMNS},
}
# A line has several string columns, so sorting it takes as much memory as this many narrow rows.
_LINE_WEIGHT = 4


class UnknownDataset(LookupError):
    """Raised when the requested dataset name or version is not in the registry."""


class DatasetStore:
    """Versioned dataset storage. Each row has its dataset name and version, and a registry tracks the paths.

    A run writes one directory per asset and version number, sorted by dataset name. Partitioning by name
    would create millions of small files, and names are free text unsuitable for paths. The registry is
    written after the assets, so readers never see files from an interrupted run.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._register = Table(spark, f"{location}/register")
        self._rejections = Table(spark, f"{location}/rejections")

    def register(self) -> DataFrame:
        """Return the registry, with one row per dataset name, version and asset."""
        return self._register.read(
            like=create_small_df(self._spark, [], to_ddl(_REGISTRY_SCHEMA))
        )

    def rejections(self) -> DataFrame:
        """Return one row per rejected delivery, with the first validation rule it failed."""
        return self._rejections.read(
            like=create_small_df(self._spark, [], _REJECTION_SCHEMA)
        )

    def publish(self, deliveries: Deliveries) -> DataFrame:
        """Validate the deliveries, publish the new ones that pass, and return all validation results."""
        validation_results = materialize(validate_deliveries(deliveries))
        self.publish_gated(deliveries, validation_results)
        return validation_results

    def publish_gated(
        self, deliveries: Deliveries, validation_results: DataFrame
    ) -> None:
        """Publish using the stored results of :func:`~sensorlens.operators.contracts.validate_deliveries`."""
        versions = materialize(self._next_versions(validation_results.where("passed")))
        if not versions.isEmpty():
            readings = self._write_asset(
                "readings",
                typed_readings(deliveries.readings.lines),
                versions,
                "sensor_rows",
            )
            labels = self._write_asset(
                "labels", parse_labels(deliveries.labels.lines), versions, "label_rows"
            )
            self._register.append(readings.union(labels))
        existing = self.rejections()
        new_rejections = (
            validation_results.where("NOT passed")
            .join(existing, "delivery_id", "left_anti")
            .select(*existing.columns)
        )
        if not new_rejections.isEmpty():
            self._rejections.append(new_rejections)

    def entries(self, name: str | None = None, version: int | None = None) -> DataFrame:
        """Return registry entries, optionally filtered by dataset name and version.

        Raises :class:`UnknownDataset` if a filter matches nothing, except that a version-only
        lookup on an empty store returns no rows.
        """
        matches = self.register().where(_dataset_version_filter(name, version))
        if (
            (name, version) != (None, None)
            and matches.isEmpty()
            and not (name is None and self.register().isEmpty())
        ):
            version_text = "any version" if version is None else f"version {version}"
            raise UnknownDataset(
                f"{self._location} does not hold {version_text} of {repr(name) if name else 'any dataset'}"
            )
        return matches

    def read(self, name: str | None, version: int | None, asset: str) -> DataFrame:
        """Read one asset of a pinned dataset version. None matches all names or all versions."""
        entries = self.entries(name, version).where(F.col("asset") == asset)
        paths = [
            row.location for row in entries.select("location").distinct().collect()
        ]
        reader = self._spark.read.schema(to_ddl(ASSET_SCHEMAS[asset])).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*paths).where(_dataset_version_filter(name, version))

    def read_all(self, asset: str) -> DataFrame:
        """Read one asset across all datasets and versions."""
        return self.read(None, None, asset)

    def _next_versions(self, valid_deliveries: DataFrame) -> DataFrame:
        published = self.register().where(F.col("asset") == "readings")
        max_versions = published.groupBy("dataset_name").agg(
            F.max("dataset_version").alias("highest")
        )
        unpublished = valid_deliveries.join(published, "delivery_id", "left_anti")
        return (
            with_row_position(
                unpublished,
                ["dataset_name"],
                ["received_at", "delivery_id"],
                facts=max_versions,
            )
            .withColumn(
                "dataset_version",
                F.expr("cast(coalesce(highest, 0) + position + 1 AS int)"),
            )
            .select("delivery_id", *_VERSION_SCHEMA, "sensor_rows", "label_rows")
        )

    def _write_asset(
        self, asset: str, lines: DataFrame, versions: DataFrame, count_column: str
    ) -> DataFrame:
        """Write the lines of the new versions and return registry entries with row counts from the written files.

        To balance the write, each version number gets a range of slots sized by the validation row counts in
        ``count_column``, and the slots are split evenly across tasks. A delivery starts at a hashed offset
        within its version's range; a large delivery spans several tasks.
        """
        schema = ASSET_SCHEMAS[asset]
        location = f"{self._location}/{asset}/{uuid.uuid4().hex}"
        sizes = versions.groupBy("dataset_version").agg(
            F.greatest(F.sum(count_column), F.lit(1)).alias("places")
        )
        slot_ranges = sizes.withColumn(
            "end", F.sum("places").over(Window.orderBy("dataset_version"))
        )
        write_plan = materialize(
            versions.select("delivery_id", *_VERSION_SCHEMA).join(
                slot_ranges, "dataset_version"
            )
        )
        (total_slots,) = write_plan.agg(F.max("end")).first()
        num_partitions = estimate_task_count(self._spark, total_slots * _LINE_WEIGHT)
        slot_sql = "`end` - places + pmod(pmod(xxhash64(delivery_id), places) + line_no, places)"
        partition_id = F.expr(f"int(({slot_sql}) * {num_partitions} div {total_slots})")
        repartitioned = lines.join(write_plan, "delivery_id").repartitionById(
            num_partitions, partition_id
        )
        typed_columns = (
            F.col(name).cast(data_type) for name, data_type in schema.items()
        )
        versioned = repartitioned.select(
            *typed_columns, F.col("dataset_version").alias("version")
        )
        ordered = versioned.sortWithinPartitions("version", "dataset_name", "line_no")
        ordered.write.parquet(location, partitionBy="version")
        return (
            self._spark.read.schema(to_ddl(schema))
            .parquet(location)
            .groupBy(*_VERSION_SCHEMA, "delivery_id")
            .agg(F.count("*").alias("row_count"))
            .withColumn("asset", F.lit(asset))
            .withColumn(
                "location", F.concat(F.lit(f"{location}/version="), "dataset_version")
            )
            .select(*_REGISTRY_SCHEMA)
        )


def _dataset_version_filter(name: str | None, version: int | None) -> Column:
    name_matches = F.lit(True) if name is None else F.col("dataset_name") == name
    return (
        name_matches
        if version is None
        else name_matches & (F.col("dataset_version") == version)
    )
