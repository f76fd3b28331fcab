"""Deliveries: pairs of raw CSV files submitted as candidates for the next version of a dataset."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.schema import DELIVERIES_SCHEMA, LABEL_COLUMNS, READING_COLUMNS, to_ddl
from sensorlens.session import create_small_df, estimate_task_count
from sensorlens.sources.csv_files import CsvFiles

_UPLOAD_COLUMNS = ("delivery_id", "dataset_name", "received_at", "min_rows", "max_rows")
# Approximate size of a short line: a timestamp, a device ID and a label.
_BYTES_PER_LINE = 32


@dataclass(frozen=True)
class Deliveries:
    """Parsed deliveries. ``uploads`` has one row per ``delivery_id``, which also identifies both CSV files."""

    uploads: DataFrame
    readings: CsvFiles
    labels: CsvFiles

    @classmethod
    def from_table(cls, df: DataFrame) -> "Deliveries":
        """Parse deliveries from the file contents in the ``readings_csv`` and ``labels_csv`` columns.

        CSV text compresses so well that one input split can hold tens of millions of lines, so the
        deliveries are repartitioned based on their uncompressed size.
        """
        byte_counts = df.agg(
            *(
                F.sum(F.octet_length(column))
                for column in ("readings_csv", "labels_csv")
            )
        ).first()
        num_partitions = estimate_task_count(
            df.sparkSession, sum(filter(None, byte_counts)) / _BYTES_PER_LINE
        )
        files_df = df.repartition(num_partitions, "delivery_id")
        return cls(
            df.select(*_UPLOAD_COLUMNS),
            CsvFiles.from_column(
                files_df, "delivery_id", "readings_csv", READING_COLUMNS
            ),
            CsvFiles.from_column(files_df, "delivery_id", "labels_csv", LABEL_COLUMNS),
        )

    @classmethod
    def from_paths(
        cls,
        spark: SparkSession,
        readings_path: str,
        labels_path: str,
        delivery_id: int = 1,
        dataset_name: str = "readings",
        row_band: tuple[int | None, int | None] = (None, None),
    ) -> "Deliveries":
        """Build a single delivery from a readings file and a labels file of any size."""

        def read_csv_file(path: str, columns: tuple[str, ...]) -> CsvFiles:
            if len(spark.read.text(path).inputFiles()) > 1:
                raise ValueError(
                    f"a delivery has one file of each kind, but {path} holds several"
                )
            delivery_id_col = F.lit(delivery_id).cast("bigint").alias("delivery_id")
            return CsvFiles.from_path(spark, path, columns).transform(
                lambda df: df.select(delivery_id_col, "*").drop("file")
            )

        upload = (
            delivery_id,
            dataset_name,
            datetime.now(UTC).replace(tzinfo=None),
            *row_band,
        )
        uploads_df = create_small_df(
            spark,
            [upload],
            to_ddl({name: DELIVERIES_SCHEMA[name] for name in _UPLOAD_COLUMNS}),
        )
        return cls(
            uploads_df,
            read_csv_file(readings_path, READING_COLUMNS),
            read_csv_file(labels_path, LABEL_COLUMNS),
        )
