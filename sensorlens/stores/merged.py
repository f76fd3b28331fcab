"""Tables maintained by incrementally merging batches of incoming rows."""

import uuid
from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.times import time_literal
from sensorlens.operators.features import usable
from sensorlens.operators.revisions import (
    filter_valid_labels,
    build_label_revisions,
    deduplicate_by_latest_arrival,
)
from sensorlens.schema import LABELS_SCHEMA, READINGS_SCHEMA
from sensorlens.session import materialize
from sensorlens.sources.arrivals import (
    arrival_period_filters,
    count_arrivals_per_day,
    filter_changed_days,
)
from sensorlens.stores.table import Table, collect_date_partitions


class MergedTable(ABC):
    """A table that merges each row exactly once, regardless of ordering, redelivery or batching.

    A separate ledger table tracks merged rows. Each entry has a load ID and is only valid once the
    main table has committed that load. A merge is atomic, and reads and rewrites only the date
    partitions affected by its new rows.
    """

    id_column: str
    ledger_columns: tuple[str, ...]

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(spark, location, partition_by="timestamp")
        self._ledger = Table(spark, f"{location}/ledger", partition_by="timestamp")

    @abstractmethod
    def _eligible(self, batch: DataFrame) -> DataFrame:
        """Filter a batch to the rows that are eligible for merging."""

    @abstractmethod
    def _combine(self, new_rows: DataFrame, partitions: set[str]) -> DataFrame:
        """Return the contents of the given date partitions with ``new_rows`` merged in."""

    def merge(self, batch: DataFrame, properties: dict | None = None) -> None:
        batch = self._eligible(batch)
        if self._ledger.exists:
            batch = materialize(
                batch.join(
                    self._merged(batch, collect_date_partitions(batch, "timestamp")),
                    self.id_column,
                    "left_anti",
                )
            )
        partitions = collect_date_partitions(batch, "timestamp")
        load_id = uuid.uuid4().hex
        if partitions or properties or not self.table.exists:
            combined = self._combine(batch, partitions)
            self._ledger.append(
                batch.select(*self.ledger_columns, F.lit(load_id).alias("load_id")),
                load_id,
            )
            self.table.replace(combined, load_id, partitions, properties)

    def catch_up(self, source: DataFrame, loads: int = 1) -> DataFrame:
        """Merge new rows from ``source`` in ``loads`` batches and return the updated table.

        Only arrival days whose row counts changed since the last call are processed.
        """
        arrival_counts = count_arrivals_per_day(source)
        processed_counts = self.table.properties().get("arrivals")
        if arrival_counts != processed_counts:
            candidates = filter_changed_days(
                source, arrival_counts, processed_counts or {}
            )
            *earlier_filters, last_filter = arrival_period_filters(candidates, loads)
            for period_filter in earlier_filters:
                self.merge(candidates.where(period_filter))
            self.merge(candidates.where(last_filter), {"arrivals": arrival_counts})
        return self.table.read()

    def _merged(self, template: DataFrame, partitions: set[str]) -> DataFrame:
        """Return the ledger entries for the given date partitions, excluding uncommitted loads."""
        entries = self._ledger.read(
            partitions, like=template.withColumn("load_id", F.lit(""))
        )
        uncommitted_ids = sorted(self._ledger.write_names() - self.table.write_names())
        return entries.where(~F.col("load_id").isin(uncommitted_ids)).select(
            *self.ledger_columns
        )


class CurrentReadings(MergedTable):
    """Usable readings deduplicated by device and timestamp, keeping the latest arrival."""

    id_column = "row_id"
    ledger_columns = ("row_id", "timestamp")

    def _eligible(self, batch: DataFrame) -> DataFrame:
        return usable(batch)

    def _combine(self, new_rows: DataFrame, partitions: set[str]) -> DataFrame:
        with_counts = new_rows.select(
            *READINGS_SCHEMA, F.lit(1).cast("bigint").alias("merged_rows")
        )
        return deduplicate_by_latest_arrival(
            self.table.read(partitions, like=with_counts).unionByName(with_counts)
        )


class LabelHistory(MergedTable):
    """The revision history of each label, with validity intervals (SCD Type 2).

    The ledger stores full label rows because an out-of-order label can turn a duplicate into a revision.
    """

    id_column = "label_id"
    ledger_columns = tuple(LABELS_SCHEMA)

    def as_known_at(self, as_of: datetime) -> DataFrame:
        """Return the labels valid at a point in time, such as the start of an earlier training run."""
        as_of_time = time_literal(as_of)
        valid_to = F.col("valid_to")
        return self.table.read().where(
            (F.col("valid_from") <= as_of_time)
            & (valid_to.isNull() | (valid_to > as_of_time))
        )

    def _eligible(self, batch: DataFrame) -> DataFrame:
        return filter_valid_labels(batch)

    def _combine(self, new_rows: DataFrame, partitions: set[str]) -> DataFrame:
        labels = self._merged(new_rows, partitions).union(
            new_rows.select(*self.ledger_columns)
        )
        return build_label_revisions(
            labels.withColumnRenamed("received_at", "valid_from")
        )
