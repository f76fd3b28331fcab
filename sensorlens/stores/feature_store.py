"""The offline feature store: feature sets by name and version, partitioned by date."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlens.functions.times import SECOND, floor_time, time_literal
from sensorlens.operators.membership import KeyBloomFilter
from sensorlens.operators.shards import salted_join
from sensorlens.operators.transformers import IncrementalTransformer
from sensorlens.session import materialize
from sensorlens.sources.arrivals import count_arrivals_per_day, filter_changed_days
from sensorlens.specs import FeatureSetSpec
from sensorlens.stores.table import (
    Partitions,
    Table,
    date_range_filter,
    collect_date_partitions,
)


class FeatureStore:
    """Versioned feature storage. Each row records the load number and merge action of its last write."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def has(self, name: str, version: int) -> bool:
        return self._table(name, version).exists

    def read(
        self, name: str, version: int, start: date = date.min, end: date | None = None
    ) -> DataFrame:
        """Read a feature set, optionally limited to dates from ``start`` (inclusive) to ``end`` (exclusive)."""
        partitions = (
            None if (start, end) == (date.min, None) else date_range_filter(start, end)
        )
        return (
            self._table(name, version).read(partitions).drop("load_no", "merge_action")
        )

    def read_with_changes(self, name: str, version: int) -> DataFrame:
        """Read a feature set with a ``merge_action`` column.

        If the latest load was a refresh, the rows it changed are ``inserted`` or ``updated``. All others are ``kept``.
        """
        table = self._table(name, version)
        action = F.col("merge_action")
        is_refreshed = (
            F.col("load_no") == table.properties().get("load_no")
        ) & action.isin("inserted", "updated")
        return (
            table.read()
            .withColumn("merge_action", F.when(is_refreshed, action).otherwise("kept"))
            .drop("load_no")
        )

    def processed(self, name: str, version: int) -> dict[str, int] | None:
        """Return processed row counts per arrival day, or None if the feature set was not built from arrivals."""
        return self._table(name, version).properties().get("arrivals")

    def materialize(
        self, spec: FeatureSetSpec, source: DataFrame, until: datetime | None = None
    ) -> None:
        """Replace the feature set by that of the rows received before ``until``, by default all."""
        received = _filter_received_before(source, until)
        arrival_counts = (
            count_arrivals_per_day(received)
            if "received_at" in source.columns
            else None
        )
        self._write(
            spec,
            spec.compute(received),
            F.lit("kept"),
            None,
            {"arrivals": arrival_counts},
        )

    def backfill(
        self, spec: FeatureSetSpec, source: DataFrame, start: date, end: date
    ) -> None:
        """Rebuild only the date partitions from ``start`` (inclusive) to ``end`` (exclusive)."""
        event_time = F.col(spec.time_column)
        transformer = spec.build_transformer()
        history = spec.read(source).where(event_time < time_literal(end))
        if isinstance(transformer, IncrementalTransformer):
            features = transformer.transform_from(history, time_literal(start))
        else:
            features = transformer.transform(history).where(
                event_time >= time_literal(start)
            )
        self._write(
            spec,
            spec.checked(features),
            F.lit("backfilled"),
            date_range_filter(start, end),
            {},
        )

    def refresh(
        self, spec: FeatureSetSpec, source: DataFrame, until: datetime | None = None
    ) -> None:
        """Merge in the rows received before ``until``, by default all, that the store does not have yet.

        They are sought by id on the arrival days that have grown, so neither their order nor their arrival
        time can hide them. A new row changes its series from its own second onwards. Only that part is
        computed again, and only the dates that it falls on are rewritten.
        """
        if (processed_counts := self.processed(spec.name, spec.version)) is None:
            self.materialize(spec, source, until)
            return
        received = _filter_received_before(source, until)
        if (arrival_counts := count_arrivals_per_day(received)) != processed_counts:
            self._merge(
                spec,
                spec.read(received),
                spec.read(
                    filter_changed_days(received, arrival_counts, processed_counts)
                ),
                arrival_counts,
            )

    def _merge(
        self,
        spec: FeatureSetSpec,
        source: DataFrame,
        candidates: DataFrame,
        arrival_counts: dict[str, int],
    ) -> None:
        transformer = spec.build_transformer()
        table = self._table(spec.name, spec.version)
        if not isinstance(transformer, IncrementalTransformer):
            raise TypeError(
                f"{spec.transformer} cannot continue a series; materialize {spec.name} instead"
            )
        # Treat backfilled rows as new: a backfill may have stored a row without updating the dates after its range.
        merged = table.read(
            collect_date_partitions(candidates, spec.time_column)
        ).where("merge_action != 'backfilled'")
        new_rows = materialize(candidates.join(merged, spec.id_column, "left_anti"))

        event_time = F.col(spec.time_column)
        changed_from = F.col("changed_from")
        series_key = F.struct(*spec.keys).alias("series")
        changed_series = materialize(
            new_rows.groupBy(series_key).agg(
                floor_time(F.min(event_time), SECOND).alias("changed_from")
            )
        )

        def with_changed_from(df: DataFrame, how: str) -> DataFrame:
            return salted_join(
                df.select("*", series_key),
                changed_series,
                ["series"],
                spec.id_column,
                how,
            ).drop("series")

        histories = with_changed_from(
            KeyBloomFilter(new_rows, list(spec.keys))(source), "inner"
        )
        recomputed = spec.checked(transformer.transform_from(histories, changed_from))
        new_row_flags = new_rows.select(spec.id_column, F.lit(True).alias("is_new"))
        upserts = materialize(recomputed.join(new_row_flags, spec.id_column, "left"))
        partitions = collect_date_partitions(upserts, spec.time_column)
        action = F.when(F.col("is_new"), "inserted").otherwise("updated")
        unchanged = (
            with_changed_from(table.read(partitions), "left")
            .where(changed_from.isNull() | (event_time < changed_from))
            .drop("changed_from")
        )
        self._write(
            spec, upserts, action, partitions, {"arrivals": arrival_counts}, unchanged
        )

    def _table(self, name: str, version: int, time_column: str | None = None) -> Table:
        return Table(
            self._spark, f"{self._location}/{name}/v{version}", partition_by=time_column
        )

    def _write(
        self,
        spec: FeatureSetSpec,
        features: DataFrame,
        action: Column,
        partitions: Partitions | None,
        properties: dict,
        unchanged: DataFrame | None = None,
    ) -> None:
        table = self._table(spec.name, spec.version, spec.time_column)
        load_no = table.properties().get("load_no", 0) + 1
        rows = features.select(
            *spec.output, F.lit(load_no).alias("load_no"), action.alias("merge_action")
        )
        rows = rows if unchanged is None else rows.unionByName(unchanged)
        table.replace(
            rows, partitions=partitions, properties=properties | {"load_no": load_no}
        )


def _filter_received_before(source: DataFrame, until: datetime | None) -> DataFrame:
    return (
        source
        if until is None
        else source.where(F.col("received_at") < time_literal(until))
    )
