"""Parameter and metric logging for training and evaluation runs."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sensorlens.session import create_small_df
from sensorlens.stores.table import Table

_SCHEMA = "run_id string, job string, logged_at timestamp_ntz, parameters map<string,string>, metrics map<string,double>"


class RunEntry(NamedTuple):
    """Parameters and metrics for one model, fold or candidate in a run."""

    parameters: Mapping[str, object]
    metrics: Mapping[str, float]


class RunLog:
    """A log in which each job records all its entries for a run in one atomic, idempotent write."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table(spark, location)

    def has(self, run_id: str, job: str) -> bool:
        return self.table.has(f"{run_id}/{job}")

    def record(self, run_id: str, job: str, entries: Iterable[RunEntry]) -> None:
        now = datetime.now(UTC).replace(tzinfo=None)
        rows = [
            (
                run_id,
                job,
                now,
                {name: str(value) for name, value in entry.parameters.items()},
                dict(entry.metrics),
            )
            for entry in entries
        ]
        self.table.append(
            create_small_df(self.table.spark, rows, _SCHEMA), f"{run_id}/{job}"
        )

    def entries(self, run_id: str, job: str, schema_ddl: str) -> DataFrame:
        """Return a job's entries for a run, with the parameters and metrics in ``schema_ddl`` as columns."""

        def extract_column(field: StructField) -> Column:
            candidates = (
                F.col(map_column)[field.name].cast(field.dataType)
                for map_column in ("metrics", "parameters")
            )
            return F.coalesce(*candidates).alias(field.name)

        job_entries = self.table.read().where(
            (F.col("run_id") == run_id) & (F.col("job") == job)
        )
        return job_entries.select(*map(extract_column, StructType.fromDDL(schema_ddl)))
