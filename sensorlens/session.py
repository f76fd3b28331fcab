"""Spark session setup, shared scratch storage and DataFrame utilities."""

import math
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlens.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK_SETTING = "spark.sensorlens.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000

# These settings do not affect results, so jobs also work with any other session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # A single streaming micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_folders", default=None
)


def build_session(
    app_name: str = "sensorlens", settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a Spark session. Configure the master and resources via ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="sensorlens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/sensorlens/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it can be reused without recomputation.

    The files go to the shared folder, so they survive executor loss, allow column pruning and give
    Spark accurate size statistics for join planning. They are deleted when the enclosing
    :func:`scratch_scope` exits, or at application exit if there is none. Set ``partition_by`` to enable
    partition pruning on that column.
    """
    spark = df.sparkSession
    location = new_scratch_path(spark, "stage")
    df.write.parquet(location, partitionBy=partition_by)
    if (scratch_folders := _scoped_folders.get()) is None:
        Folder(spark, location).remove_on_exit()
    else:
        scratch_folders.append(Folder(spark, location))
    return spark.read.schema(df.schema).parquet(location)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data materialized inside the block on exit, so streaming jobs do not fill up scratch storage."""
    scratch_folders: list[Folder] = []
    token = _scoped_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in scratch_folders:
            folder.remove()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few literal rows, using Arrow so that reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_to_local_df(df: DataFrame) -> DataFrame:
    """Collect a DataFrame of bounded size to the driver and embed it in the plan as a local relation."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for sorts and aggregations."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_task_count(spark: SparkSession, row_count: float) -> int:
    """Return a task count that uses all cores and keeps per-task memory bounded as ``row_count`` grows."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / get_rows_per_task(spark)),
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ``df`` only if it has fewer partitions than cores. Use before expensive parsing."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
