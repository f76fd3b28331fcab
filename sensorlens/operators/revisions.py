"""Change tracking for readings and labels: deduplication, label revision history and version diffs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlens.operators import running
from sensorlens.operators.shards import Shards
from sensorlens.schema import ARRIVAL_ORDER, READING_KEY
from sensorlens.session import estimate_task_count

REVISION_COLUMNS = (
    *READING_KEY,
    "revision",
    "label_id",
    "is_anomaly",
    "valid_from",
    "valid_to",
)


def deduplicate_by_latest_arrival(df: DataFrame) -> DataFrame:
    """Keep the latest row to arrive for each device and timestamp, summing ``merged_rows`` per key."""
    latest_record = F.max(F.struct(*ARRIVAL_ORDER, "sensor_type", "value")).alias(
        "last"
    )
    return (
        df.groupBy(*READING_KEY)
        .agg(latest_record, F.sum("merged_rows").alias("merged_rows"))
        .select(
            *READING_KEY,
            "last.row_id",
            "last.sensor_type",
            "last.value",
            "last.received_at",
            "merged_rows"
        )
    )


def filter_valid_labels(labels: DataFrame) -> DataFrame:
    """Keep labels with a non-null device and timestamp and an ``is_anomaly`` of 0 or 1."""
    return labels.dropna(subset=list(READING_KEY)).where(F.col("is_anomaly").isin(0, 1))


def last_labels(labels: DataFrame) -> DataFrame:
    """Return the most recently received valid label for each device and timestamp."""
    latest_label = F.max(F.struct("received_at", "label_id", "is_anomaly")).alias(
        "last"
    )
    return (
        filter_valid_labels(labels)
        .groupBy(*READING_KEY)
        .agg(latest_label)
        .select(*READING_KEY, "last.*")
    )


def build_label_revisions(labels: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: keep labels that change their key's value, and add ``revision`` and ``valid_to``.

    The output is also valid input, so existing revisions can be passed back in along with new labels.
    """
    shards = Shards.of(labels, READING_KEY, ["valid_from", "label_id"])
    with_previous = running.before(shards, previous=running.latest(F.col("is_anomaly")))
    changes = with_previous.where("NOT is_anomaly <=> previous")
    with_revision = running.with_running_aggregates(
        changes, revision=running.total(F.lit(1))
    )
    with_valid_to = running.after(
        with_revision, valid_to=running.running_min(F.col("valid_from"))
    )
    return with_valid_to.rows.withColumn(
        "revision", F.col("revision").cast("int")
    ).select(*REVISION_COLUMNS)


def diff_versions(readings: DataFrame, versions: DataFrame) -> DataFrame:
    """Count the keys added, removed, changed and unchanged in each of ``versions`` after the first.

    Rows with a null device or timestamp are ignored. If a key is duplicated within a file, its last line is used.
    """
    version_keys = ["dataset_name", "dataset_version"]
    # Each row is compared twice: as the new side of its own version and as the old side of the next.
    exploded_df = (
        _repartition_by_key(readings)
        .withColumn("is_old", F.explode(F.lit([False, True])))
        .withColumn(
            "dataset_version", F.col("dataset_version") + F.col("is_old").cast("int")
        )
    )

    def last_value(condition: Column) -> Column:
        return F.max_by("value", F.when(condition, F.col("line_no")))

    in_old, in_new = F.col("in_old"), F.col("in_new")
    counts_df = (
        exploded_df.groupBy(*version_keys, *READING_KEY)
        .agg(
            F.bool_or("is_old").alias("in_old"),
            F.bool_or(~F.col("is_old")).alias("in_new"),
            last_value(F.col("is_old"))
            .eqNullSafe(last_value(~F.col("is_old")))
            .alias("same"),
        )
        .groupBy(*version_keys)
        .agg(
            F.count_if(in_new & ~in_old).alias("added"),
            F.count_if(in_old & ~in_new).alias("removed"),
            F.count_if(in_old & in_new & ~F.col("same")).alias("changed"),
            F.count_if(in_old & in_new & F.col("same")).alias("unchanged"),
        )
    )
    return (
        versions.where("dataset_version > 1")
        .select(*version_keys)
        .join(counts_df, version_keys, "left")
        .fillna(0)
    )


def _repartition_by_key(readings: DataFrame) -> DataFrame:
    """Drop null keys and co-locate all versions of each key, sizing the partition count to the data.

    A hot key with too many rows for one task is first pre-aggregated to the last line per shard and version.
    """
    keys = ["dataset_name", *READING_KEY]
    order_by = ["dataset_version", "line_no"]
    shards = Shards.of(
        readings.dropna(subset=list(READING_KEY)).select(*keys, *order_by, "value"),
        keys,
        order_by,
    )
    lines_df = shards.rows
    num_partitions = estimate_task_count(readings.sparkSession, 2 * shards.size)
    if shards.is_split:
        last_line_aggs = F.max("line_no").alias("line_no"), F.max_by(
            "value", "line_no"
        ).alias("value")
        lines_df = (
            shards.shuffled()
            .frame.groupBy(*shards.shard_keys, "dataset_version")
            .agg(*last_line_aggs)
        )
    return lines_df.repartition(num_partitions, *keys)
