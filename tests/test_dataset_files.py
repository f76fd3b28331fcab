"""Tests for storing dataset versions that are too large for a single task. The deliveries are synthetic."""

from pyspark.sql import functions as F

from sensorlens.schema import DELIVERIES_SCHEMA, to_ddl
from sensorlens.session import ROWS_PER_TASK_SETTING, create_small_df
from sensorlens.sources.deliveries import Deliveries
from sensorlens.stores.datasets import DatasetStore
from tests.rows import at, collect_sorted_tuples


def make_dataset_store(spark, location, *deliveries: tuple[str, int]) -> DatasetStore:
    """Create a store and publish one delivery per (dataset name, line count) tuple, with 400 rows per task."""
    session, rows = spark.newSession(), []
    session.conf.set(ROWS_PER_TASK_SETTING, "400")
    for delivery_id, (name, num_lines) in enumerate(deliveries):
        readings_csv = "timestamp,device_id,sensor_type,value\n" + "".join(
            f"{at(i)},A,v,{i}\n" for i in range(num_lines)
        )
        labels_csv = "timestamp,device_id,is_anomaly\n" + "".join(
            f"{at(i)},A,{int(i == 0)}\n" for i in range(100)
        )
        rows.append(
            (
                delivery_id,
                name,
                at(delivery_id),
                num_lines,
                num_lines,
                readings_csv,
                labels_csv,
            )
        )
    store = DatasetStore(session, str(location))
    store.publish(
        Deliveries.from_table(create_small_df(session, rows, to_ddl(DELIVERIES_SCHEMA)))
    )
    return store


def test_large_version_is_split_across_tasks(spark, tmp_path):
    store = make_dataset_store(spark, tmp_path, ("long", 4000), ("long", 100))
    assert collect_sorted_tuples(
        store.register().where("asset = 'readings'"), "dataset_version", "row_count"
    ) == [(1, 4000), (2, 100)]
    rows_per_file_df = (
        store.read("long", 1, "readings")
        .select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
    )
    assert max(row_count for _, row_count in rows_per_file_df.collect()) <= 1200


def test_sort_is_evenly_distributed_across_tasks(spark, tmp_path):
    readings_df = make_dataset_store(spark, tmp_path, ("long", 2000)).read(
        "long", 1, "readings"
    )
    rows_per_file_df = (
        readings_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert collect_sorted_tuples(rows_per_file_df, "count") == [(100,)] * 20


def test_parsing_parallelism_scales_with_input_size(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "1")
    for num_deliveries in (100, 200):
        rows = [
            (delivery_id, "fleet", at(delivery_id), 1, 1, "x" * 64, None)
            for delivery_id in range(num_deliveries)
        ]
        deliveries = Deliveries.from_table(
            create_small_df(session, rows, to_ddl(DELIVERIES_SCHEMA))
        )
        assert deliveries.readings.lines.rdd.getNumPartitions() == 2 * num_deliveries
