from sensorlens.operators.revisions import diff_versions
from sensorlens.operators.shards import MIN_SHARD_ROWS_SETTING
from sensorlens.session import ROWS_PER_TASK_SETTING, create_small_df
from tests.rows import at, collect_sorted_tuples
from tests.test_plan_shapes import get_executed_plan, get_max_shuffle_partitions

LINES_SCHEMA = "dataset_name string, dataset_version int, line_no int, device_id string, timestamp timestamp_ntz, value double"


def test_diff_versions_scales_shuffle_partitions_with_row_count(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "20")
    session.conf.set(MIN_SHARD_ROWS_SETTING, "16")
    rows = [("d", 1, i, "A", at(i), 1.0) for i in range(100)]
    rows += [("d", 2, i, "A", at(i), 1.0 if i < 90 else None) for i in range(5, 105)]
    rows += [
        ("d", version, 300 - i, "stuck", at(0), float(version * i))
        for version in (1, 2)
        for i in range(100)
    ]
    lines_df = create_small_df(session, rows, LINES_SCHEMA)
    diff_df = diff_versions(
        lines_df, lines_df.select("dataset_name", "dataset_version").distinct()
    )
    assert get_max_shuffle_partitions(get_executed_plan(diff_df)) >= 40
    assert collect_sorted_tuples(diff_df) == [("d", 2, 5, 5, 10, 86)]
