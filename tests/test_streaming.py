import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sensorlens.models.registry import MAIN_MODEL, UnknownModel
from sensorlens.operators.features import model_features
from sensorlens.plans import ingestion_sql, streams, streams_sql
from sensorlens.plans.streams import TriggerConfig
from sensorlens.schema import LABELS_SCHEMA, READINGS_SCHEMA, REQUESTS_SCHEMA, to_ddl
from sensorlens.session import create_small_df
from sensorlens.sources.landed import TABLE_SCHEMAS
from sensorlens.stores.table import Table
from sensorlens.streaming.devices import (
    HourlyVibration,
    LatestFeatures,
    DeviceInactivityMonitor,
)
from sensorlens.streaming.feeds import Feed, FeedError, replay
from sensorlens.streaming.label_join import LabelJoin
from sensorlens.streaming.landing import ReadingDeduplicator
from sensorlens.streaming.ordered import AlertStream, FeatureStream
from sensorlens.streaming.serving import ScoringService
from sensorlens.workspace import Workspace
from tests.comparison import assert_same_rows, run_sql
from tests.odd_fleet import make_edge_case_tables, write_tables
from tests.rows import (
    MINUTES_PER_DAY,
    at,
    make_labels_df,
    make_readings_df,
    make_decision_stump,
    collect_sorted_tuples,
)

# The last table each job writes in a micro-batch, after all its other writes have been committed.
FINAL_SINK_BY_JOB = {
    "stream_features": "output",
    "stream_live_alerts": "output",
    "stream_control_chart": "output",
    "stream_latest_features": "output",
    "stream_hourly_vibration": "output",
    "stream_silent_devices": "output",
    "stream_drop_resends": "output",
    "stream_label_join": "output",
    "stream_contract_monitor": "output",
    "stream_publish_deliveries": "rejections",
    "stream_request_errors": "ledger",
    "score_request_stream": "ledger",
}


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    return Feed(spark, str(tmp_path / "readings"), to_ddl(READINGS_SCHEMA))


def make_partial_tables(job_name: str) -> dict:
    """Return the edge-case tables with the job's streaming sources truncated to the first two thirds by arrival.

    The cutoff may split rows that share a `received_at` timestamp.
    """
    tables = make_edge_case_tables()
    for table_name in (
        ("endpoint_requests",)
        if "request" in job_name
        else ("readings", "anomaly_labels", "deliveries")
    ):
        received_at_index = list(TABLE_SCHEMAS[table_name]).index("received_at")
        tables[table_name] = sorted(
            tables[table_name], key=lambda row: (row[received_at_index], row[0])
        )[: len(tables[table_name]) * 2 // 3]
    return tables


@pytest.fixture(scope="module")
def resumed(request, spark, odd_data, tmp_path_factory):
    """Fail each selected job mid-batch, promote a model, then restart the job with additional source data."""
    original_write_files = Table._write_files
    write_counts = Counter()

    def write_with_injected_failure(table: Table, df):
        written_dirs = original_write_files(table, df)
        write_counts[table.location] += 1
        is_final_sink = any(
            f"/{job_name}" in table.location and table.location.endswith(sink)
            for job_name, sink in FINAL_SINK_BY_JOB.items()
        )
        if is_final_sink and write_counts[table.location] == 2:
            raise RuntimeError("stopped by the test")
        return written_dirs

    def fail_and_restart(job_name: str, job_dir):
        job = getattr(streams, job_name)
        workspace = Workspace(spark, odd_data, str(job_dir / "out"))
        with pytest.raises(Exception, match="stopped by the test"):
            job(
                spark,
                write_tables(job_dir, make_partial_tables(job_name)),
                workspace.out_dir,
                pace=TriggerConfig(batches=4, keep_open=True),
            )
        workspace.registry.record_decision(MAIN_MODEL, spark.range(1), 10, "promotion")
        return (
            workspace,
            job(
                spark, odd_data, workspace.out_dir, pace=TriggerConfig(batches=2)
            ).toArrow(),
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "resumed" in item.fixturenames
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(Table, "_write_files", write_with_injected_failure)
        return {
            job_name: pool.submit(
                fail_and_restart, job_name, tmp_path_factory.mktemp(job_name)
            )
            for job_name in selected_jobs
        }


@pytest.mark.parametrize("name", FINAL_SINK_BY_JOB)
def test_restart_with_new_data_matches_uninterrupted_run(resumed, odd_data, name):
    workspace, result = resumed[name].result()
    assert_same_rows(result, run_sql(getattr(streams_sql, name.upper()), odd_data))
    if name == "stream_publish_deliveries":
        rejections_sql = f"SELECT delivery_id, failed_rule FROM ({ingestion_sql.GATE_VERDICTS}) WHERE NOT passed"
        assert_same_rows(
            workspace.datasets.rejections().select("delivery_id", "failed_rule"),
            run_sql(rejections_sql, odd_data),
        )


def test_rerun_ingests_new_rows_and_rejects_out_of_order_arrivals(spark, tmp_path):
    job = ReadingDeduplicator(spark, str(tmp_path))
    rows = [("A", 0, 1), ("A", 10, 1), ("B", 10, 1), ("A", 0, 2, 2 * MINUTES_PER_DAY)]
    rows += [("A", 2 * MINUTES_PER_DAY, -1), ("behind", 5, 1)]
    assert replay(job, [make_readings_df(spark, *rows[:2])], 1).count() == 2
    for _ in range(2):
        assert collect_sorted_tuples(
            replay(job, [make_readings_df(spark, *rows[:5])], 1), "row_id"
        ) == [(1,), (2,), (3,)]
        assert collect_sorted_tuples(job.set_aside.read(), "row_id", "reason") == [
            (4, "late"),
            (5, "negative_value"),
        ]
    with pytest.raises(FeedError, match="received before"):
        replay(job, [make_readings_df(spark, *rows)])


def test_closed_feed_rejects_new_rows(spark, tmp_path):
    job = HourlyVibration(spark, str(tmp_path))
    for _ in range(2):
        assert replay(job, [make_readings_df(spark, ("A", 0, 1))]).count() == 1
    with pytest.raises(FeedError, match="closed"):
        replay(job, [make_readings_df(spark, ("A", 0, 1), ("A", 5, 1))])


def test_job_cannot_resume_with_different_pinned_model(spark, odd_data, tmp_path):
    registry = Workspace(spark, odd_data, str(tmp_path)).registry
    assert registry.resolve_once(MAIN_MODEL, str(tmp_path)).version == 3
    with pytest.raises(UnknownModel, match="new folder"):
        registry.resolve_once(f"{MAIN_MODEL}/10", str(tmp_path))


def count_state_updates(job, *feeds: Feed) -> int:
    """Process all available input and return the number of rows updated in Spark's state store."""
    query = job.start(*(feed.stream() for feed in feeds), availableNow=True)
    query.awaitTermination()
    return sum(
        operator.numRowsUpdated
        for progress in query.recentProgress
        for operator in progress.stateOperators
    )


def test_batch_updates_only_affected_state_and_hot_key_is_sharded(
    spark, feed, tmp_path
):
    job = FeatureStream(spark, str(tmp_path))
    skewed_df = make_readings_df(spark, ("busy", 0, 1)).withColumn(
        "row_id", F.explode(F.sequence(F.lit(1), F.lit(60_000)))
    )
    skewed_df = skewed_df.withColumn(
        "device_id", F.expr("if(row_id <= 50, string(row_id), device_id)")
    )
    feed.land("fleet", skewed_df.withColumn("row_id", F.col("row_id").cast("bigint")))
    assert count_state_updates(job, feed) > 50
    state_shards_df = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/checkpoint")
        .where("key.key LIKE 'parcel%'")
    )
    assert (
        state_shards_df.count() == 6
        and state_shards_df.select("partition_id").distinct().count() > 1
    )
    feed.land("one", make_readings_df(spark, ("7", 5, 1), first_id=0))
    assert count_state_updates(job, feed) == 2


def test_new_label_is_joined_without_updating_state_of_existing_matches(
    spark, feed, tmp_path
):
    job = LabelJoin(spark, str(tmp_path), lanes=3)
    label_feed = Feed(spark, str(tmp_path / "labels"), to_ddl(LABELS_SCHEMA))
    feed.land("first", make_readings_df(spark, *[("A", 0, 1)] * 30, ("B", 0, 1)))
    label_feed.land("first", make_labels_df(spark, ("A", 0, 1, 5)))
    job.catch_up(feed.stream(), label_feed.stream())
    label_feed.land("second", make_labels_df(spark, ("B", 0, 1, 6), first_id=2))
    assert count_state_updates(job, feed, label_feed) <= job.lanes + 1
    assert collect_sorted_tuples(job.result(), "row_id", "label_id") == [
        *((row_id, 1) for row_id in range(1, 31)),
        (31, 2),
    ]


def test_latest_features_are_written_only_for_devices_in_batch(spark, feed, tmp_path):
    job = LatestFeatures(spark, str(tmp_path), compact_every=3)
    output_stats = []
    for batch_index, device_ids in enumerate(["ABCDE", "A", "A", "A"]):
        feed.land(
            str(batch_index),
            make_readings_df(
                spark,
                *(
                    (device_id, 40 * batch_index, batch_index)
                    for device_id in device_ids
                ),
                first_id=9 * batch_index,
            ),
        )
        job.catch_up(feed.stream())
        output_stats.append((job.output.read().count(), job.output.superseded() == []))
    assert output_stats == [(5, True), (6, True), (5, False), (6, True)]
    assert collect_sorted_tuples(
        job.result(),
        "device_id",
        "reading_rows",
        "rolling_mean_1h",
        "deviation_from_baseline",
    )[0] == ("A", 4, 2.5, 1.5)


def test_streaming_features_match_batch_features_with_small_step(spark, tmp_path):
    readings_df = make_readings_df(
        spark,
        *(("AB"[i % 7 == 0], 7 * i, i % 5, 7 * i + i * i % 60) for i in range(60)),
    )
    streamed_df = replay(
        FeatureStream(spark, str(tmp_path), step=timedelta(minutes=25)),
        [readings_df],
        batches=5,
    )
    assert_same_rows(
        streamed_df, model_features(readings_df).select(*streamed_df.columns)
    )


def test_scoring_service_reads_limited_history_per_request(spark, tmp_path):
    history_df = make_readings_df(
        spark,
        *(
            (device_id, minute, 1)
            for device_id in "AB"
            for minute in range(0, 5 * MINUTES_PER_DAY, 10)
        ),
    )
    request_history_df = ScoringService(
        spark, str(tmp_path), history_df, make_decision_stump(1)
    ).history_for(make_readings_df(spark, ("A", MINUTES_PER_DAY + 300, 1)))
    assert collect_sorted_tuples(
        request_history_df.groupBy("device_id", "folded_rows").count()
    ) == [("A", 1, 12), ("A", 6, 22), ("A", 144, 4)]


def test_follow_mode_processes_new_files(spark, feed, tmp_path):
    feed.land("first", make_readings_df(spark, ("A", 0, 1), ("A", 0, 1)))
    input_paths = {"readings": str(tmp_path / "readings")}
    out_dir = str(tmp_path / "out")
    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            streams.stream_drop_resends,
            spark,
            input_paths,
            out_dir,
            pace=TriggerConfig(follow="1 second"),
        )
        while not (spark.streams.active or job_future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            feed.land(
                "second",
                make_readings_df(spark, ("A", 0, 1, 5), ("A", 0, 2, 5), first_id=3),
            )
            query.processAllAvailable()
            query.stop()
    assert collect_sorted_tuples(job_future.result(), "row_id") == [(1,), (4,)]


def test_stateful_query_recovers_state_after_post_write_failure(spark, feed, tmp_path):
    class FailingHourlyVibration(HourlyVibration):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

    feed.land("first", make_readings_df(spark, ("A", 0, 1)))
    with pytest.raises(Exception, match="stopped by the test"):
        FailingHourlyVibration(spark, str(tmp_path)).catch_up(feed.stream())
    feed.land("second", make_readings_df(spark, ("A", 10, 3), first_id=2))
    feed.close()
    job = HourlyVibration(spark, str(tmp_path))
    job.catch_up(feed.stream())
    assert collect_sorted_tuples(job.result(), "reading_rows", "mean_value") == [(2, 2)]


def test_features_are_emitted_only_when_final_and_state_is_bounded(
    spark, feed, tmp_path
):
    job = FeatureStream(spark, str(tmp_path))
    feed.land(
        "first",
        make_readings_df(
            spark, ("A", 0, 1), ("A", 10, 1), ("A", 300, 7), ("A", 360, 2)
        ),
    )
    job.catch_up(feed.stream())
    assert collect_sorted_tuples(job.result(), "row_id") == [(1,), (2,)]
    state_keys = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/checkpoint")
        .select("key.key")
        .collect()
    )
    assert sorted(key.split()[-1] for (key,) in state_keys) == ["3", "4", "A"]

    on_time_row = ("A", 300, 3, 360)
    late_row = ("A", 299, 9, 360)
    invalid_row = ("A", 360, -1)
    out_of_order_row = ("A", 20, 9)
    feed.land(
        "second",
        make_readings_df(
            spark, on_time_row, late_row, invalid_row, out_of_order_row, first_id=-4
        ),
    )
    feed.close()
    job.catch_up(feed.stream())
    assert collect_sorted_tuples(
        job.result().where("row_id = 3"), "rolling_mean_1h", "deviation_from_baseline"
    ) == [(5, 4)]
    assert collect_sorted_tuples(job.set_aside.read(), "row_id", "reason") == [
        (-3, "late"),
        (-2, "negative_value"),
        (-1, "out_of_order"),
    ]


def test_alert_is_not_repeated_in_next_batch(spark, feed, tmp_path):
    """Each reading is emitted in a separate micro-batch and is flagged only if its window includes the previous one."""
    job = AlertStream(
        spark, str(tmp_path), make_decision_stump(0.5, feature="rolling_std_1h")
    )
    for batch_index in range(4):
        feed.land(
            f"load-{batch_index}",
            make_readings_df(
                spark,
                ("A", 50 * batch_index, batch_index, 50 * batch_index + 55),
                first_id=batch_index,
            ),
        )
        feed.heartbeat(at(50 * batch_index + 100))
        job.catch_up(feed.stream())
    assert collect_sorted_tuples(job.result(), "row_id") == [(1,)]


def test_hourly_window_is_emitted_on_close_and_not_closed_by_clock_skew(
    spark, feed, tmp_path
):
    job = HourlyVibration(spark, str(tmp_path))
    feed.land(
        "first",
        make_readings_df(spark, ("A", 0, 1), ("fast", 9 * MINUTES_PER_DAY, 1, 119)),
    )
    job.catch_up(feed.stream())
    assert job.result().isEmpty()
    feed.land("second", make_readings_df(spark, ("A", 59, 3, 119), ("A", 120, 5)))
    job.catch_up(feed.stream())
    assert collect_sorted_tuples(
        job.result(), "device_id", "hour_start", "reading_rows"
    ) == [("A", at(0), 2)]


def test_open_future_window_uses_one_aggregation_state_row(spark, feed, tmp_path):
    job = HourlyVibration(spark, str(tmp_path))
    feed.land(
        "first",
        make_readings_df(
            spark,
            ("fast", MINUTES_PER_DAY, 1, 0),
            ("fast", MINUTES_PER_DAY + 1, 3, 200),
            ("late", 0, 1, 200),
        ),
    )
    query = job.start(feed.stream(), availableNow=True)
    query.awaitTermination()
    (operator,) = query.lastProgress.stateOperators
    assert (operator.operatorName, operator.numRowsTotal) == (
        "stateStoreSave",
        1,
    ) and job.result().isEmpty()
    feed.heartbeat(at(MINUTES_PER_DAY + 120))
    job.catch_up(feed.stream())
    assert collect_sorted_tuples(
        job.result(), "hour_start", "reading_rows", "mean_value"
    ) == [(at(MINUTES_PER_DAY), 2, 2)]


def test_device_inactivity_is_reported_while_ongoing(spark, feed, tmp_path):
    job = DeviceInactivityMonitor(spark, str(tmp_path))
    feed.land("first", make_readings_df(spark, ("A", 0, 1), ("B", 1, 1), ("B", 61, 1)))
    job.catch_up(feed.stream())
    assert collect_sorted_tuples(job.result()) == [("A", at(0), None)]
    feed.land("second", make_readings_df(spark, ("A", 90, 1)))
    job.catch_up(feed.stream())
    assert collect_sorted_tuples(job.result()) == [("A", at(0), at(90))]


def test_unlabelled_reading_is_emitted_only_after_join_window_expires(
    spark, feed, tmp_path
):
    job = LabelJoin(spark, str(tmp_path))
    label_feed = Feed(spark, str(tmp_path / "labels"), to_ddl(LABELS_SCHEMA))
    feed.land("first", make_readings_df(spark, ("A", 0, 1), ("B", 0, 1)))
    label_feed.land("first", make_labels_df(spark, ("A", 0, 1, 2 * MINUTES_PER_DAY)))
    feed.heartbeat(at(3 * MINUTES_PER_DAY))
    job.catch_up(feed.stream(), label_feed.stream())
    assert collect_sorted_tuples(job.result(), "row_id", "label_id") == [(1, 1)]
    label_feed.heartbeat(at(2 * MINUTES_PER_DAY + 1))
    feed.heartbeat(at(3 * MINUTES_PER_DAY + 1))
    job.catch_up(feed.stream(), label_feed.stream())
    assert collect_sorted_tuples(job.result(), "row_id", "label_id") == [
        (1, 1),
        (2, None),
    ]


def test_labels_are_buffered_for_lagging_readings_stream_then_evicted(
    spark, feed, tmp_path
):
    job = LabelJoin(spark, str(tmp_path))
    label_feed = Feed(spark, str(tmp_path / "labels"), to_ddl(LABELS_SCHEMA))
    label_feed.land(
        "first",
        make_labels_df(
            spark, ("A", 0, 1, MINUTES_PER_DAY), ("A", 0, 0, 20 * MINUTES_PER_DAY)
        ),
    )
    feed.heartbeat(at(0))
    job.catch_up(feed.stream(), label_feed.stream())
    feed.land(
        "first", make_readings_df(spark, ("A", 0, 1), ("A", 0, 1, 10 * MINUTES_PER_DAY))
    )
    feed.heartbeat(at(12 * MINUTES_PER_DAY + 1))
    label_feed.heartbeat(at(20 * MINUTES_PER_DAY))
    job.catch_up(feed.stream(), label_feed.stream())
    assert collect_sorted_tuples(job.result(), "row_id", "label_id") == [
        (1, 1),
        (2, None),
    ]
    label_state_df = (
        spark.read.format("statestore")
        .option("joinSide", "right")
        .load(f"{tmp_path}/checkpoint")
    )
    assert collect_sorted_tuples(label_state_df.select("value.label_id").dropna()) == [
        (2,)
    ]


def test_running_service_scores_late_requests_and_drops_duplicates(spark, tmp_path):
    def make_request(request_id: int, received_minute: int) -> tuple:
        return (
            request_id,
            at(received_minute),
            '{"device_id": "A", "timestamp": "2024-01-05 00:10:00", "value": 4}',
        )

    history_df = make_readings_df(
        spark,
        ("A", 0, 0),
        ("A", 1, 0),
        ("A", 4 * MINUTES_PER_DAY - 10, 4),
        ("A", 9 * MINUTES_PER_DAY, 99),
    )
    job = ScoringService(
        spark,
        str(tmp_path),
        history_df,
        make_decision_stump(1.9, feature="deviation_from_baseline"),
    )
    request_feed = Feed(spark, str(tmp_path / "requests"), to_ddl(REQUESTS_SCHEMA))
    request_feed.land(
        "first",
        create_small_df(
            spark, [make_request(1, 30 * MINUTES_PER_DAY)], to_ddl(REQUESTS_SCHEMA)
        ),
    )
    query = job.start(request_feed.stream())
    try:
        query.processAllAvailable()
        request_feed.land(
            "second",
            create_small_df(
                spark,
                [make_request(1, 30 * MINUTES_PER_DAY), make_request(2, 0)],
                to_ddl(REQUESTS_SCHEMA),
            ),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(job.result(), "request_id", "verdict") == [
        (1, "anomaly"),
        (2, "anomaly"),
    ]
