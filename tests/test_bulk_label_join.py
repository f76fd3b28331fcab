"""Tests for the label join's large-batch code path, using small inputs."""

import pytest

from sensorlens.plans import streams_sql
from sensorlens.schema import LABELS_SCHEMA, READINGS_SCHEMA, to_ddl
from sensorlens.sources.landed import Landed
from sensorlens.streaming.feeds import Feed, replay
from sensorlens.streaming.label_join import MAX_STATE_STORE_BATCH, LabelJoin
from tests.comparison import assert_same_rows, run_sql
from tests.rows import (
    MINUTES_PER_DAY,
    at,
    make_labels_df,
    make_readings_df,
    collect_sorted_tuples,
)
from tests.stopping import stopped_while_writing


@pytest.mark.parametrize("table, lanes", [("output", 1), ("waiting", 3)])
def test_join_resumes_after_failure_without_using_state_store(
    spark, odd_data, tmp_path, table, lanes
):
    landing_zone = Landed(spark, odd_data)
    job = LabelJoin(spark, str(tmp_path), lanes=lanes)
    job.expect(MAX_STATE_STORE_BATCH + 1)
    with stopped_while_writing(table, nth=2):
        replay(job, [landing_zone.readings, landing_zone.labels], batches=4)
    resumed_df = replay(
        LabelJoin(spark, str(tmp_path), lanes=lanes),
        [landing_zone.readings, landing_zone.labels],
        batches=2,
    )
    assert_same_rows(resumed_df, run_sql(streams_sql.STREAM_LABEL_JOIN, odd_data))
    assert not (tmp_path / "checkpoint" / "state").exists()


def test_rows_are_buffered_for_slower_stream_then_evicted(spark, tmp_path):
    readings_feed = Feed(spark, f"{tmp_path}/readings", to_ddl(READINGS_SCHEMA))
    job = LabelJoin(spark, str(tmp_path))
    labels_feed = Feed(spark, f"{tmp_path}/labels", to_ddl(LABELS_SCHEMA))
    job.expect(MAX_STATE_STORE_BATCH + 1)
    readings_feed.land(
        "first",
        make_readings_df(
            spark, *((device, 0, 1, 2 * MINUTES_PER_DAY) for device in "ABC")
        ),
    )
    readings_feed.heartbeat(at(30 * MINUTES_PER_DAY))

    def process_label_batch(first_id: int, *rows: tuple) -> list[tuple]:
        labels_feed.land_next(make_labels_df(spark, *rows, first_id=first_id))
        job.catch_up(readings_feed.stream(), labels_feed.stream())
        return collect_sorted_tuples(job.result(), "row_id", "label_id")

    assert process_label_batch(
        1, ("A", 0, 1, 0), ("other", 0, 1, 4 * MINUTES_PER_DAY)
    ) == [(1, 1)]
    assert process_label_batch(
        3, ("B", 0, 1, 4 * MINUTES_PER_DAY), ("C", 0, 1, 4 * MINUTES_PER_DAY + 1)
    ) == [(1, 1), (2, 3), (3, None)]
    assert process_label_batch(5, ("A", 0, 1, 20 * MINUTES_PER_DAY)) == [
        (1, 1),
        (2, 3),
        (3, None),
    ]
    assert collect_sorted_tuples(job.state("waiting").read(), "row_id", "label_id") == [
        (None, 5)
    ]
