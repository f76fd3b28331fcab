"""Test ordered streams when devices are bucketed into shared state keys (shelves), as in large batches."""

import json
from collections import Counter

import pytest

from sensorlens.plans import streams_sql
from sensorlens.schema import READING_ID
from sensorlens.session import create_small_df
from sensorlens.sources.landed import Landed
from sensorlens.streaming import reorder
from sensorlens.streaming.feeds import replay
from sensorlens.streaming.ordered import ControlChartStream, FeatureStream
from tests.comparison import assert_same_rows, run_sql
from tests.rows import make_readings_df


def test_state_store_uses_far_fewer_keys_than_devices(spark, tmp_path):
    series = [*((30 * i, i % 2) for i in range(40)), (1200, 9)]
    readings = make_readings_df(
        spark,
        *(
            (f"d{n}", minute, 10 * n + value)
            for minute, value in series
            for n in range(500)
        ),
    )
    job = ControlChartStream(spark, str(tmp_path))
    job.expect(100_000)
    assert_same_rows(
        replay(job, [readings]).select(*READING_ID),
        readings.where("value % 10 = 9").select(*READING_ID),
    )
    assert spark.read.format("statestore").load(f"{tmp_path}/checkpoint").count() <= 64


def test_features_are_independent_of_state_bucket_assignment(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr("sensorlens.streaming.reorder._MIN_SHELVES", 2)
    job = FeatureStream(spark, str(tmp_path))
    job.expect(30_000)
    assert_same_rows(
        replay(job, [Landed(spark, odd_data).readings]),
        run_sql(streams_sql.STREAM_FEATURES, odd_data),
    )


@pytest.mark.parametrize("rows_per_pool, pools", [(1200, 1), (500, 3)])
def test_pack_emits_messages_per_bucket_not_per_device(
    spark, monkeypatch, rows_per_pool, pools
):
    monkeypatch.setattr(reorder, "_ROWS_PER_POOL", rows_per_pool)
    readings = make_readings_df(
        spark, *((f"d{n}", minute, n) for minute in range(4) for n in range(300))
    )
    arrow_table = (
        readings.selectExpr(
            "*", "0L AS closes", "pmod(xxhash64(device_id), 3) AS shelf"
        )
        .toArrow()
        .combine_chunks()
    )
    schemas = (
        df.toArrow().schema
        for df in (readings, create_small_df(spark, [], reorder._MESSAGES))
    )
    buffer = reorder._ReorderBuffer(1, 1, 1, *schemas, released=None)
    messages = [
        message
        for batch in buffer.pack(arrow_table.to_batches(100))
        for message in batch.to_pylist()
    ]
    totals_messages = [message for message in messages if message["device_id"]]
    counts_by_device = Counter()
    bucket_by_device = dict(
        zip(arrow_table["device_id"].to_pylist(), arrow_table["shelf"].to_pylist())
    )
    for message in totals_messages:
        for device, stats in zip(
            json.loads(message["devices"]),
            reorder._decode_totals([message["payload"]]),
            strict=True,
        ):
            assert bucket_by_device[device] == bucket_by_device[
                message["device_id"]
            ] and stats[reorder._MEAN] == int(device[1:])
            counts_by_device[device] += stats[reorder._COUNT]
    assert len(totals_messages) == 3 * pools and counts_by_device == dict.fromkeys(
        bucket_by_device, 4
    )
