"""Test streaming state partitioning for large batches, using small inputs."""

from sensorlens.operators.features import model_features
from sensorlens.session import ROWS_PER_TASK_SETTING
from sensorlens.streaming.feeds import replay
from sensorlens.streaming.ordered import FeatureStream
from tests.comparison import assert_same_rows
from tests.rows import make_readings_df


def test_state_partition_count_scales_with_batch_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "40")
    readings = make_readings_df(
        session, *(("AB"[i % 2], 3 * i, i % 7) for i in range(220))
    )
    streamed_df = replay(FeatureStream(session, str(tmp_path)), [readings], batches=2)
    assert_same_rows(streamed_df, model_features(readings).select(*streamed_df.columns))
    assert (
        spark.read.format("state-metadata")
        .load(f"{tmp_path}/checkpoint")
        .first()
        .numPartitions
        == 11
    )
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
