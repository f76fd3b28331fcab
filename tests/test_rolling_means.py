from statistics import fmean

import pytest
from pyspark.sql import functions as F

from sensorlens.operators import transformers
from sensorlens.operators.transformers import RollingMeans
from sensorlens.session import materialize
from tests.rows import make_readings_df, collect_sorted_tuples


def test_rolling_means_use_single_pass_and_ignore_nulls_per_column(
    spark, any_shards, monkeypatch
):
    materialize_calls = []
    monkeypatch.setattr(
        transformers,
        "materialize",
        lambda df: materialize_calls.append(df) or materialize(df),
    )
    readings = make_readings_df(spark, *(("A", 4 * i, i) for i in range(60)))
    readings = readings.withColumn("heat", F.expr("if(value % 20 > 16, -value, NULL)"))
    means = collect_sorted_tuples(
        RollingMeans(means={"mean_heat": "heat", "level": "value"}).transform(readings)
    )
    for window_end, (*_, mean_heat, level) in zip(range(60), means, strict=True):
        window = range(max(0, window_end - 15), window_end + 1)
        heat_values = [-i for i in window if i % 20 > 16]
        assert (mean_heat, level) == pytest.approx(
            (fmean(heat_values) if heat_values else None, fmean(window))
        )
    assert len(materialize_calls) == 1
