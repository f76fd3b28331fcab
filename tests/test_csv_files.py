"""Tests for CSV parsing and file sources. The malformed inputs are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from sensorlens.functions.parsing import (
    split_csv_line,
    csv_unquote,
    parse_number,
    parse_time,
)
from sensorlens.schema import READING_COLUMNS
from sensorlens.session import materialize, create_small_df
from sensorlens.sources.csv_files import CsvFiles
from sensorlens.sources.landed import Landed, MissingColumns
from tests.comparison import assert_same_rows
from tests.rows import collect_sorted_tuples
from tests.settings import sql_settings
from tests.test_plan_shapes import get_executed_plan


def parse_strings(spark, parser, texts) -> dict:
    return dict(
        create_small_df(spark, zip(texts), "text string")
        .select("text", parser(F.col("text")))
        .collect()
    )


def test_parse_time(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.000001": datetime(2025, 3, 9, 2, 30, 0, 1),
    }
    invalid_inputs = [
        "2025-02-29",
        "0000-01-01",
        "2025-3-9",
        " 2025-03-09",
        "2025-03-09\n",
        "2025-03-09 24:00:00",
        "now",
    ]
    invalid_inputs += [
        "2025-03-09 10:00",
        "2025-03-09 10:00:60",
        "2025-03-09T10:00:00Z",
        "2025-03-09 10:00:00.1234567",
    ]
    assert parse_strings(
        spark, parse_time, [*valid_cases, *invalid_inputs]
    ) == valid_cases | dict.fromkeys(invalid_inputs)


def test_parse_number(spark):
    valid_cases = {
        "0": 0,
        "-1.5": -1.5,
        "1E-2": 0.01,
        ".5": 0.5,
        "2.": 2,
        "inf": math.inf,
        "-inf": -math.inf,
    }
    invalid_inputs = [
        "",
        "NaN",
        "Infinity",
        " 1",
        "1\n",
        "1d",
        "0x10",
        "1_000",
        "0,5",
        ".",
        "e5",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    assert parse_strings(
        spark, parse_number, [*valid_cases, *invalid_inputs]
    ) == valid_cases | dict.fromkeys(invalid_inputs)


def test_splits_and_unquotes_csv_fields(spark):
    expected = {
        "a, b ,": ["a", " b ", None],
        ',"",","': [None, None, ","],
        '"say ""hi"", then go",x': ['say "hi", then go', "x"],
        '5" pipe,"cut': ['5" pipe', '"cut'],
        f'"{"long," * 50_000}",z': ["long," * 50_000, "z"],
    }
    assert (
        parse_strings(
            spark, lambda line: F.transform(split_csv_line(line), csv_unquote), expected
        )
        == expected
    )


def test_from_path_matches_from_column(spark, tiny_shards, odd_data, tmp_path):
    deliveries_df = Landed(spark, odd_data).deliveries.where("readings_csv != ''")
    for row in deliveries_df.collect():
        (tmp_path / f"{row.delivery_id}.csv").write_bytes(row.readings_csv.encode())
    with sql_settings(
        spark, {"files.maxPartitionBytes": 1000, "files.maxPartitionNum": 8}
    ):
        lines_df = CsvFiles.from_path(spark, str(tmp_path), READING_COLUMNS).lines
    lines_with_id_df = lines_df.select(
        F.regexp_extract("file", r"/(-?\d+)\.csv$", 1)
        .cast("bigint")
        .alias("delivery_id"),
        "*",
    )
    assert_same_rows(
        lines_with_id_df.drop("file"),
        CsvFiles.from_column(
            deliveries_df, "delivery_id", "readings_csv", READING_COLUMNS
        ).lines,
    )


def test_landing_zone_reads_raw_files_as_tables(spark, tmp_path):
    files = {
        "readings.csv": "value,device_id,sensor_type,timestamp\n0.5,A,v,2024-01-02\n\nNaN,B,v,2024-01-01\n",
        "devices.csv": "bearing_no,device_id,rig_id\n4,A,\n",
        "endpoint_requests.jsonl": "{}\nnot json\n",
        "anomaly_labels.csv": "timestamp,device_id\n2024-01-01,A\n",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    landing_zone = Landed(
        spark, {name.partition(".")[0]: str(tmp_path / name) for name in files}
    )
    assert collect_sorted_tuples(
        landing_zone.readings, "row_id", "device_id", "value"
    ) == [(1, "A", 0.5), (2, "B", None)]
    assert collect_sorted_tuples(landing_zone.devices) == [("A", None, 4)]
    assert collect_sorted_tuples(landing_zone.requests, "request_id", "body") == [
        (1, "{}"),
        (2, "not json"),
    ]
    with pytest.raises(MissingColumns, match="is_anomaly"):
        landing_zone.table("anomaly_labels")


def test_row_ids_are_sequential_across_splits_and_files_without_row_number(
    spark, any_shards, tmp_path, monkeypatch
):
    plans, input_dir = [], tmp_path / "readings.csv"
    for module in ("text_files", "landed"):
        monkeypatch.setattr(
            f"sensorlens.sources.{module}.materialize",
            lambda df: plans.append(get_executed_plan(df)) or materialize(df),
        )
    input_dir.mkdir()
    for name, values in {"a": range(1, 201), "b": (), "c": range(201, 301)}.items():
        lines = "".join(
            f"2024-01-01,A,v,{value}\r\n" + "\n" * (value % 3) for value in values
        )
        (input_dir / f"{name}.csv").write_bytes(
            f"timestamp,device_id,sensor_type,value\n{lines}".encode()
        )
    with sql_settings(
        spark, {"files.maxPartitionBytes": 500, "files.maxPartitionNum": 3}
    ):
        readings_df = Landed(spark, {"readings": str(input_dir)}).readings
    assert collect_sorted_tuples(readings_df, "row_id", "value") == [
        (row_id, row_id) for row_id in range(1, 301)
    ]
    assert plans and not any("row_number" in plan for plan in plans)
