import random
from datetime import timedelta

import numpy as np
import pytest

from sensorlens.cli import JOBS, main
from sensorlens.operators.series import Windowed
from sensorlens.workspace import Workspace
from tests.odd_fleet import generate_csv_pair
from tests.rows import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("spark")

SQRT_TRANSFORMER = Windowed(np.sqrt, timedelta(0))


@pytest.fixture
def files(tmp_path) -> list[str]:
    for name, text in zip(
        ("readings.csv", "labels.csv"), generate_csv_pair(random.Random(1))
    ):
        (tmp_path / name).write_text(text)
    return [
        "--readings",
        str(tmp_path / "readings.csv"),
        "--anomaly-labels",
        str(tmp_path / "labels.csv"),
    ]


def test_every_job_has_help(capsys):
    for args in ([], *([name] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            main([*args, "--help"])
        assert "usage: sensorlens" in capsys.readouterr().out


def test_gates_exit_with_code_one_on_contract_violation(files, odd_data, caplog):
    assert main(["gate_files", *files, "--row-band", "60", "60"]) == 0
    assert "60 readings and 60 labels" in caplog.text
    assert main(["gate_files", *files]) == 1
    assert "60 readings, expected 8000 to 9500" in caplog.text
    assert main(["contract_gate", "--data", odd_data]) == 1


def test_train_from_files_with_explicit_device_splits(spark, tmp_path):
    """The timestamps fall in the DST gap of the session time zone."""
    rows = [
        (f"09.03.2025 02:{minute:02d}", device, int(minute >= 57))
        for device in "ABC"
        for minute in range(60)
    ]
    readings = [
        "timestamp,device_id,value,sensor_type",
        *(f"{time},{device},{is_anomaly},v" for time, device, is_anomaly in rows),
    ]
    labels = [
        "timestamp,device_id,is_anomaly",
        *(
            f"2025-03-09{time[10:]}:00,{device},{is_anomaly}"
            for time, device, is_anomaly in rows
        ),
    ]
    train_args = ["train_from_files", "--out", str(tmp_path), "--rounds", "2"]
    workspace = Workspace(spark, {}, str(tmp_path))
    for name, lines in (("readings", readings), ("anomaly-labels", labels)):
        (tmp_path / f"{name}.csv").write_text("\n".join(lines))
        train_args += [f"--{name}", str(tmp_path / f"{name}.csv")]
    train_args += [
        "--min-leaf-rows",
        "1",
        "--train-devices",
        "A",
        "absent",
        "--test-devices",
        "B",
    ]
    format_args = [
        "--time-formats",
        "yyyy/MM/dd",
        "dd.MM.yyyy HH:mm",
        "MM.dd.yyyy HH:mm",
    ]
    assert (
        main(train_args) == main([*train_args, "A", *format_args]) == 2
        and workspace.registry.catalog() == {}
    )
    assert main([*train_args, *format_args, "--save", str(tmp_path / "devices")]) == 0
    devices_df = spark.read.parquet(str(tmp_path / "devices")).selectExpr(
        "*", "string(last_time) AS last"
    )
    assert collect_sorted_tuples(
        devices_df, "device_id", "split", "row_count", "anomalies", "last", "caught"
    ) == [
        ("A", "train", 60, 3, "2025-03-09 02:59:00", None),
        ("B", "test", 60, 3, "2025-03-09 02:59:00", 3),
        ("absent", "train", 0, 0, None, None),
    ]
    assert (
        workspace.registry.catalog() == {"bearing_risk": [1]}
        and workspace.output("run_devices").read().count() == 3
    )
    assert (
        workspace.run_log.table.read()
        .first()
        .parameters["readings"]
        .endswith("readings.csv")
    )


def test_promotion_gate_exit_code_for_single_model(medium_data):
    expected_codes = {"bearing_risk_rebuilt": 0, "bearing_risk_level": 1, "absent": 2}
    assert {
        name: main(["promotion_gate", "--data", medium_data, "--model", name])
        for name in expected_codes
    } == expected_codes


def test_only_valid_files_are_published(spark, files, tmp_path):
    output_dir = str(tmp_path / "out")
    publish_args = [
        "publish_files",
        *files,
        "--out",
        output_dir,
        "--dataset",
        "bench 1",
        "--delivery-id",
    ]
    assert main([*publish_args, "1"]) == 1
    assert [path.name for path in tmp_path.glob("out/*/*")] == ["rejections"]
    assert main([*publish_args, "2", "--row-band", "1", "99"]) == 0
    assert (
        Workspace(spark, {}, output_dir).datasets.read("bench 1", 1, "readings").count()
        == 60
    )


def test_job_output_can_be_used_as_downstream_input(spark, small_data, tmp_path):
    assert (
        main(["control_chart_labels", "--data", small_data, "--out", str(tmp_path)])
        == 0
    )
    label_args = ["--anomaly-labels", str(tmp_path / "control_chart_labels")]
    assert (
        main(
            [
                "label_agreement",
                "--data",
                small_data,
                *label_args,
                "--save",
                str(tmp_path / "audit"),
            ]
        )
        == 0
    )
    audit_totals = (
        spark.read.parquet(str(tmp_path / "audit"))
        .groupBy()
        .sum("both_rows", "chart_only", "label_only")
        .first()
    )
    assert audit_totals[0] > 0 and audit_totals[1:] == (0, 0)


@pytest.mark.parametrize("job", ["ingest_readings_files", "ingest_labels_files"])
def test_file_ingestion(spark, files, tmp_path, job):
    assert main([job, *files, "--save", str(tmp_path / "typed")]) == 0
    assert spark.read.parquet(str(tmp_path / "typed")).dropna().count() == 60
