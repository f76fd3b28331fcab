import json
from dataclasses import asdict, replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.ml import Transformer
from pyspark.sql import functions as F

from sensorlens.functions.times import time_literal
from sensorlens.plans import ingestion_sql, quality_sql
from sensorlens.plans.common_sql import IS_USABLE
from sensorlens.plans.labels import labelled_features
from sensorlens.plans.quality import quarantine_readings
from sensorlens.sources.deliveries import Deliveries
from sensorlens.sources.landed import Landed
from sensorlens.specs import VIBRATION_FEATURES, FeatureSetSpec
from sensorlens.stores.datasets import DatasetStore, UnknownDataset
from sensorlens.stores.feature_store import FeatureStore
from sensorlens.stores.merged import CurrentReadings, LabelHistory
from sensorlens.stores.table import Table
from tests.comparison import assert_same_rows, run_sql
from tests.odd_fleet import HOUR, START
from tests.rows import (
    MINUTES_PER_DAY,
    at,
    make_labels_df,
    make_readings_df,
    collect_sorted_tuples,
)
from tests.stopping import stopped_while_writing

SPEC = FeatureSetSpec.load(VIBRATION_FEATURES)
HEAT_FEATURE_CONFIG = {
    "transformer": "sensorlens.operators.transformers:RollingMeans",
    "parameters": {"means": {"heat": "temperature"}},
    "features": {"heat": "double"},
}


class Doubled(Transformer):
    def _transform(self, dataset):
        return dataset.withColumn("twice", 2 * F.col("value")).drop("value")


def test_append_is_idempotent_per_write_id_across_table_instances(spark, tmp_path):
    for _ in range(2):
        Table(spark, str(tmp_path)).append(spark.range(2), "first").append(
            spark.range(5, 6), "second"
        )
    table = Table(spark, str(tmp_path))
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (5,)]


def test_commit_files_do_not_grow_with_the_table(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for write_id in "abcdef":
        table.append(spark.range(1), write_id, {write_id: 1})
    assert len({path.stat().st_size for path in tmp_path.glob("commits/*.json")}) == 1
    assert Table(spark, str(tmp_path)).properties() == dict.fromkeys("abcdef", 1)


def test_quarantine_rerun_neither_duplicates_nor_drops_readings(
    spark, odd_data, tmp_path
):
    for _ in range(2):
        quarantined_df = quarantine_readings(spark, odd_data, str(tmp_path))
    clean_df = Table(spark, str(tmp_path / "clean_readings")).read()
    assert_same_rows(clean_df, run_sql(f"FROM readings WHERE {IS_USABLE}", odd_data))
    assert (
        clean_df.count() + quarantined_df.count()
        == Landed(spark, odd_data).readings.count()
    )


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(spark.range(1))
    with stopped_while_writing(""):
        table.replace(spark.range(9))
    assert collect_sorted_tuples(table.read()) == [(0,)]
    assert len(table.superseded()) == 1


def test_table_rejects_schema_mismatch_and_read_before_first_write(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="columns"):
        table.append(spark.range(1)).append(spark.range(1).toDF("other"))


def test_cleanup_removes_only_files_written_by_same_instance(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(1))
    (other_writer_dir,) = (tmp_path / "data").iterdir()
    table = Table(spark, str(tmp_path), tidy=True)
    for num_rows in range(5):
        table.replace(spark.range(num_rows))
    assert other_writer_dir.exists()
    assert len(list((tmp_path / "data").iterdir())) == 3


def test_split_partition_can_be_read_independently(spark, odd_data, tmp_path):
    labelled_features(spark, odd_data, str(tmp_path))
    holdout_df = Table(spark, str(tmp_path / "labelled_features")).read({"test"})
    assert collect_sorted_tuples(holdout_df.select("split").distinct()) == [("test",)]


def test_published_versions_are_immutable_across_interrupted_and_repeated_runs(
    spark, odd_data, tmp_path
):
    deliveries = Landed(spark, odd_data).deliveries
    store = DatasetStore(spark, str(tmp_path))
    store.publish(
        Deliveries.from_table(
            deliveries.where(F.col("received_at") < time_literal(START + 6 * HOUR))
        )
    )
    initial_versions = collect_sorted_tuples(store.register())
    v1_labels = collect_sorted_tuples(store.read("often", 1, "labels"))
    with stopped_while_writing("register"):
        store.publish(Deliveries.from_table(deliveries))
    assert collect_sorted_tuples(store.register()) == initial_versions

    store.publish(Deliveries.from_table(deliveries))
    all_versions = collect_sorted_tuples(store.register())
    store.publish(Deliveries.from_table(deliveries))
    assert collect_sorted_tuples(store.register()) == all_versions and set(
        initial_versions
    ) < set(all_versions)
    assert_same_rows(
        store.register().drop("location"),
        run_sql(ingestion_sql.DATASET_REGISTER, odd_data),
    )
    assert collect_sorted_tuples(store.read("often", 1, "labels")) == v1_labels
    assert store.read_all("readings").count() == sum(
        row[4] for row in all_versions if row[2] == "readings"
    )
    with pytest.raises(UnknownDataset, match="never"):
        store.read("never", 1, "readings")
    with pytest.raises(UnknownDataset, match="version 999"):
        store.read(None, 999, "readings")
    assert {
        Path(path).parent.name
        for path in store.read("often", 2, "readings").inputFiles()
    } == {"version=2"}
    rejections_sql = f"SELECT delivery_id, failed_rule FROM ({ingestion_sql.GATE_VERDICTS}) WHERE NOT passed"
    assert_same_rows(
        store.rejections().select("delivery_id", "failed_rule"),
        run_sql(rejections_sql, odd_data),
    )


def test_backfill_overwrites_only_partitions_in_date_range(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    store.materialize(
        SPEC,
        make_readings_df(spark, *(("A", day * MINUTES_PER_DAY, 1) for day in range(4))),
    )
    untouched_files = {
        path
        for path in store.read(SPEC.name, 1).inputFiles()
        if Path(path).parent.name[-2:] in ("01", "04")
    }
    corrected_df = make_readings_df(spark, ("A", 0, 3), ("A", MINUTES_PER_DAY, 5))
    for _ in range(2):
        store.backfill(SPEC, corrected_df, date(2024, 1, 2), date(2024, 1, 4))
        stored_rows = collect_sorted_tuples(
            store.read(SPEC.name, 1), "row_id", "rms_value", "deviation_from_baseline"
        )
        assert stored_rows == [(1, 1, 0), (2, 5, 1), (4, 1, 0)]
    assert len(untouched_files) == 2 and untouched_files < set(
        store.read(SPEC.name, 1).inputFiles()
    )


def test_refresh_upserts_rows_affected_by_late_reading_and_is_resumable(
    spark, tmp_path
):
    late_reading = ("A", MINUTES_PER_DAY - 10, 7, 3 * MINUTES_PER_DAY)
    readings = make_readings_df(
        spark,
        ("A", 0, 1),
        ("A", MINUTES_PER_DAY - 70, 2),
        ("A", MINUTES_PER_DAY, 3),
        ("B", MINUTES_PER_DAY, 4),
        late_reading,
    )
    store = FeatureStore(spark, str(tmp_path))
    store.materialize(SPEC, readings, until=at(2 * MINUTES_PER_DAY))
    with stopped_while_writing("v1"):
        store.refresh(SPEC, readings)
    assert store.processed(SPEC.name, 1) == {"2024-01-01": 2, "2024-01-02": 2}
    assert (
        collect_sorted_tuples(store.read_with_changes(SPEC.name, 1), "merge_action")
        == [("kept",)] * 4
    )
    for _ in range(2):
        store.refresh(SPEC, readings)
        actions = [
            action
            for _, action in collect_sorted_tuples(
                store.read_with_changes(SPEC.name, 1), "row_id", "merge_action"
            )
        ]
        assert actions == ["kept", "kept", "updated", "kept", "inserted"]
    assert_same_rows(store.read(SPEC.name, 1), SPEC.compute(readings))


def test_refresh_detects_new_rows_at_or_before_latest_arrival_time(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    readings = make_readings_df(
        spark, ("A", 0, 1), ("A", MINUTES_PER_DAY, 2), first_id=5
    )
    store.refresh(SPEC, readings)
    for row_id, arrival_minute in ((9, MINUTES_PER_DAY), (1, MINUTES_PER_DAY), (2, 3)):
        readings = readings.union(
            make_readings_df(
                spark, ("A", row_id, row_id, arrival_minute), first_id=row_id
            )
        )
        if row_id == 2:
            store.backfill(SPEC, readings, date(2024, 1, 1), date(2024, 1, 2))
        store.refresh(SPEC, readings)
        assert_same_rows(store.read(SPEC.name, 1), SPEC.compute(readings))


def test_late_reading_rewrites_only_affected_date_partitions(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path))
    rows = [
        *(("A", day * MINUTES_PER_DAY, 1) for day in range(5)),
        ("B", 3 * MINUTES_PER_DAY, 1),
    ]
    store.refresh(SPEC, make_readings_df(spark, *rows))
    files_before = set(store.read(SPEC.name, 1).inputFiles())
    store.refresh(
        SPEC, make_readings_df(spark, *rows, ("B", 5, 2, 9 * MINUTES_PER_DAY))
    )
    assert {
        Path(path).parent.name[-2:]
        for path in files_before - set(store.read(SPEC.name, 1).inputFiles())
    } == {"01", "04"}


def test_merge_processes_out_of_order_rows_exactly_once(spark, tmp_path):
    current_readings = CurrentReadings(spark, f"{tmp_path}/readings")
    label_history = LabelHistory(spark, f"{tmp_path}/labels")
    source_df = make_readings_df(spark, ("A", 0, 1, 9), first_id=5)
    for row_id, row in ((1, ("B", 0, 1, 9)), (7, ("C", 0, 1, 9)), (8, ("A", 0, 2, 3))):
        current_readings.catch_up(source_df)
        source_df = source_df.union(make_readings_df(spark, row, first_id=row_id))
    assert collect_sorted_tuples(
        current_readings.catch_up(source_df), "device_id", "row_id", "merged_rows"
    ) == [
        ("A", 5, 2),
        ("B", 1, 1),
        ("C", 7, 1),
    ]
    label_history.merge(make_labels_df(spark, ("A", 0, 0, 10), ("A", 0, 0, 30)))
    label_history.merge(make_labels_df(spark, ("A", 0, 1, 20), first_id=3))
    assert collect_sorted_tuples(
        label_history.table.read(), "revision", "label_id"
    ) == [(1, 1), (2, 3), (3, 2)]


def test_feature_store_supports_custom_spec_and_transformer(spark, tmp_path):
    spec_path = tmp_path / "doubled.json"
    spec_path.write_text(
        json.dumps(
            asdict(SPEC)
            | {"transformer": f"{__name__}:Doubled", "features": {"twice": "double"}}
        )
    )
    spec = FeatureSetSpec.load(str(spec_path))
    store = FeatureStore(spark, str(tmp_path))
    for _ in range(2):
        store.materialize(
            spec, make_readings_df(spark, ("A", 0, 1), ("A", MINUTES_PER_DAY, 2))
        )
    store.backfill(
        spec,
        make_readings_df(spark, ("A", 0, 5), ("A", MINUTES_PER_DAY, 6)),
        date(2024, 1, 2),
        date(2024, 1, 3),
    )
    assert collect_sorted_tuples(store.read(spec.name, 1), "twice") == [(2,), (12,)]


@pytest.mark.parametrize(
    ("kind", "source", "sql"),
    [
        pytest.param(
            CurrentReadings, "readings", quality_sql.UPSERT_READINGS, id="readings"
        ),
        pytest.param(
            LabelHistory,
            "anomaly_labels",
            quality_sql.MERGE_LABEL_REVISIONS,
            id="labels",
        ),
    ],
)
def test_merge_is_atomic_idempotent_and_independent_of_batching(
    spark, odd_data, tmp_path, kind, source, sql
):
    source_df = Landed(spark, odd_data).table(source)
    target = kind(spark, str(tmp_path))
    first_batch = source_df.orderBy("received_at", kind.id_column).limit(300)
    target.merge(first_batch)
    rows_before = collect_sorted_tuples(target.table.read())
    target.merge(first_batch)
    with stopped_while_writing(""):
        target.merge(source_df)
    assert collect_sorted_tuples(target.table.read()) == rows_before
    assert_same_rows(
        kind(spark, str(tmp_path)).catch_up(source_df, loads=4), run_sql(sql, odd_data)
    )


def test_label_history_supports_point_in_time_reads(spark, tmp_path):
    label_history = LabelHistory(spark, str(tmp_path))
    label_history.merge(
        make_labels_df(spark, ("A", 0, 0, 10), ("A", 0, 0, 20), ("A", 0, 1, 30))
    )
    assert [
        collect_sorted_tuples(label_history.as_known_at(at(minute)), "label_id")
        for minute in (9, 29, 30)
    ] == [[], [(1,)], [(3,)]]
