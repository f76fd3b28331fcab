import random
from itertools import accumulate
from statistics import pvariance

import pytest
from pyspark.sql import functions as F

from sensorlens.functions.ratios import row_budget
from sensorlens.operators import running, shards
from sensorlens.operators.asof import as_of_join
from sensorlens.operators.ranking import count_in_top, with_row_position, top_fraction
from sensorlens.operators.shards import Shards, salted_join
from sensorlens.session import create_small_df
from tests.rows import at, make_readings_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Return (id, key, score, is_hit) tuples with two skewed keys (one of them null) and many tied scores."""
    rng = random.Random(3)
    keys = ["heavy"] * 8 + [None] * 4 + ["a", "b", "c"]
    return [
        (
            i,
            rng.choice(keys) if i else "alone",
            rng.randrange(6) / 2,
            rng.random() < 0.3,
        )
        for i in range(400)
    ]


@pytest.fixture
def frame(spark, records):
    return create_small_df(
        spark, records, "id bigint, key string, score double, is_hit boolean"
    )


def test_only_skewed_keys_are_split_across_shards(spark):
    skewed_df = spark.range(1_500_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS key"
    )
    shard_sizes = (
        Shards.of(skewed_df, ["key"], ["id"]).frame.groupBy("key", shards.SHARD).count()
    )
    assert shard_sizes.agg(F.sum("count")).first()[0] == 1_500_000
    assert shard_sizes.agg(F.max("count")).first()[0] < 2 * shards.MIN_SHARD_ROWS
    assert collect_sorted_tuples(
        shard_sizes.where(F.col(shards.SHARD) > 0).select("key").distinct()
    ) == [(-1,)]


def test_shard_boundary_count_is_capped(spark, tiny_shards, monkeypatch):
    monkeypatch.setattr(shards, "MAX_SHARDS", 10)
    sharded = Shards.of(
        spark.range(50_000).withColumn("key", F.col("id") % 2), ["key"], ["id"]
    )
    assert 0 < sum(len(boundaries) for _, boundaries in sharded.cuts.collect()) < 10


def test_running_aggregates(any_shards, frame, records):
    score = F.col("score")
    sharded = Shards.of(frame, ["key"], ["id"])
    aggregated = running.with_running_aggregates(
        sharded, total=running.total(score), spread=running.running_moments(score)
    )
    aggregated = running.before(
        aggregated,
        highest=running.running_max(score),
        last_hit=running.latest(F.expr("if(is_hit, id, NULL)")),
    )
    rows_by_id = {
        row.id: row
        for row in running.after(
            aggregated, next_id=running.running_min(F.col("id"))
        ).rows.collect()
    }
    for key in {record[1] for record in records}:
        ids, _, scores, hits = zip(*(record for record in records if record[1] == key))
        assert [rows_by_id[i].total for i in ids] == list(accumulate(scores))
        assert [rows_by_id[i].highest for i in ids] == [
            None,
            *accumulate(scores[:-1], max),
        ]
        assert [rows_by_id[i].next_id for i in ids] == [*ids[1:], None]
        for position, i in enumerate(ids):
            assert rows_by_id[i].last_hit == max(
                (j for j, hit in zip(ids[:position], hits) if hit), default=None
            )
            assert rows_by_id[i].spread.variance == pytest.approx(
                pvariance(scores[: position + 1])
            )


def test_row_positions_and_group_sizes(any_shards, frame, records):
    ids_by_key = {
        key: [i for i, other_key, *_ in records if other_key == key]
        for _, key, *_ in records
    }
    expected = [
        (i, ids_by_key[key].index(i), len(ids_by_key[key])) for i, key, *_ in records
    ]
    assert (
        collect_sorted_tuples(
            with_row_position(frame, ["key"], ["id"]), "id", "position", "group_rows"
        )
        == expected
    )


@pytest.mark.parametrize("percent", [0, 10, 29, 100])
def test_top_fraction_breaks_ties_at_cutoff(any_shards, frame, records, percent):
    top_records = sorted(records, key=lambda record: (-record[2], record[0]))[
        : max(1, 4 * percent)
    ]
    ranked_df = top_fraction(frame, "score", ["id"], percent / 100)
    assert collect_sorted_tuples(ranked_df, "position", "id") == [
        (position, record[0]) for position, record in enumerate(top_records)
    ]
    expected_counts = (
        400,
        sum(record[3] for record in records),
        len(top_records),
        sum(record[3] for record in top_records),
    )
    assert collect_sorted_tuples(
        count_in_top(frame, F.col("is_hit"), "score", ["id"], percent / 100)
    ) == [expected_counts]


def test_null_and_nan_scores_rank_last(spark):
    scored_df = create_small_df(
        spark, [(1, None), (2, float("nan")), (3, -5.0)], "id int, score double"
    )
    assert collect_sorted_tuples(
        top_fraction(scored_df, "score", ["id"], 1.0), "position", "id"
    ) == [(0, 3), (1, 1), (2, 2)]


def test_row_budget_is_exact_and_validates_fraction(spark):
    assert collect_sorted_tuples(
        spark.range(1).select(row_budget(F.lit(100), 0.29).alias("rows"))
    ) == [(29,)]
    with pytest.raises(ValueError, match="between 0 and 1"):
        row_budget(F.lit(100), 10)


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_salted_join_matches_unsalted_join(spark, tiny_shards, frame, how):
    right_df = create_small_df(
        spark,
        [("heavy", 1), ("heavy", 2), ("a", 3), (None, 4), ("z", 5)],
        "key string, fact int",
    )
    expected_df = frame.join(right_df, "key", how)
    assert collect_sorted_tuples(
        salted_join(frame, right_df, ["key"], "id", how), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


def test_as_of_join_matches_latest_row_and_breaks_ties_by_highest_id(spark):
    readings = make_readings_df(
        spark, ("A", 10, 1), ("A", 20, 2), ("A", 20, 3), ("B", 0, 4)
    )
    request_rows = [
        (1, "A", at(9)),
        (2, "A", at(10)),
        (3, "A", at(20)),
        (4, "A", at(9999)),
        (5, "A", None),
        (6, None, at(20)),
    ]
    requests = create_small_df(
        spark, request_rows, "id bigint, device_id string, timestamp timestamp_ntz"
    )
    matches = collect_sorted_tuples(
        as_of_join(requests, "id", readings), "id", "match.row_id"
    )
    assert matches == [(1, None), (2, 1), (3, 3), (4, 3), (5, None), (6, None)]
