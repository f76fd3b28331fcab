"""Exact row positions and top-fraction selection for groups of any size.

Per-shard row counts give each shard's offset within its group. Shards that fall entirely on
one side of a top-fraction cutoff therefore need no sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlens.functions.ratios import row_budget
from sensorlens.operators.shards import SHARD, Shards
from sensorlens.session import collect_to_local_df


def with_row_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    facts: DataFrame | None = None,
) -> DataFrame:
    """Add ``position``, the row's zero-based index in ``order_by`` order, and ``group_rows``, its group's size.

    ``facts`` is an optional lookup table with at most one row per key, left-joined within the same shuffle.
    """
    shards = Shards.of(df, keys, order_by)
    shards_with_ranges = _attach_shard_ranges(shards, _compute_shard_ranges(shards))
    return _compute_positions(
        shards_with_ranges if facts is None else shards_with_ranges.join(facts, "left")
    )


def top_fraction(
    df: DataFrame,
    score_col: str,
    tiebreakers: Sequence[str],
    fraction: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the ``max(1, floor(n * fraction))`` highest-scoring rows of each group.

    Adds the same columns as :func:`with_row_position`. Equal scores are ordered by ``tiebreakers``
    ascending, so the cutoff may fall between tied rows. Null and NaN scores rank last.
    """
    shards = _shard_by_score_desc(df, score_col, tiebreakers, keys)
    limit = row_budget(F.col("group_rows"), fraction)
    is_candidate = F.col("_start").isNull() | (F.col("_start") < limit)
    candidate_shards = _attach_shard_ranges(
        shards, _compute_shard_ranges(shards)
    ).where(is_candidate)
    return (
        _compute_positions(candidate_shards)
        .where(F.col("position") < limit)
        .drop("_falling")
    )


def count_in_top(
    df: DataFrame,
    is_hit: Column,
    score_col: str,
    tiebreakers: Sequence[str],
    fraction: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count ``rows`` and ``hits`` per group, and ``top_rows`` and ``top_hits`` within its :func:`top_fraction`.

    Only the shard that contains a group's cutoff is shuffled and sorted.
    """
    shards = _shard_by_score_desc(
        df.withColumn("_is_hit", is_hit), score_col, tiebreakers, keys
    )
    limit = row_budget(F.col("group_rows"), fraction)
    start = F.col("_start")
    needs_sort = start.isNull() | ((start < limit) & (limit < F.col("_end")))
    ranges_df = _compute_shard_ranges(shards, F.count_if("_is_hit").alias("_hits"))
    if shards.is_split:
        ranges_df = collect_to_local_df(ranges_df)
    partials_df = _compute_positions(
        _attach_shard_ranges(shards, ranges_df).where(needs_sort)
    ).select(
        *keys,
        F.lit(1).alias("_rows"),
        F.col("_is_hit").cast("int").alias("_hits"),
        (F.col("position") < limit).alias("_in_top"),
    )
    if shards.is_split:
        partials_df = partials_df.union(
            ranges_df.where(~needs_sort).select(*keys, "_rows", "_hits", start < limit)
        )
    sum_exprs = {
        "rows": "_rows",
        "hits": "_hits",
        "top_rows": "if(_in_top, _rows, 0)",
        "top_hits": "if(_in_top, _hits, 0)",
    }
    return partials_df.groupBy(*keys).agg(
        *(
            F.expr(f"coalesce(sum({expr}), 0)").alias(name)
            for name, expr in sum_exprs.items()
        )
    )


def _shard_by_score_desc(
    df: DataFrame, score_col: str, tiebreakers: Sequence[str], keys: Sequence[str]
) -> Shards:
    negated_score = F.coalesce(-F.col(score_col).cast("double"), F.lit(float("nan")))
    order_by = ["_falling", *(name for name in tiebreakers if name not in keys)]
    return Shards.of(df.withColumn("_falling", negated_score), keys, order_by)


def _compute_shard_ranges(shards: Shards, *extra_aggs: Column) -> DataFrame | None:
    """Compute the position range and group size for each shard of a split group.

    The window functions run over per-shard counts rather than individual rows.
    """
    if not shards.is_split:
        return None
    group_window = Window.partitionBy(*shards.keys)
    sum_cols = {
        "_end": F.sum("_rows").over(group_window.orderBy(SHARD)),
        "group_rows": F.sum("_rows").over(group_window),
    }
    counts_df = shards.summarize(F.count("*").alias("_rows"), *extra_aggs)
    return counts_df.withColumns(sum_cols).withColumn("_start", F.expr("_end - _rows"))


def _attach_shard_ranges(shards: Shards, ranges_df: DataFrame | None) -> Shards:
    """Add the shard's position range and group size to each row. Both are null for unsplit groups."""
    range_cols = ("_start", "_end", "group_rows")
    if ranges_df is None:
        return shards.transform(
            lambda df: df.withColumns(
                dict.fromkeys(range_cols, F.lit(None).cast("bigint"))
            )
        )
    return shards.attach(ranges_df.select(*shards.shard_keys, *range_cols))


def _compute_positions(shards: Shards) -> DataFrame:
    ordered_window = shards.window().orderBy(*shards.order)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position_cols = {
        "position": F.coalesce("_start", F.lit(0))
        + F.row_number().over(ordered_window)
        - 1,
        "group_rows": F.coalesce("group_rows", F.count("*").over(unbounded_window)),
    }
    return shards.transform(lambda df: df.withColumns(position_cols)).rows.drop(
        "_start", "_end"
    )
