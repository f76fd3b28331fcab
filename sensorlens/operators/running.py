"""Running aggregates over ordered groups of any size.

Each shard uses a regular window function. For split groups, a one-row partial aggregate of each shard
is carried over to the shards that follow it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sensorlens.functions.moments import Moments, merge_over
from sensorlens.operators.shards import SHARD, Shards


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate that can be carried across shard boundaries.

    ``over_rows`` evaluates it over a window within a shard. ``of_shard`` computes a shard's partial
    aggregate, given each row's sort key. ``over_shards`` accumulates a named column of partial aggregates
    over a window of shards, and ``combine`` merges that carried-over column with the shard-local result.
    """

    over_rows: Callable[[WindowSpec], Column]
    of_shard: Callable[[Column], Column]
    over_shards: Callable[[DataFrame, str, WindowSpec], DataFrame]
    combine: Callable[[str, str], Column]


def total(value: Column) -> RunningAggregate:
    """Return a running sum, which is 0 for an empty window."""
    return RunningAggregate(
        over_rows=lambda window: F.coalesce(F.sum(value).over(window), F.lit(0)),
        of_shard=lambda sort_key: F.sum(value),
        over_shards=lambda df, name, window: df.withColumn(
            name, F.sum(name).over(window)
        ),
        combine=lambda carry_col, local_col: F.coalesce(carry_col, F.lit(0))
        + F.col(local_col),
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(
        over_rows=lambda window: F.max(value).over(window),
        of_shard=lambda sort_key: F.max(value),
        over_shards=lambda df, name, window: df.withColumn(
            name, F.max(name).over(window)
        ),
        combine=F.greatest,
    )


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(
        over_rows=lambda window: F.min(value).over(window),
        of_shard=lambda sort_key: F.min(value),
        over_shards=lambda df, name, window: df.withColumn(
            name, F.min(name).over(window)
        ),
        combine=F.least,
    )


def latest(value: Column) -> RunningAggregate:
    """Return an aggregate for the last non-null value. Forward only, so it cannot be used with :func:`after`."""
    return RunningAggregate(
        over_rows=lambda window: F.last(value, True).over(window),
        of_shard=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        over_shards=lambda df, name, window: df.withColumn(
            name, F.last(name, True).over(window)
        ),
        combine=lambda carry_col, local_col: F.coalesce(local_col, carry_col),
    )


def running_moments(value: Column) -> RunningAggregate:
    """Return running :class:`~sensorlens.functions.moments.Moments`, packed into a struct."""
    return RunningAggregate(
        over_rows=lambda window: Moments.of(value, window).pack(),
        of_shard=lambda sort_key: Moments.of(value).pack(),
        over_shards=merge_over,
        combine=lambda carry_col, local_col: Moments.unpack(carry_col)
        .merge(Moments.unpack(local_col))
        .pack(),
    )


def with_running_aggregates(shards: Shards, **aggregates: RunningAggregate) -> Shards:
    """Add a column for each aggregate over the current and preceding rows of the group."""
    return _apply_running_aggregates(shards, aggregates, Window.currentRow, F.asc)


def before(shards: Shards, **aggregates: RunningAggregate) -> Shards:
    """Add a column for each aggregate over the preceding rows of the group, excluding the current row."""
    return _apply_running_aggregates(shards, aggregates, -1, F.asc)


def after(shards: Shards, **aggregates: RunningAggregate) -> Shards:
    """Add a column for each aggregate over the following rows of the group, excluding the current row."""
    return _apply_running_aggregates(shards, aggregates, -1, F.desc)


def _apply_running_aggregates(
    shards: Shards,
    aggregates: dict[str, RunningAggregate],
    end: int,
    direction: Callable[[str], Column],
) -> Shards:
    window = (
        shards.window()
        .orderBy(*map(direction, shards.order))
        .rowsBetween(Window.unboundedPreceding, end)
    )
    local_cols = {name: agg.over_rows(window) for name, agg in aggregates.items()}
    result = shards.transform(lambda df: df.withColumns(local_cols))
    if not shards.is_split:
        return result

    carry_cols = {name: f"_carried_{name}" for name in aggregates}
    sort_key = F.struct(*shards.order)
    carry_df = shards.summarize(
        *(
            agg.of_shard(sort_key).alias(carry_cols[name])
            for name, agg in aggregates.items()
        )
    )
    carry_window = (
        Window.partitionBy(*shards.keys)
        .orderBy(direction(SHARD))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for name, agg in aggregates.items():
        carry_df = agg.over_shards(carry_df, carry_cols[name], carry_window)
    merged_cols = {
        name: agg.combine(carry_cols[name], name) for name, agg in aggregates.items()
    }
    return result.attach(carry_df).transform(
        lambda df: df.withColumns(merged_cols).drop(*carry_cols.values())
    )
