"""Skew handling: split large groups into shards so that no window or join runs one in a single task.

A single device, hour or even repeated timestamp can account for a large share of a table. A small
sample detects these skewed groups and picks shard boundaries along their sort order, similar to Spark's
range partitioner. Sampling only affects partitioning: every row is processed, and the result is the same
for any set of boundaries. Groups of ordinary size are not split, so sampling is their only overhead.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from sensorlens.session import (
    DEFAULT_ROWS_PER_TASK,
    materialize,
    get_shuffle_partitions,
    estimate_task_count,
)

SHARD = "_shard"
IS_SPLIT = "_is_split"
IS_OVERLAP = "_is_overlap"

MIN_SHARD_ROWS_SETTING = "spark.sensorlens.minShardRows"
MIN_SHARD_ROWS = 25_000
# Target upper limit on rows per shard, unless meeting it would exceed MAX_SHARDS.
LARGE_SHARD_ROWS = DEFAULT_ROWS_PER_TASK // 2
# Exclusive limit on the number of boundaries. Bounds all shard metadata that is collected or broadcast.
MAX_SHARDS = 2**17

_SAMPLES_PER_SHARD = 16
# Shards are hash-partitioned across tasks, so the load only balances with many shards per task.
_SHARDS_PER_TASK = 32
_CUTS = "_cuts"


@dataclass(frozen=True)
class Shards:
    """Grouped rows, with each skewed group split into contiguous ranges of its sort order.

    ``frame`` holds the rows with a shard index (zero-based within each group) and a flag for whether the
    group was split. ``cuts`` has one row of shard boundaries per split group, or is None if none was split.
    ``size`` is the row count estimated from the sample, and ``longest`` the maximum boundary count of any group.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None
    size: float
    longest: int = 0

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Shards":
        """Sample ``rows`` and assign each row to a shard. ``order`` should be unique within a group.

        ``rows`` is read more than once, so it should be a scan or materialized.
        """
        keys, order = tuple(keys), tuple(order)
        boundaries_df, max_boundaries, estimated_rows = _compute_shard_boundaries(
            rows, keys, order
        )
        if boundaries_df is None:
            return cls(
                rows.withColumns({SHARD: F.lit(0), IS_SPLIT: F.lit(False)}),
                keys,
                order,
                None,
                estimated_rows,
            )
        return cls(
            rows, keys, order, boundaries_df, estimated_rows, max_boundaries
        ).cut_alike(rows)

    def cut_alike(self, rows: DataFrame) -> "Shards":
        """Assign ``rows`` to shards using the existing boundaries. Requires at least one split group."""
        boundaries_df, keys = self.cuts, self.keys
        with_boundaries_df = (
            _broadcast_join(rows, boundaries_df, keys, "left")
            if keys
            else rows.withColumn(_CUTS, boundaries_df.scalar())
        )
        return replace(
            self,
            frame=_search_shard_boundaries(
                with_boundaries_df, F.struct(*self.order), self.longest
            ),
        )

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(SHARD, IS_SPLIT)

    @property
    def is_split(self) -> bool:
        return self.cuts is not None

    @property
    def shard_keys(self) -> tuple[str, ...]:
        """The columns that identify a shard."""
        return (*self.keys, SHARD) if self.is_split or not self.keys else self.keys

    def shuffled(self, group_df: DataFrame | None = None) -> "Shards":
        """Repartition by shard, scaling the partition count to the estimated row count.

        If ``group_df`` is given, an inner :meth:`join` with it shares the same shuffle.
        """
        spark = self.frame.sparkSession
        if (
            num_tasks := estimate_task_count(spark, self.size)
        ) > get_shuffle_partitions(spark):
            # Repartition before joining, or the join would use the session's shuffle partition count.
            repartitioned = self.transform(
                lambda rows: rows.repartition(num_tasks, *self.shard_keys)
            )
            return repartitioned if group_df is None else repartitioned.join(group_df)
        joined = self if group_df is None else self.join(group_df)
        return joined.transform(lambda rows: rows.repartition(*self.shard_keys))

    def window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.shard_keys, *extra_keys)

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> "Shards":
        """Apply ``step`` to the underlying DataFrame. It must preserve shard assignments."""
        return replace(self, frame=step(self.frame))

    def where(self, condition: Column | str) -> "Shards":
        return replace(self, frame=self.frame.where(condition))

    def split_rows(self) -> DataFrame:
        """Return the rows of split groups."""
        return self.frame.where(IS_SPLIT)

    def whole_rows(self) -> DataFrame:
        """Return the rows of unsplit groups."""
        return self.frame.where(f"NOT {IS_SPLIT}")

    def of_split_groups(self, other_df: DataFrame) -> DataFrame:
        """Return the rows of ``other_df`` whose keys match a split group. Requires at least one split group."""
        return _broadcast_join(other_df, self.cuts.drop(_CUTS), self.keys, "left_semi")

    def of_whole_groups(self, other_df: DataFrame) -> DataFrame:
        """Return the rows of ``other_df`` whose keys do not match a split group."""
        return (
            _broadcast_join(other_df, self.cuts.drop(_CUTS), self.keys, "left_anti")
            if self.is_split
            else other_df
        )

    def with_overlap(self, overlap_end: Mapping[str, Column]) -> "Shards":
        """Replicate each row into later shards, through the one containing the sort key ``overlap_end``.

        The copies are flagged with ``IS_OVERLAP``.
        """
        if not self.is_split:
            return self.transform(
                lambda rows: rows.withColumn(IS_OVERLAP, F.lit(False))
            )
        with_boundaries_df = _broadcast_join(
            self.frame.withColumnRenamed(SHARD, "_home"), self.cuts, self.keys, "left"
        )
        end_key = F.struct(*(overlap_end[name].alias(name) for name in self.order))
        with_end_shard_df = _search_shard_boundaries(
            with_boundaries_df, end_key, self.cuts.agg(F.max(F.size(_CUTS))).first()[0]
        )
        replicated_df = with_end_shard_df.withColumn(
            SHARD, F.explode(F.sequence("_home", SHARD))
        )
        return replace(
            self,
            frame=replicated_df.withColumn(
                IS_OVERLAP, F.col(SHARD) != F.col("_home")
            ).drop("_home"),
        )

    def summarize(self, *aggregates: Column) -> DataFrame:
        """Aggregate split groups to one row per shard. The result has fewer than ``2 * MAX_SHARDS`` rows."""
        return self.split_rows().groupBy(*self.shard_keys).agg(*aggregates)

    def attach(self, shard_summary_df: DataFrame) -> "Shards":
        """Left-join per-shard rows at the grain of :meth:`summarize`. Unsplit groups get nulls."""
        return self.transform(
            lambda rows: _broadcast_join(
                rows, shard_summary_df, self.shard_keys, "left"
            )
        )

    def spread(self, group_df: DataFrame) -> DataFrame:
        """Replicate each row of ``group_df`` once per shard of its group."""
        if not self.is_split:
            return group_df
        last_shard = F.coalesce(F.array_size(_CUTS), F.lit(0))
        with_boundaries_df = _broadcast_join(group_df, self.cuts, self.keys, "left")
        return with_boundaries_df.withColumn(
            SHARD, F.explode(F.sequence(F.lit(0), last_shard))
        ).drop(_CUTS)

    def join(self, group_df: DataFrame, how: str = "inner") -> "Shards":
        """Join ``group_df`` on the group keys, replicating its rows to each shard of their group.

        The replicated side is materialized first, so Spark knows its size and only broadcasts it if it is small.
        """
        replicated_df = materialize(self.spread(group_df))
        return self.transform(
            lambda rows: rows.join(replicated_df, list(self.shard_keys), how)
        )


def salted_join(
    rows: DataFrame,
    group_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join group-level data to ``rows``, salting skewed keys by ``row_id`` range."""
    return Shards.of(rows, keys, [row_id]).join(group_df, how).rows


def _broadcast_join(
    rows: DataFrame, small_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast-join a DataFrame bounded by ``MAX_SHARDS``. The join is null-safe, matching window partitioning.

    Spark looks up a single integer several times faster than any other join key, so the join uses a hash
    of the keys. The keys themselves are then compared with a predicate that Spark does not turn into join keys.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    key_pairs = [
        (F.col(left_key), F.col(right_key))
        for left_key, right_key in key_aliases.items()
    ]
    key_conditions = [
        F.coalesce((a <= b) & (a >= b), a.isNull() & b.isNull()) for a, b in key_pairs
    ]
    hash_condition = F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
    return rows.join(
        F.broadcast(small_df.withColumnsRenamed(key_aliases)),
        [hash_condition, *key_conditions],
        how,
    ).drop(*key_aliases.values())


def _shard_count(spark: SparkSession, rows: float) -> int:
    num_tasks = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return min(
        MAX_SHARDS, max(num_tasks * _SHARDS_PER_TASK, int(rows / LARGE_SHARD_ROWS))
    )


def _compute_shard_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[DataFrame | None, int, float]:
    """Return each skewed group's sorted boundaries, the maximum boundary count, and the estimated row count."""
    spark = rows.sparkSession
    sample_rate = min(
        1.0,
        _SAMPLES_PER_SHARD
        / int(spark.conf.get(MIN_SHARD_ROWS_SETTING, str(MIN_SHARD_ROWS))),
    )
    sample_df = (
        rows.select(*keys, *order).sample(fraction=sample_rate, seed=1).persist()
    )
    try:
        sample_size = sample_df.count()
        if sample_size <= _SAMPLES_PER_SHARD:
            return None, 0, sample_size / sample_rate
        target_sample_size = (
            _shard_count(spark, sample_size / sample_rate) * _SAMPLES_PER_SHARD
        )
        num_shards_sql = f"ceil(size(points) / {_SAMPLES_PER_SHARD})"
        is_boundary_sql = f"i * {num_shards_sql} div size(points) > (i - 1) * {num_shards_sql} div size(points)"
        boundaries_df = (
            sample_df.sample(
                fraction=min(1.0, target_sample_size / sample_size), seed=2**32
            )
            # Downsampling only hits the target size on average; the limit enforces the cap on boundaries.
            .limit(MAX_SHARDS * _SAMPLES_PER_SHARD)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(*order))).alias("points"))
            .where(f"{num_shards_sql} > 1")
            .select(
                *keys,
                F.expr(f"filter(points, (point, i) -> {is_boundary_sql})").alias(_CUTS),
            )
        )
        # Collect the boundaries to the driver so they stay the same across passes and task retries.
        boundaries_table = boundaries_df.toArrow()
    finally:
        sample_df.unpersist()
    if boundaries_table.num_rows == 0:
        return None, 0, sample_size / sample_rate
    return (
        spark.createDataFrame(boundaries_table, boundaries_df.schema),
        max(map(len, boundaries_table[_CUTS])),
        sample_size / sample_rate,
    )


def _search_shard_boundaries(
    rows: DataFrame, place: Column, max_boundaries: int
) -> DataFrame:
    """Find the shard of each row's sort key ``place`` by binary search, unrolled into one projection per step."""
    rows = rows.withColumns(
        {SHARD: F.lit(0), IS_SPLIT: F.col(_CUTS).isNotNull(), "_place": place}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        step = 1 << bit
        boundary_reached_sql = f"get({_CUTS}, {SHARD} + {step - 1}) <= _place"
        rows = rows.withColumn(
            SHARD, F.expr(f"{SHARD} + if({boundary_reached_sql}, {step}, 0)")
        )
    return rows.drop(_CUTS, "_place")
