"""Trailing-window statistics whose cost is independent of the number of rows per window.

Spark recomputes a sliding frame for every row, which is quadratic for a high-volume device. This module
divides time into periods of one window length and turns every reading into two events: an *enter* event at
its timestamp and a *leave* event one window later. At any point in time, the window contains exactly

* the readings that have entered so far in the current period, and
* the readings that have yet to leave in the current period.

The first is a forward running aggregate and the second a backward one, so all windows take one shuffle
and two sorts, and both aggregates can be carried across the shards of a skewed device.

Unsplit groups do not need these events. In a large table they are shuffled as one row per reading into
buckets of bounded size, and their windows are computed on arrays. Both paths agree up to rounding error.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sensorlens.functions.moments import Moments, merge_over
from sensorlens.functions.times import (
    END_OF_TIME,
    HOUR,
    SECOND,
    floor_micros,
    duration_to_micros,
    to_micros,
)
from sensorlens.operators.shards import SHARD, Shards
from sensorlens.operators.window_arrays import (
    range_moments,
    running_totals,
    build_monotonic_timeline,
)
from sensorlens.session import materialize, get_rows_per_task, estimate_task_count

# The number of readings that a history row represents; see `compact_history`.
WEIGHT_COLUMN = "folded_rows"

# Event kinds, in processing order for events with the same timestamp.
_LEAVE, _ENTER, _ASK = range(3)
_EVENT_ORDER = ("_at", "_kind", "_id")

# Buckets are hash-partitioned, so the load is only balanced if each task gets many of them.
_BUCKETS_PER_TASK = 16
# Key types with the same comparison semantics in Arrow and Spark.
_SIMPLE_KEY_TYPES = ("string", "tinyint", "smallint", "int", "bigint")
_MOMENTS_TYPE = "struct<count bigint, mean double, variance double>"


@dataclass(frozen=True)
class TrailingWindow:
    """A per-group window over the readings that are less than ``length`` old.

    With ``whole_seconds``, timestamps are truncated to seconds and readings exactly ``length`` old are
    included. Every history row must have a timestamp, a value and an integer ID.

    Every public method adds ``window`` (the window's :class:`~sensorlens.functions.moments.Moments` as a struct)
    and ``seen_rows`` and ``seen_total`` (the cumulative count and sum of the group's values).
    ``groups`` is an optional DataFrame with one row per key, inner-joined within the window's shuffle.
    The columns in ``also`` share that shuffle too, and their moments are added as ``window_<column>``.
    """

    keys: tuple[str, ...] = ("device_id",)
    length: timedelta = HOUR
    whole_seconds: bool = False
    time: str = "timestamp"
    value: str = "value"
    row_id: str = "row_id"
    also: tuple[str, ...] = ()

    def in_sequence(
        self, history: DataFrame, groups: DataFrame | None = None
    ) -> DataFrame:
        """Compute statistics over each reading and those preceding it in (time, ID) order."""
        base_events = self._arrivals(history, self.row_id, _ENTER)
        return self._answer(
            base_events, [_LEAVE, _ENTER], _ENTER, groups, self._copies(history)
        )

    def with_peers(
        self, history: DataFrame, groups: DataFrame | None = None
    ) -> DataFrame:
        """Compute statistics as of each reading's timestamp, including all readings with that timestamp."""
        base_events = self._arrivals(history, self.row_id, _ENTER)
        return self._answer(
            base_events, [_LEAVE, _ENTER, _ASK], _ASK, groups, self._copies(history)
        )

    def at(
        self,
        probes: DataFrame,
        probe_id_col: str,
        history: DataFrame,
        groups: DataFrame | None = None,
    ) -> DataFrame:
        """Compute statistics over ``history`` as of each probe's timestamp. Probes do not contribute to them."""
        history_events = self._arrivals(history, self.row_id, _ENTER, is_answered=False)
        base_events = self._arrivals(probes, probe_id_col, _ASK).unionByName(
            history_events, allowMissingColumns=True
        )
        return self._answer(base_events, [_LEAVE, _ENTER], _ASK, groups, copies={})

    @property
    def _stay(self) -> timedelta:
        return self.length + SECOND if self.whole_seconds else self.length

    @property
    def _measured(self) -> dict[str, str]:
        """The columns to compute moments for, keyed by output column suffix."""
        return {"": self.value} | {f"_{name}": name for name in self.also}

    def _copies(self, history: DataFrame) -> dict[str, str]:
        """Map each base event column that duplicates a ``_row`` field to the name of that field."""
        field_types = {
            name: dtype for name, dtype in history.dtypes if name not in self.keys
        }
        copies = {
            f"_value{suffix}": name for suffix, name in self._measured.items()
        } | {"_weight": WEIGHT_COLUMN}
        if field_types.get(self.row_id) == "bigint":
            copies["_id"] = self.row_id
        if field_types.get(self.time) == "timestamp_ntz" and not self.whole_seconds:
            copies["_at"] = self.time
        return {name: field for name, field in copies.items() if field in field_types}

    def _arrivals(
        self, df: DataFrame, id_col: str, kind: int, is_answered: bool = True
    ) -> DataFrame:
        """Build one base event per reading or probe. With ``is_answered``, pack non-key columns into ``_row``."""
        time_micros = to_micros(F.col(self.time))
        columns = {
            "_at": (
                floor_micros(time_micros, SECOND) if self.whole_seconds else time_micros
            ),
            "_kind": F.lit(kind),
            "_id": F.col(id_col).cast("bigint"),
        }
        if kind == _ENTER:
            columns |= {
                f"_value{suffix}": F.col(name)
                for suffix, name in self._measured.items()
            }
            if WEIGHT_COLUMN in df.columns:
                columns["_weight"] = F.col(WEIGHT_COLUMN)
        if is_answered:
            columns["_row"] = F.struct(
                *(name for name in df.columns if name not in self.keys)
            )
        return df.select(
            *self.keys, *(column.alias(name) for name, column in columns.items())
        )

    def _events(
        self, base_events: DataFrame, kinds: list[int], output_kind: int
    ) -> DataFrame:
        """Explode readings into one event per kind; probes stay one event. Only ``output_kind`` keeps ``_row``."""
        kind = F.col("_kind")
        row_kinds = F.when(kind == _ENTER, F.lit(kinds)).otherwise(F.lit([_ASK]))
        return base_events.withColumn("_kind", F.explode(row_kinds)).withColumns(
            {
                "_at": F.col("_at")
                + F.when(kind == _LEAVE, duration_to_micros(self._stay)).otherwise(0),
                "_row": F.when(kind == output_kind, F.col("_row")),
            }
        )

    def _answer(
        self,
        base_events: DataFrame,
        kinds: list[int],
        output_kind: int,
        groups: DataFrame | None,
        copies: Mapping[str, str],
    ) -> DataFrame:
        """Compute statistics by the event or bucket path. The redundant columns in ``copies`` can skip the shuffle."""
        events = self._events(base_events, kinds, output_kind)
        shards = Shards.of(events, self.keys, _EVENT_ORDER)
        dtypes = dict(events.dtypes)
        has_simple_keys = self.keys and all(
            dtypes[key] in _SIMPLE_KEY_TYPES for key in self.keys
        )
        has_double_values = all(
            dtypes[f"_value{suffix}"] == "double" for suffix in self._measured
        )
        if shards.size <= get_rows_per_task(events.sparkSession) or not (
            has_simple_keys and has_double_values
        ):
            return self._by_events(shards, output_kind, groups)
        groups = None if groups is None else materialize(groups)
        unsplit_stats_df = self._by_buckets(
            shards.of_whole_groups(base_events),
            shards.size,
            groups,
            copies,
            peers=_ASK in kinds,
        )
        if not shards.is_split:
            return unsplit_stats_df
        # Events of split groups are read twice, so materialize them to avoid two more full table scans.
        split_events = self._events(
            materialize(shards.of_split_groups(base_events)), kinds, output_kind
        )
        return unsplit_stats_df.unionByName(
            self._by_events(shards.cut_alike(split_events), output_kind, groups)
        )

    def _by_buckets(
        self,
        base_events: DataFrame,
        size: float,
        groups: DataFrame | None,
        copies: Mapping[str, str],
        peers: bool,
    ) -> DataFrame:
        base_events = base_events.drop(*copies)
        num_partitions = estimate_task_count(base_events.sparkSession, size)
        keys = list(self.keys)
        bucket = F.pmod(
            F.xxhash64(*keys), F.lit(num_partitions * _BUCKETS_PER_TASK)
        ).cast("int")
        lookup_schema = StructType() if groups is None else groups.drop(*keys).schema
        passthrough_schema = StructType(
            [*base_events.select(*keys, "_row").schema, *lookup_schema]
        )
        windows_ddl = "".join(
            f"`window{suffix}` {_MOMENTS_TYPE}, " for suffix in self._measured
        )
        stats_schema = StructType.fromDDL(
            f"{windows_ddl}seen_rows bigint, seen_total double"
        )
        schema = StructType([*passthrough_schema, *stats_schema]).toNullable()
        arrow_schema = to_arrow_schema(schema)
        suffixes = list(self._measured)
        window_micros = duration_to_micros(self._stay)

        def group_by_bucket(df: DataFrame) -> GroupedData:
            return (
                df.withColumn("_bucket", bucket)
                .repartition(num_partitions, "_bucket")
                .groupBy("_bucket")
            )

        def compute_stats(table: pa.Table) -> pa.Table:
            if not len(table):
                return arrow_schema.empty_table()
            for name, field in copies.items():
                table = table.append_column(
                    name, pc.struct_field(table["_row"], [field])
                )
            return _compute_bucket_stats(
                table, keys, passthrough_schema.names, suffixes, window_micros, peers
            ).cast(arrow_schema)

        def join_and_compute_stats(table: pa.Table, lookup: pa.Table) -> pa.Table:
            return compute_stats(
                _join_by_row_index(table, lookup, keys, lookup_schema.names)
                if len(table) and len(lookup)
                else table.slice(0, 0)
            )

        if groups is None:
            stats_df = group_by_bucket(base_events).applyInArrow(compute_stats, schema)
        else:
            lookup_df = groups.withColumns(
                {
                    key: F.col(key).try_cast(base_events.schema[key].dataType)
                    for key in keys
                }
            )
            stats_df = (
                group_by_bucket(base_events)
                .cogroup(group_by_bucket(lookup_df))
                .applyInArrow(join_and_compute_stats, schema)
            )
        return stats_df.select(
            *keys, "_row.*", *lookup_schema.names, *stats_schema.names
        )

    def _by_events(
        self, shards: Shards, output_kind: int, groups: DataFrame | None
    ) -> DataFrame:
        events = shards.rows
        weight = "_weight" if "_weight" in events.columns else "1"
        agg_inputs = {
            "_period": floor_micros(F.col("_at"), self._stay),
            "_rows": F.expr(f"if(_kind = {_ENTER}, {weight}, 0)"),
            "_total": F.expr(f"if(_kind = {_ENTER}, {weight} * _value, 0)"),
        }
        suffixes = list(self._measured)
        for suffix in suffixes:
            agg_inputs[f"_entering{suffix}"] = F.when(
                F.col("_kind") == _ENTER, F.col(f"_value{suffix}")
            )
            agg_inputs[f"_leaving{suffix}"] = F.when(
                F.col("_kind") == _LEAVE, F.col(f"_value{suffix}")
            )
        shuffled_shards = shards.shuffled(groups)
        stats = _aggregate_within_shards(
            shuffled_shards.transform(lambda df: df.withColumns(agg_inputs)),
            output_kind,
            suffixes,
        )
        if shards.is_split:
            stats = _merge_across_shards(
                stats, shards.split_rows().withColumns(agg_inputs), suffixes
            )
        window_cols = (
            _merged("_entered", "_staying", suffix).alias(f"window{suffix}")
            for suffix in suffixes
        )
        lookup_cols = [
            name for name in shuffled_shards.rows.columns if name not in events.columns
        ]
        return stats.frame.select(
            *self.keys, "_row.*", *lookup_cols, *window_cols, "seen_rows", "seen_total"
        )


def with_default_weight(history: DataFrame) -> DataFrame:
    """Add ``WEIGHT_COLUMN`` with a value of 1 if ``history`` does not already have it."""
    return (
        history
        if WEIGHT_COLUMN in history.columns
        else history.withColumn(WEIGHT_COLUMN, F.lit(1).cast("bigint"))
    )


def compact_history(
    history: DataFrame, is_expired: Column, keys: Sequence[str] = ("device_id",)
) -> DataFrame:
    """Aggregate each group's readings that match ``is_expired`` into one row with their mean and count.

    Readings outside every relevant window only affect the baseline, so a long history can be
    compacted to one row per group before it is shuffled or stored as state.
    """
    history = with_default_weight(history)
    compacted_df = (
        history.where(is_expired)
        .groupBy(*keys)
        .agg(
            F.max("timestamp").alias("timestamp"),
            F.max("row_id").alias("row_id"),
            (F.sum(F.col("value") * F.col(WEIGHT_COLUMN)) / F.sum(WEIGHT_COLUMN)).alias(
                "value"
            ),
            F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN),
        )
    )
    return history.where(~is_expired).unionByName(
        compacted_df, allowMissingColumns=True
    )


def _compute_bucket_stats(
    table: pa.Table,
    keys: Sequence[str],
    passthrough_cols: Sequence[str],
    suffixes: Sequence[str],
    window_micros: int,
    peers: bool,
) -> pa.Table:
    """Return ``passthrough_cols`` and statistics for each event with a ``_row`` in a bucket of unsplit groups."""
    key_codes = [
        pc.dictionary_encode(table[key].combine_chunks(), "encode").indices.to_numpy()
        for key in keys
    ]
    times, kinds, ids = (
        table[name].cast(pa.int64()).fill_null(-END_OF_TIME).to_numpy()
        for name in _EVENT_ORDER
    )
    sort_idx = np.lexsort([ids, kinds, times, *key_codes])
    is_group_start = np.any(
        [np.diff(codes[sort_idx], prepend=-1) != 0 for codes in key_codes], axis=0
    )
    is_enter = kinds[sort_idx] == _ENTER
    output_idx = np.flatnonzero(table["_row"].is_valid().to_numpy()[sort_idx])
    timeline = build_monotonic_timeline(times[sort_idx], is_group_start, window_micros)
    starts = np.searchsorted(
        timeline[is_enter], timeline[output_idx] - window_micros, "right"
    )
    last_included_idx = (
        np.searchsorted(timeline, timeline[output_idx], "right") - 1
        if peers
        else output_idx
    )
    ends = is_enter.cumsum()[last_included_idx]
    result = table.select(passthrough_cols).take(sort_idx[output_idx])
    reading_idx = sort_idx[is_enter]
    weights = is_enter * (
        table["_weight"].fill_null(0).to_numpy()[sort_idx]
        if "_weight" in table.column_names
        else 1
    )
    with np.errstate(over="ignore", invalid="ignore"):
        for suffix in suffixes:
            column = table[f"_value{suffix}"].take(reading_idx)
            moments = range_moments(
                column.fill_null(0).to_numpy(),
                column.is_valid().to_numpy(),
                starts,
                ends,
            )
            moments_struct = pa.StructArray.from_arrays(
                moments, ["count", "mean", "variance"]
            )
            result = result.append_column(f"window{suffix}", moments_struct)
        cumulative_inputs = {
            "seen_rows": weights,
            "seen_total": weights * table["_value"].fill_null(0).to_numpy()[sort_idx],
        }
        for name, values in cumulative_inputs.items():
            result = result.append_column(
                name,
                pa.array(running_totals(values, is_group_start)[last_included_idx]),
            )
    return result


def _join_by_row_index(
    table: pa.Table, lookup: pa.Table, keys: list[str], lookup_cols: Sequence[str]
) -> pa.Table:
    """Inner join using row indices, because Arrow's join does not support nested columns."""
    left_keys = table.select(keys).append_column(
        "_ours", pa.array(np.arange(len(table)))
    )
    right_keys = lookup.select(keys).append_column(
        "_theirs", pa.array(np.arange(len(lookup)))
    )
    matches = left_keys.join(right_keys, keys, join_type="inner", use_threads=False)
    table = table.take(matches["_ours"])
    for name in lookup_cols:
        table = table.append_column(name, lookup[name].take(matches["_theirs"]))
    return table


def _expanding_window(
    window: WindowSpec,
    order_by: Sequence[str],
    direction: Callable[[str], Column],
    end: int = 0,
) -> WindowSpec:
    return window.orderBy(*map(direction, order_by)).rowsBetween(
        Window.unboundedPreceding, end
    )


def _moment_columns(
    output_prefix: str,
    input_prefix: str,
    suffixes: Sequence[str],
    window: WindowSpec | None = None,
) -> dict[str, Column]:
    return {
        output_prefix + suffix: Moments.of(F.col(input_prefix + suffix), window).pack()
        for suffix in suffixes
    }


def _merged(left_prefix: str, right_prefix: str, suffix: str) -> Column:
    return (
        Moments.unpack(left_prefix + suffix)
        .merge(Moments.unpack(right_prefix + suffix))
        .pack()
    )


def _aggregate_within_shards(
    events: Shards, output_kind: int, suffixes: Sequence[str]
) -> Shards:
    backward_window = _expanding_window(events.window("_period"), _EVENT_ORDER, F.desc)
    forward_window = _expanding_window(events.window("_period"), _EVENT_ORDER, F.asc)
    cumulative_window = _expanding_window(
        events.window(), ("_period", *_EVENT_ORDER), F.asc
    )
    forward_cols = {
        **_moment_columns("_entered", "_entering", suffixes, forward_window),
        "seen_rows": F.sum("_rows").over(cumulative_window),
        "seen_total": F.sum("_total").over(cumulative_window),
    }
    return events.transform(
        lambda df: df.withColumns(
            _moment_columns("_staying", "_leaving", suffixes, backward_window)
        )
        .where(F.col("_kind") != _LEAVE)
        .withColumns(forward_cols)
        .where(F.col("_kind") == output_kind)
    )


def _merge_across_shards(
    stats: Shards, split_events: DataFrame, suffixes: Sequence[str]
) -> Shards:
    """Merge in partial aggregates from other shards. Only a shard's first and last periods can span shards.

    Each group is reduced to one row per shard and period before it is shuffled to a single task, and to
    one row per shard before it is broadcast.
    """
    keys = stats.keys
    moments = _moment_columns("_earlier", "_entering", suffixes) | _moment_columns(
        "_later", "_leaving", suffixes
    )
    periods_df = (
        split_events.groupBy(*keys, SHARD, "_period")
        .agg(
            *(column.alias(name) for name, column in moments.items()),
            F.sum("_rows").alias("_rows"),
            F.sum("_total").alias("_total"),
        )
        .repartition(*keys)
    )
    period_window = Window.partitionBy(*keys, "_period")
    boundary_aggs, boundary_cols, merged_cols = [], {}, {}
    for suffix in suffixes:
        earlier_col = f"_earlier{suffix}"
        later_col = f"_later{suffix}"
        periods_df = merge_over(
            periods_df,
            earlier_col,
            _expanding_window(period_window, [SHARD], F.asc, -1),
        )
        periods_df = merge_over(
            periods_df, later_col, _expanding_window(period_window, [SHARD], F.desc, -1)
        )
        boundary_aggs += [
            F.min_by(earlier_col, "_period").alias(earlier_col),
            F.max_by(later_col, "_period").alias(later_col),
        ]
        boundary_cols[earlier_col] = F.expr(
            f"if(_period = _first_period, {earlier_col}, NULL)"
        )
        boundary_cols[later_col] = F.expr(
            f"if(_period = _last_period, {later_col}, NULL)"
        )
        merged_cols[f"_entered{suffix}"] = _merged("_entered", "_earlier", suffix)
        merged_cols[f"_staying{suffix}"] = _merged("_staying", "_later", suffix)
    carry_window = _expanding_window(Window.partitionBy(*keys), [SHARD], F.asc, -1)
    carry_df = periods_df.groupBy(*keys, SHARD).agg(
        F.min("_period").alias("_first_period"),
        F.max("_period").alias("_last_period"),
        *boundary_aggs,
        F.sum(F.sum("_rows")).over(carry_window).alias("_rows_before"),
        F.sum(F.sum("_total")).over(carry_window).alias("_total_before"),
    )
    merged_cols |= {
        "seen_rows": F.expr("seen_rows + coalesce(_rows_before, 0)"),
        "seen_total": F.expr("seen_total + coalesce(_total_before, 0)"),
    }
    return stats.attach(carry_df).transform(
        lambda df: df.withColumns(boundary_cols).withColumns(merged_cols)
    )
