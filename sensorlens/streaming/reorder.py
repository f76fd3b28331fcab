"""Buffer streamed readings in Spark's state store until their event-time order is final.

Event time is divided into tumbling windows of length ``step``. A reading is accepted up to ``lateness`` after its
timestamp, so a window *closes* when the arrival-time watermark has passed its end by that much. There are two
kinds of state key:

* A *chunk* (key prefix ``parcel``) holds up to one Arrow batch of readings from one window that arrived together.
  Later arrivals never update it, and a hot device is spread across as many chunks as needed.
* A *bucket* (key prefix ``shelf``) holds aggregates for each of its devices: one row per unexpired window, and one
  for all earlier windows. Readings are pre-aggregated before the shuffle, with many devices per message. Each key
  costs a Python call and a pandas DataFrame, so devices get their own bucket only when batches are small, and
  are otherwise hashed into shared buckets.

When a window closes, event-time timeouts emit its chunks along with the history they need, so the rest of the
job is a plain batch computation. A batch that closes no window accesses only the keys of its own rows.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from sensorlens.functions.times import SECOND, to_utc_instant, floor_micros, to_micros
from sensorlens.operators.rolling import WEIGHT_COLUMN
from sensorlens.schema import READINGS_SCHEMA, to_ddl
from sensorlens.streaming.job import stream_rejection_reason

# Roles of emitted rows: newly finalized readings, earlier readings within the look-back, one summary
# row for all of a device's older readings, and readings that arrived after their window closed.
NEW = "new"
CONTEXT = "context"
PAST = "past"
OUT_OF_ORDER = "out_of_order"

# A message with a null key is routed to the bucket of its `device_id`. `devices` is a JSON list of each totals row's device.
_MESSAGES = (
    "key string, device_id string, devices string, payload binary, clock timestamp_ntz"
)
_STATE = "due long, held array<binary>"
_RELEASED = f"{to_ddl(READINGS_SCHEMA)}, role string, {WEIGHT_COLUMN} bigint, variance double, low double, high double"
# Column indices of the totals matrix. A device is encoded as its index in a list of device IDs.
_DEVICE, _CLOSES, _COUNT, _MEAN, _VARIANCE, _LOW, _HIGH = _TOTALS = range(7)
_BATCH_ROWS_PER_SHELF = 20_000
_MIN_SHELVES = 64
# In a large fleet a device rarely repeats within one Arrow batch, so a task pre-aggregates this many readings at a time.
_ROWS_PER_POOL = 250_000


def finalize_readings(
    readings: DataFrame,
    lateness: timedelta,
    step: timedelta,
    look_back: timedelta,
    batch_rows: int = 0,
) -> DataFrame:
    """Emit a stream's accepted readings as they become final, tagging each row with its ``role``.

    A ``PAST`` row summarizes older readings: the mean in ``value``, the count in ``WEIGHT_COLUMN``, and their
    ``variance``, ``low`` and ``high``. ``batch_rows``, the expected batch size, must not change across restarts.
    """
    if step <= timedelta(0) or step % SECOND or lateness % SECOND:
        raise ValueError(
            "the step must be positive, and both it and the lateness whole seconds"
        )
    durations_ms = (
        duration // timedelta(milliseconds=1)
        for duration in (lateness, step, -(-look_back // step) * step)
    )
    schemas = (
        to_arrow_schema(StructType.fromDDL(ddl))
        for ddl in (to_ddl(READINGS_SCHEMA), _MESSAGES, _RELEASED)
    )
    buffer = _ReorderBuffer(*durations_ms, *schemas)
    window_start = F.call_function(
        "div", floor_micros(to_micros(F.col("timestamp")), step), F.lit(1000)
    )
    close_time = F.when(
        stream_rejection_reason(lateness).isNull(),
        window_start + buffer.step + buffer.lateness,
    )
    num_buckets = max(_MIN_SHELVES, batch_rows // _BATCH_ROWS_PER_SHELF)
    bucket = (
        F.pmod(F.xxhash64("device_id"), F.lit(num_buckets))
        if batch_rows > _BATCH_ROWS_PER_SHELF
        else "device_id"
    )
    return (
        readings.select(
            *READINGS_SCHEMA,
            close_time.alias("closes"),
            F.xxhash64(bucket).alias("shelf"),
        )
        .mapInArrow(buffer.pack, _MESSAGES)
        .withColumn("clock", to_utc_instant(F.col("clock")))
        .withWatermark("clock", "0 seconds")
        # Only heartbeat messages set `clock`, so Spark never drops late readings and the buffer can flag them.
        .where("clock IS NULL")
        .withColumn("key", F.coalesce("key", F.concat(F.lit("shelf "), bucket)))
        .groupBy("key")
        .applyInPandasWithState(
            buffer.hold,
            "role string, payload binary",
            _STATE,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .mapInArrow(buffer.unpack, _RELEASED)
    )


@dataclass(frozen=True)
class _ReorderBuffer:
    """Serializes, buffers and emits readings. Times and durations are in milliseconds, matching watermarks."""

    lateness: int
    step: int
    look_back: int
    readings: pa.Schema
    messages: pa.Schema
    released: pa.Schema

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode readings as messages for the stateful operator.

        Each batch yields a heartbeat with its latest arrival time and one chunk per window. Totals are
        aggregated across multiple batches.
        """
        pending_batches, pending_row_count = [], 0
        for batch in batches:
            last_arrival = pc.max(batch["received_at"])
            messages = [{"clock": last_arrival.value}] if last_arrival.is_valid else []
            rows = batch.filter(batch["closes"].is_valid()).sort_by("closes")
            close_times = rows["closes"].to_numpy()
            for start, end in pairwise(_find_run_boundaries(close_times)):
                chunk = (
                    rows.slice(start, end - start)
                    .select(self.readings.names)
                    .cast(self.readings)
                )
                key = f"parcel {close_times[start]} {chunk['row_id'][0]}"
                messages.append({"key": key, "payload": chunk.serialize().to_pybytes()})
            yield pa.RecordBatch.from_pylist(messages, self.messages)
            pending_batches.append(
                rows.select(["shelf", "device_id", "closes", "value"])
            )
            if (pending_row_count := pending_row_count + len(rows)) >= _ROWS_PER_POOL:
                yield self._for_shelves(pa.Table.from_batches(pending_batches))
                pending_batches, pending_row_count = [], 0
        if pending_row_count:
            yield self._for_shelves(pa.Table.from_batches(pending_batches))

    def _for_shelves(self, rows: pa.Table) -> pa.RecordBatch:
        """Pre-aggregate readings into one message per bucket, with one totals row per device and window."""
        buckets, close_times, values = (
            rows[name].to_numpy() for name in ("shelf", "closes", "value")
        )
        devices = rows["device_id"].combine_chunks().dictionary_encode()
        ones = np.ones(len(rows))
        bucket_by_device = np.zeros(len(devices.dictionary), int)
        bucket_by_device[devices.indices.to_numpy()] = pd.factorize(buckets)[0]
        totals = _merge_totals(
            np.column_stack(
                [devices.indices, close_times, ones, values, 0 * ones, values, values]
            )
        )
        totals = totals[
            np.argsort(bucket_by_device[totals[:, _DEVICE].astype(int)], kind="stable")
        ]
        device_indices = totals[:, _DEVICE].astype(int)
        device_ids = devices.dictionary.to_numpy(zero_copy_only=False)[
            device_indices
        ].tolist()
        messages = [
            {
                "device_id": device_ids[start],
                "devices": json.dumps(device_ids[start:end]),
                "payload": totals[start:end].tobytes(),
            }
            for start, end in pairwise(
                _find_run_boundaries(bucket_by_device[device_indices])
            )
        ]
        return pa.RecordBatch.from_pylist(messages, self.messages)

    def hold(
        self, keys: tuple, frames: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        (key,), devices, payloads = keys, [], []
        for frame in frames:
            devices += frame["devices"].tolist()
            payloads += frame["payload"].tolist()
        if key.startswith("parcel"):
            output = self._hold_parcel(int(key.split()[1]), payloads, state)
        else:
            output = self._hold_totals(
                list(chain.from_iterable(map(json.loads, devices))),
                _decode_totals(payloads),
                state,
            )
        if output:
            yield pd.DataFrame(output, columns=["role", "payload"])

    def _hold_parcel(
        self, close_time: int, incoming: list[bytes], state: GroupState
    ) -> list[tuple[str, bytes]]:
        watermark, (emit_at, buffered) = (
            state.getCurrentWatermarkMs(),
            state.getOption or (close_time, []),
        )
        if watermark < close_time:
            _update_state_and_timeout(state, emit_at, [*buffered, *incoming])
            return []
        output = [(OUT_OF_ORDER, payload) for payload in incoming]
        if emit_at <= watermark:
            output += [
                (NEW if emit_at == close_time else CONTEXT, payload)
                for payload in buffered
            ]
            emit_at, buffered = self._next_close(watermark), (
                buffered if watermark < close_time + self.look_back else []
            )
        _update_state_and_timeout(state, emit_at, buffered)
        return output

    def _hold_totals(
        self, devices: list[str], incoming: np.ndarray, state: GroupState
    ) -> list[tuple[str, bytes]]:
        """Update a bucket's totals and emit the history of each device that has a closing window.

        A window is merged into the history in the same batch that emits its chunks for the last time.
        """
        watermark, (emit_at, (devices_json, history, windows)) = (
            state.getCurrentWatermarkMs(),
            state.getOption or (0, [b"[]", b"", b""]),
        )
        index_by_device = {
            device_id: index for index, device_id in enumerate(json.loads(devices_json))
        }
        incoming[:, _DEVICE] = [
            index_by_device.setdefault(device_id, len(index_by_device))
            for device_id in devices
        ]
        history = _decode_totals([history])
        windows = _merge_totals(
            np.vstack(
                [_decode_totals([windows]), incoming[incoming[:, _CLOSES] > watermark]]
            )
        )
        is_closing = (emit_at <= windows[:, _CLOSES]) & (
            windows[:, _CLOSES] <= watermark
        )
        required_history = history[
            np.isin(history[:, _DEVICE], windows[is_closing, _DEVICE])
        ]
        output = (
            [(PAST, self._past(list(index_by_device), required_history))]
            if len(required_history)
            else []
        )
        if (is_expired := windows[:, _CLOSES] + self.look_back <= watermark).any():
            history = _merge_totals(
                np.vstack([history, windows[is_expired]]), by_step=False
            )
            windows = windows[~is_expired]
        emit_at = (
            max(int(windows[:, _CLOSES].min()), self._next_close(watermark))
            if len(windows)
            else 0
        )
        _update_state_and_timeout(
            state,
            emit_at,
            [
                json.dumps(list(index_by_device)).encode(),
                history.tobytes(),
                windows.tobytes(),
            ],
        )
        return output

    def _next_close(self, watermark: int) -> int:
        return watermark - (watermark - self.lateness) % self.step + self.step

    def unpack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for role, payload in zip(*(column.to_pylist() for column in batch.columns)):
                yield (
                    pa.ipc.read_record_batch(payload, self.released)
                    if role == PAST
                    else self._opened(role, payload)
                )

    def _opened(self, role: str, payload: bytes) -> pa.RecordBatch:
        rows = pa.ipc.read_record_batch(payload, self.readings)
        extra_columns = [
            pa.repeat(role, len(rows)),
            pa.repeat(1, len(rows)),
            *[pa.nulls(len(rows), pa.float64())] * 3,
        ]
        return pa.record_batch([*rows.columns, *extra_columns], self.released)

    def _past(self, names: list[str], totals: np.ndarray) -> bytes:
        """Serialize historical totals as ``PAST`` rows.

        Each row's timestamp is the start of its last window, which is outside the look-back of any new reading.
        """
        device_indices, close_times, counts = totals[:, :_MEAN].astype(np.int64).T
        columns = dict.fromkeys(self.released.names, pa.nulls(len(totals))) | {
            "row_id": np.zeros_like(counts),
            "device_id": pa.array(names).take(device_indices),
            "timestamp": (close_times - self.lateness - self.step) * 1000,
            "role": pa.repeat(PAST, len(totals)),
            WEIGHT_COLUMN: counts,
            **dict(zip(("value", "variance", "low", "high"), totals[:, _MEAN:].T)),
        }
        return pa.record_batch(columns).cast(self.released).serialize().to_pybytes()


def _update_state_and_timeout(
    state: GroupState, emit_at: int, payloads: list[bytes]
) -> None:
    """Store ``payloads``, or remove the state if there are none.

    The key times out when the watermark reaches ``emit_at``. A value of 0 sets no timeout.
    """
    if not payloads:
        state.remove()
        return
    state.update((emit_at, payloads))
    if emit_at:
        state.setTimeoutTimestamp(emit_at - 1)


def _find_run_boundaries(*sorted_columns: np.ndarray) -> list[int]:
    """Return the start index of each run of rows equal in all columns, followed by the total row count."""
    is_run_start = np.any(
        [np.diff(column, prepend=np.nan) != 0 for column in sorted_columns], axis=0
    )
    return [*np.flatnonzero(is_run_start).tolist(), len(is_run_start)]


def _decode_totals(payloads: list[bytes]) -> np.ndarray:
    return np.frombuffer(bytearray().join(payloads)).reshape(-1, len(_TOTALS))


def _merge_totals(totals: np.ndarray, by_step: bool = True) -> np.ndarray:
    """Merge totals into one row per device and close time, sorted by both.

    If ``by_step`` is false, return one row per device with its latest close time. Means are computed as
    offsets from each group's first mean, so constant values accumulate no floating-point error.
    """
    totals = totals[np.lexsort((totals[:, _CLOSES], totals[:, _DEVICE]))]
    bounds = np.array(
        _find_run_boundaries(totals[:, _DEVICE], totals[:, _CLOSES])
        if by_step
        else _find_run_boundaries(totals[:, _DEVICE])
    )
    starts, lengths = bounds[:-1], np.diff(bounds)
    merged = totals[starts]
    merged[:, _CLOSES] = totals[bounds[1:] - 1, _CLOSES]
    merged[:, _COUNT] = np.add.reduceat(totals[:, _COUNT], starts)
    weights = totals[:, _COUNT] / np.repeat(merged[:, _COUNT], lengths)
    with np.errstate(over="ignore"):
        merged[:, _MEAN] += np.add.reduceat(
            weights * (totals[:, _MEAN] - np.repeat(merged[:, _MEAN], lengths)), starts
        )
        delta = totals[:, _MEAN] - np.repeat(merged[:, _MEAN], lengths)
        merged[:, _VARIANCE] = np.add.reduceat(
            weights * (totals[:, _VARIANCE] + delta * delta), starts
        )
    merged[:, _LOW] = np.minimum.reduceat(totals[:, _LOW], starts)
    merged[:, _HIGH] = np.maximum.reduceat(totals[:, _HIGH], starts)
    return merged
