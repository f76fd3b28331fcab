"""Utilities for processing text with NumPy and Arrow in size-bounded batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target bytes of text per slice. A slice can exceed this by at most one text.
SLICE_BYTES = 2 << 20


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a fixed-size model along with its code, so executors don't need this package installed.

    Each Python worker deserializes the model once and reuses it across tasks.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_texts(
    df: DataFrame,
    text_col: str,
    keep_cols: Sequence[str],
    func: Callable[[pa.Array], Sequence],
    added_ddl: str,
) -> DataFrame:
    """Return ``keep_cols`` for every row, followed by the columns in ``added_ddl`` computed from ``text_col``.

    ``func`` maps an array of texts to one sequence of values per added column. An added column
    replaces any input column with the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough_cols = [
        name for name in keep_cols if name.lower() not in added_schema.names
    ]
    output_cols = [*passthrough_cols, *added_schema.names]
    added_types = to_arrow_schema(added_schema).types

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, text_col):
            arrays = [
                pa.array(values, dtype)
                for values, dtype in zip(
                    func(batch[text_col]), added_types, strict=True
                )
            ]
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_cols), *arrays],
                names=output_cols,
            )

    input_df = df.select(
        *(f"`{name}`" for name in dict.fromkeys([*passthrough_cols, text_col]))
    )
    return input_df.mapInArrow(
        map_batches,
        StructType(
            [*(input_df.schema[name] for name in passthrough_cols), *added_schema]
        ),
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], text_col: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of about ``SLICE_BYTES``. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[text_col]).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_boundaries((np.cumsum(sizes) - sizes) // SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)
            # Workers are reused across tasks, so Arrow would otherwise retain one job's peak memory during the next.
            pa.default_memory_pool().release_unused()


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive bounds. Empty runs sum to 0."""
    sums = np.zeros(len(bounds) - 1, values.dtype)
    is_nonempty = bounds[:-1] < bounds[1:]
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return sums


class Words(NamedTuple):
    """Texts split on ASCII whitespace and dictionary-encoded, so each distinct word is processed only once.

    The words of text ``i`` are the entries ``codes[bounds[i]:bounds[i + 1]]`` of ``vocabulary``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )
