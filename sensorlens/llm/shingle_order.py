"""Sort each document's shingles by their corpus-wide frequency.

One row per shingle would shuffle several times the size of the corpus. Instead, documents are split into
blocks of bounded size. Each block pre-aggregates its shingle counts and sends one packed message to each
hash-range partition, so even a shingle found in a third of the corpus is sent only once per block. The
partitions return global counts for the shingles that also occur in other blocks.

Messages carry 32 bits of each hash, so shingles that collide within a partition are counted together.
Collisions can only inflate a count, and do so equally for all blocks, so the ordering is globally consistent.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.batches import (
    ddl_to_arrow_schema,
    find_run_boundaries,
    slice_text_batches,
)
from sensorlens.llm.frames import broadcast_if_small
from sensorlens.llm.set_relations import Threshold
from sensorlens.llm.shingles import find_sorted, compute_shingle_sets
from sensorlens.session import materialize

# Shingle limit per block, exceeded by at most one document. Each hash-range partition receives about as many.
BLOCK_SHINGLES = 1_000_000
# Fixed per-document overhead added to a block's load on top of the shingle count.
_ROW_OVERHEAD = 32
_BLOCKS_PER_CORE = 4

_MESSAGE_SCHEMA = "block long, part long, keys binary, counts binary"
_MEMBER_SCHEMA = "node long, copies long, size long, shingles array<long>, frequencies array<long>, low long, high long"


def build_ordered_sets(
    texts: DataFrame, distinct_sets: DataFrame, width: int, threshold: Threshold
) -> DataFrame:
    """Return ``Member`` rows for the sets that share enough shingles with the rest of the corpus to possibly match.

    ``distinct_sets`` has one row per distinct set, referencing a row of ``texts`` by ``node`` and ``text_hash``.
    ``low`` and ``high`` in the result are two min-hashes of the shared shingles. They exclude shingles that are far
    rarer than most of the set, so an edit shared by a few near-duplicates does not split them from their group.
    """
    load = F.col("n_shingles") + _ROW_OVERHEAD
    n_sets, total_load = distinct_sets.agg(
        F.count("*"), F.coalesce(F.sum(load), F.lit(0))
    ).first()
    n_partitions = max(
        _BLOCKS_PER_CORE * distinct_sets.sparkSession.sparkContext.defaultParallelism,
        -(-total_load // BLOCK_SHINGLES),
    )
    block_assignments = _assign_blocks(
        distinct_sets.withColumn("load", load), total_load // n_partitions + 1
    )
    blocks = texts.join(
        broadcast_if_small(block_assignments, n_sets), ["node", "text_hash"]
    )
    blocks = blocks.select("block", "node", "copies", "text").groupBy("block")

    counter = _ShingleCounter(
        width,
        n_partitions,
        threshold,
        ddl_to_arrow_schema(_MESSAGE_SCHEMA),
        ddl_to_arrow_schema(_MEMBER_SCHEMA),
    )
    local_counts = blocks.applyInArrow(
        lambda block: counter.send(block), _MESSAGE_SCHEMA
    )
    global_counts = local_counts.groupBy("part").applyInArrow(
        lambda messages: counter.answer(messages), _MESSAGE_SCHEMA
    )
    cogrouped = blocks.cogroup(global_counts.groupBy("block"))
    return materialize(
        cogrouped.applyInArrow(
            lambda block, messages: counter.order(block, messages), _MEMBER_SCHEMA
        )
    )


def _assign_blocks(distinct_sets: DataFrame, block_load: int) -> DataFrame:
    """Assign each distinct set to a ``block``. Sorting by min-hash co-locates similar sets for counting."""

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cumulative_load = 0
        for batch in batches:
            loads = batch["load"].to_numpy()
            local_block_ids = (cumulative_load + np.cumsum(loads) - loads) // block_load
            cumulative_load += loads.sum()
            block_ids = (
                batch["task"].to_numpy().astype(np.int64) << 32
            ) + local_block_ids
            yield batch.select(["node", "text_hash", "copies"]).append_column(
                "block", pa.array(block_ids)
            )

    sorted_sets = distinct_sets.repartitionByRange("low", "node").sortWithinPartitions(
        "low", "node"
    )
    projected = sorted_sets.select(
        "node", "text_hash", "copies", "load", F.spark_partition_id().alias("task")
    )
    return materialize(
        projected.mapInArrow(
            add_block_ids, "node long, text_hash long, copies long, block long"
        )
    )


@dataclass(frozen=True)
class _ShingleCounter:
    width: int
    parts: int
    threshold: Threshold
    messages: pa.Schema
    members: pa.Schema

    def send(self, block: pa.Table) -> pa.Table:
        """Emit one message per hash-range partition with the block's shingles and how many of its sets contain each."""
        shingles, counts, bounds = self._tally(self._sets(block))
        block_id, keys, counts = (
            block["block"][0].as_py(),
            shingles.astype(np.uint32),
            counts.astype(np.uint32),
        )
        rows = [
            {
                "block": block_id,
                "part": part,
                "keys": keys[start:end].tobytes(),
                "counts": counts[start:end].tobytes(),
            }
            for part, (start, end) in bounds.items()
        ]
        return pa.Table.from_pylist(rows, self.messages)

    def answer(self, messages: pa.Table) -> pa.Table:
        """Sum one partition's counts and return, per block, the totals that exceed its counts and their indices."""
        key_arrays = _unpack_arrays(messages["keys"], np.uint32)
        keys = np.concatenate(key_arrays)
        counts = np.concatenate(_unpack_arrays(messages["counts"], np.uint32))
        order = np.argsort(keys)
        runs = find_run_boundaries(keys[order])
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.repeat(
            np.add.reduceat(counts[order], runs[:-1], dtype=np.int64), np.diff(runs)
        )
        rows, part = [], messages["part"][0].as_py()
        for block_id, (start, end) in zip(
            messages["block"].to_pylist(),
            pairwise(np.cumsum([0, *map(len, key_arrays)])),
        ):
            indices = np.flatnonzero(totals[start:end] > counts[start:end]).astype(
                np.uint32
            )
            if len(indices):
                new_counts = totals[start:end][indices]
                rows.append(
                    {
                        "block": block_id,
                        "part": part,
                        "keys": indices.tobytes(),
                        "counts": new_counts.tobytes(),
                    }
                )
        return pa.Table.from_pylist(rows, self.messages)

    def order(self, block: pa.Table, global_counts: pa.Table) -> pa.Table:
        """Return the block's sets that could have a match, with their shared shingles sorted rarest first."""
        shingle_sets = self._sets(block)
        shingles, counts, bounds = self._tally(shingle_sets)
        updates = zip(
            _unpack_arrays(global_counts["keys"], np.uint32),
            _unpack_arrays(global_counts["counts"], np.int64),
        )
        for part, (indices, totals) in zip(global_counts["part"].to_pylist(), updates):
            counts[slice(*bounds[part])][indices] = totals
        shingles = shingles[counts > 1]
        counts = counts[counts > 1]
        copies = dict(zip(block["node"].to_pylist(), block["copies"].to_pylist()))
        rows = []
        for node, shingle_set in shingle_sets.items():
            found, indices = find_sorted(shingles, shingle_set)
            prefix_length = (
                len(indices) - self.threshold.least_overlap(len(shingle_set)) + 1
            )
            if prefix_length > 0:
                shared = shingle_set[found]
                frequencies = counts[indices]
                order = np.argsort(frequencies, kind="stable")
                frequent = shared[
                    2 * frequencies >= frequencies[order[prefix_length - 1]]
                ]
                values = (
                    node,
                    copies[node],
                    len(shingle_set),
                    shared[order],
                    frequencies[order[:prefix_length]],
                    *frequent[[0, -1]],
                )
                rows.append(dict(zip(self.members.names, values)))
        return pa.Table.from_pylist(rows, self.members)

    def _sets(self, block: pa.Table) -> dict[int, np.ndarray]:
        return {
            node: shingles
            for batch in slice_text_batches(block.to_batches(), "text")
            for node, shingles in zip(
                batch["node"].to_pylist(),
                compute_shingle_sets(batch["text"], self.width),
            )
        }

    def _tally(
        self, shingle_sets: dict[int, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, dict[int, tuple[int, int]]]:
        """Return the block's sorted distinct shingles, their counts, and each hash-range partition's slice bounds."""
        all_shingles = np.sort(np.concatenate(list(shingle_sets.values())))
        runs = find_run_boundaries(all_shingles)
        shingles = all_shingles[runs[:-1]]
        partition_ids = (shingles >> 32) * self.parts >> 32
        bounds = find_run_boundaries(partition_ids)
        return (
            shingles,
            np.diff(runs),
            dict(zip(partition_ids[bounds[:-1]].tolist(), pairwise(bounds.tolist()))),
        )


def _unpack_arrays(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(packed, dtype) for packed in column.to_pylist()]
