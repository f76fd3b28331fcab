"""Exact Jaccard similarity self-join of documents on their word shingles, using set-relation skipping.

1. Deduplicate documents with identical shingle sets, keeping one representative per set.
2. Order shingles by corpus frequency for prefix filtering. Two sets can match only if their prefixes
   overlap, so boilerplate does not generate candidate pairs from otherwise different documents.
3. Group highly similar sets into families of bounded size, stored as an anchor plus per-member deltas.
4. Build an inverted index of family prefixes and probe each posting list in blocks, skipping by position.
5. For each candidate pair of families, derive the members' overlaps from their anchor's.

In a large group of near-duplicates, sets close to the consensus are guaranteed to match and are counted as a
clique in linear time. The rest are compared one family pair at a time across many tasks, which emit link
counts and a spanning forest rather than document pairs. Family assignment affects only performance, never
recall. Shingles and anchors are compared by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress, groupby, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlens.llm.batches import ddl_to_arrow_schema, map_texts
from sensorlens.llm.cliques import in_clique, settle_cliques, family_unit_id
from sensorlens.llm.components import (
    LINKED_NODES_SCHEMA,
    assign_component_ids,
    build_linked_batch,
    find_local_roots,
)
from sensorlens.llm.frames import broadcast_if_small
from sensorlens.llm.set_relations import (
    IndexEntry,
    Family,
    Member,
    Threshold,
    find_consensus_shingles,
    build_index_entries,
    probe_posting_list,
)
from sensorlens.llm.shingle_order import build_ordered_sets
from sensorlens.llm.shingles import find_sorted, compute_shingle_sets
from sensorlens.operators.shards import salted_join
from sensorlens.session import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75
# Start a new family once the current one reaches this many members or shingles.
MAX_FAMILY_MEMBERS = 512
MAX_FAMILY_SHINGLES = 500_000
# Smaller groups of similar sets skip clique detection and are compared directly.
MIN_CLIQUE_MEMBERS = 16
# Longer posting lists are split into segments of about this size; each segment pair is probed separately.
POSTING_SEGMENT_SIZE = 1024

_PAIR_BATCH_SIZE = 500_000
_FAMILY_ARRAY_COLUMNS = (*Family._fields, "shingle", "size", "tail")
_FAMILY_SCHEMA = ", ".join(
    [
        "family long",
        "slack long",
        *(f"{name} array<long>" for name in _FAMILY_ARRAY_COLUMNS),
    ]
)


def jaccard_join(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
    family_members: int = MAX_FAMILY_MEMBERS,
    list_segment: int = POSTING_SEGMENT_SIZE,
) -> DataFrame:
    """Link documents whose ``shingle_size``-word shingles have a Jaccard similarity of at least ``similarity``.

    Returns one row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its
    connected component) and ``n_links`` (the number of other documents directly linked to it).

    Null or blank texts have no shingles and never match; long texts are not truncated. Rows with a null
    ``doc_id`` are dropped. Rows sharing a ``doc_id`` are deduplicated, keeping the text with the smallest
    hash. Other columns are ignored, and empty input returns an empty result.
    """
    labelled_df = _label_components(
        docs, Threshold.of(similarity), shingle_size, family_members, list_segment
    )
    return labelled_df.select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_size: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`jaccard_join` component, preserving all columns."""
    labelled_df = _label_components(
        docs,
        Threshold.of(similarity),
        shingle_size,
        MAX_FAMILY_MEMBERS,
        POSTING_SEGMENT_SIZE,
    )
    canonical_df = materialize(
        labelled_df.where("doc_id = component_id").select(
            "doc_id", "text_hash", "n_rows"
        )
    )

    def filter_docs(keys_df: DataFrame) -> DataFrame:
        join_condition = (docs["doc_id"] == keys_df["doc_id"]) & (
            F.xxhash64(docs["text"]) == keys_df["text_hash"]
        )
        return docs.join(broadcast_if_small(keys_df), join_condition, "left_semi")

    # Only rows with duplicate ids need the deduplication shuffle.
    return filter_docs(canonical_df.where("n_rows = 1")).unionByName(
        filter_docs(canonical_df.where("n_rows > 1")).dropDuplicates(["doc_id"])
    )


def _label_components(
    docs: DataFrame,
    threshold: Threshold,
    shingle_size: int,
    family_members: int,
    list_segment: int,
) -> DataFrame:
    texts_df = docs.select(
        F.col("doc_id").cast("long").alias("node"),
        "text",
        F.xxhash64("text").alias("text_hash"),
    )
    texts_df = texts_df.where("node IS NOT NULL")
    profiles_df = materialize(_build_set_profiles(texts_df, shingle_size))
    distinct_sets_df = materialize(
        profiles_df.where("n_shingles > 0")
        .groupBy("digest", "n_shingles", "low")
        .agg(
            F.min("node").alias("node"),
            F.min_by("text_hash", "node").alias("text_hash"),
            F.count("*").alias("copies"),
        )
    )
    families_df = materialize(
        _build_families(
            build_ordered_sets(texts_df, distinct_sets_df, shingle_size, threshold),
            threshold,
            family_members,
        )
    )
    clique_links_df, unresolved_pairs_df = settle_cliques(
        families_df,
        _find_candidate_pairs(families_df, threshold, list_segment),
        threshold,
    )
    links_df = _compute_links(families_df, unresolved_pairs_df, threshold).unionByName(
        clique_links_df
    )
    labels_df = (
        assign_component_ids(distinct_sets_df, links_df)
        .where("n_links > 0")
        .select("digest", "component_id", "n_links")
    )
    return salted_join(profiles_df, labels_df, ["digest"], "node", "left").select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.coalesce("component_id", "node").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "text_hash",
        "n_rows",
    )


def _build_set_profiles(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return one row per id with the size, 128-bit digest and minimum hash of its shingle set."""

    def profile_batch(batch: pa.Array) -> tuple[list, list, list]:
        shingle_sets = compute_shingle_sets(batch, shingle_size)
        digests = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ]
        return (
            [len(shingles) for shingles in shingle_sets],
            digests,
            [shingles[0] if len(shingles) else 0 for shingles in shingle_sets],
        )

    profiles_df = map_texts(
        texts_df,
        "text",
        ["node", "text_hash"],
        profile_batch,
        "n_shingles long, digest binary, low long",
    )
    canonical_profile = F.min(
        F.struct("text_hash", "n_shingles", "digest", "low")
    ).alias("chosen")
    return (
        profiles_df.groupBy("node")
        .agg(canonical_profile, F.count("*").alias("n_rows"))
        .select("node", "n_rows", "chosen.*")
    )


def _build_families(
    members_df: DataFrame, threshold: Threshold, family_members: int
) -> DataFrame:
    """Group sets that share both min-hashes into families. Partitioning by id too spreads skewed groups across tasks."""
    schema = ddl_to_arrow_schema(_FAMILY_SCHEMA)

    def build_family_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, n_shingles = [], 0
        for _, group in groupby(_iter_keyed_members(batches), key=lambda item: item[0]):
            for members, anchor, slack in _split_into_families(
                (member for _, member in group), threshold, family_members
            ):
                values = (
                    members[0].node,
                    slack,
                    *Family.of(members, anchor),
                    *build_index_entries(members),
                )
                rows.append(dict(zip(schema.names, values)))
                n_shingles += sum(member.size for member in members)
                if n_shingles >= MAX_FAMILY_SHINGLES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_shingles = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    sort_keys = ("low", "high", "node")
    families_df = (
        members_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_family_batches, _FAMILY_SCHEMA)
    )
    return families_df.withColumn("unit", family_unit_id())


def _iter_keyed_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], Member]]:
    for batch in batches:
        scalar_columns = (
            batch[name].to_pylist()
            for name in ("low", "high", "node", "copies", "size")
        )
        for low, high, node, copies, size, *arrays in zip(
            *scalar_columns, batch["shingles"], batch["frequencies"]
        ):
            yield (low, high), Member(
                node,
                copies,
                size,
                *(array.values.to_numpy().copy() for array in arrays),
            )


def _split_into_families(
    group: Iterable[Member], threshold: Threshold, family_members: int
) -> Iterator[tuple[list[Member], np.ndarray | None, int | None]]:
    """Yield ``(members, anchor, slack)`` for each family in a group; anchor and slack are None outside cliques.

    Sets too far from the consensus are buffered across chunks so that they also form full-size families.
    """
    pending = []
    for chunk in _chunk_members(group, family_members):
        if len(chunk) >= min(MIN_CLIQUE_MEMBERS, family_members):
            anchor = find_consensus_shingles(chunk)
            slacks = np.array(
                [
                    threshold.slack(
                        find_sorted(anchor, member.shingles)[0].sum(), member.size
                    )
                    for member in chunk
                ]
            )
            clique_mask = threshold.surely_link(slacks, slacks, len(anchor))
            if 2 * clique_mask.sum() > len(chunk):
                yield list(compress(chunk, clique_mask)), anchor, slacks[
                    clique_mask
                ].min()
                chunk = list(compress(chunk, ~clique_mask))
        if chunk:
            *full_chunks, pending = _chunk_members(pending + chunk, family_members)
            yield from ((members, None, None) for members in full_chunks)
    if pending:
        yield pending, None, None


def _chunk_members(
    members: Iterable[Member], family_members: int
) -> Iterator[list[Member]]:
    chunk, n_shingles = [], 0
    for member in members:
        chunk.append(member)
        n_shingles += member.size
        if len(chunk) == family_members or n_shingles >= MAX_FAMILY_SHINGLES:
            yield chunk
            chunk, n_shingles = [], 0
    if chunk:
        yield chunk


def _find_candidate_pairs(
    families_df: DataFrame, threshold: Threshold, list_segment: int
) -> DataFrame:
    """Return the distinct pairs of units that share a posting list and pass the positional filter.

    Each clique is indexed as a single family.
    """
    entry_columns = F.col("unit").alias("family"), F.inline(
        F.arrays_zip("shingle", "size", "tail")
    )
    loosest_bounds = F.min("size").alias("size"), F.max("tail").alias("tail")
    clique_entries_df = (
        families_df.where(in_clique())
        .select(*entry_columns)
        .groupBy("family", "shingle")
        .agg(*loosest_bounds)
    )
    entries_df = (
        families_df.where(~in_clique())
        .select(*entry_columns)
        .unionByName(clique_entries_df)
    )
    segment_counts_df = entries_df.groupBy("shingle").agg(
        F.ceil(F.count("*") / list_segment).alias("segments")
    )
    long_lists_df = broadcast_if_small(
        materialize(segment_counts_df.where("segments > 1"))
    )
    n_segments = F.coalesce("segments", F.lit(1))
    segmented_df = (
        entries_df.join(long_lists_df, "shingle", "left")
        .withColumn("own", F.pmod(F.xxhash64("family"), n_segments))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_segments - 1)))
        .withColumns(
            {"first": F.least("own", "other"), "second": F.greatest("own", "other")}
        )
        .select("shingle", "first", "second", "own", *IndexEntry._fields)
    )

    def probe_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_numpy().tolist() for column in batch.columns))
        )
        for (_, first, second), group in groupby(rows, key=lambda row: row[:3]):
            entries_by_segment = {first: [], second: []}
            for *_, segment, size, tail, family in group:
                entries_by_segment[segment].append(IndexEntry(size, tail, family))
            yield from probe_posting_list(
                entries_by_segment[first], entries_by_segment[second], threshold
            )

    def build_pair_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = probe_segments(batches)
        while distinct_pairs := set(islice(pairs, _PAIR_BATCH_SIZE)):
            yield pa.record_batch(
                [pa.array(ids, pa.int64()) for ids in zip(*distinct_pairs)],
                names=["left_id", "right_id"],
            )

    partition_keys = ("shingle", "first", "second")
    sorted_df = segmented_df.repartition(*partition_keys).sortWithinPartitions(
        *partition_keys
    )
    return sorted_df.mapInArrow(
        build_pair_batches, "left_id long, right_id long"
    ).distinct()


def _compute_links(
    families_df: DataFrame, candidates_df: DataFrame, threshold: Threshold
) -> DataFrame:
    """Compute links between candidate family pairs and within each family that is not part of a clique."""
    family_struct = F.struct(*Family._fields)
    indexed_df = families_df.where(F.size("shingle") > 0)
    for side in ("left", "right"):
        side_df = indexed_df.select(
            F.col("family").alias(f"{side}_id"), family_struct.alias(side)
        )
        candidates_df = candidates_df.join(side_df, f"{side}_id")
    self_pairs_df = families_df.where(~in_clique() & (F.size("nodes") > 1)).select(
        family_struct.alias("left")
    )
    pairs_df = candidates_df.select("left", "right").unionByName(
        self_pairs_df, allowMissingColumns=True
    )
    return pairs_df.mapInArrow(
        partial(_compare_family_pairs, threshold), LINKED_NODES_SCHEMA
    )


def _compare_family_pairs(
    threshold: Threshold, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def unpack_family(record: pa.StructScalar) -> Family | None:
        return (
            Family(*(record[name].values.to_numpy() for name in Family._fields))
            if record.is_valid
            else None
        )

    for batch in filter(len, batches):
        pairs = zip(
            map(unpack_family, batch["left"]), map(unpack_family, batch["right"])
        )
        yield pa.concat_batches(
            [_link_members(left, right, threshold) for left, right in pairs]
        )


def _link_members(
    left: Family, right: Family | None, threshold: Threshold
) -> pa.RecordBatch:
    other = right or left
    adjacency = left.overlaps(other) >= threshold.needed_overlap(
        left.sizes[:, None], other.sizes
    )
    if right is None:
        np.fill_diagonal(adjacency, False)
        return build_linked_batch(
            left.nodes,
            find_local_roots(len(left.nodes), *np.nonzero(adjacency)),
            adjacency @ left.copies,
        )
    node_ids, (left_indices, right_indices) = np.concatenate(
        [left.nodes, right.nodes]
    ), np.nonzero(adjacency)
    roots = find_local_roots(
        len(node_ids), left_indices, right_indices + len(left.nodes)
    )
    return build_linked_batch(
        node_ids,
        roots,
        np.concatenate([adjacency @ right.copies, left.copies @ adjacency]),
    )
