"""Update token counts incrementally after edits, without re-encoding entire documents.

Byte-pair encoding never merges across pre-tokens, so a text's count is the sum over segments of whole
pre-tokens. These counts are held in a per-document segment tree, represented as two plain columns that can be
stored with the document. An edit re-encodes only the affected segments and updates their ancestors' sums.

Segments end only where the two adjacent characters guarantee a pre-token boundary, regardless of the rest of
the text. One character of context on each side of an edit is therefore enough to keep counts exact.
"""

import base64
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlens.llm.batches import (
    ddl_to_arrow_schema,
    map_texts,
    broadcast_model,
    slice_text_batches,
)
from sensorlens.llm.segment_tree import Leaf, SegmentTree
from sensorlens.llm.spans import find_match_spans

RANKS_FILE = "byte_bpe_50k.tiktoken"
SEGMENT_CHARS = 256

# Pre-tokenization pattern for byte-level BPE vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Characters that always end a pre-token: non-whitespace before whitespace, or a letter or digit before punctuation.
_SAFE_TOKEN_BOUNDARY = regex.compile(
    r"\P{White_Space}(?=\p{White_Space})|[\p{L}\p{N}](?=[!-/:-@、。，])"
)

_TOKEN_COUNT_SCHEMA = "n_tokens long, char_tree array<int>, token_tree array<int>"
_EDIT_RESULT_SCHEMA = f"text string, {_TOKEN_COUNT_SCHEMA}, n_tokens_before long, n_edits long, reencoded_chars long"

# (start, exclusive end, replacement text), with offsets in code points.
Edit = tuple[int, int, str]


def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as ranks_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file)
        }
    return tiktoken.Encoding(
        "ranks", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_tokens(
    docs: DataFrame, ranks_path: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and the segment tree (``char_tree``, ``token_tree``) for each row.

    Each row is counted independently and in full, regardless of duplicates or its ID. Null or empty text has
    zero tokens, and special token strings are treated as ordinary text. Other columns are dropped.
    """
    counter = broadcast_model(
        docs.sparkSession, SegmentTokenCounter(load_encoding(ranks_path), segment_chars)
    )

    def count_batch(texts: pa.Array) -> Sequence:
        trees = [counter.value.tree(text or "") for text in texts.to_pylist()]
        return [tree.n_tokens for tree in trees], *zip(*trees)

    return map_texts(docs, "text", ["doc_id", "text"], count_batch, _TOKEN_COUNT_SCHEMA)


def build_pattern_edits(text: Column, replacements: Mapping[str, str]) -> Column:
    """Build edits for :func:`apply_edits` that replace every match of each pattern with its replacement."""

    def build_edits(pattern: str, new_text: str) -> Column:
        return F.transform(
            find_match_spans(text, pattern),
            lambda span: F.struct(
                span["start"].alias("start"),
                span["end"].alias("end"),
                F.lit(new_text).alias("new"),
            ),
        )

    return F.concat(
        *(build_edits(pattern, new_text) for pattern, new_text in replacements.items())
    )


def with_edits(counted_docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Group edit rows (``start``, ``end``, ``new``) by ``doc_id`` and left join them as an ``edits`` array."""
    edits_by_doc = edits.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end", "new")).alias("edits")
    )
    return counted_docs.drop("edits").join(edits_by_doc, "doc_id", "left")


def apply_edits(
    counted_docs: DataFrame, ranks_path: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Apply each row's ``edits`` to its text, segment tree and token count. The result can be edited again.

    Adds ``n_tokens_before``, ``n_edits`` and ``reencoded_chars``. Offsets refer to the original text and are
    clamped to its bounds. Edits are deduplicated and applied in (start, end, text) order; an overlapping edit
    is trimmed to start where the previous one ends. An edit with a null start is ignored, a null end means
    insertion, and a null replacement means deletion. Null document text is treated as empty when edited.
    """
    counter = broadcast_model(
        counted_docs.sparkSession,
        SegmentTokenCounter(load_encoding(ranks_path), segment_chars),
    )
    schema = ddl_to_arrow_schema(_EDIT_RESULT_SCHEMA)

    def edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, "text"):
            rows = []
            for text, char_tree, token_tree, raw_edits in zip(
                batch["text"].to_pylist(), *batch.columns[2:]
            ):
                tree = SegmentTree(
                    char_tree.values.to_numpy().tolist(),
                    token_tree.values.to_numpy().tolist(),
                )
                n_tokens_before = tree.n_tokens
                edits = normalize_edits(raw_edits.as_py() or [], tree.n_chars)
                text, tree, reencoded_chars = (
                    counter.value.edit(text or "", tree, edits)
                    if edits
                    else (text, tree, 0)
                )
                rows.append(
                    (
                        text,
                        tree.n_tokens,
                        *tree,
                        n_tokens_before,
                        len(edits),
                        reencoded_chars,
                    )
                )
            columns = (
                pa.array(values, dtype)
                for values, dtype in zip(zip(*rows), schema.types)
            )
            yield pa.record_batch(
                [batch["doc_id"], *columns], names=["doc_id", *schema.names]
            )

    inputs = counted_docs.select("doc_id", "text", "char_tree", "token_tree", "edits")
    return inputs.mapInArrow(
        edit_batches,
        StructType([inputs.schema["doc_id"], *StructType.fromDDL(_EDIT_RESULT_SCHEMA)]),
    )


def normalize_edits(edits: Iterable[Mapping | None], text_length: int) -> list[Edit]:
    """Deduplicate and sort the edits, clamp them to the text bounds and trim overlaps."""
    unique_edits = {
        (
            edit["start"],
            edit["start"] if edit["end"] is None else edit["end"],
            edit["new"] or "",
        )
        for edit in edits
        if edit and edit["start"] is not None
    }
    normalized, cursor = [], 0
    for start, end, new_text in sorted(unique_edits):
        start = min(max(start, cursor), text_length)
        cursor = min(max(end, start), text_length)
        normalized.append((start, cursor, new_text))
    return normalized


@dataclass
class _EditRegion:
    """A contiguous range of leaves, the text span they cover and the edits within that span."""

    nodes: range
    start: int
    end: int
    edits: list[Edit] = field(default_factory=list)


@dataclass(frozen=True)
class SegmentTokenCounter:
    encoding: tiktoken.Encoding
    segment_chars: int

    def tree(self, text: str) -> SegmentTree:
        return SegmentTree.of(self._leaves(text, self.segment_chars))

    def edit(
        self, text: str, tree: SegmentTree, edits: Sequence[Edit]
    ) -> tuple[str, SegmentTree, int]:
        """Apply normalized edits and return the new text, its tree and the number of re-encoded characters."""
        if tree.n_chars != len(text):
            raise ValueError("the text was changed without its tree; count it again")
        changes, reencoded_chars = [], 0
        for region in _find_edit_regions(tree, edits):
            new_text = _splice_edits(text, region.edits, region.start, region.end)
            # Allow segments to reach twice the configured length before growing the tree.
            chars_per_leaf = -(-len(new_text) // len(region.nodes))
            target_length = (
                chars_per_leaf
                if 0 < chars_per_leaf <= 2 * self.segment_chars
                else self.segment_chars
            )
            changes.append((region.nodes, self._leaves(new_text, target_length)))
            reencoded_chars += len(new_text)
        return (
            _splice_edits(text, edits, 0, len(text)),
            tree.replace(changes),
            reencoded_chars,
        )

    def _leaves(self, text: str, target_length: int) -> list[Leaf]:
        leaves, start = [], 0
        while start < len(text):
            boundary = _SAFE_TOKEN_BOUNDARY.search(text, start + target_length - 1)
            end = boundary.end() if boundary else len(text)
            leaves.append(
                (end - start, len(self.encoding.encode_ordinary(text[start:end])))
            )
            start = end
        return leaves


def _find_edit_regions(tree: SegmentTree, edits: Sequence[Edit]) -> list[_EditRegion]:
    """Find the leaves covering each edit plus one character on each side, merging regions that share a leaf."""
    regions: list[_EditRegion] = []
    for start, end, new_text in edits:
        if not regions or start > regions[-1].end:
            node, *bounds = tree.locate(start - 1)
            regions.append(_EditRegion(range(node, node + 1), *bounds))
        region = regions[-1]
        if end >= region.end:
            node, _, region.end = tree.locate(end)
            region.nodes = range(region.nodes.start, node + 1)
        region.edits.append((start, end, new_text))
    return regions


def _splice_edits(text: str, edits: Sequence[Edit], cursor: int, stop: int) -> str:
    chunks = []
    for start, end, new_text in edits:
        chunks += text[cursor:start], new_text
        cursor = end
    return "".join([*chunks, text[cursor:stop]])
