"""Pack tokenized documents into training sequences with little padding.

A document is split into chunks only if it exceeds the sequence length. Packing is solved as a cutting-stock
problem over a fixed-size histogram of chunk lengths. Spark then ranks the chunks of each length, and the
rank alone determines a chunk's pattern, sequence and slot.
"""

import os
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlens.llm.batches import Words, map_texts, broadcast_model
from sensorlens.llm.cutting_stock import Pattern, plan_patterns
from sensorlens.session import materialize, create_small_df

TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1
# Lengths are rounded up to at most this many distinct sizes to bound the size of the linear program.
PLANNED_SIZES = 512

# Chunks of the same size are ranked in hash buckets of up to roughly this many rows.
_ROWS_PER_BUCKET = 1_000_000
_MIN_BUCKETS = 64
_MAX_CACHE_BYTES = 32 << 20
_WORD_BATCH_SIZE = 2_000
_TOKEN_ID_DTYPE = np.dtype("<u4")


class TokenIdEncoder:
    """Encode texts as token ids, serialized as little-endian uint32.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a word's encoding is independent of
    context, so words are encoded once and cached. Other tokenizers encode whole texts. When broadcast, the
    encoder lives as long as its Python worker, so the cache is reused across tasks.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._by_word = bool(word_suffix) and self._encode(["a \t\n\v\f\rb"]) == [
            b"".join(self._encode(["a", "b"]))
        ]
        self._known = pa.table(
            {
                "word": pa.array([], pa.large_string()),
                "ids": pa.array([], pa.large_binary()),
            }
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return self._encode(texts.fill_null("").to_pylist())
        words = Words.of(texts)
        ids = self._ids_of(words.vocabulary.cast(pa.large_string())).take(words.codes)
        separator = pa.scalar(b"", pa.large_binary())
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.bounds, ids), separator
        ).to_pylist()

    def _ids_of(self, vocabulary: pa.Array) -> pa.Array:
        vocab_indices = pc.index_in(self._known["word"], vocabulary)
        cached_indices = vocab_indices.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(vocab_indices.is_valid())
        new_indices = np.delete(np.arange(len(vocabulary)), cached_indices)
        new_words = vocabulary.take(new_indices)
        batches = (
            new_words[start : start + _WORD_BATCH_SIZE].to_pylist()
            for start in range(0, len(new_words), _WORD_BATCH_SIZE)
        )
        new_ids = pa.array(
            [ids for batch in batches for ids in self._encode(batch)], pa.large_binary()
        )
        if self._known.nbytes > _MAX_CACHE_BYTES:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = self._known.slice(0, len(self._known) * 3 // 4)
        if len(new_words):
            self._known = pa.concat_tables(
                [self._known, pa.table({"word": new_words, "ids": new_ids})]
            )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([cached_indices, new_indices]))
        )

    def _encode(self, texts: list[str]) -> list[bytes]:
        # Spark already runs one task per core, so tokenizer threads would only add CPU contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        ]


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the ids into sequence-length chunks plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (serialized as little-endian uint32).
    A null or empty text produces only the EOS token. Each row is treated as a separate document regardless
    of its id, including duplicates. Other columns are dropped.
    """
    eos_bytes = np.array([eos_id], _TOKEN_ID_DTYPE).tobytes()
    bytes_per_chunk = sequence_tokens * _TOKEN_ID_DTYPE.itemsize
    encoder = broadcast_model(docs.sparkSession, TokenIdEncoder(tokenizer_path))

    def tokenize_batch(texts: pa.Array) -> Sequence:
        encoded_docs = [ids + eos_bytes for ids in encoder.value(texts)]
        chunks = [
            [
                ids[start : start + bytes_per_chunk]
                for start in range(0, len(ids), bytes_per_chunk)
            ]
            for ids in encoded_docs
        ]
        return [len(ids) // _TOKEN_ID_DTYPE.itemsize for ids in encoded_docs], chunks

    tokenized_df = map_texts(
        docs,
        "text",
        ["doc_id"],
        tokenize_batch,
        "doc_tokens long, pieces array<binary>",
    )
    return tokenized_df.select(
        "doc_id", "doc_tokens", F.posexplode("pieces").alias("number", "ids")
    ).select(
        "doc_id",
        (F.col("number").cast("long") * sequence_tokens).alias("start"),
        F.expr(f"length(ids) div {_TOKEN_ID_DTYPE.itemsize}").alias("length"),
        "doc_tokens",
        "ids",
    )


def pack(
    chunks_df: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    planned_sizes: int = PLANNED_SIZES,
) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset`` within that sequence, leaving no gaps.

    ``chunks_df`` must have ``doc_id``, ``start`` and ``length``. Other columns pass through, except existing
    ``sequence_id`` and ``offset`` columns, which are replaced. Chunks of the same size are ranked by a hash of
    id and start, so the result is independent of partitioning; duplicate rows each get their own slot. Empty
    input returns an empty result. Raises ``ValueError`` if a length is null, 0 or exceeds ``sequence_tokens``.
    """
    tokens_per_unit = -(-sequence_tokens // planned_sizes)
    capacity = sequence_tokens // tokens_per_unit
    size = F.least(F.ceil(F.col("length") / tokens_per_unit), F.lit(capacity))
    chunk_struct = F.struct(
        *(f"`{name}`" for name in chunks_df.drop("sequence_id", "offset").columns)
    ).alias("piece")
    size_or_zero = F.when(F.col("length").between(1, sequence_tokens), size).otherwise(
        0
    )
    sized_df = materialize(chunks_df.select(chunk_struct, size_or_zero.alias("size")))
    demand = dict(sized_df.groupBy("size").count().collect())
    rank_ranges_df = _build_rank_ranges(
        chunks_df.sparkSession, plan_patterns(demand, capacity)
    )

    preceding_window = (
        Window.partitionBy("sequence_id")
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _rank_within_size(
            sized_df, max(_MIN_BUCKETS, sum(demand.values()) // _ROWS_PER_BUCKET)
        )
        .join(F.broadcast(rank_ranges_df), "size")
        .where("first_rank <= rank AND rank < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (rank - first_rank) div per_sequence"),
        )
        .withColumn("slot", F.expr("first_slot + (rank - first_rank) % per_sequence"))
        .withColumn(
            "offset", F.coalesce(F.sum("piece.length").over(preceding_window), F.lit(0))
        )
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    packed_df: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``n_tokens``, chunk ``offsets`` and ``ids``.

    Each sequence is padded to ``sequence_tokens`` unless its token count is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        sequence_tokens
    )
    padded_ids = F.rpad(
        concatenated_ids,
        (padded_length * _TOKEN_ID_DTYPE.itemsize).cast("int"),
        F.lit(np.array([pad_id], _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _rank_within_size(sized_df: DataFrame, n_buckets: int) -> DataFrame:
    """Add a zero-based ``rank`` per size by sorting only within hash buckets and adding cumulative bucket counts."""
    bucketed_df = sized_df.withColumn(
        "lane", F.pmod(F.xxhash64("piece.doc_id", "piece.start"), F.lit(n_buckets))
    )
    bucket_offset = F.sum(F.count("*")).over(
        Window.partitionBy("size").orderBy("lane")
    ) - F.count("*")
    offsets_df = bucketed_df.groupBy("size", "lane").agg(bucket_offset.alias("before"))
    bucket_window = Window.partitionBy("size", "lane").orderBy(
        "piece.doc_id", "piece.start", "piece.length"
    )
    return bucketed_df.join(offsets_df, ["size", "lane"]).withColumn(
        "rank", F.col("before") + F.row_number().over(bucket_window) - 1
    )


def _build_rank_ranges(spark: SparkSession, plan: dict[Pattern, int]) -> DataFrame:
    """Return the rank range assigned to each (pattern, size) pair. The number of sizes bounds the row count."""
    rows, next_rank = [], defaultdict(int)
    patterns = sorted(plan, reverse=True)
    for pattern, (first_sequence, end_sequence) in zip(
        patterns, pairwise(np.cumsum([0, *map(plan.get, patterns)]).tolist())
    ):
        for size, per_sequence in Counter(pattern).items():
            first_rank, next_rank[size] = (
                next_rank[size],
                next_rank[size] + (end_sequence - first_sequence) * per_sequence,
            )
            rows.append(
                (
                    size,
                    first_rank,
                    next_rank[size],
                    first_sequence,
                    per_sequence,
                    pattern.index(size),
                )
            )
    schema = "size long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_slot long"
    return create_small_df(spark, rows, schema)
