import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorlens.llm.cutting_stock import plan_patterns, solve_relaxation
from sensorlens.llm.jobs import packed_pieces
from sensorlens.llm.packing import (
    TOKENIZER_FILE,
    TokenIdEncoder,
    assemble_sequences,
    tokenize_and_chunk,
    pack,
)
from sensorlens.llm.vocabularies import resolve_vocabulary_path
from sensorlens.session import materialize, create_small_df
from tests.llm.corpus import make_docs_df, random_words, with_conflicting_columns
from tests.rows import collect_sorted_tuples

PATH = resolve_vocabulary_path(TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(PATH)


def encode_token_ids(text: str | None) -> np.ndarray:
    return np.array(
        [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def sequence_lengths(chunks) -> list[int]:
    """Return each sequence's token count, asserting that sequences are numbered from 0 and packed without gaps."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_packs_every_token_exactly_once_with_little_padding(spark, medium_data):
    chunks = packed_pieces(spark, medium_data).collect()
    expected = [
        (
            doc["doc_id"],
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(ids[start : start + 2048]),
            len(ids),
        )
        for doc in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
        for ids in [encode_token_ids(doc["text"])]
        for start in range(0, len(ids), 2048)
    ]
    lengths = sequence_lengths(chunks)
    assert sorted(chunk[:5] for chunk in chunks) == sorted(expected)
    assert max(lengths) <= 2048 and sum(lengths) > 0.99 * 2048 * len(lengths)


def test_edge_case_documents_round_trip_through_sequences(spark):
    texts = {
        1: None,
        2: "",
        3: " ".join(random_words(1, 30_000)),
        None: "no id",
        4: "a " * 15,
        5: "twice the same",
    }
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*texts.items(), *[(5, texts[5])] * 40])
    )
    packed_df = materialize(
        pack(with_conflicting_columns(tokenize_and_chunk(docs_df, PATH, 16)), 16)
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 16, pad_id=7).collect()
    }
    chunks = packed_df.collect()
    ids = {doc_id: encode_token_ids(text).tolist() for doc_id, text in texts.items()}
    for chunk in chunks:
        packed_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset :
        ][: chunk.length]
        assert (
            packed_ids.tolist()
            == ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        )
    assert sum(sequence_lengths(chunks)) == sum(map(len, ids.values())) + 40 * len(
        ids[5]
    )
    for row in sequences.values():
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (16 - row.n_tokens)
        )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    chunks_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0L AS start", "if(id % 3 = 0, 333, id % 1001 + 1) AS length"
    )
    single_partition, multi_partition = (
        sorted(
            pack(
                chunks_df.repartition(num_partitions), 1001, planned_sizes=50
            ).collect()
        )
        for num_partitions in (1, 7)
    )
    assert (
        single_partition == multi_partition
        and max(sequence_lengths(single_partition)) <= 1001
    )


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert (
        collect_sorted_tuples(pack(tokenize_and_chunk(make_docs_df(spark, []), PATH)))
        == []
    )
    with pytest.raises(ValueError, match="fit"):
        pack(
            create_small_df(
                spark, [(1, 0, 2049)], "doc_id long, start long, length long"
            )
        )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    encoder = TokenIdEncoder(resolve_vocabulary_path(name))
    reference = Tokenizer.from_file(resolve_vocabulary_path(name))
    parts = st.sampled_from(
        [*" \n\t\v\f\r\x1c\x85\xa0'sΣİ\u0301e1.漢😀\0", "<|endoftext|>", "'ll", "The"]
    )

    @settings(deadline=None)
    @given(
        st.lists(
            st.none() | st.lists(parts, max_size=20).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder(pa.array(texts, pa.string()))
        ]
        assert actual == [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)))
def test_planned_patterns_meet_demand_exactly(demand):
    slot_counts = Counter()
    for pattern, count in plan_patterns(demand, 40).items():
        assert sum(pattern) <= 40 and count > 0
        for size in pattern:
            slot_counts[size] += count
    assert slot_counts == demand


def test_column_generation_finds_optimum_missed_by_first_fit_decreasing():
    """First-fit decreasing needs 11,000 sequences for this textbook case."""
    demand = {23: 12_000, 26: 6000, 27: 6000, 51: 6000}
    patterns, pattern_counts = solve_relaxation(
        np.array(list(demand)), np.array(list(demand.values())), 100
    )
    assert pattern_counts @ patterns == pytest.approx(list(demand.values()))
    assert sum(plan_patterns(demand, 100).values()) == 9000
