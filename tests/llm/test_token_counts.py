import pyarrow.parquet as pq
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sensorlens.llm import jobs
from sensorlens.llm.token_counts import (
    RANKS_FILE,
    SegmentTokenCounter,
    apply_edits,
    count_tokens,
    load_encoding,
    normalize_edits,
    with_edits,
)
from sensorlens.llm.vocabularies import resolve_vocabulary_path
from sensorlens.session import materialize, create_small_df
from tests.llm.corpus import make_docs_df, random_words, with_conflicting_columns
from tests.rows import collect_sorted_tuples

RANKS_PATH = resolve_vocabulary_path(RANKS_FILE)
ENCODING = load_encoding(RANKS_PATH)
TEXTS = st.lists(
    st.sampled_from([*" \n\t'.1sé漢。😀\x1c\x85\xa0", "  ", "the", "ll", "'re"]),
    max_size=40,
).map("".join)
EDITS = st.fixed_dictionaries(
    {"start": st.integers(-2, 60), "end": st.none() | st.integers(0, 60), "new": TEXTS}
)


def count(text: str | None) -> int:
    return len(ENCODING.encode_ordinary(text or ""))


@settings(max_examples=600, deadline=None)
@given(TEXTS, st.lists(st.lists(EDITS, max_size=4), max_size=4), st.integers(1, 9))
def test_incremental_count_matches_full_reencoding(text, batches, segment_chars):
    counter = SegmentTokenCounter(ENCODING, segment_chars)
    tree = counter.tree(text)
    for batch in [[], *batches]:
        edits = normalize_edits(batch, len(text))
        expected = text
        for start, end, replacement in reversed(edits):
            expected = expected[:start] + replacement + expected[end:]
        text, tree, _ = counter.edit(text, tree, edits)
        assert (text, tree.n_chars, tree.n_tokens) == (
            expected,
            len(expected),
            count(expected),
        )
        assert all(
            heap[n] == heap[2 * n] + heap[2 * n + 1]
            for heap in tree
            for n in range(1, len(heap) // 2)
        )


def test_apply_edits_updates_token_counts_incrementally(spark):
    long_text = " ".join(random_words(1, 200_000))
    rows = [
        (1, long_text),
        (2, None),
        (3, ""),
        (4, "<|endoftext|>"),
        (4, "<|endoftext|>"),
        (None, "no id"),
        (5, None),
    ]
    counts_df = materialize(
        count_tokens(with_conflicting_columns(make_docs_df(spark, rows)), RANKS_PATH)
    )
    edits = [(1, 700_000, 700_004, " new words")] * 2 + [
        (2, 9, None, "hi"),
        (4, 0, 2, None),
        (3, None, 1, "x"),
    ]
    edits = create_small_df(spark, edits, "doc_id long, start int, end int, new string")
    edited_rows = collect_sorted_tuples(
        apply_edits(with_edits(counts_df, edits), RANKS_PATH),
        "doc_id",
        "text",
        "n_tokens",
        "reencoded_chars",
    )
    expected_texts = [
        "no id",
        long_text[:700_000] + " new words" + long_text[700_004:],
        "hi",
        "",
        "endoftext|>",
        "endoftext|>",
        None,
    ]
    assert [row[1:3] for row in edited_rows] == [
        (text, count(text)) for text in expected_texts
    ]
    assert 0 < edited_rows[1][3] < 600


def test_edit_rejects_tree_built_from_different_text():
    counter = SegmentTokenCounter(ENCODING, 4)
    with pytest.raises(ValueError, match="without its tree"):
        counter.edit("longer text", counter.tree("text"), [(0, 1, "")])


def test_empty_input_returns_no_rows(spark):
    edits_df = create_small_df(spark, [], "doc_id long, start int, end int, new string")
    assert (
        collect_sorted_tuples(
            apply_edits(
                with_edits(count_tokens(make_docs_df(spark, []), RANKS_PATH), edits_df),
                RANKS_PATH,
            )
        )
        == []
    )


def test_cleanup_token_counts_match_reference_tokenizer(spark, medium_data):
    reference_tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path("byte_bpe_50k.json")
    )
    pattern = regex.compile(
        "|".join(f"({subpattern})" for subpattern in jobs.CLEANUP_REPLACEMENTS)
    )
    replacements = list(jobs.CLEANUP_REPLACEMENTS.values())
    expected = [
        (
            doc["doc_id"],
            *(
                len(reference_tokenizer.encode(text).ids)
                for text in (doc["text"], cleaned_text)
            ),
        )
        for doc in pq.read_table(f"{medium_data}/documents.parquet").to_pylist()
        for cleaned_text in [
            pattern.sub(lambda match: replacements[match.lastindex - 1], doc["text"])
        ]
    ]
    actual = collect_sorted_tuples(
        jobs.cleanup_token_counts(spark, medium_data),
        "doc_id",
        "n_tokens",
        "n_tokens_edited",
    )
    assert actual == sorted(expected) and any(
        before > after for _, before, after in actual
    )
