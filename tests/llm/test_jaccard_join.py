import math
import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorlens.llm.cliques import settle_cliques
from sensorlens.llm.components import connected_components
from sensorlens.llm.jaccard_join import drop_near_duplicates, jaccard_join
from sensorlens.llm.set_relations import (
    IndexEntry,
    Family,
    Member,
    Threshold,
    probe_posting_list,
)
from sensorlens.session import create_small_df
from tests.llm.corpus import (
    reference_connected_components,
    make_docs_df,
    random_words,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_tuples


def brute_force_clusters(texts, similarity="0.75", width=5) -> list[tuple]:
    shingles = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles.append(
            {
                tuple(words[i : i + width])
                for i in range(max(1, len(words) - width + 1))
                if words
            }
        )
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b])
        >= Fraction(similarity) * len(shingles[a] | shingles[b])
        > 0
    ]
    return [
        (doc_id, len(shingles[doc_id]), *root_and_degree)
        for doc_id, root_and_degree in sorted(
            reference_connected_components(range(len(shingles)), edges).items()
        )
    ]


def make_near_duplicate_texts(seed: int, count: int) -> list[str]:
    """Generate texts by lightly editing earlier ones, so that many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    passage = random_words(seed, 60)
    texts = [
        random_words(seed + 1, 80),
        random_words(seed + 2, 12),
        passage + random_words(seed + 3, 9),
        random_words(seed + 4, 200) + passage,
    ]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 2)] = random_words(
                rng.randrange(6), rng.randint(0, 2)
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("similarity", "width", "sizes"),
    [
        ("0.75", 5, {}),
        ("0.75", 5, {"family_members": 3, "list_segment": 4}),
        ("0.5", 2, {"family_members": 20}),
    ],
)
def test_link_counts_and_components_match_brute_force(spark, similarity, width, sizes):
    texts = make_near_duplicate_texts(width + len(sizes), 300)
    result_df = jaccard_join(
        make_docs_df(spark, texts), float(similarity), width, **sizes
    )
    assert collect_sorted_tuples(result_df) == brute_force_clusters(
        texts, similarity, width
    )


def make_edited_copies(count: int, edit_counts: list[int]) -> list[str]:
    """Generate copies of one text with some words replaced. With so few replacement words, many share an edit."""
    rng = random.Random(count)
    original = random_words(7, 200)
    texts = []
    for _ in range(count):
        positions = rng.sample(range(len(original)), rng.choice(edit_counts))
        texts.append(
            " ".join(
                rng.choice("xyz") if i in positions else word
                for i, word in enumerate(original)
            )
        )
    return texts


def test_clique_and_neighboring_copies_match_brute_force(spark):
    texts = make_edited_copies(500, [0, *[1, 2] * 6, 3, 3, 4, 5, 7])
    assert collect_sorted_tuples(
        jaccard_join(make_docs_df(spark, texts), family_members=8)
    ) == brute_force_clusters(texts)


def test_counts_near_duplicates_without_comparing_most_family_pairs(spark, monkeypatch):
    counts = {}

    def spy_settle_cliques(families_df, unit_pairs_df, threshold):
        resolved_df, unresolved_df = settle_cliques(
            families_df, unit_pairs_df, threshold
        )
        counts.update(families=families_df.count(), compared=unresolved_df.count())
        return resolved_df, unresolved_df

    monkeypatch.setattr(
        "sensorlens.llm.jaccard_join.settle_cliques", spy_settle_cliques
    )
    result_df = jaccard_join(
        make_docs_df(spark, make_edited_copies(8000, [2])), family_members=32
    )
    assert set(collect_sorted_tuples(result_df, "component_id", "n_links")) == {
        (0, 7999)
    }
    assert (
        counts["families"] < 300 and counts["compared"] < math.comb(8000 // 32, 2) / 4
    )


def test_handles_edge_case_texts_and_similarity_at_threshold(spark, tiny_shards):
    long_doc_words = random_words(1, 150_000)
    texts = [
        None,
        "",
        " \n\t",
        None,
        "One",
        "oNE\x0b",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "b a",
        "x " * 4,
        "x " * 5,
        "x " * 99,
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g h i j",
        " ".join(long_doc_words),
        " ".join(long_doc_words[9000:]),
    ]
    texts += ["one text that a third of all rows hold"] * 60
    actual = collect_sorted_tuples(
        jaccard_join(with_conflicting_columns(make_docs_df(spark, texts)))
    )
    assert actual == brute_force_clusters(texts)
    assert [row[2] for row in actual[14:19]] == [14, 14, 16, 17, 17]


def test_keeps_one_row_per_cluster_with_duplicate_rows(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A b"),
        (None, "lost"),
        (-3, None),
        (4, None),
        (9, "either"),
        (9, "or"),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_tuples(
        deduped_df, "doc_id"
    ) == [(-3,), (4,), (5,), (9,)]


def test_handles_empty_input(spark):
    assert collect_sorted_tuples(jaccard_join(make_docs_df(spark, []))) == []


@given(
    st.lists(
        st.lists(st.sets(st.integers(-9, 9), min_size=1), min_size=1, max_size=5),
        min_size=2,
        max_size=2,
    )
)
def test_family_overlaps_are_exact_for_arbitrary_members(groups):
    left, right = (
        Family.of(
            [
                Member(0, 1, len(shingles), np.array(list(shingles)), None)
                for shingles in group
            ]
        )
        for group in groups
    )
    assert left.overlaps(right).tolist() == [
        [len(a & b) for b in groups[1]] for a in groups[0]
    ]


@given(st.lists(st.sets(st.integers(0, 44), max_size=4), min_size=4, max_size=4))
def test_slack_bound_has_no_false_positives(differences):
    threshold = Threshold.of(0.75)
    left, left_anchor, right, right_anchor = (
        set(range(40)) ^ diff for diff in differences
    )
    slacks = (
        threshold.slack(len(member & anchor), len(member))
        for member, anchor in ((left, left_anchor), (right, right_anchor))
    )
    if threshold.surely_link(*slacks, len(left_anchor | right_anchor)):
        assert 4 * len(left & right) >= 3 * len(left | right)


@given(st.lists(st.tuples(st.integers(8, 14), st.integers(0, 4)), max_size=20))
def test_posting_list_probe_matches_positional_filter(entry_specs):
    entries = [
        IndexEntry(size, size - position, family)
        for family, (size, position) in enumerate(entry_specs)
    ]
    expected = {
        (a.family, b.family)
        for a, b in combinations(entries, 2)
        if 7 * min(a.tail, b.tail) >= 3 * (a.size + b.size)
    }
    assert set(probe_posting_list(entries, entries, Threshold.of(0.75))) == expected


def test_connected_components_of_chain_and_star_across_partitions(spark):
    session = spark.newSession()
    chain = random.Random(1).sample(range(-300, 300), 600)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(create_small_df(session, edges, "a long, b long"))
    assert collect_sorted_tuples(result_df) == sorted(
        (node, root) for node, (root, _) in expected.items() if node != root
    )
