import pytest

from sensorlens.llm import decontamination
from sensorlens.llm.decontamination import (
    MatchRules,
    find_benchmark_matches,
    contamination,
    drop_contaminated,
)
from sensorlens.session import create_small_df
from tests.llm.corpus import (
    make_docs_df,
    random_words,
    plan_uses_python,
    with_conflicting_columns,
)
from tests.rows import collect_sorted_tuples

# These questions are synthetic test data.
QUESTION_TEMPLATE = "{0} walks {2} {4} to the market while {1} walks {3} {4}, so how much further than {5} does {6} walk, in {7}?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Mia", 3, 12, "km", "Tom", "Mia", "km"
)
SHORT_QUESTION = "Name the largest moon circling Saturn"


def make_items_df(spark, *rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "item_id long, text string")
    )


def within(text: str) -> str:
    return " ".join([*random_words(1, 30), text, *random_words(2, 30)])


@pytest.mark.parametrize(
    "rules", [MatchRules(), MatchRules(broadcast_windows=0, lane_rows=2)]
)
def test_flags_only_copies_and_consistent_reparameterizations(spark, rules):
    reparameterized = QUESTION_TEMPLATE.format(
        "Ana", "Ben", "seven", "1,200.5", "miles", "Ana", "Ben", "miles"
    )
    cases = {
        ORIGINAL_QUESTION: (True, False),
        "!! ".join(ORIGINAL_QUESTION.upper().split()): (True, False),
        ORIGINAL_QUESTION.lower().replace(" ", "\n"): (True, False),
        ORIGINAL_QUESTION[: ORIGINAL_QUESTION.index("further")]: (True, False),
        reparameterized: (True, True),
        f"{reparameterized} {QUESTION_TEMPLATE.format('Ben', 'Ana', 1, 2, 'feet', 'Ben', 'Ana', 'feet')}": (
            True,
            True,
        ),
        SHORT_QUESTION: (True, False),
        QUESTION_TEMPLATE.format("Ana", "Ben", 7, 9, "miles", "Ben", "Ana", "miles"): (
            False,
            False,
        ),
        QUESTION_TEMPLATE.format("Ana", "Ana", 7, 9, "miles", "Ana", "Ana", "miles"): (
            False,
            False,
        ),
        QUESTION_TEMPLATE.format("Ana", "Ben", 7, 9, "miles", "Ana", "Ben", "hours"): (
            False,
            False,
        ),
        ORIGINAL_QUESTION[: ORIGINAL_QUESTION.index("Mia")]: (False, False),
        "she walks to the market": (False, False),
    }
    result_df = contamination(
        make_docs_df(spark, map(within, cases)),
        make_items_df(spark, (1, ORIGINAL_QUESTION), (2, SHORT_QUESTION)),
        rules,
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            result_df, "doc_id", "contaminated", "reparameterized"
        )
    ] == list(cases.values())


def test_slot_only_item_requires_exact_value_match(spark):
    series = [" ".join(str(step * i) for i in range(20)) for step in (3, 4)]
    matches_df = find_benchmark_matches(
        make_docs_df(spark, series), make_items_df(spark, (1, series[0]))
    )
    assert collect_sorted_tuples(matches_df, "doc_id", "coverage") == [
        (0, 1)
    ] and not plan_uses_python(matches_df)


def test_common_phrase_counts_toward_match_but_generates_no_candidates(
    spark, monkeypatch
):
    phrase = "which of these statements about the passage is true"
    items = [
        (item_id, " ".join([phrase, *random_words(100 + item_id, 11, "bcdfg")]))
        for item_id in range(20)
    ]
    texts = [(doc_id, within(phrase)) for doc_id in range(30)] + [
        (None, within(items[3][1]))
    ]
    texts += [
        (40, " ".join(items[4][1].split()[:13])),
        (41, " ".join(items[5][1].split()[:11])),
    ]
    pair_dfs = []
    original = decontamination._window_pairs
    monkeypatch.setattr(
        decontamination,
        "_window_pairs",
        lambda *args: pair_dfs.append(original(*args)) or pair_dfs[-1],
    )
    matches_df = find_benchmark_matches(
        make_docs_df(spark, texts),
        make_items_df(spark, *items, (99, phrase)),
        MatchRules(lane_rows=10),
    )
    assert collect_sorted_tuples(
        matches_df.where("item_id != 99"), "doc_id", "item_id", "matched_tokens"
    ) == [(None, 3, 20), (40, 4, 13)]
    assert matches_df.where("item_id = 99").count() == len(texts)
    assert set(collect_sorted_tuples(pair_dfs[0], "item_id")) == {
        (3,),
        (4,),
        (5,),
        (99,),
    }


def test_handles_edge_case_documents_and_items(spark):
    long_text = " ".join([*random_words(3, 200_000), ORIGINAL_QUESTION])
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{SHORT_QUESTION} {ORIGINAL_QUESTION}"),
        (5, ORIGINAL_QUESTION),
        (5, ORIGINAL_QUESTION),
        (5, "x"),
        (None, SHORT_QUESTION),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows))
    items_df = make_items_df(
        spark,
        (9, ORIGINAL_QUESTION),
        (8, ORIGINAL_QUESTION),
        (8, ORIGINAL_QUESTION),
        (None, SHORT_QUESTION),
        (1, None),
        (2, ""),
        (3, "x"),
    )
    assert collect_sorted_tuples(
        contamination(docs_df, items_df), "doc_id", "n_items", "item_id"
    ) == [
        (None, 1, None),
        (1, 0, None),
        (2, 0, None),
        (3, 1, 8),
        (4, 2, None),
        (5, 0, None),
        (5, 1, 8),
        (5, 1, 8),
    ]
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_tuples(
        clean_df, "doc_id", "text"
    ) == [(1, None), (2, ""), (5, "x")]


def test_handles_empty_inputs(spark):
    assert collect_sorted_tuples(
        contamination(make_docs_df(spark, [ORIGINAL_QUESTION]), make_items_df(spark)),
        "contaminated",
    ) == [(False,)]
    assert (
        collect_sorted_tuples(
            contamination(
                make_docs_df(spark, []), make_items_df(spark, (1, ORIGINAL_QUESTION))
            )
        )
        == []
    )
