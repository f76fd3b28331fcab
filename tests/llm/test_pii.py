import hashlib
import random
import re

import numpy as np
import pytest

from sensorlens.llm.jobs import personal_data_report
from sensorlens.llm.pii import estimate_accuracies, find_pii, fit_span_model, mask_pii
from sensorlens.llm.pii_labelers import LABELERS
from tests.llm.corpus import make_docs_df, plan_uses_python, with_conflicting_columns
from tests.rows import collect_sorted_tuples

# All names, addresses, numbers and credentials in this file are synthetic test data.


def digits(text: str) -> list[int]:
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit << i % 2, 10))
            for i, digit in enumerate(digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(digits(text)) <= 19 and is_luhn_valid(text),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 8 <= len(digits(text)) <= 15),
}


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        *"@..--  +()a1😀é\n",
        "0255",
        "256",
        "a@b.c",
        "1.2.3",
        "4111 1111 1111 1111",
        "+49 30 1234",
        "00000000",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(3000)),
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        spans = [
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        ]
        all_spans = sum(spans, [])
        expected.append(
            (
                doc_id,
                *map(len, spans),
                hashlib.sha256(",".join(all_spans).encode()).hexdigest(),
                all_spans,
            )
        )
    make_docs_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = personal_data_report(spark, str(tmp_path))
    rows = sorted(map(tuple, report_df.collect()))
    assert [row[:-1] for row in rows] == [
        row[:-1] for row in expected
    ] and not plan_uses_python(report_df)
    assert all(
        set(expected_row[-1]) <= set(row[-1].split(","))
        for row, expected_row in zip(rows, expected)
    )
    assert all(sum(row[col_index] for row in rows) > 50 for col_index in range(1, 5))


def test_labeler_votes_add_spans_without_masking_false_positives(spark):
    hex_string = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    pii_cases = {
        f'token = "{hex_string}"': 'token = "<SECRET>"',
        "Please call 212.555.0187 or (212) 555-0188.": "Please call <LOCAL_PHONE> or <LOCAL_PHONE>.",
        "Dear Maria Smith, ask Dr. Okafor": "Dear <PERSON>, ask <PERSON>",
        "pay to GB82 WEST 1234 5698 7654 32 now": "pay to <IBAN> now",
        "SSN 219-09-9999, lives at 12 Old Mill Road": "SSN <NATIONAL_ID>, lives at <ADDRESS>",
        "jo [at] example [dot] org": "<SPELLED_EMAIL>",
        "\ufeff😀 a@b.co\ufeff+1 (212) 555-0187 é": "\ufeff😀 <EMAIL>\ufeff<PHONE> é",
        "to 1.2.3.4@10.0.0.1.example twice": "to <EMAIL> twice",
    }
    non_pii_texts = [
        f"commit {hex_string}",
        hex_string,
        "General Public License",
        "James Cook University",
        "order 212.555.0187",
    ]
    masked_df = mask_pii(make_docs_df(spark, [*pii_cases, *non_pii_texts]))
    assert [text for _, text in sorted(masked_df.collect())] == [
        *pii_cases.values(),
        *non_pii_texts,
    ]


def test_handles_edge_case_rows_and_long_repetitive_texts(spark):
    repetitive_texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "1 " * 150_000,
        "Ab " * 20_000,
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, "a@b.co"),
        (3, "a@b.co"),
        (None, "a@b.co " * 20_000),
        (4, "x@" + "a." * 100_000 + "b"),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*rows, *enumerate(repetitive_texts, 10)])
    )
    model = fit_span_model(docs_df)
    masked_df = mask_pii(docs_df, model)
    expected = [
        None,
        "",
        "<EMAIL>",
        "<EMAIL>",
        "<EMAIL> " * 20_000,
        "<EMAIL>",
        *repetitive_texts,
    ]
    assert (
        masked_df.columns == docs_df.columns
        and [row.text for row in masked_df.collect()] == expected
    )
    spans = [
        row.spans for row in find_pii(docs_df.where("doc_id <= 3"), model).collect()
    ]
    assert [[span[:4] for span in doc_spans] for doc_spans in spans] == [
        [],
        [],
        [("email", 0, 6, True)],
        [("email", 0, 6, True)],
    ]


def test_handles_empty_input(spark):
    assert collect_sorted_tuples(mask_pii(make_docs_df(spark, []))) == []


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 4)) < accuracies, labels, -labels) * (
        rng.random((50_000, 4)) < 0.7
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, _ = estimate_accuracies(patterns, counts, np.zeros(len(counts), bool))
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_downweights_labeler_contradicted_by_corpus(spark):
    allowlist_index = LABELERS.index("harmless_list")
    model = fit_span_model(make_docs_df(spark, ["Dear Dr. Maria Bridge"] * 300))
    assert (
        model["person"].accuracies[allowlist_index]
        < 0.6
        < model["address"].accuracies[allowlist_index]
    )
    assert (
        model["person"].vote_weights[allowlist_index]
        < model["address"].vote_weights[allowlist_index]
    )
