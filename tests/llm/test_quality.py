import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlens.llm.jobs import document_quality, page_quality, read_table
from sensorlens.llm.quality import (
    TextClassifier,
    fit_text_classifier,
    score_quality,
    with_signals,
)
from sensorlens.session import create_small_df
from tests.llm.corpus import random_words, with_conflicting_columns
from tests.rows import collect_sorted_tuples

# A classifier whose logit equals the first signal.
SIMPLE_CLASSIFIER = TextClassifier(0.5, -30.0, ((0, -30.0, 30.0, 60.0),))


def scored(spark, rows) -> list:
    """Score (host, path, logit) rows with `SIMPLE_CLASSIFIER` and return the sorted results."""
    rows = [
        (doc_id, host, path, [float(logit)])
        for doc_id, (host, path, logit) in enumerate(rows)
    ]
    signals_df = create_small_df(
        spark, rows, "doc_id long, host string, path string, signals array<double>"
    )
    return sorted(score_quality(signals_df, SIMPLE_CLASSIFIER).collect())


def test_accuracy_on_held_out_labels(spark, medium_data):
    docs_df = read_table(spark, medium_data, "documents").withColumns(
        {"host": F.col("source"), "path": F.col("lang")}
    )
    signals_df = with_signals(docs_df)
    labels_df = read_table(spark, medium_data, "labels")
    scored_df = score_quality(
        signals_df,
        fit_text_classifier(
            signals_df, labels_df.where("doc_id % 3 != 0"), sample_docs=250
        ),
    )
    held_out_df = scored_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15


def test_ambiguous_text_uses_site_prior_and_sparse_site_shrinks_to_global_prior(
    spark, tiny_shards
):
    rng, rows = np.random.default_rng(1), []
    for host in range(60):
        host_rate = rng.beta(3, 3)
        for path, rate in enumerate(rng.beta(8 * host_rate, 8 * (1 - host_rate), 5)):
            rows += [
                (f"h{host}", f"/{path}/", 20 if rng.random() < rate else -20)
                for _ in range(20)
            ]
    rows += [
        (host, f"/{path}/", logit)
        for host, logit in (("good", 20), ("bad", -20))
        for path in range(5)
    ] * 40
    rows += [("good", "/spam/", -20)] * 40 + [("tiny", "/", -20)]
    probe_sites = [
        ("good", "/0/"),
        ("good", "/new/"),
        ("unknown", "/"),
        ("tiny", "/"),
        ("good", "/spam/"),
        ("bad", "/0/"),
    ]
    *other_rows, confident_row = scored(
        spark, [*rows, *((*site, 0) for site in probe_sites), ("bad", "/0/", 20)]
    )
    posteriors = [row.quality_score for row in other_rows[-len(probe_sites) :]]
    assert posteriors == sorted(posteriors, reverse=True) and confident_row.kept
    assert posteriors[2] == pytest.approx(
        np.mean([row.text_score for row in other_rows]), abs=0.001
    )
    # Path rates were drawn with a prior strength of 8 documents, so one bad document lowers the posterior by 1/9.
    assert posteriors[3] / posteriors[2] == pytest.approx(8 / 9, abs=0.04)


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (1, None, "a", "/"),
        (2, " ", "b", "/"),
        (3, " ".join(random_words(1, 200_000)), None, None),
        *[(None, "x", "a", "/")] * 2,
    ]
    signals_df = with_signals(
        with_conflicting_columns(
            create_small_df(
                spark, rows, "doc_id long, text string, host string, path string"
            )
        )
    )
    for labels in ([], [(3, 1), (3, 1), (3, None), (1, 0), (None, 0), (9, 7)]):
        classifier = fit_text_classifier(
            signals_df, create_small_df(spark, labels, "doc_id long, quality int")
        )
        actual = collect_sorted_tuples(
            score_quality(signals_df, classifier),
            "doc_id",
            "host",
            "kept",
            "quality_score",
        )
        assert [row[:3] for row in actual] == [
            *[(None, "a", True)] * 2,
            (1, "a", False),
            (2, "b", False),
            (3, "", True),
        ]
        assert all(math.isfinite(row[3]) for row in actual)
    assert collect_sorted_tuples(score_quality(signals_df.limit(0), classifier)) == []


def test_quality_jobs_score_every_document_and_page(spark, small_data):
    for job, table in ((document_quality, "documents"), (page_quality, "pages")):
        rows = job(spark, small_data).collect()
        assert len(rows) == read_table(spark, small_data, table).count()
        assert 0.7 < np.mean([row.kept for row in rows]) < 1 and "/en/" in {
            row.path for row in rows
        }
