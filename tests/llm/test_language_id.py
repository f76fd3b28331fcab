import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlens.llm.jobs import document_languages, read_table
from sensorlens.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_language,
)
from sensorlens.session import create_small_df
from tests.llm.corpus import make_docs_df, random_words, with_conflicting_columns
from tests.rows import collect_sorted_tuples

# Three synthetic languages. The first two share most of their alphabet.
ALPHABETS = {"aa": "abcdefgh", "bb": "abcdefgé", "cc": "stuvwxyz"}


def written(lang: str, seed: int, num_words: int) -> str:
    return " ".join(random_words(seed, num_words, ALPHABETS[lang]))


def make_labelled_docs_df(spark, rows):
    return create_small_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def training_docs(spark):
    rows = [
        (written(lang, seed, 40), lang)
        for seed, lang in enumerate(list(ALPHABETS) * 200)
    ]
    return make_labelled_docs_df(
        spark, [*rows, *[rows[0]] * 300, (None, "dd"), ("123", "dd"), ("words", None)]
    )


@pytest.fixture(scope="module")
def model(training_docs):
    return fit_language_model(training_docs)


def test_held_out_documents_are_classified_without_label_leakage(
    spark, medium_data, tmp_path
):
    docs_df = read_table(spark, medium_data, "documents")
    predicted = collect_sorted_tuples(document_languages(spark, medium_data))
    labels = dict(docs_df.select("doc_id", "lang").collect())
    assert [row[:2] for row in predicted] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(labels)
    ]
    held_out = {
        doc_id: lang for doc_id, is_held_out, lang, *_ in predicted if is_held_out
    }
    assert np.mean([labels[doc_id] == lang for doc_id, lang in held_out.items()]) > 0.98
    assert np.mean([rejected for *_, rejected in predicted]) < 0.01

    corrupted_df = docs_df.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(list(held_out)), "xx").otherwise(F.col("lang")),
    )
    corrupted_df.withColumn("source", F.lit("other")).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rerun_predicted = collect_sorted_tuples(document_languages(spark, str(tmp_path)))
    assert [row[2] for row in rerun_predicted] == [row[2] for row in predicted]
    assert [row[3] for row in rerun_predicted] == pytest.approx(
        [row[3] for row in predicted]
    )


def test_short_text_scores_are_calibrated(model):
    langs = list(ALPHABETS) * 700
    predicted, scores, _ = model.predict(
        pa.array([written(lang, 9000 + n, 1 + n % 4) for n, lang in enumerate(langs)])
    )
    assert 0.7 < np.mean(predicted == langs) < 0.99
    assert scores.mean() == pytest.approx(np.mean(predicted == langs), abs=0.05)


def test_handles_edge_case_texts_and_unknown_script(spark, model):
    mixed_language_text = f"{written('aa', 1, 2000)} {written('cc', 2, 200_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 \u0301 !"),
        (4, "это другой язык"),
        (5, mixed_language_text),
        *[(None, "STUV-wxyz")] * 2,
    ]
    actual = collect_sorted_tuples(
        identify_language(with_conflicting_columns(make_docs_df(spark, rows)), model),
        "doc_id",
        "lang_pred",
        "score",
        "rejected",
    )
    assert model.languages == tuple(ALPHABETS)
    assert actual[2:5] == [(doc_id, "und", 0, True) for doc_id in (1, 2, 3)]
    assert actual[5][1] in ALPHABETS and actual[5][3]
    assert [(row[1], row[3]) for row in (actual[0], actual[1], actual[6])] == [
        ("cc", False)
    ] * 3


def test_small_training_sample_covers_every_language(training_docs):
    assert fit_language_model(
        training_docs, TrainingConfig(sample_docs=30)
    ).languages == tuple(ALPHABETS)


def test_handles_empty_and_single_row_training_data(spark):
    empty_model, single_row_model = (
        fit_language_model(make_labelled_docs_df(spark, rows))
        for rows in ([], [("abc", "aa")])
    )
    docs_df = make_docs_df(spark, ["abc", None])
    assert collect_sorted_tuples(
        identify_language(docs_df, empty_model, ["doc_id"])
    ) == [(0, "und", 0, False), (1, "und", 0, True)]
    assert collect_sorted_tuples(
        identify_language(docs_df, single_row_model, ["doc_id"])
    ) == [(0, "aa", 1, False), (1, "und", 0, True)]
    assert (
        collect_sorted_tuples(
            identify_language(make_docs_df(spark, []), single_row_model)
        )
        == []
    )
