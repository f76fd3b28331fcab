import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorlens.llm import jobs, jobs_sql
from sensorlens.llm.__main__ import main
from sensorlens.session import materialize, create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import random_words, run_sql, with_conflicting_columns
from tests.rows import collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "job",
    [jobs.url_verdicts, jobs.embedding_near_duplicates, jobs.near_duplicate_documents],
)
def test_job_matches_reference_sql(spark, medium_data, job):
    assert_same_rows(
        job(spark, medium_data),
        run_sql(getattr(jobs_sql, job.__name__.upper()), medium_data),
    )


def test_job_runs_from_cli(spark, small_data, tmp_path):
    main(["packed_sequences", "--data", small_data, "--save", str(tmp_path / "out")])
    assert (
        spark.read.parquet(str(tmp_path / "out")).agg(F.max(F.length("ids"))).first()[0]
        == 4 * 2048
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: " ".join(random_words(doc_id, 120)) for doc_id in range(40)}
    item_text = " ".join(random_words(99, 20))
    # The email address is synthetic test data.
    texts |= {
        40: None,
        41: "",
        42: "1234",
        43: texts[0].upper(),
        44: texts[1] + " abc",
        45: f"{texts[2][:99]} {item_text}",
    }
    texts |= {
        46: "abc abe@bad.de fed",
        47: " ".join(random_words(47, 100_000)),
        None: "abc def",
    }
    rows = [
        (doc_id, text, None if doc_id == 3 else "aa", None, None)
        for doc_id, text in texts.items()
    ]
    create_small_df(spark, [(1, item_text)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs_df, dropped_ids = (
        create_small_df(spark, [*rows, rows[5]], DOCUMENTS_SCHEMA),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(
            stage(spark, with_conflicting_columns(docs_df), str(tmp_path))
        )
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_tuples(
                input_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
            )
        ]
    assert dropped_ids == {
        "language_id": [40, 41, 42],
        "jaccard_join": [None, 5, 43, 44],
        "decontamination": [45],
        "pii": [],
    }
    changed_rows = [
        row
        for row in collect_sorted_tuples(docs_df, "doc_id", "text", "n_chars")
        if row[1] != texts[row[0]]
    ]
    assert changed_rows == [(46, "abc <EMAIL> fed", 15)]
    chunks_df = corpus_pipeline.STAGES[-1][1](
        spark, with_conflicting_columns(docs_df), str(tmp_path)
    )
    assert collect_sorted_tuples(
        chunks_df.where("start = 0"), "doc_id"
    ) == collect_sorted_tuples(docs_df, "doc_id")


def test_pipeline_handles_empty_inputs(spark, tmp_path):
    for name, schema in (
        ("documents", DOCUMENTS_SCHEMA),
        ("benchmark", "item_id long, text string"),
    ):
        create_small_df(spark, [], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert collect_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
