"""End-to-end tests for the corpus pipeline. The injected rows and the credential are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm.secrets.scanning import REDACTED
from tests.llm.corpus import generate_words
from tests.support import Interrupted, make_df, interrupt, rows

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_chains_stages_and_resumes_after_failure(
    spark, inputs, workspace, monkeypatch
):
    rng = random.Random(16)
    languages = ["abcdefg", "nopqrst"] * 20
    clean_texts = [
        " ".join(generate_words(rng, 120, alphabet)) for alphabet in languages
    ]
    leak_template = " ".join(generate_words(rng, 90, languages[0])) + " password={}"
    injected_texts = {
        100: clean_texts[0],
        101: clean_texts[1] + " on top",
        102: None,
        103: "12345 !!!",
        104: leak_template.format(rng.randbytes(9).hex()),
        105: " ".join(generate_words(rng, 50_000, languages[1])),
    }
    docs = [
        (i, text, languages[i], "web", len(text)) for i, text in enumerate(clean_texts)
    ]
    docs += [
        docs[5],
        *((doc_id, text, None, None, None) for doc_id, text in injected_texts.items()),
    ]
    extra_columns = {
        name: F.lit("own") for name in ("score", "kept", "redacted", "n_tokens")
    }
    docs_df = make_df(spark, DOC_SCHEMA, docs).withColumns(extra_columns)
    data_dir = inputs(documents=docs_df)

    # The first run fails in the last stage. The second must resume without rerunning earlier stages.
    *upstream_stages, last_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*upstream_stages, (last_stage[0], interrupt)]
    )
    with pytest.raises(Interrupted):
        corpus_pipeline.run(spark, data_dir, workspace)
    completed_stages = [(name, interrupt) for name, _ in upstream_stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*completed_stages, last_stage])
    packed_df = corpus_pipeline.run(spark, data_dir, workspace)

    filtered_df, deduped_df, redacted_df = (
        spark.read.parquet(workspace.output(name)) for name, _ in upstream_stages
    )
    assert (
        filtered_df.dtypes == deduped_df.dtypes == redacted_df.dtypes == docs_df.dtypes
    )
    expected_ids = [(i,) for i in (*range(40), 104, 105)]
    assert rows(filtered_df, "doc_id") == sorted([*expected_ids, (5,), (100,), (101,)])
    assert (
        rows(deduped_df, "doc_id")
        == expected_ids
        == rows(packed_df.filter("part = 0"), "doc_id")
    )
    redacted_text = leak_template.format(REDACTED)
    changed_df = redacted_df.subtract(deduped_df)
    assert rows(changed_df, "doc_id", "text", "n_chars") == [
        (104, redacted_text, len(redacted_text))
    ]
    assert packed_df.filter("doc_id = 105").count() > 10


def test_empty_input_returns_no_batches(spark, inputs):
    assert (
        rows(
            corpus_pipeline.run(spark, inputs(documents=make_df(spark, DOC_SCHEMA, [])))
        )
        == []
    )
