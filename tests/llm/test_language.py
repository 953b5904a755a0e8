"""Tests for language identification, evaluated on held-out texts."""

import random
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.llm.language import drop_rejected, fit_language_model, identify_language
from millrace.llm.queries import document_languages
from millrace.sources.tables import read_table
from tests.llm.corpus import documents, generate_words
from tests.support import data_folder, make_df, rows

# Two synthetic languages with mostly overlapping alphabets.
ALPHABETS = {"north": "abcdefgh", "south": "cdefghij"}


def generate_text(language, num_words, rng):
    return " ".join(generate_words(rng, num_words, ALPHABETS[language]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    train_rows = [
        (lang, generate_text(lang, 60, rng)) for lang in ALPHABETS for _ in range(80)
    ]
    train_rows += [(None, "unlabelled"), ("none", None), ("none", "123"), train_rows[0]]
    return fit_language_model(make_df(spark, "lang string, text string", train_rows))


def test_document_languages_job_has_high_held_out_accuracy_and_few_rejections(spark):
    data_dir = data_folder("sf0.01")
    predictions_df = document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    predictions = predictions_df.drop("text").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions)
    assert sum(row.rejected for row in predictions) <= 0.005 * len(predictions)


def test_scores_are_calibrated_and_rejection_improves_accuracy(model):
    rng = random.Random(5)
    labels = [*ALPHABETS] * 1500
    predictions, scores, rejected = model.predict(
        pa.array(generate_text(lang, 1, rng) for lang in labels)
    )
    is_correct = predictions == labels
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert is_correct[~rejected].mean() > is_correct.mean() or not rejected.any()
    assert (
        is_correct[scores > 0.95].mean() > 0.97 > 0.75 > is_correct[scores < 0.7].mean()
    )


def test_identify_language_handles_edge_case_texts(spark, model):
    rng = random.Random(6)
    mostly_south = (
        generate_text("north", 2000, rng) + " " + generate_text("south", 500_000, rng)
    )
    texts = [
        None,
        "",
        "12 + 3 …",
        "ABBA, BAAB!",
        "ABBA, BAAB!",
        mostly_south,
        "иной язык",
    ]
    predictions_df = identify_language(
        documents(spark, enumerate(texts), "score"), model
    )
    predictions = [
        row[1:]
        for row in rows(predictions_df, "doc_id", "lang_pred", "rejected", "score")
    ]
    assert predictions[:3] == [("und", True, 0.0)] * 3
    assert [pred[:2] for pred in predictions[3:6]] == [("north", False)] * 2 + [
        ("south", False)
    ]
    assert predictions[6][0] in ALPHABETS and predictions[6][1]


def test_drop_rejected_preserves_columns_with_conflicting_names(spark, model):
    docs_df = documents(spark, [(None, "abba baab"), (2, None)], "rejected", "row")
    assert rows(drop_rejected(docs_df, model)) == [(None, "abba baab", "own", "own")]


def test_empty_model_predicts_undetermined_without_rejecting_prose(spark):
    empty_df = documents(spark, []).withColumn("lang", F.lit("north"))
    model = fit_language_model(empty_df)
    assert rows(identify_language(empty_df, model)) == []
    predictions_df = identify_language(
        documents(spark, [(1, "word"), (2, "123"), (3, None)]), model
    )
    assert rows(predictions_df, "lang_pred", "score") == [("und", 0.0)] * 3
    assert rows(predictions_df, "doc_id", "rejected") == [
        (1, False),
        (2, True),
        (3, True),
    ]
