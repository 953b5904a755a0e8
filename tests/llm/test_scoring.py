"""Tests for language model scoring: unigram baseline, normalisation and held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from millrace.llm.lm import log_bilinear
from millrace.llm.lm.log_bilinear import LogBilinear
from millrace.llm.lm.scoring import fit_corpus_model, score_texts
from millrace.llm.queries import document_likelihoods
from millrace.sources.tables import read_table
from tests.llm.corpus import documents, generate_words, split_words
from tests.support import assert_same_rows, data_folder, rows


def compute_reference_scores(train_docs, docs):
    counts = Counter(
        token for _, text in train_docs for token in [*split_words(text), None]
    )
    smoothed_total = counts.total() + len(counts) + 1
    for doc_id, text in docs:
        frequencies = [counts[token] for token in [*split_words(text), None]]
        base_score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in frequencies
        )
        yield doc_id, len(frequencies), sum(
            count > 0 for count in frequencies
        ), base_score


def test_document_likelihoods_job_reproduces_baseline_and_beats_it_on_held_out_texts(
    spark,
):
    data_dir = data_folder("sf0.01")
    docs = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    train_docs = [doc for doc in docs if zlib.crc32(b"%d" % doc[0]) % 7 != 2]
    results = document_likelihoods(spark, data_dir).collect()
    baseline_rows = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in results
    ]
    assert_same_rows(baseline_rows, compute_reference_scores(train_docs, docs))

    train_rows = [row for row in results if not row.held_out]
    assert {row.doc_id for row in train_rows} == {doc_id for doc_id, _ in train_docs}
    assert {row.train_tokens for row in results} == {
        sum(row.n_tokens for row in train_rows)
    }
    gains = [
        (row.score - row.base_score, row.n_tokens) for row in results if row.held_out
    ]
    assert sum(gain for gain, _ in gains) > 0.1 * sum(n_tokens for _, n_tokens in gains)


def test_edge_case_scores_match_for_broadcast_and_joined_vocabulary(spark):
    rng = random.Random(7)
    train_docs = [(i, " ".join(generate_words(rng, 80, "abc"))) for i in range(30)]
    train_docs += [(30, None), (31, ""), (32, "Ab ab\tAB É " + "x" * 500)] * 2
    docs = [
        *train_docs,
        (None, "never seen"),
        (40, " ".join(generate_words(rng, 500_000))),
    ]
    scores = []
    for frequent_words in (40, 10_000):
        model = fit_corpus_model(
            documents(spark, train_docs),
            network_words=10,
            frequent_words=frequent_words,
            folds=1,
        )
        results = score_texts(
            documents(spark, docs, "row", "word", "score"), model
        ).collect()
        assert_same_rows(
            [row[:4] for row in results], compute_reference_scores(train_docs, docs)
        )
        scores.append(sorted(row.score for row in results))
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_untrained_model_probabilities_sum_to_one_including_unknown_token(spark):
    train_docs = [(1, "a a a b b c d e")]
    model = fit_corpus_model(documents(spark, train_docs), network_words=2, epochs=0)
    scored_df = score_texts(
        documents(spark, enumerate(["", *"abcde", "unknown"])), model
    )
    eos_prob, *one_word_probs = (
        10**score for _, score in rows(scored_df, "doc_id", "score")
    )
    assert eos_prob + sum(one_word_probs) / eos_prob == pytest.approx(1, abs=1e-5)


def test_noise_contrastive_training_learns_pattern_and_stays_normalised():
    network = LogBilinear(np.full(30, 100), context=2, dimensions=16, classes=5)
    tokens = np.arange(300_000) * 7 % 30
    lengths = np.array([300_000])
    network.train(tokens, lengths, np.random.default_rng(0))
    assert np.exp(network.log_probabilities(tokens, lengths).mean()) > 0.6

    trigrams = np.array([[3, 10, next_token] for next_token in range(30)])
    log_probs = network.log_probabilities(trigrams.ravel(), np.full(30, 3))[2::3]
    assert (
        np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)
        and log_probs.argmax() == 17
    )


def test_network_vocabulary_is_sized_by_corpus_coverage(spark):
    common_text, rare_text = (
        " ".join(f"{prefix}{i}" for i in range(20_000)) for prefix in "cr"
    )
    docs_df = documents(spark, enumerate([common_text] * 19 + [rare_text] * 2))
    model = fit_corpus_model(docs_df, frequent_words=100, epochs=0)
    assert model.network.tokens == 2 + 20_000


def test_grouped_tokens_are_distinguished_by_context(monkeypatch):
    monkeypatch.setattr(log_bilinear, "SINGLE_TOKENS", 5)
    network = LogBilinear(np.full(45, 100), context=2, dimensions=16, classes=5)
    tokens = np.arange(300_000) * 7 % 45
    lengths = np.array([300_000])
    network.train(tokens, lengths, np.random.default_rng(0))
    assert np.exp(network.log_probabilities(tokens, lengths)[tokens >= 5].mean()) > 0.6

    trigrams = np.array([[26, 33, next_token] for next_token in range(45)])
    log_probs = network.log_probabilities(trigrams.ravel(), np.full(45, 3))[2::3]
    assert (
        np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)
        and log_probs.argmax() == 40
    )


def test_model_fitted_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_corpus_model(documents(spark, []), folds=1)
    assert rows(score_texts(documents(spark, []), model)) == []
    scored_df = score_texts(documents(spark, [(1, "two words")]), model)
    assert rows(scored_df, "n_tokens", "n_known", "base_score") == [(3, 0, 0.0)]
