"""Tests for length bucket boundaries, checked against brute force, and for batch packing."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from millrace.llm.queries import training_batches
from millrace.llm.tokens.packing import (
    find_optimal_boundaries,
    pack_in_buckets,
    with_token_counts,
)
from millrace.llm.tokens.pieces import read_model
from millrace.sources.tables import read_table
from tests.llm.corpus import documents
from tests.support import data_folder, make_df, rows


def count_padded_tokens(histogram, boundaries):
    return sum(
        count * min(b for b in boundaries if b >= length)
        for length, count in histogram.items()
    )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_boundaries_minimise_padding(histogram, num_buckets):
    boundaries = find_optimal_boundaries(histogram, num_buckets)
    candidates = combinations(histogram, min(num_buckets, len(histogram)) - 1)
    min_padded_tokens = min(
        count_padded_tokens(histogram, [*splits, max(histogram)])
        for splits in candidates
    )
    assert (
        len(boundaries) <= num_buckets
        and count_padded_tokens(histogram, boundaries) == min_padded_tokens
    )


def test_batches_are_filled_within_budget_and_preserve_all_tokens(spark):
    rng = random.Random(11)
    docs = [
        (i, rng.randint(1, rng.choice([20, 64])) if i % 3 else 17) for i in range(900)
    ]
    docs += [
        (900, 1000),
        (901, 128),
        (5, 9),
        (5, 9),
        (None, 3),
        (902, 0),
        (903, None),
        (904, -1),
    ]
    docs_df = make_df(spark, "doc_id long, n_tokens int", docs).withColumn(
        "bucket", F.lit("own")
    )
    limits = {"buckets": 4, "max_length": 64, "token_budget": 256}
    packed = pack_in_buckets(docs_df, **limits).collect()

    expected_chunks = [
        (doc_id, start // 64, start, min(64, length - start))
        for doc_id, length in docs
        for start in range(0, length or 0, 64)
    ]
    assert Counter(row[:4] for row in packed) == Counter(expected_chunks)
    histogram = Counter(chunk[-1] for chunk in expected_chunks)
    min_padded_tokens = count_padded_tokens(
        histogram, find_optimal_boundaries(histogram, 4)
    )
    assert sum(row.padded_length for row in packed) == min_padded_tokens

    slots_by_batch = defaultdict(list)
    for row in packed:
        slots_by_batch[row.batch_id, row.padded_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in slots_by_batch) == list(
        range(len(slots_by_batch))
    )
    for (batch_id, length), slots in slots_by_batch.items():
        assert sorted(slots) == list(range(len(slots))) and len(slots) * length <= 256
        assert (
            len(slots) == 256 // length or (batch_id + 1, length) not in slots_by_batch
        )
    assert Counter(
        pack_in_buckets(docs_df.repartition(7), **limits).collect()
    ) == Counter(packed)


def test_token_counts_match_sentencepiece_plus_eos(spark):
    texts = [None, "", " ", "  two  spaces ", "line\nbreak 🦜", "long words " * 300_000]
    counts_df = with_token_counts(
        documents(spark, enumerate(texts), "n_tokens"), read_model()
    )
    encoded = SentencePieceProcessor(model_proto=read_model()).encode(
        [t or "" for t in texts]
    )
    assert rows(counts_df, "doc_id", "n_tokens") == [
        (i, len(ids) + 1) for i, ids in enumerate(encoded)
    ]


def test_training_batches_job_packs_all_tokens_with_low_padding(spark):
    data_dir = data_folder("sf0.001")
    processor = SentencePieceProcessor(model_proto=read_model())
    packed = training_batches(spark, data_dir).collect()
    token_counts = Counter()
    for row in packed:
        token_counts[row.doc_id] += row.n_tokens
    docs = rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    assert token_counts == {
        doc_id: len(processor.encode(text)) + 1 for doc_id, text in docs
    }
    assert token_counts.total() > 0.9 * sum(row.padded_length for row in packed)


def test_packing_handles_empty_input_and_rejects_budget_below_max_length(spark):
    empty_df = make_df(spark, "doc_id long, n_tokens long", [])
    assert rows(pack_in_buckets(empty_df)) == []
    with pytest.raises(ValueError):
        pack_in_buckets(empty_df, max_length=10, token_budget=9)
