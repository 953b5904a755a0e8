"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from millrace.llm.dedup.components import connected_components
from millrace.llm.dedup.minhash import CirculantMinHash
from millrace.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicates,
)
from millrace.llm.queries import near_duplicate_groups
from millrace.plain_sql import get_job_sql
from tests.llm.corpus import documents, generate_words, track_salted_keys, split_words
from tests.support import assert_matches_sql, data_folder, make_df, rows


def brute_force_duplicate_groups(docs, width):
    shingles = {}
    groups = {doc_id: {doc_id} for doc_id, _ in docs}
    for doc_id, text in docs:
        words = split_words(text)
        starts = range(max(len(words) - width + 1, 1 if words else 0))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 80 * len(
            shingles[a] | shingles[b]
        ):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (d, len(shingles[d]), min(groups[d]), d == min(groups[d])) for d in shingles
    )


def generate_overlapping_texts():
    """Generate exact duplicates, chain- and star-shaped clusters, and texts sharing a prefix."""
    rng = random.Random(1)
    chain_words, centre, prefix = (generate_words(rng, size) for size in (200, 60, 50))
    texts = [chain_words[start : start + 60] for start in range(0, 120, 6)]
    texts += [centre] * 20 + [centre + generate_words(rng, 12) for _ in range(30)]
    texts += [prefix + generate_words(rng, rng.randint(4, 14)) for _ in range(50)]
    texts += [generate_words(rng, 30) for _ in range(20)]
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "one ",
        "É",
        "é",
        "a b",
        "a b",
        "A\x0bB",
    ]
    pair_at_threshold = ["p q r s t", "p q r s t u"]
    return [" ".join(words) for words in texts] + edge_cases + pair_at_threshold


@pytest.mark.parametrize(("width", "tile_bytes"), [(2, 12_000), (5, 1 << 20)])
def test_duplicate_groups_match_brute_force(spark, width, tile_bytes):
    texts = generate_overlapping_texts()
    docs = list(zip(random.Random(2).sample(range(-50, 999), len(texts)), texts))
    docs_df = documents(spark, docs, "node", "component", "kept", "buckets")
    groups_df = find_near_duplicates(
        docs_df, CirculantMinHash(width), tile_bytes=tile_bytes
    )
    assert rows(groups_df) == brute_force_duplicate_groups(docs, width)


def test_salts_all_hot_keys_of_large_groups(spark, monkeypatch):
    salted_keys = track_salted_keys(monkeypatch)
    docs = list(enumerate(generate_overlapping_texts()))
    groups_df = find_near_duplicates(documents(spark, docs), CirculantMinHash(2))
    assert rows(groups_df) == brute_force_duplicate_groups(docs, 2)
    assert salted_keys == {"digest", "bucket", "anchor", "lowest", "root"}


def test_near_duplicate_groups_job_matches_sql(spark):
    data_dir = data_folder("sf0.01")
    assert_matches_sql(
        near_duplicate_groups(spark, data_dir),
        get_job_sql(near_duplicate_groups),
        data_dir,
    )


def test_deduplication_compares_full_texts_and_preserves_columns(spark):
    words_a, words_b = ([f"{prefix}{i}" for i in range(150_000)] for prefix in "ab")
    long_texts = [
        " ".join(words)
        for words in (words_a, words_a[:-9], words_a[:110_000] + words_b[:40_000])
    ]
    short_docs = [
        (7, "twice"),
        (7, "twice"),
        (8, "Twice"),
        (None, "twice"),
        (None, "twice"),
        (9, None),
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, [*enumerate(long_texts), *short_docs], "kept", "count")
    )
    assert deduped_df.columns == ["doc_id", "text", "kept", "count"]
    assert rows(deduped_df, "doc_id", "kept") == [
        (i, "own") for i in (0, 2, 7, 9, None, None)
    ]


def test_empty_input_returns_no_groups(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []


def test_signature_matches_circulant_minhash_definition():
    minhash = CirculantMinHash(bands=4, rows_per_band=3, universe=4096)
    shingles = np.append(np.random.default_rng(0).integers(1 << 60, size=700), 4095)
    initial_perm, circulant_perm = minhash.permutations
    expected = [
        np.roll(circulant_perm, -shift)[initial_perm[shingles % 4096]].min()
        for shift in range(12)
    ]
    assert minhash.signature(shingles).tolist() == expected


def test_signature_match_rate_estimates_jaccard_similarity():
    minhash = CirculantMinHash()
    shingles = np.random.default_rng(0).integers(1 << 60, size=(40, 100))
    matches = [
        minhash.signature(row[:90]) == minhash.signature(row[10:]) for row in shingles
    ]
    assert np.mean(matches) == pytest.approx(0.8, abs=0.015)


def test_long_path_with_random_node_ids_forms_one_component(spark):
    path = random.Random(3).sample(range(1, 200), 60)
    edges = [sorted(pair, reverse=True) for pair in zip(path, path[1:])] + [(501, 500)]
    components_df = connected_components(
        make_df(spark, "node long, parent long", edges)
    )
    assert rows(components_df) == [(node, min(path)) for node in sorted(path)[1:]] + [
        (501, 500)
    ]
