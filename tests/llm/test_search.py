"""Tests for exact and approximate vector search against a brute-force reference."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.queries import approximate_neighbours, exact_neighbours
from millrace.llm.search.approximate import approximate_top_k, build_index
from millrace.llm.search.cover_tree import BASE, CoverTree, dual_tree_search
from millrace.llm.search.exact import exact_top_k
from millrace.llm.search.router import (
    MAX_IMBALANCE,
    balanced_partition,
    build_knn_graph,
)
from millrace.llm.search.vectors import TopKHits
from millrace.plain_sql import get_job_sql
from millrace.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    make_df,
    rows,
)

INVALID_VECTORS = [None, [], [1.0, None], [math.nan, 1.0], [1.0, math.inf]]


def table(spark, vectors, element_type="double"):
    df = make_df(spark, f"vec_id long, embedding array<{element_type}>", vectors)
    return df.withColumns(
        {name: F.lit("own") for name in ("id", "cell", "block", "score")}
    )


def brute_force_top_k(queries, data, k):
    for query_id, query in queries:
        neg_scores = [
            (-np.dot(query, vector).item(), i) for i, vector in data if i != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


def generate_clustered_vectors(count, dimensions=6, clusters=12):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(clusters, dimensions))
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return rng.normal(centres[rng.integers(clusters, size=count)], 0.02)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(
        np.arange(500),
        np.repeat(generate_clustered_vectors(250), 2, axis=0),
        leaf_size=1,
    )
    assert sorted(tree.ids) == list(range(500))
    for node, centre in enumerate(tree.vectors[tree.centre]):
        descendants = tree.vectors[tree.first[node] :][: tree.size[node]]
        assert np.linalg.norm(descendants - centre, axis=1).max() == pytest.approx(
            tree.radius[node]
        )
        if len(children := tree.first_child[node] + np.arange(tree.children[node])):
            centres, max_child_radius = (
                tree.vectors[tree.centre[children]],
                tree.radius[node] / BASE,
            )
            assert (centres[0] == centre).all() and tree.size[
                children
            ].sum() == tree.size[node]
            assert tree.radius[children].max() <= max_child_radius
            assert all(
                np.linalg.norm(a - b) > max_child_radius
                for a, b in combinations(centres, 2)
            )


def test_dual_tree_search_prunes_most_pairs_on_clustered_data(monkeypatch):
    vectors = generate_clustered_vectors(3000)
    original_offer = TopKHits.offer
    pair_counts = []

    def spy_offer(self, queries, ids, candidates):
        pair_counts.append((queries.stop - queries.start) * len(ids))
        original_offer(self, queries, ids, candidates)

    monkeypatch.setattr(TopKHits, "offer", spy_offer)
    query_tree, data_tree = (
        CoverTree.build(np.arange(n), vectors[:n], 8) for n in (60, 3000)
    )
    hits = dual_tree_search(query_tree, data_tree, 5).columns()
    data = list(enumerate(vectors))
    expected = {(hit[0], hit[2]) for hit in brute_force_top_k(data[:60], data, 5)}
    assert set(zip(hits["query_id"], hits["vec_id"])) == expected
    assert sum(pair_counts) < 0.25 * 60 * 3000


@pytest.mark.parametrize("component", ["long", "double"])
def test_exact_search_handles_ties_and_duplicate_vectors_across_blocks(
    spark, component
):
    vectors = (
        np.floor(16 * generate_clustered_vectors(600)).astype(int)
        if component == "long"
        else generate_clustered_vectors(600)
    )
    vectors[::3], vectors[10] = vectors[0], 0
    data = list(enumerate(vectors.tolist()))
    data += data[1:3]
    queries = [*data[:600:10], (9000, (-3 * vectors[1]).tolist())]
    input_dfs = (table(spark, records, component) for records in (queries, data))
    hits_df = exact_top_k(*input_dfs, k=7, block_components=6 * 80)
    assert_same_rows(hits_df.collect(), brute_force_top_k(queries, data, 7))


def test_large_integer_scores_are_exact(spark):
    data = [(i, [1 << 30, i]) for i in range(1, 6)]
    hits_df = exact_top_k(
        table(spark, data[:1], "long"), table(spark, data, "long"), k=2
    )
    assert rows(hits_df) == [(1, 1, 5, (1 << 60) + 5), (1, 2, 4, (1 << 60) + 4)]


def test_exact_neighbours_job_matches_sql(spark):
    data_dir = data_folder("sf0.1")
    assert_matches_sql(
        exact_neighbours(spark, data_dir), get_job_sql(exact_neighbours), data_dir
    )


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            exact_neighbours,
            [(0, 1, 1, 2048), (0, 2, 2, 2048), (0, 3, 3, 0), (0, 4, 4, -64)],
        ),
        (approximate_neighbours, [(0, 1, 1, 0.5), (0, 2, 2, 0.5), (0, 3, 4, -(2**-9))]),
    ],
)
def test_ignores_invalid_vectors(spark, inputs, job, expected):
    assert rows(job(spark, inputs(embeddings=table(spark, [], "float")))) == []
    valid_vectors = [[1.0, 1.0], [0.5], [0.0, 0.5], [0.0, 0.0], [-(2**-9), 0.0]]
    invalid_rows = [*zip(range(20, 200, 20), INVALID_VECTORS), (None, [9.0, 9.0])]
    data_dir = inputs(
        embeddings=table(spark, [*enumerate(valid_vectors), *invalid_rows], "float")
    )
    assert rows(job(spark, data_dir)) == expected


def test_approximate_neighbours_job_returns_k_hits_with_exact_scores_and_high_recall(
    spark,
):
    data_dir = data_folder("sf0.1")
    embedding_rows = rows(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = {vec_id: np.array(vector) for vec_id, vector in embedding_rows}
    queries = [query for query in vectors.items() if query[0] % 20 == 0]
    ground_truth = {
        (hit[0], hit[2]) for hit in brute_force_top_k(queries, vectors.items(), 20)
    }
    hits = rows(approximate_neighbours(spark, data_dir))
    assert [hit[:2] for hit in hits] == [
        (i, rank) for i, _ in queries for rank in range(1, 21)
    ]
    assert all(
        score == pytest.approx(vectors[a] @ vectors[b]) for a, _, b, score in hits
    )
    assert len(ground_truth & {(hit[0], hit[2]) for hit in hits}) >= 0.9 * len(
        ground_truth
    )


def test_index_needs_few_probes_on_clustered_data_and_splits_skewed_partition(spark):
    vectors = generate_clustered_vectors(1500, dimensions=12, clusters=24)
    vectors[::3] = vectors[0]
    data = list(enumerate(vectors.tolist()))
    index = build_index(
        table(spark, data), 5, max_sample=900, block_components=12 * 100
    )
    assert index.blocks.rows.sum() == 1500 and index.blocks.counts.max() >= 5
    assert index.probes_for(0.96) <= len(index.recalls) / 4
    hits = set(
        rows(approximate_top_k(table(spark, data[:40]), index), "query_id", "vec_id")
    )
    assert (
        len(hits & {(hit[0], hit[2]) for hit in brute_force_top_k(data[:40], data, 5)})
        >= 180
    )


def test_partition_count_scales_with_row_count_up_to_sample_limit(spark):
    def count_partitions(num_rows):
        vectors_df = table(
            spark, list(enumerate(generate_clustered_vectors(num_rows).tolist()))
        )
        index = build_index(
            vectors_df, 5, min_partitions=2, max_sample=320, block_components=6 * 100
        )
        assert index.blocks.rows.sum() == num_rows
        return len(index.blocks.rows)

    assert [count_partitions(num_rows) for num_rows in (500, 2000)] == [5, 10]


def test_graph_partitions_are_balanced_with_low_edge_cut():
    rng = np.random.default_rng(9)
    knn_graph = build_knn_graph(generate_clustered_vectors(800, 16, 32), 8)
    labels = balanced_partition(knn_graph, rng.random((800, 8)), rng)
    assert np.bincount(labels).max() <= math.ceil(MAX_IMBALANCE * 100)
    assert (labels[knn_graph] == labels[:, None]).mean() > 0.8
