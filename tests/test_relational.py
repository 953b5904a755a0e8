"""Tests for join, subquery, ranking, hierarchy and data quality operators."""

import operator
import random

import pytest
from pyspark.sql import functions as F

from millrace.operators.concatenation import concat_per_group
from millrace.operators.dedup import first_per_key, last_per_key
from millrace.operators.hierarchy import find_descendants
from millrace.operators.joins import (
    as_of_join,
    many_to_many_join,
    explode_memberships,
    salted_join,
)
from millrace.operators.quality import (
    Check,
    ForeignKey,
    Unique,
    count_violations,
    find_violations,
)
from millrace.operators.ranking import max_rows_per_group, top_dense_ranks
from millrace.operators.skew import PIECE_SIZE, HotKeys
from millrace.operators.subqueries import compare_all, compare_any, filter_not_in
from tests.support import day, make_df, physical_plan, rows

VALUE_SETS = [[], [None], [2], [2, None], [1, 3]]


@pytest.fixture
def unassisted(spark):
    """Return a session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def create_skewed_df(spark):
    """Create a DataFrame with a single key column that is 0 in 50% of rows and null in 10%."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 997 END"
    return spark.range(0, 40_000, numPartitions=32).selectExpr(f"{key_expr} AS key")


def test_sampling_detects_only_hot_keys(spark):
    skewed_df = create_skewed_df(spark)
    assert rows(
        skewed_df.filter(HotKeys.sampled(skewed_df, ["key"]).is_hot()).distinct()
    ) == [(0,)]
    assert HotKeys.sampled(spark.range(40_000), ["id"]).pieces == {}
    assert HotKeys.sampled(spark.range(0), ["id"]).pieces == {}


def test_total_salt_buckets_are_bounded_with_many_hot_keys(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    buckets = HotKeys.sampled(
        session.range(10**6).selectExpr("id % 100 AS key"), ["key"]
    ).pieces
    assert len(buckets) == 100 and sum(buckets.values()) <= 500 / PIECE_SIZE + 100


def test_every_key_in_large_hot_key_set_is_salted(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3000")
    counts_df = session.range(1500).withColumn("count", 1000 + F.col("id"))
    hot_keys = HotKeys.counted(counts_df.coalesce(1), ["id"])
    assert len(hot_keys.pieces) == 1500 and min(hot_keys.pieces.values()) > 1
    assert hot_keys.replicate(counts_df, "piece").count() == sum(
        hot_keys.pieces.values()
    )


def test_many_to_many_join_spreads_hot_keys_from_either_side_across_partitions(
    unassisted,
):
    left_df, right_df = (
        unassisted.range(9000).selectExpr(
            f"IF(id % 3 = 2, {hot_key}, id) AS key", f"id AS {name}"
        )
        for hot_key, name in ((0, "a"), (1, "b"))
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"])
    assert rows(joined_df) == rows(left_df.join(right_df, "key"))
    hot_df = joined_df.withColumn("task", F.spark_partition_id()).filter("key < 2")
    assert (
        max(count for *_, count in rows(hot_df.groupBy("key", "task").count()))
        < 0.7 * 3000
    )


def test_concat_per_group_preserves_order_across_chunks(spark):
    letter_expr = "IF(id % 7 = 0 OR id = 1, NULL, repeat(chr(97 + id % 5), int(id % 3))) AS letter"
    df = spark.range(2000).selectExpr("id", "IF(id < 3, id, 9) AS key", letter_expr)
    hot_key_text = ",".join(
        chr(97 + n % 5) * (n % 3) for n in range(1999, 2, -1) if n % 7
    )
    result_df = concat_per_group(df, ["key"], [-F.col("id")], "letter", ",")
    assert rows(result_df) == [
        (0, 1, None),
        (1, 1, None),
        (2, 1, "cc"),
        (9, 1997, hot_key_text),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(unassisted, how):
    fact_df = create_skewed_df(unassisted)
    dim_df = make_df(
        unassisted, "key bigint, name string", zip([0, 0, 5, None], "abcd")
    )
    assert rows(salted_join(fact_df, dim_df, ["key"], how)) == rows(
        fact_df.join(dim_df, "key", how)
    )


def test_salted_join_spreads_identical_rows_across_partitions(unassisted):
    joined_df = salted_join(
        create_skewed_df(unassisted), unassisted.range(997).toDF("key"), ["key"]
    )
    by_partition = (
        joined_df.withColumn("task", F.spark_partition_id())
        .filter("key = 0")
        .groupBy("task")
    )
    fractions = [count / 20_000 for _, count in rows(by_partition.count())]
    assert len(fractions) > 2 and max(fractions) < 0.6


def test_salted_join_rejects_full_join_and_mismatched_key_types(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), ["id"], "full")
    with pytest.raises(TypeError):
        salted_join(spark.range(1), spark.sql("SELECT 0 AS id"), ["id"])


def test_as_of_join_matches_brute_force(spark):
    rng = random.Random(6)
    keys = ["hot"] * 5 + ["a", "b", "c", None]
    days = [None, *map(day, range(1, 20))]
    version_starts = {(rng.choice(keys), rng.choice(days)) for _ in range(25)}
    versions = [
        (key, start, rng.choice([None, "x", "y"])) for key, start in version_starts
    ]
    events = [
        (n, rng.choice([*keys, "unknown"]), rng.choice(days)) for n in range(2000)
    ]

    def get_version(key, as_of):
        candidates = [
            v[1:] for v in versions if None not in (key, as_of, v[1]) and v[0] == key
        ]
        return max(
            (version for version in candidates if version[0] <= as_of),
            default=(None, None),
        )

    joined_df = as_of_join(
        make_df(spark, "n int, key string, on date", events),
        make_df(spark, "key string, start date, detail string", versions),
        "key",
        "on",
        "start",
    )
    assert rows(joined_df, "n", "start", "detail") == [
        (n, *get_version(key, as_of)) for n, key, as_of in events
    ]


def test_explode_memberships_drops_duplicates_and_nulls(spark):
    df = make_df(
        spark, "id int, items array<string>", enumerate([[], ["a", "a", None], None])
    )
    assert rows(explode_memberships(df, "items", "item")) == [(1, "a")]


@pytest.mark.parametrize("others", VALUE_SETS, ids=str)
def test_quantified_comparisons_follow_three_valued_logic(spark, others):
    values = [0, 1, 2, 3, 4, None]
    df = make_df(spark, "x int", zip(values))
    subquery_df = make_df(spark, "y int", zip(others))

    def evaluate(op, x, short_circuit):
        results = [None if None in (x, y) else op(x, y) for y in others]
        return (
            short_circuit
            if short_circuit in results
            else None if None in results else not short_circuit
        )

    for symbol, op in {"<": operator.lt, ">=": operator.ge}.items():
        columns = [
            compare(F.col("x"), symbol, subquery_df)
            for compare in (compare_all, compare_any)
        ]
        expected = [(x, evaluate(op, x, False), evaluate(op, x, True)) for x in values]
        assert rows(df.select("x", *columns)) == expected
    expected_not_in = [(x,) for x in values if evaluate(operator.ne, x, False)]
    assert rows(filter_not_in(df, "x", subquery_df)) == expected_not_in


def test_deduplication_selects_one_row_per_key_before_shuffle(spark):
    values = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("a", None, "y"),
        (None, 1, "z"),
        (None, 1, "z"),
    ]
    df = make_df(spark, "key string, turn int, value string", values)
    last_df = last_per_key(df, ["key"], ["turn"])
    assert "Partial" in physical_plan(last_df).partition("Exchange")[2]
    assert rows(last_df) == [("a", 2, None), (None, 1, "z")]
    assert rows(first_per_key(df, ["key"], ["turn"])) == [
        ("a", None, "y"),
        (None, 1, "z"),
    ]


def test_rankings_keep_ties_and_sort_nulls_last(spark):
    scores_df = make_df(
        spark, "team int, score int", [(1, 9), (1, 9), (1, 4), (2, None), (2, None)]
    )
    expected_ranks = [(1, 9), (1, 9), (2, 4), (3, None), (3, None)]
    assert (
        rows(top_dense_ranks(scores_df, "score", 3), "rank", "score") == expected_ranks
    )
    assert top_dense_ranks(scores_df, "score", 1).count() == 2
    top_scores_df = max_rows_per_group(scores_df, ["team"], "score")
    assert rows(top_scores_df) == [(1, 9), (1, 9), (2, None), (2, None)]


def test_find_descendants_matches_bfs_with_chains_cycles_and_nested_roots(spark):
    rng = random.Random(7)
    parents = {node: rng.choice([None, node, 999, *range(120)]) for node in range(120)}
    parents |= {node: node - 1 for node in range(201, 270)} | {200: 269}
    roots = {*rng.sample(range(120), 15), 200, 230}

    expected = []
    for root in roots:
        depths, frontier = {}, [root]
        while frontier:
            depth = max(depths.values(), default=-1) + 1
            depths |= dict.fromkeys(frontier, depth)
            frontier = [
                n
                for n, parent in parents.items()
                if parent in frontier and n not in depths
            ]
        expected += [(root, node, depth) for node, depth in depths.items()]

    nodes_df = make_df(spark, "id int, parent int", parents.items())
    assert rows(
        find_descendants(nodes_df, "id", "parent", F.col("id").isin(roots))
    ) == sorted(expected)


def test_violation_counts_match_violating_rows(spark):
    df = make_df(spark, "n int, x int", enumerate([1, 1, 2, 3, None, None]))
    rules = {
        "above_one": Check(F.col("x") > 1),
        "foreign": ForeignKey("x", make_df(spark, "known int", zip([1, 1, 2, None]))),
        "primary": Unique("x", primary=True),
        "unique": Unique("x"),
        "unique_n": Unique("n"),
    }
    violations = {
        "above_one": [0, 1],
        "foreign": [3],
        "primary": [0, 1, 4, 5],
        "unique": [0, 1],
    }
    expected = [(rule, n) for rule, row_ids in violations.items() for n in row_ids]
    assert rows(find_violations(df, rules), "rule", "n") == expected
    assert rows(count_violations(df, rules)) == [
        (r, 6, len(violations.get(r, []))) for r in rules
    ]
