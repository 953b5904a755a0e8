"""Tests that chunked windows match native Spark windows and split hot keys into small chunks."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators import timelines
from millrace.operators.chunks import (
    CHUNK_COLUMN,
    MAX_CHUNKS,
    chunk_large_groups,
    descending_sort_keys,
)
from millrace.operators.timelines import (
    METRIC_COLUMNS,
    LAG_LEAD_COLUMNS,
    with_timeline_metrics,
)
from millrace.operators.windows import (
    RANGES_PER_TILE,
    TILE_COLUMN,
    with_window_sums,
    with_row_number,
    with_range_sum,
    with_ranks,
    with_running_sums,
)
from millrace.session import get_shuffle_partitions
from tests.support import START, make_df, physical_plan, rows

ROW_COUNT = 3000


@pytest.fixture(scope="module", params=["skewed", "even"])
def scores(request, spark):
    """Return scores with many ties. If skewed, "hot" and null teams each get about 1/3 of rows."""
    rng = random.Random(2)

    def make_row(player):
        team = str(rng.randrange(400))
        if request.param == "skewed":
            team = rng.choice([team, "hot", None])
        return (
            player,
            team,
            rng.choice([None, 7, 7, 7, rng.randrange(-40, 40), -(2**31)]),
        )

    return make_df(
        spark, "player int, team string, score int", map(make_row, range(ROW_COUNT))
    )


def test_chunk_size_is_bounded(scores):
    chunked_df = chunk_large_groups(scores, ["team"], ["score", "player"])
    grouped = (
        scores.groupBy("team")
        if chunked_df is None
        else chunked_df.groupBy("team", CHUNK_COLUMN)
    )
    assert grouped.count().agg(F.max("count")).first()[0] < ROW_COUNT / 8


def test_chunk_count_is_capped_with_many_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "50000")
    arrow_table = (
        chunk_large_groups(session.range(10**6), [], ["id"])
        .select(CHUNK_COLUMN)
        .toArrow()
    )
    chunk_ids = arrow_table[CHUNK_COLUMN].to_pylist()
    assert chunk_ids == sorted(chunk_ids) and chunk_ids[-1] == pytest.approx(
        MAX_CHUNKS, rel=0.05
    )


def test_small_groups_use_native_window_without_join(spark):
    pairs_df = spark.range(ROW_COUNT).withColumn("pair", F.floor(F.col("id") / 2))
    assert "Join" not in physical_plan(
        with_row_number(pairs_df, ["id"], groups=["pair"])
    )


@pytest.mark.parametrize("groups", [["team"], []])
def test_running_sums_match_native_window(scores, groups):
    window = Window.partitionBy(*groups).orderBy("score", "player")
    expected_df = scores.withColumn("total", F.zeroifnull(F.sum("score").over(window)))
    actual_df = with_running_sums(
        scores, groups, ["score", "player"], {"total": F.col("score")}
    )
    assert rows(actual_df) == rows(expected_df)


@pytest.mark.parametrize("groups", [["team"], []])
def test_row_frame_sums_match_native_windows(scores, groups):
    frames = [(0, 0), (2, 1), (700, 5000), (None, 3), (1, None), (None, None)]
    named_frames = {f"frame_{n}": bounds for n, bounds in enumerate(frames)}
    expected_df = scores
    for name, (preceding, following) in named_frames.items():
        start = Window.unboundedPreceding if preceding is None else -preceding
        end = Window.unboundedFollowing if following is None else following
        window = (
            Window.partitionBy(*groups)
            .orderBy("score", "player")
            .rowsBetween(start, end)
        )
        expected_df = expected_df.withColumn(
            name, F.zeroifnull(F.sum("score").over(window))
        )
    actual_df = with_window_sums(
        scores, groups, ["score", "player"], F.col("score"), named_frames
    )
    assert rows(actual_df) == rows(expected_df)


def test_ranks_match_native_window_when_ties_span_chunks(scores):
    team_window = Window.partitionBy("team")
    score_desc = F.desc_nulls_last("score")
    expected_df = scores.select(
        "player",
        F.row_number().over(team_window.orderBy(score_desc, "player")),
        F.rank().over(team_window.orderBy(score_desc)),
        F.dense_rank().over(team_window.orderBy(score_desc)),
        F.zeroifnull(F.sum("score").over(team_window)),
    )
    score = F.col("score")
    actual_df = with_ranks(
        scores, ["team"], descending_sort_keys(score), ["player"], {"total": score}
    )
    assert rows(
        actual_df, "player", "row_number", "rank", "dense_rank", "total"
    ) == rows(expected_df)


def test_row_numbers_follow_code_point_order(spark):
    rng = random.Random(3)
    names = {"".join(rng.choices('aZ é"\\\n😀\uffff', k=5)) for _ in range(1000)}
    actual_df = with_row_number(make_df(spark, "name string", zip(names)), ["name"])
    assert rows(actual_df, "position", "name") == list(
        enumerate(sorted(names), start=1)
    )


@pytest.mark.parametrize("below, above", [(10, 25), (0, 0), (3, 0)])
def test_range_sums_match_brute_force(spark, below, above):
    rng = random.Random(4)
    weights = {
        point: rng.choice([None, -5, 1, 90])
        for point in rng.sample(range(-600, 600), 500)
    }
    expected = [
        (
            point,
            sum(weights.get(x) or 0 for x in range(point - below, point + above + 1)),
        )
        for point in sorted(weights)
    ]
    points_df = make_df(spark, "at int, weight int", weights.items())
    actual_df = with_range_sum(points_df, "at", F.col("weight"), below, above)
    assert rows(actual_df, "at", "range_sum") == expected


def test_tile_prefix_sums_exclude_replicated_rows(spark):
    points = range(-100, 100, 3)
    tile_width = RANGES_PER_TILE * 10
    points_df = make_df(spark, "at int", zip(points))
    actual_df = with_range_sum(
        points_df, "at", F.lit(1), 4, 5, lower_in_tile={"lower": F.col("at")}
    )
    assert rows(actual_df, "at", TILE_COLUMN, "lower") == [
        (
            x,
            x - x % tile_width,
            sum(other for other in points if x - x % tile_width <= other < x),
        )
        for x in points
    ]


def test_range_sum_preserves_shuffle_partition_count(spark):
    actual_df = with_range_sum(spark.range(ROW_COUNT), "id", F.lit(1), 4, 5)
    assert actual_df.rdd.getNumPartitions() == get_shuffle_partitions(spark)


def test_range_sum_rejects_non_integer_column_and_oversized_range(spark):
    points_df = make_df(spark, "at int, exact double", [(1, 1.0)])
    with pytest.raises(TypeError):
        with_range_sum(points_df, "exact", F.lit(1), 1, 1)
    with pytest.raises(ValueError):
        with_range_sum(points_df, "at", F.lit(1), 0, 10**9)


@pytest.mark.parametrize("hot_share", [0, 0.5])
def test_timeline_metrics_match_brute_force(spark, hot_share):
    rng = random.Random(5)
    lookback = timedelta(days=2)
    orders = [
        (
            0 if rng.random() < hot_share else rng.randrange(1, 150),
            START + timedelta(hours=12 * rng.choice([9, rng.randrange(30)])),
            key,
            rng.randrange(-50, 50),
        )
        for key in range(900)
    ]

    def compute_metrics(order):
        customer, placed_at, key, _ = order
        timeline = sorted(other for other in orders if other[0] == customer)
        amounts_to_date = [amount for _, ts, _, amount in timeline if ts <= placed_at]
        trailing = [
            amount
            for _, ts, _, amount in timeline
            if placed_at - lookback <= ts <= placed_at
        ]
        amounts = [None, *(other[3] for other in timeline), None]
        idx = timeline.index(order)
        running_stats = sum(amounts_to_date), min(amounts_to_date), max(amounts_to_date)
        return (
            key,
            *running_stats,
            sum(trailing),
            sum(amounts[1:-1]),
            amounts[idx],
            amounts[idx + 2],
        )

    orders_df = make_df(
        spark, "customer int, placed timestamp_ntz, key int, amount bigint", orders
    )
    actual_df = with_timeline_metrics(
        orders_df, "customer", "placed", "key", "amount", lookback
    )
    assert rows(actual_df, "key", *METRIC_COLUMNS, *LAG_LEAD_COLUMNS) == [
        compute_metrics(order) for order in orders
    ]


def test_hot_key_with_distinct_timestamps_is_windowed_in_chunks(spark, monkeypatch):
    apply_carry = timelines.apply_carry
    row_counts = []

    def apply_carry_spy(chunked, carry, whole):
        row_counts.extend(
            [
                carry.count(),
                *(n for _, n in rows(chunked.groupBy(CHUNK_COLUMN).count())),
            ]
        )
        return apply_carry(chunked, carry, whole)

    monkeypatch.setattr(timelines, "apply_carry", apply_carry_spy)
    placed_expr = (
        "TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(0, 0, int(id)) AS placed"
    )
    orders_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id) buyer", placed_expr, "id", "1 n"
    )
    actual_df = with_timeline_metrics(
        orders_df, "buyer", "placed", "id", "n", timedelta(days=7)
    )
    expected = [(n, min(n, 7 * 24 * 20 + 1)) for n in range(1, 10_001)]
    assert (
        rows(actual_df.filter("buyer = 0"), "running_sum", "trailing_sum") == expected
    )
    assert row_counts[0] == len(row_counts) - 1 and max(row_counts) < 30_000 / 8
