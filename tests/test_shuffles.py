"""Tests for report shuffle volume and correctness on edge cases."""

import math
from collections.abc import Iterator
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from millrace.operators.encoding import (
    MAX_DICTIONARY_BYTES,
    MAX_DICTIONARY_ENTRIES,
    dictionary_encode,
)
from millrace.operators.skew import HotKeys
from millrace.operators.windows import RANGES_PER_TILE
from millrace.plain_sql import get_job_sql
from millrace.plans import ads, sales
from tests.support import assert_matches_sql, make_df, physical_plan, rows

ORDERS_SCHEMA = "o_orderkey bigint, o_totalprice double"
EVENTS_SCHEMA = "place_id string, campaign_name string"


def iter_shuffle_exchanges(node) -> Iterator:
    """Yield the shuffle exchanges of an executed plan. Reused exchanges are yielded only once."""
    if node.nodeName() == "Exchange":
        yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from iter_shuffle_exchanges(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from iter_shuffle_exchanges(node.plan())
    for index in range(node.children().size()):
        yield from iter_shuffle_exchanges(node.children().apply(index))


@pytest.fixture
def shuffled(spark, monkeypatch):
    """Return a function that sums a shuffle metric over all checkpoint and collect calls."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            plans.append(df._jdf.queryExecution().executedPlan())
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "collect", capture_plan(df_class.collect))
    return lambda metric: sum(
        node.metrics().apply(metric).value()
        for plan in plans
        for node in iter_shuffle_exchanges(plan)
    )


def test_hot_key_detection_avoids_shuffle_for_preaggregated_counts(spark, shuffled):
    counts_df = spark.range(3000).selectExpr(
        "nullif(id, 0) AS key", "IF(id < 2, 2000, 1) AS count"
    )
    hot_keys = HotKeys.counted(counts_df, ["key"], unique=True)
    assert shuffled("shuffleRecordsWritten") == 0
    assert rows(counts_df.filter(hot_keys.is_hot()), "key") == [(1,), (None,)]
    assert hot_keys == HotKeys.counted(counts_df, ["key"])


def test_running_total_bounds_shuffle_records_per_distinct_amount(
    spark, inputs, shuffled
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    orders_df = spark.range(5000).selectExpr(
        "id AS o_orderkey", "id * 7.25D AS o_totalprice"
    )
    assert (
        len(rows(sales.global_running_total(session, inputs(orders=orders_df)))) == 5000
    )
    assert 5000 < shuffled("shuffleRecordsWritten") < 4.5 * 5000


def test_running_total_is_exact_at_tile_boundaries_and_with_skewed_amounts(
    spark, inputs
):
    width = RANGES_PER_TILE * 300_01
    bounds = [
        tile * width + offset
        for tile in (-2, -1, 0, 1, 7)
        for offset in (-100_00, 0, 200_00)
    ]
    prices = [(bound + delta) / 100 for bound in bounds for delta in (-1, 0, 0, 1)] + [
        width / 100
    ] * 40
    data_dir = inputs(orders=make_df(spark, ORDERS_SCHEMA, enumerate(prices)))
    job = sales.global_running_total
    assert_matches_sql(job(spark, data_dir), get_job_sql(job), data_dir)


def test_running_total_counts_duplicate_orders_and_skips_rows_with_nulls(spark, inputs):
    orders = [
        (1, 5.0),
        (1, 5.0),
        (2, 4.995),
        (3, None),
        (None, 7.0),
        (4, -0.125),
        (5, 1e12),
    ]
    result_df = sales.global_running_total(
        spark, inputs(orders=make_df(spark, ORDERS_SCHEMA, orders))
    )
    max_price, range_sum = 10**12, Decimal("14.87")
    assert rows(result_df) == [
        (1, 5, 2, max_price + 15, range_sum),
        (1, 5, 3, max_price + 15, range_sum),
        (2, 5, 4, max_price + 15, range_sum),
        (4, Decimal("-0.13"), 5, max_price + range_sum, range_sum),
        (5, max_price, 1, max_price, max_price),
    ]


def test_running_total_ranks_non_finite_prices_but_omits_their_rows(spark, inputs):
    orders_df = make_df(spark, ORDERS_SCHEMA, [(1, math.nan), (2, 3.0), (3, math.inf)])
    assert rows(sales.global_running_total(spark, inputs(orders=orders_df))) == [
        (2, 3, 3, 3, 3)
    ]


def test_running_total_is_empty_for_empty_input(spark, inputs):
    assert (
        rows(
            sales.global_running_total(
                spark, inputs(orders=make_df(spark, ORDERS_SCHEMA, []))
            )
        )
        == []
    )


def test_campaign_names_are_not_shuffled_per_place(spark, inputs, shuffled):
    names = [letter * 200 for letter in "edcba"]
    events = [(str(place), name) for place in range(200) for name in names]
    result_df = ads.campaign_names_per_place(
        spark, inputs(ad_events=make_df(spark, EVENTS_SCHEMA, events))
    )
    assert [row[1:] for row in rows(result_df)] == [(5, 5, "<->".join(names))] * 200
    assert 0 < shuffled("dataSize") < sum(len(name) for _, name in events) / 2


@pytest.mark.parametrize("length", [1, MAX_DICTIONARY_BYTES + 1])
def test_campaign_names_match_with_and_without_dictionary_encoding(
    spark, inputs, length
):
    campaigns = {
        None: ["a", "a", None, "", "z" * length],
        "": ["\uffff", "😀", "a ", "A", "a"],
        "one name": ["a", "a", None],
        "nameless": [None, None],
    }
    events_df = make_df(
        spark,
        EVENTS_SCHEMA,
        [(place, name) for place in campaigns for name in campaigns[place]],
    )
    assert rows(ads.campaign_names_per_place(spark, inputs(ad_events=events_df))) == [
        ("", 5, 5, "😀<->\uffff<->a <->a<->A"),
        (None, 5, 3, "z" * length + "<->a<->"),
    ]


@pytest.mark.parametrize("events", [[], [("p", None), (None, None)]])
def test_campaign_report_is_empty_without_campaign_names(spark, inputs, events):
    data_dir = inputs(ad_events=make_df(spark, EVENTS_SCHEMA, events))
    assert rows(ads.campaign_names_per_place(spark, data_dir)) == []


def test_dictionary_encoding_round_trips_invalid_utf8(spark):
    # Synthetic data: two invalid UTF-8 bytes and the Unicode replacement character.
    hex_rows = [("EFBFBD",), ("FE",), ("FF",), (None,)]
    text_df = make_df(spark, "digits string", hex_rows).selectExpr(
        "string(unhex(digits)) AS text"
    )
    encoded_df, decode = dictionary_encode(text_df, "text")
    assert rows(encoded_df.select(F.hex(decode(F.col("text"))))) == hex_rows


@pytest.mark.parametrize("count", [MAX_DICTIONARY_ENTRIES, MAX_DICTIONARY_ENTRIES + 1])
def test_dictionary_is_broadcast_only_within_entry_limit(spark, count):
    text_df = spark.range(count).withColumn("text", F.col("id").cast("string"))
    encoded_df, decode = dictionary_encode(text_df, "text")
    assert ("Broadcast" in physical_plan(encoded_df)) == (
        count == MAX_DICTIONARY_ENTRIES
    )
    assert (
        encoded_df.filter(decode(F.col("text")) == F.col("id").cast("string")).count()
        == count
    )
