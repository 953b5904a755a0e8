"""Tests for non-default report options, predicate pushdown and column pruning."""

import re
from datetime import datetime

import pytest

from millrace.plain_sql import get_job_sql
from millrace.plans import cinema, ingest, movies, sales, staff
from tests.support import (
    assert_matches_sql,
    data_folder,
    make_df,
    local,
    physical_plan,
    rows,
)


@pytest.mark.parametrize(
    "job, options, default, chosen",
    [
        (sales.top_suppliers_in_category, {"category": "LARGE"}, "PROMO", "LARGE"),
        (staff.high_earners_export, {"above": 90000}, "50000", "90000"),
        (staff.org_chart_levels, {"designation": "Analyst"}, "CTO", "Analyst"),
        (
            cinema.ticket_dashboard,
            {"start": datetime(2024, 2, 1)},
            "2024-01-01",
            "2024-02-01",
        ),
    ],
)
def test_option_override_matches_equivalent_sql(spark, job, options, default, chosen):
    data_dir = data_folder("sf0.001")
    sql = get_job_sql(job)
    assert default in sql
    assert_matches_sql(
        job(spark, data_dir, **options), sql.replace(default, chosen), data_dir
    )


def test_dashboard_without_bookings_returns_total_row(spark):
    dashboard_df = cinema.ticket_dashboard(
        spark, data_folder("sf0.001"), end=None, status="UNKNOWN"
    )
    assert rows(dashboard_df) == [("total", None, None, 0, 0, 0)]


def test_revenue_rollup_filters_by_level(spark):
    all_rows = rows(sales.revenue_rollup(spark, data_folder("sf0.001")))
    yearly_rows = rows(sales.revenue_rollup(spark, data_folder("sf0.001"), level=1))
    assert yearly_rows == [row for row in all_rows if row[0] == 1] != []


def test_viewers_sharing_a_movie_uses_given_user_id(spark, inputs):
    ratings = [
        (1, 10),
        (1, 11),
        (1, None),
        (2, 10),
        (2, 10),
        (2, 11),
        (3, 12),
        (3, None),
        (None, 10),
    ]
    data_dir = inputs(
        movie_ratings=make_df(spark, "user_id bigint, movie_id bigint", ratings)
    )
    assert rows(movies.viewers_sharing_a_movie(spark, data_dir, user_id=1)) == [(2, 2)]


def test_price_equal_to_exact_mean_is_not_above_average(spark, inputs):
    data_dir = inputs(
        part=make_df(
            spark,
            "p_partkey int, p_retailprice double",
            enumerate([0.1, 0.2, 0.3, None]),
        ),
        lineitem=make_df(
            spark, "l_orderkey int, l_partkey int", [(1, 1), (1, 99), (2, 0)]
        ),
        orders=make_df(
            spark,
            "o_orderkey int, o_totalprice double",
            [(1, 5.0), (2, 5.0), (0, None)],
        ),
    )
    actual = rows(sales.part_price_comparisons(spark, data_dir).drop("price"))
    assert actual == [
        (0, False, True),
        (1, False, False),
        (2, True, False),
        (3, None, None),
    ]


def test_ratings_by_period_writes_one_csv_per_grain_with_latest_period_first(
    spark, workspace
):
    period_rows = rows(
        movies.ratings_by_period(spark, data_folder("sf0.001"), workspace)
    )
    for grain in ("year", "month"):
        (csv_path,) = local(workspace.output(f"ratings_by_{grain}")).glob("*.csv")
        csv_periods = [line.split(",")[1] for line in csv_path.read_text().splitlines()]
        periods = [
            period
            for row_grain, period, *_ in period_rows
            if row_grain == grain and period
        ]
        assert csv_periods[: len(periods) + 1] == ["period", *reversed(periods)]


@pytest.mark.parametrize(
    "job, pushed, most_columns",
    [
        (ingest.purchase_history_flatten, "EqualTo(feed,purchase_history)", 3),
        (sales.spend_on_best_seller, "EqualTo(l_suppkey,", 3),
        (cinema.movie_revenue_classes, "IsNotNull(booking_id)", 7),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, job, pushed, most_columns
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = physical_plan(job(session, data_folder("sf0.001")))
    assert pushed in plan
    assert (
        max(schema.count(":") for schema in re.findall(r"ReadSchema: (\S+)", plan))
        == most_columns
    )
