"""Test that SCD Type 2 loads match a day-by-day simulation, however the days are batched."""

import random
from datetime import date

import pytest
from pyspark.sql.types import StructType

from millrace.operators.dimensions import (
    OPEN_END_DATE,
    build_date_dimension,
    scd2_append,
    scd2_merge,
)
from tests.support import day, make_df, rows

GROUPINGS = [[range(1, 7)], [[1], [2, 3, 4], [5], [6]]]


def random_deliveries(*choices):
    """Generate six days of rows for about 70% of 40 keys: key, date and a value per choice list."""
    rng = random.Random(15)
    return [
        (key, day(day_number), *map(rng.choice, choices))
        for day_number in range(1, 7)
        for key in range(40)
        if rng.random() < 0.7
    ]


@pytest.mark.parametrize("runs", GROUPINGS, ids=["at once", "in parts"])
def test_scd2_append_closes_open_rows_with_same_key(spark, workspace, runs):
    start_dates = [None, OPEN_END_DATE, day(1), day(9)]
    end_dates = [None, OPEN_END_DATE, OPEN_END_DATE, day(20)]
    updates = random_deliveries(start_dates, end_dates)
    expected = []
    for key, delivered_on, valid_from, valid_to in updates:
        for existing_row in expected:
            if existing_row[0] == key and existing_row[3] == OPEN_END_DATE:
                existing_row[3] = valid_from
        expected.append([key, delivered_on, valid_from, valid_to])

    schema = "key int, delivered_on date, valid_from date, valid_to date"
    history = workspace.table("history", ["key", "delivered_on"])
    for days in runs:
        batch_df = make_df(
            spark, schema, [row for row in updates if row[1].day in days]
        )
        history.create(batch_df.schema)
        history.merge(scd2_append(history.read(), batch_df, "key", "delivered_on"))
    assert rows(history.read()) == sorted(map(tuple, expected))


@pytest.mark.parametrize("runs", GROUPINGS, ids=["at once", "in parts"])
def test_scd2_merge_adds_version_with_next_surrogate_key_only_on_change(
    spark, workspace, runs
):
    updates = random_deliveries([None, "", "a"])
    expected = []
    current_by_key = {}
    for key, delivered_on, name in updates:
        if key in current_by_key and current_by_key[key][2] == name:
            continue
        if key in current_by_key:
            current_by_key[key][4:] = delivered_on, False
        current_by_key[key] = [key, delivered_on, name, len(expected) + 1, None, True]
        expected.append(current_by_key[key])

    schema = "key int, effective_date date, name string"
    history = workspace.table("history", ["number"])
    history.create(
        StructType.fromDDL(f"{schema}, number long, end_date date, is_current boolean")
    )
    for days in runs:
        batch_df = make_df(
            spark, schema, [row for row in updates if row[1].day in days]
        )
        history.merge(scd2_merge(history.read(), batch_df, "key", "number"))
    assert rows(history.read()) == sorted(map(tuple, expected))


def test_date_dimension_covers_reversed_ranges_and_null_bounds(spark):
    periods_df = make_df(
        spark, "start date, end date", [(day(1), date(2024, 2, 29)), (None, day(2))]
    )
    assert rows(build_date_dimension(periods_df, periods_df.columns)) == [
        (20240229, date(2024, 2, 29), 2024, 2, 29, 1),
        (20240301, day(1), 2024, 3, 1, 1),
        (20240302, day(2), 2024, 3, 2, 1),
    ]
