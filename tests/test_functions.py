"""Tests for column expressions, using Python arithmetic and string handling as the reference."""

import random
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from millrace.functions.lookups import map_lookup
from millrace.functions.numbers import (
    cents,
    first_matching_label,
    from_cents,
    to_money,
    money_sum,
)
from millrace.functions.sql_text import quote_name, quote_sql_string
from millrace.functions.text import (
    substring_before_last,
    normalize_uuid,
    text_to_map,
    title_case,
)
from millrace.functions.times import (
    EPOCH,
    epoch_seconds_to_date,
    epoch_micros,
    timestamp_to_ntz,
    ntz_to_timestamp,
)
from tests.support import make_df, rows


def applied(spark, expression, data_type, values):
    """Evaluate the expression with the values as column ``x``, returning results in order."""
    df = make_df(spark, f"n int, x {data_type}", enumerate(values))
    return [row[0] for row in df.orderBy("n").select(expression).collect()]


def round_to_cents(amount):
    return Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_money_is_rounded_half_up_before_summing(spark):
    rng = random.Random(1)
    amounts = [0.005, -0.005, 1.005, 2.675, 0.0, -0.0, 1e-9, 1e15 + 0.25, -3e13 - 0.125]
    amounts += [
        round(rng.uniform(-1e6, 1e6), rng.choice([0, 2, 3, 9])) for _ in range(2000)
    ]
    expected = [round_to_cents(amount) for amount in amounts]
    assert applied(spark, to_money("x"), "double", amounts) == expected
    assert applied(spark, from_cents(cents("x")), "double", amounts) == expected
    assert applied(spark, money_sum("x"), "double", [*amounts, None]) == [sum(expected)]


def test_money_sum_is_null_for_all_nulls_and_avoids_int64_overflow(spark):
    assert applied(spark, money_sum("x"), "double", [None]) == [None]
    assert applied(spark, money_sum("x"), "double", [5e16] * 10) == [Decimal("5e17")]


def test_first_matching_label_skips_null_conditions(spark):
    label = first_matching_label(
        {"high": F.col("x") > 10, "middle": F.col("x") > 5}, "low"
    )
    assert applied(spark, label, "int", [11, 10, 5, None]) == [
        "high",
        "middle",
        "low",
        "low",
    ]


def test_title_case_matches_python(spark):
    names = [
        "o'bel-vey",
        "  ÅSA  ÖBERG ",
        "mc3donald",
        "élodie d’arc",
        "",
        "İpek",
        "a\nb",
        "李a",
    ]
    assert applied(spark, title_case(F.col("x")), "string", names) == [
        n.title() for n in names
    ]


def test_substring_before_last_returns_input_when_delimiter_is_missing(spark):
    texts = ["a. b. c", "a.", ".", "…" * 5000, "", None, "😀.😀"]
    trimmed = applied(spark, substring_before_last(F.col("x"), "."), "string", texts)
    assert trimmed == ["a. b", "a", "", "…" * 5000, "", None, "😀"]


def test_normalize_uuid_requires_exactly_32_hex_digits(spark):
    expected = "0123abcd-0123-abcd-0123-0123456789ab"
    valid = [expected, expected.upper(), expected.replace("-", ""), f"--{expected}"]
    invalid = [
        expected[1:],
        expected + "0",
        expected + "\n",
        expected.replace("a", "g"),
        "",
        None,
    ]
    actual = applied(spark, normalize_uuid(F.col("x")), "string", valid + invalid)
    assert actual == [expected] * len(valid) + [None] * len(invalid)


def test_text_to_map_keeps_first_value_for_duplicate_keys(spark):
    large_map = dict.fromkeys(map(str, range(50_000)))
    texts = ["c:3:4|a:2|b|a:1", "|", None, "|".join(large_map)]
    maps = applied(spark, text_to_map(F.col("x"), "|", ":"), "string", texts)
    assert maps == [{"a": "2", "b": None, "c": "3:4"}, {"": None}, None, large_map]


def test_timestamp_conversions_ignore_session_time_zone(spark):
    # In the session time zone, the first value is in a DST gap and the second in a DST overlap.
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 11, 3, 1, 30),
        datetime(1, 1, 1),
    ]
    timestamps += [
        EPOCH - timedelta.resolution,
        datetime(9999, 12, 31, 23, 59, 59, 999999),
    ]
    micros = [(ts - EPOCH) // timedelta.resolution for ts in timestamps]
    assert (
        applied(spark, epoch_micros(F.col("x")), "timestamp_ntz", timestamps) == micros
    )
    assert (
        applied(
            spark,
            timestamp_to_ntz(ntz_to_timestamp(F.col("x"))),
            "timestamp_ntz",
            timestamps,
        )
        == timestamps
    )


def test_epoch_seconds_to_date_uses_utc(spark):
    dates = applied(
        spark, epoch_seconds_to_date(F.col("x")), "bigint", [-1, 0, 86399, 2**62]
    )
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1), None]


def test_map_lookup_returns_null_for_missing_keys(spark):
    assert applied(spark, map_lookup(F.col("x"), {1: "a"}), "int", [1, 2, None]) == [
        "a",
        None,
        None,
    ]


def test_quoted_identifiers_and_literals_round_trip_through_sql(spark):
    raw_text = "a`b'c\\d.e"
    result_df = spark.sql(
        f"SELECT {quote_sql_string(raw_text)} AS {quote_name(raw_text)}"
    )
    assert (result_df.columns, rows(result_df)) == ([raw_text], [(raw_text,)])
