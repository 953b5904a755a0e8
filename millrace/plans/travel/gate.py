"""Data quality checks that each day's booking and customer files must pass before loading."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import sum_or_zero
from millrace.functions.times import is_in_dates
from millrace.operators.quality import (
    Check,
    Rules,
    Unique,
    count_violations,
    check_non_negative,
    check_not_null,
)
from millrace.sources.tables import read_tables

log = logging.getLogger(__name__)

HAS_ROWS = "has_rows"


class DeliveryRejectedError(Exception):
    """Raised when the files for the requested date fail a quality check."""


def _build_quality_rules() -> dict[str, Rules]:
    # HAS_ROWS always passes at row level; it is evaluated from the row count instead.
    return {
        "bookings": {
            HAS_ROWS: Check(F.lit(True)),
            "unique_booking_id": Unique("booking_id"),
            "complete_customer_id": check_not_null("customer_id"),
            "complete_amount": check_not_null("amount"),
            "nonnegative_amount": check_non_negative("amount"),
            "nonnegative_quantity": check_non_negative("quantity"),
            "nonnegative_discount": check_non_negative("discount"),
        },
        "customers": {
            HAS_ROWS: Check(F.lit(True)),
            "unique_customer_id": Unique("customer_id"),
            "complete_customer_name": check_not_null("customer_name"),
            "complete_customer_address": check_not_null("customer_address"),
            "complete_email": check_not_null("email"),
        },
    }


def check_deliveries(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Run all quality checks on both datasets for every date present in either."""
    rules = _build_quality_rules()

    def count_dataset_violations(dataset: str, df: DataFrame) -> DataFrame:
        counts = count_violations(df, rules[dataset], by=["file_date"])
        return counts.withColumn("counted_in", F.lit(dataset))

    # Pair each count with every check so that a dataset missing on a date is still reported.
    checks = [
        F.struct(F.lit(dataset).alias("dataset"), F.lit(name).alias("check_name"))
        for dataset in rules
        for name in rules[dataset]
    ]
    matches_check = F.expr("counted_in = dataset AND rule = check_name")
    count_exprs = [
        sum_or_zero(F.when(matches_check, F.col(name))).alias(name)
        for name in ("row_count", "bad_rows")
    ]
    passed = F.when(F.col("check_name") == HAS_ROWS, F.col("row_count") > 0)
    return (
        count_dataset_violations("bookings", bookings)
        .union(count_dataset_violations("customers", customers))
        .select("*", F.inline(F.array(*checks)))
        .groupBy("file_date", "dataset", "check_name")
        .agg(*count_exprs)
        .withColumn("passed", passed.otherwise(F.col("bad_rows") == 0))
    )


def get_failed_checks_by_date(report: DataFrame) -> dict[date, list[str]]:
    """Return the failed checks for each date, in date order. Dates with none may be loaded."""
    failed_check = F.when(~F.col("passed"), F.concat_ws(".", "dataset", "check_name"))
    failures_by_date = report.groupBy("file_date").agg(
        F.sort_array(F.collect_list(failed_check))
    )
    return dict(sorted(failures_by_date.collect()))


def get_accepted_dates(
    bookings: DataFrame, customers: DataFrame, arrival_date: date | None = None
) -> list[date]:
    """Return the dates that pass the quality gate, in order.

    Rejected dates are logged and skipped. If ``arrival_date`` is given, only that date is checked,
    and a rejection raises ``DeliveryRejectedError`` so that a scheduled run fails.
    """
    if arrival_date is not None:
        date_filter = is_in_dates("file_date", [arrival_date])
        failures_by_date = get_failed_checks_by_date(
            check_deliveries(
                bookings.filter(date_filter), customers.filter(date_filter)
            )
        )
        if failures := failures_by_date.get(
            arrival_date, [f"bookings.{HAS_ROWS}", f"customers.{HAS_ROWS}"]
        ):
            raise DeliveryRejectedError(f"{arrival_date}: {', '.join(failures)}")
        return [arrival_date]
    failures_by_date = get_failed_checks_by_date(check_deliveries(bookings, customers))
    for day, failures in failures_by_date.items():
        if failures:
            log.warning("refused the travel files of %s: %s", day, ", ".join(failures))
    return [day for day, failures in failures_by_date.items() if not failures]


def travel_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the result of each quality check on each day's booking and customer files.

    Each file must be non-empty, with unique ids and non-null required fields, and bookings must
    have no negative values. All checks are reported even if one fails;
    ``get_failed_checks_by_date`` summarizes the report by date.
    """
    return check_deliveries(
        *read_tables(spark, data_dir, "travel_bookings", "customer_feed")
    )
