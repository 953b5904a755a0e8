"""Travel warehouse: the cumulative booking fact table and the SCD Type 2 customer dimension."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import is_in_dates
from millrace.operators.dedup import last_per_key
from millrace.operators.dimensions import scd2_append
from millrace.operators.joins import as_of_join
from millrace.operators.merge import upsert_totals
from millrace.plans.travel.gate import get_accepted_dates
from millrace.sources.tables import count_rows_per_delivery, read_tables
from millrace.warehouse.progress import Backlog
from millrace.workspace import Workspace

FACT_KEYS = ["booking_type", "customer_id"]


def compute_booking_totals(bookings: DataFrame, customers: DataFrame) -> DataFrame:
    """Sum discounted amount and quantity per day, booking type and customer in that day's file."""
    sums = {
        "total_amount_sum": F.sum(F.col("amount") - F.col("discount")),
        "total_quantity_sum": F.sum("quantity"),
    }
    return (
        bookings.filter("quantity > 0")
        .groupBy("file_date", *FACT_KEYS)
        .agg(*(total.alias(name) for name, total in sums.items()))
        .join(customers, ["file_date", "customer_id"], "left_semi")
        .select(*FACT_KEYS, *sums)
    )


def travel_booking_fact(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    arrival_date: date | None = None,
) -> DataFrame:
    """Add discounted booking totals to the cumulative fact table for dates that pass validation.

    Processes ``arrival_date``, or all delivered dates if omitted. Only bookings with a positive
    quantity and a customer in that day's customer file are included. Dates may arrive in any order,
    and reruns are idempotent. Late-arriving rows for a loaded date trigger a full rebuild, since
    they may change its validation result. Returns the fact table.
    """
    workspace = workspace or Workspace.fresh(spark)
    bookings, customers = read_tables(
        spark, data_dir, "travel_bookings", "customer_feed"
    )
    accepted_dates = get_accepted_dates(bookings, customers, arrival_date)
    fact = workspace.table("booking_fact")
    fact.create(compute_booking_totals(bookings, customers).schema)
    backlog = fact.backlog(
        _count_rows_per_day(bookings, customers), lambda day: day in accepted_dates
    )
    if backlog.due:
        dates_to_load = (
            _get_valid_days(bookings, customers, backlog)
            if backlog.has_grown
            else backlog.due
        )
        base_totals = fact.read().limit(0) if backlog.has_grown else fact.read()
        date_filter = is_in_dates("file_date", dates_to_load)
        new_totals = compute_booking_totals(
            bookings.filter(date_filter), customers.filter(date_filter)
        )
        fact.overwrite(
            upsert_totals(base_totals, new_totals, FACT_KEYS), *backlog.runs()
        )
    return fact.read()


def travel_customer_history(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    arrival_date: date | None = None,
) -> DataFrame:
    """Maintain SCD Type 2 history: close each incoming customer's current row and append a new one.

    Processes ``arrival_date``, or all delivered dates that pass validation. Each delivery adds a
    row per customer, even if nothing changed. Late-arriving rows for an earlier date trigger a
    full rebuild. Returns the dimension table.
    """
    workspace = workspace or Workspace.fresh(spark)
    bookings, feed = read_tables(spark, data_dir, "travel_bookings", "customer_feed")
    accepted_dates = get_accepted_dates(bookings, feed, arrival_date)
    keys = ["customer_id", "file_date"]
    customers = feed.filter("customer_id IS NOT NULL").select(
        *keys, *feed.drop(*keys).columns
    )
    history = workspace.table("customer_history", keys)
    history.create(customers.schema)
    backlog = history.backlog(
        _count_rows_per_day(bookings, feed), lambda day: day in accepted_dates
    )
    if not backlog.is_in_order:
        updates = customers.filter(
            is_in_dates("file_date", _get_valid_days(bookings, feed, backlog))
        )
        history.overwrite(
            scd2_append(customers.limit(0), updates, *keys), *backlog.runs()
        )
    elif backlog.due:
        updates = customers.filter(is_in_dates("file_date", backlog.due))
        history.merge(scd2_append(history.read(), updates, *keys), *backlog.runs())
    return history.read()


def booking_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each booking to the customer's address and email as of the booking date.

    A customer version applies from its ``valid_from`` until the next version's. Versions with the
    same ``valid_from`` are deduplicated to the latest delivery. Returns one row per booking.
    """
    bookings, feed = read_tables(spark, data_dir, "travel_bookings", "customer_feed")
    keys = ["customer_id", "valid_from"]
    order_by = ["file_date", "customer_address", "email"]
    versions = last_per_key(feed.select(*keys, *order_by), keys, order_by).drop(
        "file_date"
    )
    bookings = bookings.select("booking_id", "customer_id", "booking_date")
    joined = as_of_join(bookings, versions, "customer_id", "booking_date", "valid_from")
    return joined.select(*bookings.columns, "valid_from", "customer_address", "email")


def _count_rows_per_day(bookings: DataFrame, customers: DataFrame) -> Counter[date]:
    file_dates = bookings.select("file_date").union(customers.select("file_date"))
    return count_rows_per_delivery(file_dates, "file_date")


def _get_valid_days(
    bookings: DataFrame, customers: DataFrame, backlog: Backlog
) -> list[date]:
    """Return the loaded or pending dates whose files currently pass the quality gate."""
    return sorted(set(backlog.to_redo()) & set(get_accepted_dates(bookings, customers)))
