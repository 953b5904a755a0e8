"""Reports on the current state of the bookings, after all writes are applied."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import (
    MONEY_TYPE,
    decimal_sum,
    first_matching_label,
    sum_or_zero,
)
from millrace.functions.times import timestamp_ntz_lit
from millrace.operators.dedup import last_per_key
from millrace.sources.tables import read_table
from millrace.workspace import Workspace

ALL_STATUSES = "All"


def read_current_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each booking's latest record with its ``total_price``, excluding deleted bookings."""
    writes = read_table(spark, data_dir, "ticket_bookings").filter(
        "booking_id IS NOT NULL"
    )
    bookings = last_per_key(writes, ["booking_id"], ["batch_no", "write_id"]).filter(
        "NOT is_delete"
    )
    total_price = (F.col("ticket_count") * F.col("ticket_price")).cast(MONEY_TYPE)
    return bookings.drop("write_id", "batch_no", "is_delete").withColumn(
        "total_price", total_price
    )


def ticket_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = datetime(2024, 1, 1),
    end: datetime | None = datetime(2024, 12, 31),
    status: str = ALL_STATUSES,
) -> DataFrame:
    """Aggregate the filtered bookings, tickets and revenue overall, by status and by movie.

    The date range is inclusive, and either bound may be None. Revenue sums ticket prices without
    multiplying by ticket count. The total row is returned even if no bookings match the filters.
    """
    bookings = read_current_bookings(spark, data_dir)
    if start is not None:
        bookings = bookings.filter(F.col("booking_date") >= timestamp_ntz_lit(start))
    if end is not None:
        bookings = bookings.filter(F.col("booking_date") <= timestamp_ntz_lit(end))
    if status != ALL_STATUSES:
        bookings = bookings.filter(F.col("status") == status)

    section = first_matching_label(
        {"status": F.grouping("status") == 0, "movie": F.grouping("movie_id") == 0},
        "total",
    )
    sections = bookings.groupingSets(
        [[], ["status"], ["movie_id"]], "status", "movie_id"
    ).agg(
        section.alias("section"),
        F.count("*").alias("bookings"),
        F.sum("ticket_count").alias("tickets"),
        F.sum("ticket_price").alias("revenue"),
    )
    empty_total = spark.sql("SELECT 'total' AS section")
    return (
        sections.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("section", "status", "movie_id")
        .agg(
            sum_or_zero("bookings").alias("bookings"),
            sum_or_zero("tickets").alias("tickets"),
            sum_or_zero("revenue", MONEY_TYPE).alias("revenue"),
        )
    )


def high_value_bookings(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    threshold: int = 50,
) -> DataFrame:
    """Write a table of completed bookings with a ``high_value`` flag.

    The flag is true if ticket count times ticket price exceeds ``threshold``, and false if that
    total is null. Returns the table, which is replaced on each run.
    """
    workspace = workspace or Workspace.fresh(spark)
    completed = read_current_bookings(spark, data_dir).filter("status = 'COMPLETED'")
    flagged = completed.drop("booking_date", "status").withColumn(
        "high_value", (F.col("total_price") > threshold).eqNullSafe(True)
    )
    return workspace.database.replace("high_value_bookings", flagged)


def movie_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each movie by revenue as a blockbuster, a hit or average.

    Revenue sums ticket count times price over current bookings of every status. A blockbuster
    exceeds 100 and a hit exceeds 50. The average ticket price isn't weighted by ticket count.
    """
    totals = (
        read_current_bookings(spark, data_dir)
        .groupBy("movie_id")
        .agg(
            F.sum("ticket_count").alias("total_tickets"),
            F.avg(F.col("ticket_price").cast("double")).alias("avg_ticket_price"),
            decimal_sum("total_price").alias("total_revenue"),
        )
    )
    revenue = F.col("total_revenue")
    category = first_matching_label(
        {"Blockbuster": revenue > 100, "Hit": revenue > 50}, "Average"
    )
    return totals.withColumn("movie_category", category)
