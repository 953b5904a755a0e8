"""Change data capture for the booking table, and metrics derived from its change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import MONEY_TYPE, sum_or_zero
from millrace.functions.times import timestamp_ntz_lit, utc_now
from millrace.operators.changes import as_inserts_and_deletes
from millrace.operators.dedup import last_per_key
from millrace.operators.merge import DELETED_COLUMN
from millrace.sources.tables import count_rows_per_delivery, read_table
from millrace.warehouse.change_feed import ChangeFeed
from millrace.warehouse.snapshots import Run
from millrace.warehouse.statements import delete, insert_values, truncate, update
from millrace.workspace import Workspace

VALUES = [
    "customer_id",
    "movie_id",
    "booking_date",
    "status",
    "ticket_count",
    "ticket_price",
]


def get_batch_row_images(writes: DataFrame) -> DataFrame:
    """Return each booking's final row image per batch, flagging deletes in ``DELETED_COLUMN``."""
    valid_writes = writes.filter("booking_id IS NOT NULL").withColumnRenamed(
        "is_delete", DELETED_COLUMN
    )
    return last_per_key(valid_writes, ["booking_id", "batch_no"], ["write_id"]).drop(
        "write_id"
    )


def capture_booking_changes(workspace: Workspace, writes: DataFrame) -> ChangeFeed:
    """Merge each new batch into the booking table and append its net changes to the change feed."""
    bookings = workspace.table("ticket_bookings", ["booking_id"])
    bookings.create(writes.select("booking_id", *VALUES).schema)
    backlog = bookings.backlog(count_rows_per_delivery(writes, "batch_no"))
    bookings.merge_batches(get_batch_row_images(writes), "batch_no", backlog)
    feed_path = workspace.path("changes", "ticket_bookings")
    change_feed = ChangeFeed(
        bookings, feed_path, net=True, reshape=as_inserts_and_deletes
    )
    change_feed.capture()
    return change_feed


def collect_booking_images(workspace: Workspace, writes: DataFrame) -> DataFrame:
    """Merge new batches into the table of all distinct historical row images of each booking.

    Writes have no timestamp, so ``latest_change_time`` is when the row image was last loaded.
    """
    images = workspace.table("booking_images", ["booking_id", *VALUES])
    backlog = images.backlog(count_rows_per_delivery(writes, "batch_no"))
    # A late write to an already loaded batch may invalidate a row image, so it forces a rebuild.
    pending_batches = backlog.to_redo() if backlog.has_grown else backlog.due
    batch_images = get_batch_row_images(
        writes.filter(F.col("batch_no").isin(pending_batches))
    ).filter(~F.col(DELETED_COLUMN))
    new_images = (
        batch_images.select(*images.keys)
        .distinct()
        .withColumn("latest_change_time", timestamp_ntz_lit(utc_now()))
    )
    images.create(new_images.schema)
    if pending_batches:
        (images.overwrite if backlog.has_grown else images.merge)(
            new_images, *backlog.runs()
        )
    return images.read()


def ticket_change_events(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Capture the net inserts, updates and deletes that each batch makes to the booking table.

    An update is a DELETE of the old values and an INSERT of the new, both with ``is_update`` set.
    No-op writes, and bookings inserted and deleted within one batch, emit no events.
    """
    workspace = workspace or Workspace.fresh(spark)
    change_feed = capture_booking_changes(
        workspace, read_table(spark, data_dir, "ticket_bookings")
    )
    return change_feed.read().select(
        F.col("commit_version").alias("batch_no"),
        "booking_id",
        "change_type",
        "is_update",
        *VALUES
    )


def booking_statement_changes(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Record a row-level audit trail of the six DML statements in the closing process.

    They insert the bookings, complete the open ones, set every ticket count to 3, delete the
    cancelled ones, overwrite the table with those already completed in the source, and truncate it.
    Each runs only once. An update emits a DELETE and an INSERT with ``is_update`` set, or nothing
    if the row is unchanged.
    """
    workspace = workspace or Workspace.fresh(spark)
    writes = read_table(spark, data_dir, "ticket_bookings")
    bookings = writes.filter("NOT is_delete").select("write_id", "booking_id", *VALUES)
    table = workspace.table("closing_bookings", ["write_id"])
    status = F.col("status")
    table.create(bookings.schema)

    insert_values(table, bookings, run=Run("closing", 1))
    update(table, {"status": F.lit("COMPLETED")}, status == "BOOKED", Run("closing", 2))
    update(table, {"ticket_count": F.lit(3)}, run=Run("closing", 3))
    delete(table, status == "CANCELLED", Run("closing", 4))
    table.overwrite(bookings.filter(status == "COMPLETED"), Run("closing", 5))
    truncate(table, Run("closing", 6))

    feed_path = workspace.path("changes", "closing_bookings")
    change_feed = ChangeFeed(table, feed_path, net=True, reshape=as_inserts_and_deletes)
    change_feed.capture()
    statement_no = (F.col("commit_version") + 1).alias("statement_no")
    return change_feed.read().select(
        statement_no, "write_id", "change_type", "is_update", "booking_id", *VALUES
    )


def ticket_booking_insights(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Refresh per-movie bookings, sales and cancellations from the booking table's change log.

    Each distinct row image of a booking counts once, even if it was later updated or deleted.
    Revenue sums the ticket price of completed bookings, without multiplying by ticket count.
    """
    workspace = workspace or Workspace.fresh(spark)
    images = collect_booking_images(
        workspace, read_table(spark, data_dir, "ticket_bookings")
    )
    is_completed = F.col("status") == "COMPLETED"
    per_movie = images.groupBy("movie_id").agg(
        F.count("*").alias("total_bookings"),
        sum_or_zero(F.when(is_completed, F.col("ticket_count"))).alias(
            "total_tickets_sold"
        ),
        sum_or_zero(F.when(is_completed, F.col("ticket_price")), MONEY_TYPE).alias(
            "total_revenue"
        ),
        F.count_if(F.col("status") == "CANCELLED").alias("total_cancellations"),
    )
    insights = workspace.table("booking_insights")
    insights.overwrite(
        per_movie.withColumn("refreshed_at", timestamp_ntz_lit(utc_now()))
    )
    return insights.read().drop("refreshed_at")
