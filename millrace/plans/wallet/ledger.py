"""The payment table: one row per transaction, maintained by merging numbered batches of writes."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.changes import INSERT, POSTIMAGE
from millrace.operators.dedup import last_per_key
from millrace.sources.tables import count_rows_per_delivery, read_table
from millrace.warehouse.change_feed import ChangeFeed
from millrace.warehouse.versioned import VersionedTable
from millrace.workspace import Workspace

VALUES = [
    "wallet_id",
    "merchant_id",
    "transaction_amount",
    "transaction_timestamp",
    "transaction_status",
]


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each transaction, ignoring null transaction ids."""
    valid_writes = writes.filter("transaction_id IS NOT NULL")
    latest_writes = last_per_key(
        valid_writes, ["transaction_id"], ["batch_no", "write_id"]
    )
    return latest_writes.select("transaction_id", *VALUES)


def get_batch_row_images(writes: DataFrame) -> DataFrame:
    """Return the final row for each transaction in each batch, including ``batch_no``."""
    valid_writes = writes.filter("transaction_id IS NOT NULL")
    return last_per_key(
        valid_writes, ["transaction_id", "batch_no"], ["write_id"]
    ).drop("write_id")


def merge_payments(
    workspace: Workspace,
    writes: DataFrame,
    commit_time: Callable[[int], datetime] | None = None,
) -> VersionedTable:
    """Merge each pending batch into the payment table, using its batch number as the version."""
    payments = workspace.table("payments", ["transaction_id"])
    payments.create(writes.select("transaction_id", *VALUES).schema)
    backlog = payments.backlog(count_rows_per_delivery(writes, "batch_no"))
    payments.merge_batches(
        get_batch_row_images(writes), "batch_no", backlog, commit_time=commit_time
    )
    return payments


def capture_payment_changes(workspace: Workspace, writes: DataFrame) -> ChangeFeed:
    """Merge the writes and update the payment table's persisted change feed."""
    feed = ChangeFeed(
        merge_payments(workspace, writes), workspace.path("changes", "payments")
    )
    feed.capture()
    return feed


def wallet_transactions_upsert(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert batches of payment writes, in order, into a table keyed by transaction id.

    A transaction's latest write replaces all its values, even with nulls. Late-arriving writes for
    an earlier batch fail the job. Returns the final table.
    """
    workspace = workspace or Workspace.fresh(spark)
    return merge_payments(
        workspace, read_table(spark, data_dir, "wallet_transactions")
    ).read()


def wallet_change_feed(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the payment table's change feed: inserts, and each update's preimage and postimage.

    Rewriting a transaction counts as an update even if no values change.
    """
    workspace = workspace or Workspace.fresh(spark)
    feed = capture_payment_changes(
        workspace, read_table(spark, data_dir, "wallet_transactions")
    )
    return feed.read().select(
        "commit_version", "transaction_id", "change_type", *VALUES
    )


def wallet_table_history(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """List the payment table's versions with their inserted, updated and total row counts.

    The counts come from the change feed, and the window processes only one row per version.
    """
    workspace = workspace or Workspace.fresh(spark)
    feed = capture_payment_changes(
        workspace, read_table(spark, data_dir, "wallet_transactions")
    )
    counts = (
        feed.read()
        .groupBy(F.col("commit_version").alias("version"))
        .agg(
            F.count_if(F.col("change_type") == INSERT).alias("rows_inserted"),
            F.count_if(F.col("change_type") == POSTIMAGE).alias("rows_updated"),
        )
    )
    versions = (
        feed.table.history()
        .drop("committed_at")
        .join(counts, "version", "left")
        .fillna(0)
    )
    return versions.withColumn(
        "rows_held", F.sum("rows_inserted").over(Window.orderBy("version"))
    )


def wallet_time_travel(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    version: int = 2,
    as_of: datetime = datetime(2024, 3, 5, 12),
    opened_at: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Read the payment table as of a past version and as of a past timestamp, for auditing.

    Batches are daily: batch n has a commit timestamp n days after ``opened_at``.
    """
    payments = merge_payments(
        workspace or Workspace.fresh(spark),
        read_table(spark, data_dir, "wallet_transactions"),
        commit_time=lambda batch_no: opened_at + timedelta(days=batch_no),
    )

    def read_snapshot(read_kind: str, **options) -> DataFrame:
        return payments.read(**options).select(
            F.lit(read_kind).alias("read_kind"),
            "transaction_id",
            F.lit(payments.snapshot(**options).version).cast("int").alias("version"),
            "merchant_id",
            "transaction_amount",
            "transaction_status",
        )

    return read_snapshot("by_version", version=version).union(
        read_snapshot("by_time", as_of=as_of)
    )
