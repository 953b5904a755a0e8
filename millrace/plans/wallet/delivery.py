"""Write payment tables to an external store."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.files import Journal
from millrace.functions.numbers import decimal_sum, money_sum
from millrace.plans.wallet.ledger import get_latest_writes
from millrace.plans.wallet.settlement import (
    compute_daily_totals,
    filter_settlement_writes,
)
from millrace.session import run_concurrently
from millrace.sinks.stores import FolderStore, Store
from millrace.sources.tables import count_rows_per_delivery, read_table
from millrace.warehouse.progress import Backlog
from millrace.workspace import Workspace


def deliver_payments(workspace: Workspace, writes: DataFrame, store: Store) -> None:
    """Sync the store's three payment tables, checkpointing each incremental table separately."""
    store.check_can_upsert()
    spark = workspace.spark
    batch_sizes = count_rows_per_delivery(writes, "batch_no")

    def write_pending_batches(
        table: str, write_fn: Callable[[str, DataFrame, Backlog], None]
    ) -> None:
        checkpoint = Journal(spark, workspace.path("marks", f"delivered_{table}"))
        runs = checkpoint.latest() or {}
        backlog = Backlog.of(runs, batch_sizes)
        write_fn(table, writes.filter(F.col("batch_no").isin(backlog.due)), backlog)
        checkpoint.append(runs | dict(backlog.runs()))

    def upsert(table: str, pending: DataFrame, backlog: Backlog) -> None:
        if not backlog.is_in_order:
            pending = writes.filter(
                F.col("batch_no").isin(backlog.to_redo(since=backlog.due[0]))
            )
        store.upsert(table, get_latest_writes(pending), ["transaction_id"])

    def append(table: str, pending: DataFrame, backlog: Backlog) -> None:
        if backlog.has_grown:
            pending = pending.join(store.read(spark, table), "write_id", "left_anti")
        store.append(table, pending)

    daily_totals = compute_daily_totals(
        get_latest_writes(filter_settlement_writes(writes))
    )
    run_concurrently(
        spark,
        partial(write_pending_batches, "payments", upsert),
        partial(write_pending_batches, "payment_writes", append),
        partial(store.overwrite, "settled_daily", daily_totals),
    )


def external_store_write(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    store: Store | None = None,
) -> DataFrame:
    """Upsert payment facts, append to the write log and overwrite daily totals in the store.

    Incremental writes send only batches that are new or have gained rows. An interrupted append is
    retried, which may duplicate log rows. ``store`` defaults to a directory in the workspace.
    Returns each table's row count and total amount, read back from the store.
    """
    workspace = workspace or Workspace.fresh(spark)
    store = store or FolderStore(workspace.output("delivered"))
    deliver_payments(
        workspace, read_table(spark, data_dir, "wallet_transactions"), store
    )

    def summarize_table(table: str, mode: str, total_amount: Column) -> DataFrame:
        return store.read(spark, table).select(
            F.lit(table).alias("table_name"),
            F.lit(mode).alias("write_mode"),
            F.count("*").alias("rows_stored"),
            total_amount.alias("total_amount"),
        )

    summaries = [
        summarize_table("payments", "upsert", money_sum("transaction_amount")),
        summarize_table("payment_writes", "append", money_sum("transaction_amount")),
        summarize_table("settled_daily", "overwrite", decimal_sum("total_amount")),
    ]
    return reduce(DataFrame.union, summaries)
