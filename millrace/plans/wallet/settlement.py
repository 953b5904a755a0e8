"""Settled payments and their daily totals, maintained by two sequential merges."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.numbers import MONEY_TYPE, money_sum
from millrace.operators.changes import is_new_image
from millrace.operators.dedup import last_per_key
from millrace.plans.wallet.ledger import get_batch_row_images
from millrace.sources.tables import count_rows_per_delivery, read_table
from millrace.warehouse.change_feed import VERSION, read_version_changes
from millrace.warehouse.snapshots import Run
from millrace.workspace import Workspace

# Maps each settled transaction status to the name of its count column.
SETTLEMENT_COUNT_COLUMNS = {
    "completed": "completed_transactions",
    "refunded": "refunded_transactions",
}

_WRITER = "settled version"


def filter_settlement_writes(writes_df: DataFrame) -> DataFrame:
    """Return the writes that complete or refund a transaction and have a non-null timestamp."""
    is_settled = F.col("transaction_status").isin(*SETTLEMENT_COUNT_COLUMNS)
    return writes_df.filter(is_settled & F.col("transaction_timestamp").isNotNull())


def compute_daily_totals(settled_df: DataFrame) -> DataFrame:
    """Aggregate the total amount and the completed and refunded transaction counts by date."""
    status = F.col("transaction_status")
    return settled_df.groupBy(
        F.to_date("transaction_timestamp").alias("transaction_date")
    ).agg(
        money_sum("transaction_amount").alias("total_amount"),
        *(
            F.count_if(status == value).alias(name)
            for value, name in SETTLEMENT_COUNT_COLUMNS.items()
        ),
    )


def compute_latest_daily_totals(base_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return each date's totals as of the latest version in which it had any transactions.

    The totals match ``compute_daily_totals``, but are computed incrementally from the ``base_df``
    snapshot by adding post-images and subtracting pre-images. This avoids re-aggregating the table
    for every version.
    """
    signed_df = changes_df.withColumn("sign", F.when(is_new_image(), 1).otherwise(-1))
    combined_df = signed_df.unionByName(
        base_df.withColumn("sign", F.lit(1)), allowMissingColumns=True
    )
    sign, amount, status = map(
        F.col, ("sign", "transaction_amount", "transaction_status")
    )
    count_conditions = {
        name: status == value for value, name in SETTLEMENT_COUNT_COLUMNS.items()
    }
    count_conditions["amounts"] = amount.isNotNull()
    deltas_df = (
        combined_df.withColumn("signed_amount", sign * amount)
        .groupBy(F.to_date("transaction_timestamp").alias("transaction_date"), VERSION)
        .agg(
            money_sum("signed_amount").alias("total_amount"),
            *(
                F.sum(sign * cond.cast("int")).alias(name)
                for name, cond in count_conditions.items()
            ),
        )
    )
    running_window = Window.partitionBy("transaction_date").orderBy(VERSION)
    running_totals = {
        name: F.sum(name).over(running_window)
        for name in ("total_amount", *count_conditions)
    }
    non_empty_df = deltas_df.withColumns(running_totals).filter(
        "completed_transactions + refunded_transactions > 0"
    )
    return last_per_key(non_empty_df, ["transaction_date"], [VERSION]).select(
        "transaction_date",
        F.when(F.col("amounts") > 0, F.col("total_amount"))
        .cast(MONEY_TYPE)
        .alias("total_amount"),
        *SETTLEMENT_COUNT_COLUMNS.values(),
    )


def settled_transactions_daily(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    batch_no: int | None = None,
) -> DataFrame:
    """Update the settled payments and daily totals tables for finance.

    Completed and refunded transactions are merged into one table, for all new batches or for those
    up to ``batch_no``. Their totals are then merged into a second table by date, so a date whose
    transactions have all moved to other dates retains its last totals. Returns the daily table.
    """
    workspace = workspace or Workspace.fresh(spark)
    writes_df = read_table(spark, data_dir, "wallet_transactions")
    settled_table = workspace.table("settled_transactions", ["transaction_id"])
    batch_sizes = count_rows_per_delivery(writes_df, "batch_no")
    backlog = settled_table.backlog(
        batch_sizes, lambda batch: batch_no is None or batch <= batch_no
    )
    settled_table.merge_batches(
        get_batch_row_images(filter_settlement_writes(writes_df)), "batch_no", backlog
    )

    daily_table = workspace.table("settled_daily", ["transaction_date"])
    daily_table.create(compute_daily_totals(writes_df).schema)
    if new_snapshots := list(
        settled_table.snapshots(after=daily_table.last_run(_WRITER))
    ):
        max_version = new_snapshots[0].version
        min_version = new_snapshots[-1].version
        totals_df = compute_latest_daily_totals(
            settled_table.read(min_version - 1),
            read_version_changes(settled_table, new_snapshots),
        )
        daily_table.merge(totals_df, Run(_WRITER, max_version))
    return daily_table.read()
