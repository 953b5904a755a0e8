"""Incrementally maintain merchant totals from the payment table's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import MONEY_TYPE, is_finite, money_sum
from millrace.operators.changes import is_new_image
from millrace.operators.merge import MergeRule, new, stored
from millrace.plans.wallet.ledger import capture_payment_changes
from millrace.sources.tables import get_max_bytes_per_batch, read_table
from millrace.streaming.runner import ResultFn, Streams
from millrace.warehouse.snapshots import Run
from millrace.workspace import Workspace

BALANCE_KEYS = ["merchant_id", "transaction_status"]


def compute_merchant_sums(new_images: DataFrame) -> DataFrame:
    """Aggregate the payments' new images into sales, refunds and net sales per merchant."""
    status = F.col("transaction_status")
    amount = F.col("transaction_amount")
    amounts_df = new_images.withColumns(
        {
            "sale": F.when(status == "completed", amount),
            "refund": F.when(status == "refunded", -amount),
        }
    )
    sales = F.zeroifnull(money_sum("sale"))
    refunds = F.zeroifnull(money_sum("refund"))
    agg_exprs = {
        "total_sales": sales,
        "total_refunds": refunds,
        "net_sales": sales + refunds,
    }
    return amounts_df.groupBy("merchant_id").agg(
        *(total.cast(MONEY_TYPE).alias(name) for name, total in agg_exprs.items())
    )


def compute_balance_deltas(changes: DataFrame) -> DataFrame:
    """Compute count and amount deltas per merchant and status, dropping unchanged groups."""
    sign = F.when(is_new_image(), 1).otherwise(-1)
    signed_amount = F.when(
        is_finite("transaction_amount"), sign * F.col("transaction_amount")
    )
    deltas = (
        changes.withColumn("amount", signed_amount)
        .groupBy(*BALANCE_KEYS)
        .agg(
            F.sum(sign).alias("transactions"),
            F.zeroifnull(money_sum("amount")).cast(MONEY_TYPE).alias("total_amount"),
        )
    )
    return deltas.filter("transactions != 0 OR total_amount != 0")


def start_merchant_totals(changes: DataFrame, streams: Streams) -> ResultFn:
    """Add the new images in each batch of payment changes to ``merchant_totals``, exactly once."""
    new_images = changes.filter(is_new_image())
    totals_table = streams.workspace.table("merchant_totals", ["merchant_id"])
    totals_table.create(compute_merchant_sums(new_images).schema)
    rule = MergeRule.adding(["total_sales", "total_refunds", "net_sales"])

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.merge(
            compute_merchant_sums(batch_df), Run("changes", batch_id), rule=rule
        )

    streams.for_each_batch("merchant_totals", new_images, merge_batch)
    return totals_table.read


def start_merchant_balances(changes: DataFrame, streams: Streams) -> ResultFn:
    """Apply each batch of payment changes to ``merchant_balances``, exactly once.

    Each batch must consist of whole commits.
    """
    balances_table = streams.workspace.table("merchant_balances", BALANCE_KEYS)
    balances_table.create(compute_balance_deltas(changes).schema)
    is_empty_group = stored("transactions") + new("transactions") == 0
    rule = MergeRule.adding(
        ["transactions", "total_amount"], remove_when=is_empty_group
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        balances_table.merge(
            compute_balance_deltas(batch_df), Run("changes", batch_id), rule=rule
        )

    streams.for_each_batch("merchant_balances", changes, merge_batch)
    return balances_table.read


def merchant_totals_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain each merchant's sales, refunds and net sales from the payment change stream.

    New batches are merged into the payment table, and its stored change feed is consumed as a
    stream. Old images are never subtracted. Refunds are negative, so a payment that is completed
    and later refunded nets to zero. Returns the totals.
    """
    workspace = workspace or Workspace.fresh(spark)
    feed = capture_payment_changes(
        workspace, read_table(spark, data_dir, "wallet_transactions")
    )
    changes = feed.stream(get_max_bytes_per_batch(spark))
    return Streams.catching_up(workspace).run(start_merchant_totals, changes)


def merchant_balances_from_feed(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain the current payment count and total amount per merchant and status.

    The summary is derived only from the payment table's stored change feed: new images are added to
    their group, old images are subtracted from theirs, and empty groups are deleted. Null and
    non-finite amounts count as 0.
    """
    workspace = workspace or Workspace.fresh(spark)
    feed = capture_payment_changes(
        workspace, read_table(spark, data_dir, "wallet_transactions")
    )
    return Streams.catching_up(workspace).run(start_merchant_balances, feed.stream())
