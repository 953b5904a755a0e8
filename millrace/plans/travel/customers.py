"""Maintain each customer's current details by conditionally merging the daily files."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import date_key
from millrace.operators.merge import MergeRule, new, stored
from millrace.session import materialize
from millrace.sinks.exports import overwrite_partitions
from millrace.sources.tables import count_rows_per_delivery, read_table
from millrace.warehouse.versioned import VersionedTable
from millrace.workspace import Workspace

CONTACT_COLUMNS = ["customer_name", "email", "phone_number"]


def merge_daily_files(
    table: VersionedTable, files: DataFrame, rule: MergeRule, rejected_dir: str
) -> None:
    """Merge each new ``file_date`` in order on the table's keys, committing it as version yyyymmdd.

    If a key is duplicated within a date, all its rows for that date are rejected and written to
    ``rejected_dir``, partitioned by date.
    """
    batches = files.withColumn("day", date_key("file_date"))
    backlog = table.backlog(count_rows_per_delivery(batches, "day"))
    keys = [*table.keys, "day"]
    pending = batches.filter(F.col("day").isin(backlog.due)).dropna(subset=table.keys)
    duplicate_keys = materialize(pending.groupBy(*keys).count().filter("count > 1"))
    rejected = pending.join(duplicate_keys, keys, "left_semi").drop("day")
    overwrite_partitions(rejected, rejected_dir, ["file_date"])
    table.merge_batches(
        pending.join(duplicate_keys, keys, "left_anti"), "day", backlog, rule
    )


def build_update_on_change_rule(columns: Sequence[str]) -> MergeRule:
    """Build a rule that updates all ``columns`` and ``updated_on`` when any of ``columns`` changes.

    A null on either side does not count as a change.
    """
    has_changed = reduce(or_, (stored(name) != new(name) for name in columns))
    assignments = {name: new(name) for name in columns} | {
        "updated_on": new("file_date")
    }
    return MergeRule(assignments, when=has_changed)


def customer_conditional_merge(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Upsert the daily files into a table with one row per customer.

    Name, email and phone are updated together when any of them changes; a null on either side does
    not count as a change. Address and start date keep their initial values. Customers duplicated in
    a file are rejected for that day and written to the ``refused_customers`` output. Returns the
    merged table.
    """
    workspace = workspace or Workspace.fresh(spark)
    customer_feed = read_table(spark, data_dir, "customer_feed").select(
        "customer_id",
        *CONTACT_COLUMNS,
        "customer_address",
        "valid_from",
        F.lit(None).cast("date").alias("updated_on"),
        "file_date",
    )
    table = workspace.table("current_customers", ["customer_id"])
    table.create(customer_feed.drop("file_date").schema)
    merge_daily_files(
        table,
        customer_feed,
        build_update_on_change_rule(CONTACT_COLUMNS),
        workspace.output("refused_customers"),
    )
    return table.read()
