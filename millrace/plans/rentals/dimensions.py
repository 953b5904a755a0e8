"""Dimension tables of the rental star schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.times import is_in_dates
from millrace.operators.dedup import last_per_key
from millrace.operators.dimensions import (
    roll_back_history,
    build_date_dimension,
    scd2_merge,
)
from millrace.operators.joins import null_safe_join
from millrace.operators.merge import merge_rows
from millrace.plans.rentals.feeds import RENTALS
from millrace.sources.tables import count_rows_per_delivery, read_table
from millrace.warehouse.snapshots import Run
from millrace.warehouse.versioned import VersionedTable
from millrace.workspace import Workspace

TRACKED_COLUMNS = ["customer_name", "email", "phone_number"]

CUSTOMER_SCHEMA = """
    customer_id string, effective_date date, customer_key bigint, customer_name string,
    email string, phone_number string, end_date date, is_current boolean
"""


def update_customers(
    workspace: Workspace, feed: DataFrame, run_date: date | None
) -> VersionedTable:
    """Apply pending customer files up to and including ``run_date``, or all of them if it is None.

    Late-arriving rows cause the dimension to be rolled back and reprocessed from their file date.
    """
    dimension = workspace.table("rental_customers", ["customer_key"])
    dimension.create(StructType.fromDDL(CUSTOMER_SCHEMA))
    backlog = dimension.backlog(
        count_rows_per_delivery(feed, "file_date"), lambda day: day <= (run_date or day)
    )
    if not backlog.due:
        return dimension

    file_dates = backlog.to_redo(since=backlog.due[0])
    batch = feed.filter(
        is_in_dates("file_date", file_dates) & F.col("customer_id").isNotNull()
    )
    updates = batch.select(
        "customer_id", F.col("file_date").alias("effective_date"), *TRACKED_COLUMNS
    )
    deduplicated = last_per_key(
        updates, ["customer_id", "effective_date"], TRACKED_COLUMNS
    )
    history = roll_back_history(dimension.read(), file_dates[0])
    changes = scd2_merge(history, deduplicated, "customer_id", "customer_key")
    if backlog.is_in_order:
        dimension.merge(changes, *backlog.runs())
    else:
        dimension.overwrite(
            merge_rows(history, changes, dimension.keys), *backlog.runs()
        )
    return dimension


def extend_dimension(
    table: VersionedTable,
    records: DataFrame,
    natural_key: str,
    surrogate_key: str,
    run: Run,
) -> DataFrame:
    """Assign surrogate keys to new attribute combinations and return the bounded-size dimension.

    The attributes are all columns except ``natural_key``. Duplicate combinations keep the smallest
    natural key. Existing members are never updated, so facts that reference them are unaffected.
    """
    attributes = [name for name in records.columns if name != natural_key]
    members = records.groupBy(*attributes).agg(F.min(natural_key).alias(natural_key))
    table.create(StructType(list(members.schema)).add(surrogate_key, "long"))
    if not table.has_run(run):
        existing = table.read()
        new_members = null_safe_join(
            members, existing.select(*attributes), attributes, "left_anti"
        )
        # Surrogate keys are contiguous, so renumbering preserves the keys of existing members.
        row_number = F.row_number().over(
            Window.orderBy(F.asc_nulls_last(surrogate_key), *attributes)
        )
        all_members = existing.unionByName(new_members, allowMissingColumns=True)
        table.overwrite(
            all_members.withColumn(surrogate_key, row_number.cast("long")), run
        )
    return table.read()


def rental_customer_dimension(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 customer dimension that tracks changes to name, email and phone.

    Applies the daily files up to ``run_date``, or all of them. Each new version gets a surrogate
    key greater than all existing ones. Duplicate customers within a file are resolved by keeping
    the row that sorts last by ``TRACKED_COLUMNS``. Returns the dimension, in which every customer
    has exactly one current version.
    """
    workspace = workspace or Workspace.fresh(spark)
    feed = read_table(spark, data_dir, "customer_feed")
    return update_customers(workspace, feed, run_date).read()


def rental_date_dimension(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build the date dimension, spanning the earliest to the latest rental date.

    The range is contiguous, so every start and end date key in the fact table resolves to a year,
    month, day and quarter. Returns the table, which is replaced on each run.
    """
    workspace = workspace or Workspace.fresh(spark)
    periods = (
        RENTALS.only("rental_period").read(spark, data_dir).select("rental_period.*")
    )
    return workspace.database.replace(
        "date_dimension", build_date_dimension(periods, periods.columns)
    )
