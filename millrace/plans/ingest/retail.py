"""Retail sales, enriched with merchant details from the same file date."""

from collections import Counter
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import is_in_dates
from millrace.operators.dedup import last_per_key
from millrace.operators.merge import MergeRule
from millrace.plans.ingest.dated import resolve_records_folder
from millrace.session import run_concurrently
from millrace.sources.feeds import Feed, count_lines_per_day
from millrace.sources.fields import DATE, DOUBLE, INT, ISO_TIME, TEXT
from millrace.warehouse.versioned import VersionedTable
from millrace.workspace import Workspace

SALES = Feed(
    "retail_sales",
    "json",
    {
        "sale_id": TEXT,
        "sale_date": DATE,
        "product_id": TEXT,
        "quantity_sold": INT,
        "total_sale_amount": DOUBLE,
        "merchant_id": TEXT,
        "last_update": ISO_TIME,
    },
)
MERCHANTS = Feed(
    "merchants",
    "json",
    {
        "merchant_id": TEXT,
        "merchant_name": TEXT,
        "merchant_category": TEXT,
        "merchant_country": TEXT,
        "last_update": ISO_TIME,
    },
)
MERCHANT_DAY = ["merchant_id", "file_date"]


def enrich_sales(sales: DataFrame, merchants: DataFrame) -> DataFrame:
    """Left join sales to merchant details from the same file date; unmatched sales get nulls."""
    join_keys = MERCHANT_DAY
    merchant_columns = ["merchant_name", "merchant_category", "merchant_country"]
    return sales.join(
        merchants.select(*join_keys, *merchant_columns), join_keys, "left"
    ).select(
        *(name for name in SALES.layout if name != "last_update"),
        *merchant_columns,
        F.col("file_date").alias("loaded_on"),
    )


def _rebuild_staging_table(
    table: VersionedTable, records: DataFrame, days: list[date]
) -> None:
    valid_records = records.filter(is_in_dates("file_date", days)).dropna(
        subset=table.keys
    )
    table.overwrite(last_per_key(valid_records, table.keys, ["file_date", "record_id"]))


def retail_sales_merge(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    run_date: date | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Load a day's sales and merchants, and upsert the enriched sales into the warehouse table.

    Runs for ``run_date`` or for all file dates, reading from the archive or the dated files in
    ``landing``. A day with late-arriving files is reprocessed, but never overwrites a later day's
    data. Records with a null ID are dropped, and the rest are deduplicated to the latest per key.
    A sale keeps its merchant details until it is redelivered. Returns the warehouse table.
    """
    workspace = workspace or Workspace.fresh(spark)
    archive_dir = resolve_records_folder(workspace, data_dir, landing, run_date)
    daily_counts = sum(
        count_lines_per_day(spark, archive_dir, SALES, MERCHANTS).values(), Counter()
    )
    sales = SALES.read(spark, archive_dir)
    merchants = MERCHANTS.read(spark, archive_dir)
    staging_table = workspace.table("retail_sales_stage", ["sale_id"])
    merchant_table = workspace.table("merchants", MERCHANT_DAY)
    target = workspace.table("retail_sales", ["sale_id"])
    target.create(enrich_sales(sales, merchants).schema)
    backlog = target.backlog(daily_counts, lambda day: run_date in (None, day))
    if backlog.due:
        run_concurrently(
            spark,
            partial(_rebuild_staging_table, staging_table, sales, backlog.due),
            partial(_rebuild_staging_table, merchant_table, merchants, backlog.due),
        )
        enriched = enrich_sales(staging_table.read(), merchant_table.read())
        target.merge(
            enriched, *backlog.runs(), rule=MergeRule.latest_wins(["loaded_on"])
        )
    return target.read()
