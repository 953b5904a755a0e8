"""Ingestion of delivered files into tables.

Partners deliver CSV and JSON files, some malformed and some duplicated. Each job is idempotent, so
it can be rerun after an interruption without loading anything twice.
"""

from millrace.plans.ingest.clinical import oncology_records_load, schema_evolution_load
from millrace.plans.ingest.dated import dated_files_load
from millrace.plans.ingest.documents import purchase_history_flatten, ride_files_table
from millrace.plans.ingest.news import (
    news_articles_load,
    news_author_activity,
    news_source_summary,
)
from millrace.plans.ingest.orders import (
    completed_orders_by_date,
    order_files_auto_ingest,
)
from millrace.plans.ingest.parcels import parcel_tracking_load
from millrace.plans.ingest.retail import retail_sales_merge

__all__ = [
    "completed_orders_by_date",
    "dated_files_load",
    "news_articles_load",
    "news_author_activity",
    "news_source_summary",
    "oncology_records_load",
    "order_files_auto_ingest",
    "parcel_tracking_load",
    "purchase_history_flatten",
    "retail_sales_merge",
    "ride_files_table",
    "schema_evolution_load",
]
