"""Ad hoc queries that have no dedicated job."""

from millrace.plans.adhoc.versions import table_history, table_rows
from millrace.plans.adhoc.views import run_sql

__all__ = [
    "run_sql",
    "table_history",
    "table_rows",
]
