"""History and time travel queries for a workspace's versioned tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from millrace.workspace import Workspace


def table_history(workspace: Workspace, *, table: str) -> DataFrame:
    """List the versions of a table, each with its commit time and operation."""
    return workspace.table(table).history()


def table_rows(
    workspace: Workspace,
    *,
    table: str,
    version: int | None = None,
    as_of: datetime | None = None
) -> DataFrame:
    """Read a table's latest snapshot, or time travel to a version or UTC timestamp.

    Use it to audit a past report, or to recover rows that a later load replaced.
    """
    return workspace.table(table).read(version, as_of)
