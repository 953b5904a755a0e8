"""Materialized aggregates, refreshed incrementally from rows appended to their source."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.sql_text import quote_name
from millrace.operators.merge import upsert_totals
from millrace.warehouse.catalog import Database
from millrace.warehouse.snapshots import Run
from millrace.warehouse.versioned import VersionedTable

_WRITER = "source version"


@dataclass(frozen=True)
class MaterializedSums:
    """Sums of ``source`` grouped by ``summary``'s keys. ``sums`` maps output to source columns."""

    source: VersionedTable
    summary: VersionedTable
    sums: Mapping[str, str]

    def refresh(self) -> None:
        """Refresh incrementally if all new source commits are appends, otherwise recompute."""
        last_version = self.summary.last_run(_WRITER)
        new_snapshots = list(self.source.snapshots(after=last_version))
        if not new_snapshots:
            return
        keys = self.summary.keys
        if last_version is not None and all(
            snapshot.operation == "append" for snapshot in new_snapshots
        ):
            folders = [
                folder for snapshot in new_snapshots for folder in snapshot.written
            ]
            appended_df = self._terms(self.source.scan(new_snapshots[0], folders))
            totals_df = upsert_totals(self.summary.read(), appended_df, keys)
        else:
            grouped = self._terms(self.source.read(new_snapshots[0].version)).groupBy(
                *keys
            )
            totals_df = grouped.agg(*(F.sum(name).alias(name) for name in self.sums))
        self.summary.overwrite(totals_df, Run(_WRITER, new_snapshots[0].version))

    def publish(self, database: Database, name: str) -> DataFrame:
        """Define and return a view over the files written by the latest refresh."""
        (folder,) = self.summary.snapshot().folders
        quoted_path = quote_name(self.summary.location(folder))
        return database.define_view(name, f"SELECT * FROM parquet.{quoted_path}")

    def _terms(self, df: DataFrame) -> DataFrame:
        measures = (F.col(column).alias(name) for name, column in self.sums.items())
        return df.select(*self.summary.keys, *measures)
