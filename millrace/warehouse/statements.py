"""SQL-style statements for versioned tables. Each statement commits atomically."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.files import BatchFolder
from millrace.operators.merge import DELETED_COLUMN, apply_update, with_defaults
from millrace.warehouse.snapshots import Run
from millrace.warehouse.versioned import VersionedTable


def insert(
    table: VersionedTable,
    batches: Sequence[DataFrame],
    defaults: Mapping[str, object] | None = None,
    run: Run | None = None,
) -> None:
    """Insert rows by column name. Columns missing from a batch get their default value or null."""
    schema = table.read().schema
    filled_dfs = (with_defaults(df, schema, defaults or {}) for df in batches)
    table.append(reduce(DataFrame.unionByName, filled_dfs), run)


def insert_values(
    table: VersionedTable,
    df: DataFrame,
    columns: Sequence[str] | None = None,
    defaults: Mapping[str, object] | None = None,
    run: Run | None = None,
) -> None:
    """Insert rows into ``columns`` (by default, all), matching by position instead of name."""
    columns = columns or table.read().columns
    if len(df.columns) != len(columns):
        raise ValueError(
            f"{len(df.columns)} values don't fit the columns {', '.join(columns)}"
        )
    insert(table, [df.toDF(*columns)], defaults, run)


def update(
    table: VersionedTable,
    assignments: Mapping[str, Column],
    where: Column | None = None,
    run: Run | None = None,
) -> None:
    """Apply ``assignments`` to all rows, or only to those matching ``where``.

    A table without unique keys supports only full-table updates, which commit as an overwrite.
    """
    if set(assignments) & set(table.keys):
        raise ValueError("a key column can't be updated")
    if where is None and not (table.keys and table.unique):
        table.overwrite(apply_update(table.read(), assignments), run)
    else:
        updated_df = apply_update(
            _read_matching_rows(table, F.lit(True) if where is None else where),
            assignments,
        )
        table.merge(updated_df.select(*table.keys, *assignments), run)


def delete(table: VersionedTable, where: Column, run: Run | None = None) -> None:
    """Delete the rows matching ``where``. Rows for which it evaluates to null are kept."""
    deletes_df = _read_matching_rows(table, where).select(
        *table.keys, F.lit(True).alias(DELETED_COLUMN)
    )
    table.merge(deletes_df, run)


def truncate(table: VersionedTable, run: Run | None = None) -> None:
    """Delete all rows, preserving the schema."""
    table.overwrite(table.read().limit(0), run)


def alter(
    table: VersionedTable,
    add: Mapping[str, str] | None = None,
    rename: Mapping[str, str] | None = None,
    cast: Mapping[str, str] | None = None,
    drop: Sequence[str] = (),
    run: Run | None = None,
) -> None:
    """Add missing columns, then rename, cast and drop columns, in one shuffle-free rewrite."""
    df = table.read()
    missing_columns = {
        name: data_type
        for name, data_type in (add or {}).items()
        if name not in df.columns
    }
    altered_df = (
        df.withColumns(
            {
                name: F.lit(None).cast(data_type)
                for name, data_type in missing_columns.items()
            }
        )
        .withColumnsRenamed(dict(rename or {}))
        .withColumns(
            {
                name: F.col(name).cast(data_type)
                for name, data_type in (cast or {}).items()
            }
        )
        .drop(*drop)
    )
    table.overwrite(altered_df, run)


def copy_into(table: VersionedTable, stage: BatchFolder, *extra_runs: Run) -> None:
    """Append the staged batches not yet loaded, recording ``extra_runs`` in the same commit.

    If the table doesn't exist, it is created with the schema of the staged files. Columns are
    matched by name, case-insensitively.
    """
    latest = table.snapshot()
    runs = {batch_id: Run(f"staged {batch_id}") for batch_id in stage.numbers()}
    pending_by_path = {
        stage.location(batch_id): run
        for batch_id, run in runs.items()
        if not latest.has_run(run)
    }
    if pending_by_path:
        table.append(
            table.spark.read.parquet(*pending_by_path, mergeSchema=True),
            *pending_by_path.values(),
            *extra_runs,
        )


def _read_matching_rows(table: VersionedTable, where: Column) -> DataFrame:
    if not (table.keys and table.unique):
        raise ValueError(
            f"the table at {table.root} needs unique keys to address single rows"
        )
    return table.read().filter(where)
