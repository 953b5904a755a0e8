"""Parquet tables with atomic writes, merges and time travel, for clusters without a table format.

Each write goes to a new folder, then commits a journal entry listing the new version's folders.
Data files are immutable, so a failed write leaves the table unchanged, and reading any version is
a plain scan.

Merges are copy-on-write: the source is joined with the target and the result is written out. Only
the affected key buckets (or partitions, if partitioned) are rewritten; the rest are reused.
"""

import logging
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, replace
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.files import FileSystemClient, Journal
from millrace.functions.sql_text import quote_name
from millrace.functions.times import utc_now
from millrace.operators.joins import null_safe_join
from millrace.operators.merge import (
    DELETED_COLUMN,
    MergeRule,
    merge_rows,
    refusing_repeated_keys,
    replace_by_key,
)
from millrace.session import materialize, create_empty_df, get_shuffle_partitions
from millrace.warehouse.progress import Backlog, Delivery, LateDeliveryError
from millrace.warehouse.snapshots import Run, Snapshot

log = logging.getLogger(__name__)

# Metadata column holding the version of the last merge that upserted the row; null if none has.
MERGED_IN = "merged_in_"

# Internal partition columns that identify each write, and each key bucket within a merge's output.
_WRITE, _BUCKET = "write_id_", "key_bucket_"
_ALL_KEYS = -1

# Partition paths can't distinguish empty strings from null, so empty strings use this sentinel.
_EMPTY_STRING_SENTINEL = "__EMPTY_TEXT__"


class VersionedTable:
    """A versioned table stored under ``root``. Supports one writer at a time.

    ``keys`` are the merge keys. If ``unique`` is true, each key has one row and key matching is
    null-safe. Otherwise a key may have multiple rows, and null keys never match.

    Keys and partition columns are saved in the table metadata, so only the first writer has to
    specify them. The bucket count is the number of shuffle partitions in that writer's session.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        unique: bool = True,
    ):
        self.spark = spark
        self.root = root
        self._files = FileSystemClient(spark)
        self._journal = Journal(spark, f"{root}/journal")

        requested = {
            "keys": list(keys),
            "partition_by": list(partition_by),
            "unique": unique,
        }
        stored = self.snapshot().definition
        self._definition = stored or {
            **requested,
            "buckets": get_shuffle_partitions(spark),
        }
        if (keys or partition_by) and self._definition | requested != self._definition:
            raise ValueError(
                f"the table at {root} is defined by {self._definition}, not {requested}"
            )
        self.keys = self._definition["keys"]
        self.partition_by = self._definition["partition_by"]
        self.unique = self._definition["unique"]
        self.buckets = self._definition["buckets"]

    def snapshots(self, after: int | None = None) -> Iterator[Snapshot]:
        """Yield the snapshots of all versions, or of those newer than ``after``, newest first."""
        for index in reversed(range(len(self._journal))):
            snapshot = Snapshot(**self._journal[index])
            if snapshot.version is None or (
                after is not None and snapshot.version <= after
            ):
                return
            yield snapshot

    def snapshot(
        self, version: int | None = None, as_of: datetime | None = None
    ) -> Snapshot:
        """Return the latest snapshot at or before both ``version`` and ``as_of``, if given."""
        latest = Snapshot(**(self._journal.latest() or {}))
        if not latest.is_after(version, as_of):
            return latest

        def is_after_cutoff(index: int) -> bool:
            return Snapshot(**self._journal[index]).is_after(version, as_of)

        end = bisect_left(range(latest.index), True, key=is_after_cutoff)
        return (
            Snapshot(**self._journal[end - 1])
            if end
            else Snapshot(schema=latest.schema)
        )

    def has_run(self, run: Run) -> bool:
        """Return whether the given run has been committed."""
        return self.snapshot().has_run(run)

    def last_run(self, writer: str) -> int | None:
        """Return the writer's latest committed run number, or None."""
        return self.snapshot().runs.get(writer)

    def backlog(
        self,
        sizes: Mapping[Delivery, int],
        predicate: Callable[[Delivery], bool] | None = None,
    ) -> Backlog:
        """Return the backlog of deliveries to load, given their current row counts."""
        return Backlog.of(self.snapshot().runs, sizes, predicate)

    def history(self) -> DataFrame:
        """Return one row per version, with its commit time and operation."""
        journal_df = self._journal.read(
            "version int, committed_at timestamp_ntz, operation string"
        )
        return journal_df.filter("version IS NOT NULL")

    def read(
        self, version: int | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        """Read ``snapshot(version, as_of)``. The result is empty if no version existed yet."""
        snapshot = self.snapshot(version, as_of)
        if not snapshot.schema["fields"]:
            raise FileNotFoundError(f"there is no table at {self.root}")
        return self.scan(snapshot, snapshot.folders).drop(MERGED_IN)

    def scan(self, snapshot: Snapshot, folders: Collection[str]) -> DataFrame:
        """Read the given data folders using the snapshot's schema plus ``MERGED_IN``."""
        storage_schema = StructType.fromJson(snapshot.schema).add(MERGED_IN, "integer")
        if not folders:
            return create_empty_df(self.spark, storage_schema)
        reader = self.spark.read.schema(storage_schema).option(
            "basePath", f"{self.root}/data"
        )
        df = reader.parquet(*map(self.location, folders))
        projected_df = df.selectExpr(*map(quote_name, storage_schema.names))
        return self._rename_partitions(projected_df, _EMPTY_STRING_SENTINEL, "")

    def location(self, folder: str) -> str:
        """Return the full path of a data folder listed in a snapshot."""
        return f"{self.root}/data/{folder}"

    def create(self, schema: StructType) -> None:
        """Create an empty table with no versions, if the table doesn't already exist."""
        if self._journal.latest() is None:
            self._record(Snapshot(schema=schema.toNullable().jsonValue()))

    def overwrite(self, df: DataFrame, *runs: Run | None) -> None:
        """Overwrite the table's data and schema."""
        latest = self.snapshot()
        if not latest.has_run(*runs):
            state = replace(latest, schema=df.schema.toNullable().jsonValue())
            self._commit(state, "overwrite", latest.folders, self._write(df), runs)

    def append(self, df: DataFrame, *runs: Run | None) -> None:
        """Append rows by case-insensitive column name. New columns are null in existing rows."""
        latest = self.snapshot()
        if not latest.has_run(*runs):
            state = _evolve_schema(latest, df)
            self._commit(
                state, "append", [], self._write(_conform_to_schema(df, state)), runs
            )

    def overwrite_partitions(self, df: DataFrame, *runs: Run | None) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        latest = self.snapshot()
        if not self.partition_by:
            raise ValueError(f"the table at {self.root} has no partitions")
        if not latest.has_run(*runs):
            state = _evolve_schema(latest, df)
            written = self._write(_conform_to_schema(df, state))
            partitions = set(map(_parse_partition, written))
            replaced = [
                folder
                for folder in state.folders
                if _parse_partition(folder) in partitions
            ]
            self._commit(state, "overwrite_partitions", replaced, written, runs)

    def merge(
        self, df: DataFrame, *runs: Run | None, rule: MergeRule = MergeRule()
    ) -> None:
        """Upsert ``df``: update matched keys according to ``rule`` and insert new keys.

        By default, only the columns present in ``df`` are updated. A row whose ``DELETED_COLUMN``
        is true deletes its key. Duplicate keys in ``df`` raise ``DuplicateKeyError`` if the table
        is ``unique``. Otherwise, a key's source rows replace all of its existing rows.
        """
        self._require_keys()
        latest = self.snapshot()
        if latest.has_run(*runs):
            return
        state, df, rule = _prepare_merge(latest, df, rule)
        affected_folders = state.folders
        if any(_parse_bucket(folder) != _ALL_KEYS for folder in affected_folders):
            df = materialize(df)
            affected_folders = self._touched(state, df)
        written = self._rewrite(
            state, affected_folders, df, rule, F.lit(state.next_version)
        )
        self._commit(state, "merge", affected_folders, written, runs)

    def merge_batches(
        self,
        df: DataFrame,
        batch_col: str,
        backlog: Backlog,
        rule: MergeRule = MergeRule(),
        commit_time: Callable[[int], datetime] | None = None,
    ) -> None:
        """Merge each pending batch in order, using its ``batch_col`` value as the table version.

        The source is scanned once for all batches. Versions are immutable, so a pending batch at
        or below the current version raises ``LateDeliveryError``.
        """
        self._require_keys()
        if not backlog.due:
            return
        latest = self.snapshot()
        if latest.version is not None and backlog.due[0] <= latest.version:
            raise LateDeliveryError(
                f"the table at {self.root} is past batch {backlog.due[0]}"
            )
        pending_df = df.filter(F.col(batch_col).isin(backlog.due))
        state, pending_df, rule = _prepare_merge(latest, pending_df, rule, batch_col)
        staging_path = f"{self.root}/staged/{uuid.uuid4().hex}"
        pending_df.write.partitionBy(batch_col).parquet(staging_path)
        staged_df = self.spark.read.schema(pending_df.schema).parquet(staging_path)
        buckets_by_batch = dict(
            staged_df.groupBy(batch_col).agg(F.collect_set(self._bucket())).collect()
        )
        for batch_id in backlog.due:
            batch_df = staged_df.filter(F.col(batch_col) == batch_id)
            affected_folders = self._touched(
                state, batch_df, buckets_by_batch.get(batch_id, [])
            )
            written = self._rewrite(
                state, affected_folders, batch_df, rule, F.col(batch_col).cast("int")
            )
            commit_info = {
                "version": batch_id,
                "committed_at": commit_time and commit_time(batch_id),
            }
            state = self._commit(
                state,
                "merge",
                affected_folders,
                written,
                backlog.runs([batch_id]),
                **commit_info,
            )
        self._files.discard([staging_path])

    def _require_keys(self) -> None:
        if not self.keys:
            raise ValueError(f"merges into the table at {self.root} need its keys")

    def _commit(
        self,
        state: Snapshot,
        operation: str,
        replaced: list[str],
        written: list[str],
        runs: Sequence[Run | None],
        version: int | None = None,
        committed_at: datetime | None = None,
    ) -> Snapshot:
        entry = replace(
            state,
            version=state.next_version if version is None else version,
            committed_at=(committed_at or utc_now()).isoformat(),
            operation=operation,
            folders=sorted(set(state.folders) - set(replaced)) + written,
            written=written,
            replaced=replaced,
            runs=state.runs | dict(filter(None, runs)),
        )
        entry = self._record(entry)
        log.info(
            "committed version %s of %s by %s", entry.version, self.root, operation
        )
        return entry

    def _record(self, state: Snapshot) -> Snapshot:
        """Append ``state`` as the next journal entry. Fails if another writer committed first."""
        entry = replace(state, index=state.index + 1, definition=self._definition)
        self._journal.append(asdict(entry), entry.index)
        return entry

    def _bucket(self) -> Column:
        keys = ", ".join(map(quote_name, self.keys))
        return F.expr(f"int(pmod(xxhash64({keys}), {self.buckets}))")

    def _touched(
        self, state: Snapshot, df: DataFrame, buckets: Collection[int] | None = None
    ) -> list[str]:
        """Return the folders that may contain keys from ``df``. Pass its ``buckets`` if known."""
        if self.partition_by and state.folders:
            target_df = self.scan(state, state.folders).select(
                *self.keys, "_metadata.file_path"
            )
            matched_df = null_safe_join(
                target_df, df.select(*self.keys), self.keys, "left_semi"
            )
            folder = F.regexp_extract("file_path", f"({_WRITE}=.*)/", 1)
            return [
                unquote(name)
                for (name,) in matched_df.select(folder).distinct().collect()
            ]
        if buckets is None:
            buckets = [
                bucket for (bucket,) in df.select(self._bucket()).distinct().collect()
            ]
        affected_buckets = {*buckets, _ALL_KEYS}
        return [
            folder
            for folder in state.folders
            if _parse_bucket(folder) in affected_buckets
        ]

    def _rewrite(
        self,
        state: Snapshot,
        folders: list[str],
        df: DataFrame,
        rule: MergeRule,
        version: Column,
    ) -> list[str]:
        """Merge ``df`` with the rows in ``folders`` and write the result to new folders."""
        target_df = self.scan(state, folders).withColumn(_BUCKET, self._bucket())
        source_df = df.withColumns({MERGED_IN: version, _BUCKET: self._bucket()})
        if self.unique:
            merged_df = merge_rows(
                target_df, source_df, self.keys, rule, (self.buckets, _BUCKET)
            )
        else:
            merged_df = replace_by_key(target_df, source_df, self.keys).hint(
                "rebalance", _BUCKET
            )
        with refusing_repeated_keys():
            return self._write(merged_df)

    def _write(self, df: DataFrame) -> list[str]:
        """Write ``df`` to new, uncommitted folders, one per partition or bucket."""
        folders, partition_cols = [
            f"{_WRITE}=w{uuid.uuid4().hex}"
        ], self.partition_by or [_BUCKET]
        if self.partition_by:
            df = self._rename_partitions(df.drop(_BUCKET), "", _EMPTY_STRING_SENTINEL)
            df = df.hint("rebalance", *partition_cols)
        elif _BUCKET not in df.columns:
            folders, partition_cols = [f"{folders[0]}/{_BUCKET}={_ALL_KEYS}"], []
        df.write.partitionBy(*partition_cols).parquet(self.location(folders[0]))
        for _ in partition_cols:
            folders = [
                f"{f}/{sub}"
                for f in folders
                for sub in self._files.names(self.location(f))
            ]
        return folders

    def _rename_partitions(self, df: DataFrame, old: str, new: str) -> DataFrame:
        string_cols = [
            name
            for name in self.partition_by
            if df.schema[name].dataType == StringType()
        ]
        return df.replace(old, new, string_cols) if string_cols else df


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_bucket(folder: str) -> int | None:
    column, _, value = posixpath.basename(folder).partition("=")
    return int(value) if column == _BUCKET else None


def _evolve_schema(state: Snapshot, df: DataFrame) -> Snapshot:
    """Return the snapshot with any new columns from ``df`` added to its schema."""
    current_schema = StructType.fromJson(state.schema)
    existing_names = {name.lower() for name in current_schema.names}
    new_fields = [
        field
        for field in df.schema.toNullable()
        if field.name.lower() not in existing_names
    ]
    return replace(state, schema=StructType([*current_schema, *new_fields]).jsonValue())


def _conform_to_schema(df: DataFrame, state: Snapshot) -> DataFrame:
    """Align ``df`` with the table's columns and types, keeping any extra columns at the end."""
    schema = StructType.fromJson(state.schema)
    if list(schema) == list(df.schema.toNullable())[: len(schema)]:
        return df
    unmatched_cols = {name.lower(): name for name in df.columns}

    def conform_column(target: StructField) -> Column:
        source = unmatched_cols.pop(target.name.lower(), None)
        return (
            (F.col(source) if source else F.lit(None))
            .cast(target.dataType)
            .alias(target.name)
        )

    columns = [conform_column(field) for field in schema]
    return df.select(*columns, *unmatched_cols.values())


def _prepare_merge(
    state: Snapshot, df: DataFrame, rule: MergeRule, *passthrough_cols: str
) -> tuple[Snapshot, DataFrame, MergeRule]:
    """Evolve the schema if needed, conform ``df`` to it, and resolve the rule's assignments."""
    values_df = df.drop(DELETED_COLUMN, *passthrough_cols)
    if rule.update is None or not state.schema["fields"]:
        state = _evolve_schema(state, values_df)
    source_cols = {name.lower() for name in values_df.columns}
    common_cols = [
        field["name"]
        for field in state.schema["fields"]
        if field["name"].lower() in source_cols
    ]
    updates = rule.assignments(common_cols) | MergeRule().assignments([MERGED_IN])
    return state, _conform_to_schema(df, state), replace(rule, update=updates)
