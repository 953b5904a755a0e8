"""Change data feed (CDF) for versioned tables, computed on demand or persisted."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.files import BatchFolder
from millrace.functions.lookups import map_lookup
from millrace.functions.times import timestamp_ntz_lit, utc_now
from millrace.operators.changes import DELETE, INSERT, build_change_feed
from millrace.operators.merge import NEW, join_target_and_source
from millrace.warehouse.snapshots import Snapshot
from millrace.warehouse.versioned import MERGED_IN, VersionedTable

VERSION = "commit_version"

# Maximum number of versions captured per pass, to limit the size of the query plan.
VERSIONS_PER_PASS = 16


def read_version_changes(
    table: VersionedTable, snapshots: Sequence[Snapshot], net: bool = False
) -> DataFrame:
    """Return the snapshots' row changes as ``change_type``, ``VERSION`` and the table's columns.

    Reads only the folders that each commit replaced or wrote. An append emits inserts. An overwrite
    also emits a delete for every replaced row, even if it is unchanged. A merge on unique keys
    emits inserts, updates and deletes. On non-unique keys, it emits deletes for a key's old rows
    and inserts for its new rows.
    """
    change_dfs, before_dfs, after_dfs = [], [], []
    for snapshot in snapshots:
        before_df = _scan_with_version(
            table, table.snapshot(snapshot.version - 1), snapshot.replaced, snapshot
        )
        after_df = _scan_with_version(table, snapshot, snapshot.written, snapshot)
        if snapshot.operation == "merge" and table.unique:
            before_dfs.append(before_df)
            after_dfs.append(after_df)
            continue
        if snapshot.operation == "merge":
            is_merged = F.col(MERGED_IN).eqNullSafe(snapshot.version)
            before_df = before_df.exceptAll(
                after_df.filter(~is_merged).select(*before_df.columns)
            )
            after_df = after_df.filter(is_merged)
        change_dfs += [
            _with_change_type(DELETE, before_df),
            _with_change_type(INSERT, after_df),
        ]

    if after_dfs:
        after_df = _union_by_name(after_dfs)
        joined_df = join_target_and_source(
            _union_by_name([after_df.limit(0), *before_dfs]),
            after_df,
            [VERSION, *table.keys],
        )
        affected_df = joined_df.filter(
            f"{NEW} IS NULL OR {NEW}.{MERGED_IN} = {VERSION}"
        )
        change_dfs.append(
            build_change_feed(affected_df, after_df.drop(MERGED_IN).columns, net)
        )
    return _union_by_name(change_dfs)


class ChangeFeed:
    """A table's persisted change feed, stored as one folder per version.

    Rows include ``commit_version``, ``commit_time`` and ``captured_at``. If ``net`` is true, no-op
    updates are excluded. The ``reshape`` transform is applied before changes are written.
    """

    def __init__(
        self,
        table: VersionedTable,
        path: str,
        net: bool = False,
        reshape: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.table = table
        self.net = net
        self.reshape = reshape
        self._folder = BatchFolder(table.spark, path, VERSION)

    def capture(self) -> None:
        """Persist the changes from all versions committed since the last capture."""
        new_snapshots = list(
            self.table.snapshots(after=max(self._folder.numbers(), default=None))
        )
        for snapshots in batched(reversed(new_snapshots), VERSIONS_PER_PASS):
            commit_times = {
                snapshot.version: snapshot.committed_at for snapshot in snapshots
            }
            changes_df = read_version_changes(self.table, snapshots, self.net)
            self._folder.add_all(
                self._stamped(changes_df, map_lookup(F.col(VERSION), commit_times))
            )

    def read(self) -> DataFrame:
        """Read all changes captured so far."""
        return self._folder.read(self._schema())

    def stream(self, max_bytes: int | None = None) -> DataFrame:
        """Stream captured changes. Micro-batches hold whole commits unless ``max_bytes`` is set."""
        return self._folder.stream(self._schema(), max_bytes)

    def _schema(self) -> StructType:
        latest = self.table.snapshot()
        changes_df = _with_change_type(
            INSERT, _scan_with_version(self.table, latest, [], latest)
        )
        return self._stamped(changes_df, F.lit(None)).schema

    def _stamped(self, changes_df: DataFrame, commit_time: Column) -> DataFrame:
        timestamps = {
            "commit_time": commit_time.cast("timestamp_ntz"),
            "captured_at": timestamp_ntz_lit(utc_now()),
        }
        timestamped_df = changes_df.withColumns(timestamps)
        return self.reshape(timestamped_df) if self.reshape else timestamped_df


def _scan_with_version(
    table: VersionedTable,
    schema_snapshot: Snapshot,
    folders: list[str],
    commit_snapshot: Snapshot,
) -> DataFrame:
    version_col = F.lit(commit_snapshot.version).cast("int")
    return table.scan(schema_snapshot, folders).select(version_col.alias(VERSION), "*")


def _with_change_type(change_type: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(change_type).alias("change_type"), "*").drop(MERGED_IN)


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
