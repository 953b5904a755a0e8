"""Metadata stored in a versioned table's journal (its transaction log)."""

from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

from pyspark.sql.types import StructType


class Run(NamedTuple):
    """An idempotency key for a write. Run numbers must increase for each writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class Snapshot:
    """A journal entry that fully describes one version of the table.

    Attributes:
        index: The entry's position in the journal.
        version: The version number visible to readers; None until the first data write.
        committed_at: The UTC commit timestamp, in ISO format.
        operation: The type of write that created this version.
        schema: The table schema, in Spark's JSON format.
        definition: The table's key columns, uniqueness flag, bucket count and partition columns.
        folders: All data folders in this version.
        written: The folders added by this commit.
        replaced: The previous version's folders that are no longer part of this version.
        runs: The latest run number for each writer.
    """

    index: int = -1
    version: int | None = None
    committed_at: str | None = None
    operation: str = "create"
    schema: dict = field(default_factory=lambda: StructType().jsonValue())
    definition: dict = field(default_factory=dict)
    folders: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    replaced: list[str] = field(default_factory=list)
    runs: dict[str, int] = field(default_factory=dict)

    def has_run(self, *runs: Run | None) -> bool:
        """Return whether a write's runs are committed in this version. Raises if only some are."""
        given_runs = [run for run in runs if run is not None]
        committed_flags = {
            run.writer in self.runs and run.number <= self.runs[run.writer]
            for run in given_runs
        }
        if len(committed_flags) > 1:
            raise ValueError(f"only some of {given_runs} have been written")
        return committed_flags == {True}

    @property
    def next_version(self) -> int:
        """The next version number."""
        return 0 if self.version is None else self.version + 1

    def is_after(self, version: int | None, timestamp: datetime | None) -> bool:
        """Return whether this snapshot is newer than ``version`` or committed after ``timestamp``.

        Version numbers and commit times both increase monotonically.
        """
        if self.version is None:
            return False
        is_later = (
            timestamp is not None
            and datetime.fromisoformat(self.committed_at) > timestamp
        )
        return is_later or (version is not None and self.version > version)
