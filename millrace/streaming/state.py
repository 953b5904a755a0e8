"""Persist a streaming job's state between micro-batches as Parquet that any join can read."""

import uuid
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from millrace.files import FileSystemClient, Journal
from millrace.session import create_empty_df, run_concurrently
from millrace.workspace import Workspace


class RowStateStore:
    """A state store in which each step of a job writes rows to a new slot with an expiry time.

    A failed step leaves the state unchanged and can be retried. A run deletes the slots it created
    when it evicts them, so storage doesn't grow with the number of steps.
    """

    def __init__(self, workspace: Workspace, name: str, schema: StructType):
        self._spark = workspace.spark
        self._schema = schema
        self._folder = workspace.path("state", name)
        self._journal = Journal(self._spark, f"{self._folder}/journal")
        self._own_slots: set[str] = set()

    @property
    def step(self) -> int:
        """The number of the last committed step, or -1 if there is none."""
        return self._latest()["step"]

    def read(self, expired_by: datetime = datetime.max) -> DataFrame:
        """Read all rows in state, or only those whose slots expire by the given time."""
        slots = self._latest()["slots"].items()
        paths = [
            self._path(slot)
            for slot, expiry in slots
            if expiry <= expired_by.isoformat()
        ]
        reader = self._spark.read.schema(self._schema)
        return (
            reader.parquet(*paths)
            if paths
            else create_empty_df(self._spark, self._schema)
        )

    def finish(
        self,
        step: int,
        df: DataFrame,
        *write_fns: Callable[[], object],
        now: datetime = datetime.min,
        until: datetime = datetime.min,
    ) -> None:
        """Commit ``df`` to state and evict slots expired by ``now``, once ``write_fns`` succeed.

        The new slot expires at ``until``. With the default times, ``df`` replaces the whole state.
        """
        new_slot = uuid.uuid4().hex
        run_concurrently(
            self._spark, partial(df.write.parquet, self._path(new_slot)), *write_fns
        )
        retained_slots = {
            slot: expiry
            for slot, expiry in self._latest()["slots"].items()
            if expiry > now.isoformat()
        }
        self._journal.append(
            {"step": step, "slots": {**retained_slots, new_slot: until.isoformat()}}
        )
        FileSystemClient(self._spark).discard(
            map(self._path, self._own_slots - retained_slots.keys())
        )
        self._own_slots = self._own_slots & retained_slots.keys() | {new_slot}

    def _latest(self) -> dict:
        return self._journal.latest() or {"step": -1, "slots": {}}

    def _path(self, slot: str) -> str:
        return f"{self._folder}/slot-{slot}"
