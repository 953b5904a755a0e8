"""Storage locations for a job's tables, outputs and progress."""

import hashlib
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import SparkSession

from millrace.files import FileSystemClient
from millrace.session import get_shared_folder
from millrace.sources.landing import LandingFolder
from millrace.warehouse.catalog import Database
from millrace.warehouse.versioned import VersionedTable


class Workspace:
    """A folder on shared storage, and a catalog database whose tables are stored in it.

    A job that is rerun in the same workspace resumes from its saved state.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = FileSystemClient(spark).absolute(root)
        name = (
            database
            or f"millrace_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.database = Database(spark, name, self.path("warehouse"))

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Create an empty workspace in the cluster's shared folder."""
        return cls(spark, f"{get_shared_folder(spark)}/millrace-{uuid.uuid4().hex}")

    def environment(self, name: str) -> Self:
        """Return the nested workspace for an environment, such as dev or prod."""
        return type(self)(self.spark, self.path(name), f"{self.database.name}_{name}")

    def path(self, *parts: str) -> str:
        """Build a path under the workspace root."""
        return "/".join([self.root, *parts])

    def output(self, name: str) -> str:
        """Return the output path for a report or export."""
        return self.path("output", name)

    def landing(self, feed_name: str) -> LandingFolder:
        """Return the landing folder for a feed's incoming files."""
        return LandingFolder(self.spark, self.path("landing", feed_name))

    def table(
        self,
        name: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        unique: bool = True,
    ) -> VersionedTable:
        """Return the named versioned table, which may not exist yet."""
        return VersionedTable(
            self.spark, self.path("tables", name), keys, partition_by, unique
        )
