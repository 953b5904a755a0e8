"""File utilities for any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from collections.abc import Iterable
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The value Spark uses in partition directory names for nulls and empty strings.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# By default, a file stream ignores files over a week older than the newest file it has read.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "100000d"}


class FileSystemClient:
    """File operations and small JSON reads and writes, for any URI scheme the session supports."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, with its scheme, so all readers resolve it alike."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory."""
        fs, hadoop_path = self._open(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names in a directory, excluding those Spark treats as hidden."""
        fs, hadoop_path = self._open(folder)
        if not fs.exists(hadoop_path):
            return []
        entry_names = (
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def discard(self, paths: Iterable[str]) -> None:
        """Recursively delete paths. Use only for temporary data the caller created in this run."""
        for fs, hadoop_path in map(self._open, paths):
            fs.delete(hadoop_path, True)

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the destination exists."""
        fs, hadoop_path = self._open(destination)
        if fs.exists(hadoop_path):
            raise FileExistsError(destination)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {destination}")

    def read_json(self, path: str) -> dict:
        """Read a small JSON document."""
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, document: dict) -> None:
        """Create a JSON document atomically by writing a hidden staging file and renaming it."""
        staging_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        fs, hadoop_path = self._open(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(document, indent=1).encode())
        finally:
            stream.close()
        self.move(staging_path, path)


class Journal:
    """A single-writer, append-only log of numbered JSON files. The last entry is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = FileSystemClient(spark)
        self._folder = folder
        self._length = 0

    def _entry(self, index: int) -> str:
        return f"{self._folder}/{index:010d}.json"

    def __len__(self) -> int:
        # Indices are contiguous, so exponential search finds the end without a directory listing.
        while self._files.exists(self._entry(self._length)):
            step = 1
            while self._files.exists(self._entry(self._length + 2 * step - 1)):
                step *= 2
            self._length += step
        return self._length

    def __getitem__(self, index: int) -> dict:
        return self._files.read_json(self._entry(index))

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        length = len(self)
        return self[length - 1] if length else None

    def read(self, schema: str) -> DataFrame:
        """Read the fields in ``schema`` from all entries as a DataFrame."""
        self._files.make_folder(self._folder)
        return self._spark.read.json(self._folder, schema, multiLine=True)

    def append(self, document: dict, index: int | None = None) -> None:
        """Append an entry. If ``index`` is given, fail if another writer has already used it."""
        self._files.create_json(
            self._entry(len(self) if index is None else index), document
        )


class BatchFolder:
    """A Parquet table appended to in batches, with one ``<column>=<batch_id>`` partition each.

    Each batch is written to a staging directory and committed by renaming it, so batch and
    streaming readers never see a partial batch. Adding an existing batch is a no-op.
    """

    def __init__(self, spark: SparkSession, path: str, column: str = "batch"):
        self.spark = spark
        self.path = path
        self.column = column
        self._files = FileSystemClient(spark)

    def _draft(self) -> str:
        return f"{self.path}.drafts/{uuid.uuid4().hex}"

    def location(self, batch_id: int) -> str:
        """Return the partition directory of a batch."""
        return f"{self.path}/{self.column}={batch_id}"

    def numbers(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return sorted(
            int(name.partition("=")[2]) for name in self._files.names(self.path)
        )

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as one batch, unless that batch already exists."""
        if not self._files.exists(self.location(batch_id)):
            staging_path = self._draft()
            df.write.parquet(staging_path)
            self._files.move(staging_path, self.location(batch_id))

    def add_all(self, df: DataFrame) -> None:
        """Write ``df`` in one pass, partitioned by its batch column, and commit batches in order.

        A batch id must always identify the same rows. Existing batches are skipped, so a retry
        completes an interrupted call but cannot append rows to a batch.
        """
        staging = BatchFolder(self.spark, self._draft(), self.column)
        new_rows = df.filter(~df[self.column].isin(self.numbers()))
        new_rows.write.partitionBy(self.column).parquet(staging.path)
        for batch_id in staging.numbers():
            self.take(staging, batch_id)

    def take(self, source: Self, batch_id: int) -> None:
        """Move a batch from ``source`` into this table."""
        self._files.move(source.location(batch_id), self.location(batch_id))

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the given columns of all committed batches. Empty if there are no batches yet."""
        return self._load(self.spark.read, schema)

    def stream(
        self, schema: StructType | str, max_bytes: int | None = None
    ) -> DataFrame:
        """Stream the given columns of existing and new batches, about ``max_bytes`` per trigger."""
        limit = {"maxBytesPerTrigger": max_bytes} if max_bytes else {}
        return self._load(
            self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS, **limit), schema
        )

    def _load(self, reader, schema: StructType | str) -> DataFrame:
        self._files.make_folder(self.path)
        output_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        read_schema = StructType(list(output_schema))
        if self.column not in output_schema.names:
            read_schema.add(self.column, "long")
        return (
            reader.schema(read_schema).parquet(self.path).select(*output_schema.names)
        )
