"""Landing zones for file-based ingestion."""

import logging
import posixpath
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.files import (
    UNLIMITED_FILE_AGE_OPTIONS,
    HIVE_DEFAULT_PARTITION,
    FileSystemClient,
    Journal,
)
from millrace.functions.text import percent_decode
from millrace.sources.feeds import Feed
from millrace.sources.fields import WELL_FORMED
from millrace.sources.lines import select_lines_with_metadata, with_line_index
from millrace.sources.tables import get_max_bytes_per_batch
from millrace.warehouse.snapshots import Run

log = logging.getLogger(__name__)

LoadFn = Callable[[list[str], Run], object]

# File moves are I/O-bound, especially on object stores.
MAX_CONCURRENT_MOVES = 32


class LandingFolder:
    """A landing zone with an inbox for pending files and an archive for loaded files.

    Each inbox entry is a file or a directory of files. A Spark partition directory
    ``file_name=<name>`` is treated as a single multi-part file. The first line of every CSV file
    or part file is treated as a header, regardless of its content.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.inbox = f"{root}/inbox"
        self._files = FileSystemClient(spark)
        self._files.make_folder(self.inbox)
        self._loads = Journal(spark, f"{root}/loads")

    def waiting(self) -> list[str]:
        """Return the paths of the pending inbox entries."""
        return [f"{self.inbox}/{name}" for name in self._files.names(self.inbox)]

    def load_arrivals(self, load_fn: LoadFn) -> None:
        """Call ``load_fn(paths, run)`` on the pending entries, then archive them.

        The paths are journaled before loading. If a load is interrupted, the next call resumes it
        with the same ``run`` before processing new entries.
        """
        self._finish(load_fn)
        if paths := self.waiting():
            self._loads.append(
                {"number": len(self._loads), "paths": paths, "step": "claimed"}
            )
            self._finish(load_fn)

    def _finish(self, load_fn: LoadFn) -> None:
        claim = self._loads.latest()
        if claim is None or claim["step"] == "archived":
            return
        if claim["step"] == "claimed":
            load_fn(
                claim["paths"],
                Run(f"{posixpath.basename(self.root)} inbox", claim["number"]),
            )
            self._loads.append({**claim, "step": "loaded"})
        self._archive(claim["paths"], f"{self.root}/archive/load-{claim['number']}")
        self._loads.append({**claim, "step": "archived"})
        log.info(
            "loaded and archived %d entries of %s", len(claim["paths"]), self.inbox
        )

    def _archive(self, paths: list[str], archive_dir: str) -> None:
        """Move entries to ``archive_dir`` concurrently, skipping any moved by a prior attempt."""
        self._files.make_folder(archive_dir)
        archived_names = set(self._files.names(archive_dir))
        pending_paths = [
            path for path in paths if posixpath.basename(path) not in archived_names
        ]
        target_paths = [
            f"{archive_dir}/{posixpath.basename(path)}" for path in pending_paths
        ]
        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(self._files.move, pending_paths, target_paths))

    def stream(self) -> DataFrame:
        """Stream each line of each inbox file once. See ``select_lines_with_metadata``."""
        rate_limit = {"maxBytesPerTrigger": get_max_bytes_per_batch(self.spark)}
        reader = self.spark.readStream.options(
            **UNLIMITED_FILE_AGE_OPTIONS, **rate_limit
        )
        return select_lines_with_metadata(
            reader.text(self.inbox, recursiveFileLookup=True)
        )


def read_files(spark: SparkSession, paths: Sequence[str], feed: Feed) -> DataFrame:
    """Parse the given files and return their well-formed records."""
    lines = select_lines_with_metadata(
        spark.read.text(list(paths), recursiveFileLookup=True)
    )
    if feed.file_format == "csv":
        lines = with_line_index(lines).filter("line_index > 0")
    return feed.parse(lines).filter(WELL_FORMED).select(*feed.layout)


def extract_delivered_file_name(file_path: Column) -> Column:
    """Extract the delivered file name from the URI of a single file or a part file."""
    decoded_path = percent_decode(file_path)
    partition_value = F.regexp_extract(decoded_path, r"/file_name=([^/]+)/[^/]+\z", 1)
    return (
        F.when(partition_value == "", F.substring_index(decoded_path, "/", -1))
        .when(partition_value == HIVE_DEFAULT_PARTITION, "")
        .otherwise(percent_decode(partition_value))
    )
