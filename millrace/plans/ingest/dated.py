"""Incremental loading of date-partitioned landing files into the raw table that feed jobs read.

Files land as ``<folder>/date=<yyyymmdd>/feed=<feed>/<name>`` and are assumed to be immutable.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.files import HIVE_DEFAULT_PARTITION, BatchFolder, FileSystemClient
from millrace.functions.text import percent_decode
from millrace.sources.feeds import ARCHIVE_TABLE
from millrace.sources.landing import extract_delivered_file_name
from millrace.sources.lines import select_lines_with_metadata, with_line_index
from millrace.sources.tables import table_path
from millrace.workspace import Workspace

RAW_FOLDER = "raw"
RECORD_SCHEMA = """
    record_id bigint, feed string, file_date date, file_name string, line_no int, body string,
    path string
"""


def load_dated_files(
    workspace: Workspace, landing_dir: str, day: date | None = None
) -> DataFrame:
    """Append the lines of files not yet loaded, for one day or for all days.

    Returns the raw table. Record IDs increase across loads, and by path and line within a load.
    """
    spark = workspace.spark
    records = BatchFolder(
        spark, table_path(workspace.path(RAW_FOLDER), ARCHIVE_TABLE), "load"
    )
    manifest = BatchFolder(spark, workspace.path("marks", "loaded_files"), "load")

    def sync_manifest() -> DataFrame:
        for batch_id in sorted(set(records.numbers()) - set(manifest.numbers())):
            batch_df = spark.read.schema(RECORD_SCHEMA).parquet(
                records.location(batch_id)
            )
            manifest.add(
                batch_df.groupBy("path").agg(F.max("record_id").alias("last_id")),
                batch_id,
            )
        return manifest.read("path string, last_id bigint")

    # Write an empty first batch to initialize the table schema.
    records.add(records.read(RECORD_SCHEMA), 0)
    loaded_files = sync_manifest()
    prefix = f"date={day.isoformat().replace('-', '')}" if day else "date="
    date_dirs = [
        f"{landing_dir}/{name}"
        for name in FileSystemClient(spark).names(landing_dir)
        if name.startswith(prefix)
    ]
    landed_files = spark.read.load(
        date_dirs, "binaryFile", recursiveFileLookup=True
    ).filter("length > 0")
    new_files = landed_files.withColumn("path", _relative_path(F.col("path"))).join(
        loaded_files, "path", "left_anti"
    )
    if (
        pending_partitions := new_files.select(F.substring_index("path", "/", 1))
        .distinct()
        .collect()
    ):
        text_df = spark.read.text(
            [f"{landing_dir}/{name}" for (name,) in pending_partitions],
            recursiveFileLookup=True,
        )
        lines = _to_raw_records(
            text_df, first_id=1 + (loaded_files.agg(F.max("last_id")).first()[0] or 0)
        )
        records.add(
            lines.join(loaded_files, "path", "left_anti"), records.numbers()[-1] + 1
        )
        sync_manifest()
    return records.read(RECORD_SCHEMA)


def resolve_records_folder(
    workspace: Workspace, data_dir: str, landing: str | None, day: date | None = None
) -> str:
    """Load ``landing`` into the raw folder and return its path, or return ``data_dir`` if unset."""
    if landing is None:
        return data_dir
    load_dated_files(workspace, landing, day)
    return workspace.path(RAW_FOLDER)


def dated_files_load(
    workspace: Workspace, *, landing: str, run_date: str | None = None
) -> DataFrame:
    """Load a date's landing files, including late-arriving ones, into the raw record table.

    Runs for ``run_date`` (yyyymmdd) or for all dates. Each file is loaded once, with its lines
    unmodified. Line numbers start at 1, but the first line of a '.csv' file is always treated as
    the header and numbered 0. Returns the table.
    """
    raw_records = load_dated_files(
        workspace, landing, run_date and date.fromisoformat(run_date)
    )
    return raw_records.select("feed", "file_date", "file_name", "line_no", "body")


def _relative_path(path: Column) -> Column:
    """Extract the path from the date partition onward, which is independent of the mount point."""
    return F.regexp_extract(path, r"(?s).*/(date=\d{8}/feed=.*)", 1)


def _to_raw_records(text_df: DataFrame, first_id: int) -> DataFrame:
    feed = F.regexp_extract("path", "/feed=([^/]*)/", 1)
    metadata_columns = {
        "file_date": F.to_date(F.substring("path", len("date=") + 1, 8), "yyyyMMdd"),
        "feed": F.when(feed == HIVE_DEFAULT_PARTITION, "").otherwise(
            percent_decode(feed)
        ),
        "file_name": extract_delivered_file_name(F.col("file_path")),
    }
    lines = with_line_index(select_lines_with_metadata(text_df), across_files=True)
    lines_with_path = lines.withColumn(
        "path", _relative_path(percent_decode(F.col("file_path")))
    )
    first_line_no = F.when(F.col("file_name").endswith(".csv"), 0).otherwise(1)
    return lines_with_path.withColumns(metadata_columns).select(
        (F.col("serial") + first_id).alias("record_id"),
        *metadata_columns,
        (F.col("line_index") + first_line_no).cast("int").alias("line_no"),
        "body",
        "path",
    )
