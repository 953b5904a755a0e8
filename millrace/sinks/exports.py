"""File sinks: lossless exports, reports and partition overwrites."""

import re
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.files import HIVE_DEFAULT_PARTITION, FileSystemClient
from millrace.functions.times import ISO_TIMESTAMP_OPTIONS
from millrace.session import materialize

# Deliberately high initial estimate of the size of one value in a Parquet file.
_BYTES_PER_VALUE = 16
_FILE_SPLIT_BATCH_SIZE = 10_000

_CSV_OPTIONS = {
    "header": "true",
    "escape": "\\",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FORMAT_OPTIONS = {"csv": _CSV_OPTIONS, "json": {}, "orc": {}, "parquet": {}}

# Characters that Spark escapes in partition directory names.
_ESCAPED_IN_PATHS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def get_write_options(file_format: str) -> dict[str, str]:
    """Return the format's write options for a lossless round trip through ``read_export``."""
    return {**FORMAT_OPTIONS[file_format], **ISO_TIMESTAMP_OPTIONS}


def export(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
    **options,
) -> None:
    """Overwrite the directory at ``path`` with ``rows``.

    Rebalancing reduces the file count per partition while splitting large partitions across tasks.
    It costs a shuffle, which can be skipped if the rows are evenly spread over a few partitions.
    """
    if partition_by and rebalance:
        rows = rows.hint("rebalance", *partition_by)
    write_options = {
        "partitionOverwriteMode": "static",
        **get_write_options(file_format),
        **options,
    }
    rows.write.save(path, file_format, "overwrite", list(partition_by), **write_options)


def read_export(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    file_format: str = "parquet",
    **options,
) -> DataFrame:
    """Read the output of ``export`` losslessly, with columns in schema order."""
    read_options = {**FORMAT_OPTIONS[file_format], **options}
    if file_format == "csv":
        # An unquoted empty field is always null. Using a null marker that never occurs in the
        # data preserves quoted empty fields as empty strings.
        read_options.update(multiLine="true", nullValue=uuid.uuid4().hex)
    return spark.read.load(path, file_format, schema, **read_options).select(
        *schema.names
    )


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str = "parquet",
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    export(rows, path, file_format, partition_by, partitionOverwriteMode="dynamic")


def overwrite_static_partition(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    named: Mapping[str, object],
    file_format: str = "parquet",
) -> None:
    """Overwrite a static partition with ``rows``, even if ``rows`` is empty.

    ``named`` is the partition spec, mapping the leading partition columns to their values.
    """
    if list(named) != list(partition_by[: len(named)]):
        raise ValueError(
            f"{list(named)} are not the leading columns of {list(partition_by)}"
        )
    partition_dir = "/".join(
        _partition_folder(name, value) for name, value in named.items()
    )
    export(
        rows.drop(*named),
        f"{path}/{partition_dir}",
        file_format,
        partition_by[len(named) :],
    )


def export_sorted(
    rows: DataFrame, path: str, order: Sequence[Column | str], files: int = 1
) -> None:
    """Overwrite ``path`` with a sorted CSV report, with a header, from already materialized rows.

    Writes a single file regardless of size, unless ``files`` requests several range-partitioned
    files. The sort is always distributed; a single-file writer only concatenates the sorted ranges.
    """
    if files > 1:
        sorted_df = rows.repartitionByRange(files, *order).sortWithinPartitions(*order)
    else:
        # Materialize first, or coalesce(1) would run the entire sort in a single task.
        sorted_df = materialize(rows.orderBy(*order)).coalesce(1)
    export(sorted_df, path, "csv")


def write_report(
    rows: DataFrame, path: str, order: Sequence[Column | str], files: int = 1
) -> DataFrame:
    """Materialize the rows, write them with ``export_sorted``, and return them."""
    report_df = materialize(rows)
    export_sorted(report_df, path, order, files)
    return report_df


def export_with_max_file_size(
    rows: DataFrame, path: str, partition_by: Sequence[str], max_file_bytes: int
) -> DataFrame:
    """Overwrite a Parquet directory with files of at most ``max_file_bytes``, and read it back.

    The rows are not rebalanced. Spark caps files by record count, so the limit is estimated and the
    file sizes are checked after writing. Only oversized files are split and rewritten. A file can
    exceed the size limit only if it contains a single row.
    """
    reader = rows.sparkSession.read.schema(rows.schema).option("basePath", path)
    max_records = max(1, max_file_bytes // (_BYTES_PER_VALUE * len(rows.columns)))
    export(
        rows,
        path,
        partition_by=partition_by,
        rebalance=False,
        maxRecordsPerFile=max_records,
    )
    while True:
        written_df = reader.parquet(path)
        files_df = written_df.select("_metadata.file_path", "_metadata.file_size")
        file_stats_df = (
            files_df.filter(F.col("file_size") > max_file_bytes)
            .groupBy(*files_df.columns)
            .count()
        )
        oversized_files = file_stats_df.filter("count > 1").take(_FILE_SPLIT_BATCH_SIZE)
        if not oversized_files:
            return written_df.select(*rows.columns)
        max_records = max(
            1,
            min(count * max_file_bytes // size for _, size, count in oversized_files)
            // 2,
        )
        paths = [unquote(file.file_path) for file in oversized_files]
        writer = reader.parquet(*paths).write.option("maxRecordsPerFile", max_records)
        writer.parquet(path, "append", list(partition_by))
        FileSystemClient(rows.sparkSession).discard(paths)


def _partition_folder(name: str, value: object) -> str:
    if value is None or value == "":
        return f"{name}={HIVE_DEFAULT_PARTITION}"
    escaped = _ESCAPED_IN_PATHS.sub(lambda match: f"%{ord(match[0]):02X}", str(value))
    return f"{name}={escaped}"
