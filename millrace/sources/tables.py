"""Batch and streaming readers for the input tables in a data directory."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.files import UNLIMITED_FILE_AGE_OPTIONS, FileSystemClient
from millrace.session import run_concurrently, get_shuffle_partitions

BATCH_BYTES_PER_PARTITION = 512 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def list_table_names(spark: SparkSession, data_dir: str) -> list[str]:
    """List the names of the tables in ``data_dir``."""
    entries = FileSystemClient(spark).names(data_dir)
    return [
        entry.removesuffix(".parquet")
        for entry in entries
        if entry.endswith(".parquet")
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Return the named input tables in the given order, listing their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, single_batch: bool = False
) -> DataFrame:
    """Stream an input table's files in place, with no ordering guarantee.

    Micro-batch size is limited by ``get_max_bytes_per_batch``. If ``single_batch`` is set, all
    new files are read in one micro-batch instead.
    """
    path = table_path(data_dir, name)
    if not FileSystemClient(spark).is_folder(path):
        # The file stream source requires a directory or glob; braces turn the name into a glob.
        path = table_path(data_dir, f"{{{name}}}")
    rate_limit = (
        {} if single_batch else {"maxBytesPerTrigger": get_max_bytes_per_batch(spark)}
    )
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    return reader.options(**UNLIMITED_FILE_AGE_OPTIONS, **rate_limit).parquet(path)


def get_max_bytes_per_batch(spark: SparkSession) -> int:
    """Return a micro-batch byte limit that saturates the cluster but splits up large backlogs."""
    return BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)


def count_rows_per_delivery(df: DataFrame, delivery_col: str) -> Counter:
    """Count rows per delivery date or batch number.

    The collected result grows with the table's time range, not with its row count.
    """
    return Counter(dict(df.groupBy(delivery_col).count().collect()))
