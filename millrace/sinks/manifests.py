"""Exports to a shared directory, each with a manifest that lists its data files.

Manifests are stored as JSON Lines tables, so file names never have to be collected to the driver.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from millrace.files import FileSystemClient, Journal
from millrace.functions.text import percent_decode
from millrace.sinks.exports import read_export


def unload(
    df: DataFrame, base_dir: str, partition_col: str, single_file: bool = False
) -> None:
    """Export ``df`` as quoted CSV files partitioned by ``partition_col``, then write the manifest.

    All partitions are exported in one pass. A new manifest atomically replaces a partition's
    previous export, so readers see either all of the old files or all of the new ones. Use
    ``single_file`` only if each partition is small enough for one task to write.
    """
    spark = df.sparkSession
    fs = FileSystemClient(df.sparkSession)
    csv_line = F.concat_ws(",", *map(_quote_csv_field, df.schema))
    lines_df = df.select(csv_line.alias("line"), F.col(partition_col).alias("export"))
    batch_dir = f"files-{uuid.uuid4().hex}"
    output_df = lines_df.repartition("export") if single_file else lines_df
    output_df.write.partitionBy("export").text(f"{base_dir}/{batch_dir}")
    _list_files(spark, [f"{base_dir}/{batch_dir}"]).write.json(
        f"{base_dir}/manifests/{batch_dir}"
    )
    for name in fs.names(f"{base_dir}/{batch_dir}"):
        Journal(spark, f"{base_dir}/current/{name}").append(
            {"columns": df.columns, "batch": batch_dir}
        )


def read_manifest_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return every ``file`` listed in the current manifests, as a path relative to ``base_dir``."""
    return _read_manifests(spark, base_dir, _list_latest_exports(spark, base_dir))


def reload(spark: SparkSession, base_dir: str, schema: StructType) -> DataFrame:
    """Read the files listed in the current manifests, ignoring any other files in ``base_dir``."""
    exports = _list_latest_exports(spark, base_dir)
    paths = [f"{base_dir}/{export}" for export in exports]
    manifest_df = _read_manifests(spark, base_dir, exports)
    existing_files_df = _list_files(spark, paths)
    if missing := manifest_df.join(existing_files_df, "file", "left_anti").take(1):
        raise FileNotFoundError(
            f"{base_dir}/{missing[0].file} is in a manifest, but not there"
        )
    df = read_export(spark, paths, schema, "csv", header="false")
    orphan_files_df = existing_files_df.join(manifest_df, "file", "left_anti")
    if orphan_files_df.isEmpty():
        return df
    with_path_df = df.withColumn(
        "_file", _relative_path(percent_decode(F.col("_metadata.file_path")))
    )
    return with_path_df.join(orphan_files_df.toDF("_file"), "_file", "left_anti").drop(
        "_file"
    )


def _list_latest_exports(spark: SparkSession, base_dir: str) -> list[str]:
    """Return the relative directory of each partition's latest export."""
    partition_names = FileSystemClient(spark).names(f"{base_dir}/current")
    entries = {
        name: Journal(spark, f"{base_dir}/current/{name}").latest()
        for name in partition_names
    }
    return [f"{entry['batch']}/{name}" for name, entry in entries.items() if entry]


def _read_manifests(
    spark: SparkSession, base_dir: str, exports: list[str]
) -> DataFrame:
    manifest_paths = sorted(
        {f"{base_dir}/manifests/{export.partition('/')[0]}" for export in exports}
    )
    manifest_df = spark.read.json(manifest_paths, "file string")
    return manifest_df.filter(F.substring_index("file", "/", 2).isin(exports))


def _list_files(spark: SparkSession, directories: list[str]) -> DataFrame:
    files_df = spark.read.load(directories, "binaryFile", recursiveFileLookup=True)
    return files_df.select(_relative_path(F.col("path")).alias("file"))


def _relative_path(path: Column) -> Column:
    return F.substring_index(path, "/", -3)


def _quote_csv_field(column: StructField) -> Column:
    # Leave nulls unquoted. Spark's quoteAll would write them as "", the same as empty strings.
    text = F.col(column.name).cast("string")
    if isinstance(column.dataType, StringType):
        for special_char in ("\\", '"'):
            text = F.replace(text, F.lit(special_char), F.lit("\\" + special_char))
    return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit(""))
