"""Lossless transfer of travel data between file formats and systems."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import is_in_dates
from millrace.session import run_concurrently
from millrace.sinks.exports import export, read_export
from millrace.sinks.manifests import reload, unload
from millrace.sources.tables import read_table
from millrace.workspace import Workspace


def file_format_round_trip(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Convert the customer feed to CSV, JSON lines, ORC and Parquet, and read each back.

    CSV and JSON are exported to directories. ORC and Parquet are saved as catalog tables, with the
    Parquet table a backup of the ORC one. Returns the rows read from each format, all of which
    match the source.
    """
    workspace = workspace or Workspace.fresh(spark)
    customers = read_table(spark, data_dir, "customer_feed")

    def round_trip_files(file_format: str) -> DataFrame:
        output_dir = workspace.output(f"customers_{file_format}")
        export(customers, output_dir, file_format)
        return read_export(spark, output_dir, customers.schema, file_format)

    def round_trip_tables() -> tuple[DataFrame, DataFrame]:
        orc_df = workspace.database.replace("customers_orc", customers, "orc")
        return orc_df, workspace.database.replace("customers_backup", orc_df, "parquet")

    csv, json, (orc, parquet) = run_concurrently(
        spark,
        partial(round_trip_files, "csv"),
        partial(round_trip_files, "json"),
        round_trip_tables,
    )
    dfs_by_format = {"csv": csv, "json": json, "orc": orc, "parquet": parquet}
    labelled = (
        df.select(F.lit(name).alias("file_format"), "*")
        for name, df in dfs_by_format.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def bookings_unload_reload(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    file_date: date | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Unload bookings to daily CSV exports and verify them by reloading into a copy table.

    Exports ``file_date``, or all delivered dates if omitted; ``single_file`` writes one file per
    date. All dates share one directory, and only files listed in a date's manifest are reloaded.
    Returns the copy table.
    """
    workspace = workspace or Workspace.fresh(spark)
    bookings = read_table(spark, data_dir, "travel_bookings").select(
        "file_date",
        "booking_id",
        "customer_id",
        "booking_date",
        "amount",
        "quantity",
        "hotel_name",
    )
    if file_date is not None:
        bookings = bookings.filter(is_in_dates("file_date", [file_date]))
    output_dir = workspace.output("bookings_unload")
    unload(bookings, output_dir, "file_date", single_file)
    return workspace.database.replace(
        "bookings_copy", reload(spark, output_dir, bookings.schema)
    )
