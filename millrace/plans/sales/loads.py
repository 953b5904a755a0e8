"""Load orders into a versioned table or a dataset partitioned by country and year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.sales.customers import with_country
from millrace.sinks.exports import overwrite_static_partition, overwrite_partitions
from millrace.sources.tables import read_table, read_tables
from millrace.warehouse.versioned import VersionedTable
from millrace.workspace import Workspace

COUNTRY_YEAR = ["country", "order_year"]

LOAD_MODES = {
    "overwrite": VersionedTable.overwrite,
    "append": VersionedTable.append,
    "overwrite_partitions": VersionedTable.overwrite_partitions,
    "merge": VersionedTable.merge,
}


def load_orders(workspace: Workspace, orders: DataFrame, mode: str) -> VersionedTable:
    """Commit orders as the next version of the order table, using one of the ``LOAD_MODES``."""
    if mode not in LOAD_MODES:
        raise ValueError(f"unknown mode {mode!r}; choose from {', '.join(LOAD_MODES)}")
    table = workspace.table(
        "orders", ["o_orderkey"], ["o_orderpriority", "o_orderstatus"]
    )
    LOAD_MODES[mode](table, orders)
    return table


def order_table_load(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace,
    *,
    mode: str,
    condition: str = "true",
) -> DataFrame:
    """Load orders matching a SQL condition into the versioned, partitioned order table.

    The table is partitioned by priority and status. The mode 'overwrite' creates or replaces it,
    'append' adds rows, 'overwrite_partitions' replaces only the partitions present in the input,
    and 'merge' upserts by order key, which may move rows between partitions. Every version remains
    available for time travel by version number or commit time. Returns the table.
    """
    orders = read_table(spark, data_dir, "orders").filter(condition)
    return load_orders(workspace, orders, mode).read()


def orders_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a date and a known nation, adding ``country`` and ``order_year``."""
    orders, customer, nation = read_tables(
        spark, data_dir, "orders", "customer", "nation"
    )
    joined = orders.join(
        with_country(customer, nation), F.col("o_custkey") == F.col("c_custkey")
    )
    valid_orders = joined.filter("o_orderdate IS NOT NULL")
    return valid_orders.select(
        *orders.columns, "country", F.year("o_orderdate").alias("order_year")
    )


def load_country_partitions(
    workspace: Workspace, orders: DataFrame, country: str | None = None
) -> None:
    """Overwrite the ``orders_by_country`` partitions in the input, or all those of ``country``."""
    output_dir = workspace.output("orders_by_country")
    if country is None:
        overwrite_partitions(orders, output_dir, COUNTRY_YEAR)
    else:
        country_orders = orders.filter(F.col("country") == country)
        overwrite_static_partition(
            country_orders, output_dir, COUNTRY_YEAR, {"country": country}
        )


def country_partition_totals(workspace: Workspace) -> DataFrame:
    """Return the order count and total sales for each partition."""
    reader = workspace.spark.read.schema(
        "o_totalprice double, country string, order_year int"
    )
    return (
        reader.parquet(workspace.output("orders_by_country"))
        .groupBy(*COUNTRY_YEAR)
        .agg(
            F.count("*").alias("order_count"),
            F.sum("o_totalprice").alias("total_sales"),
        )
    )


def country_partitions_load(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace,
    *,
    country: str | None = None,
    condition: str = "true",
) -> DataFrame:
    """Load orders matching a SQL condition into a dataset partitioned by country and year.

    Uses dynamic partition overwrite by default. If ``country`` is given, a static overwrite
    replaces all of its years with its matching orders, even if there are none. Returns the totals
    for each partition.
    """
    load_country_partitions(
        workspace, orders_by_country(spark, data_dir).filter(condition), country
    )
    return country_partition_totals(workspace)
