"""Spark SQL over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.sql_text import quote_name
from millrace.sources.tables import read_table, list_table_names


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table in the data directory as a temporary view with the same name."""
    for name in list_table_names(spark, data_dir):
        read_table(spark, data_dir, name).createOrReplaceTempView(quote_name(name))


def run_sql(
    spark: SparkSession, data_dir: str, *, query: str, parameters: dict | None = None
) -> DataFrame:
    """Run a Spark SQL query over the input tables, binding its ``:name`` parameters.

    Each table in the data directory is available as a view with the same name. This is intended for
    ad hoc queries and applies none of the skew handling that the other jobs use for hot keys.
    """
    register_views(spark, data_dir)
    return spark.sql(query, parameters)
