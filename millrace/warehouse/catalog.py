"""Named tables in the session's catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.files import FileSystemClient
from millrace.functions.sql_text import quote_name, quote_sql_string


class Database:
    """A catalog database that is created on first use.

    Its tables are external, so a session with an empty catalog can re-register the existing data.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location

    def qualified(self, table: str) -> str:
        """Return the quoted, database-qualified name of a table."""
        return f"{quote_name(self.name)}.{quote_name(table)}"

    def create(self) -> None:
        """Create the database if it doesn't exist."""
        name = quote_name(self.name)
        location = quote_sql_string(self.location)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {location}")

    def read(self, table: str) -> DataFrame:
        """Read a table or view from this database."""
        return self.spark.table(self.qualified(table))

    def expose(
        self,
        table: str,
        path: str,
        file_format: str = "parquet",
        schema: StructType | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Register ``path`` as an external table, or refresh the table if it already exists."""
        self.create()
        qualified_name = self.qualified(table)
        if self.spark.catalog.tableExists(qualified_name):
            self.spark.catalog.refreshTable(qualified_name)
        else:
            path = FileSystemClient(self.spark).absolute(path)
            self.spark.catalog.createTable(
                qualified_name, path, file_format, schema, **(options or {})
            )
        return self.read(table)

    def define_view(self, view: str, query: str) -> DataFrame:
        """Create or replace a view."""
        self.create()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS {query}")
        return self.read(view)

    def replace(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite the table's schema and data, creating it if needed, and read it back."""
        return self._insert(table, df, file_format, overwrite=True)

    def append(
        self, table: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Append to the table, creating it if needed, and read it back.

        ``df`` must have exactly the table's columns.
        """
        return self._insert(table, df, file_format, overwrite=False)

    def _insert(
        self, table: str, df: DataFrame, file_format: str, overwrite: bool
    ) -> DataFrame:
        path = f"{self.location}/{table}"
        FileSystemClient(self.spark).make_folder(path)
        target_df = self.expose(table, path, file_format, df.schema.toNullable())
        if overwrite and target_df.dtypes != df.dtypes:
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
            target_df = self.expose(table, path, file_format, df.schema.toNullable())
        if extra_cols := df.drop(*target_df.columns).columns:
            raise ValueError(f"the table {table} has no column {', '.join(extra_cols)}")
        df.select(*target_df.columns).write.insertInto(self.qualified(table), overwrite)
        return self.read(table)
