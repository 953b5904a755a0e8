"""Sinks that write tables to external stores.

Executors write their own partitions through the store's Spark connector, which must be on the
classpath. Endpoints and credentials come only from the caller's ``options``.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import override

from pyspark.sql import DataFrame, SparkSession

from millrace.warehouse.versioned import VersionedTable


class Store(ABC):
    """Base class for stores that read and write tables by name."""

    def check_can_upsert(self) -> None:
        """Raise if upserts would not replace existing rows, so a job can fail before writing."""

    @abstractmethod
    def overwrite(self, table: str, rows: DataFrame) -> None:
        """Replace the table's contents."""

    @abstractmethod
    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows to the table."""

    @abstractmethod
    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Update or insert rows by key. Key values must be unique and non-null."""

    @abstractmethod
    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table's current contents."""


@dataclass
class FolderStore(Store):
    """A store of versioned Parquet tables under a root directory, such as another team's bucket."""

    root: str

    def _table(
        self, spark: SparkSession, table: str, keys: Sequence[str] = ()
    ) -> VersionedTable:
        return VersionedTable(spark, f"{self.root}/{table}", keys)

    @override
    def overwrite(self, table: str, rows: DataFrame) -> None:
        self._table(rows.sparkSession, table).overwrite(rows)

    @override
    def append(self, table: str, rows: DataFrame) -> None:
        self._table(rows.sparkSession, table).append(rows)

    @override
    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        self._table(rows.sparkSession, table, keys).merge(rows)

    @override
    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return self._table(spark, table).read()


@dataclass
class ConnectorStore(Store):
    """A store backed by a Spark connector. ``table_option`` is its option for the table name.

    Upserts require the caller to declare that writing an existing key replaces its row: either set
    ``key_option`` to the connector's option for the key columns, or set ``keyed`` if the store
    defines its own keys.
    """

    connector: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_option: str = "table"
    key_option: str | None = None
    keyed: bool = False

    @override
    def check_can_upsert(self) -> None:
        if not (self.keyed or self.key_option):
            raise ValueError(
                f"{self.connector} isn't declared as keyed, so it would only append"
            )

    def _save(
        self, table: str, rows: DataFrame, mode: str, **extra_options: str
    ) -> None:
        options = {**self.options, self.table_option: table, **extra_options}
        rows.write.format(self.connector).options(**options).mode(mode).save()

    @override
    def overwrite(self, table: str, rows: DataFrame) -> None:
        self._save(table, rows, "overwrite")

    @override
    def append(self, table: str, rows: DataFrame) -> None:
        self._save(table, rows, "append")

    @override
    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        self.check_can_upsert()
        key_options = {self.key_option: ",".join(keys)} if self.key_option else {}
        self._save(table, rows, "append", **key_options)

    @override
    def read(self, spark: SparkSession, table: str) -> DataFrame:
        options = {**self.options, self.table_option: table}
        return spark.read.format(self.connector).options(**options).load()


@dataclass
class SqlWarehouse(ConnectorStore):
    """A SQL warehouse. Upserts load a staging table in parallel, then run a single MERGE statement.

    ``execute`` runs that statement over the caller's own connection.
    """

    connector: str = "jdbc"
    table_option: str = "dbtable"
    keyed: bool = True
    execute: Callable[[str], object] = field(kw_only=True)
    quote: str = field(default='"', kw_only=True)

    @override
    def upsert(self, table: str, rows: DataFrame, keys: Sequence[str]) -> None:
        staging_table = f"{table}_stage"
        self.overwrite(staging_table, rows)
        self.append(table, rows.limit(0))
        self.execute(self.merge_statement(table, staging_table, rows.columns, keys))

    def merge_statement(
        self,
        table: str,
        staging_table: str,
        columns: Sequence[str],
        keys: Sequence[str],
    ) -> str:
        """Build the standard SQL statement that merges the staging table into the target table."""
        quote = self.quote
        quoted_names = {
            name: quote + name.replace(quote, quote * 2) + quote for name in columns
        }
        merge_condition = " AND ".join(
            f"t.{quoted_names[key]} = s.{quoted_names[key]}" for key in keys
        )
        assignments = ", ".join(
            f"{col} = s.{col}" for name, col in quoted_names.items() if name not in keys
        )
        return (
            f"MERGE INTO {table} t USING {staging_table} s ON ({merge_condition}) "
            + (f"WHEN MATCHED THEN UPDATE SET {assignments} " if assignments else "")
            + f"WHEN NOT MATCHED THEN INSERT ({', '.join(quoted_names.values())}) "
            + f"VALUES ({', '.join(f's.{col}' for col in quoted_names.values())})"
        )
