"""File feeds and their archive table, ``landing_records``, which has one row per ingested line."""

from collections import Counter
from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.sources.csv_records import parse_csv
from millrace.sources.fields import WELL_FORMED, Layout, type_sql
from millrace.sources.json_records import parse_json
from millrace.sources.tables import read_table

ARCHIVE_TABLE = "landing_records"

# Maps each feed name to its line count per file date.
LineCounts = dict[str, Counter[date]]

_PARSERS = {"csv": parse_csv, "json": parse_json}


def read_archived_lines(
    spark: SparkSession, data_dir: str, feed_name: str
) -> DataFrame:
    """Read all archived lines of a feed. Line 0 of a file is its header."""
    return read_table(spark, data_dir, ARCHIVE_TABLE).filter(F.col("feed") == feed_name)


@dataclass(frozen=True)
class Feed:
    """A series of CSV or JSON Lines files that share a layout."""

    name: str
    file_format: str
    layout: Layout

    @property
    def header(self) -> str:
        """The feed's CSV header line."""
        return ",".join(self.layout)

    @property
    def schema(self) -> StructType:
        """The feed's layout as a Spark schema."""
        return StructType.fromDDL(type_sql(self.layout))

    def only(self, *field_names: str) -> Self:
        """Return a copy of this JSON feed pruned to the given fields, to avoid parsing the rest."""
        if self.file_format != "json":
            raise ValueError(
                f"the fields of the CSV feed {self.name} are found by their position"
            )
        return replace(self, layout={name: self.layout[name] for name in field_names})

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add typed columns parsed from each line's ``body``, keeping malformed lines."""
        return _PARSERS[self.file_format](lines_df, "body", self.layout)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the feed's well-formed archived records, with ``record_id`` and ``file_date``."""
        lines_df = read_archived_lines(spark, data_dir, self.name)
        if self.file_format == "csv":
            lines_df = lines_df.filter("line_no <> 0")
        parsed_df = self.parse(lines_df.select("record_id", "file_date", "body"))
        return parsed_df.filter(WELL_FORMED).select(
            "record_id", "file_date", *self.layout
        )


def count_lines_per_day(spark: SparkSession, data_dir: str, *feeds: Feed) -> LineCounts:
    """Count the given feeds' archived lines per day, in a single scan of two columns."""
    line_counts = {feed.name: Counter() for feed in feeds}
    lines_df = read_table(spark, data_dir, ARCHIVE_TABLE).filter(
        F.col("feed").isin(*line_counts)
    )
    for feed_name, file_date, count in (
        lines_df.groupBy("feed", "file_date").count().collect()
    ):
        line_counts[feed_name][file_date] = count
    return line_counts
