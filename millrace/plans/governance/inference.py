"""Schema inference for CSV feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import first_matching_label
from millrace.sources.csv_records import fields_sql, value_sql
from millrace.sources.feeds import ARCHIVE_TABLE
from millrace.sources.fields import DATE, TIME
from millrace.sources.tables import read_table

# Each value type is a bit flag, so the types seen in a column can be aggregated with a bitwise OR.
BIGINT_KIND = 1
DOUBLE_KIND = 2
DATE_KIND = 4
TIMESTAMP_KIND = 8
STRING_KIND = 16


def _infer_value_type(column_name: str) -> Column:
    value = F.col(column_name)
    return (
        F.when(value.rlike(r"\A-?\d{1,18}\z"), BIGINT_KIND)
        .when(value.rlike(r"\A-?\d++(?:\.\d++)?\z"), DOUBLE_KIND)
        .when(F.expr(DATE.from_text(column_name)).isNotNull(), DATE_KIND)
        .when(F.expr(TIME.from_text(column_name)).isNotNull(), TIMESTAMP_KIND)
        .otherwise(STRING_KIND)
    )


def _fields(lines: DataFrame) -> DataFrame:
    """Explode CSV lines to one row per field, with its 0-based index and the line's field count."""
    parsed = lines.selectExpr("feed", f"explode(array({fields_sql('body')})) AS fields")
    with_width = parsed.select("feed", F.size("fields").alias("width"), "fields")
    return with_width.select(
        "feed", "width", F.posexplode("fields").alias("index", "field")
    )


def infer_csv_schemas(lines: DataFrame) -> DataFrame:
    """Infer each feed's schema from archived lines, using its first header and all its records.

    Values are aggregated by feed, field count and position before the join with the headers, so
    records are scanned once and never shuffled.
    """
    headers = lines.filter("line_no = 0 AND body IS NOT NULL").groupBy("feed")
    header_fields = _fields(headers.agg(F.min_by("body", "record_id").alias("body")))
    values = _fields(lines.filter("line_no > 0")).filter("field <> ''")
    join_keys = ["feed", "width", "index"]
    profile = (
        values.withColumn("kind", _infer_value_type("field"))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("filled"),
            F.count_if(F.col("kind") == STRING_KIND).alias("text_values"),
            F.bit_or("kind").alias("kinds"),
        )
    )
    type_mask = F.col("kinds")
    type_conditions = {
        "bigint": type_mask == BIGINT_KIND,
        "double": type_mask.isin(DOUBLE_KIND, BIGINT_KIND | DOUBLE_KIND),
        "date": type_mask == DATE_KIND,
        "timestamp": type_mask == TIMESTAMP_KIND,
    }
    return header_fields.join(profile, join_keys, "left").select(
        "feed",
        (F.col("index") + 1).alias("position"),
        F.expr(value_sql("field")).alias("column_name"),
        F.zeroifnull("filled").alias("filled"),
        F.zeroifnull("text_values").alias("text_values"),
        first_matching_label(type_conditions, "string").alias("inferred_type"),
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each CSV feed from all of its records.

    A type is inferred only if every non-empty value matches it; ``text_values`` counts the values
    that parse only as strings. Records whose field count differs from the header's are ignored.
    """
    return infer_csv_schemas(read_table(spark, data_dir, ARCHIVE_TABLE))
