"""Slowly changing dimensions (SCD), surrogate keys and date dimensions.

The SCD Type 2 functions return only new or changed rows, ready to be merged. They accept one or
more daily batches at once; each key's window holds at most one row per day.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import date_key
from millrace.operators.windows import with_row_number
from millrace.session import materialize

OPEN_END_DATE = date(9999, 12, 31)


def with_surrogate_keys(
    df: DataFrame, order: Sequence[str], key_column: str, dimension: DataFrame
) -> DataFrame:
    """Assign surrogate keys in the given order, continuing from the dimension's maximum key.

    The input is scanned several times, so materialize it if it is expensive to compute.
    """
    max_key = dimension.agg(F.max(key_column)).first()[0] or 0
    return with_row_number(df, order, key_column).withColumn(
        key_column, F.col(key_column) + max_key
    )


def scd2_append(
    history: DataFrame, updates: DataFrame, key: str, date_column: str
) -> DataFrame:
    """Append every update, changed or not, and close its key's open rows at its start date.

    Rows have ``valid_from`` and ``valid_to``; open rows end at ``OPEN_END_DATE``. Expects one row
    per key and ``date_column``, and updates that are later than the history.
    """
    is_open = F.col("valid_to") == OPEN_END_DATE
    affected_df = history.filter(is_open).join(updates, key, "left_semi")
    later_rows = (
        Window.partitionBy(key)
        .orderBy(F.desc(date_column))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A null valid_from also closes a row, so wrap it in a struct to distinguish it from no successor.
    start = F.when(
        ~F.col("valid_from").eqNullSafe(OPEN_END_DATE), F.struct("valid_from")
    )
    next_start = F.last(start, ignorenulls=True).over(later_rows)
    valid_to = F.when(
        is_open & next_start.isNotNull(), next_start["valid_from"]
    ).otherwise(F.col("valid_to"))
    return updates.unionByName(affected_df).withColumn("valid_to", valid_to)


def scd2_merge(
    history: DataFrame, updates: DataFrame, key: str, surrogate_key: str
) -> DataFrame:
    """Open a version for each new or changed key, and close its previous version.

    Updates must be later than the history and have one row per key and ``effective_date``. All
    their other columns are tracked using null-safe comparison. Versions also have ``end_date``,
    ``is_current`` and the ``surrogate_key`` column.
    """
    tracked = F.struct(*updates.drop(key, "effective_date").columns)
    current_df = history.filter("is_current").join(updates, key, "left_semi")
    window = Window.partitionBy(key).orderBy("effective_date")
    versions = materialize(
        current_df.unionByName(updates, allowMissingColumns=True)
        .withColumn("_repeats", F.lag(tracked).over(window).eqNullSafe(tracked))
        .filter("NOT _repeats")
        .withColumn("end_date", F.lead("effective_date").over(window))
        .withColumn("is_current", F.col("end_date").isNull())
        .select(*history.columns)
    )
    is_new = F.col(surrogate_key).isNull()
    oldest_first = ["effective_date", key]
    new_versions = with_surrogate_keys(
        versions.filter(is_new), oldest_first, surrogate_key, history
    )
    return new_versions.unionByName(versions.filter(~is_new & ~F.col("is_current")))


def roll_back_history(history: DataFrame, cutoff_date: date) -> DataFrame:
    """Roll back an ``scd2_merge`` history by undoing updates on or after ``cutoff_date``."""
    cutoff = F.lit(cutoff_date.isoformat()).cast("date")
    end_date = F.when(F.col("end_date") < cutoff, F.col("end_date"))
    retained_df = history.filter(F.col("effective_date") < cutoff)
    return retained_df.withColumns(
        {"end_date": end_date, "is_current": end_date.isNull()}
    )


def was_current_on(as_of: Column) -> Column:
    """Return whether a row of an ``scd2_merge`` history was current on the ``as_of`` date."""
    return (F.col("effective_date") <= as_of) & (
        F.col("is_current") | (F.col("end_date") > as_of)
    )


def build_date_dimension(df: DataFrame, date_columns: Sequence[str]) -> DataFrame:
    """Build a date dimension spanning the earliest to the latest date in the given columns."""
    all_dates = F.array(*date_columns)
    date_range = F.sequence(
        F.min(F.array_min(all_dates)), F.max(F.array_max(all_dates))
    )
    date_column = "calendar_date"
    return (
        df.agg(date_range.alias("span"))
        .select(F.explode("span").alias(date_column))
        .select(
            date_key(date_column).alias("date_key"),
            date_column,
            F.year(date_column).alias("year"),
            F.month(date_column).alias("month"),
            F.day(date_column).alias("day"),
            F.quarter(date_column).alias("quarter"),
        )
    )
