"""Change data feed: row-level changes between two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.merge import NEW, STORED, new, stored

INSERT = "insert"
DELETE = "delete"
PREIMAGE = "update_preimage"
POSTIMAGE = "update_postimage"


def build_change_feed(
    joined_df: DataFrame, columns: Sequence[str], net_changes: bool = False
) -> DataFrame:
    """Convert ``join_target_and_source`` output to rows of ``change_type`` and the given columns.

    A row present on only one side is an insert or a delete. An update emits a preimage and a
    postimage. With ``net_changes``, updates that leave the values unchanged are dropped.
    """
    before, after = (F.struct(*map(side, columns)) for side in (stored, new))
    is_insert = F.col(STORED).isNull()
    is_delete = F.col(NEW).isNull()

    def build_change(change_type: str, row: Column) -> Column:
        return F.struct(F.lit(change_type).alias("change_type"), row.alias("_row"))

    changes = (
        F.when(is_insert, F.array(build_change(INSERT, after)))
        .when(is_delete, F.array(build_change(DELETE, before)))
        .otherwise(
            F.array(build_change(PREIMAGE, before), build_change(POSTIMAGE, after))
        )
    )
    changed_df = (
        joined_df.filter(is_insert | is_delete | (before != after))
        if net_changes
        else joined_df
    )
    return changed_df.select(F.inline(changes)).select("change_type", "_row.*")


def as_inserts_and_deletes(changes: DataFrame) -> DataFrame:
    """Convert changes to INSERT and DELETE rows; ``is_update`` flags both rows of an update."""
    change_type = F.col("change_type")
    return changes.withColumns(
        {
            "change_type": F.when(is_new_image(), "INSERT").otherwise("DELETE"),
            "is_update": change_type.isin(PREIMAGE, POSTIMAGE),
        }
    )


def is_new_image() -> Column:
    """Return whether a change row is an insert or an update postimage."""
    return F.col("change_type").isin(INSERT, POSTIMAGE)
