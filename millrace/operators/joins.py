"""Joins for cases where Spark doesn't handle skew or choose a good plan on its own.

Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
shuffle. Plain lookup joins qualify, so the jobs leave those to Spark. This module covers those that
don't: joins against an aggregate on the join key, and joins between bucketed tables.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.skew import HotKeys
from millrace.session import run_concurrently

BROADCAST_BYTES = 16 << 20


def broadcast_if_small(rows: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a broadcast hint if the stored rows fit in ``BROADCAST_BYTES``; otherwise joins shuffle."""
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(rows) if total_bytes <= BROADCAST_BYTES else rows


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a ``lookup_df`` with few rows per key (inner, left, semi or anti).

    Detecting hot keys costs one extra scan of the join keys; ``keys_from`` can supply a cheaper
    source of the same keys. Rows with hot keys are salted across tasks, and only their lookup rows
    are replicated for each salt. Falls back to a plain join if there are no hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied lookup rows")
    if any(rows.schema[key].dataType != lookup_df.schema[key].dataType for key in keys):
        raise TypeError(f"both sides need the same types for {', '.join(keys)}")
    hot_keys = HotKeys.sampled(rows if keys_from is None else keys_from, keys)
    if not hot_keys.pieces:
        return rows.join(lookup_df, list(keys), how)
    salted_df = hot_keys.scatter(rows, "_piece")
    replicated_df = hot_keys.replicate(lookup_df, "_piece")
    return salted_df.join(replicated_df, [*keys, "_piece"], how).drop("_piece")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may have hot keys on either or both sides.

    A key is salted on each side where it is hot, and replicated on the opposite side.
    """
    samplers = (partial(HotKeys.sampled, side, keys) for side in (left, right))
    hot_left, hot_right = run_concurrently(left.sparkSession, *samplers)
    left, right = hot_left.scatter(left, "_row"), hot_right.scatter(right, "_column")
    left, right = hot_right.replicate(left, "_column"), hot_left.replicate(
        right, "_row"
    )
    return left.join(right, [*keys, "_row", "_column"]).drop("_row", "_column")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns using null-safe equality, keeping the left key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def explode_memberships(
    df: DataFrame, array_column: str, element_column: str
) -> DataFrame:
    """Explode each row's array into one row per distinct non-null element.

    An equi-join on the result replaces an ``array_contains`` join, which compares all pairs.
    """
    exploded_df = df.withColumn(
        element_column, F.explode(F.array_distinct(array_column))
    )
    return exploded_df.filter(F.col(element_column).isNotNull()).drop(array_column)


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, date_column: str, valid_from: str
) -> DataFrame:
    """Join each row to its key's latest version that starts on or before ``date_column``.

    ``versions`` must have one row per key and ``valid_from`` date. Unmatched rows get nulls. The
    lookup runs over distinct dates, so each key's window is bounded by the number of calendar days.
    This also avoids the row explosion of a range join.
    """
    attributes = [name for name in versions.columns if name != key]
    starts = versions.select(
        key, F.col(valid_from).alias(date_column), F.struct(*attributes).alias("_held")
    )
    probes = rows.select(key, date_column).dropna().distinct()
    timeline = starts.dropna(subset=[key, date_column]).unionByName(
        probes, allowMissingColumns=True
    )
    window = Window.partitionBy(key).orderBy(date_column)
    forward_filled_df = timeline.select(
        key,
        date_column,
        F.col("_held").isNull().alias("_is_probe"),
        F.last("_held", ignorenulls=True).over(window).alias("_held"),
    )
    lookup_df = forward_filled_df.filter("_is_probe").select(
        key, date_column, "_held.*"
    )
    return salted_join(rows, lookup_df, [key, date_column], "left")
