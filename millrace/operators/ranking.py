"""Top-N rows, overall or per group. Each task drops non-qualifying rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import null_safe_join
from millrace.session import materialize, get_shuffle_partitions


def top_n_rows(
    df: DataFrame, order: Sequence[Column], n: int, rank_column: str = "position"
) -> DataFrame:
    """Return the first ``n`` rows in the given order, numbered from 1."""
    top_df = df.orderBy(*order).limit(n)
    return top_df.withColumn(rank_column, F.row_number().over(Window.orderBy(*order)))


def top_dense_ranks(
    df: DataFrame, value_column: str, n: int, rank_column: str = "rank"
) -> DataFrame:
    """Return all rows with one of the ``n`` largest values (nulls last), and their dense rank.

    Only the ``n`` distinct values are ranked and broadcast, regardless of how many rows tie.
    """
    ranks = top_n_rows(
        df.select(value_column).distinct(),
        [F.desc_nulls_last(value_column)],
        n,
        rank_column,
    )
    return null_safe_join(df, F.broadcast(ranks), [value_column])


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[Column], n: int = 1
) -> DataFrame:
    """Return each group's first ``n`` rows. Spark plans a group limit before and after the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def max_rows_per_group(
    df: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return all rows that tie for their group's maximum ``value_column``, with nulls ranked last.

    Groups are salted before ranking, so even a large number of ties is spread across tasks.
    """
    salt = F.pmod(F.xxhash64(*df.columns), get_shuffle_partitions(df.sparkSession))
    rank = F.rank().over(
        Window.partitionBy(*group_keys, salt).orderBy(F.desc(value_column))
    )
    candidates = materialize(
        df.withColumn("_place", rank).filter("_place = 1").drop("_place")
    )
    max_values = candidates.groupBy(*group_keys).agg(
        F.max(value_column).alias(value_column)
    )
    return null_safe_join(
        candidates, max_values, [*group_keys, value_column], "left_semi"
    )
