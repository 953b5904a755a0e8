"""Running sums, row numbers, ranks and range sums over groups of any size.

Ordering is ascending with nulls first; use ``chunks.descending_sort_keys`` to sort a number in
descending order. If there are no large groups, each operator uses a single plain window. Otherwise
a summary with one row per chunk carries state between chunks. Its size doesn't depend on the data,
so it is broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from millrace.operators.chunks import (
    CHUNK_COLUMN,
    IS_CHUNKED_COLUMN,
    SortOrder,
    chunk_large_groups,
    sort_key,
)
from millrace.operators.joins import null_safe_join
from millrace.session import get_shuffle_partitions

# Width of a range-sum tile (bucket) in ranges, chosen so that a quarter of the rows are replicated.
RANGES_PER_TILE = 4
MAX_POINTS_PER_TILE = 5_000_000
TILE_COLUMN = "_tile"

WindowFrame = tuple[int | None, int | None]


def with_running_sums(
    df: DataFrame,
    groups: Sequence[str],
    order: SortOrder,
    sums: Mapping[str, Column],
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each expression in ``sums``.

    Group totals for ``totals`` are computed in the same shuffle. Nulls are treated as 0.
    """
    totals = totals or {}
    df = df.withColumns(
        {name: F.zeroifnull(value) for name, value in (sums | totals).items()}
    )

    def build_sums(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols)
        running_window = window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            n: F.sum(n).over(running_window if n in sums else window)
            for n in sums | totals
        }

    chunked = chunk_large_groups(df, groups, order)
    if chunked is None:
        return df.withColumns(build_sums(*groups))

    by_chunk = chunked.filter(IS_CHUNKED_COLUMN).groupBy(*groups, CHUNK_COLUMN)
    chunk_sums = by_chunk.agg(*(F.sum(name).alias(name) for name in sums | totals))
    group_window = Window.partitionBy(*groups)
    preceding_window = group_window.orderBy(CHUNK_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in sums),
        *(F.sum(name).over(group_window).alias(name) for name in totals),
    )
    return apply_carry(
        chunked.withColumns(build_sums(*groups, CHUNK_COLUMN)),
        chunk_sums.select(*groups, CHUNK_COLUMN, carry.alias("_carried")),
        {
            **{name: F.col(name) + F.zeroifnull(f"_carried.{name}") for name in sums},
            **{name: F.coalesce(f"_carried.{name}", name) for name in totals},
        },
    )


def with_window_sums(
    df: DataFrame,
    groups: Sequence[str],
    order: SortOrder,
    value: Column,
    frames: Mapping[str, WindowFrame],
) -> DataFrame:
    """Add the sum of ``value`` over each named frame, given as (rows preceding, rows following).

    A bound of None is unbounded. The order should have no ties, and nulls are treated as 0. Each
    frame's sum is the difference of two running sums, which are shuffled to the row positions that
    need them, so wide frames cost no more than narrow ones.
    """
    if any((bound or 0) < 0 for frame in frames.values() for bound in frame):
        raise ValueError("a frame counts its rows from the current one outwards")
    sums = {"_position": F.lit(1), "_sum": value}
    totals = {"_total": value}
    summed = with_running_sums(df, groups, order, sums, totals)
    start_offsets = {-before - 1 for before, _ in frames.values() if before is not None}
    offsets = sorted(
        {
            0,
            *start_offsets,
            *(after for _, after in frames.values() if after is not None),
        }
    )

    def value_at_offset(offset: int, name: str) -> Column:
        return F.first(
            F.when(F.col("_offset") == offset, F.col(name)), ignorenulls=True
        )

    def frame_sum(before: int | None, after: int | None) -> Column:
        end_sums = [] if after is None else [value_at_offset(after, "_sum")]
        preceding_sum = (
            0 if before is None else F.zeroifnull(value_at_offset(-before - 1, "_sum"))
        )
        return F.coalesce(*end_sums, value_at_offset(0, "_total")) - preceding_sum

    exploded = summed.withColumn("_offset", F.explode(F.lit(offsets)))
    per_position = exploded.groupBy(*groups, F.col("_position") - F.col("_offset")).agg(
        value_at_offset(0, "_position").alias("_own"),
        *(
            value_at_offset(0, name).alias(name)
            for name in df.columns
            if name not in groups
        ),
        *(frame_sum(*frame).alias(name) for name, frame in frames.items()),
    )
    return per_position.filter("_own IS NOT NULL").select(*df.columns, *frames)


def with_row_number(
    df: DataFrame, order: SortOrder, name: str = "position", groups: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, globally or per group. The order should have no ties."""
    return with_running_sums(df, groups, order, {name: F.lit(1)})


def with_ranks(
    df: DataFrame,
    groups: Sequence[str],
    order: SortOrder,
    tiebreaker: SortOrder,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``rank`` and ``dense_rank`` by ``order``, and ``row_number`` with ties broken.

    Group totals for ``totals`` are computed in the same shuffle, with nulls treated as 0.
    """
    totals = {name: F.zeroifnull(value) for name, value in (totals or {}).items()}
    df = df.withColumns(totals)

    def build_ranks(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols)
        return {
            "row_number": F.row_number()
            .over(window.orderBy(*order, *tiebreaker))
            .cast("bigint"),
            "rank": F.rank().over(window.orderBy(*order)).cast("bigint"),
            "dense_rank": F.dense_rank().over(window.orderBy(*order)).cast("bigint"),
            **{name: F.sum(name).over(window) for name in totals},
        }

    chunked = chunk_large_groups(df, groups, [*order, *tiebreaker])
    if chunked is None:
        return df.withColumns(build_ranks(*groups))

    row_offset = F.zeroifnull("_carried.rows")
    continued_tie_rank = F.when(F.col("rank") == 1, F.col("_carried.tie_rank"))
    return apply_carry(
        chunked.withColumns(build_ranks(*groups, CHUNK_COLUMN)),
        _compute_rank_offsets(
            chunked.filter(IS_CHUNKED_COLUMN), groups, order, list(totals)
        ),
        {
            "row_number": F.col("row_number") + row_offset,
            "rank": F.coalesce(continued_tie_rank, F.col("rank") + row_offset),
            "dense_rank": F.col("dense_rank") + F.zeroifnull("_carried.levels"),
            **{name: F.coalesce(f"_carried.{name}", name) for name in totals},
        },
    )


def range_bucket_start(position: Column, below: int, above: int) -> Column:
    """Return the start of the tile containing ``position`` for a range sum with these bounds."""
    return position - F.pmod(
        position, F.lit(_range_bucket_width(below, above)).cast("bigint")
    )


def with_range_sum(
    df: DataFrame,
    axis: str,
    value: Column,
    below: int,
    above: int,
    name: str = "range_sum",
    lower_in_tile: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the sum of ``value`` over the inclusive range ``[axis - below, axis + above]``.

    ``axis`` must be a unique, non-null integer column, which bounds the row count of any interval.
    It is bucketed into tiles, and rows within range of an adjacent tile are replicated to it.

    The same shuffle sums each expression in ``lower_in_tile`` over the rows of the same tile (see
    ``range_bucket_start``) that have a lower ``axis`` value. In that case the result keeps
    ``TILE_COLUMN``, by which it is partitioned.
    """
    if not isinstance(df.schema[axis].dataType, IntegralType):
        raise TypeError(f"a range sum needs an integer axis, which {axis} is not")
    if _range_bucket_width(below, above) > MAX_POINTS_PER_TILE:
        raise ValueError(
            f"a range of {below + above} holds too many values of {axis} for a task"
        )

    def tile_at_offset(offset: int) -> Column:
        return range_bucket_start(F.col(axis).cast("bigint") + offset, below, above)

    def sum_up_to(offset: int, column: Column | str = "_value") -> Column:
        tile_window = Window.partitionBy(TILE_COLUMN).orderBy(axis)
        return F.sum(column).over(
            tile_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    is_original = F.col(TILE_COLUMN) == tile_at_offset(0)
    prefix_sums = {
        alias: F.zeroifnull(sum_up_to(-1, F.when(is_original, column)))
        for alias, column in (lower_in_tile or {}).items()
    }
    target_tile = F.explode(
        F.array_distinct(F.array(tile_at_offset(-above), tile_at_offset(below)))
    )
    # Fix the count: AQE coalesces partitions by compressed size, leaving a task far more to sort.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    summed = (
        df.withColumn(TILE_COLUMN, target_tile)
        .repartition(num_partitions, TILE_COLUMN)
        .sortWithinPartitions(TILE_COLUMN, axis)
        # Compute the values after the shuffle and sort to keep rows narrow during both.
        .withColumn("_value", F.zeroifnull(value))
        # Spark recomputes a sliding frame for every row; two expanding frames need only one pass.
        .withColumns(
            {
                name: sum_up_to(above) - F.zeroifnull(sum_up_to(-below - 1)),
                **prefix_sums,
            }
        )
        .filter(is_original)
        .drop("_value")
    )
    return summed if prefix_sums else summed.drop(TILE_COLUMN)


def _range_bucket_width(below: int, above: int) -> int:
    return RANGES_PER_TILE * (below + 1 + above)


def _compute_rank_offsets(
    large_groups: DataFrame,
    groups: Sequence[str],
    order: SortOrder,
    total_cols: list[str],
) -> DataFrame:
    """Return each chunk's row and dense-rank offsets, any continued tie's rank and group totals."""
    sum_exprs = [F.sum(name).alias(name) for name in total_cols]
    by_sort_key = large_groups.groupBy(
        *groups, CHUNK_COLUMN, sort_key(order).alias("_level")
    )
    per_chunk = (
        by_sort_key.agg(F.count("*").alias("_rows"), *sum_exprs)
        .groupBy(*groups, CHUNK_COLUMN)
        .agg(
            F.sum("_rows").alias("_rows"),
            F.count("*").alias("_levels"),
            F.min("_level").alias("_first"),
            F.max("_level").alias("_last"),
            F.max_by("_rows", "_level").alias("_last_rows"),
            *sum_exprs,
        )
    )
    group_window = Window.partitionBy(*groups)
    chunk_window = group_window.orderBy(CHUNK_COLUMN)
    continues_tie = F.lag("_last").over(chunk_window).eqNullSafe(F.col("_first"))
    per_chunk = per_chunk.withColumns(
        {"_resumes": continues_tie, "_rows_through": F.sum("_rows").over(chunk_window)}
    )
    new_key_count = F.col("_levels") - F.col("_resumes").cast("int")
    last_rank = F.when(
        new_key_count > 0, F.col("_rows_through") - F.col("_last_rows") + 1
    )
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    carry = F.struct(
        (F.col("_rows_through") - F.col("_rows")).alias("rows"),
        (F.sum(new_key_count).over(chunk_window) - F.col("_levels")).alias("levels"),
        F.when(F.col("_resumes"), F.max(last_rank).over(preceding_window)).alias(
            "tie_rank"
        ),
        *(F.sum(name).over(group_window).alias(name) for name in total_cols),
    )
    return per_chunk.select(*groups, CHUNK_COLUMN, carry.alias("_carried"))


def apply_carry(
    chunked: DataFrame, carry: DataFrame, whole: Mapping[str, Column]
) -> DataFrame:
    """Convert per-chunk results to group-level results using the expressions in ``whole``.

    The expressions may reference the ``_carried`` column of ``carry``.
    """
    joined = null_safe_join(
        chunked, F.broadcast(carry), carry.drop("_carried").columns, "left"
    )
    return joined.withColumns(dict(whole)).drop(
        CHUNK_COLUMN, IS_CHUNKED_COLUMN, "_carried"
    )
