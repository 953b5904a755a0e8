"""Running aggregates, trailing sums and lag/lead values over each group's time series."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.times import epoch_micros
from millrace.operators.chunks import (
    CHUNK_COLUMN,
    IS_CHUNKED_COLUMN,
    chunk_large_groups,
)
from millrace.operators.windows import apply_carry, with_running_sums

METRIC_COLUMNS = [
    "running_sum",
    "running_min",
    "running_max",
    "trailing_sum",
    "group_sum",
]
LAG_LEAD_COLUMNS = ["previous", "next"]

_RUNNING_AGGREGATES = {"running_sum": F.sum, "running_min": F.min, "running_max": F.max}


def with_timeline_metrics(
    rows: DataFrame,
    group_col: str,
    time_col: str,
    tiebreaker: str,
    value: str,
    lookback: timedelta,
) -> DataFrame:
    """Add ``METRIC_COLUMNS`` and ``LAG_LEAD_COLUMNS`` for ``value`` within each group.

    Inputs must be non-null. Running aggregates cover all rows up to and including the current
    ``time_col`` value, and ``trailing_sum`` covers those at most ``lookback`` earlier. Lag and lead
    are ordered by ``time_col`` and then ``tiebreaker``, which must be unique.

    Small groups use a single window. Large groups use one window per chunk and carry one summary
    row per chunk, regardless of how many distinct timestamps the chunk contains.
    """
    output_cols = [*rows.columns, *METRIC_COLUMNS, *LAG_LEAD_COLUMNS]
    lookback_micros = lookback // timedelta.resolution
    order = ["_micros", tiebreaker]
    timestamped = rows.withColumn(
        "_micros", epoch_micros(F.col(time_col).cast("timestamp_ntz"))
    )

    def compute_unchunked(df: DataFrame) -> DataFrame:
        time_window = Window.partitionBy(group_col).orderBy("_micros")
        expired_window = time_window.rangeBetween(
            Window.unboundedPreceding, -lookback_micros - 1
        )
        group_window = time_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        metrics = _build_window_metrics([group_col], tiebreaker, value)
        # Spark recomputes a sliding frame for every row; two expanding frames need only one pass.
        expired_sum = F.coalesce(F.sum(value).over(expired_window), F.lit(0))
        metrics["trailing_sum"] = metrics["running_sum"] - expired_sum
        metrics["group_sum"] = F.sum(value).over(group_window)
        return df.withColumns(metrics).select(*output_cols)

    chunked = chunk_large_groups(timestamped, [group_col], order)
    if chunked is None:
        return compute_unchunked(timestamped)

    large_groups = chunked.filter(IS_CHUNKED_COLUMN)
    combined = apply_carry(
        large_groups.withColumns(
            _build_window_metrics([group_col, CHUNK_COLUMN], tiebreaker, value)
        ),
        _compute_chunk_carry(large_groups, group_col, tiebreaker, value),
        _combine_chunk_metrics(),
    )
    joined = combined.join(
        _too_old(large_groups, group_col, tiebreaker, value, lookback_micros),
        [group_col, tiebreaker],
    )
    large_metrics = joined.withColumn(
        "trailing_sum", F.col("running_sum") - F.col("_too_old")
    )
    return compute_unchunked(chunked.filter(~F.col(IS_CHUNKED_COLUMN))).union(
        large_metrics.select(*output_cols)
    )


def _build_window_metrics(
    partition_cols: list[str], tiebreaker: str, value: str
) -> dict[str, Column]:
    time_window = Window.partitionBy(*partition_cols).orderBy("_micros")
    row_window = Window.partitionBy(*partition_cols).orderBy("_micros", tiebreaker)
    return {
        "previous": F.lag(value).over(row_window),
        "next": F.lead(value).over(row_window),
        **{
            name: agg(value).over(time_window)
            for name, agg in _RUNNING_AGGREGATES.items()
        },
    }


def _compute_chunk_carry(
    large_groups: DataFrame, group_col: str, tiebreaker: str, value: str
) -> DataFrame:
    """For each chunk, aggregate all preceding chunks and any later rows at its last timestamp."""
    per_timestamp = large_groups.groupBy(group_col, CHUNK_COLUMN, "_micros").agg(
        *(agg(value).alias(name) for name, agg in _RUNNING_AGGREGATES.items()),
        F.min_by(value, tiebreaker).alias("_first"),
        F.max_by(value, tiebreaker).alias("_last"),
    )
    per_chunk = per_timestamp.groupBy(group_col, CHUNK_COLUMN).agg(
        *(agg(name).alias(name) for name, agg in _RUNNING_AGGREGATES.items()),
        *(
            F.min_by(name, "_micros").alias(f"opening_{name}")
            for name in _RUNNING_AGGREGATES
        ),
        F.min_by("_first", "_micros").alias("_first"),
        F.max_by("_last", "_micros").alias("_last"),
        F.min("_micros").alias("_start"),
        F.max("_micros").alias("_end"),
    )
    chunk_window = Window.partitionBy(group_col).orderBy(CHUNK_COLUMN)
    preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    same_start_window = Window.partitionBy(group_col, "_start").orderBy(
        F.desc(CHUNK_COLUMN)
    )
    opening_aggs = {
        f"opening_{n}": f(f"opening_{n}").over(same_start_window)
        for n, f in _RUNNING_AGGREGATES.items()
    }
    tie_spans_chunks = F.lead("_start").over(chunk_window) == F.col("_end")
    carry = F.struct(
        *(
            agg(name).over(preceding_window).alias(name)
            for name, agg in _RUNNING_AGGREGATES.items()
        ),
        *(
            F.when(tie_spans_chunks, F.lead(name).over(chunk_window)).alias(name)
            for name in opening_aggs
        ),
        F.lag("_last").over(chunk_window).alias("previous"),
        F.lead("_first").over(chunk_window).alias("next"),
        F.sum("running_sum").over(Window.partitionBy(group_col)).alias("group_sum"),
        "_end",
    )
    return per_chunk.withColumns(opening_aggs).select(
        group_col, CHUNK_COLUMN, carry.alias("_carried")
    )


def _combine_chunk_metrics() -> dict[str, Column]:
    def get_partials(name: str) -> list[Column]:
        tied = F.when(
            F.col("_micros") == F.col("_carried._end"),
            F.col(f"_carried.opening_{name}"),
        )
        return [F.col(name), F.col(f"_carried.{name}"), tied]

    return {
        "running_sum": sum(map(F.zeroifnull, get_partials("running_sum"))),
        "running_min": F.least(*get_partials("running_min")),
        "running_max": F.greatest(*get_partials("running_max")),
        "group_sum": F.col("_carried.group_sum"),
        **{name: F.coalesce(name, f"_carried.{name}") for name in LAG_LEAD_COLUMNS},
    }


def _too_old(
    large_groups: DataFrame, group_col: str, tiebreaker: str, value: str, reach: int
) -> DataFrame:
    """For each row, sum its group's values from more than ``reach`` microseconds earlier."""
    # Duplicate each row as a zero-valued probe that sorts just before its lookback window.
    is_real = F.col("_is_real")
    copy_flag = F.explode(F.lit([0, 1]))
    with_probes = large_groups.select(
        group_col, tiebreaker, value, "_micros", copy_flag.alias("_is_real")
    )
    order = [
        F.col("_micros") - (1 - is_real).cast("long") * reach,
        "_is_real",
        tiebreaker,
    ]
    summed = with_running_sums(
        with_probes, [group_col], order, {"_too_old": F.col(value) * is_real}
    )
    return summed.filter(is_real == 0).select(group_col, tiebreaker, "_too_old")
