"""Ordered string aggregation per group, preserving duplicates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.chunks import (
    CHUNK_COLUMN,
    SortOrder,
    chunk_large_groups,
    sort_key,
)


def concat_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order: SortOrder,
    value_column: str,
    separator: str,
) -> DataFrame:
    """Concatenate each group's non-null values into ``text``, with its row count in ``rows``.

    ``text`` is null if all values are null. Large groups are sorted and concatenated per chunk
    first, so the final task only combines partial results.
    """

    def concat_sorted(
        parts_df: DataFrame, keys: Sequence[str], order_key: Column
    ) -> DataFrame:
        entry = F.when(F.col("text").isNotNull(), F.struct(order_key, "text"))
        texts = F.sort_array(F.collect_list(entry))["text"]
        text = F.when(F.count("text") > 0, F.concat_ws(separator, texts))
        return parts_df.groupBy(*keys).agg(
            F.sum("rows").alias("rows"), text.alias("text")
        )

    parts_df = df.withColumns({"rows": F.lit(1), "text": F.col(value_column)})
    chunked_df = chunk_large_groups(parts_df, group_keys, order)
    if chunked_df is None:
        return concat_sorted(parts_df, group_keys, sort_key(order))
    return concat_sorted(
        concat_sorted(chunked_df, [*group_keys, CHUNK_COLUMN], sort_key(order)),
        group_keys,
        F.col(CHUNK_COLUMN),
    )
