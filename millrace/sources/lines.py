"""Line numbering for text files, including files split across multiple tasks.

Each task reads its file blocks sequentially. Line indexes are derived from per-block line counts,
so only those counts are sorted, not the lines themselves.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import broadcast_if_small
from millrace.operators.windows import with_running_sums
from millrace.session import materialize

_BLOCK_KEYS = ["file_path", "block_start"]

# The lower 33 bits of monotonically_increasing_id() hold the row number within a partition.
_ROW_MASK = (1 << 33) - 1


def select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    """Select ``body``, ``file_path`` and ``block_start`` from the text reader's output."""
    return text_df.selectExpr(
        "value AS body",
        "_metadata.file_path",
        "_metadata.file_block_start AS block_start",
    )


def with_line_index(lines: DataFrame, across_files: bool = False) -> DataFrame:
    """Add a zero-based, per-file ``line_index`` to the output of ``select_lines_with_metadata``.

    If ``across_files`` is set, also add ``serial``, a global index over all files in path order.
    The input must not be shuffled, and may be filtered only by dropping entire files.
    """
    numbered_df = lines.withColumn(
        "_row", F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)
    )
    blocks = numbered_df.groupBy(*_BLOCK_KEYS).agg(
        F.count("*").alias("_lines"), (F.max("_row") + 1).alias("_end")
    )
    window = Window.partitionBy("file_path").orderBy("block_start")
    blocks = blocks.withColumn("line_index", F.sum("_lines").over(window))
    columns = ["line_index"]
    if across_files:
        blocks = with_running_sums(
            materialize(blocks), [], _BLOCK_KEYS, {"serial": F.col("_lines")}
        )
        columns.append("serial")
    end_offsets = broadcast_if_small(
        materialize(blocks), F.octet_length("file_path") + 40
    )
    index_exprs = {
        name: F.col(name) - F.col("_end") + F.col("_row") for name in columns
    }
    return (
        numbered_df.join(end_offsets, _BLOCK_KEYS)
        .withColumns(index_exprs)
        .drop("_row", "_lines", "_end")
    )
