"""Cutting the large groups of a window into ordered chunks of about equal size.

A window puts each group into one task, and a window without groups puts everything into one. The
window operators therefore work on ``(group, chunk)`` and carry a summary from chunk to chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.functions.times import ISO_TIMESTAMP_OPTIONS
from millrace.session import get_shuffle_partitions

CHUNK_COLUMN = "_chunk"
IS_CHUNKED_COLUMN = "_is_cut"

CHUNKS_PER_PARTITION = 4
MAX_CHUNKS = 16_000
SAMPLES_PER_CHUNK = 20

SortOrder = Sequence[Column | str]


def descending_sort_keys(number: Column) -> list[Column]:
    """Ascending sort keys that order a number from greatest to least, null last."""
    return [number.isNull(), F.lit(0).cast("bigint") - number]


def sort_key(columns: SortOrder) -> Column:
    """A struct that compares like the columns in turn, ascending and null first."""
    members = (
        F.col(column) if isinstance(column, str) else column for column in columns
    )
    return F.struct(*(member.alias(f"k{i}") for i, member in enumerate(members)))


def chunk_large_groups(
    rows: DataFrame, groups: Sequence[str], order: SortOrder
) -> DataFrame | None:
    """The rows with ``IS_CUT`` and ``CHUNK``, or None if every group is small enough for a task.

    ``IS_CUT`` marks the rows of large groups. Within one, ``CHUNK`` never falls along ``order``;
    in all others it is 0. The number of chunks follows from the number of shuffle partitions and
    not from the data, which bounds what has to be carried between them.

    Boundaries come from a sample and are then fixed in the plan, so a task that is run again puts
    each row into the same chunk. Sampling reads the rows twice more.
    """
    group = F.xxhash64(F.lit(0), *groups)
    key = sort_key([group, *order])
    keys = rows.select(key.alias("key"))
    large = _sample_boundaries(keys)
    if not large:
        return None

    listed = f"[{','.join(found.boundaries for found in large)}]"
    per_group = F.from_json(
        F.lit(listed), ArrayType(ArrayType(keys.schema[0].dataType))
    )
    is_cut = group.isin([found.group for found in large])
    keyed = rows.withColumns({IS_CHUNKED_COLUMN: is_cut, "_key": F.when(is_cut, key)})
    return _with_chunk(
        keyed, F.flatten(per_group), sum(found.cuts for found in large)
    ).drop("_key")


def _sample_boundaries(keys: DataFrame) -> list[Row]:
    """Each large ``group`` in order, with its number of ``cuts`` and their keys as JSON."""
    chunks = min(
        MAX_CHUNKS, CHUNKS_PER_PARTITION * get_shuffle_partitions(keys.sparkSession)
    )
    sample = keys.sample(
        min(1.0, SAMPLES_PER_CHUNK * chunks / max(1, keys.count())), seed=0
    )
    in_order = F.sort_array(F.collect_list("key"))
    spaced = F.filter(in_order, lambda _, index: (index + 1) % SAMPLES_PER_CHUNK == 0)
    per_group = sample.groupBy(F.col("key.k0").alias("group")).agg(
        F.size(spaced).alias("cuts"),
        F.to_json(spaced, ISO_TIMESTAMP_OPTIONS).alias("boundaries"),
    )
    return sorted(per_group.filter("cuts > 0").collect())


def _with_chunk(keyed: DataFrame, boundaries: Column, length: int) -> DataFrame:
    """Add ``CHUNK``: how many of the sorted boundaries are at or below ``_key``, by binary search.

    Each step explodes a one-element array, which gives it a generated method of its own. As a
    single expression the search grows too long for the JVM to compile.
    """
    keyed = keyed.withColumn(CHUNK_COLUMN, F.lit(0))
    chunk = F.col(CHUNK_COLUMN)
    for step in (1 << bit for bit in reversed(range(length.bit_length()))):
        is_passed = F.get(boundaries, chunk.bitwiseOR(step - 1)) <= F.col("_key")
        advanced = F.when(is_passed, chunk.bitwiseOR(step)).otherwise(chunk)
        keyed = keyed.withColumn(CHUNK_COLUMN, F.explode(F.array(advanced)))
    return keyed
