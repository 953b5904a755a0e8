"""Deduplicate rows by key.

Each task deduplicates locally before the shuffle, so a hot key shuffles only one row per task.
Columns that are unused downstream are pruned from the scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.ranking import top_n_per_group


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Nulls sort lowest, and null keys are equal."""
    return top_n_per_group(df, keys, [F.desc(name) for name in order])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by ``order``. Nulls sort lowest, and null keys are equal."""
    return top_n_per_group(df, keys, [F.asc(name) for name in order])
