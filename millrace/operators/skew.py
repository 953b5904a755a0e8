"""Hot key detection and salting for skewed data."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.sql_text import quote_name
from millrace.session import get_shuffle_partitions

SAMPLED_SHARE = 0.01

# Hot key threshold and target salt bucket size, as fractions of an average shuffle partition.
HOT_SIZE = 1 / 2
PIECE_SIZE = 1 / 8


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the ``keys`` columns. ``pieces`` maps each one's hash to its salt bucket count.

    Bucket counts are proportional to a key's share of the rows, so their total depends on the
    number of shuffle partitions, not the data size. They affect only partitioning, never results.
    """

    keys: Sequence[str]
    pieces: Mapping[int, int]

    @classmethod
    def sampled(cls, rows: DataFrame, keys: Sequence[str]) -> Self:
        """Detect hot keys from a sample of the rows, using one scan of the key columns."""
        sample_df = rows.sample(SAMPLED_SHARE, seed=0)
        return cls.counted(sample_df.withColumn("count", F.lit(1)), keys)

    @classmethod
    def counted(
        cls, counts: DataFrame, keys: Sequence[str], *, unique: bool = False
    ) -> Self:
        """Detect hot keys from precomputed per-key row counts in the ``count`` column.

        If the keys are ``unique``, the per-key aggregation and its shuffle are skipped.
        """
        key_hash = F.xxhash64(*keys).alias("hash")
        if unique:
            totals = counts.select(key_hash, F.col("count").alias("rows"))
        else:
            totals = counts.groupBy(key_hash).agg(F.sum("count").alias("rows"))
        partition_size = totals.agg(F.sum("rows")).scalar() / get_shuffle_partitions(
            counts.sparkSession
        )
        # The threshold alone limits the result to two keys per shuffle partition.
        hot_df = totals.filter(
            F.col("rows") > F.greatest(F.lit(1), HOT_SIZE * partition_size)
        )
        salt_counts = dict(
            hot_df.select(
                "hash", F.ceil(F.col("rows") / partition_size / PIECE_SIZE)
            ).collect()
        )
        return cls(keys, salt_counts)

    def is_hot(self) -> Column:
        """Return whether a row has a hot key. Null keys can also be hot."""
        return self._is_among(self.pieces)

    def piece(self, noise: Column) -> Column:
        """Map the hash ``noise`` to one of the salt values of the row's key."""
        return F.pmod(noise, self._piece_count()).cast("int")

    def scatter(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a salt column that is stable across retries and can spread even duplicate rows."""
        return rows.withColumn(
            name, self.piece(F.xxhash64(F.spark_partition_id(), *rows.columns))
        )

    def replicate(self, rows: DataFrame, name: str) -> DataFrame:
        """Replicate each row for every salt value of its key, so it joins each salted row once."""
        return rows.withColumn(
            name, F.explode(F.sequence(F.lit(0), self._piece_count() - 1))
        )

    def _piece_count(self) -> Column:
        # Spark scans a map literal linearly, but evaluates an IN list as a hash set lookup.
        hashes_by_count = groupby(
            sorted(self.pieces, key=self.pieces.get, reverse=True), self.pieces.get
        )
        counts = [
            F.when(self._is_among(hashes), count) for count, hashes in hashes_by_count
        ]
        return (
            F.when(self.is_hot(), F.coalesce(*counts)).otherwise(1)
            if counts
            else F.lit(1)
        )

    def _is_among(self, hashes: Iterable[int]) -> Column:
        in_list = ", ".join(f"{n}L" for n in hashes)
        keys = ", ".join(map(quote_name, self.keys))
        return F.expr(f"xxhash64({keys}) IN ({in_list})" if in_list else "false")
