"""Vector validation, block layout and top-k tracking shared by exact and approximate search."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from millrace.llm.arrays import splitmix64, get_row_indices, concat_ranges, runs

# Rounding error allowed in matrix product scores, relative to the product of the two norms.
ROUNDING_TOLERANCE = 1e-9
PAIR_BATCH_SIZE = 1 << 14
SCORE_BATCH_SIZE = 1 << 20


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a non-empty, finite vector."""
    is_integer = isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
    vector = F.col(vector_column).cast("array<long>" if is_integer else "array<double>")
    vectors_df = df.select(
        F.col(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    return vectors_df.filter(F.col("id").isNotNull() & is_finite(F.col("vector")))


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-empty and has no null, infinite or NaN components."""
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert a vector column to a matrix, zero-padding or truncating rows to ``dimensions``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros(
        (len(vectors), max(dimensions, lengths.max(initial=0))), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep rows with the ``k + 1`` smallest ids per distinct vector. The rest cannot be top-k."""
    row_bytes = np.ascontiguousarray(vectors).view(
        f"V{vectors.itemsize * vectors.shape[1]}"
    )
    groups = np.unique(row_bytes.ravel(), return_inverse=True)[1]
    order = np.lexsort((ids, groups))
    id_ranks = np.cumsum(np.diff(ids[order], prepend=0) != 0)
    order = order[
        id_ranks - id_ranks[np.searchsorted(groups[order], groups[order])] <= k
    ]
    return ids[order], vectors[order]


def sample_by_hash(df: DataFrame, count: int, size: int) -> pa.Table:
    """Sample up to ``size`` of ``count`` rows by hash, prefiltering to limit data transfer."""
    unit_hash = F.pmod(F.xxhash64("id", "vector"), F.lit(1 << 52)) / (1 << 52)
    return (
        df.filter(unit_hash * count < 1.2 * size + 50)
        .orderBy(unit_hash)
        .limit(size)
        .toArrow()
    )


@dataclass(frozen=True)
class BlockLayout:
    """Maps each cell to ids of similarly sized blocks, based on its row count in ``rows``."""

    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def counted(cls, df: DataFrame, num_cells: int, rows_per_block: int) -> Self:
        """Build a layout from row counts per ``cell``. Cell ids must be below ``num_cells``."""
        row_counts = np.zeros(num_cells, np.int64)
        for cell, count in df.groupBy("cell").count().collect():
            row_counts[cell] = count
        return cls(row_counts, -(-row_counts // rows_per_block))

    def choose(self, cells: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Hash each key to a block in its cell, or return -1 if the cell is empty."""
        hashes = (splitmix64(keys.astype(np.uint64)) >> 1).astype(np.int64)
        block_ids = self._firsts()[cells] + hashes % np.maximum(self.counts[cells], 1)
        return np.where(self.counts[cells] > 0, block_ids, -1)

    def expand(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (indices into ``cells``, block ids) for all blocks of the given cells."""
        return get_row_indices(self.counts[cells]), concat_ranges(
            self._firsts()[cells], self.counts[cells]
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add a ``block`` column.

        Assignment uses nondeterministic row ids to spread even identical rows across blocks, so
        ``df`` must be materialized.
        """

        @F.arrow_udf("long")
        def choose_block(cells: pa.Array, keys: pa.Array) -> pa.Array:
            return pa.array(self.choose(cells.to_numpy(), keys.to_numpy()))

        keyed_df = df.withColumn("block", F.monotonically_increasing_id())
        return keyed_df.withColumn("block", choose_block("cell", "block"))

    def _firsts(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts


def probe_blocks(
    data: DataFrame,
    queries: DataFrame,
    make_searcher: Callable[
        [pa.Table], Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]
    ],
    schema: str,
) -> DataFrame:
    """Stream any number of queries against the data rows with the same ``block``.

    ``make_searcher`` takes one block's data rows and returns a function that processes a batch of
    queries. Each task buffers only one block of data at a time.
    """

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, data_batches, searcher = None, [], None
        for batch in batches:
            for rows in runs(
                2 * batch["block"].to_numpy() + batch["visits"].to_numpy()
            ):
                chunk = batch[rows]
                if chunk["block"][0].as_py() != block:
                    block = chunk["block"][0].as_py()
                    data_batches = []
                    searcher = None
                if not chunk["visits"][0].as_py():
                    data_batches.append(chunk)
                elif data_batches:
                    searcher = searcher or make_searcher(
                        pa.Table.from_batches(data_batches)
                    )
                    yield from searcher(chunk)

    combined_df = data.withColumn("visits", F.lit(0)).unionByName(
        queries.withColumn("visits", F.lit(1)), allowMissingColumns=True
    )
    sorted_df = combined_df.repartition("block").sortWithinPartitions("block", "visits")
    return sorted_df.mapInArrow(probe_partition, schema)


class TopKHits:
    """Tracks each query's top ``k`` hits and the score threshold (``floors``) for new candidates.

    The matrix product is only a prefilter. Remaining pairs are rescored in the vectors' original
    dtype, so integer scores are exact and identical vectors tie regardless of their position.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, thresholds=-np.inf
    ):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.floors = np.full(len(ids), thresholds, np.float64)
        self._real = vectors.astype(np.float64)
        self._norms = np.linalg.norm(self._real, axis=1)
        self._best = np.full((len(ids), k), -np.inf)
        self._hits = [
            (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, vectors.dtype))
        ]

    def offer(self, query_rows: slice, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Update the top k for a slice of queries. Candidates must be new to those queries."""
        candidates = vectors.astype(np.float64, copy=False)
        max_norm = np.sqrt(np.einsum("ij,ij->i", candidates, candidates).max())
        start, stop, _ = query_rows.indices(len(self.ids))
        step = max(1, SCORE_BATCH_SIZE // len(ids))
        for rows in (slice(i, min(i + step, stop)) for i in range(start, stop, step)):
            scores = self._real[rows] @ candidates.T
            tol = ROUNDING_TOLERANCE * max_norm * self._norms[rows]
            is_other = self.ids[rows, None] != ids
            scores[~is_other] = -np.inf
            lower_bounds = np.hstack([self._best[rows], scores - tol[:, None]])
            self._best[rows] = np.partition(lower_bounds, -self.k, axis=1)[:, -self.k :]
            self.floors[rows] = np.maximum(
                self.floors[rows], self._best[rows].min(axis=1)
            )
            query_idx, hit_idx = np.nonzero(
                is_other & (scores >= (self.floors[rows] - tol)[:, None])
            )
            query_idx += rows.start
            exact_scores = [
                np.einsum(
                    "ij,ij->i", self.vectors[query_idx[batch]], vectors[hit_idx[batch]]
                )
                for batch in np.array_split(
                    np.arange(len(hit_idx)), 1 + len(hit_idx) // PAIR_BATCH_SIZE
                )
            ]
            self._hits.append(
                self._first_k(query_idx, ids[hit_idx], np.concatenate(exact_scores))
            )

    def columns(self) -> dict[str, np.ndarray]:
        """Return the hits that may be in each query's final top k, as named columns."""
        rows, ids, scores = self._first_k(*map(np.concatenate, zip(*self._hits)))
        return {"query_id": self.ids[rows], "vec_id": ids, "score": scores}

    def _first_k(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple:
        order = np.lexsort((ids, -scores, rows))
        order = order[
            np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < self.k
        ]
        return rows[order], ids[order], scores[order]


def hit_schema(vectors: DataFrame) -> str:
    """Return the DDL schema for hits, where ``score`` has the vectors' element type."""
    element_type = vectors.schema["vector"].dataType.elementType
    return f"query_id long, vec_id long, score {element_type.simpleString()}"


def rank_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits. Each task applies the limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
