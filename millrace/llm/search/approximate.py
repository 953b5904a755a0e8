"""Approximate nearest neighbour search by inner product, using learned partitions.

A classifier trained on a bounded sample assigns each row to one partition and routes each query to
its most probable partitions, where all rows are scored exactly. The number of probes is calibrated
on held-out queries, whose true neighbours are found by brute force over the full dataset.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import to_list_array, row_sums
from millrace.llm.search.router import Router
from millrace.llm.search.vectors import (
    TopKHits,
    BlockLayout,
    as_matrix,
    hit_schema,
    rank_hits,
    sample_by_hash,
    filter_valid_vectors,
    probe_blocks,
    drop_excess_duplicates,
)
from millrace.session import materialize

BLOCK_COMPONENTS = 1 << 20
SAMPLE_ROWS_PER_PARTITION = 32


@dataclass(frozen=True)
class PartitionIndex:
    """Materialized rows and their partitions. ``recalls[n]`` is the recall at ``n + 1`` probes."""

    placed: DataFrame
    blocks: BlockLayout
    router: Router
    dimensions: int
    k: int
    recalls: np.ndarray

    def probes_for(self, recall: float) -> int:
        """Return the minimum number of probes per query that achieved the target recall."""
        return min(len(self.recalls), 1 + int(np.searchsorted(self.recalls, recall)))


def build_index(
    data: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    min_partitions: int = 64,
    max_sample: int = 16_000,
    num_validation_queries: int = 400,
    block_components: int = BLOCK_COMPONENTS,
) -> PartitionIndex:
    """Train on up to ``max_sample`` rows, index all rows and measure recall on held-out queries.

    The index targets one partition per block of rows, and at least ``min_partitions``, so probe
    cost does not grow with the data. The training sample size caps the number of partitions.

    Rows are skipped if the id or vector is null, or if the vector is empty, all zeros or has a null
    or non-finite component. Short vectors are zero-padded and other columns are ignored. Large
    partitions are split into blocks. An empty index returns no results.
    """
    data = _filter_nonzero_vectors(data, id_column, vector_column)
    count, dimensions = data.agg(
        F.count("*"), F.expr("coalesce(max(size(vector)), 1)")
    ).first()
    sampled_rows = sample_by_hash(data, count, max_sample + num_validation_queries)
    validation = sampled_rows.slice(
        0, min(num_validation_queries, len(sampled_rows) // 4)
    )
    training_vectors = sampled_rows["vector"].slice(len(validation), max_sample)
    sample = np.unique(as_matrix(training_vectors, dimensions), axis=0)
    rows_per_block = max(1, block_components // dimensions)
    target_partitions = max(min_partitions, count // rows_per_block)
    num_partitions = max(
        1, min(target_partitions, len(sample) // SAMPLE_ROWS_PER_PARTITION)
    )
    router = Router.fit(
        sample if len(sample) else np.ones((1, dimensions)), num_partitions
    )

    @F.arrow_udf("long")
    def predict_partition(vectors: pa.Array) -> pa.Array:
        return pa.array(router.logits(as_matrix(vectors, dimensions)).argmax(axis=1))

    assigned_df = materialize(data.withColumn("cell", predict_partition("vector")))
    blocks = BlockLayout.counted(assigned_df, num_partitions, rows_per_block)
    validation_queries = validation["id"].to_numpy(), as_matrix(
        validation["vector"], dimensions
    )
    recalls = _measure_recalls(assigned_df, router, *validation_queries, k)
    return PartitionIndex(assigned_df, blocks, router, dimensions, k, recalls)


def approximate_top_k(
    queries: DataFrame,
    index: PartitionIndex,
    recall: float = 0.96,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return approximate neighbours as ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

    Each query probes the number of partitions calibrated for ``recall``, or more if they hold too
    few rows to fill its top k. Ties are broken by the smaller id, and a query never matches its own
    id. Queries are filtered by the same rules as indexed rows. Duplicate candidates are retained,
    and queries with the same id share one result list.
    """
    router = index.router
    blocks = index.blocks
    dimensions = index.dimensions
    k = index.k
    num_probes = index.probes_for(recall)

    @F.arrow_udf("array<long>")
    def route(vectors: pa.Array) -> pa.Array:
        order = router.preferences(as_matrix(vectors, dimensions))
        rows_before = np.cumsum(blocks.rows[order], axis=1) - blocks.rows[order]
        is_probed = (np.arange(order.shape[1]) < num_probes) | (rows_before <= k)
        blocks_per_query = row_sums(
            blocks.counts[order[is_probed]], is_probed.sum(axis=1)
        )
        return to_list_array(blocks.expand(order[is_probed])[1], blocks_per_query)

    def make_reranker(block: pa.Table):
        rows = block["id"].to_numpy(), as_matrix(block["vector"], dimensions)
        ids, vectors = drop_excess_duplicates(*rows, k)

        def rerank(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            top_k = TopKHits(
                batch["id"].to_numpy(), as_matrix(batch["vector"], dimensions), k
            )
            top_k.offer(slice(None), ids, vectors)
            yield pa.record_batch(top_k.columns())

        return rerank

    queries = _filter_nonzero_vectors(queries, id_column, vector_column)
    routed_df = queries.withColumn(
        "block", F.explode(route.asNondeterministic()("vector"))
    )
    candidates_df = blocks.assign(index.placed).drop("cell")
    return rank_hits(
        probe_blocks(candidates_df, routed_df, make_reranker, hit_schema(queries)), k
    )


def _filter_nonzero_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    valid_df = filter_valid_vectors(df, id_column, vector_column)
    double_df = valid_df.withColumn("vector", F.col("vector").cast("array<double>"))
    return double_df.filter(F.exists("vector", lambda component: component != 0))


def _measure_recalls(
    df: DataFrame, router: Router, ids: np.ndarray, vectors: np.ndarray, k: int
) -> np.ndarray:
    """Compute recall@k on the validation queries for each number of probes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKHits(ids, vectors, k)
        for batch in batches:
            candidates = as_matrix(batch["vector"], vectors.shape[1])
            top_k.offer(
                slice(None),
                *drop_excess_duplicates(batch["id"].to_numpy(), candidates, k),
            )
        yield pa.record_batch(top_k.columns())

    # Safe to broadcast: the ground truth has at most k rows per validation query.
    truth_df = F.broadcast(rank_hits(df.mapInArrow(scan, hit_schema(df)), k))
    counts = (
        df.join(truth_df, F.col("id") == F.col("vec_id"))
        .groupBy("query_id", "cell")
        .count()
    )
    probe_ranks = dict(
        zip(ids.tolist(), np.argsort(router.preferences(vectors), axis=1))
    )
    hits_per_probe = np.zeros(router.output.shape[1])
    for query_id, cell, count in counts.collect():
        hits_per_probe[probe_ranks[query_id][cell]] += count
    return np.cumsum(hits_per_probe) / max(1, hits_per_probe.sum())
