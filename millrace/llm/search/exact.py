"""Exact top-k search by inner product, with cover trees over both the queries and the data.

Both trees share a top level of cells, whose centres are selected from a sample. Each block within a
cell is a separate tree, built in one task and stored as one row. A query tree is first searched
against a data tree in the same cell. The resulting k-th scores prune whole cells by their covering
radii, so the query tree is then shuffled only to the remaining blocks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.llm.arrays import to_list_array
from millrace.llm.frames import with_struct_fields
from millrace.llm.search.cover_tree import (
    Ball,
    CoverTree,
    dual_tree_search,
    farthest_first_traversal,
)
from millrace.llm.search.vectors import (
    SCORE_BATCH_SIZE,
    BlockLayout,
    as_matrix,
    hit_schema,
    rank_hits,
    sample_by_hash,
    filter_valid_vectors,
    probe_blocks,
    drop_excess_duplicates,
)
from millrace.session import materialize, create_empty_df

BLOCK_COMPONENTS = 1 << 20
QUERY_BLOCK_DIVISOR = 8
DATA_LEAF, QUERY_LEAF = 256, 256
MAX_CELLS, SAMPLE_PER_CELL = 1024, 16


def exact_top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Scores are 64-bit integers if both inputs have integer components, and doubles otherwise. Ties
    are broken by the smaller id, and a query never matches its own id. Rows are skipped if the id
    or vector is null, or if the vector is empty or has a null or non-finite component. Short
    vectors are zero-padded. Duplicate candidates are retained, and queries with the same id share
    one result list. Other columns are ignored. The result is empty if either input is empty.
    """
    queries, data = (
        filter_valid_vectors(df, id_column, vector_column) for df in (queries, data)
    )
    if hit_schema(queries) != hit_schema(data):
        double_vector = F.col("vector").cast("array<double>")
        queries, data = (
            df.withColumn("vector", double_vector) for df in (queries, data)
        )
    count, dimensions = data.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return rank_hits(
            create_empty_df(data.sparkSession, StructType.fromDDL(hit_schema(data))), k
        )

    rows_per_block = max(QUERY_BLOCK_DIVISOR, block_components // dimensions)
    centres = _select_centres(
        data, count, min(MAX_CELLS, -(-count // rows_per_block)), dimensions
    )
    assigned_df = _assign_cells(data, centres)
    cell_balls = _compute_bounding_balls(assigned_df, centres)
    data_trees, blocks = _build_trees(
        assigned_df, centres.shape, rows_per_block, DATA_LEAF, k
    )
    queries_per_block = rows_per_block // QUERY_BLOCK_DIVISOR
    query_trees, _ = _build_trees(
        _assign_cells(queries, centres), centres.shape, queries_per_block, QUERY_LEAF
    )

    @F.arrow_udf("long")
    def choose_first_block(cell_ids: pa.Array, group_ids: pa.Array) -> pa.Array:
        return pa.array(blocks.choose(cell_ids.to_numpy(), group_ids.to_numpy()))

    @F.arrow_udf("array<long>")
    def find_candidate_blocks(trees: pa.Array, thresholds: pa.Array) -> pa.Array:
        block_ids = []
        for tree, threshold in zip(
            map(CoverTree.from_value, trees), thresholds.fill_null(-np.inf)
        ):
            is_candidate = tree.ball(0).best_scores(cell_balls) >= threshold.as_py()
            block_ids.append(blocks.expand(np.flatnonzero(is_candidate))[1])
        return pa.array(block_ids, pa.list_(pa.int64()))

    groups = query_trees.select(
        "tree",
        F.col("block").alias("group"),
        choose_first_block("cell", "block").alias("block"),
    )
    first_pass_df = materialize(_search_trees(data_trees, groups, k, hit_schema(data)))
    other_blocks = F.array_remove(
        find_candidate_blocks("tree", F.array_min("floors")), F.col("block")
    )
    probes_df = groups.join(first_pass_df.drop("hits"), "group", "left")
    second_pass_df = _search_trees(
        data_trees,
        probes_df.withColumn("block", F.explode(other_blocks)),
        k,
        hit_schema(data),
    )
    return rank_hits(first_pass_df.union(second_pass_df).select(F.inline("hits")), k)


def _select_centres(
    data: DataFrame, count: int, num_cells: int, dimensions: int
) -> np.ndarray:
    """Select well-separated centres from a sample. They affect partitioning, but not results."""
    vectors = as_matrix(
        sample_by_hash(data, count, num_cells * SAMPLE_PER_CELL)["vector"], dimensions
    )
    sample = vectors.astype(np.float64) if len(vectors) else np.zeros((1, dimensions))
    return sample[
        [
            0,
            *farthest_first_traversal(sample - sample[0], reach=0, most=num_cells - 1)[
                0
            ],
        ]
    ]


def _assign_cells(df: DataFrame, centres: np.ndarray) -> DataFrame:
    """Materialize rows with their nearest ``cell``, distance to centre (``gap``) and ``norm``."""
    half_sq_norms = np.square(centres).sum(axis=1) / 2

    @F.arrow_udf("cell long, gap double, norm double")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        points = as_matrix(vectors, centres.shape[1]).astype(np.float64)
        batches = np.array_split(
            points, 1 + len(points) * len(centres) // SCORE_BATCH_SIZE
        )
        nearest = np.concatenate(
            [(batch @ centres.T - half_sq_norms).argmax(axis=1) for batch in batches]
        )
        norms = (
            np.linalg.norm(rows, axis=1) for rows in (points - centres[nearest], points)
        )
        return pa.StructArray.from_arrays([nearest, *norms], ["cell", "gap", "norm"])

    return materialize(
        with_struct_fields(df, assign_cell("vector"), ["cell", "gap", "norm"])
    )


def _compute_bounding_balls(df: DataFrame, centres: np.ndarray) -> Ball:
    radii, max_norms = np.zeros((2, len(centres)))
    for cell, radius, norm in (
        df.groupBy("cell").agg(F.max("gap"), F.max("norm")).collect()
    ):
        radii[cell], max_norms[cell] = radius, norm
    return Ball(centres, radii, max_norms)


def _build_trees(
    df: DataFrame,
    shape: tuple[int, int],
    rows_per_block: int,
    leaf_size: int,
    k: int | None = None,
) -> tuple[DataFrame, BlockLayout]:
    """Materialize a ``tree`` per ``block``. Given ``k``, drop duplicates that cannot be top-k."""
    num_cells, dimensions = shape

    def build_tree(block: pa.Table) -> pa.Table:
        rows = block["id"].to_numpy(), as_matrix(block["vector"], dimensions)
        tree = CoverTree.build(
            *(drop_excess_duplicates(*rows, k) if k else rows), leaf_size
        )
        return (
            block.select(["cell", "block"])
            .slice(0, 1)
            .append_column("tree", tree.as_column())
        )

    blocks = BlockLayout.counted(df, num_cells, rows_per_block)
    tree_type = CoverTree.sql_type(
        df.schema["vector"].dataType.elementType.simpleString()
    )
    grouped = blocks.assign(df.drop("gap", "norm")).groupBy("block")
    trees = grouped.applyInArrow(build_tree, f"cell long, block long, tree {tree_type}")
    return materialize(trees), blocks


def _search_trees(
    data_trees: DataFrame, groups: DataFrame, k: int, hit_ddl: str
) -> DataFrame:
    """Search each query ``group`` against its ``block``'s tree. Return ``floors`` and ``hits``."""
    has_thresholds = "floors" in groups.columns

    def make_searcher(block: pa.Table):
        data = CoverTree.from_value(block["tree"][0])

        def search_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for row in batch.to_struct_array():
                thresholds = (
                    row["floors"].values.to_numpy() if has_thresholds else -np.inf
                )
                top_k = dual_tree_search(
                    CoverTree.from_value(row["tree"]), data, k, thresholds
                )
                hits = pa.record_batch(top_k.columns()).to_struct_array()
                arrays = (
                    to_list_array(values, [len(values)])
                    for values in (top_k.floors, hits)
                )
                yield pa.record_batch(
                    [[row["group"]], *arrays], ["group", "floors", "hits"]
                )

        return search_batch

    schema = f"group long, floors array<double>, hits array<struct<{hit_ddl}>>"
    return probe_blocks(data_trees, groups, make_searcher, schema)
