"""Group near-duplicate documents using MinHash LSH, verified against the full shingle sets.

Candidate pairs are never materialized. Documents that share an LSH bucket are partitioned into
*tiles* of bounded size. Each row of ``meetings`` assigns a document to the task for its tile and a
partner tile. That task compares the texts and returns only edges that merge separate components.
There are two passes:

1. Compare each document with its *anchor*, the lower-id document that is most often the minimum of
   its buckets. This merges a duplicate group of any size in linear time.
2. In buckets that still span multiple components, compare each tile with every tile containing a
   document from another component, so that no candidate edge is missed.

A large group makes its digest, buckets, anchor and root hot keys, so the joins on those are salted.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.arrays import to_list_array, row_sums
from millrace.llm.dedup.components import connected_components, relabel_nodes
from millrace.llm.dedup.minhash import CirculantMinHash
from millrace.llm.frames import sanitize_text, with_text_columns
from millrace.llm.words import split_words
from millrace.operators.joins import broadcast_if_small, salted_join
from millrace.operators.windows import with_running_sums
from millrace.session import materialize, get_shuffle_partitions

TILE_BYTES = 4 << 20
PARTS_PER_TILE = 4
# Tiles are hash-partitioned across tasks, so each task needs several to balance the load.
TILES_PER_TASK = 8
# Per-document overhead added to the text size, which also caps the number of documents per tile.
DOCUMENT_BYTES = 1024


def find_near_duplicates(
    docs: DataFrame,
    scheme: CirculantMinHash = CirculantMinHash(),
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are connected if their shingle sets have a Jaccard similarity of at least
    ``percent / 100``. ``component_id`` is the component's smallest id, and that document is kept.

    A text that is null or has no words has no shingles or edges. Rows that share an id are treated
    as one document, with the edges of all its texts. A row without an id has no component and is
    kept. Texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("node"),
        sanitize_text(text_column).alias("text"),
    )
    signatures = materialize(_compute_signatures(texts, scheme))
    eligible = signatures.filter("n_shingles > 0 AND node IS NOT NULL")
    canonical = eligible.groupBy("digest").agg(
        F.min("node").alias("parent"), F.first("buckets").alias("buckets")
    )
    exact_edges = salted_join(
        eligible.select("digest", "node"), canonical.drop("buckets"), ["digest"]
    )

    banded = canonical.select(
        F.col("parent").alias("node"), F.explode("buckets").alias("bucket")
    )
    bucket_keys = eligible.select(F.explode("buckets").alias("bucket"))
    members = _filter_multi_component_buckets(
        banded.withColumn("component", F.col("node")), bucket_keys
    )
    candidates = _find_candidates(members, signatures)
    candidate_ids = broadcast_if_small(candidates.select("node"), F.lit(16))
    candidate_texts = materialize(
        texts.join(candidate_ids, "node", "left_semi").distinct()
    )
    find_edges = partial(
        _find_similarity_links, texts=candidate_texts, scheme=scheme, percent=percent
    )

    anchor_edges = find_edges(_assign_anchor_tiles(candidates, tile_bytes))
    components = connected_components(
        anchor_edges.union(exact_edges.filter("node > parent").drop("digest"))
    )
    result = relabel_nodes(
        signatures.selectExpr("node doc_id", "n_shingles", "node root"),
        components,
        "root",
    )
    members = _filter_multi_component_buckets(
        relabel_nodes(members.drop("leader"), components, "component"), members
    )
    if not members.isEmpty():
        remaining_edges = find_edges(
            _assign_remaining_tiles(members, candidates, tile_bytes)
        )
        roots = components.select(F.col("parent").alias("root"))
        result = relabel_nodes(
            result, connected_components(remaining_edges), "root", skewed_like=roots
        )
    return result.select(
        "doc_id",
        "n_shingles",
        F.col("root").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: CirculantMinHash = CirculantMinHash(),
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` marks as kept, with all their columns.

    Rows with the same id and text are deduplicated. Rows without an id are all kept.
    """
    components = find_near_duplicates(docs, scheme, percent, id_column, text_column)
    id_counts = (
        components.filter("doc_id IS NOT NULL").groupBy("doc_id", "kept").count()
    )
    duplicate_ids = materialize(
        id_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(
            broadcast_if_small(ids, F.lit(16)), docs[id_column] == ids["doc_id"], how
        )

    repeated_docs = filter_by_ids(duplicate_ids.filter("kept"), "left_semi")
    return filter_by_ids(duplicate_ids, "left_anti").union(
        repeated_docs.dropDuplicates([id_column, text_column])
    )


def _compute_signatures(texts: DataFrame, scheme: CirculantMinHash) -> DataFrame:
    """Replace each text with its weight in bytes and its shingle set's size, digest and buckets."""

    def hash_batch(batch: pa.Array) -> list:
        shingle_sets = scheme.hashed_sets(split_words(batch))
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ]
        buckets = to_list_array(
            scheme.band_keys(shingle_sets).ravel(),
            np.full(len(shingle_sets), scheme.bands),
        )
        return [list(map(len, shingle_sets)), digests, buckets]

    schema = "n_shingles long, digest binary, buckets array<long>"
    weighted = texts.withColumn(
        "weight", F.octet_length("text").cast("long") + DOCUMENT_BYTES
    )
    return with_text_columns(weighted, "text", hash_batch, schema).drop("text")


def _filter_multi_component_buckets(
    members: DataFrame, bucket_keys: DataFrame
) -> DataFrame:
    """Keep members of multi-component buckets, adding the smallest component as ``leader``.

    Hot keys are detected from ``bucket_keys``, which is cheaper to scan than ``members``.
    """
    bucket_bounds = members.groupBy("bucket").agg(
        F.min("component").alias("leader"), F.max("component").alias("last")
    )
    mixed_buckets = bucket_bounds.filter("leader < last").drop("last")
    return materialize(
        salted_join(members, mixed_buckets, ["bucket"], keys_from=bucket_keys)
    )


def _find_candidates(members: DataFrame, signatures: DataFrame) -> DataFrame:
    """Return each ``node`` that shares a bucket, with its ``anchor`` and total text ``weight``."""
    most_common_leader = F.mode(F.nullif("leader", "node"), deterministic=True)
    anchors = members.groupBy("node").agg(
        F.coalesce(most_common_leader, "node").alias("anchor")
    )
    weights = signatures.groupBy("node").agg(F.sum("weight").alias("weight"))
    return materialize(anchors.join(weights, "node"))


def _assign_anchor_tiles(candidates: DataFrame, tile_bytes: int) -> DataFrame:
    """Hash candidates into tiles by anchor, salting large groups and replicating their anchors."""
    total_bytes = candidates.agg(F.sum("weight")).first()[0] or 1
    num_tasks = get_shuffle_partitions(candidates.sparkSession)
    num_tiles = max(1 + total_bytes // tile_bytes, TILES_PER_TASK * num_tasks)
    num_parts = F.ceil(
        F.sum("weight") / total_bytes * (PARTS_PER_TILE * num_tiles)
    ).alias("parts")
    with_parts = salted_join(
        candidates, candidates.groupBy("anchor").agg(num_parts), ["anchor"]
    )
    tile = F.pmod(
        F.xxhash64("anchor", F.pmod(F.xxhash64("node"), "parts")), F.lit(num_tiles)
    )
    assignments = with_parts.select(
        tile.alias("tile"), F.explode(F.array("node", "anchor")).alias("node")
    )
    return assignments.distinct().withColumns(
        {"component": F.col("node"), "partner": F.col("tile")}
    )


def _assign_remaining_tiles(
    members: DataFrame, candidates: DataFrame, tile_bytes: int
) -> DataFrame:
    """Pair each document with every tile that has another component in one of its buckets.

    Documents are sorted before tiling to co-locate neighbours and isolate large components.
    """
    nodes = members.groupBy("node").agg(
        *(F.min(c).alias(c) for c in ("leader", "component"))
    )
    weighted = materialize(nodes.join(candidates.select("node", "weight"), "node"))
    sort_columns = ["leader", "component", "node"]
    running_totals = with_running_sums(
        weighted, [], sort_columns, {"filled": F.col("weight")}
    )
    tiles = running_totals.selectExpr(
        "node", f"(filled - weight) DIV {tile_bytes} AS tile"
    )
    tiled_members = materialize(members.drop("leader").join(tiles, "node"))

    single_component = F.when(
        F.min("component") == F.max("component"), F.min("component")
    )
    bucket_tiles = tiled_members.groupBy("bucket", "tile").agg(
        single_component.alias("sole")
    )
    # Tiles containing only a bucket's dominant component are never paired with each other.
    dominant_component = F.mode("sole", deterministic=True).over(
        Window.partitionBy("bucket")
    )
    minority_tiles = bucket_tiles.withColumn("main", dominant_component).filter(
        "sole IS NULL OR sole != main"
    )
    tile_pairs = minority_tiles.join(
        bucket_tiles.toDF("bucket", "partner", "other"), "bucket"
    )
    symmetric_pairs = tile_pairs.filter(
        "sole IS NULL OR NOT sole <=> other"
    ).selectExpr("bucket", "stack(2, tile, partner, partner, tile) AS (tile, partner)")
    assignments = tiled_members.join(symmetric_pairs.distinct(), ["bucket", "tile"])
    return assignments.select("node", "component", "tile", "partner").distinct()


def _find_similarity_links(
    meetings: DataFrame, texts: DataFrame, scheme: CirculantMinHash, percent: int
) -> DataFrame:
    """Return the verified edges between components, from ``node`` to a smaller ``parent``."""

    def verify_group(group: pa.Table) -> pa.Table:
        return _verify_task_links(group, scheme, percent)

    pair_keys = {
        "low": F.least("tile", "partner"),
        "high": F.greatest("tile", "partner"),
    }
    task_inputs = meetings.withColumns(pair_keys).join(texts, "node")
    partitioned = task_inputs.repartition(
        get_shuffle_partitions(task_inputs.sparkSession), *pair_keys
    )
    return partitioned.groupBy(*pair_keys).applyInArrow(
        verify_group, "node long, parent long"
    )


def _verify_task_links(
    group: pa.Table, scheme: CirculantMinHash, percent: int
) -> pa.Table:
    """Merge a tile pair's components where documents share a band and meet the threshold."""
    words = split_words(group["text"].combine_chunks())
    band_keys = scheme.band_keys(scheme.hashed_sets(words))
    shingle_sets = scheme.exact_sets(words)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    components, labels = np.unique(group["component"].to_numpy(), return_inverse=True)
    roots = labels.copy()
    is_single_tile = group["low"][0] == group["high"][0]
    sides = np.arange(len(group)) if is_single_tile else group["tile"].to_numpy()
    last_row_by_shingle = np.full(
        1 + max(shingles.max(initial=0) for shingles in shingle_sets), -1, np.int32
    )

    def merge_similar(row: int, candidates: np.ndarray) -> None:
        is_shared = (
            last_row_by_shingle[np.concatenate([shingle_sets[i] for i in candidates])]
            == row
        )
        overlap = row_sums(is_shared, sizes[candidates])
        matches = candidates[
            100 * overlap >= percent * (sizes[candidates] + sizes[row] - overlap)
        ]
        if len(matches):
            merged_roots = np.append(roots[matches], roots[row])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()

    for row in np.flatnonzero(sizes):
        min_sizes = np.minimum(sizes[:row], sizes[row])
        max_sizes = np.maximum(sizes[:row], sizes[row])
        needs_comparison = (roots[:row] != roots[row]) & (sides[:row] != sides[row])
        candidates = np.flatnonzero(
            needs_comparison & (100 * min_sizes >= percent * max_sizes)
        )
        candidates = candidates[(band_keys[candidates] == band_keys[row]).any(axis=1)]
        if len(candidates):
            last_row_by_shingle[shingle_sets[row]] = row
            # Try one representative per component first, which usually avoids comparing the rest.
            representatives = np.unique(roots[candidates], return_index=True)[1]
            merge_similar(row, candidates[representatives])
            remaining = np.delete(candidates, representatives)
            if len(remaining := remaining[roots[remaining] != roots[row]]):
                merge_similar(row, remaining)

    is_merged = roots != labels
    return pa.table(
        {"node": components[labels[is_merged]], "parent": components[roots[is_merged]]}
    )
