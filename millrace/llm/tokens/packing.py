"""Length-bucketed training batches, with bucket boundaries chosen to minimize padding."""

from collections.abc import Iterable, Mapping
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from millrace.llm.arrays import lengths_to_offsets, row_sums
from millrace.llm.frames import with_text_columns
from millrace.llm.words import SHARED_WORDS_BYTES, split_before_spaces
from millrace.operators.windows import with_row_number
from millrace.session import materialize


def with_token_counts(
    docs: DataFrame, model: bytes, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``: the SentencePiece token count of each full text, plus one for EOS.

    A null text is treated as empty and counts as one token. The model's pieces must not span words.
    """

    def count_batch(texts: pa.Array) -> list:
        processor = SentencePieceProcessor(model_proto=model)
        words = split_before_spaces(texts)
        is_first = np.zeros(len(words.codes), bool)
        is_first[lengths_to_offsets(words.counts)[:-1][words.counts > 0]] = True
        # Only a text's first word gets the dummy prefix, so encode the others after a placeholder.
        prefixed = (f"a{word}" for word in words.distinct.to_pylist())
        sizes = _count_tokens(processor, prefixed)[words.codes] - _count_tokens(
            processor, ["a"]
        )
        sizes[is_first] = _count_tokens(
            processor, words.distinct.take(words.codes[is_first]).to_pylist()
        )
        return [row_sums(sizes, words.counts) + 1]

    return with_text_columns(
        docs, text_column, count_batch, "n_tokens long", SHARED_WORDS_BYTES
    )


def find_optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` bucket upper bounds that minimize total padding.

    ``histogram`` maps each sequence length to its count. Ties are broken in favour of lower
    boundaries, compared from last to first.
    """
    lengths = sorted(histogram)
    cumulative_counts = lengths_to_offsets([histogram[length] for length in lengths])
    # cost[b, n]: minimum padded token count for the n shortest lengths in at most b + 1 buckets.
    cost = np.tile(cumulative_counts * np.array([0, *lengths]), (buckets, 1))
    backpointers = np.zeros_like(cost)
    for end, length in enumerate(lengths, start=1):
        totals = cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        backpointers[1:, end], cost[1:, end] = totals.argmin(axis=1), totals.min(axis=1)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers[buckets - len(boundaries), end]
    return boundaries[::-1]


def pack_in_buckets(
    docs: DataFrame,
    length_column: str = "n_tokens",
    id_column: str = "doc_id",
    buckets: int = 16,
    max_length: int = 4096,
    token_budget: int = 65_536,
) -> DataFrame:
    """Assign sequences to length-bucketed batches and return one row per sequence.

    A document longer than ``max_length`` is split rather than truncated: each sequence has a
    zero-based ``part`` and covers ``n_tokens`` tokens from ``token_start``. A sequence is padded to
    its ``bucket``'s ``padded_length``. Batches have a zero-based ``batch_id``, fit within
    ``token_budget`` including padding, and are full except for the last in each bucket; ``slot`` is
    the index within the batch. Sequences are shuffled deterministically by a hash of id and part.

    Documents with a null or non-positive length are dropped. Duplicate rows and null ids are packed
    like any others, other columns are ignored, and empty input produces no rows.
    """
    if not (buckets > 0 and 0 < max_length <= token_budget):
        raise ValueError(
            "packing needs a bucket, and a budget that holds the longest sequence"
        )
    length = F.col("length")
    doc_lengths = docs.select(
        F.col(id_column).alias("id"), F.col(length_column).alias("length")
    )
    starts = F.sequence(F.lit(0).cast("long"), length - 1, F.lit(max_length))
    sequences = materialize(
        doc_lengths.filter(length > 0)
        .select("*", F.posexplode(starts).alias("part", "token_start"))
        .withColumn(
            "n_tokens", F.least(length - F.col("token_start"), F.lit(max_length))
        )
        .drop("length")
    )

    # Safe to collect: the histogram has at most max_length rows.
    histogram = dict(sequences.groupBy("n_tokens").count().collect()) or {max_length: 0}
    boundaries = find_optimal_boundaries(histogram, buckets)
    capacities = [token_budget // boundary for boundary in boundaries]
    batch_counts = [
        -(-sum(count for n, count in histogram.items() if low < n <= high) // capacity)
        for (low, high), capacity in zip(pairwise([0, *boundaries]), capacities)
    ]

    def lookup_by_bucket(values: list[int]) -> Column:
        return F.lit(values).cast("array<long>")[F.col("bucket")]

    bucket = sum((F.col("n_tokens") > boundary).cast("int") for boundary in boundaries)
    sort_keys = [F.xxhash64("id", "part"), "id", "part", "n_tokens"]
    numbered = with_row_number(
        sequences.withColumn("bucket", bucket), sort_keys, groups=["bucket"]
    )
    first_batch_id = lookup_by_bucket(lengths_to_offsets(batch_counts).tolist())
    return numbered.withColumn("capacity", lookup_by_bucket(capacities)).select(
        F.col("id").alias(id_column),
        "part",
        "token_start",
        "n_tokens",
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        (first_batch_id + F.expr("(position - 1) DIV capacity")).alias("batch_id"),
        F.expr("(position - 1) % capacity").alias("slot"),
    )


def _count_tokens(
    processor: SentencePieceProcessor, texts: Iterable[str]
) -> np.ndarray:
    encoded = (
        processor.encode(list(batch), num_threads=1) for batch in batched(texts, 4096)
    )
    return np.fromiter(map(len, chain.from_iterable(encoded)), np.int64)
