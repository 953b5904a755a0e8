"""Dictionary-encoded word splitting, so that each distinct word is processed only once."""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import (
    lengths_to_offsets,
    row_sums,
    iter_text_slices,
    utf8_bytes,
)
from millrace.llm.frames import limit_arrow_batch_size, sanitize_text

# End-of-text marker. Words are never empty, so it cannot collide with one.
END = ""

# Bytes of text that share one word dictionary when per-word processing is expensive.
SHARED_WORDS_BYTES = 8 << 20


class EncodedWords(NamedTuple):
    """Words in text order, as ``codes`` into ``distinct``, with the word count of each text."""

    codes: np.ndarray
    distinct: pa.Array
    counts: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split non-null texts on ASCII whitespace, lowercasing ASCII letters only."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = codes != pc.index(encoded.dictionary, "").as_py()
    counts = row_sums(is_word, tokens.value_lengths().to_numpy())
    return EncodedWords(codes[is_word], encoded.dictionary, counts)


def split_before_spaces(texts: pa.Array) -> EncodedWords:
    """Split non-null texts before each run of spaces, preserving all characters."""
    data, lengths = utf8_bytes(texts)
    is_space = data == ord(" ")
    is_start = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_start[1:-1])
    is_start[lengths_to_offsets(lengths)] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    )
    encoded = words.dictionary_encode()
    counts = np.diff(np.searchsorted(starts, lengths_to_offsets(lengths)))
    return EncodedWords(encoded.indices.to_numpy(), encoded.dictionary, counts)


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Return each ``word`` with its total ``count``. The ``END`` row holds the number of texts."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            iter_text_slices(batch["text"], SHARED_WORDS_BYTES) for batch in batches
        )
        for texts in chain.from_iterable(slices):
            words = split_words(texts)
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.record_batch({"word": words.distinct, "n": counts})
            yield pa.record_batch({"word": [END], "n": [len(texts)]})

    texts = limit_arrow_batch_size(docs).select(
        sanitize_text(text_column).alias("text")
    )
    partial_counts = texts.mapInArrow(count_batches, "word string, n long")
    return partial_counts.groupBy("word").agg(F.sum("n").alias("count"))


def is_among_most_frequent(counts: DataFrame, limit: int) -> Column:
    """Return a predicate on ``count`` that selects at most ``limit`` of the most frequent words.

    Uses the lowest count threshold that stays within the limit. The threshold comes from a
    histogram of the counts rather than from each task's top words.
    """
    histogram = counts.groupBy("count").agg(F.count("*"))
    for count, num_words in histogram.orderBy(F.desc("count")).take(limit + 1):
        if (limit := limit - num_words) < 0:
            return F.col("count") > count
    return F.lit(True)
