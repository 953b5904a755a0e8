"""Dictionary encoding of low-cardinality string columns to reduce shuffle size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.numbers import sum_or_zero
from millrace.session import materialize

# Codes must fit in a smallint, and the dictionary is sent to every task as part of the plan.
MAX_DICTIONARY_ENTRIES = 1 << 15
MAX_DICTIONARY_BYTES = 1 << 20

Decoder = Callable[[Column], Column]


def dictionary_encode(df: DataFrame, column: str) -> tuple[DataFrame, Decoder]:
    """Replace the strings in ``column`` with integer codes, and return the result and a decoder.

    Nulls are preserved, but sort order is not. Building the dictionary costs one extra scan of the
    column. If no small dictionary can be built, values are left unencoded and nothing is broadcast.
    """
    # Cast to binary so that invalid UTF-8 also round-trips unchanged.
    text = F.col(column).cast("binary")
    texts = materialize(df.select(text.alias("text")).dropna().distinct())
    if not _can_dictionary_encode(texts):
        return df, lambda code: code

    dictionary_json = texts.agg(F.to_json(F.collect_list("text"))).first()[0]
    dictionary = F.from_json(F.lit(dictionary_json), "array<binary>")
    entries = df.sparkSession.range(1).select(
        F.posexplode(dictionary).alias("_code", "text")
    )
    # Join on the hash: Spark's hash table is far smaller for integer keys than for strings.
    codes = entries.select(
        F.col("_code").cast("smallint"), F.xxhash64("text").alias("_hash")
    )
    condition = text.isNotNull() & (F.xxhash64(text) == F.col("_hash"))
    encoded_df = df.join(F.broadcast(codes), condition, "left").withColumn(
        column, F.col("_code")
    )
    return encoded_df.drop("_code", "_hash"), lambda code: F.get(dictionary, code).cast(
        "string"
    )


def _can_dictionary_encode(texts: DataFrame) -> bool:
    """Return whether the distinct strings fit the dictionary limits and have no hash collisions."""
    count, total_bytes = texts.agg(F.count("*"), sum_or_zero(F.length("text"))).first()
    if count > MAX_DICTIONARY_ENTRIES or total_bytes > MAX_DICTIONARY_BYTES:
        return False
    return texts.select(F.xxhash64("text")).distinct().count() == count
