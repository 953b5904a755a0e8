"""Helpers for applying NumPy functions to DataFrame text columns and adding the results."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millrace.llm.arrays import SLICE_BYTES, iter_text_slices

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 << 20


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at a few megabytes, unless it is already configured.

    Spark's default is meant for narrow rows. With whole documents, the JVM and Python copies of a
    batch use hundreds of megabytes of off-heap memory.
    """
    if df.sparkSession.conf.get(BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)
    return df


def sanitize_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def with_text_columns(
    df: DataFrame,
    column: str,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to slices of whole texts and add its output as the columns in ``schema``.

    Existing columns with the same names are replaced. Only the text column is sent to Python.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_schema)

    def compute_batch(texts: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for chunk in iter_text_slices(texts, slice_bytes):
            results.append(
                pa.StructArray.from_arrays(compute(chunk), result_schema.names).cast(
                    arrow_type
                )
            )
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in a downstream filter.
    udf = F.arrow_udf(compute_batch, result_schema).asNondeterministic()
    return with_struct_fields(
        limit_arrow_batch_size(df), udf(sanitize_text(column)), result_schema.names
    )


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once and add the named fields as columns."""
    temp_column = "_" * (1 + max(map(len, df.columns)))
    fields = {name: F.col(temp_column)[name] for name in names}
    return df.withColumn(temp_column, struct).withColumns(fields).drop(temp_column)
