"""Strict decoding of Avro binary records, for batch and streaming queries.

Spark's ``from_avro`` requires an external package and accepts trailing bytes. This decoder is
vectorized: it reads an Arrow batch one field at a time, tracking each message's offset with NumPy,
so no Python code runs per row. It supports records, arrays, enums, primitives, unions of null and
one other type, and the date and timestamp logical types.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

# Serialize the decoder with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AvroType = str | list | dict

_MICROS_PER_UNIT = {"timestamp-millis": 1000, "timestamp-micros": 1}


def parse_avro(
    df: DataFrame, column: str, schema: dict, prefix: bytes = b""
) -> DataFrame:
    """Decode the Avro payloads in ``column`` into a new ``record`` column.

    The result is null unless the payload is ``prefix`` followed by exactly one ``schema`` record.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("record", decode(batch[column], schema, prefix))

    record_type = decode(pa.array([], pa.binary()), schema, prefix).type
    output_schema = StructType(list(df.schema))
    output_schema.add("record", from_arrow_type(record_type, prefer_timestamp_ntz=True))
    return df.mapInArrow(decode_batches, output_schema)


def decode(payloads: pa.Array, schema: dict, prefix: bytes = b"") -> pa.Array:
    """Decode one record from each payload, returning null for invalid payloads."""
    decoder = _AvroDecoder(payloads)
    all_rows = np.arange(len(payloads))
    for expected_byte in prefix:
        decoder.require(all_rows, decoder.fixed(all_rows, "u1") == expected_byte)
    records = decoder.value(all_rows, schema)
    return records.take(
        pa.array(all_rows, mask=~decoder.sound | (decoder.at != decoder.end))
    )


class _AvroDecoder:
    """Vectorized decoder that tracks each payload's read offset (``at``) and validity (``sound``).

    Each read method consumes the next value from the payloads indexed by ``rows``.
    """

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary())
        _, offsets, data = payloads.buffers()
        bounds = np.frombuffer(offsets, np.int64)[payloads.offset :][
            : len(payloads) + 1
        ]
        # Pad the buffer so reads past the last payload return zeros instead of failing.
        self.data = np.append(
            np.frombuffer(data or b"", np.uint8), np.zeros(8, np.uint8)
        )
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.sound = np.array(payloads.is_valid())

    def require(self, rows: np.ndarray, condition: np.ndarray) -> np.ndarray:
        """Mark payloads that fail the condition as invalid; return the validity mask of ``rows``."""
        self.sound[rows] &= condition
        return self.sound[rows]

    def advance(
        self, rows: np.ndarray, sizes: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume bytes and return their start offsets and sizes. Invalid payloads don't advance."""
        starts = self.at[rows]
        sizes = sizes * self.require(
            rows, (sizes >= 0) & (sizes <= self.end[rows] - starts)
        )
        self.at[rows] += sizes
        return starts, sizes

    def fixed(self, rows: np.ndarray, dtype: str) -> np.ndarray:
        """Read a fixed-width number."""
        width = np.dtype(dtype).itemsize
        starts, _ = self.advance(rows, width)
        return self.data[starts[:, None] + np.arange(width)].view(dtype).ravel()

    def integer(self, rows: np.ndarray, bits: int = 64) -> np.ndarray:
        """Read a zigzag-encoded varint (seven data bits per byte)."""
        zigzag = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in range(0, bits, 7):
            byte = self.fixed(rows[pending], "u1").astype(np.uint64)
            byte *= self.require(rows[pending], byte >> min(bits - shift, 8) == 0)
            zigzag[pending] |= (byte & 0x7F) << shift
            pending = pending[byte > 0x7F]
            if not pending.size:
                break
        return (
            (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
        ) * self.sound[rows]

    def choice(self, rows: np.ndarray, count: int) -> np.ndarray:
        """Read and bounds-check the index of a union branch or enum symbol."""
        index = self.integer(rows)
        return index * self.require(rows, (index >= 0) & (index < count))

    def binary(self, rows: np.ndarray) -> pa.Array:
        """Read a length-prefixed byte sequence."""
        starts, sizes = self.advance(rows, self.integer(rows))
        offsets = np.append(0, sizes.cumsum()).astype(np.int32)
        content = self.data[
            np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        ]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        return pa.Array.from_buffers(pa.binary(), len(rows), buffers)

    def text(self, rows: np.ndarray, raw_bytes: pa.Array) -> pa.Array:
        """Decode previously read bytes as UTF-8 strings."""
        try:
            return raw_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            # One invalid UTF-8 value fails the whole Arrow cast, so bisect to find it.
            if len(rows) == 1:
                self.sound[rows] = False
                return pa.array([""])
            halves = (slice(len(rows) // 2), slice(len(rows) // 2, None))
            return pa.concat_arrays(
                [self.text(rows[half], raw_bytes[half]) for half in halves]
            )

    def array(self, rows: np.ndarray, item_schema: AvroType) -> pa.Array:
        """Read an array encoded as count-prefixed blocks and terminated by a zero count."""
        parent_chunks = [rows[:0]]
        item_chunks = [self.value(rows[:0], item_schema)]
        pending = np.arange(len(rows))
        block_remaining = np.zeros(len(rows), np.int64)
        while pending.size:
            at_block_start = pending[block_remaining[pending] == 0]
            counts = self.integer(rows[at_block_start])
            self.integer(
                rows[at_block_start[counts < 0]]
            )  # Skip the byte size after a negative count.
            block_remaining[at_block_start] = np.abs(counts)
            pending = pending[
                (block_remaining[pending] > 0) & self.sound[rows[pending]]
            ]
            block_remaining[pending] -= 1
            parent_chunks.append(pending)
            item_chunks.append(self.value(rows[pending], item_schema))
        parent_indices = np.concatenate(parent_chunks)
        offsets = np.append(
            0, np.bincount(parent_indices, minlength=len(rows)).cumsum()
        ).astype(np.int32)
        sorted_items = pa.concat_arrays(item_chunks).take(
            parent_indices.argsort(kind="stable")
        )
        return pa.ListArray.from_arrays(offsets, sorted_items)

    def value(self, rows: np.ndarray, schema: AvroType) -> pa.Array:
        """Read a value of any supported Avro type."""
        match schema:
            case "boolean":
                byte = self.fixed(rows, "u1")
                return pa.array(self.require(rows, byte <= 1) & (byte == 1))
            case "int":
                return pa.array(self.integer(rows, 32), pa.int32())
            case "long":
                return pa.array(self.integer(rows))
            case "float" | "double":
                return pa.array(self.fixed(rows, "<f4" if schema == "float" else "<f8"))
            case "bytes":
                return self.binary(rows)
            case "string":
                return self.text(rows, self.binary(rows))
            case ["null", inner_type] | [inner_type, "null"]:
                is_not_null = self.choice(rows, 2) != schema.index("null")
                value_indices = pa.array(is_not_null.cumsum() - 1, mask=~is_not_null)
                return self.value(rows[is_not_null], inner_type).take(value_indices)
            case {"type": "record", "fields": [_, *_] as fields}:
                columns = [self.value(rows, field["type"]) for field in fields]
                return pa.StructArray.from_arrays(
                    columns, [field["name"] for field in fields]
                )
            case {"type": "array", "items": item_schema}:
                return self.array(rows, item_schema)
            case {"type": "enum", "symbols": symbols}:
                return pa.array(symbols).take(self.choice(rows, len(symbols)))
            case {"type": "int", "logicalType": "date"}:
                return self.value(rows, "int").cast(pa.date32())
            case {
                "type": "long",
                "logicalType": "timestamp-millis" | "timestamp-micros" as unit,
            }:
                return pa.array(
                    self.integer(rows) * _MICROS_PER_UNIT[unit], pa.timestamp("us")
                )
            case {"type": inner_type}:
                return self.value(rows, inner_type)
        raise ValueError(f"unsupported Avro type: {schema!r}")
