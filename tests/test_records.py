"""Tests for parsing raw JSON, CSV and Avro records. All malformed records are synthetic."""

import csv
import io
import json
import random
import struct
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from millrace.sources import fields
from millrace.sources.avro_records import decode
from millrace.sources.csv_records import parse_csv
from millrace.sources.feeds import Feed
from millrace.sources.json_records import parse_json
from millrace.streaming.orders import avro_purchases_decode
from millrace.streaming.orders.purchases import PURCHASE_SCHEMA
from tests.support import (
    assert_same_rows,
    make_df,
    make_message_log,
    physical_plan,
    rows,
)


def parse_records(spark, parser, schema, texts):
    """Parse each text and return the values of the columns added by the parser."""
    lines_df = make_df(spark, "n int, text string", enumerate(texts))
    return [
        tuple(row)[2:]
        for row in parser(lines_df, "text", schema).orderBy("n").collect()
    ]


def encode_avro(value, schema) -> bytes:
    """Encode a value in the binary format defined by the Avro specification."""
    match schema:
        case "int" | "long":
            zigzag = (value << 1) ^ (value >> 63)
            encoded = b""
            while zigzag > 0x7F:
                zigzag, encoded = zigzag >> 7, encoded + bytes([zigzag & 0x7F | 0x80])
            return encoded + bytes([zigzag])
        case "boolean" | "float" | "double":
            return struct.pack(
                {"boolean": "?", "float": "<f", "double": "<d"}[schema], value
            )
        case "string":
            return encode_avro(len(value.encode()), "long") + value.encode()
        case ["null", inner]:
            return (
                encode_avro(0, "long")
                if value is None
                else encode_avro(1, "long") + encode_avro(value, inner)
            )
        case {"type": "enum", "symbols": symbols}:
            return encode_avro(symbols.index(value), "long")
        case {"type": "array", "items": inner}:
            return (
                b"".join(
                    encode_avro(1, "long") + encode_avro(item, inner) for item in value
                )
                + b"\0"
            )
    return b"".join(
        encode_avro(value[field["name"]], field["type"]) for field in schema["fields"]
    )


def test_json_record_must_be_exactly_one_object(spark):
    valid = [
        '{"a": 1}',
        ' {"a": 1, "extra": [{}]}\n',
        '{"a": 0, "x": 1, "x": 2, "a": 1}',
    ]
    invalid = [
        None,
        "",
        "null",
        "1",
        '"a"',
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 1}',
    ]
    invalid += [
        '{"a": 1},{"a": 1}',
        '{"a": 1}]',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    invalid += ['{"a": 1},2]', '{"a": 1},null]']
    results = parse_records(
        spark, parse_json, {"a": fields.INT}, [*valid, "{}", *invalid]
    )
    assert results == [(True, 1)] * len(valid) + [(True, None)] + [(False, None)] * len(
        invalid
    )


@pytest.mark.parametrize(
    "kind, fitting, value, misfits",
    [
        (fields.TEXT, 'é\n"😀', 'é\n"😀', [1, 1.5, True, ["a"], {"a": "b"}]),
        (fields.INT, -(2**31), -(2**31), ["1", 1.5, 2**31, True, [1]]),
        (fields.BIGINT, 2**63 - 1, 2**63 - 1, ["1", 1.0, 2**63]),
        (fields.DOUBLE, 3, 3.0, ["3", "NaN", False, {}]),
        (fields.DOUBLE, 1e300, 1e300, []),
        (fields.AMOUNT, 10.005, Decimal("10.01"), ["1", 1e10]),
        (fields.BOOLEAN, False, False, ["true", 1]),
        (
            fields.DATE,
            "2024-02-29",
            date(2024, 2, 29),
            ["2023-02-29", "2024-2-9", "2024-02-29 "],
        ),
        (
            fields.TIME,
            "2024-03-10 02:30:00",
            datetime(2024, 3, 10, 2, 30),
            ["2024-03-10 24:00:00"],
        ),
        (
            fields.ISO_TIME,
            "2024-03-01T00:00:00Z",
            datetime(2024, 3, 1),
            ["2024-03-01 00:00:00"],
        ),
        (
            fields.EPOCH_MILLIS,
            -1,
            datetime(1969, 12, 31, 23, 59, 59, 999000),
            ["1", 2**62, 1.5],
        ),
    ],
)
def test_json_type_mismatch_nulls_only_affected_field(
    spark, kind, fitting, value, misfits
):
    texts = [
        json.dumps({"x": raw_value, "y": "kept"})
        for raw_value in (fitting, None, *misfits)
    ]
    results = parse_records(spark, parse_json, {"x": kind, "y": fields.TEXT}, texts)
    assert results == [(True, value, "kept")] + [(True, None, "kept")] * (
        len(misfits) + 1
    )


def test_nested_json_types_are_enforced_at_every_level(spark):
    schema = {"orders": [{"items": [{"n": fields.INT}]}]}
    orders = [
        {"items": [{"n": 1}, {"n": "n/a"}, None, 5]},
        {"items": "n/a"},
        {"items": []},
        "n/a",
    ]
    texts = [json.dumps({"orders": orders}), '{"orders": {}}']
    expected = [([(1,), (None,), None, None],), (None,), ([],), None]
    assert parse_records(spark, parse_json, schema, texts) == [
        (True, expected),
        (True, None),
    ]


def test_json_is_parsed_once_regardless_of_downstream_filters(spark):
    lines_df = spark.range(1).selectExpr("CAST(id AS string) AS text")
    parsed_df = parse_json(lines_df, "text", {"a": fields.INT, "b": fields.DATE})
    plan = physical_plan(parsed_df.filter("well_formed AND a > 1 AND b IS NOT NULL"))
    assert (plan.count("parseJson"), plan.count("RLIKE")) == (1, 1)


def test_parse_csv_reads_python_csv_writer_output(spark):
    rng, output = random.Random(8), io.StringIO()
    records = [
        ["".join(rng.choices('a, "\\é', k=rng.randrange(5))) for _ in "abc"]
        for _ in range(1500)
    ]
    records.append(['"' * 200_000, "," * 200_000, "x" * 200_000])
    csv.writer(output, lineterminator="\n").writerows(records)
    lines = output.getvalue().splitlines()
    expected = [(True, True, *(text or None for text in record)) for record in records]
    assert (
        parse_records(spark, parse_csv, dict.fromkeys("abc", fields.TEXT), lines)
        == expected
    )


def test_parse_csv_distinguishes_malformed_records_from_type_mismatches(spark):
    malformed = [None, "", "1", "1,a,b", '1,"a', '1,"a"b', '1,"a\nb"']
    type_mismatches = ["n/a,a", "1.5,a", " 1,a", "2147483648,a"]
    schema = {"n": fields.INT, "text": fields.TEXT}
    lines_df = make_df(
        spark, "line string", zip([*malformed, *type_mismatches, '"1",', ",a"])
    )
    expected = [(False, False, None, None)] * len(malformed)
    expected += [(True, False, None, "a")] * len(type_mismatches)
    expected += [(True, True, 1, None), (True, True, None, "a")]
    assert rows(parse_csv(lines_df, "line", schema).drop("line")) == expected


def test_csv_feed_rejects_field_projection():
    with pytest.raises(ValueError):
        Feed("pairs", "csv", dict.fromkeys("ab", fields.TEXT)).only("a")


def test_nested_avro_records_round_trip():
    def make_record_schema(**field_types):
        return {
            "type": "record",
            "fields": [{"name": n, "type": t} for n, t in field_types.items()],
        }

    item_schema = make_record_schema(
        name=["null", "string"], sizes={"type": "array", "items": "long"}
    )
    schema = make_record_schema(
        paid="boolean",
        weight="float",
        method={"type": "enum", "symbols": ["card", "cash"]},
        items=["null", {"type": "array", "items": item_schema}],
    )
    rng = random.Random(9)
    items = [
        {"name": None, "sizes": []},
        {"name": "é", "sizes": [-(2**63), 2**63 - 1, 0]},
    ]
    orders = [
        {
            "paid": rng.random() < 0.5,
            "weight": rng.randrange(100) / 4,
            "method": rng.choice(["card", "cash"]),
            "items": rng.choice([None, rng.choices(items, k=rng.randrange(4))]),
        }
        for _ in range(200)
    ]
    payloads = pa.array([encode_avro(order, schema) for order in orders])
    assert decode(payloads, schema).to_pylist() == orders
    assert decode(payloads[50:60], schema).to_pylist() == orders[50:60]


def test_decode_rejects_unsupported_avro_type():
    with pytest.raises(ValueError):
        decode(pa.array([b""]), {"type": "map", "values": "int"})


def test_purchase_stream_decodes_valid_and_quarantines_corrupt_payloads(
    spark, inputs, workspace
):
    field_names = [field["name"] for field in PURCHASE_SCHEMA["fields"]]
    purchases = [
        ("A1", "", None, -(2**31), "1/2/2024", -0.5, 2**63 - 1, "Éire"),
        ("A2", "S", "😀" * 9000, 2**31 - 1, "", 1e300, -1, ""),
    ]
    valid = [
        b"\0\0\0\0\1" + encode_avro(dict(zip(field_names, row)), PURCHASE_SCHEMA)
        for row in purchases
    ]
    payload = valid[0]
    corrupt = [payload[:length] for length in range(len(payload))]
    corrupt += [
        None,
        payload + b"\0",
        b"\7" + payload[1:],
        payload.replace("É".encode(), b"\xff\xff"),
    ]
    corrupt += [payload[:5] + b"\xff" * 30, payload[:5] + b"\x01" + payload[6:]]
    payloads = [*valid, payload, *corrupt]
    data_dir = inputs(
        topic_messages=make_message_log(spark, *(("purchases", 0, p) for p in payloads))
    )

    decoded = avro_purchases_decode(spark, data_dir, workspace).collect()
    assert_same_rows(
        decoded, [(1, *purchases[0]), (2, *purchases[1]), (3, *purchases[0])]
    )
    assert spark.read.parquet(workspace.output("purchases_rejected")).count() == len(
        corrupt
    )
