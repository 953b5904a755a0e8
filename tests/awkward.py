"""Synthetic variants of the sample tables: edge-case, empty, or split into two deliveries."""

import json
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.support import data_folder

# Non-null columns for each table. A leading asterisk marks the unique key.
NON_NULL_COLUMNS = {
    "ad_events": [],
    "customer": ["*c_custkey"],
    "customer_feed": ["file_date"],
    "employees": ["*emp_id"],
    "landing_records": ["*record_id", "feed", "file_name", "file_date", "line_no"],
    "lineitem": ["l_orderkey"],
    "movie_ratings": [],
    "movie_tags": [],
    "movies": ["*movie_id"],
    "nation": ["*n_nationkey", "n_name", "n_regionkey"],
    "orders": ["*o_orderkey"],
    "part": ["*p_partkey"],
    "patient_admissions": ["file_date"],
    "supplier": ["*s_suppkey"],
    "ticket_bookings": ["*write_id", "batch_no", "is_delete"],
    "topic_messages": ["*message_id", "topic", "arrived_at"],
    "travel_bookings": ["file_date"],
    "wallet_transactions": ["*write_id", "batch_no"],
}

# Columns to skew by assigning the same value to a third of the rows.
SKEWED_COLUMNS = {
    "ad_events": ["user_id", "place_id"],
    "customer_feed": ["customer_id"],
    "employees": ["dept_id", "salary", "manager_id"],
    "lineitem": ["l_orderkey", "l_partkey", "l_suppkey"],
    "movie_ratings": ["user_id", "movie_id"],
    "orders": ["o_custkey", "o_totalprice", "o_orderdate"],
    "patient_admissions": ["patient_id"],
    "ticket_bookings": ["booking_id"],
    "travel_bookings": ["customer_id"],
    "wallet_transactions": ["transaction_id"],
}

# Commonly mishandled values, by Arrow type. The JSON values replace fields in raw records.
EDGE_CASE_VALUES = {
    "string": [
        "",
        " ",
        "null",
        "007",
        'a,"b\\',
        "line\r\nbreak",
        "%2F/=",
        "😀",
        "\uffff",
        "ß",
    ],
    "int32": [0, -1, 2**31 - 1, -(2**31)],
    "int64": [0, -1, 2**33],
    "double": [0.0, -0.125, 0.375, 1e12],
    "float": [-1.0, 2.25],
    "date32[day]": [date(1, 1, 1), date(1969, 12, 31), date(9999, 12, 31)],
    "timestamp[us]": [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2024, 3, 10, 2, 30),
    ],
}
EDGE_CASE_JSON = [
    None,
    "",
    "1",
    'é"\\\n',
    0,
    -7,
    2**31,
    1.5,
    True,
    [],
    [None],
    {},
    "2024-02-30",
]

# For each incremental table: the split column and the inclusive cutoff for the first delivery.
INCREMENTAL_CUTOFFS = {
    "ad_events": ("event_time", datetime(2024, 3, 4)),
    "customer_feed": ("file_date", date(2024, 3, 3)),
    "landing_records": ("file_date", date(2024, 3, 3)),
    "lineitem": ("l_orderkey", 700),
    "patient_admissions": ("file_date", date(2024, 3, 3)),
    "ticket_bookings": ("batch_no", 2),
    "topic_messages": ("arrived_at", datetime(2024, 3, 4)),
    "travel_bookings": ("file_date", date(2024, 3, 3)),
    "wallet_transactions": ("batch_no", 3),
}


def write_variants(tmp_dir: Path) -> dict[str, str]:
    """Write the edge-case and empty datasets, and return their paths along with the sample's."""
    folders = {"sample": data_folder("sf0.01")}
    for name, write in {
        "awkward": write_awkward_copy,
        "empty": write_empty_copy,
    }.items():
        (tmp_dir / name).mkdir()
        write(data_folder("sf0.001"), tmp_dir / name)
        folders[name] = str(tmp_dir / name)
    return folders


def write_awkward_copy(source: str, destination: Path, seed: int = 7) -> None:
    """Copy the tables, injecting nulls, edge-case values, skew and duplicate rows."""
    rng = random.Random(seed)
    for name, non_null_cols in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source}/{name}.parquet")
        rows = table.to_pylist()
        for column in SKEWED_COLUMNS.get(name, []):
            hot_value = next(row[column] for row in rows if row[column] is not None)
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_value
        for column, data_type in zip(table.column_names, table.schema.types):
            if column in non_null_cols or f"*{column}" in non_null_cols:
                continue
            if column in ("body", "payload"):
                for row in rng.sample(rows, len(rows) // 3):
                    row[column] = _fuzz_json_field(row[column], rng)
            for values in ([None], EDGE_CASE_VALUES.get(str(data_type), [None])):
                for row in rng.sample(rows, len(rows) // 20):
                    row[column] = rng.choice(values)
        if not any(column.startswith("*") for column in non_null_cols):
            rows += rng.sample(rows, len(rows) // 10)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), destination / f"{name}.parquet"
        )


def write_empty_copy(source: str, destination: Path) -> None:
    """Write an empty copy of each table, preserving its schema."""
    for name in NON_NULL_COLUMNS:
        schema = pq.read_schema(f"{source}/{name}.parquet")
        pq.write_table(schema.empty_table(), destination / f"{name}.parquet")


def add_delivery(source: str, destination: Path, early: bool) -> None:
    """Add a file to each incremental table: rows up to the cutoff if ``early``, else the rest."""
    for name, (column, cutoff) in INCREMENTAL_CUTOFFS.items():
        table = pq.read_table(f"{source}/{name}.parquet")
        folder = destination / f"{name}.parquet"
        is_early = pc.field(column).is_valid() & (pc.field(column) <= cutoff)
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.filter(is_early if early else ~is_early), folder / f"{early}.parquet"
        )


def add_stragglers(source: str, destination: Path, early: bool) -> None:
    """Like ``add_delivery``, but every third row arrives late, whatever its date, batch or time."""
    for name in INCREMENTAL_CUTOFFS:
        table, folder = (
            pq.read_table(f"{source}/{name}.parquet"),
            destination / f"{name}.parquet",
        )
        folder.mkdir(parents=True, exist_ok=True)
        mask = [(index % 3 > 0) == early for index in range(len(table))]
        pq.write_table(table.filter(mask), folder / f"{early}.parquet")


def _fuzz_json_field(text: str | None, rng: random.Random) -> str | None:
    """Replace one random JSON field, at any depth. Non-JSON text is returned unchanged."""
    try:
        record = node = json.loads(text or "")
    except ValueError:
        return text
    while node and isinstance(node, dict | list):
        key = rng.choice(list(node) if isinstance(node, dict) else range(len(node)))
        if not isinstance(node[key], dict | list) or rng.random() < 0.3:
            node[key] = rng.choice(EDGE_CASE_JSON)
            break
        node = node[key]
    return json.dumps(record)
