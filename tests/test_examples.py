"""Test jobs against hand-computed results on small synthetic inputs, including nulls and ties."""

import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millrace import Workspace
from millrace.cli import discover_jobs
from tests.concurrently import started_cases
from tests.support import to_json_if_dict, data_folder, day, local, rows

# Defaults for columns that an example omits. Key columns default to the 1-based row number.
KEYS = "record_id line_no message_id write_id o_orderkey emp_id c_custkey p_partkey".split()
DEFAULTS = {"file_date": day(1), "file_name": "file", "is_delete": False}

EXAMPLES = {}


def table(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def feed(name: str, *bodies) -> list[dict]:
    return table("feed body", *((name, to_json_if_dict(body)) for body in bodies))


def at(day_number: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 3, day_number, hour, minute)


def make_example_registrar(**tables):
    """Return a function to register a job's expected rows (some or all columns) on these tables."""

    def register_example(
        job_name: str, columns: str, *expected: tuple, report: tuple = ()
    ) -> None:
        EXAMPLES[job_name] = tables, columns.split(), list(expected), report

    return register_example


ads = make_example_registrar(
    ad_events=table(
        "campaign_id campaign_name os_type place_id user_id event_type event_time",
        ("c", "A", "ios", "p", "u", "click", at(1, 9)),
        ("c", "A", "ios", "p", "u", "click", at(1, 9)),
        ("c", "a", "ios", "p", "x", "video ad", at(1, 9, 59)),
        ("c", None, None, "p", "u", "Click", None),
        ("c", "B", "ios", None, None, "impression", at(1, 9)),
    ),
    landing_records=feed(
        "ad_users", {"user_id": "u", "gender": "f"}, {"user_id": "u"}, "{"
    )
    + feed("ad_stores", *[{"store_name": "S", "place_ids": ["p", "p", None]}] * 2),
)
ads("ad_events_deduplicate_write", "", (day(1), "c", 4, 3, 1), (None, "c", 1, 1, 0))
ads(
    "campaign_events_by_os",
    "",
    ("c", day(1), 9, "ios", 1, 2, 1),
    ("c", None, 0, None, 0, 0, 0),
)
ads(
    "campaign_events_by_store",
    "",
    ("c", day(1), 9, "S", 0, 4, 2),
    ("c", None, 0, "S", 0, 0, 0),
)
ads(
    "campaign_events_by_gender",
    "event_hour gender click video_ad",
    (0, "f", 0, 0),
    (0, None, 0, 0),
    (9, "f", 2, 0),
    (9, None, 2, 0),
)
ads("campaign_names_per_place", "", ("p", 4, 2, "a<->A"))

cinema = make_example_registrar(
    ticket_bookings=table(
        "batch_no is_delete booking_id movie_id status ticket_count ticket_price",
        (1, False, "a", 7, "BOOKED", 3, Decimal(5)),
        (1, False, "b", 7, "CANCELLED", None, None),
        (2, False, "a", 7, "COMPLETED", 3, Decimal(5)),
        (2, True, "b", None, None, None, None),
        (2, True, "ghost", None, None, None, None),
    )
)
cinema("ticket_booking_insights", "", (7, 3, 3, 5, 1))
cinema(
    "ticket_change_events",
    "batch_no booking_id change_type is_update status",
    (1, "a", "INSERT", False, "BOOKED"),
    (1, "b", "INSERT", False, "CANCELLED"),
    (2, "a", "DELETE", True, "BOOKED"),
    (2, "a", "INSERT", True, "COMPLETED"),
    (2, "b", "DELETE", False, "CANCELLED"),
)
cinema(
    "booking_statement_changes",
    "statement_no write_id change_type is_update status ticket_count",
    (1, 1, "INSERT", False, "BOOKED", 3),
    (1, 2, "INSERT", False, "CANCELLED", None),
    (1, 3, "INSERT", False, "COMPLETED", 3),
    (2, 1, "DELETE", True, "BOOKED", 3),
    (2, 1, "INSERT", True, "COMPLETED", 3),
    (3, 2, "DELETE", True, "CANCELLED", None),
    (3, 2, "INSERT", True, "CANCELLED", 3),
    (4, 2, "DELETE", False, "CANCELLED", 3),
    (5, 1, "DELETE", False, "COMPLETED", 3),
    (5, 3, "DELETE", False, "COMPLETED", 3),
    (5, 3, "INSERT", False, "COMPLETED", 3),
    (6, 3, "DELETE", False, "COMPLETED", 3),
)

health = make_example_registrar(
    patient_admissions=table(
        "patient_id name age gender address contact_number admission_date diagnosis_code file_date",
        ("p", "", 70, "F", "", "", "2024-03-01", "A", day(1)),
        ("p", "", 40, "M", "", "", "2024-02-30", "A", day(2)),
        ("q", "", 60, "F", "", "", "2024-03-02", "B", day(2)),
        ("q", "", None, "F", "", "", None, None, day(2)),
        (None, "", 29, None, "", "", None, "a", day(2)),
    ),
    landing_records=feed("diagnosis_map", "A,Asthma", "B,Burn", "B,"),
)
health("diagnosis_top3", "", (1, "A", 2), (2, "B", 1), (3, "a", 1))
health("patient_expectations_drop", "", (day(1), 1, 1, 0), (day(2), 4, 1, 3))
health("patient_senior_flags", "", ("p", 40, "N"), ("q", 60, "Y"))
health(
    "diagnosis_age_bands",
    "",
    ("A", "41-50", 1, "A_41-50"),
    ("A", "61+", 1, "A_61+"),
    ("B", "61+", 1, "B_61+"),
    ("a", None, 0, None),
    (None, None, 1, None),
)
health(
    "patient_null_profile",
    "column_name null_count",
    ("address", 0),
    ("admission_date", 2),
    ("age", 1),
    ("contact_number", 0),
    ("diagnosis_code", 1),
    ("file_date", 0),
    ("gender", 1),
    ("name", 0),
    ("patient_id", 1),
)
health(
    "patient_silver_stream",
    "age admission_date diagnosis_description",
    (29, None, None),
    (40, None, "Asthma"),
    (60, day(2), "Burn"),
    (60, day(2), None),
    (70, day(1), "Asthma"),
    (None, None, None),
)
health(
    "patient_gold_statistics",
    "",
    ("diagnosis", "Asthma", 2, 55.0, 40, 70, 2),
    ("diagnosis", "Burn", 1, 60.0, 60, 60, 1),
    ("diagnosis", None, 2, 44.5, 29, 60, 1),
    ("gender", "F", 4, 190 / 3, 60, 70, 2),
    ("gender", "M", 1, 40.0, 40, 40, 1),
    ("gender", None, 0, 29.0, 29, 29, 0),
)

NOON = "2024-03-01T12:00:00Z"
files = make_example_registrar(
    landing_records=feed(
        "flights", "1,,10,,,,X,,,1", "4,,,,,,X,,,1", "0,,20,,,,X,,,1", "short"
    )
    + feed(
        "news",
        {"author": "", "published_at": NOON, "source": {"name": "S"}},
        {"author": ""},
    )
    + feed(
        "clinical",
        {"doctor": "D", "treatment": "T"},
        {"ward": "W", "stay_days": 3},
        "[]",
    )
    + feed(
        "staff_skills", "1,Al,b:HADOOP:b,k:v:w|gender:f|gender:m|bare,extra", "2", None
    )
    + feed(
        "car_rentals",
        {"quantity": 1, "amount": 200.01, "rental_period": {"end_date": "2024-03-31"}},
        {
            "quantity": 1,
            "car": {"year": 2021},
            "rental_period": {"start_date": "2024-04-01"},
        },
        {"quantity": 1, "amount": 200, "car": {"year": 2020}},
        {"quantity": 0, "amount": 900},
    )
)
files("flight_origin_insights", "", ("X", 3, 0.625, 15.0))
files("news_author_activity", "", ("", 2, at(1, 12), 1))
files("news_source_summary", "", ("S", 1, at(1, 12), at(1, 12)), (None, 1, None, None))
files(
    "schema_evolution_load",
    "physician ward stay_days",
    ("D", None, None),
    (None, "W", 3),
)
files("rental_date_dimension", "date_key quarter", (20240331, 1), (20240401, 2))
files("rental_prices_by_location", "", (None, None, 2, 200.01))
files(
    "delimited_collections_load",
    "id prime_skill skill_count knows_hadoop sorted_skills gender detail_keys detail_values",
    (
        "1",
        "b",
        3,
        True,
        ["HADOOP", "b", "b"],
        "f",
        ["bare", "gender", "k"],
        [None, "f", "v:w"],
    ),
    ("2", *[None] * 7),
)

lines_with_header = enumerate(
    ["n,when,gap", "1,2024-03-01,", "2.5,2024-02-30,", "too,short"]
)
make_example_registrar(
    landing_records=table(
        "feed line_no body", *(("any", *line) for line in lines_with_header)
    )
)(
    "csv_schema_inference",
    "position column_name filled text_values inferred_type",
    (1, "n", 2, 0, "double"),
    (2, "when", 2, 1, "string"),
    (3, "gap", 0, 0, "string"),
)

movies = make_example_registrar(
    movies=table(
        "movie_id title genres",
        (1, "One", "G"),
        (2, "Two", "H"),
        (3, "Few", "G"),
        (4, "New", "G"),
    ),
    movie_ratings=table(
        "movie_id user_id rating",
        *((movie, user, 4.0) for movie in (1, 2) for user in range(31)),
        *((3, user, 5.0) for user in range(30)),
        *[(9, 0, 2.0)] * 8,
    ),
    movie_tags=table("movie_id user_id tag", (3, 1, "x"), (4, 2, "x"), (None, 3, None)),
)
movies("best_rated_movies", "", (1, "One", 4.0, 1), (2, "Two", 4.0, 1))
movies(
    "most_rated_movies",
    "movie_id raters rank",
    (1, 31, 1),
    (2, 31, 1),
    (3, 30, 2),
    (9, 1, 3),
)
movies(
    "rating_distribution",
    "",
    ("0.0-2.0", 8, 8.0),
    ("2.5-4.0", 62, 62.0),
    (">4", 30, 30.0),
)
movies("rating_tag_activity", "", (1.0, 2 / 3, "tags_per_movie is higher", 3.23, 25.0))
movies(
    "top_genres_per_rating",
    "",
    (2.0, None, 8),
    (4.0, "G", 31),
    (4.0, "H", 31),
    (5.0, "G", 30),
)
movies("top_tags_per_genres", "", ("G", "x", 2), ("H", None, 1))
movies(
    "taggers_of_unrated_movies",
    "",
    (2,),
    (3,),
    report=("taggers_of_unrated_movies", "user_id 2 3"),
)
movies(
    "movie_coverage_gaps",
    "movie_id gap",
    (1, "rated_not_tagged"),
    (2, "rated_not_tagged"),
    (4, "tagged_not_rated"),
    report=("movies_tagged_not_rated", "movie_id,title,gap 4,New,tagged_not_rated"),
)
movies(
    "untagged_movie_rankings",
    "",
    *(
        (1, best_rated, 4.0, most_rated, 31)
        for best_rated in ("One", "Two")
        for most_rated in ("One", "Two")
    ),
)

sales = make_example_registrar(
    nation=table("n_nationkey n_name", (1, "N")),
    customer=table("c_name c_nationkey", ("Ann", 1), ("Bo", 1), ("Cy", None)),
    supplier=table("s_suppkey s_name", (1, "S")),
    part=table("p_type", ("tin",), (None,)),
    orders=table(
        "o_custkey o_orderdate o_totalprice o_orderstatus",
        (1, at(8), 100.0, "F"),
        (1, at(1), 200.0, "F"),
        (1, at(8), 99.996, "O"),
        (2, at(7), 400.0, None),
        (1, None, None, ""),
    ),
    lineitem=table(
        "l_orderkey l_linenumber l_partkey l_suppkey l_quantity l_extendedprice l_shipdate",
        (1, 1, 1, 1, 2.0, 100.0, at(1)),
        (1, 1, 2, 1, 1.0, 500.0, datetime(1999, 1, 1)),
        (2, 1, None, 1, 0.0, 30.0, at(2)),
        (9, 1, 1, 7, None, None, None),
    ),
)
sales(
    "order_lines_seller_export", "l_orderkey price_category", (1, "Medium"), (2, "Low")
)
sales(
    "customer_order_windows",
    "",
    (1, 1, 100, 400, 100, 200, 200, 200, 100, 400, 300),
    (2, 1, 200, 200, 200, 200, 200, None, 100, 300, 200),
    (3, 1, 100, 400, 100, 200, 200, 100, None, 200, 300),
    (4, 2, 400, 400, 400, 400, 400, None, None, 400, 0),
)
sales(
    "daily_revenue_trend",
    "",
    (day(1), 200, None, 400, 200, 200.0, 200),
    (day(7), 400, 200, 200, 200, 300.0, 600),
    (day(8), 200, 400, None, -200, 800 / 3, 600),
)
sales(
    "global_running_total",
    "",
    (1, 100, 3, 800, 400),
    (2, 200, 2, 600, 800),
    (3, 100, 4, 800, 400),
    (4, 400, 1, 400, 400),
)
sales(
    "yearly_status_sales",
    "",
    (1999, None, 500.0, 1, 500.0),
    (2024, None, 130.0, 2, 65.0),
    (None, None, None, 1, None),
)

prices = [
    (at(2), 4.0),
    (at(1), 1.0),
    (at(1), 2.0),
    (at(3), 8.0),
    (None, 9.0),
    (at(1), math.inf),
]
make_example_registrar(orders=table("o_orderdate o_totalprice", *prices))(
    "order_sequence_frames",
    "",
    (1, 4, 6, 12, 15, 7, 12),
    (2, 1, 1, 3, 3, 1, 15),
    (3, 2, 3, 6, 7, 3, 14),
    (4, 8, 12, 8, 14, 15, 8),
)

employees_case = make_example_registrar(
    employees=table(
        "emp_name manager_id dept_id designation salary hiring_date job_satisfaction attrition",
        ("Sam", None, "D10", "Clerk", 90000, day(1), 2, "Yes"),
        ("Joël", 1, "D10", "Clerk", 90000, None, 3, "Yes"),
        ("Renée", 2, "D10", "Director", 40000, day(1), None, "Yes"),
        ("Sue", None, None, None, None, day(1), 1, "yes"),
    )
)
employees_case("attrition_risk_versions", "version emp_id copies", (0, 1, 1), (1, 1, 2))
employees_case("employee_search", "emp_id position", (1, 2), (2, 1))
employees_case(
    "employee_update_delete", "emp_id salary", (1, 108000), (2, 80000), (4, None)
)
employees_case(
    "employee_node_types",
    "",
    (1, "ROOT", 1, None),
    (2, "INNER", 1, "Sam"),
    (3, "LEAF", 0, "Joël"),
    (4, "LEAF", 0, None),
)
employees_case(
    "department_pay_ranks",
    "emp_id row_num pay_rank dense_pay_rank dept_total",
    (1, 1, 1, 1, 220000),
    (2, 2, 1, 1, 220000),
    (3, 3, 3, 2, 220000),
    (4, 1, 1, 1, None),
)

make_example_registrar(
    customer_feed=table(
        "customer_id customer_address email valid_from file_date",
        ("c", "old", None, day(1), day(1)),
        ("c", "wrong", None, day(5), day(2)),
        ("c", "new", "", day(5), day(3)),
    ),
    travel_bookings=table(
        "booking_id customer_id booking_date",
        (1, "c", day(4)),
        (2, "c", day(5)),
        (3, "c", None),
    ),
)(
    "booking_customer_as_of",
    "booking_id customer_address",
    (1, "old"),
    (2, "new"),
    (3, None),
)
customer_versions = [
    ("c", None, day(1)),
    ("c", None, day(2)),
    ("c", None, day(3)),
    ("c", "", day(3)),
]
make_example_registrar(
    customer_feed=table("customer_id email file_date", *customer_versions)
)(
    "rental_customer_dimension",
    "customer_key email effective_date end_date is_current",
    (1, None, day(1), day(3), False),
    (2, "", day(3), None, True),
)
make_example_registrar(
    travel_bookings=table(
        "booking_id amount", (1, -1), (1, None), (None, 0), (None, 0)
    ),
    customer_feed=[],
)(
    "travel_quality_gate",
    "dataset passed bad_rows",
    *[("bookings", False, n) for n in (1, 1, 2, 4)],
    *[("bookings", True, 0)] * 3,
    ("customers", False, 0),
    *[("customers", True, 0)] * 4,
)

wallet_case = make_example_registrar(
    wallet_transactions=table(
        "batch_no transaction_id transaction_amount transaction_timestamp",
        (1, "t", 1.0, at(2)),
        (3, "t", 2.0, at(2)),
        (3, "t", None, at(3)),
        (5, "t", None, at(3)),
    )
)
wallet_case(
    "incremental_extract", "write_id mark_before", (1, datetime(1900, 1, 1)), (3, at(2))
)
wallet_case(
    "wallet_time_travel",
    "read_kind version transaction_amount",
    ("by_time", 3, None),
    ("by_version", 1, 1.0),
)
wallet_case(
    "wallet_change_feed",
    "commit_version change_type transaction_amount",
    (1, "insert", 1.0),
    (3, "update_postimage", None),
    (3, "update_preimage", 1.0),
    (5, "update_postimage", None),
    (5, "update_preimage", None),
)

spend_events = [(1, "00:02:59"), (2, "00:00:00"), (None, "00:03:00"), (8, "n/a")]
spend_payloads = [
    to_json_if_dict({"amount": amount, "timestamp": f"2024-03-01T{t}"})
    for amount, t in spend_events
]
make_example_registrar(
    topic_messages=table(
        "topic arrived_at payload", *(("spend", at(9), p) for p in spend_payloads)
    )
)(
    "user_window_totals_stream",
    "",
    (None, at(1), at(1, 0, 3), 3),
    (None, at(1, 0, 3), at(1, 0, 6), None),
)


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> None:
    data_dir.mkdir(parents=True)
    for name, records in tables.items():
        schema = pq.read_schema(f"{data_folder('sf0.001')}/{name}.parquet")
        filled_records = [
            dict.fromkeys(KEYS, n) | DEFAULTS | row
            for n, row in enumerate(records, start=1)
        ]
        pq.write_table(
            pa.Table.from_pylist(filled_records, schema), data_dir / f"{name}.parquet"
        )


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    jobs = discover_jobs()
    tmp_dir = tmp_path_factory.mktemp("examples")

    def check_example(name: str) -> None:
        (tables, columns, expected, report), session = (
            EXAMPLES[name],
            spark.newSession(),
        )
        write_tables(tmp_dir / name / "data", tables)
        workspace_args = (
            [Workspace(session, str(tmp_dir / name / "workspace"))] if report else []
        )
        result_df = jobs[name](session, str(tmp_dir / name / "data"), *workspace_args)
        assert rows(result_df, *columns) == expected
        if report:
            (report_file,) = local(workspace_args[0].output(report[0])).glob("part-*")
            assert report_file.read_text().split() == report[1].split()

    with started_cases(request, check_example) as futures:
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_matches_expected_output(request, outcomes, name):
    outcomes[request.node.nodeid].result()
