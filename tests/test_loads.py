"""Tests for what batch jobs write and leave unchanged. All files and records are synthetic."""

import json
import math
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest

from millrace.files import BatchFolder
from millrace.plain_sql import get_job_sql
from millrace.plans import (
    adhoc,
    flights,
    health,
    ingest,
    rentals,
    sales,
    staff,
    travel,
    wallet,
)
from millrace.plans.ingest.orders import DAILY_ORDERS
from millrace.plans.ingest.parcels import TRACKING
from millrace.plans.sales.loads import load_orders
from millrace.plans.travel.gate import DeliveryRejectedError
from millrace.sources.tables import read_table
from millrace.streaming import spend
from millrace.warehouse.versioned import VersionedTable
from tests.support import (
    Interrupted,
    assert_matches_sql,
    data_folder,
    day,
    make_df,
    interrupt,
    make_landing_records,
    local,
    rows,
)


def write_inbox_file(workspace, feed, file_name, *lines):
    texts = (json.dumps(line) if isinstance(line, dict) else line for line in lines)
    (local(workspace.landing(feed).inbox) / file_name).write_text(
        "".join(f"{t}\n" for t in texts)
    )


def test_interrupted_parcel_load_recovers_without_loss_or_duplication(
    workspace, monkeypatch
):
    write_inbox_file(
        workspace,
        "tracking",
        "1.csv",
        TRACKING.header,
        "1,A,,,,,",
        "2,B,,,,,",
        "3,,,,,,",
    )
    ingest.parcel_tracking_load(workspace)
    write_inbox_file(
        workspace,
        "tracking",
        "2.csv",
        TRACKING.header,
        "4,A,,,,,",
        "4,A,,,,,",
        "5,,,,,,",
    )
    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(VersionedTable, "merge", interrupt)
        ingest.parcel_tracking_load(workspace)

    parcels = rows(ingest.parcel_tracking_load(workspace), "order_num", "tracking_num")
    assert parcels == [(2, "B"), (3, None), (4, "A"), (4, "A"), (5, None)]
    assert workspace.table("parcel_stage").read().count() == 3
    assert workspace.landing("tracking").waiting() == []


def test_order_files_are_loaded_once_and_recorded_in_load_history(workspace):
    records = [
        "1,pen,2,Pending,2024-03-01",
        "2,,,,",
        "3,pen,9,Pending,2024-02-30",
        "4,pen",
    ]
    write_inbox_file(
        workspace, "daily_orders", "a b+c.csv", DAILY_ORDERS.header, *records
    )
    ingest.order_files_auto_ingest(workspace)
    write_inbox_file(workspace, "daily_orders", "header only.csv", DAILY_ORDERS.header)
    history_df = ingest.order_files_auto_ingest(workspace)
    assert rows(history_df) == [
        ("a b+c.csv", 4, 2, 2, 2),
        ("header only.csv", 0, 0, 0, 0),
    ]
    landed_df = workspace.spark.read.parquet(workspace.output("landed_orders"))
    assert rows(landed_df, "order_id") == [(1,), (2,)]


def test_header_is_identified_by_position_not_content(workspace):
    write_inbox_file(
        workspace,
        "daily_orders",
        "1.csv",
        "9,pen,9,,",
        "1,pen,2,,",
        DAILY_ORDERS.header,
    )
    assert rows(ingest.order_files_auto_ingest(workspace)) == [("1.csv", 2, 1, 1, 2)]
    quoted_header = ",".join(f'"{name}"' for name in TRACKING.layout)
    write_inbox_file(workspace, "tracking", "1.csv", quoted_header, "1,A,,,,,")
    assert rows(ingest.parcel_tracking_load(workspace), "tracking_num") == [("A",)]


def write_landing_file(folder, file_date, feed, file_name, lines):
    path = folder / f"date={file_date:%Y%m%d}" / f"feed={feed}" / file_name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def test_dated_files_are_loaded_once_regardless_of_arrival_time(
    workspace, tmp_path, monkeypatch
):
    landing = tmp_path / "landing"
    load = partial(
        ingest.dated_files_load, workspace, landing=str(landing), run_date="20240301"
    )
    assert rows(load()) == []
    write_landing_file(landing, day(1), "orders", "a 1+%.csv", ["x", "", "x"])
    write_landing_file(landing, day(2), "orders", "another day.csv", ["x"])
    load()
    write_landing_file(landing, day(1), "news", "b.CSV", [" é "])

    # Simulate a crash after the lines are written but before the file is marked as loaded.
    def add_only_lines(folder, *args, original_add=BatchFolder.add):
        return (
            interrupt()
            if "loaded_files" in folder.path
            else original_add(folder, *args)
        )

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(BatchFolder, "add", add_only_lines)
        load()
    expected_orders = [
        ("orders", day(1), "a 1+%.csv", *line) for line in enumerate(["x", "", "x"])
    ]
    assert rows(load()) == [("news", day(1), "b.CSV", 1, " é "), *expected_orders]


def test_feed_jobs_read_same_records_from_files_and_archive(spark, workspace, tmp_path):
    data_dir = data_folder("sf0.001")
    lines_by_file = defaultdict(list)
    for line in (
        read_table(spark, data_dir, "landing_records").orderBy("line_no").collect()
    ):
        header = (
            '"' + '","'.join(line.body.split(",")) + '"' if line.line_no == 0 else None
        )
        lines_by_file[line.file_date, line.feed, line.file_name].append(
            header or line.body or ""
        )
    for file_key, lines in lines_by_file.items():
        write_landing_file(tmp_path / "landing", *file_key, lines)

    feed_jobs = [flights.flight_bookings_transform, rentals.rental_fact_load]
    feed_jobs += [ingest.retail_sales_merge, ingest.news_articles_load]
    for job in (*feed_jobs, ingest.completed_orders_by_date):
        result_df = job(
            spark, data_dir, workspace, landing=str(tmp_path / "landing")
        ).drop("record_id")
        reference_sql = (
            f"SELECT {', '.join(result_df.columns)} FROM ({get_job_sql(job)})"
        )
        assert_matches_sql(result_df, reference_sql, data_dir)


def test_rerun_loads_late_arriving_files(spark, inputs, workspace):
    def make_sale(day_no, quantity):
        return (
            "retail_sales",
            day_no,
            {"sale_id": "s", "quantity_sold": quantity, "merchant_id": "m"},
        )

    def run_merge(*lines):
        data_dir = inputs(landing_records=make_landing_records(spark, *lines))
        merged_df = ingest.retail_sales_merge(
            spark, data_dir, workspace, run_date=day(2)
        )
        return rows(merged_df, "quantity_sold", "merchant_name", "loaded_on")

    assert run_merge(make_sale(1, 10)) == []
    assert run_merge(make_sale(2, 20)) == [(20, None, day(2))]
    assert run_merge(("merchants", 2, {"merchant_id": "m", "merchant_name": "M"})) == [
        (20, "M", day(2))
    ]


def test_payment_upserts_propagate_idempotently_through_change_feed(
    spark, inputs, workspace
):
    schema = """
        write_id bigint, batch_no int, transaction_id string, merchant_id string,
        transaction_amount double, transaction_status string, wallet_id string,
        transaction_timestamp timestamp_ntz
    """
    changes = [(1, "a", "m", 500.0, "initiated"), (1, "b", "n", 100.0, "initiated")]
    changes += [
        (1, "c", None, math.nan, "initiated"),
        (2, "a", "m", 500.0, "completed"),
    ]
    changes += [(2, "b", "n", 1.0, "completed"), (2, "b", "n", None, "failed")]
    changes += [(3, "a", "m", 500.0, "refunded"), (3, None, "m", 9.0, "completed")]
    writes_df = make_df(
        spark, schema, [(n, *change, None, None) for n, change in enumerate(changes)]
    )
    job_args = spark, inputs(wallet_transactions=writes_df), workspace

    payments_df = wallet.wallet_transactions_upsert(*job_args)
    statuses = rows(payments_df, "transaction_id", "transaction_status")
    assert statuses == [("a", "refunded"), ("b", "failed"), ("c", "initiated")]
    for _ in range(2):
        totals = [("m", 500, -500, 0), ("n", 0, 0, 0), (None, 0, 0, 0)]
        balances = [
            ("m", "refunded", 1, 500),
            ("n", "failed", 1, 0),
            (None, "initiated", 1, 0),
        ]
        assert rows(spend.merchant_totals_stream(*job_args)) == totals
        assert rows(spend.merchant_balances_from_feed(*job_args)) == balances
        # Delete the checkpoint commit files so the streams replay the same changes.
        for commit_file in local(workspace.path("checkpoints")).glob("*/commits/*0*"):
            commit_file.unlink()


def test_customer_merge_updates_only_on_non_null_difference_and_rejects_duplicates(
    spark, inputs, workspace
):
    schema = """
        file_date date, customer_id string, customer_name string, email string, phone_number string,
        customer_address string, valid_from date
    """
    updates = [
        (1, "a", "A", "1"),
        (2, "a", "A", None),
        (3, "a", "A2", None),
        (4, "a", "A2", "4"),
    ]
    updates += [
        (1, "b", "B", "1"),
        (1, "b", "B", "1"),
        (2, "b", "B", ""),
        (1, None, "N", "1"),
    ]
    feed = [
        (day(n), key, name, None, phone, f"of {n}", day(n))
        for n, key, name, phone in updates
    ]
    data_dir = inputs(customer_feed=make_df(spark, schema, feed))
    assert rows(travel.customer_conditional_merge(spark, data_dir, workspace)) == [
        ("a", "A2", None, None, "of 1", day(1), day(3)),
        ("b", "B", None, "", "of 2", day(2), None),
    ]
    rejected_df = spark.read.parquet(workspace.output("refused_customers"))
    assert rows(rejected_df, "customer_id", "file_date") == [("b", day(1))] * 2


def test_only_diseases_that_end_in_cancer_are_loaded(workspace):
    diseases = ["Precancer", "Cancer ", "cancer\n", None, "cancerous"]
    write_inbox_file(
        workspace, "clinical", "1.json", *({"disease": name} for name in diseases), "{"
    )
    ingest.oncology_records_load(workspace)
    write_inbox_file(
        workspace,
        "clinical",
        "2.json",
        {"disease": "Skin CANCER", "diagnosis_date": "n/a"},
    )
    loaded = rows(ingest.oncology_records_load(workspace), "disease", "diagnosis_date")
    assert loaded == [("Precancer", None), ("Skin CANCER", None)]


def test_rides_view_picks_up_new_files_and_keeps_files_on_drop(spark, workspace):
    ride = {"ride_id": "a", "start_location": {"latitude": "n/a", "longitude": 2}}
    write_inbox_file(workspace, "rides", "1.json", ride, "cut off {")
    flat_df = ingest.ride_files_table(workspace)
    assert rows(flat_df, "start_latitude", "start_longitude", "end_latitude") == [
        (None, 2.0, None)
    ]

    write_inbox_file(workspace, "rides", "2.json", {"ride_id": "b"})
    nested_df = workspace.database.read("rides")
    assert rows(nested_df, "ride_id", "start_location.longitude") == [
        ("a", 2.0),
        ("b", None),
    ]
    spark.sql(f"DROP VIEW {workspace.database.qualified('rides')}")
    assert len(workspace.landing("rides").waiting()) == 2


def test_admission_files_are_archived_after_ratios_are_written(spark, workspace):
    patients = [
        ("1", "M", "A"),
        *[("2", "F", "A")] * 2,
        (None, "F", "A"),
        ("3", "m", "B"),
    ]
    admissions_df = make_df(
        spark, "patient_id string, gender string, diagnosis_code string", patients
    )
    admissions_df.write.parquet(f"{workspace.landing('admissions').inbox}/today")
    for _ in range(2):
        ratios_df = health.diagnosis_gender_ratio(workspace)
        assert rows(ratios_df) == [("A", 1, 2, 0.5), ("B", 0, 0, None)]
        assert workspace.landing("admissions").waiting() == []


def test_employee_load_overwrites_employees_and_appends_high_earners(
    workspace, tmp_path
):
    for emp_id in (1, 2):
        input_file = tmp_path / f"delivery-{emp_id}.json"
        input_file.write_text(
            json.dumps([{"emp_id": emp_id, "salary": 60000}, {}], indent=2)
        )
        high_earners_df = staff.employee_catalog_load(workspace, folder=str(input_file))
    assert rows(high_earners_df, "emp_id") == [(1,), (2,)]
    assert rows(workspace.database.read("employees"), "emp_id") == [(2,), (None,)]


def test_completed_orders_overwrite_only_run_date_partition(spark, inputs, workspace):
    lines = [
        ("daily_orders", day_no, f"{day_no},pen,1,Completed,") for day_no in (1, 2)
    ]
    data_dir = inputs(landing_records=make_landing_records(spark, *lines))
    ingest.completed_orders_by_date(spark, data_dir, workspace)
    first_partition = local(workspace.output("completed_orders/run_date=2024-03-01"))
    original_files = sorted(first_partition.iterdir())

    inputs(landing_records=make_landing_records(spark, *lines, first_id=3))
    result_df = ingest.completed_orders_by_date(
        spark, data_dir, workspace, run_date="20240302"
    )
    assert rows(result_df, "record_id", "run_date") == [
        (1, day(1)),
        (2, day(2)),
        (4, day(2)),
    ]
    assert sorted(first_partition.iterdir()) == original_files


@pytest.mark.parametrize(
    "job", [travel.travel_booking_fact, travel.travel_customer_history]
)
@pytest.mark.parametrize("number", [3, 30], ids=["faulty", "missing"])
def test_rejected_travel_delivery_fails_without_writing(spark, workspace, job, number):
    with pytest.raises(DeliveryRejectedError, match="bookings"):
        job(spark, data_folder("sf0.001"), workspace, arrival_date=day(number))
    assert not local(workspace.path("tables")).exists()


def test_rental_fact_references_customer_version_effective_on_file_date(
    spark, workspace
):
    data_dir = data_folder("sf0.001")
    for day_no in (2, 2, 6):
        rentals.rental_fact_load(spark, data_dir, workspace, run_date=day(day_no))
    landing_df = spark.read.parquet(f"{data_dir}/landing_records.parquet")
    customers_df = workspace.table("rental_customers").read()
    facts_df = workspace.table("rental_fact").read().join(landing_df, "record_id")
    joined = facts_df.join(customers_df, "customer_key").collect()
    assert {row.file_date for row in joined} == {day(2), day(6)}
    assert len({row.record_id for row in joined}) == len(joined)
    assert all(
        row.effective_date <= row.file_date < (row.end_date or day(31))
        for row in joined
    )


@pytest.mark.parametrize("runs", [[None], [1, 2, 2, 3], [3, 1]], ids=str)
def test_date_with_no_remaining_transactions_keeps_last_totals(
    spark, inputs, workspace, runs
):
    changes = [(1, "a", 1, 1.0), (1, "b", 1, 2.0), (2, "a", 2, 4.0), (3, "b", 3, 8.0)]
    changes.append((3, "a", 2, None))
    schema = """
        write_id bigint, batch_no int, transaction_id string, transaction_timestamp timestamp_ntz,
        transaction_amount double, transaction_status string
    """
    writes = [
        (
            write_id,
            batch,
            transaction_id,
            datetime(2024, 3, day_no),
            amount,
            "completed",
        )
        for write_id, (batch, transaction_id, day_no, amount) in enumerate(changes)
    ]
    data_dir = inputs(wallet_transactions=make_df(spark, schema, writes))
    for batch_no in runs:
        daily_df = wallet.settled_transactions_daily(
            spark, data_dir, workspace, batch_no=batch_no
        )
    totals = [
        (day(1), Decimal(2), 1, 0),
        (day(2), None, 1, 0),
        (day(3), Decimal(8), 1, 0),
    ]
    assert rows(daily_df) == totals


def test_each_order_load_creates_new_table_version(spark, inputs, workspace):
    def make_orders(*values):
        return make_df(
            spark,
            "o_orderkey int, o_orderpriority string, o_orderstatus string",
            values,
        )

    priorities = {1: "high", 2: None, 3: "low", 4: "high"}
    data_dir = inputs(
        orders=make_orders(
            *((key, priority, "O") for key, priority in priorities.items())
        )
    )
    filters_by_mode = {
        "overwrite": "<= 2",
        "append": "= 3",
        "overwrite_partitions": "= 4",
    }
    for mode, key_filter in filters_by_mode.items():
        sales.order_table_load(
            spark, data_dir, workspace, mode=mode, condition=f"o_orderkey {key_filter}"
        )
    load_orders(workspace, make_orders((2, None, "F"), (5, "low", "F")), "merge")

    history_df = adhoc.table_history(workspace, table="orders")
    assert rows(history_df, "version", "operation") == list(
        enumerate([*filters_by_mode, "merge"])
    )
    snapshot_df = adhoc.table_rows(workspace, table="orders", version=1)
    assert rows(snapshot_df, "o_orderkey") == [(1,), (2,), (3,)]
    expected = [(2, None, "F"), (3, "low", "O"), (4, "high", "O"), (5, "low", "F")]
    assert rows(adhoc.table_rows(workspace, table="orders")) == expected


def test_country_partition_overwrite_removes_its_other_years(spark, workspace):
    load = partial(
        sales.country_partitions_load, spark, data_folder("sf0.001"), workspace
    )
    before = rows(load(condition="country IN ('NATION_1', 'NATION_2')"))
    after = rows(load(country="NATION_1", condition="order_year = 1996"))
    assert (
        after
        == [row for row in before if row[0] == "NATION_2" or row[1] == 1996]
        != before
    )


def test_revenue_lookup_is_callable_from_sql(spark):
    revenues = dict(
        sales.supplier_revenue_lookup(spark, data_folder("sf0.001")).collect()
    )
    result_df = spark.sql(
        "SELECT seller_revenue(3), seller_revenue(-1), seller_revenue(NULL)"
    )
    assert rows(result_df) == [(revenues[3], None, None)]


def test_tables_are_isolated_by_environment(spark, workspace):
    data_dir = data_folder("sf0.001")
    flights.flight_route_insights(
        spark, data_dir, workspace, environment="prod", table="routes"
    )
    table_names = (
        workspace.environment(env).database.qualified("routes")
        for env in ("prod", "dev")
    )
    assert [spark.catalog.tableExists(name) for name in table_names] == [True, False]
