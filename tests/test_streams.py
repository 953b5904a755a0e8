"""Tests for streaming jobs on small message logs. All messages, valid or invalid, are synthetic."""

import json
import random
from collections import Counter
from datetime import timedelta
from itertools import batched, count

import pytest

from millrace.functions.times import EPOCH
from millrace.operators import skew
from millrace.sources.topics import Broker
from millrace.streaming.jobs import OUT_OF_ORDER_MESSAGE
from millrace.streaming.log import broker_topic_connect, message_ingest_restart
from millrace.streaming.logistics.trips import truck_trips, truck_trips_of_vehicle
from millrace.streaming.members import member_age_filter_stream
from millrace.streaming.members.records import member_age_filter, member_cleaning
from millrace.streaming.orders import purchase_event_routing, shop_orders_rejected
from millrace.streaming.orders.events import Route, item_counts, large_orders
from millrace.streaming.orders.food import food_events, food_payment_matching
from millrace.streaming.orders.matching import (
    order_events,
    order_payment_matching,
    match_order_payment_events,
)
from millrace.streaming.orders.shop import shop_orders
from millrace.streaming.products.inventory import inventory_state
from millrace.streaming.products.prices import product_prices
from millrace.streaming.runner import Streams
from millrace.streaming.spend.totals import closed_user_windows, user_totals
from millrace.streaming.state import RowStateStore
from tests.support import START, interrupt, local, make_message_log, rows

MINUTES_PER_DAY = 24 * 60


def replay(job, workspace, messages, slices=1):
    """Archive the messages in batches, in arrival order, and run the job after each batch."""
    indexed_messages = sorted(
        enumerate(messages, start=1), key=lambda entry: entry[1][1]
    )
    for batch in batched(indexed_messages, -(-len(indexed_messages) // slices)):
        result_df = archive_messages_and_run_job(job, workspace, dict(batch))
    return result_df


def archive_messages_and_run_job(job, workspace, messages_by_id):
    """Append the messages, keyed by ID, to the archive as one file and run the job's backfill."""
    log_df = make_message_log(
        workspace.spark, *messages_by_id.values(), ids=messages_by_id
    )
    log_df.coalesce(1).write.mode("append").parquet(
        workspace.path("data", "topic_messages.parquet")
    )
    return job.backfill(workspace.spark, workspace.path("data"), workspace)


def held(workspace, name, parse_events):
    return RowStateStore(
        workspace, name, parse_events(make_message_log(workspace.spark)).schema
    ).read()


def output(workspace, name):
    return workspace.spark.read.parquet(workspace.output(name))


def state(workspace, name):
    checkpoint_path = workspace.path("checkpoints", name)
    return workspace.spark.read.load(checkpoint_path, "statestore")


def generate_orders_and_payments(num_messages, duration_minutes, orders_per_payment):
    rng = random.Random(12)
    topics = ["orders"] * orders_per_payment + ["payments"]
    order_ids = ["hot"] * 6 + ["a", "b", "c", None]
    payloads = (
        {"order_id": rng.choice(order_ids), "amount": n} for n in range(num_messages)
    )
    return [
        (rng.choice(topics), rng.randrange(duration_minutes), payload)
        for payload in payloads
    ]


def compute_expected_matches(messages):
    """Return (payment, order) pairs, expired orders and orphan payments, identified by amount."""
    pending, pairs, expired, orphans = {}, [], [], []
    for topic, minute, payload in sorted(messages, key=lambda message: message[1]):
        order_id = payload["order_id"]
        amount = payload["amount"]
        expired_ids = [
            key for key, (ordered_at, _) in pending.items() if minute > ordered_at + 15
        ]
        expired += [pending.pop(key)[1:] for key in expired_ids]
        if topic == "orders" and order_id is not None:
            pending.setdefault(order_id, (minute, amount))
        elif order_id in pending:
            pairs.append((amount, pending.pop(order_id)[1]))
        elif order_id is not None:
            orphans.append((amount,))
    return sorted(pairs), sorted(expired), sorted(orphans)


@pytest.mark.parametrize("slices", [1, 4])
def test_order_payment_matching_equals_sequential_reference(workspace, slices):
    messages = generate_orders_and_payments(400, 400, orders_per_payment=3)
    paid_df = replay(order_payment_matching, workspace, messages, slices)
    assert compute_expected_matches(messages) == (
        rows(paid_df, "payment_amount", "order_amount"),
        rows(output(workspace, "lapsed_orders"), "order_amount"),
        rows(output(workspace, "orphan_payments"), "payment_amount"),
    )


def test_order_payment_matching_handles_many_consecutive_expirations(spark):
    messages = generate_orders_and_payments(600, 600, orders_per_payment=25)
    paid_df = match_order_payment_events(
        order_events(make_message_log(spark, *messages))
    ).dropna()
    pairs = rows(paid_df, "payment.payment.payment_amount", "wait.order.order_amount")
    assert pairs == compute_expected_matches(messages)[0]


def run_streaming_match(workspace, *batches):
    """Run order-payment matching on the given micro-batches, simulating a broker with files."""
    spark = workspace.spark
    source_dir = workspace.path("live")
    message_ids = count(0, 1 << 20)
    for batch in batches:
        messages = [
            (topic, minute, {"order_id": order_id}) for topic, minute, order_id in batch
        ]
        log_df = make_message_log(spark, *messages, ids=message_ids)
        log_df.coalesce(1).write.mode("append").parquet(source_dir)
    stream_df = (
        spark.readStream.schema(log_df.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(source_dir)
    )
    runner = Streams(workspace, None, Broker("never contacted"))
    return runner.run(order_payment_matching.start, stream_df)


def test_live_payment_is_buffered_until_its_order_is_read(workspace):
    # The payments partition is ahead of the orders partition at the end of the first micro-batch.
    first_batch = [("orders", 0, "a"), ("payments", 5, "b")]
    paid_df = run_streaming_match(
        workspace, first_batch, [("orders", 3, "b")], [("orders", 9, "c")]
    )
    assert rows(paid_df, "order_id") == [("b",)]
    assert (
        len(list(local(workspace.path("state", "waiting_orders")).glob("slot-*"))) == 1
    )


def test_single_live_order_matches_payment_once_job_catches_up(workspace):
    paid_df = run_streaming_match(workspace, [("orders", 0, "a"), ("payments", 5, "a")])
    assert rows(paid_df, "order_id") == [("a",)]
    assert rows(held(workspace, "waiting_orders", order_events)) == []


def test_order_expires_only_after_timeout_even_when_malformed_messages_advance_time(
    workspace,
):
    first_batch = {1: ("orders", 0, {"order_id": "a"}), 2: ("payments", 15, "{")}
    archive_messages_and_run_job(order_payment_matching, workspace, first_batch)
    assert rows(output(workspace, "lapsed_orders")) == []
    archive_messages_and_run_job(
        order_payment_matching, workspace, {3: ("payments", 16, "{")}
    )
    expired = rows(
        output(workspace, "lapsed_orders"), "order_id", "waiting_since", "lapsed_at"
    )
    assert expired == [("a", START, START + timedelta(minutes=15))]


def test_ordered_job_accepts_message_at_high_water_mark_and_rejects_older(workspace):
    archive_messages_and_run_job(
        order_payment_matching, workspace, {1: ("orders", 5, {"order_id": "a"})}
    )
    boundary_batch = {
        2: ("payments", 5, {"order_id": "a"}),
        3: ("another topic", 0, "{}"),
    }
    assert rows(
        archive_messages_and_run_job(order_payment_matching, workspace, boundary_batch),
        "order_id",
    ) == [("a",)]
    with pytest.raises(Exception, match=f"message 4 {OUT_OF_ORDER_MESSAGE}"):
        archive_messages_and_run_job(
            order_payment_matching, workspace, {4: ("orders", 4, {"order_id": "a"})}
        )


def test_raw_table_ingests_messages_at_high_water_mark_and_from_late_files(
    spark, inputs, workspace
):
    for first_id, minutes in ((1, [0, 9]), (3, [9, 10]), (5, [1])):
        log_df = make_message_log(
            spark, *(("any", minute, "x") for minute in minutes), first_id=first_id
        )
        summary_df = message_ingest_restart(
            spark, inputs(topic_messages=log_df), workspace
        )
    assert rows(summary_df, "messages", "distinct_messages") == [(5, 5)]


def test_state_retains_only_pending_orders(workspace):
    events = [("orders", 0, "lapsed"), ("orders", 1, "waiting"), ("orders", 2, "paid")]
    events.append(("payments", 16, "paid"))
    messages = [
        (topic, minute, {"order_id": order_id}) for topic, minute, order_id in events
    ]
    replay(order_payment_matching, workspace, messages)
    state_df = held(workspace, "waiting_orders", order_events)
    assert rows(state_df, "order_id") == [("waiting",)]


@pytest.mark.parametrize("sampled_share", [0.0, 1.0], ids=["plain", "salted"])
def test_food_orders_join_all_payments_within_one_day_and_expired_state_is_evicted(
    workspace, monkeypatch, sampled_share
):
    monkeypatch.setattr(skew, "SAMPLED_SHARE", sampled_share)
    rng, events = random.Random(13), []
    for _ in range(160):
        minute, delay = MINUTES_PER_DAY // 2 * rng.randrange(20), rng.choice(
            [0, 5, MINUTES_PER_DAY, MINUTES_PER_DAY + 1]
        )
        order_id = rng.choice(["hot", "hot", "a", "b", None])
        events.append(
            (rng.choice(["order", "payment"]), minute, minute + delay, order_id)
        )
    # Far-future event timestamps must not cause other events to be treated as late.
    events += [
        ("order", 99 * MINUTES_PER_DAY, 0, "future"),
        ("payment", 99 * MINUTES_PER_DAY, 0, "future"),
    ]

    def make_message(event_type, minute, arrival_minute, order_id):
        epoch_ms = (START + timedelta(minutes=minute) - EPOCH) // timedelta(
            milliseconds=1
        )
        return (
            f"food_{event_type}s",
            arrival_minute,
            {"order_id": order_id, f"{event_type}_time": epoch_ms},
        )

    def iter_on_time_events(target_type):
        for message_id, (event_type, minute, arrival_minute, order_id) in enumerate(
            events, start=1
        ):
            if (
                event_type == target_type
                and order_id
                and arrival_minute <= minute + MINUTES_PER_DAY
            ):
                yield message_id, minute, order_id

    expected = [
        (order_message_id, payment_message_id)
        for order_message_id, ordered_at, order_id in iter_on_time_events("order")
        for payment_message_id, paid_at, paid_order_id in iter_on_time_events("payment")
        if order_id == paid_order_id and abs(ordered_at - paid_at) <= MINUTES_PER_DAY
    ]
    messages = [make_message(*event) for event in events]
    matched_df = replay(food_payment_matching, workspace, messages, slices=3)
    assert rows(matched_df, "order_message_id", "payment_message_id") == expected
    state_df = held(workspace, "food_messages", food_events)
    assert rows(state_df, "event_time")[0][0] >= START + timedelta(days=7)


def test_closed_windows_count_all_on_time_messages_and_are_evicted_from_state(
    workspace,
):
    rng, messages = random.Random(14), []
    on_time_counts, all_counts, max_event_time = (
        Counter(),
        Counter(),
        START - timedelta(days=1),
    )
    for minute in range(120):
        user, delay = rng.choice("ab"), rng.choice([0, 0, 9, 40])
        spent_at = START + timedelta(minutes=minute - delay)
        payload = {"user_id": user, "amount": 2, "timestamp": spent_at.isoformat()}
        messages += [
            ("spend", minute, payload),
            ("spend", minute, {**payload, "amount": None}),
        ]
        window = (user, spent_at - timedelta(minutes=spent_at.minute % 3))
        all_counts[window] += 1
        on_time_counts[window] += spent_at > max_event_time - timedelta(minutes=10)
        max_event_time = max(max_event_time, spent_at)

    closed_rows = rows(replay(closed_user_windows, workspace, messages, slices=3))
    counts = Counter(
        {(user, start): num_events for user, start, _, num_events, _ in closed_rows}
    )
    assert len(counts) == len(closed_rows) and counts <= all_counts
    assert all(total == 2 * num_events for *_, num_events, total in closed_rows)
    expired = [
        window
        for window in on_time_counts
        if window[1] < max_event_time - timedelta(minutes=13)
    ]
    assert all(counts[window] >= on_time_counts[window] for window in expired)
    assert state(workspace, "closed_user_windows").count() <= len(all_counts) - len(
        expired
    )


def test_batch_replayed_after_crash_is_not_double_counted(workspace):
    messages = [
        ("spend", minute, {"user_id": "a", "amount": 10**minute}) for minute in range(3)
    ]
    replay(user_totals, workspace, messages[:2], slices=2)
    # Delete the commit record to simulate a crash just after the batch was written.
    for commit_file in local(
        workspace.path("checkpoints", "user_totals", "commits")
    ).glob("*1*"):
        commit_file.unlink()
    assert rows(
        archive_messages_and_run_job(user_totals, workspace, {3: messages[2]})
    ) == [("a", 111)]


def test_job_rejects_source_change_to_avoid_double_counting(spark, workspace, inputs):
    message = ("spend", 0, {"user_id": "a", "amount": 1})
    user_totals.backfill(
        spark, inputs(topic_messages=make_message_log(spark, message)), workspace
    )
    with pytest.raises(ValueError, match="not a broker"):
        broker_topic_connect(
            spark, "", workspace, job="user_totals", broker=Broker("never used")
        )


def test_query_failure_stops_other_queries(spark, workspace, inputs):
    log_df = make_message_log(spark, ("members", 0, {"age": 30}))
    stream_df = spark.readStream.schema(log_df.schema).parquet(
        f"{inputs(log=log_df)}/log.parquet"
    )

    def start_queries(runner):
        runner.for_each_batch("failing", stream_df, interrupt)
        return member_age_filter.start(stream_df, runner)

    with pytest.raises(Exception, match="Interrupted"):
        Streams(workspace, interval="1 second").run(start_queries)
    assert spark.streams.active == []


def test_inventory_follows_arrival_order_across_batches(workspace):
    changes = [
        ("added", "a"),
        ("added", "b"),
        ("removed", "a"),
        ("removed", "c"),
        ("counted", "b"),
    ]
    changes += [("added", None), ("removed", "b"), ("added", "a")]
    events = [
        {
            "event_type": f"product_{action}",
            "product": {"product_id": product_id, "quantity": n},
        }
        for n, (action, product_id) in enumerate(changes)
    ]
    messages = [("inventory", n // 3, event) for n, event in enumerate(events)]
    inventory_df = replay(inventory_state, workspace, messages, slices=3)
    assert rows(inventory_df, "product_id", "quantity") == [("a", 7)]


def test_inventory_follows_message_arrival_order_with_late_files(workspace):
    def make_event(action, product_id, minute):
        product = {"product_id": product_id}
        return (
            "inventory",
            minute,
            {"event_type": f"product_{action}", "product": product},
        )

    archive_messages_and_run_job(
        inventory_state,
        workspace,
        {3: make_event("added", "a", 5), 4: make_event("added", "b", 5)},
    )
    archive_messages_and_run_job(
        inventory_state, workspace, {5: make_event("removed", "a", 5)}
    )
    late_batch = {
        1: make_event("added", "a", 0),
        2: make_event("removed", "b", 5),
        6: make_event("added", "c", 0),
    }
    assert rows(
        archive_messages_and_run_job(inventory_state, workspace, late_batch),
        "product_id",
    ) == [("b",), ("c",)]


def test_late_file_updates_first_trip_but_does_not_overwrite_newer_order_status(
    workspace,
):
    order = {"order_id": "a" * 32, "customer_id": "b" * 32}
    order["order_purchase_timestamp"] = "2024-03-01 10:00:00"
    for minute in (5, 1):
        batch = {minute: ("trips", minute, {"booking_id": "7"})}
        batch[minute + 1] = (
            "shop_orders",
            minute,
            {**order, "order_status": f"at {minute}"},
        )
        trips_df = archive_messages_and_run_job(truck_trips, workspace, batch)
        orders_df = shop_orders.backfill(
            workspace.spark, workspace.path("data"), workspace
        )
    assert (rows(trips_df, "message_id"), rows(orders_df, "order_status")) == (
        [(1,)],
        [("at 5",)],
    )


def test_keeps_first_valid_trip_per_booking(workspace):
    trips = [
        {"booking_id": 7},
        {"booking_id": "7", "vehicle_no": "V"},
        {"booking_id": "7"},
        "{",
    ]
    replay(
        truck_trips,
        workspace,
        [("trips", n, trip) for n, trip in enumerate(trips)],
        slices=2,
    )
    trips_df = truck_trips_of_vehicle(workspace, vehicle_no="V")
    assert rows(trips_df, "booking_id", "message_id", "origin") == [
        ("7", 2, "unknown value")
    ]
    reasons = [(1, "booking_id is missing or not text"), (4, "malformed")]
    assert (
        rows(output(workspace, "trips_rejected"), "message_id", "reject_reason")
        == reasons
    )


def test_rejected_shop_orders_report_first_validation_error(spark, inputs):
    valid_order = {
        "order_id": "a" * 32,
        "customer_id": "B-" * 32,
        "order_approved_at": None,
    }
    valid_order["order_purchase_timestamp"] = "2024-03-01 10:00:00"
    invalid_by_reason = {
        "malformed": "not JSON",
        "order_id is not a UUID": {
            **valid_order,
            "order_id": "a" * 31,
            "customer_id": None,
        },
        "customer_id is not a UUID": {**valid_order, "customer_id": 10**31},
        "order_purchase_timestamp is missing": {
            **valid_order,
            "order_purchase_timestamp": None,
        },
        "order_purchase_timestamp is not a time": {
            **valid_order,
            "order_purchase_timestamp": "n/a",
        },
        "order_approved_at is not a time": {**valid_order, "order_approved_at": 5},
    }
    log_df = make_message_log(
        spark,
        *(
            ("shop_orders", 0, payload)
            for payload in (*invalid_by_reason.values(), valid_order)
        ),
    )
    rejected_df = shop_orders_rejected(spark, inputs(topic_messages=log_df))
    assert rows(rejected_df, "message_id", "reject_reason") == list(
        enumerate(invalid_by_reason, start=1)
    )
    assert (
        rows(rejected_df, "message_id", "payload")
        == rows(log_df, "message_id", "payload")[:-1]
    )


def test_large_orders_are_forwarded_as_json_and_invalid_orders_are_rejected(workspace):
    orders = [
        {"order_id": 9, "order_status": "New", "total_price": p}
        for p in (100, 100.5, "n/a")
    ]
    replay(large_orders, workspace, [("order_events", 0, order) for order in orders])
    ((key, value),) = rows(output(workspace, "large_orders"))
    assert (key, json.loads(value)) == ("9", {"message_id": 2, **orders[1]})
    rejected_df = output(workspace, "large_orders_rejected")
    assert rows(rejected_df, "message_id", "reject_reason") == [
        (3, "no valid total_price")
    ]


def test_shirt_orders_stream_requires_exact_item_match(workspace):
    items = ["Shirt", "shirt", "Shirt ", None, "Shirt"]
    messages = [
        ("order_events", 0, {"order_id": n, "item": item})
        for n, item in enumerate(items)
    ]
    counts_df = replay(item_counts, workspace, messages)
    assert rows(counts_df) == [("Shirt", 2), ("Shirt ", 1), ("shirt", 1)]
    assert rows(output(workspace, "shirt_orders"), "key") == [("0",), ("4",)]


def test_routing_uses_custom_pattern_and_fields(spark, inputs):
    events = [
        {"order_type": order_type, "order_id": 5}
        for order_type in ("RETURNED", " RETURN", None)
    ]
    log_df = make_message_log(spark, *(("order_events", 0, event) for event in events))
    route = Route(
        "returns", {"number": "order_id"}, {"order_type": "RETURN"}, {"order_id": 4}
    )
    routed_df = purchase_event_routing(
        spark, inputs(topic_messages=log_df), route=route
    )
    assert (routed_df.columns, rows(routed_df)) == (["message_id", "number"], [(1, 5)])


def test_member_cleaning_fills_missing_fields_with_defaults(workspace):
    cleaned_df = replay(
        member_cleaning, workspace, [("members", 0, {}), ("members", 0, "[]")]
    )
    defaults = (
        1,
        "",
        "",
        0,
        "",
        None,
        EPOCH,
        0,
        0.0,
        False,
        START,
        EPOCH,
        "Standard",
        0,
    )
    assert rows(cleaned_df) == [defaults]
    assert rows(output(workspace, "members_rejected"), "message_id") == [(2,)]


def test_halved_prices_use_half_even_rounding_on_exact_float_value(workspace):
    products = [
        ("Category A", 12.99),
        ("CATEGORY A", 10.25),
        ("category a ", 10.25),
        (None, None),
    ]
    messages = [
        ("products", 0, {"category": category, "price": price})
        for category, price in products
    ]
    prices = rows(replay(product_prices, workspace, messages), "message_id", "price")
    assert prices == [(1, 6.49), (2, 5.12), (3, 10.25), (4, None)]


def test_starting_offset_requires_broker(spark):
    with pytest.raises(ValueError, match="need a broker"):
        broker_topic_connect(spark, "", start_from="latest")


def test_age_filter_tails_archive_with_custom_trigger_interval(
    spark, inputs, monkeypatch
):
    def process_two_batches(runner):
        (query,) = runner.queries
        query.processAllAvailable()
        inputs(
            topic_messages=make_message_log(
                spark, ("members", 1, {"age": 26}), first_id=3
            )
        )
        query.processAllAvailable()
        triggers.append(query._jsq.streamingQuery().trigger().toString())

    monkeypatch.setattr(Streams, "wait", process_two_batches)
    members = [("members", 0, {"age": 25}), ("members", 0, '{"age": 1, "age": 30}')]
    data_dir = inputs(topic_messages=make_message_log(spark, *members))
    triggers = []
    filtered_df = member_age_filter_stream(
        spark, data_dir, follow=True, interval="250 milliseconds"
    )
    assert rows(filtered_df, "message_id", "age") == [(2, 30), (3, 26)]
    assert triggers == ["ProcessingTimeTrigger(250)"]
