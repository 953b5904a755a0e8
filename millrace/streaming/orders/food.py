"""Event-time interval join of food orders and payments.

Each micro-batch is joined with itself and with buffered messages that can still match. The buffer
is a table rather than Spark's state store, whose partitioning is fixed by key, so a skewed order ID
can be spread across multiple tasks in any batch where it becomes a hot key.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import epoch_micros, timestamp_ntz_lit
from millrace.operators.joins import many_to_many_join
from millrace.sources.fields import DOUBLE, EPOCH_MILLIS, INT, TEXT
from millrace.sources.topics import ARRIVAL_ORDER, Topic, get_arrival_watermark
from millrace.streaming.jobs import consumes
from millrace.streaming.runner import ResultFn, Streams
from millrace.streaming.state import RowStateStore
from millrace.workspace import Workspace

FOOD_ORDERS = Topic(
    "food_orders",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_total": DOUBLE,
        "order_items": [{"item_name": TEXT, "quantity": INT, "price": DOUBLE}],
        "order_time": EPOCH_MILLIS,
    },
)
FOOD_PAYMENTS = Topic(
    "food_payments",
    {
        "payment_id": TEXT,
        "order_id": TEXT,
        "payment_amount": DOUBLE,
        "payment_method": TEXT,
        "payment_time": EPOCH_MILLIS,
    },
)

MAX_GAP = timedelta(hours=24)
MAX_LATENESS = timedelta(hours=24)

# State retention: no match can arrive more than this long after a message's event time.
HORIZON = MAX_GAP + MAX_LATENESS

PAID_ORDERS = "paid_food_orders"


def food_events(messages: DataFrame) -> DataFrame:
    """Union both topics' joinable events, with ``event_time`` and an ``order`` or ``payment``."""

    def select_events(topic: Topic, event_type: str) -> DataFrame:
        fields = (field for field in topic.layout if field != "order_id")
        return topic.records(messages).select(
            F.lit(topic.name).alias("topic"),
            *ARRIVAL_ORDER,
            "order_id",
            F.col(f"{event_type}_time").alias("event_time"),
            F.struct(
                F.col("message_id").alias(f"{event_type}_message_id"), *fields
            ).alias(event_type),
        )

    orders = select_events(FOOD_ORDERS, "order")
    payments = select_events(FOOD_PAYMENTS, "payment")
    is_on_time = F.col("arrived_at") <= F.col("event_time") + MAX_LATENESS
    events = orders.unionByName(payments, allowMissingColumns=True)
    return events.filter(is_on_time & F.col("order_id").isNotNull())


def join_orders_to_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Join orders to payments with the same order ID and an event time within ``MAX_GAP``.

    Either input may contain both event types; only the relevant type is used. Event time is split
    into buckets of ``2 * MAX_GAP``, and each payment's match window overlaps two of them. The
    bucket is part of the join key, so an order ID's messages are compared only within a bucket.
    """
    event_time = F.col("event_time")

    def to_bucket(timestamp: Column) -> Column:
        return epoch_micros(timestamp) - F.pmod(
            epoch_micros(timestamp), 2 * MAX_GAP // timedelta.resolution
        )

    payment_bucket = F.explode(
        F.array(to_bucket(event_time - MAX_GAP), to_bucket(event_time + MAX_GAP))
    )
    orders = orders.select(
        "order_id", to_bucket(event_time).alias("period"), "order"
    ).dropna()
    payments = payments.select(
        "order_id", payment_bucket.alias("period"), "payment"
    ).dropna()
    pairs = _flatten_events(many_to_many_join(orders, payments, ["order_id", "period"]))
    return pairs.filter(F.abs(F.col("payment_time") - F.col("order_time")) <= MAX_GAP)


def _flatten_events(events: DataFrame) -> DataFrame:
    return events.select("order_id", "order.*", "payment.*")


@consumes(FOOD_ORDERS, FOOD_PAYMENTS, in_order=True)
def food_payment_matching(messages: DataFrame, streams: Streams) -> ResultFn:
    """Publish matched order-payment pairs, including order items, to ``paid_food_orders``."""
    events = food_events(messages)
    state = RowStateStore(streams.workspace, "food_messages", events.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= state.step or not (
            watermark := get_arrival_watermark(batch_df, streams.broker is not None)
        ):
            return
        buffered_df = state.read()
        pairs = join_orders_to_payments(batch_df, batch_df.union(buffered_df))
        if state.step >= 0:
            pairs = pairs.union(join_orders_to_payments(buffered_df, batch_df))
        # Future-dated events can outlive their state slot, so carry them over to the new one.
        unexpired_df = batch_df.union(state.read(watermark)).filter(
            F.col("event_time") + HORIZON >= timestamp_ntz_lit(watermark)
        )
        publish = partial(
            streams.publish_batch, PAID_ORDERS, pairs, "order_id", batch_id
        )
        expires_at = min(watermark, datetime.max - HORIZON) + HORIZON
        state.finish(batch_id, unexpired_df, publish, now=watermark, until=expires_at)

    streams.for_each_batch("food_payment_matching", events, process_batch, reused=True)
    return partial(
        streams.published_batches, PAID_ORDERS, _flatten_events(events).schema
    )


def food_order_payment_join(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Join streamed food orders with the payments made within 24 hours before or after them.

    Messages arriving more than 24 hours after their event time are dropped, which allows old join
    state to be evicted. Duplicate messages produce duplicate pairs. Returns the published pairs.
    """
    return food_payment_matching.backfill(spark, data_dir, workspace).select(
        "order_message_id",
        "payment_message_id",
        "order_id",
        "customer_id",
        "order_total",
        F.array_size("order_items").alias("item_count"),
        "order_time",
        "payment_id",
        "payment_amount",
        "payment_method",
        "payment_time",
    )
