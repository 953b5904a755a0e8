"""Match each order with the payment that arrives within its 15-minute payment window.

Per order id, in arrival order: an order becomes pending unless one is pending already; an on-time
payment matches the pending order; any other payment is an orphan; and after a match or an expiry a
resent order opens a new payment window.

Matching is set-based rather than sequential, so an id may have any number of messages. Running
counts give each order its position, whether a payment would arrive within its window, and the order
that would succeed it on expiry. The orders that become pending are the first for the id, the first
after each payment, and all of their transitive successors.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.files import BatchFolder
from millrace.functions.times import timestamp_ntz_lit
from millrace.operators.windows import with_running_sums
from millrace.session import materialize, run_concurrently
from millrace.sources.fields import INT, TEXT
from millrace.sources.topics import ARRIVAL_ORDER, Topic, get_arrival_watermark
from millrace.streaming.jobs import consumes
from millrace.streaming.runner import ResultFn, Streams
from millrace.streaming.state import RowStateStore
from millrace.workspace import Workspace

ORDERS = Topic(
    "orders",
    {
        "order_id": TEXT,
        "order_date": TEXT,
        "created_at": TEXT,
        "customer_id": TEXT,
        "amount": INT,
    },
)
PAYMENTS = Topic(
    "payments",
    {
        "payment_id": TEXT,
        "order_id": TEXT,
        "payment_date": TEXT,
        "created_at": TEXT,
        "amount": INT,
    },
)

PAYMENT_TIMEOUT = timedelta(minutes=15)

_ORDER_SCHEMA = (
    "order_date string, created_at string, customer_id string, order_amount int"
)
_PAYMENT_SCHEMA = "payment_id string, payment_date string, payment_amount int"
OUTPUTS = {
    "paid_orders": f"payment_message_id bigint, order_id string, {_ORDER_SCHEMA}, {_PAYMENT_SCHEMA}",
    "lapsed_orders": f"""
        order_message_id bigint, order_id string, {_ORDER_SCHEMA},
        waiting_since timestamp_ntz, lapsed_at timestamp_ntz
    """,
    "orphan_payments": f"""
        payment_message_id bigint, arrived_at timestamp_ntz, order_id string, {_PAYMENT_SCHEMA}
    """,
}

_POSITION_KEYS = ["order_id", "place"]


def order_events(messages: DataFrame) -> DataFrame:
    """Union both topics into events with an ``order`` or a ``payment`` struct.

    Events without an order id only advance the watermark.
    """
    amount = F.col("amount")
    order = F.struct(
        "order_date", "created_at", "customer_id", amount.alias("order_amount")
    )
    payment = F.struct("payment_id", "payment_date", amount.alias("payment_amount"))
    common_cols = ["order_id", *ARRIVAL_ORDER]
    orders, payments = (
        topic.parse(messages).select(
            F.lit(topic.name).alias("topic"), *common_cols, struct_col
        )
        for topic, struct_col in (
            (ORDERS, order.alias("order")),
            (PAYMENTS, payment.alias("payment")),
        )
    )
    return orders.unionByName(payments, allowMissingColumns=True)


def match_order_payment_events(events: DataFrame) -> DataFrame:
    """Full outer join pending orders (``wait``) to payments (``payment``); a match has both."""
    is_order = F.col("order").isNotNull()
    expiry_flag = F.col("lapses")
    # Explode each order into two rows: one at its arrival and one at its expiry time.
    expiry_flags = F.explode(F.sequence(F.lit(0), is_order.cast("int")))
    timeline = events.filter("order_id IS NOT NULL").withColumn("lapses", expiry_flags)
    order_by = [
        F.col("arrived_at") + expiry_flag * PAYMENT_TIMEOUT,
        "lapses",
        "message_id",
        "topic",
    ]
    increments = {
        "orders": is_order.cast("int") - expiry_flag,
        "payments": (~is_order).cast("int"),
    }
    running_counts = with_running_sums(timeline, ["order_id"], order_by, increments)
    positions = running_counts.groupBy(
        "order_id", F.struct(*events.columns).alias("event")
    ).agg(
        F.min("orders").alias("place"),
        (F.max("orders") + 1).alias("next"),
        F.min("payments").alias("payments"),
        (F.max("payments") > F.min("payments")).alias("is_paid"),
    )
    positions = materialize(positions)
    orders = positions.filter("event.order IS NOT NULL")
    payments = positions.filter("event.order IS NULL")

    seeds = payments.select("order_id", F.col("next").alias("place"))
    seeds = seeds.union(orders.filter("place = 1").select(*_POSITION_KEYS)).distinct()
    pending_orders = orders.join(
        _with_successors(seeds, orders), _POSITION_KEYS, "left_semi"
    )
    # Paid orders join on their payment's sequence number. Unpaid ones get a negative join key,
    # which matches no payment.
    payment_seq = F.expr("IF(is_paid, payments + 1, -place)").alias("payments")
    return pending_orders.select(
        "order_id", payment_seq, F.col("event").alias("wait")
    ).join(
        payments.select("order_id", "payments", F.col("event").alias("payment")),
        ["order_id", "payments"],
        "full",
    )


def _with_successors(pending: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the positions of all orders that transitively succeed an expired pending order.

    Uses pointer jumping: each iteration doubles the number of hops that an edge spans.
    """
    targets = orders.select("order_id", F.col("place").alias("next"))
    unpaid = orders.filter("NOT is_paid").select(*_POSITION_KEYS, "next")
    edges = materialize(unpaid.join(targets, ["order_id", "next"], "left_semi"))
    while not edges.isEmpty():
        successors = edges.join(pending, _POSITION_KEYS, "left_semi").select(
            "order_id", "next"
        )
        next_edges = edges.selectExpr("order_id", "place AS next", "next AS beyond")
        two_hop_edges = edges.join(next_edges, ["order_id", "next"]).selectExpr(
            *_POSITION_KEYS, "beyond AS next"
        )
        tasks = (
            partial(materialize, df)
            for df in (pending.union(successors), two_hop_edges)
        )
        pending, edges = run_concurrently(orders.sparkSession, *tasks)
    return pending


class _MatchingState:
    """Manage the three outputs and the events buffered in state.

    Batch n commits as step 2n; step 2n + 1 is the flush at the end of a catch-up run.
    """

    def __init__(self, workspace: Workspace, events: DataFrame):
        self.held = RowStateStore(workspace, "waiting_orders", events.schema)
        self.outputs = {name: _get_output_folder(workspace, name) for name in OUTPUTS}

    def take(self, batch_df: DataFrame, batch_id: int, is_live: bool) -> None:
        """Process a micro-batch up to its arrival watermark and buffer the later messages."""
        if any(
            2 * batch_id - 1 in output.numbers() for output in self.outputs.values()
        ):
            self.settle_the_rest()
        if 2 * batch_id > self.held.step and (
            watermark := get_arrival_watermark(batch_df, is_live)
        ):
            self._settle(2 * batch_id, batch_df.union(self.held.read()), watermark)

    def settle_the_rest(self) -> None:
        """Flush the buffered messages once no earlier messages are left to read."""
        events = self.held.read()
        if self.held.step % 2 == 0 and (
            watermark := get_arrival_watermark(events, is_live=False)
        ):
            self._settle(self.held.step + 1, events, watermark)

    def _settle(self, step: int, events: DataFrame, watermark: datetime) -> None:
        is_ready = F.col("arrived_at") <= timestamp_ntz_lit(watermark)
        joined_df = materialize(match_order_payment_events(events.filter(is_ready)))
        expires_at = F.col("wait.arrived_at") + PAYMENT_TIMEOUT
        is_unpaid = F.col("payment").isNull()
        output_filters = {
            "paid_orders": F.col("wait").isNotNull() & ~is_unpaid,
            "lapsed_orders": is_unpaid & (expires_at < timestamp_ntz_lit(watermark)),
            "orphan_payments": F.col("wait").isNull(),
        }

        def append_output(name: str) -> None:
            flat_df = joined_df.filter(output_filters[name]).select(
                "order_id",
                "wait.order.*",
                "payment.payment.*",
                "payment.arrived_at",
                F.col("wait.message_id").alias("order_message_id"),
                F.col("payment.message_id").alias("payment_message_id"),
                F.col("wait.arrived_at").alias("waiting_since"),
                expires_at.alias("lapsed_at"),
            )
            self.outputs[name].add(
                flat_df.select(*StructType.fromDDL(OUTPUTS[name]).names), step
            )

        pending_orders = joined_df.filter(
            is_unpaid & (expires_at >= timestamp_ntz_lit(watermark))
        ).select("wait.*")
        write_fns = (partial(append_output, name) for name in OUTPUTS)
        self.held.finish(
            step, pending_orders.union(events.filter(~is_ready)), *write_fns
        )


@consumes(ORDERS, PAYMENTS, in_order=True)
def order_payment_matching(messages: DataFrame, streams: Streams) -> ResultFn:
    """Append to the ``OUTPUTS``, keeping unpaid orders in state until they expire.

    On a live broker, messages from partitions that are ahead of the others are buffered until those
    have caught up or gone idle, so that no payment is processed before its order has been read.
    Returns a function that reads the paid orders.
    """
    events = order_events(messages)
    is_live = streams.broker is not None
    state = _MatchingState(streams.workspace, events)

    def read_paid_orders() -> DataFrame:
        if is_live and streams.interval is None:
            state.settle_the_rest()
        return _stored(streams.workspace, "paid_orders")

    process_batch = partial(state.take, is_live=is_live)
    streams.for_each_batch("order_payment_matching", events, process_batch, reused=True)
    return read_paid_orders


def order_payment_state_join(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Match streamed orders with their payments, expiring unpaid orders after 15 minutes.

    The timeout is based on broker arrival time, and a duplicate order doesn't extend it. Returns
    the fact table of paid orders.
    """
    return order_payment_matching.backfill(spark, data_dir, workspace)


def unpaid_orders_lapsed(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return the streamed orders whose 15-minute payment window expired without a payment.

    An order expires only once a message on either topic arrives after its window, so the latest
    orders stay pending. An order resent after expiry opens a new window and may be listed again.
    """
    workspace = workspace or Workspace.fresh(spark)
    order_payment_matching.backfill(spark, data_dir, workspace)
    return _stored(workspace, "lapsed_orders")


def orphan_payments(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Return the streamed payments with no pending order: early, late, duplicate or unknown.

    Each payment with an order id appears either here or in the paid orders.
    """
    workspace = workspace or Workspace.fresh(spark)
    order_payment_matching.backfill(spark, data_dir, workspace)
    return _stored(workspace, "orphan_payments")


def _get_output_folder(workspace: Workspace, name: str) -> BatchFolder:
    return BatchFolder(workspace.spark, workspace.output(name))


def _stored(workspace: Workspace, name: str) -> DataFrame:
    return _get_output_folder(workspace, name).read(OUTPUTS[name])
