"""Counting, relaying and routing order events."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.fields import BIGINT, DOUBLE, TEXT
from millrace.sources.topics import Topic
from millrace.streaming.jobs import StreamJob, consumes
from millrace.streaming.rejects import divert_rejects, with_reject_reason
from millrace.streaming.runner import ResultFn, Streams
from millrace.workspace import Workspace

ORDER_EVENTS = Topic(
    "order_events",
    {
        "order_id": BIGINT,
        "customer_id": TEXT,
        "item": TEXT,
        "order_type": TEXT,
        "order_status": TEXT,
        "total_price": DOUBLE,
    },
)

LARGE_ORDER_PRICE = 100


@dataclass(frozen=True)
class Route:
    """A routing rule that filters events and maps them to the ``target`` topic's schema.

    An event matches if its fields start with all ``prefixes`` and exceed all thresholds in
    ``above``. ``fields`` maps target field names to source field names.
    """

    target: str
    fields: Mapping[str, str]
    prefixes: Mapping[str, str] = field(default_factory=dict)
    above: Mapping[str, float] = field(default_factory=dict)

    def apply(self, events: DataFrame) -> DataFrame:
        """Return matching events projected to the target schema, with their ``message_id``."""
        for name, prefix in self.prefixes.items():
            events = events.filter(F.col(name).startswith(prefix))
        for name, threshold in self.above.items():
            events = events.filter(F.col(name) > threshold)
        target_cols = (
            F.col(source).alias(name) for name, source in self.fields.items()
        )
        return events.select("message_id", *target_cols)

    def job(self, source: Topic) -> StreamJob:
        """Build a streaming job that applies this route to the ``source`` topic."""

        def event_routing(messages: DataFrame, streams: Streams) -> ResultFn:
            """Publish matching events to the route's target topic."""
            return streams.publish(
                self.target, self.apply(source.records(messages)), "message_id"
            )

        return StreamJob(event_routing, [source])


LARGE_PURCHASES = Route(
    target="large_purchases",
    prefixes={"order_type": "PURCHASE"},
    above={"total_price": LARGE_ORDER_PRICE},
    fields={
        "type_of_order": "order_type",
        "customer_id": "customer_id",
        "total_amount": "total_price",
        "order_id": "order_id",
    },
)


@consumes(ORDER_EVENTS)
def item_counts(messages: DataFrame, streams: Streams) -> ResultFn:
    """Maintain the ``item_counts`` table and publish shirt orders to ``shirt_orders``."""
    shirt_orders = ORDER_EVENTS.records(messages).filter("item = 'Shirt'")
    streams.publish("shirt_orders", shirt_orders, "order_id")
    items = ORDER_EVENTS.only("item").records(messages).filter("item IS NOT NULL")
    counts = items.groupBy("item").agg(F.count("*").alias("total_count"))
    return streams.keep_current("item_counts", counts, ["item"])


@consumes(ORDER_EVENTS)
def large_orders(messages: DataFrame, streams: Streams) -> ResultFn:
    """Publish valid orders over the price threshold to ``large_orders``; quarantine invalid ones."""
    required_cols = ["order_id", "order_status", "total_price"]
    reject_rules = {f"no valid {name}": F.col(name).isNull() for name in required_cols}
    validated_df = with_reject_reason(
        ORDER_EVENTS.only(*required_cols).parse(messages), reject_rules
    )
    valid_df = divert_rejects(streams, "large_orders", validated_df)
    large_orders_df = valid_df.filter(F.col("total_price") > LARGE_ORDER_PRICE).select(
        "message_id", *required_cols
    )
    return streams.publish("large_orders", large_orders_df, "order_id")


def item_counts_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Maintain a running order count per item.

    Shirt orders are also published to a dedicated topic. Returns the counts.
    """
    return item_counts.backfill(spark, data_dir, workspace)


def large_orders_relay(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish orders with a total price over 100 to a dedicated topic for special handling.

    Orders without a valid ID, status or price are quarantined with a reject reason. Returns the
    published orders.
    """
    return large_orders.backfill(spark, data_dir, workspace)


def purchase_event_routing(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    route: Route = LARGE_PURCHASES,
) -> DataFrame:
    """Publish order events matching ``route`` to its target topic, using the target's field names.

    The default route matches purchases with a total price over 100. Returns the published events.
    """
    return route.job(ORDER_EVENTS).backfill(spark, data_dir, workspace)
