"""Validate, cast and upsert web shop orders as their status changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import normalize_uuid
from millrace.operators.dedup import last_per_key
from millrace.operators.merge import MergeRule
from millrace.sources.fields import ANY, TEXT, TIME
from millrace.sources.topics import ARRIVAL_ORDER, Topic
from millrace.streaming.jobs import consumes
from millrace.streaming.rejects import (
    write_valid_and_rejected,
    read_rejects,
    with_reject_reason,
)
from millrace.streaming.runner import ResultFn, Streams
from millrace.warehouse.snapshots import Run
from millrace.workspace import Workspace

PURCHASED_AT = "order_purchase_timestamp"
LATER_ORDER_TIMES = [
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
SHOP_ORDER_KEYS = ["customer_id", "order_id", PURCHASED_AT]
SHOP_ORDER_VALUES = [
    "order_status",
    *LATER_ORDER_TIMES,
    "order_hour",
    "order_day_of_week",
]

# Read timestamps unparsed, because an invalid one rejects the order while a missing one may not.
SHOP_ORDERS = Topic(
    "shop_orders",
    {
        **dict.fromkeys(["order_id", "customer_id", "order_status"], TEXT),
        **dict.fromkeys([PURCHASED_AT, *LATER_ORDER_TIMES], ANY),
    },
)


def validate_shop_orders(messages: DataFrame) -> DataFrame:
    """Normalize ids, parse timestamps, and add the hour, weekday and any reject reason."""
    ids = {name: normalize_uuid(F.col(name)) for name in ("order_id", "customer_id")}
    timestamps = {
        name: F.expr(TIME.from_text(name))
        for name in (PURCHASED_AT, *LATER_ORDER_TIMES)
    }
    reject_rules = {
        f"{name} is not a UUID": value.isNull() for name, value in ids.items()
    }
    reject_rules[f"{PURCHASED_AT} is missing"] = F.col(PURCHASED_AT).isNull()
    for name, timestamp in timestamps.items():
        reject_rules[f"{name} is not a time"] = (
            F.col(name).isNotNull() & timestamp.isNull()
        )
    derived_cols = {
        "order_hour": F.hour(PURCHASED_AT),
        "order_day_of_week": F.date_format(F.to_date(PURCHASED_AT), "EEEE"),
    }
    validated_df = with_reject_reason(SHOP_ORDERS.parse(messages), reject_rules)
    return validated_df.withColumns({**ids, **timestamps}).withColumns(derived_cols)


@consumes(SHOP_ORDERS)
def shop_orders(messages: DataFrame, streams: Streams) -> ResultFn:
    """Upsert valid orders into the ``shop_orders`` table and quarantine invalid messages.

    Each row stores its message's arrival position, so messages can be processed out of order.
    """
    validated_df = validate_shop_orders(messages)
    columns = SHOP_ORDER_KEYS + SHOP_ORDER_VALUES + ARRIVAL_ORDER
    table = streams.workspace.table("shop_orders", SHOP_ORDER_KEYS)
    table.create(validated_df.select(*columns).schema)

    def upsert(orders: DataFrame, run: Run) -> None:
        latest_df = last_per_key(orders, table.keys, ARRIVAL_ORDER).select(*columns)
        table.merge(latest_df, run, rule=MergeRule.latest_wins(ARRIVAL_ORDER))

    write_valid_and_rejected(streams, "shop_orders", validated_df, upsert)
    return lambda: table.read().drop(*ARRIVAL_ORDER)


def shop_orders_keyed_store(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Validate streamed shop orders, parse their timestamps, add hour and weekday, and upsert them.

    The key is customer, order and purchase time, and the latest valid message per key is kept. Ids
    must be UUIDs, case-insensitive and with or without hyphens. Returns the table.
    """
    return shop_orders.backfill(spark, data_dir, workspace)


def shop_orders_rejected(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Backfill the shop orders table and return the rejected messages with their reasons.

    Each retains its payload, so that it can be fixed and replayed.
    """
    workspace = workspace or Workspace.fresh(spark)
    shop_orders.backfill(spark, data_dir, workspace)
    return read_rejects(workspace, "shop_orders")
