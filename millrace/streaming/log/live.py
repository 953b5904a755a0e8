"""The entry point for running a streaming job against a broker."""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.topics import Broker, Subscription
from millrace.streaming.jobs import StreamJob
from millrace.streaming.log import raw
from millrace.streaming.logistics import trips
from millrace.streaming.members import records
from millrace.streaming.orders import events, food, matching, purchases, shop
from millrace.streaming.products import inventory, prices
from millrace.streaming.runner import DEFAULT_INTERVAL
from millrace.streaming.spend import totals
from millrace.workspace import Workspace

STREAM_JOBS: dict[str, StreamJob] = {
    "closed_user_windows": totals.closed_user_windows,
    "food_payment_matching": food.food_payment_matching,
    "inventory_state": inventory.inventory_state,
    "item_counts": events.item_counts,
    "large_orders": events.large_orders,
    "large_purchases": events.LARGE_PURCHASES.job(events.ORDER_EVENTS),
    "member_age_filter": records.member_age_filter,
    "member_cleaning": records.member_cleaning,
    "order_payment_matching": matching.order_payment_matching,
    "product_prices": prices.product_prices,
    "purchase_decoding": purchases.purchase_decoding(),
    "raw_messages": raw.raw_messages,
    "shop_orders": shop.shop_orders,
    "topic_traffic": raw.topic_traffic,
    "truck_trips": trips.truck_trips,
    "user_totals": totals.user_totals,
    "user_window_totals": totals.user_window_totals,
}


def broker_topic_connect(
    spark: SparkSession,
    data_dir: str,
    workspace: Workspace | None = None,
    *,
    job: str = "topic_traffic",
    broker: Broker | None = None,
    start_from: str = Subscription.start_from,
    messages_per_batch: int = Subscription.messages_per_batch,
    interval: str | None = DEFAULT_INTERVAL,
) -> DataFrame:
    """Run one of ``STREAM_JOBS`` against a broker, starting from the earliest or latest offsets.

    The job triggers every ``interval`` until stopped, or runs until caught up if ``interval`` is
    None. Without a ``broker``, it backfills from the archive in ``data_dir`` using a file stream,
    which supports neither ``start_from`` nor ``messages_per_batch``. Returns the job's result,
    by default the traffic per topic and day.
    """
    if job not in STREAM_JOBS:
        raise ValueError(
            f"unknown streaming job {job!r}; choose from {', '.join(STREAM_JOBS)}"
        )
    workspace = workspace or Workspace.fresh(spark)
    stream_job = STREAM_JOBS[job]
    subscription = stream_job.subscription(
        start_from=start_from, messages_per_batch=messages_per_batch
    )
    if broker is not None:
        return stream_job.run_live(broker, workspace, subscription, interval)
    if subscription != stream_job.subscription():
        raise ValueError("a starting position and a rate limit need a broker")
    return stream_job.backfill(spark, data_dir, workspace)
