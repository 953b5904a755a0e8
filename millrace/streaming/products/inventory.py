"""Maintain the inventory table from a stream of upserts and deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.dedup import last_per_key
from millrace.operators.merge import DELETED_COLUMN
from millrace.session import materialize, run_concurrently
from millrace.sources.fields import INT, TEXT, TIME
from millrace.sources.topics import ARRIVAL_ORDER, Topic
from millrace.streaming.jobs import consumes
from millrace.streaming.runner import ResultFn, Streams
from millrace.warehouse.snapshots import Run
from millrace.workspace import Workspace

INVENTORY = Topic(
    "inventory",
    {
        "event_type": TEXT,
        "product": {
            "product_id": TEXT,
            "product_name": TEXT,
            "quantity": INT,
            "timestamp": TIME,
        },
    },
)


@consumes(INVENTORY)
def inventory_state(messages: DataFrame, streams: Streams) -> ResultFn:
    """Maintain the ``inventory`` table: upsert added products and delete removed ones.

    The ``inventory_arrivals`` table tracks the arrival position of each product's latest event,
    including deletes, so that stale events are ignored however late they are read.
    """
    events = (
        INVENTORY.records(messages)
        .filter("event_type IN ('product_added', 'product_removed')")
        .selectExpr(
            *ARRIVAL_ORDER,
            "product.*",
            f"event_type = 'product_removed' AS {DELETED_COLUMN}",
        )
        .filter("product_id IS NOT NULL")
        .withColumnRenamed("timestamp", "product_time")
    )
    table = streams.workspace.table("inventory", ["product_id"])
    table.create(events.drop(*ARRIVAL_ORDER, DELETED_COLUMN).schema)
    arrivals_table = streams.workspace.table("inventory_arrivals", table.keys)
    arrivals_table.create(events.select(*table.keys, *ARRIVAL_ORDER).schema)
    position = F.struct(*ARRIVAL_ORDER)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        applied_df = arrivals_table.read().select(
            *table.keys, position.alias("applied")
        )
        latest_df = last_per_key(batch_df, table.keys, ARRIVAL_ORDER).join(
            applied_df, table.keys, "left"
        )
        updates_df = materialize(
            latest_df.filter(position >= F.coalesce("applied", position)).drop(
                "applied"
            )
        )
        run = Run("inventory", batch_id)
        run_concurrently(
            streams.workspace.spark,
            lambda: table.merge(updates_df.drop(*ARRIVAL_ORDER), run),
            lambda: arrivals_table.merge(
                updates_df.select(*table.keys, *ARRIVAL_ORDER), run
            ),
        )

    streams.for_each_batch("inventory", events, merge_batch)
    return table.read


def inventory_state_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Apply product added and removed events, in arrival order, to a keyed inventory table.

    Quantities are overwritten, not summed. Returns the table.
    """
    return inventory_state.backfill(spark, data_dir, workspace)
