"""Jobs that query nested JSON documents in place or flatten them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sql_text import quote_name
from millrace.sources.feeds import Feed
from millrace.sources.fields import DATE, DOUBLE, INT, ISO_TIME, TEXT
from millrace.sources.json_records import allow_duplicate_json_keys, json_view_query
from millrace.warehouse.catalog import Database
from millrace.workspace import Workspace

_POINT = {"latitude": DOUBLE, "longitude": DOUBLE}
RIDES = Feed(
    "rides",
    "json",
    {
        "ride_id": TEXT,
        "user_id": TEXT,
        "driver_id": TEXT,
        "start_location": _POINT,
        "end_location": _POINT,
        "start_time": ISO_TIME,
        "end_time": ISO_TIME,
        "distance_miles": DOUBLE,
        "price_usd": DOUBLE,
    },
)

_ITEM = {"product_id": TEXT, "quantity": INT, "price": DOUBLE}
PURCHASE_HISTORY = Feed(
    "purchase_history",
    "json",
    {
        "user_id": TEXT,
        "name": TEXT,
        "address": {"city": TEXT, "country": TEXT},
        "purchases": [{"order_id": TEXT, "order_date": DATE, "items": [_ITEM]}],
    },
)


def create_json_view(
    database: Database, name: str, folder: str, feed: Feed
) -> DataFrame:
    """Create a view with typed, nested columns over the well-formed records in a JSON Lines folder.

    Each query lists the folder again, and dropping the view does not delete the files.
    """
    allow_duplicate_json_keys(database.spark)
    query = json_view_query(f"text.{quote_name(folder)}", "value", feed.layout)
    return database.define_view(name, query)


def ride_files_table(workspace: Workspace, feed: Feed = RIDES) -> DataFrame:
    """Expose the ride files in the inbox as the ``rides`` view, without copying the data.

    Returns the rides with their location structs flattened.
    """
    inbox = workspace.landing(feed.name).inbox
    columns = []
    for name in feed.layout:
        if name.endswith("_location"):
            prefix = name.removesuffix("_location")
            columns += [
                F.col(name)[coordinate].alias(f"{prefix}_{coordinate}")
                for coordinate in _POINT
            ]
        else:
            columns.append(F.col(name))
    return create_json_view(workspace.database, "rides", inbox, feed).select(*columns)


def purchase_history_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested purchase histories to one row per purchased item, for use in SQL.

    Each row includes the 1-based positions of the item in its order and of the order in the
    history. Orders without items produce no rows.
    """
    documents = PURCHASE_HISTORY.read(spark, data_dir)
    user_columns = ["user_id", "name", "address"]
    purchases = documents.select(
        "record_id", *user_columns, F.posexplode("purchases").alias("p", "order")
    )
    items = purchases.select("*", F.posexplode("order.items").alias("i", "item"))
    return items.select(
        "record_id",
        (F.col("p") + 1).alias("purchase_no"),
        (F.col("i") + 1).alias("item_no"),
        "user_id",
        "name",
        "address.*",
        "order.order_id",
        "order.order_date",
        "item.*",
    )
