"""Apply the price rule to product updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.fields import BIGINT, EPOCH_MILLIS, FLOAT, TEXT
from millrace.sources.topics import Topic
from millrace.streaming.jobs import consumes
from millrace.streaming.runner import ResultFn, Streams
from millrace.workspace import Workspace

PRODUCTS = Topic(
    "products",
    {
        "id": BIGINT,
        "name": TEXT,
        "category": TEXT,
        "price": FLOAT,
        "last_updated": EPOCH_MILLIS,
    },
)
HALF_PRICE_CATEGORY = "category a"


def apply_price_rule(products: DataFrame) -> DataFrame:
    """Lowercase categories and halve ``HALF_PRICE_CATEGORY`` prices, rounded half-even to cents."""
    category = F.lower("category")
    price = F.col("price").cast("double")
    # Fifty times a 32-bit float is exact in a double, so this rounds the true value only once.
    half_price = F.rint(price * 50) / 100
    final_price = F.when(category == HALF_PRICE_CATEGORY, half_price).otherwise(price)
    return products.withColumns({"category": category, "price": final_price})


@consumes(PRODUCTS)
def product_prices(messages: DataFrame, streams: Streams) -> ResultFn:
    """Append the updated products to the ``products`` output as JSON lines."""
    products = apply_price_rule(PRODUCTS.records(messages).drop("arrived_at"))
    return streams.append("products", products, "json")


def product_price_rule_stream(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Apply the half-price offer to streamed product updates, and append them as JSON lines.

    Categories are lowercased. In 'category a' the price is halved and rounded half-even to cents.
    Returns all rows written so far.
    """
    return product_prices.backfill(spark, data_dir, workspace)
