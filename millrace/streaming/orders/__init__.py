"""Order streams: decoding, validation, counting, routing and payment matching."""

from millrace.streaming.orders.events import (
    item_counts_stream,
    large_orders_relay,
    purchase_event_routing,
)
from millrace.streaming.orders.food import food_order_payment_join
from millrace.streaming.orders.matching import (
    order_payment_state_join,
    orphan_payments,
    unpaid_orders_lapsed,
)
from millrace.streaming.orders.purchases import avro_purchases_decode
from millrace.streaming.orders.shop import shop_orders_keyed_store, shop_orders_rejected

__all__ = [
    "avro_purchases_decode",
    "food_order_payment_join",
    "item_counts_stream",
    "large_orders_relay",
    "order_payment_state_join",
    "orphan_payments",
    "purchase_event_routing",
    "shop_orders_keyed_store",
    "shop_orders_rejected",
    "unpaid_orders_lapsed",
]
