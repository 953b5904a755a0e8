"""Streaming jobs for product inventory and pricing."""

from millrace.streaming.products.inventory import inventory_state_stream
from millrace.streaming.products.prices import product_price_rule_stream

__all__ = [
    "inventory_state_stream",
    "product_price_rule_stream",
]
