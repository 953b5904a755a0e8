"""Running and windowed totals of user spend."""

from millrace.streaming.spend.merchants import (
    merchant_balances_from_feed,
    merchant_totals_stream,
)
from millrace.streaming.spend.totals import (
    user_totals_stream,
    user_window_totals_stream,
    user_window_watermark_stream,
)

__all__ = [
    "merchant_balances_from_feed",
    "merchant_totals_stream",
    "user_totals_stream",
    "user_window_totals_stream",
    "user_window_watermark_stream",
]
