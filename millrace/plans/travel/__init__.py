"""Travel bookings: the daily quality gate, the fact table and customer history.

A booking file and a customer file arrive together each day. If either fails a check, no data is
loaded for that day.
"""

from millrace.plans.travel.customers import customer_conditional_merge
from millrace.plans.travel.gate import travel_quality_gate
from millrace.plans.travel.transfer import (
    bookings_unload_reload,
    file_format_round_trip,
)
from millrace.plans.travel.warehouse import (
    booking_customer_as_of,
    travel_booking_fact,
    travel_customer_history,
)

__all__ = [
    "booking_customer_as_of",
    "bookings_unload_reload",
    "customer_conditional_merge",
    "file_format_round_trip",
    "travel_booking_fact",
    "travel_customer_history",
    "travel_quality_gate",
]
