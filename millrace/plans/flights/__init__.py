"""Flight bookings: enrichment, insights and a completion model.

Bookings arrive as daily CSV files, which include both completed and incomplete bookings.
"""

from millrace.plans.flights.completion import booking_completion_model
from millrace.plans.flights.insights import (
    flight_bookings_transform,
    flight_origin_insights,
    flight_route_insights,
)

__all__ = [
    "booking_completion_model",
    "flight_bookings_transform",
    "flight_origin_insights",
    "flight_route_insights",
]
