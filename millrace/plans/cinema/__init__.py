"""Cinema ticket bookings: change data capture and reports.

The booking system delivers batches of writes, each of which upserts or deletes a booking.
Downstream systems consume the changes, and the box office reads the current state.
"""

from millrace.plans.cinema.changes import (
    booking_statement_changes,
    ticket_booking_insights,
    ticket_change_events,
)
from millrace.plans.cinema.reports import (
    high_value_bookings,
    movie_revenue_classes,
    ticket_dashboard,
)

__all__ = [
    "booking_statement_changes",
    "high_value_bookings",
    "movie_revenue_classes",
    "ticket_booking_insights",
    "ticket_change_events",
    "ticket_dashboard",
]
