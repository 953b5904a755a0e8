"""Source feed definitions for rentals, cars and locations."""

from millrace.sources.feeds import Feed
from millrace.sources.fields import AMOUNT, DATE, INT, TEXT

RENTALS = Feed(
    "car_rentals",
    "json",
    {
        "rental_id": TEXT,
        "customer_id": TEXT,
        "car": {"make": TEXT, "model": TEXT, "year": INT},
        "rental_period": {"start_date": DATE, "end_date": DATE},
        "rental_location": {"pickup_location": TEXT, "dropoff_location": TEXT},
        "amount": AMOUNT,
        "quantity": INT,
    },
)
CARS = Feed("cars", "csv", {"car_id": TEXT, "make": TEXT, "model": TEXT, "year": INT})
LOCATIONS = Feed("locations", "csv", {"location_id": TEXT, "location_name": TEXT})
