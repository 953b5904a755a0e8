"""Car rentals: a star schema with surrogate keys and daily incremental loads.

Each rental fact references a car, two locations, two dates and the customer version that was
current on its file date, so later customer changes don't affect historical facts.
"""

from millrace.plans.rentals.dimensions import (
    rental_customer_dimension,
    rental_date_dimension,
)
from millrace.plans.rentals.facts import rental_fact_load, rental_prices_by_location

__all__ = [
    "rental_customer_dimension",
    "rental_date_dimension",
    "rental_fact_load",
    "rental_prices_by_location",
]
