"""Ingestion of truck trips from GPS providers, which often send duplicates."""

from millrace.streaming.logistics.trips import (
    truck_trips_insert_once,
    truck_trips_of_vehicle,
    truck_trips_per_provider,
)

__all__ = [
    "truck_trips_insert_once",
    "truck_trips_of_vehicle",
    "truck_trips_per_provider",
]
