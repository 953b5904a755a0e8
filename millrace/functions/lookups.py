"""Small Python mappings as column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small, non-empty mapping, returning null if it is missing."""
    return F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry))[
        key
    ]
