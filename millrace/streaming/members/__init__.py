"""Filtering and cleaning member records."""

from millrace.streaming.members.records import (
    member_age_filter_stream,
    member_cleaning_stream,
)

__all__ = [
    "member_age_filter_stream",
    "member_cleaning_stream",
]
