"""Advertising events: campaign reports and table maintenance.

Campaign managers want to know where, when and by whom their ads are seen. The event table is the
largest table, so it is aggregated before joins wherever possible.
"""

from millrace.plans.ads.events import (
    ad_events_deduplicate_write,
    campaign_names_per_place,
    campaign_reach_approx,
)
from millrace.plans.ads.reports import (
    campaign_events_by_gender,
    campaign_events_by_os,
    campaign_events_by_store,
)

__all__ = [
    "ad_events_deduplicate_write",
    "campaign_events_by_gender",
    "campaign_events_by_os",
    "campaign_events_by_store",
    "campaign_names_per_place",
    "campaign_reach_approx",
]
