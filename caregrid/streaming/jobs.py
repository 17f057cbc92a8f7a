"""Mapping of job names to streaming job classes."""

from caregrid.streaming.base import StreamJob
from caregrid.streaming.geocodes import GeocodeUpsert
from caregrid.streaming.registry import (
    FirstSeen,
    PageMessages,
    ProviderChanges,
    SilverIngest,
)
from caregrid.streaming.searches import (
    HourlyTraffic,
    NearestAnswers,
    SearchAlerts,
    SearchSessions,
)

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "silver": SilverIngest,
    "first-seen": FirstSeen,
    "provider-changes": ProviderChanges,
    "page-messages": PageMessages,
    "geocodes": GeocodeUpsert,
    "alerts": SearchAlerts,
    "nearest": NearestAnswers,
    "traffic": HourlyTraffic,
    "sessions": SearchSessions,
}
