"""Time settings and thresholds that define the published metrics."""

from dataclasses import dataclass
from datetime import UTC, datetime

from civicmill.cleaning.vocabulary import CLOSED

# Timestamps after the as-of time are treated as future-dated. The as-of time is passed in, never read
# from the system clock, so reruns are reproducible. These defaults apply to the October 2026 snapshot
# and the change feed that followed it.
SNAPSHOT_AS_OF = datetime(2026, 10, 12, 23, 59, 59, tzinfo=UTC)
FEED_AS_OF = datetime(2026, 12, 1, tzinfo=UTC)

# First year of the holdout set; models are trained on earlier years.
HOLDOUT_YEAR = 2025

# The city's time zone, used for exports with local timestamps.
CITY_TIME_ZONE = "America/New_York"


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the flags and filters in the Gold tables."""

    min_durations: int = 30
    """Minimum number of durations for a group's resolution statistics to be considered reliable."""

    final_statuses: tuple[str, ...] = (CLOSED,)
    """Statuses that don't count as unresolved."""

    repeat_min_requests: int = 3
    """Minimum number of requests of one type at one property to qualify as a repeat problem."""

    repeat_min_months: int = 2
    """Minimum number of distinct months in which a repeat problem's requests must occur."""

    min_peers: int = 10
    """Minimum number of properties in a peer group before any of them can be flagged."""

    high_activity_ratio: float = 3.0
    """Minimum ratio of a property's activity to its peer median to be flagged as high."""

    min_properties: int = 30
    """Minimum number of properties for a property type's diversity metrics to be considered reliable."""

    age_in_year: int = 2026
    """Reference year for calculating building ages."""


DEFAULT_THRESHOLDS = Thresholds()
