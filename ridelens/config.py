"""Business constants of the ride enrichment, gathered in one frozen object.

Every job takes a ``RideSettings``; the defaults are the values the analysis
was built with, so a caller only passes one to try other limits.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass, field
from types import MappingProxyType
from typing import Mapping

# Lower-cased city name -> lower-cased US state, for the cities the fleet serves.
CITY_STATES: Mapping[str, str] = MappingProxyType(
    {
        "chicago": "illinois",
        "miami": "florida",
        "new york": "new york",
        "los angeles": "california",
        "san francisco": "california",
    }
)

# Label given to rides that carry no promotion code.
NO_DISCOUNT = "NO DISCOUNT"

# Titles removed from the end of a driver's name (matched case-sensitively).
NAME_TITLES = ("MD", "PhD")


@dataclass(frozen=True)
class RideSettings:
    """Thresholds and labels used while deriving the wide ride table."""

    # ride_category: below short_limit is short, up to long_limit (inclusive) is mid.
    short_limit_km: float = 17.1
    long_limit_km: float = 33.4
    # experience_level: junior up to junior_max years, mid up to mid_max years.
    junior_max_years: int = 2
    mid_max_years: int = 5
    no_discount_label: str = NO_DISCOUNT
    # Every promotion is taken to run from this day on; no campaign has ended yet.
    campaign_start: datetime.date = datetime.date(2024, 10, 31)
    name_titles: tuple[str, ...] = NAME_TITLES
    city_states: Mapping[str, str] = field(default_factory=lambda: CITY_STATES)


DEFAULT_SETTINGS = RideSettings()
