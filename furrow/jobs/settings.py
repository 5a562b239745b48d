"""Deployment-specific settings for the refresh jobs."""

from dataclasses import dataclass

from furrow.plans.feeds.cleaning import PRODUCT
from furrow.plans.feeds.summaries import FOCUS_YEAR
from furrow.plans.markets import HOME_COUNTRY, PEER_COUNTRY
from furrow.plans.silver.economy import FIRST_YEAR, LAST_YEAR


@dataclass(frozen=True)
class Settings:
    """Home and peer countries, the index year range, and the feeds' product and focus year."""

    home_country: str = HOME_COUNTRY
    peer_country: str = PEER_COUNTRY
    first_year: int = FIRST_YEAR
    last_year: int = LAST_YEAR
    product: str = PRODUCT
    focus_year: int = FOCUS_YEAR


DEFAULTS = Settings()
