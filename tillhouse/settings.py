"""Parameters of a warehouse build."""

from __future__ import annotations

from dataclasses import dataclass, field

# Placeholder addresses that the sources write instead of leaving an email empty.
PLACEHOLDER_EMAILS = ("none@none.com", "noemail@apexvenue.invalid")


@dataclass(frozen=True)
class Settings:
    """What a build reports on and how strict it is.

    versioned_platform / snapshot_platform are the labels that keys and reports use for the
    two sources. quote_currency is the reporting currency of the rate feed. stale_days is the
    longest a published rate may be carried forward before the stale-rate check fails.
    year is the reporting year of the answers.
    """

    versioned_platform: str = "hopscotch"
    snapshot_platform: str = "apex"
    snapshot_vertical: str = "Go-karting"
    quote_currency: str = "USD"
    stale_days: int = 5
    year: int = 2025
    placeholder_emails: tuple[str, ...] = field(default=PLACEHOLDER_EMAILS)
