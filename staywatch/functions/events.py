"""Audit-event normalisation for the legacy tag log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Event codes of the audit log: a tag added, a tag removed.
EVENT_CODES = ("INC", "EXC")


def normalised_event(event: str = "event") -> Column:
    """Event trimmed of surrounding spaces and upper-cased."""
    return F.upper(F.trim(F.col(event)))


def readable_event(event: str = "event") -> Column:
    """True when the normalised event is a known code; null events are false."""
    return F.coalesce(normalised_event(event).isin(*EVENT_CODES), F.lit(False))
