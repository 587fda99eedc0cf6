"""Timestamps as whole epoch seconds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds(ts: Column | None = None) -> Column:
    """Whole seconds since 1970-01-01 UTC of a timestamp (now when omitted)."""
    return F.unix_seconds(ts if ts is not None else F.current_timestamp())
