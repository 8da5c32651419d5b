"""Grouping labels for marts and reports: periods, price classes and service priorities."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class Bands:
    """Named integer ranges. ``limits`` holds the inclusive upper bounds of all but the last."""

    names: tuple[str, ...]
    limits: tuple[int, ...]

    def __post_init__(self) -> None:
        if len(self.names) != len(self.limits) + 1 or list(self.limits) != sorted(
            self.limits
        ):
            raise ValueError(
                "Bands need ascending limits and one more name than limits"
            )

    def label(self, value: Column) -> Column:
        """Return the name of the band containing the value, or null for null input."""
        bounded_cases = [
            F.when(value <= limit, name) for name, limit in zip(self.names, self.limits)
        ]
        return F.coalesce(*bounded_cases, F.when(value.isNotNull(), self.names[-1]))

    @property
    def thresholds(self) -> dict[str, int]:
        """The inclusive lower bound of each band except the first."""
        return {name: limit + 1 for name, limit in zip(self.names[1:], self.limits)}


# Price class of a sale, with limits in rupiah.
PRICE_CLASSES = Bands(("LOW", "MEDIUM", "HIGH"), (250_000_000, 400_000_000))
# Service priority of a vehicle, based on its yearly workshop visit count.
SERVICE_PRIORITIES = Bands(("LOW", "MED", "HIGH"), (4, 10))


def month_label(day: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def year_label(year: Column) -> Column:
    """Format a year as ``yyyy``. Group by the numeric year and format after aggregating."""
    digits = year.cast("string")
    return F.when(year.between(0, 999), F.lpad(digits, 4, "0")).otherwise(digits)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, unaffected by the session or system time zone."""
    return F.lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def now() -> datetime:
    """Return the default refresh timestamp: the current naive UTC time, truncated to seconds."""
    return datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
