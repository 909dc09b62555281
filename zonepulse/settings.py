"""Default reporting window, keywords and holidays. Every job takes them as parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from types import MappingProxyType


@dataclass(frozen=True)
class DateWindow:
    """A wall-clock time range from midnight on ``start`` (inclusive) to midnight on ``end`` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(
                f"The window must end after it starts: {self.start} to {self.end}"
            )

    @property
    def bounds(self) -> list[str]:
        """The start and end dates as ``YYYY-MM-DD``, the format stored in table and run metadata."""
        return [self.start.isoformat(), self.end.isoformat()]

    @property
    def hours(self) -> int:
        return (self.end - self.start).days * 24

    @property
    def dates(self) -> list[date]:
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days)
        ]

    @property
    def months(self) -> list[str]:
        """The months that overlap the window, as ``YYYY-MM``."""
        return sorted({day.isoformat()[:7] for day in self.dates})


MART_WINDOW = DateWindow(date(2023, 10, 1), date(2024, 1, 1))

# A complaint is classified as noise or disorder if its uppercased type contains any of these keywords.
COMPLAINT_KEYWORDS = ("NOISE", "DISORDERLY", "ASSAULT", "LOUD MUSIC")

# The public holidays that fall inside MART_WINDOW.
HOLIDAYS = MappingProxyType(
    {
        date(2023, 10, 9): "Columbus Day / Indigenous Peoples Day",
        date(2023, 11, 23): "Thanksgiving Day",
        date(2023, 12, 25): "Christmas Day",
    }
)
