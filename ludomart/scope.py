"""Filters that define which log rows are included in reports."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ludomart.functions import quoted
from ludomart.functions.times import timestamp_literal


@dataclass(frozen=True)
class Scope:
    """An inclusive time window and the client versions to report on.

    Versions are compared lexicographically by byte, as the dashboards always have: ``0.4.0`` sorts after
    ``0.30.3`` and ``0.30.10`` sorts before it. The scope audit reports the impact.
    """

    start: datetime = datetime(2026, 2, 1)
    end: datetime = datetime(2027, 1, 1)
    lowest_version: str = "0.30.3"
    excluded_version: str = "dashboards_test"

    def __post_init__(self) -> None:
        if self.start.tzinfo or self.end.tzinfo:
            raise ValueError(
                "the log's times are UTC without a zone; give the window the same way"
            )
        if self.start > self.end:
            raise ValueError(
                f"the window starts at {self.start}, after its end {self.end}"
            )

    def covers_time(self) -> str:
        """Return a SQL predicate that checks whether ``event_time`` is within the window."""
        return f"(event_time >= {timestamp_literal(self.start)} AND event_time <= {timestamp_literal(self.end)})"

    def covers_version(self) -> str:
        """Return a SQL predicate that checks whether ``app_version`` is in scope."""
        min_version = quoted(self.lowest_version)
        excluded_version = quoted(self.excluded_version)
        return f"(app_version >= {min_version} AND app_version != {excluded_version})"

    def in_window(self, events: DataFrame) -> DataFrame:
        """Filter to events in the window with a non-null ``user_id``, regardless of client version."""
        return events.filter(f"user_id IS NOT NULL AND {self.covers_time()}")

    def apply(self, events: DataFrame) -> DataFrame:
        """Filter to events in the window with a non-null ``user_id`` and an in-scope client version."""
        return self.in_window(events).filter(self.covers_version())

    def to_dict(self) -> dict[str, str]:
        """Serialize the settings as strings, to be stored with the tables built from them."""
        return {name: str(value) for name, value in asdict(self).items()}

    @classmethod
    def from_dict(cls, settings: dict[str, str]) -> Scope:
        """Deserialize a scope from the output of :meth:`to_dict`."""
        window = {
            name: datetime.fromisoformat(settings[name]) for name in ("start", "end")
        }
        return cls(**(settings | window))


DEFAULT_SCOPE = Scope()
