"""Report parameters: tenant and reporting window.

A window ``[start, end]`` is inclusive of both days; as a timestamp range it is
``[start 00:00, end + 1 day 00:00)``. Cohort reports also look ``n`` days past
``end`` for activity (the follow-up horizon).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_iso_date(value: str | dt.date) -> dt.date:
    """Parse ``YYYY-MM-DD`` strictly; a ``datetime`` or other format is rejected."""
    if isinstance(value, dt.datetime):
        raise ValueError(f"expected a date without time, got {value!r}")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or len(value) != 10 or value[4] != "-" or value[7] != "-":
        raise ValueError(f"expected an ISO date YYYY-MM-DD, got {value!r}")
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class ReportParams:
    """Tenant and inclusive date window of a report run.

    ``advertiser_id=None`` means every tenant in one run; reports then key their
    output by ``advertiser_id`` as well.
    """

    advertiser_id: int | None
    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        start = parse_iso_date(self.start)
        end = parse_iso_date(self.end)
        if start > end:
            raise ValueError(f"window start {start} is after its end {end}")
        object.__setattr__(self, "start", start)
        object.__setattr__(self, "end", end)

    @classmethod
    def of(cls, advertiser_id: int | None, start: str | dt.date, end: str | dt.date | None = None) -> ReportParams:
        """Parameters from ISO date text; ``end`` defaults to today."""
        return cls(advertiser_id, parse_iso_date(start), parse_iso_date(end) if end is not None else dt.date.today())

    def with_window(self, start: str | dt.date, end: str | dt.date) -> ReportParams:
        return replace(self, start=parse_iso_date(start), end=parse_iso_date(end))

    def for_tenant(self, advertiser_id: int | None) -> ReportParams:
        return replace(self, advertiser_id=advertiser_id)

    @property
    def tenant_keys(self) -> list[str]:
        """The tenant column where rows of several tenants must be kept apart."""
        return ["advertiser_id"] if self.advertiser_id is None else []


def ts_literal(day: dt.date) -> Column:
    """Midnight of ``day`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def date_literal(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def month_windows(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Calendar months touching ``[first, last]`` as inclusive ``(start, end)`` pairs."""
    out = []
    cur = first.replace(day=1)
    while cur <= last:
        nxt = (cur.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append((cur, nxt - dt.timedelta(days=1)))
        cur = nxt
    return out
