"""Resolving the run date of an export once per run."""

from __future__ import annotations

import re
from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from keyed_export.functions.columns import EXPORT_TIME_ZONE

_RUN_DATE = re.compile(r"^\d{8}$")


def resolve_run_date(run_date: str | None = None, now: datetime | None = None) -> str:
    """Return the run date as ``'yyyyMMdd'``.

    A given ``run_date`` is checked and returned.  Otherwise the New York
    calendar date of ``now`` (default: the current instant) is used.  The
    date is fixed once per run, so a run that crosses midnight still writes
    into one folder.
    """
    if run_date is not None:
        if not _RUN_DATE.match(run_date):
            raise ValueError(f"run_date must be eight digits yyyyMMdd, got {run_date!r}")
        datetime.strptime(run_date, "%Y%m%d")
        return run_date
    instant = now if now is not None else datetime.now(timezone.utc)
    if instant.tzinfo is None:
        raise ValueError("now must carry a time zone")
    return instant.astimezone(ZoneInfo(EXPORT_TIME_ZONE)).strftime("%Y%m%d")


def run_start(run_date: str) -> datetime:
    """The instant at which a run date begins: midnight in New York."""
    day = datetime.strptime(resolve_run_date(run_date), "%Y%m%d")
    return day.replace(tzinfo=ZoneInfo(EXPORT_TIME_ZONE))
