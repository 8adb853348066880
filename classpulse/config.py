"""Run parameters shared by the jobs.

Business rules that the warehouse applies (home country, the channel that
forces a product, the noisy product/action pair, web products, action codes)
are parameters rather than literals buried in queries, so one code base can
serve several tenants.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Open/close action pairs of the three reading families, named by the open action.
READING_FAMILIES = (("bo1001", "bo1002"), ("lv2001", "lv2002"), ("rv3001", "rv3002"))
# Download actions.
DOWNLOAD_ACTIONS = ("dl5001", "dl5002")
# Platform resource use actions.
RESOURCE_ACTIONS = ("rs6001", "rs6002", "rs6003", "rs6004")


@dataclass(frozen=True)
class RunSettings:
    """Parameters of one daily run.

    day            report day D (ISO date); jobs process the event day D
    history_start  first event day held by the warehouse
    history_end    last event day held by the warehouse
    keep_days      an event day is built from loads D .. D + keep_days - 1
    """

    day: str = "2026-10-15"
    history_start: str = "2026-09-01"
    history_end: str = "2026-10-31"
    keep_days: int = 3
    home_country: str = "Calandra"
    noise_product: str = "2102"
    noise_action: str = "sys_1001"
    partner_channel: str = "partner_click"
    partner_product: str = "2105"
    system_action_prefix: str = "sys_4"
    web_products: tuple[str, ...] = ("2203", "2204")
    launch_gap_ms: int = 900_000
    reading_families: tuple[tuple[str, str], ...] = READING_FAMILIES
    download_actions: tuple[str, ...] = DOWNLOAD_ACTIONS
    resource_actions: tuple[str, ...] = RESOURCE_ACTIONS
    other_stage: str = "92"
    published_state: str = "110"
    live_statuses: tuple[str, ...] = ("1", "2")
    library_cutover: str = "2026-01-01"
    recent_days: int = 180
    extra: dict = field(default_factory=dict)

    @property
    def run_date(self) -> dt.date:
        return dt.date.fromisoformat(self.day)

    @property
    def day_key(self) -> str:
        """Load key of D, ``yyyyMMdd``."""
        return self.run_date.strftime("%Y%m%d")

    def with_day(self, day: str) -> "RunSettings":
        return replace(self, day=day)


DEFAULTS = RunSettings()


def day_ms(day: dt.date | str) -> int:
    """Epoch milliseconds of 00:00 UTC on ``day``."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return (day - dt.date(1970, 1, 1)).days * 86_400_000


def iso_week_label(day: dt.date | str) -> str:
    """ISO week-year and week of ``day``, e.g. ``2019-W01`` for 2018-12-31."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    year, week, _ = day.isocalendar()
    return f"{year}-W{week:02d}"


def school_year_start(day: dt.date | str) -> dt.date:
    """Latest 1 September on or before ``day``."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    year = day.year if day >= dt.date(day.year, 9, 1) else day.year - 1
    return dt.date(year, 9, 1)


def last_finished_week(day: dt.date | str) -> tuple[dt.date, dt.date]:
    """Monday and following Monday of the last Monday-based week ending before ``day``'s week."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    monday = day - dt.timedelta(days=day.weekday())
    return monday - dt.timedelta(days=7), monday


def last_finished_month(day: dt.date | str) -> tuple[dt.date, dt.date]:
    """First day of the month before ``day``'s month, and first day of ``day``'s month."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    first = day.replace(day=1)
    prev = (first - dt.timedelta(days=1)).replace(day=1)
    return prev, first


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month shift, clamping to the month's last day."""
    month0 = day.month - 1 + months
    year = day.year + month0 // 12
    month = month0 % 12 + 1
    for d in (31, 30, 29, 28):
        try:
            return dt.date(year, month, min(day.day, d))
        except ValueError:
            continue
    raise ValueError(day)
