"""Run configuration: metric specs, time windows and segment filters.

The shipped configuration measures nine metrics over three behaviour tables
(page views, transactions, email activity) with a 20-month look-back window.
"""

from __future__ import annotations

import calendar
import re
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta, timezone
from typing import Iterable, Mapping

UTC = timezone.utc


def to_utc(moment: datetime | date | str | int | float) -> datetime:
    """Read a run time given as a datetime, date, ISO text or epoch seconds, in UTC."""
    if isinstance(moment, datetime):
        return moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    if isinstance(moment, date):
        return datetime(moment.year, moment.month, moment.day, tzinfo=UTC)
    if isinstance(moment, (int, float)):
        return datetime.fromtimestamp(moment, tz=UTC)
    text = str(moment).strip()
    return to_utc(datetime.fromisoformat(text.replace("Z", "+00:00")))


def epoch_seconds(moment: datetime | date | str | int | float) -> int:
    return int(to_utc(moment).timestamp())


def shift_months(moment: datetime, months: int) -> datetime:
    """Calendar-month arithmetic; the day is clamped to the target month's length."""
    index = moment.year * 12 + (moment.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    day = min(moment.day, calendar.monthrange(year, month)[1])
    return moment.replace(year=year, month=month, day=day)


@dataclass(frozen=True)
class Metric:
    """One KPI: an aggregate of a value expression per profile, over one source table.

    ``agg`` is any one-argument Spark aggregate (``count`` and ``sum`` are shipped);
    ``value`` is a SQL expression read as a number (text that is not a plain decimal
    becomes null, so ``count`` counts numeric values only and ``'1'`` counts rows);
    ``filter`` is an optional SQL boolean expression (a leading ``WHERE`` is accepted);
    ``database`` names where the source table lies, if not among the run's own tables.
    """

    name: str
    source: str
    agg: str = "count"
    value: str = "1"
    filter: str | None = None
    join_key: str = "canonical_id"
    time_col: str = "time"
    database: str | None = None

    @property
    def table(self) -> str:
        """The source as a run looks it up: ``database.source``, or the source alone."""
        return f"{self.database}.{self.source}" if self.database else self.source

    @property
    def predicate(self) -> str | None:
        """The row filter without a leading WHERE keyword, or None when there is none."""
        if self.filter is None:
            return None
        text = re.sub(r"^\s*where\s+", "", self.filter, flags=re.IGNORECASE).strip()
        return text or None

    @classmethod
    def from_dict(cls, spec: Mapping) -> "Metric":
        return cls(
            name=spec["metric"] if "metric" in spec else spec["name"],
            source=spec.get("source") or spec.get("src_table"),
            agg=str(spec.get("agg") or "count").lower(),
            value=str(spec.get("value", spec.get("agg_col_name", "1"))),
            filter=spec.get("filter") or None,
            join_key=spec.get("join_key", "canonical_id"),
            time_col=spec.get("time_col", spec.get("unixtime_col", "time")),
            database=spec.get("database") or spec.get("src_db") or None,
        )


# The nine shipped metrics, in the order their KPI columns appear in the history.
SHIPPED_METRICS: tuple[Metric, ...] = (
    Metric("pageviews", "page_views", "count", "1"),
    Metric("ad_clicks", "page_views", "count", "1", "WHERE REGEXP_LIKE(lower(page_url), 'utm_')"),
    Metric("social_clicks", "page_views", "count", "1", "WHERE REGEXP_LIKE(lower(page_url), '=social')"),
    Metric("search_clicks", "page_views", "count", "1", "WHERE REGEXP_LIKE(lower(page_url), '=search')"),
    Metric("cpc_clicks", "page_views", "count", "1", "WHERE REGEXP_LIKE(lower(page_url), '=cpc')"),
    Metric("spend", "transactions", "sum", "order_value"),
    Metric("orders_count", "transactions", "count", "1"),
    Metric("email_sends", "email_activity", "count", "1", "WHERE event_type = 'send'"),
    Metric("email_opens", "email_activity", "count", "time", "WHERE event_type = 'open'"),
)

# Further metrics a dashboard offers on the same tables.
EXTRA_METRICS: tuple[Metric, ...] = (
    Metric("email_clicks", "email_activity", "count", "1", "WHERE event_type = 'click'"),
    Metric("items_purchased", "transactions", "sum", "item_count"),
)


def metric_by_name(name: str, metrics: Iterable[Metric] = SHIPPED_METRICS + EXTRA_METRICS) -> Metric:
    for m in metrics:
        if m.name == name:
            return m
    raise KeyError(name)


_PERIOD = re.compile(r"^\s*(-?)\s*(\d+)\s*([smhdwMy])\s*$")


@dataclass(frozen=True)
class TimeWindow:
    """Which behaviour rows count, by event time.

    kind ``none`` keeps all rows; ``lookback`` keeps ``[anchor - period, anchor)`` where
    the anchor is the run time (``now``) or a date at UTC midnight and the period is a
    count and a unit: ``s``, ``m`` (minutes), ``h``, ``d``, ``w``, ``M`` (calendar months)
    or ``y``, as in ``-20M``, ``-30d`` or ``-2w``; ``range`` keeps ``[start, end)`` with
    dates at UTC midnight, an end of ``2222-02-02`` meaning no end. Windows are half-open.
    ``align`` floors a look-back start to the first moment of its unit (day, week, month).
    """

    kind: str = "lookback"
    period: str = "-20M"
    anchor: str = "now"
    start: str | int | None = None
    end: str | int | None = None
    align: bool = False

    OPEN_END = "2222-02-02"
    # Names that configuration files have for the two kinds.
    KINDS = {"TD_INTERVAL": "lookback", "TD_TIME_RANGE": "range"}

    @classmethod
    def none(cls) -> "TimeWindow":
        return cls(kind="none")

    @classmethod
    def lookback(cls, period: str, anchor: str = "now", align: bool = False) -> "TimeWindow":
        return cls(kind="lookback", period=period, anchor=anchor, align=align)

    @classmethod
    def between(cls, start: str, end: str | None = None) -> "TimeWindow":
        return cls(kind="range", start=start, end=end or cls.OPEN_END)

    @classmethod
    def seconds(cls, lo: int | None, hi: int | None) -> "TimeWindow":
        """A window given by its bounds in epoch seconds."""
        return cls(kind="seconds", start=lo, end=hi)

    @classmethod
    def from_config(cls, filters: Mapping) -> "TimeWindow":
        """The window a configuration asks for: ``time_filter_type`` is ``none``, ``lookback`` or
        ``range``; ``apply_time_filter: no`` switches it off. Any other type is an error."""
        if str(filters.get("apply_time_filter", "yes")).strip().lower() in ("no", "false"):  # YAML reads a bare no as false
            return cls.none()
        kind = cls.KINDS.get(filters.get("time_filter_type"), filters.get("time_filter_type"))
        if kind == "none":
            return cls.none()
        if kind not in ("lookback", "range"):
            raise ValueError(f"time_filter_type must be none, lookback or range, not {kind!r}")
        if kind == "lookback":
            return cls.lookback(str(filters.get("lookback_period", "-20M")),
                                str(filters.get("time_interval_start_date", "now")))
        return cls.between(str(filters.get("time_range_start_date")),
                           str(filters.get("time_range_end_date", cls.OPEN_END)))

    def bounds(self, as_of: datetime | str | int | None = None) -> tuple[int | None, int | None]:
        """Epoch-second bounds ``[lo, hi)``; None means unbounded on that side."""
        if self.kind == "none":
            return None, None
        if self.kind == "seconds":
            return self.start, self.end
        if self.kind == "range":
            lo = epoch_seconds(to_utc(date.fromisoformat(str(self.start))))
            hi = None
            if self.end and str(self.end) != self.OPEN_END:
                hi = epoch_seconds(to_utc(date.fromisoformat(str(self.end))))
            return lo, hi
        if self.kind != "lookback":
            raise ValueError(f"unknown window kind {self.kind!r}")
        if str(self.anchor).strip().lower() == "now":
            if as_of is None:
                raise ValueError("a look-back window anchored at 'now' needs the run time")
            anchor = to_utc(as_of)
        else:
            anchor = to_utc(date.fromisoformat(str(self.anchor).strip()))
        m = _PERIOD.match(self.period)
        if not m:
            raise ValueError(f"bad look-back period {self.period!r}")
        n, unit = int(m.group(2)), m.group(3)
        if unit in ("M", "y"):
            start = shift_months(anchor, -n * (12 if unit == "y" else 1))
            floor = start.replace(day=1, hour=0, minute=0, second=0, microsecond=0)
            if unit == "y":
                floor = floor.replace(month=1)
        else:
            seconds = {"s": 1, "m": 60, "h": 3600, "d": 86400, "w": 7 * 86400}[unit]
            start = anchor - timedelta(seconds=n * seconds)
            floor = start.replace(microsecond=0)
            if unit in ("m", "h", "d", "w"):
                floor = floor.replace(second=0)
            if unit in ("h", "d", "w"):
                floor = floor.replace(minute=0)
            if unit in ("d", "w"):
                floor = floor.replace(hour=0)
            if unit == "w":
                floor = floor - timedelta(days=floor.weekday())
        if self.align:
            start = floor
        return epoch_seconds(start), epoch_seconds(anchor)


@dataclass(frozen=True)
class SegmentFilters:
    """Which catalog segments to measure.

    Name patterns are unanchored Java regular expressions matched against the
    lower-cased names; a blank pattern matches any non-null name.
    """

    generations: tuple[int, ...] = (1, 0)
    parent_pattern: str = "ml_|test"
    folder_pattern: str = "rfm|nba|next|test"
    segment_pattern: str = ""
    min_rule_length: int = 8


@dataclass(frozen=True)
class RunConfig:
    """Everything a daily run needs besides its tables."""

    as_of: datetime = field(default_factory=lambda: datetime(2027, 1, 1, 7, 0, tzinfo=UTC))
    metrics: tuple[Metric, ...] = SHIPPED_METRICS
    window: TimeWindow = TimeWindow.lookback("-20M")
    filters: SegmentFilters = SegmentFilters()
    folder_depth: int = 10
    # Relative standard deviation of sketch-based uniques; None counts them exactly.
    approx_uniques_rsd: float | None = None

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)

    @property
    def run_time(self) -> int:
        return epoch_seconds(self.as_of)

    @property
    def event_date(self) -> str:
        return to_utc(self.as_of).strftime("%Y-%m-%d")


SHIPPED_RUN = RunConfig()
