"""Run configuration: window bounds, periods and filters (no Spark needed)."""

from datetime import datetime, timezone

import pytest

from audiencekpi.specs import SHIPPED_METRICS, Metric, RunConfig, TimeWindow, shift_months

AS_OF = datetime(2027, 1, 1, 7, 0, tzinfo=timezone.utc)


def test_shipped_lookback_bounds():
    assert TimeWindow.lookback("-20M").bounds(AS_OF) == (1746082800, 1798786800)
    assert RunConfig().run_time == 1798786800 and RunConfig().event_date == "2027-01-01"


@pytest.mark.parametrize("period,start", [("-30d", datetime(2026, 12, 2, 7, 0)), ("-2w", datetime(2026, 12, 18, 7, 0)), ("-1y", datetime(2026, 1, 1, 7, 0)), ("-90m", datetime(2027, 1, 1, 5, 30))])
def test_lookback_units(period, start):
    lo, hi = TimeWindow.lookback(period).bounds(AS_OF)
    assert lo == int(start.replace(tzinfo=timezone.utc).timestamp()) and hi == 1798786800


def test_aligned_lookback_floors_to_unit():
    lo, _ = TimeWindow.lookback("-2w", align=True).bounds(AS_OF)
    assert datetime.fromtimestamp(lo, timezone.utc) == datetime(2026, 12, 14, tzinfo=timezone.utc)  # a Monday
    lo, _ = TimeWindow.lookback("-1M", anchor="2026-03-31").bounds()
    assert datetime.fromtimestamp(lo, timezone.utc) == datetime(2026, 2, 28, tzinfo=timezone.utc)


def test_fixed_range_and_open_end():
    assert TimeWindow.between("2026-01-01", "2026-07-01").bounds() == (1767225600, 1782864000)
    assert TimeWindow.between("2020-11-01", "2222-02-02").bounds() == (1604188800, None)


def test_window_from_config():
    assert TimeWindow.from_config({"apply_time_filter": "no"}).kind == "none"
    w = TimeWindow.from_config({"apply_time_filter": "yes", "time_filter_type": "lookback", "lookback_period": "-20M", "time_interval_start_date": "now"})
    assert w.kind == "lookback" and w.bounds(AS_OF) == (1746082800, 1798786800)
    w = TimeWindow.from_config({"time_filter_type": "range", "time_range_start_date": "2026-01-01", "time_range_end_date": "2026-07-01"})
    assert w.bounds() == (1767225600, 1782864000)


def test_metric_filter_keyword_and_dict():
    assert Metric("m", "t", filter="WHERE event_type = 'send'").predicate == "event_type = 'send'"
    assert Metric("m", "t", filter="  ").predicate is None
    m = Metric.from_dict({"metric": "spend", "agg": "sum", "agg_col_name": "order_value", "src_table": "transactions", "filter": None})
    assert (m.name, m.agg, m.value, m.source, m.predicate) == ("spend", "sum", "order_value", "transactions", None)
    assert [x.name for x in SHIPPED_METRICS][:3] == ["pageviews", "ad_clicks", "social_clicks"]


def test_month_shift_clamps_day():
    assert shift_months(datetime(2026, 3, 31), -1) == datetime(2026, 2, 28)
