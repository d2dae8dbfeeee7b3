"""Missed days get the snapshot that a run on the day would have written."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from audiencekpi.operators import metrics as met
from audiencekpi.plans import backfill
from audiencekpi.plans.daily import build_members, load_tables, wide_kpis
from audiencekpi.sources import sinks
from audiencekpi.specs import Metric, RunConfig, TimeWindow


def test_gaps_are_the_days_between_the_first_and_last_run(spark):
    days = ["2026-02-27", "2026-03-02", "2026-03-02", "soon", "2026-3-1", "2026-13-01"]
    found = backfill.missed_days(spark.createDataFrame([(d,) for d in days], "event_date string"))
    assert found == [date(2026, 2, 28), date(2026, 3, 1)]
    assert backfill.missed_days(spark.createDataFrame([], "event_date string")) == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfilled_days_equal_single_runs(spark, data_root, scratch_dir, scale):
    tables, config, history = load_tables(spark, f"{data_root}/{scale}"), RunConfig(), f"{scratch_dir}/history"
    seed = spark.read.parquet(f"{data_root}/{scale}/kpi_history.parquet")
    sinks.append_snapshot(seed, history)
    days = backfill.missed_days(seed)
    rows = backfill.backfill_missed_days(spark, tables, config, history).collect()
    members = build_members(spark, tables, config)
    assert days and {r.event_date for r in rows} == {str(d) for d in days} and len(rows) == len(days) * members.dimension.count()
    for day in {days[0], days[-1]}:
        run = config.with_(as_of=f"{day}T07:00:00+00:00")
        expected = sorted(map(str, (tuple(r) for r in wide_kpis(tables, members, run).collect())))
        own = [r.asDict() for r in rows if r.event_date == str(day)]
        assert {(r["time"], r["date_unixtime"]) for r in own} == {(run.run_time, float(run.run_time))}
        assert sorted(str(tuple(v for k, v in r.items() if k not in ("event_date", "time", "date_unixtime"))) for r in own) == expected
    stored = sinks.read_history(spark, history)
    assert stored.count() == seed.count() + len(rows)
    assert backfill.backfill_missed_days(spark, tables, config, history).count() == 0
    assert sinks.read_history(spark, history).count() == stored.count()


@pytest.mark.parametrize("agg", ["sum", "count", "max", "avg"])
def test_windows_share_spans_of_time(spark, agg):
    start = 1767225600  # 2026-01-01
    events = [(f"p{i % 7}", start + i * 40_000, str(i % 11)) for i in range(200)]
    tx = spark.createDataFrame(events, "canonical_id string, time long, order_value string")
    stamped = tx.withColumn("time", F.timestamp_seconds("time").cast("timestamp"))
    metric = Metric("m", "t", agg, "order_value")
    windows = {"a": (start, start + 30 * 86400), "b": (start + 86400, start + 31 * 86400), "c": (None, start + 5 * 86400), "d": (start + 50 * 86400, None), "e": (None, None)}
    for source in (tx, stamped):
        got = met.profile_metrics_by_window({"t": source}, [metric], windows, "w").collect()
        for name, bounds in windows.items():
            alone = met.profile_metrics({"t": source}, [metric], TimeWindow.seconds(*bounds)).collect()
            columns = ["canonical_id", *met.value_columns(metric)]
            assert sorted(str([r[c] for c in columns]) for r in got if r.w == name) == sorted(str([r[c] for c in columns]) for r in alone)
