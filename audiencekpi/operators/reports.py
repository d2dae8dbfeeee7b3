"""Dashboard reports over the KPI history: latest values, growth, trends, A/B and drill-down.

Reports read the daily rows (each segment's last run of each day). A segment is
``(ps_name, segment_id)``; weeks run Monday to Sunday.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekpi.functions.dates import monday_of
from audiencekpi.functions.numbers import exact_ratio, round_kpi
from audiencekpi.functions.text import name_matches
from audiencekpi.operators.history import SEGMENT_KEY, dedupe_history_reruns, last_rows

TREND_METRICS = ("pageviews", "spend", "email_opens")


def latest_by_segment(history: DataFrame) -> DataFrame:
    """Each segment's own latest daily row, even when it missed the latest run."""
    return last_rows(dedupe_history_reruns(history), SEGMENT_KEY)


def _pct(change, before):
    return F.when(before != 0, round_kpi(exact_ratio(change * F.lit(100), before)))


def population_growth_daily(history: DataFrame) -> DataFrame:
    """Day-to-day population with the previous day it is compared with, absolute and percent change."""
    daily = dedupe_history_reruns(history).withColumnRenamed("segment_population", "population")
    w = Window.partitionBy(*SEGMENT_KEY).orderBy("event_date")
    prev = F.lag("population").over(w)
    out = daily.select(
        *SEGMENT_KEY, "event_date", "population",
        F.lag("event_date").over(w).alias("prev_event_date"),
        prev.alias("_prev"),
    )
    change = F.col("population") - F.col("_prev")
    return out.select(
        *SEGMENT_KEY, "event_date", "population", "prev_event_date",
        change.cast("bigint").alias("change"), _pct(change, F.col("_prev")).alias("pct_change"),
    )


def _period_start(grain: str) -> tuple[str, Column]:
    day = F.try_to_date(F.col("event_date"), "yyyy-MM-dd")
    if grain == "week":
        return "week_start", F.date_format(monday_of(day), "yyyy-MM-dd")
    if grain == "month":
        return "month_start", F.date_format(F.trunc(day, "month"), "yyyy-MM-dd")
    raise ValueError(f"unknown grain {grain!r}")


def _period_last(history: DataFrame, grain: str) -> tuple[str, DataFrame]:
    name, start = _period_start(grain)
    daily = dedupe_history_reruns(history).withColumn(name, start)
    return name, last_rows(daily, SEGMENT_KEY + [name])


def population_growth(history: DataFrame, grain: str = "week") -> DataFrame:
    """Population per week or month (each period's latest daily row) with absolute and
    percent change against the segment's previous period with rows."""
    name, last = _period_last(history, grain)
    periods = last.select(*SEGMENT_KEY, name, F.col("segment_population").alias("population"))
    w = Window.partitionBy(*SEGMENT_KEY).orderBy(name)
    prev = F.lag("population").over(w)
    change = F.col("population") - prev
    return periods.select(
        *SEGMENT_KEY, name, "population", change.cast("bigint").alias("change"), _pct(change, prev).alias("pct_change")
    )


def population_growth_weekly(history: DataFrame) -> DataFrame:
    """Week-to-week population (each week's latest daily row) with absolute and percent change."""
    return population_growth(history, "week")


def _kpi_columns(metrics: Iterable[str]) -> list[str]:
    return [f"{m}_{k}" for m in metrics for k in ("uniques", "total", "average")]


def kpi_trend_daily(history: DataFrame, metrics: Iterable[str] = TREND_METRICS) -> DataFrame:
    """Daily KPI series per segment, one snapshot per day, values copied (never summed)."""
    daily = dedupe_history_reruns(history)
    return daily.select(*SEGMENT_KEY, "event_date", "segment_name", *_kpi_columns(metrics))


def kpi_trend(history: DataFrame, grain: str = "week", metrics: Iterable[str] = TREND_METRICS) -> DataFrame:
    """KPI series per segment and week or month from each period's last snapshot (never sums)."""
    name, last = _period_last(history, grain)
    return last.select(*SEGMENT_KEY, name, "segment_name", *_kpi_columns(metrics))


def kpi_trend_weekly(history: DataFrame, metrics: Iterable[str] = TREND_METRICS) -> DataFrame:
    """Weekly KPI series per segment from each week's last snapshot."""
    return kpi_trend(history, "week", metrics)


def slice_history(
    history: DataFrame,
    parent: str | None = None,
    folder: str | None = None,
    segment: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """History rows by name patterns (unanchored, on lower-cased names) and ``[start, end)`` dates.

    The date bounds compare ``event_date`` itself, so a history partitioned by day prunes
    partitions.
    """
    test = name_matches(F.col("ps_name"), parent) & name_matches(F.col("folder_name"), folder) & name_matches(F.col("segment_name"), segment)
    if start:
        test = test & (F.col("event_date") >= F.lit(start))
    if end:
        test = test & (F.col("event_date") < F.lit(end))
    return history.where(test)


def compare_segments(history: DataFrame, a_name: str, b_name: str, metric: str = "spend", generation: int = 0) -> DataFrame:
    """Daily side-by-side KPIs of two segments (by exact name and generation) and their difference."""
    daily = dedupe_history_reruns(history).where(F.col("v5_flag") == generation)
    is_a = F.col("segment_name") == F.lit(a_name)
    is_b = F.col("segment_name") == F.lit(b_name)
    per_day = daily.where(is_a | is_b).groupBy("event_date").agg(
        F.count_if(is_a).alias("_na"),
        F.count_if(is_b).alias("_nb"),
        F.sum(F.when(is_a, F.col(f"{metric}_uniques"))).cast("bigint").alias("a_uniques"),
        F.sum(F.when(is_b, F.col(f"{metric}_uniques"))).cast("bigint").alias("b_uniques"),
        F.sum(F.when(is_a, F.col(f"{metric}_total"))).alias("a_total"),
        F.sum(F.when(is_b, F.col(f"{metric}_total"))).alias("b_total"),
    )
    return per_day.where((F.col("_na") > 0) & (F.col("_nb") > 0)).select(
        "event_date", "a_uniques", "b_uniques", "a_total", "b_total",
        (F.col("a_total") - F.col("b_total")).alias("total_diff"),
    )


def totals_vs_uniques(history: DataFrame, metrics: Iterable[str]) -> DataFrame:
    """One row per segment and metric from the segment's latest snapshot: total and uniques."""
    latest = latest_by_segment(history)
    entries = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"{m}_total").cast("double").alias("total"), F.col(f"{m}_uniques").cast("bigint").alias("uniques"))
        for m in metrics
    ])
    return latest.select(*SEGMENT_KEY, "event_date", F.inline(entries)).select(*SEGMENT_KEY, "metric", "event_date", "total", "uniques")
