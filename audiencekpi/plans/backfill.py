"""Filling the gaps that missed daily runs left in the KPI history."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekpi.operators import metrics as met
from audiencekpi.operators.history import history_order
from audiencekpi.plans.daily import RunFolders, build_members
from audiencekpi.sources import sinks
from audiencekpi.specs import RunConfig, epoch_seconds, to_utc


def missed_days(history: DataFrame) -> list[date]:
    """The days between the first and the last day of the history that have no row; other texts than dates are ignored."""
    day = F.when(F.col("event_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("event_date", "yyyy-MM-dd"))
    found = {r.day for r in history.select(day.alias("day")).distinct().where("day IS NOT NULL").collect()}
    span = (max(found) - min(found)).days if found else 0
    return [d for n in range(span) if (d := min(found) + timedelta(days=n)) not in found]


def missed_snapshots(spark: SparkSession, tables: Mapping[str, DataFrame], config: RunConfig, days: list[date], folders: RunFolders | None = None) -> DataFrame:
    """The snapshot of every selected segment as a run on each of the days would have made it, at the run's time of day.

    Rules, members and populations are the present ones, as older ones are not kept; there is no change flag. Late
    events count by their event time. All days share one scan of each behaviour table.
    """
    runs = {d.isoformat(): datetime.combine(d, to_utc(config.as_of).timetz()) for d in days}
    members = build_members(spark, tables, config, folders)
    stamps = F.array(*(F.struct(F.lit(name).alias("event_date"), F.lit(epoch_seconds(run)).cast("bigint").alias("time")) for name, run in runs.items()))
    dimension = members.dimension.select("*", F.inline(stamps))
    per_profile = met.profile_metrics_by_window(tables, config.metrics, {name: config.window.bounds(run) for name, run in runs.items()}, "event_date")
    per_segment = met.segment_metrics(members.sets, per_profile, config.metrics, members.segments, len(members.rules),
                                      approx_rsd=config.approx_uniques_rsd, split_by=["event_date"])
    wide = met.widen_metrics(dimension, per_segment, config.metrics, split_by=["event_date"]).withColumn("date_unixtime", F.col("time").cast("double"))
    return wide.select(history_order(wide.columns))


def backfill_missed_days(spark: SparkSession, tables: Mapping[str, DataFrame], config: RunConfig, history_path: str, folders: RunFolders | None = None) -> DataFrame:
    """Write the snapshot of every missed day into the history and return these rows.

    Each day is a partition of its own, so days that have a run are left untouched and starting again after a stop
    adds nothing twice. Without a missed day nothing is computed and no row returned.
    """
    days = missed_days(sinks.read_history(spark, history_path))
    if not days:
        return sinks.read_history(spark, history_path).limit(0)
    snapshots = missed_snapshots(spark, tables, config, days, folders)
    sinks.append_snapshot(snapshots, history_path)
    written = F.col("event_date").isin([d.isoformat() for d in days])
    return sinks.read_history(spark, history_path).where(written).select(snapshots.columns)
