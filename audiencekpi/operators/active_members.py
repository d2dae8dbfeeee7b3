"""How many members were active over any span of days, from one stored summary per segment, metric and day.

Distinct members of several days cannot be added up, but their sketches can be merged. So events are read once, and
every later question about a span of days is answered from the summaries.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekpi.functions.dates import epoch_to_date_text
from audiencekpi.operators import metrics as met
from audiencekpi.operators.membership import INDEX, SEGMENTS, sized_broadcast
from audiencekpi.specs import Metric, TimeWindow

#: Registers of a sketch, as a power of two: a standard error of about 1.6 %, and practically exact small numbers.
SKETCH_BITS = 12
KEY = ["ps_name", "segment_id", "metric"]


def daily_summaries(sets: DataFrame, segments: DataFrame, segment_count: int, sources: Mapping[str, DataFrame], metrics: Iterable[Metric],
                    window: TimeWindow | None = None, as_of=None) -> DataFrame:
    """Per segment, metric and UTC day with an active member: ``members``, a mergeable sketch of who was active.

    Each source table is read once; a profile's events of a day are one row before they meet the segments.
    """
    metrics = list(metrics)
    active = met.profile_metrics(sources, metrics, window, as_of, split=epoch_to_date_text, split_name="event_date")
    flags = [met.value_columns(m)[0] for m in metrics]
    rows = active.select("canonical_id", "event_date", *flags).join(sets.select("canonical_id", SEGMENTS), "canonical_id")
    exploded = rows.select("canonical_id", "event_date", F.explode(SEGMENTS).alias(INDEX), *flags)
    sketches = exploded.groupBy(INDEX, "event_date").agg(
        *(F.when(F.bool_or(flag), F.hll_sketch_agg(F.when(F.col(flag), F.col("canonical_id")), SKETCH_BITS)).alias(m.name) for m, flag in zip(metrics, flags)))
    entries = F.array(*(F.struct(F.lit(m.name).alias("metric"), F.col(m.name).alias("members")) for m in metrics))
    tags = sized_broadcast(segments.select(INDEX, "ps_name", "segment_id"), segment_count)
    return sketches.select(INDEX, "event_date", F.inline(entries)).where("members IS NOT NULL").join(tags, INDEX).select(*KEY, "event_date", "members")


def _estimate(members: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(members)).cast("double").alias("active_estimate")


def active_in_span(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """Per segment and metric: about how many members were active from the first to the last day, both included."""
    return summaries.where(F.col("event_date").between(first, last)).groupBy(*KEY).agg(_estimate("members"))


def rolling_active_members(summaries: DataFrame, first: str, last: str, days: int = 28) -> DataFrame:
    """Per segment, metric and day from first to last: about how many members were active on it or the days - 1 before it.

    A day without activity of its own has a row as long as one of the days before it had some. Each summary is moved
    once, to its segment and metric, where a span slides over the days.
    """
    day = F.unix_date(F.col("event_date").cast("date"))
    start, end = (F.unix_date(F.lit(d).cast("date")) for d in (first, last))
    near = summaries.select(*KEY, "members", day.alias("day"), F.lit(False).alias("asked")).where((F.col("day") > start - days) & (F.col("day") <= end))
    every_day = near.select(*KEY).distinct().select(*KEY, F.lit(None).cast("binary").alias("members"), F.explode(F.sequence(start, end)).alias("day"), F.lit(True).alias("asked"))
    span = Window.partitionBy(*KEY).orderBy("day").rangeBetween(1 - days, 0)
    found = near.unionByName(every_day).select(*KEY, F.date_from_unix_date("day").cast("string").alias("event_date"), "asked",
                                               F.count("members").over(span).alias("active_days"), F.hll_union_agg("members").over(span).alias("members"))
    return found.where("asked AND active_days > 0").select(*KEY, "event_date", F.hll_sketch_estimate("members").cast("double").alias("active_estimate"))
