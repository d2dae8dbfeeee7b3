"""History operators: stamping a run's snapshot and detecting rule changes.

The history holds one wide row per segment per run: ``event_date`` (the run's UTC date),
the segment tags, ``segment_query``, the run ``time`` (epoch seconds), three KPI columns
per metric, ``query_change`` and ``date_unixtime``. Each KPI covers the run's whole
window, so snapshots overlap in time and are never added together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencekpi.specs import epoch_seconds, to_utc

SEGMENT_KEY = ["ps_name", "segment_id"]
LEADING_COLUMNS = [
    "event_date",
    "ps_name",
    "ps_population",
    "v5_flag",
    "folder_name",
    "segment_id",
    "segment_name",
    "segment_population",
    "segment_query",
    "time",
]
TRAILING_COLUMNS = ["query_change", "date_unixtime"]


def history_order(columns) -> list[str]:
    """Canonical column order: leading tags, the KPI columns as they come, then the flags."""
    cols = list(columns)
    lead = [c for c in LEADING_COLUMNS if c in cols]
    tail = [c for c in TRAILING_COLUMNS if c in cols]
    return lead + [c for c in cols if c not in lead and c not in tail] + tail


def stamp_snapshot(wide: DataFrame, as_of) -> DataFrame:
    """Add the run date, run time and numeric run time to the wide KPI rows."""
    run = to_utc(as_of)
    seconds = epoch_seconds(run)
    stamped = wide.select(
        F.lit(run.strftime("%Y-%m-%d")).alias("event_date"),
        *wide.columns,
        F.lit(seconds).cast("bigint").alias("time"),
        F.lit(float(seconds)).cast("double").alias("date_unixtime"),
    )
    return stamped.select(history_order(stamped.columns))


def runs_before(history: DataFrame, event_date: str) -> DataFrame:
    """History rows of days before ``event_date`` (so a rerun compares with earlier days only)."""
    return history.where(F.col("event_date") < F.lit(event_date))


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Distinct ``time, segment_id, segment_query, segment_population`` of the latest run in the table."""
    last = history.agg(F.max("time").alias("_t"))
    return (
        history.join(F.broadcast(last), history["time"] == last["_t"])
        .select("time", "segment_id", "segment_query", "segment_population")
        .distinct()
    )


def _flag(new: DataFrame, seen: DataFrame, keys: list[str]) -> DataFrame:
    marks = seen.select(*keys).where(F.col("segment_query").isNotNull()).distinct().withColumn("_seen", F.lit(1))
    flagged = new.join(marks, keys, "left").withColumn(
        "query_change", F.when(F.col("_seen").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("int")
    )
    return flagged.select(*new.columns, "query_change")


def flag_rule_change(new: DataFrame, last: DataFrame) -> DataFrame:
    """``query_change = 0`` when the previous run had this segment with the same rule text, else 1.

    New segments, segments missing from the previous run and edited rules get 1; a null
    text never matches; repeats in the history never multiply rows.
    """
    return _flag(new, last, ["segment_id", "segment_query"])


def flag_unseen_rule(new: DataFrame, last: DataFrame) -> DataFrame:
    """``query_change = 0`` when the rule text appeared anywhere in the previous run, else 1."""
    return _flag(new, last, ["segment_query"])


def first_run_flags(new: DataFrame) -> DataFrame:
    return new.withColumn("query_change", F.lit(0).cast("int"))


def _rule_texts(history: DataFrame, key: list[str], population: Column) -> DataFrame:
    """Each segment's rule texts at each run, with the text and the population of its run before.

    One pass over the history: texts are grouped per run, and runs are lined up per segment.
    """
    extra = [c for c in [*SEGMENT_KEY, "segment_name"] if c not in key]
    texts = history.groupBy(*key, "time", "segment_query").agg(
        F.max("event_date").alias("event_date"), F.max(population).alias("population_after"), *(F.max(c).alias(c) for c in extra))
    runs = texts.groupBy(*key, "time").agg(
        F.max("segment_query").alias("run_query"), F.max("population_after").alias("run_population"),
        F.collect_list(F.struct("segment_query", "event_date", "population_after", *extra)).alias("texts"))
    before = lambda c: F.lag(c).over(Window.partitionBy(*key).orderBy("time"))
    lined_up = runs.select(*key, "time", before("run_query").alias("last_query"), before("run_population").alias("population_before"), "texts")
    change = F.when(F.col("last_query").isNull() | (F.col("segment_query") == F.col("last_query")), F.lit(0)).otherwise(F.lit(1))
    return lined_up.select(*key, "time", "last_query", "population_before", F.inline("texts")).withColumn("query_change", change.cast("int"))


def detect_rule_changes(history: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each segment's rule text at each run next to its text at the segment's previous run.

    One row per distinct ``(ps_name, segment_id, time, segment_query)``. ``last_query`` is
    the text at the latest earlier run (the greatest text when that run holds several);
    ``query_change`` is 0 for a first run or an equal text, else 1. ``by`` names the columns
    that identify a segment (default ``ps_name, segment_id``; ``["segment_name"]`` follows a
    segment by its name instead).
    """
    return _rule_texts(history, list(by or SEGMENT_KEY), F.lit(None)).select(
        "event_date", "time", *SEGMENT_KEY, "segment_name", "segment_query", "last_query", "query_change")


def rule_change_log(history: DataFrame) -> DataFrame:
    """Rule edits with old and new text and the population before and after.

    A first appearance is not a change; a revert is. The new text may be null (a rule
    that lost its text).
    """
    return _rule_texts(history, SEGMENT_KEY, F.col("segment_population")).where("query_change = 1").select(
        "event_date", "time", *SEGMENT_KEY, "segment_name", F.col("last_query").alias("old_query"), F.col("segment_query").alias("new_query"),
        "population_before", "population_after")


def last_rows(df: DataFrame, partition: list[str]) -> DataFrame:
    """The row with the largest time per partition; rows that tie on time are ordered by
    their other columns in table order (nulls last), so the choice is deterministic."""
    rest = [c for c in df.columns if c not in partition and c != "time"]
    w = Window.partitionBy(*partition).orderBy(F.col("time").desc(), *[F.col(c).asc_nulls_last() for c in rest])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedupe_history_reruns(history: DataFrame) -> DataFrame:
    """Each segment's last run of each day, one row each."""
    return last_rows(history, [*SEGMENT_KEY, "event_date"])
