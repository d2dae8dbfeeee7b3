"""Behaviour metrics: row filters, time windows, per-profile values and segment KPIs.

A KPI is computed in the order that defines it: aggregate per profile first, then join the
profile values to the segments and aggregate per segment. Per segment:

* ``<m>_uniques``  distinct active members (a member is active when it has a qualifying row),
* ``<m>_total``    sum of the per-profile values, rounded to 2 decimals,
* ``<m>_average``  mean of the non-null per-profile values, rounded to 2 decimals.

So the average is per active profile, not per event, and need not equal total / uniques.
Segments without an active member produce no row (and get nulls, not zeros, when widened).

Several metrics over one table share one scan: per profile each metric keeps an activity
flag and a value aggregated over the rows that pass its own filter, so a profile active for
one metric never counts for another. All sources are projected to one shape and grouped by
profile together, so the whole metric set costs one shuffle of per-profile partial
aggregates plus one shuffle of the member sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencekpi.functions.dates import epoch_to_date_text, in_window, monday_of, seconds_of
from audiencekpi.functions.numbers import EXACT, as_number, is_plain_number, joined_parts, number_parts, round_kpi, rounded_total
from audiencekpi.operators.membership import INDEX, SEGMENTS, sized_broadcast
from audiencekpi.specs import Metric, TimeWindow


#: Column of per-profile values and KPIs that are split by week.
WEEK = "week_start"


#: Aggregates whose values over parts of a profile's rows combine to the value over all of them, and how.
COMBINED_BY = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}


def _hit(m: Metric) -> str:
    return f"{m.name}__hit"


def _rest(m: Metric) -> str:
    return f"{m.name}__rest"


def _row_values(m: Metric, data_type: T.DataType) -> dict[str, Column]:
    """What a row gives to its profile's value: a mark to count, both parts of a number to sum, or a double."""
    value = F.expr(m.value)
    if m.agg == "count":
        return {m.name: F.when(as_number(value, data_type).isNotNull(), F.lit(1))}
    if m.agg == "sum":
        exact, rest = number_parts(value, data_type)
        return {m.name: exact, _rest(m): rest}
    return {m.name: as_number(value, data_type)}


def _row_types(m: Metric) -> dict[str, str]:
    return {"count": {m.name: "int"}, "sum": {m.name: EXACT, _rest(m): "double"}}.get(m.agg, {m.name: "double"})


def _profile_values(m: Metric, agg: str | None = None) -> dict[str, Column]:
    """A profile's value: a whole number for counts, else two parts, an exact decimal and the rest as a double."""
    if m.agg == "count":
        return {m.name: F.call_function(agg or m.agg, F.col(m.name)).cast("bigint")}
    if m.agg == "sum":
        return {m.name: F.sum(m.name), _rest(m): F.sum(_rest(m))}
    value = joined_parts(F.col(m.name), F.col(_rest(m))) if agg else F.col(m.name)
    exact, rest = number_parts(F.call_function(m.agg, value).cast("double"), T.DoubleType())
    return {m.name: exact, _rest(m): rest}


def value_columns(m: Metric) -> list[str]:
    """The columns that carry a metric per profile: its activity flag and its value."""
    return [_hit(m), m.name] if m.agg == "count" else [_hit(m), m.name, _rest(m)]


def filter_metric_rows(df: DataFrame, metric: Metric) -> DataFrame:
    """Rows passing the metric's own filter (a leading ``WHERE`` in the spec is dropped)."""
    pred = metric.predicate
    return df if pred is None else df.where(F.expr(pred))


def window_test(df: DataFrame, time_col: str, window: TimeWindow | None, as_of=None) -> Column | None:
    if window is None:
        return None
    lo, hi = window.bounds(as_of)
    return in_window(F.col(time_col), lo, hi, df.schema[time_col].dataType)


def filter_lookback(df: DataFrame, time_col: str, period: str, as_of, anchor: str = "now", align: bool = False) -> DataFrame:
    """Rows with event time in ``[anchor - period, anchor)`` (the anchor is the run time for ``now``)."""
    test = window_test(df, time_col, TimeWindow.lookback(period, anchor, align), as_of)
    return df.where(test)


def filter_time_range(df: DataFrame, time_col: str, start: str, end: str | None = None) -> DataFrame:
    """Rows with event time in ``[start, end)`` at UTC midnight; ``2222-02-02`` means no end."""
    test = window_test(df, time_col, TimeWindow.between(start, end))
    return df if test is None else df.where(test)


def _value_types(df: DataFrame, metrics: list[Metric]) -> dict[str, T.DataType]:
    """Types of the metrics' value expressions on ``df``, found in one analysis."""
    schema = df.select(*[F.expr(m.value).alias(f"v{i}") for i, m in enumerate(metrics)]).schema
    return {m.name: schema[i].dataType for i, m in enumerate(metrics)}


def qualifying_rows(df: DataFrame, metrics: list[Metric], window: TimeWindow | None, as_of) -> DataFrame:
    """Keyed rows in the window that pass at least one metric's filter (the OR is pushed down)."""
    m0 = metrics[0]
    test = F.col(m0.join_key).isNotNull()
    w = window_test(df, m0.time_col, window, as_of)
    if w is not None:
        test = test & w
    preds = [m.predicate for m in metrics]
    if all(p is not None for p in preds):
        any_pred = None
        for p in dict.fromkeys(preds):
            any_pred = F.expr(p) if any_pred is None else any_pred | F.expr(p)
        test = test & F.coalesce(any_pred, F.lit(False))
    return df.where(test)


def _projected(df: DataFrame, metrics: list[Metric], all_metrics: list[Metric], key: str, split: Mapping[str, Column]) -> DataFrame:
    """Rows as ``key`` (and the columns to split by) plus a flag and values for every metric (null for other sources)."""
    mine = {m.name for m in metrics}
    types = _value_types(df, metrics)
    cols = [F.col(metrics[0].join_key).alias(key), *(c.alias(name) for name, c in split.items())]
    for m in all_metrics:
        if m.name in mine:
            passes = F.lit(True) if m.predicate is None else F.coalesce(F.expr(m.predicate), F.lit(False))
            cols.append(passes.alias(_hit(m)))
            cols += [F.when(passes, value).cast(_row_types(m)[name]).alias(name) for name, value in _row_values(m, types[m.name]).items()]
        else:
            cols.append(F.lit(None).cast("boolean").alias(_hit(m)))
            cols += [F.lit(None).cast(kind).alias(name) for name, kind in _row_types(m).items()]
    return df.select(*cols)


def metric_rows(df: DataFrame, metric: Metric, window: TimeWindow | None = None, as_of=None) -> DataFrame:
    """The rows that qualify for a metric: their profile as ``key``, and what each gives to the profile's value."""
    return _projected(qualifying_rows(df, [metric], window, as_of), [metric], [metric], "key", {})


def profile_metrics(
    sources: Mapping[str, DataFrame],
    metrics: Iterable[Metric],
    window: TimeWindow | None = None,
    as_of: datetime | str | int | None = None,
    key: str = "canonical_id",
    weekly: bool = False,
    split: Callable[[Column], Column] | None = None,
    split_name: str = WEEK,
) -> DataFrame:
    """Per-profile values of several metrics: ``key`` and the ``value_columns`` of each metric.

    With ``weekly`` there is one row per profile and week (Monday to Sunday, UTC) of the events; with ``split``, a
    function of the event time in seconds, one per profile and value of it, in the column ``split_name``.

    Each source table is read once for all its metrics; all sources are grouped by profile
    in one aggregation. The value is null unless the profile is active for the metric. Only
    profiles active for at least one metric appear.
    """
    metrics = list(metrics)
    if weekly:
        split = lambda time: monday_of(epoch_to_date_text(time).cast("date")).cast("string")
    by_source: dict[tuple[str, str, str], list[Metric]] = {}
    for m in metrics:
        by_source.setdefault((m.table, m.join_key, m.time_col), []).append(m)
    parts = []
    for (table, _, time_col), group in by_source.items():
        by = {split_name: split(seconds_of(F.col(time_col), sources[table].schema[time_col].dataType))} if split else {}
        parts.append(_projected(qualifying_rows(sources[table], group, window, as_of), group, metrics, key, by))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return _by_profile(rows, metrics, [key, split_name] if split else [key])


def _by_profile(rows: DataFrame, metrics: list[Metric], keys: list[str], combined: bool = False) -> DataFrame:
    aggs = [F.max(_hit(m)).alias(_hit(m)) for m in metrics]
    aggs += [v.alias(name) for m in metrics for name, v in _profile_values(m, COMBINED_BY[m.agg] if combined else None).items()]
    per_profile = rows.groupBy(*keys).agg(*aggs)
    hit = lambda m: F.coalesce(F.col(_hit(m)), F.lit(False)).alias(_hit(m))
    return per_profile.select(*keys, *[c for m in metrics for c in (hit(m), *(F.when(F.col(_hit(m)), F.col(v)).alias(v) for v in value_columns(m)[1:]))])


def combine_profile_metrics(parts: DataFrame, metrics: Iterable[Metric], keys: list[str]) -> DataFrame:
    """Join the values that ``profile_metrics`` found over separate rows of the same profiles (see ``COMBINED_BY``)."""
    return _by_profile(parts, list(metrics), keys, combined=True)


def _span_number(time: Column, edges: list[int], first: int = 0) -> Column:
    """How many of the sorted edges lie at or before the time, found by halving them."""
    if not edges:
        return F.lit(first)
    half = len(edges) // 2
    return F.when(time < edges[half], _span_number(time, edges[:half], first)).otherwise(_span_number(time, edges[half + 1 :], first + half + 1))


def profile_metrics_by_window(
    sources: Mapping[str, DataFrame],
    metrics: Iterable[Metric],
    windows: Mapping[str, tuple[int | None, int | None]],
    name: str,
    key: str = "canonical_id",
) -> DataFrame:
    """``profile_metrics`` for several windows at once, the window's name in the column ``name``.

    ``windows`` gives bounds in epoch seconds, half-open. Their edges cut time into spans. Events are reduced to one
    row per profile and span, so overlapping windows share both the scan and most of the aggregation; then each
    window joins the spans it consists of. Metrics whose aggregate cannot be joined (see ``COMBINED_BY``) make every
    event count in each of its windows instead, still in one scan.
    """
    metrics = list(metrics)
    lows, highs = zip(*windows.values())
    whole = TimeWindow.seconds(None if None in lows else min(lows), None if None in highs else max(highs))
    if any(m.agg not in COMBINED_BY for m in metrics):
        inside = lambda time, lo, hi: F.coalesce(in_window(time, lo, hi), F.lit(True)) if (lo, hi) != (None, None) else F.lit(True)
        own = lambda time: F.explode(F.array_compact(F.array(*(F.when(inside(time, *bounds), F.lit(n)) for n, bounds in windows.items()))))
        return profile_metrics(sources, metrics, whole, key=key, split=own, split_name=name)
    edges = sorted({edge for edge in (*lows, *highs) if edge is not None})
    starts = [None, *edges]
    covers = lambda lo, hi, start: (lo is None or (start is not None and start >= lo)) and (hi is None or start is None or start < hi)
    spans = [(i, [n for n, (lo, hi) in windows.items() if covers(lo, hi, start)]) for i, start in enumerate(starts)]
    parts = profile_metrics(sources, metrics, whole, key=key, split=lambda time: _span_number(time, edges), split_name="span")
    table = F.broadcast(parts.sparkSession.createDataFrame(spans, "span int, windows array<string>"))
    return combine_profile_metrics(parts.join(table, "span").withColumn(name, F.explode("windows")), metrics, [key, name])


def profile_metric(df: DataFrame, metric: Metric, window: TimeWindow | None = None, as_of=None) -> DataFrame:
    """One metric per profile: ``join_key`` and the metric value (unrounded double), active profiles only."""
    per = profile_metrics({metric.table: df}, [metric], window, as_of, key=metric.join_key)
    value = F.col(metric.name).cast("double") if metric.agg == "count" else joined_parts(F.col(metric.name), F.col(_rest(metric)))
    return per.select(metric.join_key, value.alias(metric.name))


def _kpis(m: Metric, uniques: Column) -> list[Column]:
    """A segment's uniques, total and average from the values of its profiles."""
    if m.agg == "count":
        total, average = round_kpi(F.sum(m.name)), round_kpi(F.avg(m.name))
    else:
        total, average = total_and_average(F.col(m.name), F.col(_rest(m)))
    return [uniques.alias(f"{m.name}_uniques"), total.alias(f"{m.name}_total"), average.alias(f"{m.name}_average")]


def total_and_average(exact: Column, rest: Column) -> tuple[Column, Column]:
    """Rounded sum and mean of values given in two parts; null when every value is."""
    values = F.count(F.coalesce(exact.cast("double"), rest))
    average = F.when(F.count(rest) == 0, round_kpi(F.avg(exact))).otherwise(round_kpi(F.try_divide(joined_parts(F.sum(exact), F.sum(rest)), values)))
    return rounded_total(F.sum(exact), F.sum(rest)), average


def kpis_of_totals(totals: DataFrame, metric: Metric, active: str, valued: str) -> DataFrame:
    """KPIs from per-segment sums of the metric's values and numbers of active profiles and of those with a value."""
    exact, *rest = (F.col(c) for c in value_columns(metric)[1:])
    if metric.agg == "count":
        exact = F.coalesce(exact, F.lit(0))  # profiles without a value to count add 0
    uniques, n = F.coalesce(F.col(active), F.lit(0)), F.col(valued)
    total, average = round_kpi(exact), round_kpi(F.try_divide(exact, n))
    if rest:
        total, average = rounded_total(exact, rest[0]), F.when(rest[0].isNull(), average).otherwise(round_kpi(F.try_divide(joined_parts(exact, rest[0]), n)))
    values = {"uniques": uniques.cast("bigint"), "total": total, "average": average}
    return totals.select(INDEX, *(F.when(uniques > 0, v).alias(f"{metric.name}_{name}") for name, v in values.items()))


def segment_metrics(
    sets: DataFrame,
    per_profile: DataFrame,
    metrics: Iterable[Metric],
    segments: DataFrame,
    segment_count: int,
    key: str = "canonical_id",
    approx_rsd: float | None = None,
    split_by: Sequence[str] = (WEEK,),
) -> DataFrame:
    """Per segment (wide): tags of ``segments`` plus ``<m>_uniques, <m>_total, <m>_average``.

    ``sets`` are member sets (``key`` and an array of segment indices). The join shuffles
    one row per profile on each side; the per-segment aggregation after the explode is
    partial on the map side, so only one small row per segment and task moves. ``uniques``
    is exact (each (segment, profile) pair occurs once); with ``approx_rsd`` it is a
    HyperLogLog++ estimate instead. A segment with no active member for a metric gets
    nulls for it. Values split by week, or by another column named in ``split_by``, give one row per segment and week.
    """
    metrics = list(metrics)
    weeks = [c for c in per_profile.columns if c in split_by]
    joined = per_profile.join(sets.select(key, SEGMENTS), key, "inner")
    cols = [key, *weeks] + [c for m in metrics for c in value_columns(m)]
    exploded = joined.select(F.explode(SEGMENTS).alias(INDEX), *cols)
    aggs = []
    for m in metrics:
        if approx_rsd is None:
            uniques = F.count_if(F.col(_hit(m)))
        else:
            uniques = F.approx_count_distinct(F.when(F.col(_hit(m)), F.col(key)), approx_rsd)
        aggs += _kpis(m, uniques)
    per_segment = exploded.groupBy(INDEX, *weeks).agg(*aggs)
    out = [F.col(INDEX), *weeks]
    for m in metrics:
        active = F.col(f"{m.name}_uniques") > 0
        out += [
            F.when(active, F.col(f"{m.name}_uniques")).cast("bigint").alias(f"{m.name}_uniques"),
            F.when(active, F.col(f"{m.name}_total")).alias(f"{m.name}_total"),
            F.when(active, F.col(f"{m.name}_average")).alias(f"{m.name}_average"),
        ]
    tags = sized_broadcast(segments, segment_count)
    return per_segment.select(*out).join(tags, INDEX)


def multi_metric(
    sets: DataFrame,
    sources: Mapping[str, DataFrame],
    metrics: Iterable[Metric],
    window: TimeWindow | None,
    segments: DataFrame,
    segment_count: int,
    as_of=None,
    approx_rsd: float | None = None,
) -> DataFrame:
    """All metrics per segment (wide), each source table read once for all its metrics."""
    metrics = list(metrics)
    per_profile = profile_metrics(sources, metrics, window, as_of)
    return segment_metrics(sets, per_profile, metrics, segments, segment_count, approx_rsd=approx_rsd)


def segment_kpis(
    sets: DataFrame,
    source: DataFrame,
    metric: Metric,
    window: TimeWindow | None,
    segments: DataFrame,
    segment_count: int,
    as_of=None,
) -> DataFrame:
    """One metric per segment with an active member: ``ps_name, segment_id, segment_name`` and
    ``<m>_uniques, <m>_total, <m>_average``."""
    wide = multi_metric(sets, {metric.table: source}, [metric], window, segments, segment_count, as_of)
    return single_metric_kpis(wide, metric)


def metric_long(wide: DataFrame, metrics: Iterable[Metric], uniques_type: str = "bigint") -> DataFrame:
    """One row per segment and metric with an active member: ``metric, uniques, total, average``."""
    metrics = list(metrics)
    entries = F.array(*[
        F.struct(
            F.lit(m.name).alias("metric"),
            F.col(f"{m.name}_uniques").cast(uniques_type).alias("uniques"),
            F.col(f"{m.name}_total").alias("total"),
            F.col(f"{m.name}_average").alias("average"),
        )
        for m in metrics
    ])
    weeks = [c for c in wide.columns if c == WEEK]
    long = wide.select("ps_name", "segment_id", "segment_name", *weeks, F.inline(entries))
    return long.where(F.col("uniques").isNotNull()).select(
        "ps_name", "segment_id", "metric", *weeks, "segment_name", "uniques", "total", "average"
    )


def single_metric_kpis(wide: DataFrame, metric: Metric) -> DataFrame:
    """Rows of segments active for ``metric`` with its three KPI columns."""
    n = metric.name
    return wide.where(F.col(f"{n}_uniques").isNotNull()).select(
        "ps_name", "segment_id", "segment_name", f"{n}_uniques", f"{n}_total", f"{n}_average"
    )


def widen_metrics(dimension: DataFrame, wide: DataFrame, metrics: Iterable[Metric], split_by: Sequence[str] = ()) -> DataFrame:
    """Each segment of the dimension with three KPI columns per metric, in spec order.

    Segments without activity get nulls; the row count equals the dimension's. KPIs split by further
    columns meet the dimension rows with the same values of these.
    """
    keys = ["ps_name", "segment_id", *split_by]
    cols = [c for m in metrics for c in (f"{m.name}_uniques", f"{m.name}_total", f"{m.name}_average")]
    kpis = wide.select(*keys, *cols)
    return dimension.join(kpis, keys, "left").select(*dimension.columns, *cols)


# ---- single-table diagnostics -------------------------------------------------------


def join_member_metric(sets: DataFrame, segments: DataFrame, segment_count: int, per_profile: DataFrame, value_col: str, key: str = "canonical_id") -> DataFrame:
    """Each member's per-profile value attached to each of its segments; inactive members drop out.

    One row per profile meets its value before it is multiplied by the profile's segments.
    """
    valued = sets.select(key, SEGMENTS).join(per_profile.select(key, value_col), key, "inner").select(key, value_col, F.explode(SEGMENTS).alias(INDEX))
    return valued.join(sized_broadcast(segments.select(INDEX, "ps_name", "segment_id"), segment_count), INDEX).select("ps_name", "segment_id", key, value_col)


def segment_uniques(joined: DataFrame, value_col: str, key: str = "canonical_id", approx: bool = False, rsd: float = 0.01) -> DataFrame:
    """Distinct active members per segment (members whose value is null included); with
    ``approx`` a HyperLogLog++ estimate of relative standard deviation ``rsd``."""
    count = F.approx_count_distinct(key, rsd) if approx else F.count_distinct(key)
    return joined.groupBy("ps_name", "segment_id").agg(count.alias(f"{value_col}_uniques"))


def segment_total(joined: DataFrame, value_col: str) -> DataFrame:
    total, _ = total_and_average(*number_parts(F.col(value_col), joined.schema[value_col].dataType))
    return joined.groupBy("ps_name", "segment_id").agg(total.alias(f"{value_col}_total"))


def segment_average(joined: DataFrame, value_col: str) -> DataFrame:
    _, average = total_and_average(*number_parts(F.col(value_col), joined.schema[value_col].dataType))
    return joined.groupBy("ps_name", "segment_id").agg(average.alias(f"{value_col}_average"))


def metric_input_counts(
    sources: Mapping[str, DataFrame], metrics: Iterable[Metric], window: TimeWindow | None, as_of=None
) -> DataFrame:
    """Per metric: rows read, keyed, in the window, qualifying, and qualifying with a
    value that cannot be read as a number. Each source is scanned once for all its metrics."""
    metrics = list(metrics)
    by_source: dict[str, list[Metric]] = {}
    for m in metrics:
        by_source.setdefault(m.table, []).append(m)
    parts = []
    for source, group in by_source.items():
        df = sources[source]
        types = _value_types(df, group)
        aggs = [F.count(F.lit(1)).alias("rows_read")]
        entries = []
        for m in group:
            keyed = F.col(m.join_key).isNotNull()
            w = window_test(df, m.time_col, window, as_of)
            in_win = keyed if w is None else keyed & F.coalesce(w, F.lit(False))
            passes = in_win if m.predicate is None else in_win & F.coalesce(F.expr(m.predicate), F.lit(False))
            bad = passes & as_number(F.expr(m.value), types[m.name]).isNull()
            aggs += [
                F.count_if(keyed).alias(f"{m.name}__keyed"),
                F.count_if(in_win).alias(f"{m.name}__win"),
                F.count_if(passes).alias(f"{m.name}__q"),
                F.count_if(bad).alias(f"{m.name}__bad"),
            ]
            entries.append(F.struct(
                F.lit(m.name).alias("metric"), F.lit(source).alias("source"), F.col("rows_read"),
                F.col(f"{m.name}__keyed").alias("rows_keyed"), F.col(f"{m.name}__win").alias("rows_in_window"),
                F.col(f"{m.name}__q").alias("rows_qualifying"), F.col(f"{m.name}__bad").alias("bad_values"),
            ))
        parts.append(df.agg(*aggs).select(F.inline(F.array(*entries))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def value_problem(value: Column) -> Column:
    """Why an order value does not read as a number: ``null`` or ``not_numeric``; null if it does. Negative numbers are numbers."""
    return F.when(value.isNull(), F.lit("null")).when(~is_plain_number(value), F.lit("not_numeric"))


def late_page_views(page_views: DataFrame, time_col: str = "time", received_col: str = "received", cutoff_hour: int = 7) -> DataFrame:
    """Per UTC event day: all rows, rows stored after the next morning's run (day + 1 at
    ``cutoff_hour`` UTC), and their share."""
    day = F.floor(F.col(time_col) / F.lit(86400))
    cutoff = (day + F.lit(1)) * F.lit(86400) + F.lit(cutoff_hour * 3600)
    received = F.unix_micros(F.col(received_col).cast("timestamp"))
    late = received > cutoff * F.lit(1_000_000)
    per_day = page_views.where(F.col(time_col).isNotNull()).groupBy(day.alias("_day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")
    )
    return per_day.select(
        epoch_to_date_text(F.col("_day") * F.lit(86400)).alias("event_date"),
        "rows",
        "late_rows",
        (F.col("late_rows") / F.col("rows")).cast("double").alias("late_share"),
    )
