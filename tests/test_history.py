"""History: rule-change detectors, rerun handling and the day-partitioned append."""

from pyspark.sql import functions as F

from audiencekpi.operators import history as hist
from audiencekpi.operators import reports as rep
from audiencekpi.sources import sinks

DAY = 86400
T1 = 1798700000  # a run on day 1; later runs one and two days after


def _history(spark):
    rows = [
        # day, time, segment, query, population
        ("d1", T1, "A", "q1", 10), ("d1", T1, "B", "q2", 20), ("d1", T1, "C", "q3", 30),
        ("d2", T1 + DAY, "A", "q1", 11), ("d2", T1 + DAY, "B", "q2", 21),
    ]
    return spark.createDataFrame(
        [(f"2026-12-0{int(d[1])}", "P", s, s, q, t, p) for d, t, s, q, p in rows],
        "event_date string, ps_name string, segment_id string, segment_name string, segment_query string, time bigint, segment_population bigint",
    )


def _day3(spark):
    return spark.createDataFrame(
        [("P", s, q) for s, q in [("A", "q1"), ("B", "q2x"), ("C", "q3"), ("D", "q1")]],
        "ps_name string, segment_id string, segment_query string",
    )


def test_change_flags_truth_table(spark):
    h = _history(spark)
    last = hist.latest_snapshot(h)
    j7 = {r.segment_id: r.query_change for r in hist.flag_rule_change(_day3(spark), last).collect()}
    j8 = {r.segment_id: r.query_change for r in hist.flag_unseen_rule(_day3(spark), last).collect()}
    assert j7 == {"A": 0, "B": 1, "C": 1, "D": 1}
    assert j8 == {"A": 0, "B": 1, "C": 1, "D": 0}
    full = h.unionByName(_day3(spark).select(
        F.lit("2026-12-03").alias("event_date"), "ps_name", "segment_id", F.col("segment_id").alias("segment_name"),
        "segment_query", F.lit(T1 + 2 * DAY).cast("bigint").alias("time"), F.lit(5).cast("bigint").alias("segment_population")))
    w1 = {r.segment_id: r.query_change for r in hist.detect_rule_changes(full).where(F.col("time") == T1 + 2 * DAY).collect()}
    assert w1 == {"A": 0, "B": 1, "C": 0, "D": 0}
    log = hist.rule_change_log(full).collect()
    assert [(r.segment_id, r.old_query, r.new_query, r.population_before, r.population_after) for r in log] == [("B", "q2", "q2x", 21, 5)]


def test_flags_never_multiply_rows(spark):
    h = _history(spark)
    doubled = h.unionByName(h)
    assert hist.flag_rule_change(_day3(spark), hist.latest_snapshot(doubled)).count() == 4


def test_rerun_dedupe_and_latest(spark):
    h = _history(spark)
    rerun = h.where("segment_id = 'A' AND time = %d" % (T1 + DAY)).withColumn("time", F.col("time") + 3600).withColumn("segment_population", F.lit(99).cast("bigint"))
    full = h.unionByName(rerun).unionByName(rerun)
    daily = hist.dedupe_history_reruns(full)
    assert daily.count() == 5
    latest = {r.segment_id: (r.event_date, r.segment_population) for r in rep.latest_by_segment(full).collect()}
    assert latest == {"A": ("2026-12-02", 99), "B": ("2026-12-02", 21), "C": ("2026-12-01", 30)}
    growth = {(r.segment_id, r.event_date): (r.prev_event_date, r.change, r.pct_change) for r in rep.population_growth_daily(full).collect()}
    assert growth[("A", "2026-12-02")] == ("2026-12-01", 89, 890.0)
    assert growth[("C", "2026-12-01")] == (None, None, None)


def test_append_replaces_the_day(spark, scratch_dir):
    path = f"{scratch_dir}/history"
    h = _history(spark).withColumn("query_change", F.lit(None).cast("int"))
    day = h.where("event_date = '2026-12-02'").withColumn("query_change", F.lit(0))
    sinks.append_snapshot(h, path)
    sinks.append_snapshot(day, path)
    sinks.append_snapshot(day, path)
    back = sinks.read_history(spark, path)
    assert back.columns[0] == "event_date"
    assert back.count() == 5
    assert back.where("event_date = '2026-12-02'").select(F.max("query_change")).first()[0] == 0
    wider = day.withColumn("new_metric_uniques", F.lit(1).cast("bigint")).where("segment_id = 'A'").withColumn("event_date", F.lit("2026-12-05"))
    sinks.append_snapshot(wider, path)
    merged = sinks.read_history(spark, path)
    assert "new_metric_uniques" in merged.columns and merged.count() == 6


def test_pct_change_rounds_ties_up(spark):
    rows = [("2026-12-01", 20000), ("2026-12-02", 20029)]
    h = spark.createDataFrame([(d, "P", "S", "S", "q", i, p) for i, (d, p) in enumerate(rows)],
                              "event_date string, ps_name string, segment_id string, segment_name string, segment_query string, time bigint, segment_population bigint")
    got = [r.pct_change for r in rep.population_growth_daily(h).orderBy("event_date").collect()]
    assert got == [None, 0.15]


def test_monthly_growth_takes_each_months_last_day(spark):
    rows = [("2026-10-30", 100), ("2026-10-31", 110), ("2026-11-02", 121), ("2026-12-05", 0), ("2027-01-01", 5)]
    h = spark.createDataFrame([(d, "P", "S", "S", "q", i, p) for i, (d, p) in enumerate(rows)],
                              "event_date string, ps_name string, segment_id string, segment_name string, segment_query string, time bigint, segment_population bigint")
    got = [(r.month_start, r.population, r.change, r.pct_change) for r in rep.population_growth(h, "month").orderBy("month_start").collect()]
    assert got == [("2026-10-01", 110, None, None), ("2026-11-01", 121, 11, 10.0), ("2026-12-01", 0, -121, -100.0), ("2027-01-01", 5, 5, None)]


def test_detect_by_name_follows_a_renamed_id(spark):
    rows = [("2026-12-01", "P", "1", "Seg", "q1", T1), ("2026-12-02", "P", "2", "Seg", "q1", T1 + DAY), ("2026-12-03", "P", "2", "Seg", "q2", T1 + 2 * DAY)]
    h = spark.createDataFrame(rows, "event_date string, ps_name string, segment_id string, segment_name string, segment_query string, time bigint")
    by_name = {r.time: r.query_change for r in hist.detect_rule_changes(h, by=["segment_name"]).collect()}
    by_id = {r.time: r.query_change for r in hist.detect_rule_changes(h).collect()}
    assert by_name == {T1: 0, T1 + DAY: 0, T1 + 2 * DAY: 1}
    assert by_id == {T1: 0, T1 + DAY: 0, T1 + 2 * DAY: 1}
