"""Plan shape: time bounds pushed to the Parquet scan, one scan per behaviour table, no Python."""

import contextlib
import io
import re

from pyspark.sql import functions as F

from audiencekpi.operators import active_members
from audiencekpi.operators import metrics as met
from audiencekpi.operators.membership import member_sets
from audiencekpi.plans import shipped
from audiencekpi.plans.daily import build_members, load_tables
from audiencekpi.specs import SHIPPED_METRICS, SHIPPED_RUN


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_shared_scans_and_pushed_window(spark, data_root):
    folder = f"{data_root}/sf0.001"
    tables = load_tables(spark, folder)
    members = build_members(spark, tables, SHIPPED_RUN)
    per = met.profile_metrics(tables, SHIPPED_METRICS, SHIPPED_RUN.window, SHIPPED_RUN.as_of)
    wide = met.segment_metrics(members.sets, per, SHIPPED_METRICS, members.segments, len(members.rules))
    plan = _plan(wide)
    for table in ("page_views", "transactions", "email_activity"):
        scans = re.findall(rf"Location: InMemoryFileIndex \[[^\]]*{table}\.parquet", plan)
        assert len(scans) == 1, (table, len(scans))
    assert "GreaterThanOrEqual(time,1746082800)" in plan and "LessThan(time,1798786800)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_profile_scan_prunes_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    tables = load_tables(spark, folder)
    members = build_members(spark, tables, SHIPPED_RUN)
    plan = _plan(member_sets(spark, tables["profiles"], members.rules, tables))
    blocks = plan.split("Scan parquet")[1:]
    reads = [re.search(r"ReadSchema: struct<([^>]*)>", b).group(1) for b in blocks if "profiles.parquet" in b.split("ReadSchema")[0]]
    assert reads
    for read in reads:
        assert "canonical_id" in read and "updated_at" not in read


def test_rule_flags_read_no_behaviour(spark, data_root):
    for job in (shipped.flag_rule_change, shipped.flag_unseen_rule):
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
        assert not re.search(r"(page_views|transactions|email_activity|profiles)\.parquet", plan)


def test_rule_log_reads_the_history_once(spark, data_root):
    plan = _plan(shipped.rule_change_log(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"Location: InMemoryFileIndex \[[^\]]*kpi_history\.parquet", plan)) == 1 and "Join" not in plan


def test_rolling_spans_move_each_summary_once(spark):
    seen = [("P", "1", "2026-01-01", "a"), ("P", "1", "2026-01-03", "b"), (None, "2", "2026-01-04", "c")]
    rows = spark.createDataFrame(seen, "ps_name string, segment_id string, event_date string, member string").withColumn("metric", F.lit("m"))
    summaries = rows.groupBy(*active_members.KEY, "event_date").agg(F.hll_sketch_agg("member", active_members.SKETCH_BITS).alias("members")).localCheckpoint()
    spans = active_members.rolling_active_members(summaries, "2026-01-02", "2026-01-06", days=3)
    assert sorted((r.segment_id, r.event_date[-2:], r.active_estimate) for r in spans.collect()) == [
        ("1", "02", 1), ("1", "03", 2), ("1", "04", 1), ("1", "05", 1), ("2", "04", 1), ("2", "05", 1), ("2", "06", 1)]
    plan = _plan(spans)
    assert "partial_hll_union_agg" not in plan and len(re.findall(r"Generate \(\d+\)\nInput[^\n]*members", plan)) == 0
