"""The scheduled run: first run creates the history, a rerun of the day leaves one copy, stages resume."""

import os
import shutil

from pyspark.sql import functions as F

from audiencekpi.plans.daily import run_daily, stage_table, unfinished_run
from audiencekpi.sources import sinks
from audiencekpi.specs import RunConfig


def test_first_run_rerun_and_resume(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.001"
    history = f"{scratch_dir}/history"
    config = RunConfig()
    first = run_daily(spark, tables, history, f"{scratch_dir}/runs", config, export_folder=f"{scratch_dir}/bi")
    rows = first.collect()
    assert rows and all(r.query_change == 0 for r in rows)  # no earlier run: a first run
    again = run_daily(spark, tables, history, f"{scratch_dir}/runs", config).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))
    stored = sinks.read_history(spark, history)
    assert stored.count() == len(rows)
    assert spark.read.parquet(f"{scratch_dir}/bi/kpi_history").schema["event_date"].dataType.simpleString() == "date"
    # the next day compares with this one: unchanged rules are not flagged
    next_day = run_daily(spark, tables, history, f"{scratch_dir}/runs", config.with_(as_of="2027-01-02T07:00:00+00:00"))
    assert next_day.where(F.col("query_change") == 1).count() == 0
    assert sinks.read_history(spark, history).count() == 2 * len(rows)


def test_same_day_rerun_uses_current_input_and_only_a_stopped_run_resumes(spark, data_root, scratch_dir):
    tables, runs, config = f"{scratch_dir}/tables", f"{scratch_dir}/runs", RunConfig()
    os.mkdir(tables)
    for name in ("catalog_documents", "profiles", "page_views", "transactions", "email_activity"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", f"{tables}/{name}.parquet")
    total = lambda rows: sum(r.pageviews_uniques or 0 for r in rows)
    before = total(run_daily(spark, tables, f"{scratch_dir}/history", runs, config).collect())
    half = spark.read.parquet(f"{data_root}/sf0.001/profiles.parquet").where("crc32(canonical_id) % 2 = 0")
    half.toPandas().to_parquet(f"{tables}/profiles.parquet", coerce_timestamps="us")
    again = total(run_daily(spark, tables, f"{scratch_dir}/history", runs, config).collect())
    assert 0 < again < before
    stopped = unfinished_run(spark, tables, runs, config)
    stage_table(spark, stopped.catalog, lambda: spark.range(3))
    assert unfinished_run(spark, tables, runs, config) == stopped
    assert stage_table(spark, stopped.catalog, lambda: spark.range(9)).count() == 3
