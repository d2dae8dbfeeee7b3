"""The KPI job from a configuration file: its metrics, its tables by database, and the tables it writes."""

import math
import os

import duckdb
import pytest

import brute_force_model as model
from audiencekpi.config_file import parse_run, read_run_file
from audiencekpi.plans import configured, shipped
from audiencekpi.sources.tables import find_table, scan_behavior
from audiencekpi.sources.versions import current_path, read_current
from audiencekpi.specs import Metric, SegmentFilters

EXPECTED = [("largest_order", "transactions", "order_value", "max", None), ("app_orders", "transactions", "1", "count", "channel = 'app'"),
            ("email_bounces", "email_activity", "1", "count", "event_type = 'bounce'")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_configured_metrics_match_model(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    con = duckdb.connect()
    members = model.membership(con, folder, model.select_segments(model.build_catalog(con, folder), folder="rfm|nba|next"))
    got = shipped.run_configured_metrics(spark, folder).collect()
    for name, source, value, agg, where in EXPECTED:
        expected = model.kpis(con, folder, members, source, value, agg, where, 1604188800, 1 << 60)
        own = {(r.ps_name, r.segment_id): (r.uniques, r.total, r.average) for r in got if r.metric == name}
        assert own.keys() == expected.keys() and own
        for key, (uniques, total, average) in own.items():
            assert uniques == expected[key][0]
            for mine, other in zip((total, average), expected[key][1:]):
                assert mine is other is None or math.isclose(mine, other, abs_tol=0.0051)


def test_another_file_gives_other_metrics_on_catalog_tables(spark, data_root, scratch_dir):
    folder, output = f"{data_root}/sf0.001", f"{scratch_dir}/kpis"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS shop LOCATION '{scratch_dir}/shop'")
    spark.read.parquet(f"{folder}/transactions.parquet").withColumnRenamed("canonical_id", "buyer").write.saveAsTable("shop.orders")
    path = os.path.join(scratch_dir, "run.yml")
    text = """
filters: {{v5_flag: 0, ps_to_include: 'ml_|test', folders_to_include: 'rfm|nba|next|test', apply_time_filter: no}}
aggregate_metrics_tables:
  - {{metric: {name}, agg: COUNT, agg_col_name: 1, src_db: shop, src_table: orders, join_key: buyer, unixtime_col: time}}
"""
    try:
        for name in ("orders_count", "orders_count", "other"):
            with open(path, "w") as file:
                file.write(text.format(name=name))
            rows = configured.run_configured_metrics(spark, folder, path, output).collect()
            assert {r.metric for r in rows} == {name}
        expected = {(r.ps_name, r.segment_id): r.orders_count_total for r in shipped.all_time_orders_kpis(spark, folder).collect() if not r.ps_name.endswith(" Root")}
        assert {(r.ps_name, r.segment_id): r.total for r in rows} == expected
        assert sorted(os.listdir(output)) == ["orders_count", "other"]
        assert len([v for v in os.listdir(f"{output}/orders_count") if v.startswith("version-")]) == 2
        assert current_path(spark, f"{output}/orders_count").endswith(sorted(os.listdir(f"{output}/orders_count"))[-1])
        assert read_current(spark, f"{output}/orders_count").count() == len(rows)
        assert find_table(spark, folder, "orders", "shop").columns[1] == "buyer"
    finally:
        spark.sql("DROP DATABASE shop CASCADE")


def test_settings_are_read_and_checked(scratch_dir):
    entry = {"metric": "m", "src_table": "t", "filter": "WHERE a = 1"}
    run = parse_run({"filters": {"v5_flag": "1, 0", "time_filter_type": "TD_INTERVAL", "lookback_period": "-30d"}, "aggregate_metrics_tables": [entry]})
    assert run.config.filters == SegmentFilters((1, 0), "", "", "") and run.config.window.period == "-30d"
    assert run.config.metrics == (Metric("m", "t", filter="WHERE a = 1"),) and run.prefix == ""
    for bad in ([], [entry, entry], [{"metric": "m"}]):
        with pytest.raises(ValueError):
            parse_run({"filters": {"time_filter_type": "none"}, "aggregate_metrics_tables": bad})
    with pytest.raises(ValueError):
        parse_run({"filters": {"time_filter_type": "sometimes"}, "aggregate_metrics_tables": [entry]})
    with open(f"{scratch_dir}/run.json", "w") as file:
        file.write('{"project_prefix": "p", "filters": {"time_filter_type": "none"}, "aggregate_metrics_tables": [{"metric": "m", "src_table": "t"}]}')
    assert read_run_file(f"{scratch_dir}/run.json").prefix == "p"


def test_one_scan_reads_what_all_its_metrics_need(spark, data_root):
    metrics = [Metric("a", "transactions", "sum", "order_value"), Metric("b", "transactions", "count", "1", "WHERE channel = 'app'")]
    assert scan_behavior(spark, f"{data_root}/sf0.001", *metrics).columns == ["canonical_id", "time", "order_value", "channel"]
