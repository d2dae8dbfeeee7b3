"""The catalog, selection, membership and KPI jobs against a brute-force model, on real tables."""

import json
import math

import duckdb
import pytest

import brute_force_model as model
from audiencekpi.plans import shipped

SCALES = ["sf0.01", "odd"]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=0.0051)


def _round2(x):
    if x is None:
        return None
    return math.floor(abs(x) * 100 + 0.5 + 1e-9) / 100 * (1 if x >= 0 else -1)


@pytest.fixture(scope="module")
def con():
    return duckdb.connect()


@pytest.mark.parametrize("scale", SCALES)
def test_catalog_matches_model(spark, data_root, con, scale):
    folder = f"{data_root}/{scale}"
    expected = model.build_catalog(con, folder)
    got = shipped.dedupe_catalog(spark, folder).collect()
    key = lambda r: (r["root_folder"], r["folder_id"], r["folder_name"], r["segment_id"], r["segment_name"])
    exp = {key(r): r for r in expected}
    act = {key(r.asDict()): r.asDict() for r in got}
    assert set(act) == set(exp)
    for k, r in act.items():
        e = exp[k]
        for c in ("ps_id", "ps_name", "ps_population", "v5_flag", "segment_population", "realtime"):
            assert r[c] == e[c], (k, c)
        assert (None if r["rule"] is None else json.loads(r["rule"])) == (None if e["rule"] is None else json.loads(e["rule"]))


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_matches_model(spark, data_root, con, scale):
    folder = f"{data_root}/{scale}"
    _, problems = model.usable_docs(con, folder)
    got = {(r.kind, r.scope_id): r.reason for r in shipped.quarantine_catalog_documents(spark, folder).collect()}
    assert got == problems


@pytest.mark.parametrize("scale", SCALES)
def test_membership_matches_model(spark, data_root, con, scale):
    folder = f"{data_root}/{scale}"
    selected = model.select_segments(model.build_catalog(con, folder))
    expected = model.membership(con, folder, selected)
    got = shipped.map_segments_to_profiles(spark, folder).collect()
    act = sorted((r.ps_name, r.segment_id, r.segment_name, r.canonical_id) for r in got)
    assert act == expected
    assert len(act) == len(set(act))


METRICS = [
    # name, source, value, agg, filter, window
    ("spend", "transactions", "order_value", "sum", None, (1746082800, 1798786800)),
    ("orders_count", "transactions", "1", "count", None, (1746082800, 1798786800)),
    ("items_purchased", "transactions", "item_count", "sum", None, (1746082800, 1798786800)),
    ("pageviews", "page_views", "1", "count", None, (1746082800, 1798786800)),
    ("ad_clicks", "page_views", "1", "count", "regexp_matches(lower(page_url), 'utm_')", (1746082800, 1798786800)),
    ("email_opens", "email_activity", "time", "count", "event_type = 'open'", (1746082800, 1798786800)),
    ("segment", "transactions", "order_value", "sum", None, (1767225600, 1782864000)),
    ("all_time_orders", "transactions", "1", "count", None, (None, None)),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name,source,value,agg,where,window", METRICS)
def test_kpis_match_model(spark, data_root, con, scale, name, source, value, agg, where, window):
    folder = f"{data_root}/{scale}"
    selected = model.select_segments(model.build_catalog(con, folder))
    members = model.membership(con, folder, selected)
    expected = model.kpis(con, folder, members, source, value, agg, where, window[0], window[1])
    job = getattr(shipped, f"{name}_kpis")
    got = job(spark, folder).collect()
    prefix = {"segment": "spend", "all_time_orders": "orders_count"}.get(name, name)
    act = {(r.ps_name, r.segment_id): (r[f"{prefix}_uniques"], r[f"{prefix}_total"], r[f"{prefix}_average"]) for r in got}
    assert set(act) == set(expected)
    for k, (u, t, a) in act.items():
        eu, et, ea = expected[k]
        assert u == eu, k
        assert _close(t, _round2(et)), (k, t, et)
        assert _close(a, _round2(ea)), (k, a, ea)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_multi_metric_equals_single_metric_jobs(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    multi = {(r.ps_name, r.segment_id, r.metric): (r.uniques, r.total, r.average) for r in shipped.multi_metric_kpis(spark, folder).collect()}
    for m in ("pageviews", "ad_clicks", "spend", "email_sends", "email_opens"):
        single = getattr(shipped, f"{m}_kpis")(spark, folder).collect()
        for r in single:
            assert multi[(r.ps_name, r.segment_id, m)] == (r[f"{m}_uniques"], r[f"{m}_total"], r[f"{m}_average"])
        assert sum(1 for k in multi if k[2] == m) == len(single)


def test_sketch_uniques_within_bounds(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact = {(r.ps_name, r.segment_id, r.metric): r.uniques for r in shipped.multi_metric_kpis(spark, folder).collect()}
    approx = {(r.ps_name, r.segment_id, r.metric): r.uniques_estimate for r in shipped.approx_multi_metric_uniques(spark, folder).collect()}
    assert set(approx) == set(exact)
    for k, e in exact.items():
        a = approx[k]
        assert abs(a - e) <= max(0.05 * e, 50) if e >= 1000 else abs(a - e) <= 50
        assert abs(a - e) <= 0.15 * e


def test_streamed_pageviews_equal_all_rows(spark, data_root, con):
    folder = f"{data_root}/sf0.01"
    selected = model.select_segments(model.build_catalog(con, folder))
    members = model.membership(con, folder, selected)
    expected = model.kpis(con, folder, members, "page_views", "1", "count", None, None, None)
    got = {(r.ps_name, r.segment_id): (r.pageviews_uniques, r.pageviews_total, r.pageviews_average)
           for r in shipped.streaming_pageview_kpis(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, (u, t, a) in got.items():
        eu, et, ea = expected[k]
        assert u == eu and _close(t, _round2(et)) and _close(a, _round2(ea)), k
