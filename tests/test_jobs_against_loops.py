"""Catalog, member and report jobs against plain loops over the same tables."""

import json
import re
from collections import Counter, defaultdict

import duckdb
import pytest

import brute_force_model as model
from audiencekpi.plans import shipped
from test_audience_jobs import number


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    catalog = model.build_catalog(con, folder)
    selected = model.select_segments(catalog)
    return folder, con, catalog, selected, model.membership(con, folder, selected)


def texts_of(rule):
    parsed = json.loads(rule) if rule else None
    return next((parsed[k] for k in ("predicate", "query") if isinstance(parsed.get(k), str)), None) if isinstance(parsed, dict) else None


def normalised(text):
    return None if text is None else re.sub(r"\s+", " ", text).strip().split('customers" a ', 1)[-1].replace("where", "WHERE")


def test_dimension_has_a_row_for_every_selected_segment(spark, world):
    folder, _, _, selected, _ = world
    columns = ["ps_name", "ps_population", "v5_flag", "folder_name", "segment_id", "segment_name", "segment_population"]
    expected = Counter((*(r[c] for c in columns), normalised(texts_of(r["rule"]))) for r in selected)
    assert Counter(map(tuple, shipped.segment_dimension(spark, folder).collect())) == expected
    assert Counter(tuple(r)[:8] for r in shipped.widen_metrics(spark, folder).collect()) == expected


def test_texts_with_marker_and_white_space(spark):
    from pyspark.sql import functions as F

    from audiencekpi.functions.text import normalise_rule_text

    texts = ['SELECT a FROM "customers" a  where\n x', " nowhere\t to  go ", 'x customers" a y customers" a z', "", None]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(normalise_rule_text(F.col("t"))).collect()]
    assert got == list(map(normalised, texts)) == ["WHERE x", "noWHERE to go", 'y customers" a z', "", None]


def test_folder_lists_its_own_segments(spark, world):
    folder, _, _, selected, _ = world
    plain = lambda rule: json.dumps(json.loads(rule), sort_keys=True)
    expected = Counter((r["ps_id"], r["v5_flag"], r["segment_id"], plain(r["rule"])) for r in selected if r["folder_name"] == "RFM")
    assert Counter((r.ps_id, r.v5_flag, r.segment_id, plain(r.rule)) for r in shipped.segments_in_folder(spark, folder).collect()) == expected


def test_summary_counts_each_parent_and_segment_once(spark, world):
    folder, _, catalog, _, _ = world
    got = {r.v5_flag: tuple(r)[1:] for r in shipped.catalog_summary(spark, folder).collect()}
    for flag in {r["v5_flag"] for r in catalog}:
        rows = [r for r in catalog if r["v5_flag"] == flag]
        parents = {r["ps_id"]: r["ps_population"] for r in rows}
        segments = {(r["ps_id"], r["segment_id"]): r["segment_population"] for r in rows}
        distinct = lambda c: len({r[c] for r in rows} - {None})
        assert got.pop(flag) == (distinct("ps_id"), distinct("folder_id"), distinct("segment_id"), sum(parents.values()), sum(segments.values()))
    assert not got


def test_member_values_uniques_totals_and_averages(spark, world):
    folder, _, _, _, members = world
    spend = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/transactions.parquet").collect():
        spend[r.canonical_id].append(number(r.order_value))
    total = lambda own: sum(v for v in own if v is not None) if any(v is not None for v in own) else None
    expected = {(m[0], m[1], m[3]): total(spend[m[3]]) for m in members if m[3] in spend}
    rows = shipped.join_member_metric(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    assert {tuple(r)[:3]: r.spend for r in rows} == {k: v if v is None else pytest.approx(v) for k, v in expected.items()}
    segments = defaultdict(list)
    for (ps_name, segment_id, _), value in expected.items():
        segments[ps_name, segment_id].append(value)
    known = {k: [v for v in own if v is not None] for k, own in segments.items()}
    near = lambda test: {k: pytest.approx(test(v), abs=0.0051) if v else None for k, v in known.items()}
    as_dict = lambda df: {tuple(r)[:2]: r[2] for r in df.collect()}
    assert as_dict(shipped.segment_uniques(spark, folder)) == {k: len(v) for k, v in segments.items()}
    assert as_dict(shipped.segment_total(spark, folder)) == near(sum)
    assert as_dict(shipped.segment_average(spark, folder)) == near(lambda v: sum(v) / len(v))


@pytest.mark.parametrize("name,source,where", [
    ("social_clicks", "page_views", "contains(lower(page_url), '=social')"), ("search_clicks", "page_views", "contains(lower(page_url), '=search')"),
    ("cpc_clicks", "page_views", "contains(lower(page_url), '=cpc')"), ("email_clicks", "email_activity", "event_type = 'click'"), ("email_sends", "email_activity", "event_type = 'send'")])
def test_click_metrics(spark, world, name, source, where):
    folder, con, _, _, members = world
    expected = model.kpis(con, folder, members, source, "1", "count", where, 1746082800, 1798786800)
    got = {(r.ps_name, r.segment_id): tuple(r)[3:] for r in getattr(shipped, f"{name}_kpis")(spark, folder).collect()}
    assert got == {k: (u, t, pytest.approx(a, abs=0.0051)) for k, (u, t, a) in expected.items()}


def test_estimated_uniques_are_near(spark, world):
    folder = world[0]
    exact = {(r.ps_name, r.segment_id): r.pageviews_uniques for r in shipped.pageviews_kpis(spark, folder).collect()}
    got = {(r.ps_name, r.segment_id): r.uniques_estimate for r in shipped.approx_segment_uniques(spark, folder).collect()}
    assert got == {k: pytest.approx(n, rel=0.05) for k, n in exact.items()}


def test_monthly_trend_shows_each_month_s_last_run(spark, world):
    folder = world[0]
    last = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/kpi_history.parquet").collect():
        last[r.ps_name, r.segment_id, r.event_date[:7] + "-01"].append(r)
    rows = shipped.kpi_trend_monthly(spark, folder).collect()
    assert len(rows) == len(last)
    for r in rows:
        runs = last[r.ps_name, r.segment_id, r.month_start]
        newest = max(x.time for x in runs)
        assert tuple(r)[4:7] in {(x.pageviews_uniques, x.pageviews_total, x.pageviews_average) for x in runs if x.time == newest}


def test_published_tables_and_their_relation(spark, world):
    folder, _, catalog, _, _ = world
    history = spark.read.parquet(f"{folder}/kpi_history.parquet").collect()
    for _ in range(2):
        published = {r.table_name: r for r in shipped.publish_bi_model_tables(spark, folder).collect()}
        assert {n: r.row_count for n, r in published.items()} == {"kpi_history": len(history), "segment_catalog": len(catalog)}
    assert spark.read.parquet(published["kpi_history"].path).schema["event_date"].dataType.simpleString() == "date"
    roots = defaultdict(set)
    for r in catalog:
        roots[r["ps_name"], r["segment_id"]].add((r["ps_id"], r["root_folder"]))
    joined = shipped.join_export_relations(spark, folder).collect()
    assert len(joined) == len(history)
    assert all((r.ps_id, r.root_folder) in (roots.get((r.ps_name, r.segment_id)) or {(None, None)}) for r in joined)
