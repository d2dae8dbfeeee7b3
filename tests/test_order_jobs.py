"""Traffic sources, cohorts, traits, rolling activity and rule edits against plain loops over the same tables."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import duckdb
import pytest

import brute_force_model as model
from audiencekpi.operators import active_members
from audiencekpi.plans import shipped
from audiencekpi.session import lasting_folder
from audiencekpi.sources.versions import read_current
from test_audience_jobs import END, START, number

TAGS = [("social", "=social"), ("search", "=search"), ("cpc", "=cpc"), ("other", "utm_")]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    segments = defaultdict(set)
    for r in shipped.map_segments_to_profiles(spark, folder).collect():
        segments[r.canonical_id].add((r.ps_name, r.segment_id))
    return folder, segments, {name: read(name) for name in ("transactions", "page_views", "profiles", "email_activity")}


def total(values):
    known = [v for v in values if v is not None]
    return pytest.approx(sum(known), abs=0.0051) if known else None


def test_orders_are_credited_to_the_last_tagged_view(spark, world):
    folder, segments, tables = world
    views = defaultdict(list)
    for r in tables["page_views"]:
        tag = next((i for i, (_, mark) in enumerate(TAGS) if mark in (r.page_url or "").lower()), None)
        if tag is not None and r.canonical_id is not None:
            views[r.canonical_id].append((r.time, -tag))
    orders = defaultdict(list)
    for r in tables["transactions"]:
        if START <= r.time < END:
            last = max((v for v in views.get(r.canonical_id, ()) if 0 <= r.time - v[0] <= 2592000), default=None)
            for key in segments.get(r.canonical_id, ()):
                orders[*key, TAGS[-last[1]][0] if last else "none"].append((r.canonical_id, number(r.order_value)))
    got = {(r.ps_name, r.segment_id, r.source): r for r in shipped.traffic_source_revenue(spark, folder).collect()}
    assert got.keys() == orders.keys() and got
    for key, rows in orders.items():
        assert (got[key].buyers, got[key].orders, got[key].revenue) == (len({b for b, _ in rows}), len(rows), total(v for _, v in rows))


def test_cohorts_follow_buyers_from_their_first_month(spark, world):
    folder, segments, tables = world
    months = defaultdict(lambda: defaultdict(list))
    for r in tables["transactions"]:
        if r.canonical_id is not None and r.time < 1798761600:
            day = datetime.fromtimestamp(r.time, timezone.utc)
            months[r.canonical_id][day.year * 12 + day.month - 1].append(number(r.order_value))
    expected, cohorts = defaultdict(list), Counter()
    for buyer, own in months.items():
        for key in segments.get(buyer, ()):
            cohorts[*key, min(own)] += 1
            for month, values in own.items():
                expected[*key, min(own), month - min(own)].append(values)
    rows = shipped.repeat_buyer_cohorts(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        year, month = map(int, r.cohort_month.split("-"))
        key = (r.ps_name, r.segment_id, year * 12 + month - 1)
        values = expected[*key, r.months_later]
        assert (r.cohort_members, r.buyers, r.revenue) == (cohorts[key], len(values), total(v for own in values for v in own))


def test_traits_compare_members_with_their_parent(spark, world):
    folder, segments, tables = world
    text = lambda v: (v or "").lower().strip(" \t\n\r\f\v") or None
    base, own, parents = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for r in tables["profiles"]:
        for c in shipped.TRAITS:
            base[r.parent_id, c][text(r[c])] += 1
            for key in segments.get(r.canonical_id, ()):
                own[*key, c][text(r[c])] += 1
                parents[key].add(r.parent_id)
    rows = shipped.segment_traits(spark, folder).collect()
    assert len(rows) == sum(len(set().union(*(base[p, c] for p in ids))) for ids in parents.values() for c in shipped.TRAITS) > 0
    for r in rows:
        key = (r.ps_name, r.segment_id)
        of_parents = sum((base[p, r.attribute] for p in parents[key]), Counter())
        members = own[*key, r.attribute]
        shares = (members[r.value] / members.total(), of_parents[r.value] / of_parents.total())
        assert (r.members, r.base_profiles) == (members[r.value], of_parents[r.value])
        assert (r.member_share, r.base_share, r.lift) == pytest.approx((*shares, shares[0] / shares[1]))


def test_rolling_activity_and_other_spans_come_from_stored_summaries(spark, world):
    folder, segments, tables = world
    active = defaultdict(lambda: defaultdict(set))
    for metric, name, test in (("spend", "transactions", lambda r: True), ("email_opens", "email_activity", lambda r: r.event_type == "open")):
        for r in tables[name]:
            if r.time is not None and test(r):
                for key in segments.get(r.canonical_id, ()):
                    active[*key, metric][date.fromtimestamp(r.time // 86400 * 86400)].add(r.canonical_id)
    first, last = date(2025, 5, 28), date(2026, 12, 31)
    expected = {}
    for key, days in active.items():
        for n in range((last - first).days + 1):
            day = first + timedelta(days=n)
            if found := set().union(*(days.get(day - timedelta(days=i), set()) for i in range(28))):
                expected[*key, str(day)] = len(found)
    rows = shipped.rolling_active_members(spark, folder).where("metric IN ('spend', 'email_opens')").collect()
    got = {(r.ps_name, r.segment_id, r.metric, r.event_date): r.active_estimate for r in rows}
    assert len(rows) == len(got) and got.keys() == expected.keys()
    assert all(abs(got[key] - n) <= 0.1 * n for key, n in expected.items())
    summaries = read_current(spark, lasting_folder(spark, folder, "daily_active_members"))
    spans = {(r.ps_name, r.segment_id, r.metric): r.active_estimate for r in active_members.active_in_span(summaries, "2026-02-01", "2026-02-03").collect()}
    for key, days in active.items():
        found = set().union(*(days.get(date(2026, 2, d), set()) for d in (1, 2, 3)))
        assert spans.get(key, 0) == pytest.approx(len(found), rel=0.1)


def test_rule_edits_show_whom_they_added_and_dropped(spark, world):
    folder, _, tables = world
    con = duckdb.connect()
    parents = defaultdict(set)
    for r in shipped.union_parents(spark, folder).collect():
        parents[r.ps_name].add(r.root_folder if r.v5_flag == 1 else r.ps_id)
    spend = defaultdict(list)
    for r in tables["transactions"]:
        if START <= r.time < END:
            spend[r.canonical_id].append(number(r.order_value))

    def members(ps_name, text):
        if text is None or not parents[ps_name]:
            return None
        rule = json.dumps({"query" if text.upper().startswith("SELECT") else "predicate": text})
        try:
            return {m[3] for p in parents[ps_name] for m in model.membership(con, folder, [dict(ps_id=p, ps_name="", segment_id="", segment_name="", rule=rule)])}
        except duckdb.Error:
            return None

    log = shipped.rule_change_log(spark, folder).collect()
    rows = shipped.rule_edit_impact(spark, folder).collect()
    assert len(rows) == len(log) > 0
    for r in rows:
        old, new = members(r.ps_name, r.old_query), members(r.ps_name, r.new_query)
        both = old is not None and new is not None
        groups = (new - old, old - new) if both else ()
        assert (r.old_members, r.new_members) == tuple(None if m is None else len(m) for m in (old, new))
        assert (r.added_members, r.dropped_members) == (tuple(map(len, groups)) or (None, None))
        assert (r.added_spend, r.dropped_spend) == (tuple(total(v for m in g for v in spend.get(m, ())) for g in groups) or (None, None))
