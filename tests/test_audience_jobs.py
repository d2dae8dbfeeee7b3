"""Overlap, A/B, campaign, weekly, relation and rule-check jobs against plain loops over the same tables."""

import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations
from statistics import mean, variance

import pytest

from audiencekpi.operators import rule_checks
from audiencekpi.plans import shipped
from audiencekpi.plans.daily import RunFolders, build_members, load_tables
from audiencekpi.specs import SHIPPED_RUN

START, END = 1746082800, 1798786800


def number(text):
    return float(text) if text is not None and re.fullmatch(r"\s*-?[0-9]+(\.[0-9]+)?\s*", text) else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    read = lambda name: spark.read.parquet(f"{folder}/{name}.parquet").collect()
    return folder, shipped.map_segments_to_profiles(spark, folder).collect(), {name: read(name) for name in ("transactions", "email_activity")}


def test_overlap_counts_shared_members(spark, world):
    folder, membership, _ = world
    members = defaultdict(set)
    for r in membership:
        members[r.ps_name, r.segment_id].add(r.canonical_id)
    keys = sorted({(r.ps_name, r.segment_id) for r in shipped.select_segments(spark, folder).collect()})
    expected = {(*a, b[1]): (len(members[a]), len(members[b]), len(members[a] & members[b])) for a, b in combinations(keys, 2) if a[0] == b[0]}
    got = shipped.segment_overlap(spark, folder).collect()
    assert len(got) == len(expected)
    assert {(r.ps_name, r.a_segment_id, r.b_segment_id): (r.a_members, r.b_members, r.shared_members) for r in got} == expected


def test_ab_test_gives_means_and_interval(spark, world):
    folder, membership, tables = world
    spend = defaultdict(float)
    for r in tables["transactions"]:
        if r.time is not None and START <= r.time < END:
            spend[r.canonical_id] += number(r.order_value) or 0
    groups = defaultdict(lambda: (set(), set()))
    for r in membership:
        if r.v5_flag == 0 and r.segment_name in ("NBA - Offer A", "NBA - Offer B"):
            groups[r.ps_name][r.segment_name.endswith("B")].add(r.canonical_id)
    expected = {}
    for name, (a, b) in groups.items():
        x, y = [spend.get(i, 0) for i in a - b], [spend.get(i, 0) for i in b - a]
        if min(len(x), len(y)) >= 2:
            diff, margin = mean(x) - mean(y), 1.96 * math.sqrt(variance(x) / len(x) + variance(y) / len(y))
            expected[name] = (len(x), len(y), mean(x), mean(y), diff, diff - margin, diff + margin)
    got = {r.ps_name: tuple(r)[1:] for r in shipped.ab_spend_test(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for name, values in expected.items():
        assert got[name] == pytest.approx(values, rel=1e-9, abs=1e-6)


def test_campaigns_reach_members_and_get_their_orders(spark, world):
    folder, membership, tables = world
    segments = defaultdict(set)
    for r in membership:
        segments[r.canonical_id].add((r.ps_name, r.segment_id))
    found, clicks = defaultdict(lambda: defaultdict(set)), defaultdict(list)
    orders, revenue = Counter(), defaultdict(list)
    for r in tables["email_activity"]:
        if r.time is not None and START <= r.time < END and r.campaign_id is not None and r.event_type in ("send", "open", "click"):
            for key in segments.get(r.canonical_id, ()):
                found[*key, r.campaign_id][r.event_type].add(r.canonical_id)
            if r.event_type == "click":
                clicks[r.canonical_id].append((r.time, r.campaign_id))
    for r in tables["transactions"]:
        if r.time is not None and START <= r.time < END:
            earlier = [c for c in clicks.get(r.canonical_id, ()) if 0 <= r.time - c[0] <= 2592000]
            for key in segments.get(r.canonical_id, ()) if earlier else ():
                credited = (*key, max(earlier)[1])
                found[credited]["order"].add(r.canonical_id)
                orders[credited] += 1
                revenue[credited] += [number(r.order_value)] if number(r.order_value) is not None else []
    got = {(r.ps_name, r.segment_id, r.campaign_id): r for r in shipped.campaign_kpis(spark, folder).collect()}
    assert got.keys() == found.keys()
    for key, did in found.items():
        r = got[key]
        assert (r.recipients, r.openers, r.clickers, r.buyers, r.orders) == (*(len(did[k]) for k in ("send", "open", "click", "order")), orders[key])
        assert r.revenue == (pytest.approx(sum(revenue[key]), abs=0.0051) if revenue[key] else None)


def test_weekly_spend_adds_up(spark, world):
    folder, membership, tables = world
    segments, values = defaultdict(set), defaultdict(lambda: defaultdict(list))
    for r in membership:
        segments[r.canonical_id].add((r.ps_name, r.segment_id))
    for r in tables["transactions"]:
        if r.time is not None and START <= r.time < END:
            day = datetime.fromtimestamp(r.time, timezone.utc).date()
            for key in segments.get(r.canonical_id, ()):
                values[*key, str(day - timedelta(days=day.weekday()))][r.canonical_id].append(number(r.order_value))
    rows = shipped.weekly_activity_kpis(spark, folder).where("metric = 'spend'").collect()
    got = {(r.ps_name, r.segment_id, r.week_start): r for r in rows}
    assert len(rows) == len(got) and got.keys() == values.keys()
    for key, members in values.items():
        sums = [sum(v for v in own if v is not None) for own in members.values() if any(v is not None for v in own)]
        assert got[key].uniques == len(members)
        assert got[key].total == (pytest.approx(sum(sums), abs=0.0051) if sums else None)
        assert got[key].average == (pytest.approx(mean(sums), abs=0.0051) if sums else None)


def test_relations_count_keys(spark, world):
    folder, _, tables = world
    right = Counter(r.canonical_id for r in spark.read.parquet(f"{folder}/profiles.parquet").select("canonical_id").collect())
    got = {r.left_table: r for r in shipped.check_model_relations(spark, folder).collect()}
    assert set(got) == {"page_views", "transactions", "email_activity", "profiles", "kpi_history"}
    for name, rows in tables.items():
        keys = [r.canonical_id for r in rows]
        expected = (len(keys), keys.count(None), sum(k is not None and k not in right for k in keys), sum(n > 1 for n in right.values()), sum(right.get(k, 1) for k in keys))
        assert tuple(got[name])[4:] == expected


# The rules below are made up for the test.
RULES = {
    "ok": {"predicate": "age > 1"}, "ok too": {"query": "SELECT canonical_id FROM transactions"}, "no_rule": {"other": 1}, "no_rule too": [1],
    "not_allowed": {"predicate": "count(1) > 0"}, "not_allowed 2": {"query": "DROP VIEW keepme"}, "not_allowed 3": {"predicate": "age"}, "not_allowed 4": {"query": "SELECT 1 AS one"},
    "not_allowed 6": {"query": "SELECT canonical_id FROM parquet.`/somewhere`"}, "not_allowed 7": {"query": "SELECT reflect('java.lang.System', 'lineSeparator') AS canonical_id FROM profiles"},
    "not_allowed 8": {"query": "VALUES ('a')"}, "not_allowed 9": {"query": "SELECT col1 AS canonical_id FROM VALUES ('a')"}, "not_allowed 10": {"query": "SELECT canonical_id FROM profiles) AS x, (SELECT 1 AS y"},
    "not_allowed 11": {"predicate": "java_method/**/('java.lang.System', 'lineSeparator') = 'x'"}, "not_allowed 12": {"predicate": "age > (SELECT count(*) FROM transactions)"},
    "not_allowed 13": {"query": "SELECT canonical_id FROM keepme"}, "not_allowed 14": {"predicate": "age > 1) OR (age < 9"}, "not_allowed 15": {"query": "SELECT canonical_id FROM profiles WHERE age IN (SELECT id FROM range(9))"},
    "ok three": {"query": "WITH x AS (SELECT canonical_id FROM transactions) SELECT canonical_id FROM x UNION SELECT canonical_id FROM profiles WHERE tier = 'reflect(' -- all"},
    "not_allowed 5": {"predicate": "cast(tier AS int) > 1", "query": "SELECT nothing"}, "fails": {"predicate": "cast(tier AS int) > 1"},
    "fails too": {"query": "SELECT canonical_id, cast(tier AS int) FROM profiles"}, "ok elsewhere": {"predicate": "cast(tier AS int) > 1"}}


def test_each_rule_gets_its_status_and_views_survive(spark):
    profiles = spark.createDataFrame([("a", "c", "p", "gold", 5), ("b", "c", "q", "7", 5)], "canonical_id string, cdp_customer_id string, parent_id string, tier string, age int")
    orders = spark.createDataFrame([("a",)], "canonical_id string")
    rows = [("q" if "elsewhere" in name else "p", "ps", "f", name, name, json.dumps(rule)) for name, rule in RULES.items()]
    selected = spark.createDataFrame(rows + rows[:1], "ps_id string, ps_name string, folder_name string, segment_id string, segment_name string, rule string")
    spark.range(3).createOrReplaceTempView("keepme")
    got = rule_checks.check_segment_rules(spark, profiles, selected, {"transactions": orders}).collect()
    assert len(got) == len(rows) + 1
    for r in got:
        assert r.segment_id.split()[0] == r.status and (r.reason is None) == (r.status == "ok"), r
    assert spark.table("keepme").count() == 3


def test_a_failing_rule_leaves_the_other_segments_measured(spark, data_root, scratch_dir, monkeypatch):
    from audiencekpi.operators import membership
    from audiencekpi.plans import daily

    tables = load_tables(spark, f"{data_root}/sf0.001")
    collect = membership.collect_segment_rules
    spoilt = []

    def with_failing_rule(selected):
        rules = collect(selected)
        at = next(i for i, r in enumerate(rules) if r.kind == "predicate")
        spoilt.append(at)
        rules[at] = membership.SegmentRule(**{**rules[at].__dict__, "sql": "cast(concat(tier, 'x') AS int) > 1 OR raise_error('no') IS NULL"})
        return rules

    expected = build_members(spark, tables, SHIPPED_RUN).membership.groupBy("ps_name", "segment_id").count().collect()
    monkeypatch.setattr(daily.mem, "collect_segment_rules", with_failing_rule)
    members = build_members(spark, tables, SHIPPED_RUN, RunFolders(f"{scratch_dir}/run"))
    lost = members.rules[spoilt[0]]
    got = members.membership.groupBy("ps_name", "segment_id").count().collect()
    assert sorted(map(tuple, got)) == sorted(tuple(r) for r in expected if (r.ps_name, r.segment_id) != (lost.ps_name, lost.segment_id))
