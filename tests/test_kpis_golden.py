"""KPI semantics on hand-made members and transactions: windows, bad values, averages, nulls."""

import pytest
from pyspark.sql import functions as F

from audiencekpi.operators import metrics as met
from audiencekpi.specs import Metric, TimeWindow

SEGMENTS = [(0, "P", "11", "S11"), (1, "P", "14", "S14"), (2, "P", "15", "S15")]
MEMBERS = {"p1": [0, 1], "p2": [0, 1], "p3": [0, 1], "p4": [1], "p5": [2]}
ROWS = [
    ("p1", 1704067200, "10.5"),   # exactly the start: included
    ("p1", 1705276800, "20"),
    ("p2", 1705708800, "n/a"),    # active but not numeric
    ("p3", 1704067199, "40"),     # one second early
    ("p4", 1706745599, "7.25"),   # last second inside
    ("p4", 1706745600, "100"),    # exactly the end: excluded
    ("p9", 1704844800, "5"),      # not a member
    (None, 1704844800, "5"),      # no key
]
JANUARY = TimeWindow.between("2024-01-01", "2024-02-01")


@pytest.fixture()
def setup(spark):
    segs = spark.createDataFrame(SEGMENTS, "segment_index int, ps_name string, segment_id string, segment_name string")
    sets = spark.createDataFrame([(k, k, v) for k, v in MEMBERS.items()], "canonical_id string, cdp_customer_id string, segments array<int>")
    tx = spark.createDataFrame(ROWS, "canonical_id string, time bigint, order_value string")
    return segs, sets, tx


def _kpis(setup, metric, window):
    segs, sets, tx = setup
    per = met.profile_metrics({"transactions": tx}, [metric], window)
    wide = met.segment_metrics(sets, per, [metric], segs, 3)
    n = metric.name
    return {r.segment_id: (r[f"{n}_uniques"], r[f"{n}_total"], r[f"{n}_average"]) for r in wide.collect()}


@pytest.mark.parametrize(
    "agg,value,window,s11,s14",
    [
        ("sum", "order_value", JANUARY, (2, 30.5, 30.5), (3, 37.75, 18.88)),
        ("count", "1", JANUARY, (2, 3.0, 1.5), (3, 4.0, 1.33)),
        ("count", "order_value", JANUARY, (2, 2.0, 1.0), (3, 3.0, 1.0)),
        ("sum", "order_value", TimeWindow.none(), (3, 70.5, 35.25), (4, 177.75, 59.25)),
        ("count", "1", TimeWindow.none(), (3, 4.0, 1.33), (4, 6.0, 1.5)),
    ],
)
def test_segment_kpis(setup, agg, value, window, s11, s14):
    got = _kpis(setup, Metric("m", "transactions", agg, value), window)
    assert got["11"] == s11
    assert got["14"] == s14
    assert "15" not in got  # no active member: no row here, nulls once widened


def test_widen_gives_nulls_not_zeros(spark, setup):
    segs, sets, tx = setup
    m = Metric("spend", "transactions", "sum", "order_value")
    per = met.profile_metrics({"transactions": tx}, [m], JANUARY)
    wide = met.segment_metrics(sets, per, [m], segs, 3)
    dim = spark.createDataFrame([("P", "11"), ("P", "14"), ("P", "15"), ("P", "16")], "ps_name string, segment_id string")
    out = {r.segment_id: r.spend_uniques for r in met.widen_metrics(dim, wide, [m]).collect()}
    assert out == {"11": 2, "14": 3, "15": None, "16": None}


def test_metrics_sharing_a_scan_do_not_leak_activity(setup):
    segs, sets, tx = setup
    a = Metric("big", "transactions", "count", "1", "WHERE try_cast(order_value AS double) >= 20")
    b = Metric("small", "transactions", "count", "1", "WHERE try_cast(order_value AS double) < 20")
    per = met.profile_metrics({"transactions": tx}, [a, b], TimeWindow.none())
    both = {r.segment_id: (r.big_uniques, r.small_uniques) for r in met.segment_metrics(sets, per, [a, b], segs, 3).collect()}
    for m in (a, b):
        alone = met.segment_metrics(sets, met.profile_metrics({"transactions": tx}, [m], TimeWindow.none()), [m], segs, 3)
        for r in alone.collect():
            assert both[r.segment_id][0 if m is a else 1] == r[f"{m.name}_uniques"]


def test_plain_numbers_only(spark):
    df = spark.createDataFrame([(v,) for v in ["49.90", " 1200 ", "-25.00", "", "n/a", "12,50", "$25.00", "1e5", "NaN", None, "7."]], "v string")
    from audiencekpi.functions.numbers import as_number
    got = [r.x for r in df.select(as_number(F.col("v"), df.schema["v"].dataType).alias("x")).collect()]
    assert got == [49.9, 1200.0, -25.0, None, None, None, None, None, None, None, None]


def test_quarantine_reasons(spark):
    df = spark.createDataFrame([(1, "10"), (2, None), (3, "n/a"), (4, "-5.5"), (3, "n/a")], "order_id bigint, order_value string")
    reasons = df.select("order_id", met.value_problem(F.col("order_value")).alias("reason")).collect()
    assert sorted(map(tuple, reasons), key=str) == [(1, None), (2, "null"), (3, "not_numeric"), (3, "not_numeric"), (4, None)]


def test_rule_chunks_give_the_same_members(spark):
    from audiencekpi.operators import membership as mem

    profiles = spark.createDataFrame(
        [(f"c{i}", None, "P1" if i % 3 else "P2", i % 50) for i in range(300)],
        "canonical_id string, cdp_customer_id string, parent_id string, age int",
    )
    rules = [mem.SegmentRule(i, "P1" if i % 2 else "P2", "n", 1, 0, "F", str(i), "S", 1, None, "predicate", f"age >= {i}")
             for i in range(40)]
    whole = mem.match_predicate_segments(profiles, rules)
    split = mem.match_predicate_segments(profiles, rules, rules_per_scan=7)
    def pairs(df):
        return sorted((r.canonical_id, s) for r in df.collect() for s in r.segments)

    assert pairs(whole) == pairs(split)
    assert len(pairs(split)) == len(set(pairs(split)))
    expected = sorted(
        (f"c{i}", r.index) for i in range(300) for r in rules
        if r.ps_id == ("P1" if i % 3 else "P2") and i % 50 >= r.index
    )
    assert pairs(whole) == expected


def test_segment_kpis_operator_and_multi_metric(setup):
    segs, sets, tx = setup
    m = Metric("spend", "transactions", "sum", "order_value")
    one = {r.segment_id: (r.spend_uniques, r.spend_total, r.spend_average) for r in met.segment_kpis(sets, tx, m, JANUARY, segs, 3).collect()}
    assert one == {"11": (2, 30.5, 30.5), "14": (3, 37.75, 18.88)}
    wide = met.multi_metric(sets, {"transactions": tx}, [m], JANUARY, segs, 3)
    assert {r.segment_id for r in wide.where("spend_uniques IS NOT NULL").collect()} == {"11", "14"}


def test_scan_behavior_reads_only_what_the_metric_needs(spark, data_root):
    from audiencekpi.sources.tables import scan_behavior
    from audiencekpi.specs import metric_by_name

    assert scan_behavior(spark, f"{data_root}/sf0.001", metric_by_name("ad_clicks")).columns == ["canonical_id", "time", "page_url"]
    assert scan_behavior(spark, f"{data_root}/sf0.001", metric_by_name("spend")).columns == ["canonical_id", "time", "order_value"]
    assert scan_behavior(spark, f"{data_root}/sf0.001", metric_by_name("email_sends")).columns == ["canonical_id", "time", "event_type"]
