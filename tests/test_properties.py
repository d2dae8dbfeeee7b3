"""Properties: equivalent rule forms agree, results ignore partitioning, uniques never exceed members."""

from pyspark.sql import functions as F

from audiencekpi.operators import membership as mem
from audiencekpi.operators import metrics as met
from audiencekpi.plans import shipped
from audiencekpi.sources.tables import read_table
from audiencekpi.specs import Metric, TimeWindow


def _pairs(df):
    return sorted((r.canonical_id, s) for r in df.collect() for s in r.segments)


def test_predicate_and_query_rules_agree(spark, data_root):
    profiles = read_table(spark, f"{data_root}/sf0.01", "profiles")
    parent = profiles.groupBy("parent_id").count().orderBy(F.desc("count")).first()[0]
    preds = ["lower(trim(tier)) IN ('gold', 'platinum')", "age >= 55", "coalesce(is_subscribed, false) = false"]
    as_predicates = [mem.SegmentRule(i, parent, "P", 1, 0, "F", str(i), "S", 1, None, "predicate", p) for i, p in enumerate(preds)]
    as_queries = [mem.SegmentRule(i, parent, "P", 1, 0, "F", str(i), "S", 1, None, "query",
                                  f"SELECT a.canonical_id, a.cdp_customer_id FROM profiles a WHERE {p}") for i, p in enumerate(preds)]
    a = _pairs(mem.match_predicate_segments(profiles, as_predicates))
    b = _pairs(mem.match_query_segments(spark, profiles, as_queries, {}))
    assert a == b and len(a) > 0


def test_kpis_do_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tx = read_table(spark, folder, "transactions")
    ids = [r.canonical_id for r in tx.where("canonical_id IS NOT NULL").select("canonical_id").distinct().limit(50).collect()]
    sets = spark.createDataFrame([(c, None, [i % 3, 3]) for i, c in enumerate(ids)], "canonical_id string, cdp_customer_id string, segments array<int>")
    segs = spark.createDataFrame([(i, "P", str(i), f"S{i}") for i in range(4)], "segment_index int, ps_name string, segment_id string, segment_name string")
    m = Metric("spend", "transactions", "sum", "order_value")
    results = []
    for n in (1, 3, 11):
        per = met.profile_metrics({"transactions": tx.repartition(n)}, [m], TimeWindow.none())
        wide = met.segment_metrics(sets.repartition(n), per, [m], segs, 4)
        results.append(sorted(tuple(r) for r in wide.select("segment_id", "spend_uniques", "spend_total", "spend_average").collect()))
    assert results[0] == results[1] == results[2] and results[0]


def test_uniques_never_exceed_members(spark, data_root):
    folder = f"{data_root}/sf0.01"
    members = {(r.ps_name, r.segment_id): r.members for r in shipped.member_counts(spark, folder).collect()}
    for r in shipped.multi_metric_kpis(spark, folder).collect():
        assert r.uniques <= members[(r.ps_name, r.segment_id)]
