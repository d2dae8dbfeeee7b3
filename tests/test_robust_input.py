"""Input that is valid but unusual, and rules that must not run: all made up for the test."""

import pytest
from pyspark.sql import functions as F

from audiencekpi.operators import membership, metrics, reports
from audiencekpi.sources import catalog_documents
from audiencekpi.specs import Metric


def test_documents_with_repeated_keys_are_usable(spark):
    rows = [("v4_segments", '[{"id":"1","id":"1","name":"a"}]', None), ("v5_entities", '{"data":[{"id":"1","id":"1"}]}', None),
            ("v4_segments", "[1, 2", "not_json"), ("v4_segments", "oops", "not_json"), ("v4_segments", None, "not_json"), ("v4_segments", "null", "wrong_shape"),
            ("v5_entities", '{"data":{}}', "wrong_shape"), ("v4_parents", '{"error":"x"}', "error")]
    docs = spark.createDataFrame([(i, k, p, r) for i, (k, p, r) in enumerate(rows)], "i int, kind string, payload string, reason string")
    got = docs.select("i", "reason", catalog_documents.document_problem(F.col("kind"), F.col("payload")).alias("problem")).collect()
    assert {r.i: r.problem for r in got} == {r.i: r.reason for r in got}


def test_very_small_and_very_large_values_keep_their_sum(spark):
    df = spark.createDataFrame([("a", "0.000000000012"), ("b", "1" + "0" * 30), ("c", "0.1"), ("c", "0.2"), ("d", "n/a")], "canonical_id string, order_value string")
    metric = Metric(name="spend", source="transactions", value="order_value", agg="sum")
    got = {r.canonical_id: r.spend for r in metrics.profile_metric(df, metric).collect()}
    assert got == {"a": 1.2e-11, "b": 1e30, "c": 0.3, "d": None}


def rule(index: int, kind: str, sql: str) -> membership.SegmentRule:
    return membership.SegmentRule(index, "p", "ps", 1, 0, "f", str(index), "s", 1, sql, kind, sql)


def test_commands_and_aggregates_are_no_rules_and_views_survive(spark):
    profiles = spark.createDataFrame([("x", "c", "p", 5)], "canonical_id string, cdp_customer_id string, parent_id string, tier int")
    spark.range(7).createOrReplaceTempView("profiles")
    spark.range(7).createOrReplaceTempView("keepme")
    rules = [rule(0, "query", "DROP VIEW keepme"), rule(1, "query", "SELECT canonical_id FROM profiles;"), rule(2, "predicate", "count(1) > 0"), rule(3, "predicate", "tier > 1")]
    got = membership.member_sets(spark, profiles, rules, {}).collect()
    assert sorted(i for r in got for i in r.segments) == [1, 3]
    assert spark.table("keepme").count() == spark.table("profiles").count() == 7


def test_daily_growth_ignores_the_order_of_tied_rows(spark, data_root):
    history = spark.read.parquet(f"{data_root}/sf0.001/kpi_history.parquet")
    tied = history.unionByName(history.withColumn("segment_population", F.col("segment_population") + 5))
    one, other = (sorted(map(str, reports.population_growth_daily(h).collect())) for h in (tied.coalesce(1), tied.orderBy(F.col("segment_population").desc()).coalesce(1)))
    assert one == other


def test_segment_totals_hold_any_number(spark):
    orders = [("a", "1" + "0" * 30), ("a", "5"), ("b", "5"), ("c", "1" + "0" * 28), ("c", "1" + "0" * 28), ("d", "0.00000000001"), ("e", "67.665"), ("f", "0.1"), ("f", "0.2"), ("g", "n/a")]
    tx = spark.createDataFrame(orders, "canonical_id string, order_value string").withColumn("time", F.lit(0).cast("long"))
    groups = [["a", "b"], ["c"], ["d"], ["e"], ["f"], ["g"], ["d", "e", "g"]]
    sets = spark.createDataFrame([(p, p, [i for i, g in enumerate(groups) if p in g]) for p in "abcdefg"], "canonical_id string, cdp_customer_id string, segments array<int>")
    segs = spark.createDataFrame([(i, "P", str(i), "S") for i in range(len(groups))], "segment_index int, ps_name string, segment_id string, segment_name string")
    spend = Metric("spend", "transactions", "sum", "order_value")
    largest = Metric("largest", "transactions", "max", "order_value")
    wide = metrics.multi_metric(sets, {"transactions": tx}, [spend, largest], None, segs, len(groups)).collect()
    got = {int(r.segment_id): (r.spend_total, r.spend_average, r.largest_total, r.largest_average) for r in wide}
    assert got == {0: (1e30, 5e29, 1e30, 5e29), 1: (2e28, 2e28, 1e28, 1e28), 2: (0.0,) * 4, 3: (67.67,) * 4, 4: (0.3, 0.3, 0.2, 0.2), 5: (None,) * 4, 6: (67.67, 33.83, 67.67, 33.83)}
    per = metrics.profile_metric(tx, spend).withColumns({"ps_name": F.lit("P"), "segment_id": F.lit("1")})
    assert metrics.segment_total(per, "spend").first().spend_total == pytest.approx(1.02e30)
    assert metrics.segment_average(per, "spend").first().spend_average == pytest.approx(1.7e29)
