"""What edits of segment rules did to the segments' members, measured on the present profiles."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekpi.functions.numbers import rounded_total
from audiencekpi.operators import metrics as met
from audiencekpi.operators.membership import INDEX, SEGMENTS, SegmentRule, member_sets, sized_broadcast
from audiencekpi.operators.rule_checks import usable_rules
from audiencekpi.specs import Metric

CHANGE_COLUMNS = ["ps_name", "segment_id", "time", "old_query", "new_query"]


def rule_edit_impact(spark: SparkSession, changes: DataFrame, parents: DataFrame, profiles: DataFrame, tables: Mapping[str, DataFrame],
                     spend: DataFrame, metric: Metric) -> DataFrame:
    """Per rule edit: members by the old and by the new text, those added and dropped, and what these two groups spend.

    ``changes`` is the log of rule edits, ``parents`` the parents of both generations and ``spend`` the values of
    ``metric`` per profile. Texts are collected and run like any other rules, all in one pass; a text that is missing,
    not allowed or failing leaves the columns that need it null, as does an unknown parent.
    """
    edits = changes.select(CHANGE_COLUMNS).collect()
    real_ids = defaultdict(set)
    for r in parents.select("ps_name", F.when(F.col("v5_flag") == 1, F.col("root_folder")).otherwise(F.col("ps_id")).alias("id")).where("id IS NOT NULL").distinct().collect():
        real_ids[r.ps_name].add(r.id)
    numbers: dict[tuple[str, str], int] = {}
    for edit in edits:
        for text in {edit.old_query, edit.new_query} - {None}:
            for parent in sorted(real_ids[edit.ps_name]):
                numbers.setdefault((parent, text), len(numbers))
    kind = lambda text: "query" if text[:6].upper() == "SELECT" else "predicate"
    rules = [SegmentRule(i, parent, "", None, 0, None, str(i), None, None, None, kind(text), text) for (parent, text), i in numbers.items()]
    usable = usable_rules(spark, profiles, rules, tables, allowed_only=True)
    runs = {r.index for r in usable}

    def rules_of(edit, text: str | None) -> list[int]:
        """The rules that stand for the text on the edit's parent; none unless all can run."""
        found = [numbers[parent, text] for parent in real_ids[edit.ps_name]] if text is not None else []
        return found if runs.issuperset(found) else []

    sides, known = [], []
    for n, edit in enumerate(edits):
        old, new = rules_of(edit, edit.old_query), rules_of(edit, edit.new_query)
        sides += [(i, n, False) for i in old] + [(i, n, True) for i in new]
        known.append((n, bool(old), bool(new), *edit))
    listed = spark.createDataFrame(known, "edit int, has_old boolean, has_new boolean, ps_name string, segment_id string, time bigint, old_query string, new_query string")
    matched = member_sets(spark, profiles, usable, tables).select("canonical_id", F.explode(SEGMENTS).alias(INDEX))
    matched = matched.join(sized_broadcast(spark.createDataFrame(sides, f"{INDEX} int, edit int, is_new boolean"), len(sides)), INDEX)
    members = matched.groupBy("canonical_id", "edit").agg(F.bool_or("is_new").alias("new"), F.bool_or(~F.col("is_new")).alias("old"))
    _, exact, rest = met.value_columns(metric)
    valued = members.join(spend.select("canonical_id", exact, rest), "canonical_id", "left")
    added, dropped = F.col("new") & ~F.col("old"), F.col("old") & ~F.col("new")
    total = lambda group: rounded_total(F.sum(F.when(group, F.col(exact))), F.sum(F.when(group, F.col(rest))))
    counts = valued.groupBy("edit").agg(
        F.count_if("old").alias("old_members"), F.count_if("new").alias("new_members"), F.count_if(added).alias("added_members"), F.count_if(dropped).alias("dropped_members"),
        total(added).alias("added_spend"), total(dropped).alias("dropped_spend"))
    both = F.col("has_old") & F.col("has_new")
    number = lambda test, c: F.when(test, F.coalesce(c, F.lit(0))).alias(c)
    return listed.join(counts, "edit", "left").select(
        *CHANGE_COLUMNS, number(F.col("has_old"), "old_members"), number(F.col("has_new"), "new_members"), number(both, "added_members"), number(both, "dropped_members"),
        F.when(both, F.col("added_spend")).alias("added_spend"), F.when(both, F.col("dropped_spend")).alias("dropped_spend"))
