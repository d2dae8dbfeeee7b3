"""Checks segment rules before they are measured: what may run, and what fails when it runs.

Rules are tested together, in one pass over the profiles and one over all queries; only when a pass fails is
it halved until the rules at fault are found. No command can run: a query is only ever used as a subquery.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekpi.operators.membership import RULES_PER_SCAN, SegmentRule, named_tables, valid_predicates
from audiencekpi.operators.rule_safety import RULE_TABLES, problem, reason_of, rule_query, rule_tests


def _readable(profiles: DataFrame, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The tables that rules may read, by name."""
    return {name: df for name, df in {**tables, "profiles": profiles}.items() if name in RULE_TABLES}


def _selects_profiles(spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]) -> None:
    rule_query(spark, sql, tables).select("canonical_id")


def _failing(items: list, run: Callable[[list], object]) -> dict:
    """The items whose run ends in an error, with the reason."""
    if not items:
        return {}
    try:
        run(items)
        return {}
    except Exception as err:
        if len(items) == 1:
            return {items[0]: reason_of(err)}
    half = len(items) // 2
    return _failing(items[:half], run) | _failing(items[half:], run)


def failing_predicates(profiles: DataFrame, rules: list[tuple[str, str]], parent_col: str = "parent_id") -> dict[tuple[str, str], str]:
    """Of (parent id, predicate) pairs, those that end in an error on the parent's profiles."""
    def run(some: list[tuple[str, str]]) -> None:
        tests = [F.count_if(F.when(F.col(parent_col) == parent, F.expr(sql))).alias(f"r{i}") for i, (parent, sql) in enumerate(some)]
        profiles.where(F.col(parent_col).isin(*{parent for parent, _ in some})).agg(*tests).collect()

    found = {}
    for start in range(0, len(rules), RULES_PER_SCAN):
        found |= _failing(rules[start : start + RULES_PER_SCAN], run)
    return found


def failing_queries(spark: SparkSession, tables: Mapping[str, DataFrame], queries: list[str]) -> dict[str, str]:
    """Of the queries that analyse, those that end in an error when run; every column they return is computed."""
    with named_tables(spark, tables):
        frames = {sql: rule_query(spark, sql, tables) for sql in queries}

    def run(some: list[str]) -> None:
        sizes = [frames[sql].select(F.length(F.to_json(F.struct("*"))).alias("size")) for sql in some]
        stacked = sizes[0]
        for more in sizes[1:]:
            stacked = stacked.union(more)
        stacked.agg(F.sum("size")).collect()

    return _failing(queries, run)


def usable_rules(spark: SparkSession, profiles: DataFrame, rules: list[SegmentRule], tables: Mapping[str, DataFrame], allowed_only: bool = False) -> list[SegmentRule]:
    """The rules without those that end in an error when run; with ``allowed_only`` also without those that never run."""
    sources = _readable(profiles, tables)
    predicates = sorted({(r.ps_id, r.sql) for r in valid_predicates(profiles, rules)})
    with named_tables(spark, sources):
        queries = sorted({r.sql for r in rules if r.kind == "query" and problem(_selects_profiles, spark, r.sql, sources) is None})
    bad, bad_queries = failing_predicates(profiles, predicates), failing_queries(spark, sources, queries)
    runs = {("predicate", *p) for p in predicates if p not in bad} | {("query", r.ps_id, r.sql) for r in rules if r.sql in queries and r.sql not in bad_queries}
    fails = {("predicate", *p) for p in bad} | {("query", r.ps_id, r.sql) for r in rules if r.sql in bad_queries}
    own = lambda r: (r.kind, r.ps_id, r.sql)
    return [r for r in rules if (own(r) in runs if allowed_only else own(r) not in fails)]


def _rule_texts(rule: str | None) -> tuple[str | None, str | None]:
    try:
        parsed = json.loads(rule or "null")
    except ValueError:
        parsed = None
    texts = [parsed.get(kind) if isinstance(parsed, dict) else None for kind in ("predicate", "query")]
    return tuple(text if isinstance(text, str) and text.strip() else None for text in texts)


def check_segment_rules(spark: SparkSession, profiles: DataFrame, selected: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each selected segment with the status of its rule and the reason.

    ``no_rule``: neither a predicate nor a query; ``not_allowed``: not one boolean expression over a profile, or
    not one SELECT returning canonical_id from the given tables; ``fails``: ends in an error when run; else ``ok``.
    Only the distinct rules are collected; the catalog bounds them.
    """
    sources = _readable(profiles, tables)
    rules = {(r.ps_id, r.rule): _rule_texts(r.rule) for r in selected.select("ps_id", "rule").distinct().collect()}
    refused = {sql: problem(rule_tests, profiles, [sql]) for sql in {p for p, _ in rules.values() if p}}
    with named_tables(spark, sources):
        refused_queries = {sql: problem(_selects_profiles, spark, sql, sources) for sql in {q for _, q in rules.values() if q}}
    runnable = sorted({(parent, p) for (parent, _), (p, _) in rules.items() if p and parent is not None and refused[p] is None})
    failing = failing_predicates(profiles, runnable)
    failing_sql = failing_queries(spark, sources, sorted(q for q, reason in refused_queries.items() if reason is None))

    def status(parent: str | None, predicate: str | None, query: str | None) -> tuple[str, str | None]:
        if not predicate and not query:
            return "no_rule", "the rule has neither a predicate nor a query"
        if reason := refused.get(predicate) or refused_queries.get(query):
            return "not_allowed", reason
        if reason := failing.get((parent, predicate)) or failing_sql.get(query):
            return "fails", reason
        return "ok", None

    found = [(parent, rule, *status(parent, *texts)) for (parent, rule), texts in rules.items()]
    checked = spark.createDataFrame(found, "checked_ps_id string, checked_rule string, status string, reason string")
    same = F.col("ps_id").eqNullSafe(F.col("checked_ps_id")) & F.col("rule").eqNullSafe(F.col("checked_rule"))
    return selected.join(checked, same).select("ps_name", "folder_name", "segment_id", "segment_name", "status", "reason")
