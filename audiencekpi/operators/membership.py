"""Segment membership: evaluate each selected segment's rule on its parent's profiles.

Rules are JSON objects holding Spark SQL: ``{"predicate": <boolean expression over the
profile columns>}`` or ``{"query": <SELECT returning canonical_id>}``. Only the small list
of selected rules is collected to the driver; profiles stay distributed.

Predicate rules are evaluated in one pass over the profiles: each profile row gets the
array of indices of the segments it matches (only its parent's rules are tested), so the
profile table is scanned once for up to 250 rules (once more per further 250), and no
shuffle is needed.
This compact form ("member sets", one row per matching profile) is also what the KPI
joins shuffle, which keeps the largest shuffle at one row per profile rather than one
row per (segment, profile). The long membership table is a map-only explode of it.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audiencekpi.functions.text import normalise_rule_text, rule_text
from audiencekpi.operators.rule_safety import RULE_TABLES, problem, rule_query, rule_tests

log = logging.getLogger(__name__)

TAG_COLUMNS = [
    "ps_name",
    "ps_population",
    "v5_flag",
    "folder_name",
    "segment_id",
    "segment_name",
    "segment_population",
]
DIMENSION_COLUMNS = TAG_COLUMNS + ["segment_query"]
MEMBERSHIP_COLUMNS = ["canonical_id", "cdp_customer_id"] + TAG_COLUMNS
SEGMENTS = "segments"
INDEX = "segment_index"

# Largest segment list joined as a broadcast; the list is collected, so its size is known.
BROADCAST_SEGMENT_LIMIT = 200_000
# Predicate rules evaluated in one pass over the profiles.
RULES_PER_SCAN = 250


def segment_dimension(selected: DataFrame) -> DataFrame:
    """One row per selected segment: 7 tags, integer populations and the normalised rule text
    ``segment_query`` (null when the rule has neither key)."""
    return selected.select(
        "ps_name",
        F.col("ps_population").cast("bigint").alias("ps_population"),
        F.col("v5_flag").cast("int").alias("v5_flag"),
        "folder_name",
        "segment_id",
        "segment_name",
        F.col("segment_population").cast("bigint").alias("segment_population"),
        normalise_rule_text(rule_text(F.col("rule"))).alias("segment_query"),
    )


@dataclass(frozen=True)
class SegmentRule:
    index: int
    ps_id: str
    ps_name: str
    ps_population: int | None
    v5_flag: int
    folder_name: str | None
    segment_id: str
    segment_name: str | None
    segment_population: int | None
    segment_query: str | None
    kind: str | None
    sql: str | None
    #: Dimension rows of the segment: one for each time it is selected, as under two folders.
    listed: tuple[tuple, ...] = ()


def _rule_kind(rule: str | None) -> tuple[str | None, str | None]:
    try:
        parsed = json.loads(rule) if rule is not None else None
    except (TypeError, ValueError):
        return None, None
    if not isinstance(parsed, dict):
        return None, None
    for kind in ("predicate", "query"):
        sql = parsed.get(kind)
        if isinstance(sql, str) and sql.strip():
            return kind, sql
    return None, None


def collect_segment_rules(selected: DataFrame) -> list[SegmentRule]:
    """The selected segments, one per ``(ps_name, segment_id)``, with their parsed rules; of a segment selected more
    than once, the first by folder, name and rule counts.

    This is the only collect of the membership step; its size is the number of selected
    segments, which the catalog bounds.
    """
    dim = selected.select(
        "ps_id",
        "ps_name",
        F.col("ps_population").cast("bigint").alias("ps_population"),
        F.col("v5_flag").cast("int").alias("v5_flag"),
        "folder_name",
        "segment_id",
        "segment_name",
        F.col("segment_population").cast("bigint").alias("segment_population"),
        normalise_rule_text(rule_text(F.col("rule"))).alias("segment_query"),
        "rule",
    )
    nulls_first = lambda *values: tuple((v is not None, v or "") for v in values)
    rows = sorted(dim.collect(), key=lambda r: nulls_first(r.ps_name, r.segment_id, r.folder_name, r.segment_name, r.rule))
    rules = []
    for i, (_, same) in enumerate(groupby(rows, key=lambda r: (r.ps_name, r.segment_id))):
        same = list(same)
        r = same[0]
        kind, sql = _rule_kind(r.rule)
        rules.append(
            SegmentRule(
                i, r.ps_id, r.ps_name, r.ps_population, r.v5_flag, r.folder_name, r.segment_id,
                r.segment_name, r.segment_population, r.segment_query, kind, sql,
                tuple(tuple(row[c] for c in DIMENSION_COLUMNS) for row in same),
            )
        )
    return rules


_RULE_SCHEMA = T.StructType(
    [
        T.StructField(INDEX, T.IntegerType(), False),
        T.StructField("ps_id", T.StringType()),
        T.StructField("ps_name", T.StringType()),
        T.StructField("ps_population", T.LongType()),
        T.StructField("v5_flag", T.IntegerType()),
        T.StructField("folder_name", T.StringType()),
        T.StructField("segment_id", T.StringType()),
        T.StructField("segment_name", T.StringType()),
        T.StructField("segment_population", T.LongType()),
        T.StructField("segment_query", T.StringType()),
    ]
)


def rules_frame(spark: SparkSession, rules: list[SegmentRule]) -> DataFrame:
    """The collected segment list as a small DataFrame keyed by ``segment_index``."""
    data = [
        (r.index, r.ps_id, r.ps_name, r.ps_population, r.v5_flag, r.folder_name, r.segment_id,
         r.segment_name, r.segment_population, r.segment_query)
        for r in rules
    ]
    return spark.createDataFrame(data, _RULE_SCHEMA)


def dimension_frame(spark: SparkSession, rules: list[SegmentRule]) -> DataFrame:
    """``segment_dimension`` of the collected segments, without reading the catalog again."""
    schema = T.StructType([_RULE_SCHEMA[c] for c in DIMENSION_COLUMNS])
    return spark.createDataFrame([row for r in rules for row in r.listed], schema)


def sized_broadcast(df: DataFrame, rows: int, limit: int = BROADCAST_SEGMENT_LIMIT) -> DataFrame:
    """Broadcast a side whose row count is known and within ``limit``; otherwise leave it to the planner."""
    return F.broadcast(df) if rows <= limit else df


def valid_predicates(profiles: DataFrame, rules: list[SegmentRule]) -> list[SegmentRule]:
    """Predicate rules that are boolean expressions over the profile columns.

    All rules are analysed together in one pass; only when that fails is each rule
    analysed alone to find the ones to skip.
    """
    preds = [r for r in rules if r.kind == "predicate" and r.ps_id is not None]
    if not preds or problem(rule_tests, profiles, [r.sql for r in preds]) is None:
        return preds
    refused = {sql: problem(rule_tests, profiles, [sql]) for sql in {r.sql for r in preds}}
    for sql, reason in refused.items():
        if reason:
            log.warning("skipping segment rule %s: %s", sql, reason)
    return [r for r in preds if refused[r.sql] is None]


def match_predicate_segments(
    profiles: DataFrame,
    rules: list[SegmentRule],
    key: str = "canonical_id",
    second_key: str = "cdp_customer_id",
    parent_col: str = "parent_id",
    rules_per_scan: int = RULES_PER_SCAN,
) -> DataFrame:
    """Member sets of the predicate rules: ``key, second_key, segments`` (array of segment indices).

    A profile row tests only its own parent's rules (a CASE on the parent id) and keeps the
    indices of those whose predicate is true; a null or false predicate excludes it. Up to
    ``rules_per_scan`` rules are evaluated in one pass over the profiles; a larger rule set
    is split into chunks, one pass each (filtered to the chunk's parents), because one huge
    expression no longer compiles to efficient code. A profile may therefore have one row
    per chunk, each (segment, profile) pair still occurring once.
    """
    valid = sorted(valid_predicates(profiles, rules), key=lambda r: (r.ps_id, r.index))
    empty = F.array().cast("array<int>")
    if not valid:
        return profiles.select(key, second_key, empty.alias(SEGMENTS)).where(F.lit(False))
    passes = []
    for start in range(0, len(valid), rules_per_scan):
        chunk = valid[start:start + rules_per_scan]
        by_parent: dict[str, list[SegmentRule]] = {}
        for r in chunk:
            by_parent.setdefault(r.ps_id, []).append(r)
        choose = None
        for parent, group in by_parent.items():
            hits = F.array_compact(F.array(*[F.when(F.expr(r.sql), F.lit(r.index)) for r in group]))
            test = F.col(parent_col) == F.lit(parent)
            choose = F.when(test, hits) if choose is None else choose.when(test, hits)
        matched = profiles.where(F.col(parent_col).isin(*by_parent)).select(
            F.col(key), F.col(second_key), choose.otherwise(empty).alias(SEGMENTS)
        )
        passes.append(matched.where(F.size(SEGMENTS) > 0))
    sets = passes[0]
    for p in passes[1:]:
        sets = sets.unionByName(p)
    return sets


@contextmanager
def named_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Let SQL text see the tables under their names; afterwards the caller has its own views back."""
    own_views = {v.name for v in spark.catalog.listTables() if v.isTemporary}
    replaced = {name: spark.table(name) for name in tables if name in own_views}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name in tables:
            if name in replaced:
                replaced[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)


def match_query_segments(
    spark: SparkSession,
    profiles: DataFrame,
    rules: list[SegmentRule],
    tables: dict[str, DataFrame],
    key: str = "canonical_id",
    second_key: str = "cdp_customer_id",
    parent_col: str = "parent_id",
) -> DataFrame:
    """Member sets of the SELECT rules: each stored query runs as written, and its members are
    the profiles of the segment's parent whose id it returns (each once per segment).

    The queries see the tables that rules may read (``RULE_TABLES``) under their own names.
    All results are gathered to one row per profile id and matched to the profiles in one join.
    """
    sources = {name: df for name, df in {**tables, "profiles": profiles}.items() if name in RULE_TABLES}
    # Segments often share one query (copied rules, twins of both generations); each
    # distinct analysed plan runs once and its rows are tagged with every segment using it.
    plans: dict[int, tuple[int, DataFrame, list[int]]] = {}
    by_text: dict[str, int | None] = {}
    with named_tables(spark, sources):
        for r in rules:
            if r.kind != "query" or r.ps_id is None:
                continue
            if r.sql in by_text:
                if by_text[r.sql] is not None:
                    plans[by_text[r.sql]][2].append(r.index)
                continue
            by_text[r.sql] = None
            try:
                result = rule_query(spark, r.sql, sources)
                if key not in result.columns:
                    raise ValueError(f"query returns no {key} column")
            except Exception as err:  # a rule that may not run is skipped, not fatal
                log.warning("skipping segment query that may not run: %s (%s)", r.sql, err)
                continue
            ids = result.select(F.col(key).cast("string").alias(key))
            digest = ids.semanticHash()
            found = next((pid for pid, (h, df, _) in plans.items() if h == digest and df.sameSemantics(ids)), None)
            if found is None:
                found = len(plans)
                plans[found] = (digest, ids, [])
            plans[found][2].append(r.index)
            by_text[r.sql] = found
    if not plans:
        return profiles.select(key, second_key, F.array().cast("array<int>").alias(SEGMENTS)).where(F.lit(False))
    numbers = lambda indices: F.array(*[F.lit(i) for i in indices])
    pieces = [ids.where(F.col(key).isNotNull()).distinct().select(key, numbers(idx).alias(SEGMENTS)) for _, ids, idx in plans.values()]
    stacked = pieces[0]
    for p in pieces[1:]:
        stacked = stacked.unionByName(p)
    wanted = stacked.groupBy(key).agg(F.flatten(F.collect_list(SEGMENTS)).alias(SEGMENTS))
    by_parent: dict[str, list[int]] = {}
    for r in rules:
        if r.kind == "query" and r.ps_id is not None:
            by_parent.setdefault(r.ps_id, []).append(r.index)
    own = F.array().cast("array<int>")
    for parent, indices in by_parent.items():
        own = F.when(F.col(parent_col) == F.lit(parent), F.array_intersect(F.col(SEGMENTS), numbers(indices))).otherwise(own)
    members = profiles.select(key, second_key, parent_col).join(wanted, key, "inner")
    return members.select(key, second_key, own.alias(SEGMENTS)).where(F.size(SEGMENTS) > 0)


def member_sets(
    spark: SparkSession,
    profiles: DataFrame,
    rules: list[SegmentRule],
    tables: dict[str, DataFrame] | None = None,
    key: str = "canonical_id",
    second_key: str = "cdp_customer_id",
    parent_col: str = "parent_id",
) -> DataFrame:
    """All members in compact form. Each (segment, profile) pair appears exactly once."""
    preds = match_predicate_segments(profiles, rules, key, second_key, parent_col)
    if not any(r.kind == "query" for r in rules):
        return preds
    queries = match_query_segments(spark, profiles, rules, tables or {}, key, second_key, parent_col)
    return preds.unionByName(queries)


def explode_members(sets: DataFrame, segments: DataFrame, segment_count: int) -> DataFrame:
    """Long membership: one row per (segment, profile) with the segment's tags."""
    long = sets.select("canonical_id", "cdp_customer_id", F.explode(SEGMENTS).alias(INDEX))
    tags = sized_broadcast(segments.select(INDEX, *TAG_COLUMNS), segment_count)
    return long.join(tags, INDEX).select(MEMBERSHIP_COLUMNS)


def _membership(spark, profiles, selected, tables, kinds) -> DataFrame:
    rules = [r for r in collect_segment_rules(selected) if r.kind in kinds]
    segs = rules_frame(spark, rules)
    if kinds == {"predicate"}:
        sets = match_predicate_segments(profiles, rules)
    elif kinds == {"query"}:
        sets = match_query_segments(spark, profiles, rules, tables or {})
    else:
        sets = member_sets(spark, profiles, rules, tables)
    return explode_members(sets, segs, len(rules))


def segment_membership(spark: SparkSession, profiles: DataFrame, selected: DataFrame) -> DataFrame:
    """Members of the predicate-rule segments, tagged."""
    return _membership(spark, profiles, selected, None, {"predicate"})


def union_segment_queries(
    spark: SparkSession, profiles: DataFrame, selected: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Members of the SELECT-rule segments, tagged."""
    return _membership(spark, profiles, selected, tables, {"query"})


def map_segments_to_profiles(
    spark: SparkSession, profiles: DataFrame, selected: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Members of every selected segment, one row per ``(ps_name, segment_id, canonical_id)``."""
    return _membership(spark, profiles, selected, tables, {"predicate", "query"})


def member_counts(dimension: DataFrame, membership: DataFrame) -> DataFrame:
    """Catalog population next to the number of members the rule matches.

    ``membership`` holds one row per (segment, profile), as ``map_segments_to_profiles``
    guarantees, so a plain count (partial aggregation, no distinct shuffle) is exact.
    """
    counts = membership.groupBy("ps_name", "segment_id").agg(F.count("canonical_id").alias("members"))
    out = dimension.join(counts, ["ps_name", "segment_id"], "left").withColumn(
        "members", F.coalesce(F.col("members"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "ps_name", "segment_id", "segment_name", "segment_population", "members",
        (F.col("members") - F.col("segment_population")).alias("difference"),
    )
