"""Text helpers: rule text of a segment and name-pattern matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker after which a compiled segment query keeps its FROM and WHERE clauses.
QUERY_MARKER = 'customers" a '


def rule_text(rule_json: Column) -> Column:
    """The SQL inside a rule object: its ``predicate``, else its ``query`` string; else null."""
    return F.coalesce(
        F.get_json_object(rule_json, "$.predicate"),
        F.get_json_object(rule_json, "$.query"),
    )


def normalise_rule_text(text: Column) -> Column:
    """Rule text as stored in ``segment_query`` for change detection.

    White-space runs collapse to one space and the ends are trimmed; when the text holds
    the compiled-query marker, only what follows its first occurrence is kept; then every
    lower-case ``where`` becomes ``WHERE`` (inside words and literals too). The rule that
    runs is never rewritten; this text serves comparisons only.
    """
    collapsed = F.trim(F.regexp_replace(text, r"\s+", " "))
    at = F.instr(collapsed, QUERY_MARKER)
    after = collapsed.substr(at + F.lit(len(QUERY_MARKER)), F.length(collapsed) + F.lit(1))
    tail = F.when(at > 0, after).otherwise(collapsed)
    return F.replace(tail, F.lit("where"), F.lit("WHERE"))


def name_matches(name: Column, pattern: str | None) -> Column:
    """Unanchored regex match on the lower-cased name; a blank pattern matches any non-null name."""
    lowered = F.lower(name)
    if pattern is None or pattern == "":
        return lowered.isNotNull()
    return lowered.rlike(pattern)
