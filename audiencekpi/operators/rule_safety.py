"""What a segment rule may do: test one profile, or select profile ids from the tables that rules may read.

Rules are written by many people and run unattended, so a rule is analysed before it runs, and refused if it reads
anything else or calls Java code. Analysing executes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The tables that a rule's query may read.
RULE_TABLES = ("profiles", "transactions", "email_activity")
#: Text and names in the SQL that Spark writes for an analysed expression.
QUOTED = re.compile(r"'(?:[^'\\]|\\.)*'|`(?:[^`]|``)*`", re.DOTALL)
#: Functions that call any Java method.
JAVA_CALLS = re.compile(r"\b(reflect|try_reflect|java_method)\(", re.IGNORECASE)


class RuleError(ValueError):
    """A rule that must not run, with the reason."""


def _items(sequence: JavaObject) -> Iterator[JavaObject]:
    return (sequence.apply(i) for i in range(sequence.size()))


def _refuse_java_calls(plan: JavaObject) -> None:
    for expression in _items(plan.expressions()):
        if call := JAVA_CALLS.search(QUOTED.sub("", expression.sql())):
            raise RuleError(f"calls {call.group(1)}")


def _refuse_other_sources(plan: JavaObject, tables: Collection[str]) -> None:
    """Every branch of the plan must end in one of the tables, or in a part of the query that is named by WITH."""
    if plan.nodeName() == "View" and plan.desc().identifier().table() in tables:
        return
    _refuse_java_calls(plan)
    inputs = list(_items(plan.children()))
    if not inputs and plan.nodeName() != "CTERelationRef":
        raise RuleError(f"reads {plan.nodeName()}, not one of {', '.join(sorted(tables))}")
    for part in (*inputs, *_items(plan.subqueries())):
        _refuse_other_sources(part, tables)


def rule_query(spark: SparkSession, sql: str, tables: Collection[str]) -> DataFrame:
    """The result of a stored query over the tables, which must be visible as temporary views under their names.

    Only the text of one whole query passes: not a command such as DROP, nor text that would close a bracket around it.
    """
    text = sql.strip().rstrip(";")
    spark.sql(f"DESCRIBE QUERY {text}")
    found = spark.sql(f"SELECT * FROM (\n{text}\n) AS rule")
    _refuse_other_sources(found._jdf.queryExecution().analyzed(), tables)
    return found


def rule_tests(profiles: DataFrame, predicates: list[str]) -> None:
    """Raise an error unless every text is a true-or-false expression over the columns of a single profile."""
    tests = [F.expr(sql) for sql in predicates]
    frame = profiles.select(*(test.alias(f"p{i}") for i, test in enumerate(tests)))
    profiles.where(F.size(F.array(*(test.isNotNull() for test in tests))) > 0)  # an aggregate can be selected, but cannot filter rows
    for field in frame.schema:
        if not isinstance(field.dataType, T.BooleanType):
            raise RuleError(f"gives {field.dataType.simpleString()}, not true or false")
    plan = frame._jdf.queryExecution().analyzed()
    if plan.subqueries().size():
        raise RuleError("reads more than the profile")
    _refuse_java_calls(plan)


def reason_of(err: Exception) -> str:
    return (str(err).strip().splitlines() or [type(err).__name__])[0]


def problem(check, *args) -> str | None:
    """The reason why a check refuses a rule, or None."""
    try:
        check(*args)
    except Exception as err:
        return reason_of(err)
    return None
