"""audiencekpi: audience (segment) KPI measurement as composable Spark DataFrame functions.

The library flattens a catalog of audience definitions landed as JSON, evaluates each
segment's rule against a profile table, measures unique / total / average KPIs from
behaviour tables over fixed or rolling time windows, and keeps a day-partitioned history
that feeds growth, trend, A/B comparison and rule-change audit reports.

Every function takes and returns DataFrames (or paths) and never builds its own session.
"""

__version__ = "0.1.0"
