"""Loading the input tables of a run from a folder of Parquet tables."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from audiencekpi.specs import Metric

# Input tables a run reads, by logical name.
PROFILE_TABLE = "profiles"
CATALOG_TABLE = "catalog_documents"
HISTORY_TABLE = "kpi_history"
BEHAVIOUR_TABLES = ("page_views", "transactions", "email_activity")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def find_table(spark: SparkSession, folder: str, name: str, database: str | None = None, databases: Mapping[str, str] | None = None) -> DataFrame:
    """A table by database and name: from the folder that ``databases`` gives for the database, else from the
    session's catalog. Without a database it is one of the run's own tables in ``folder``."""
    if not database:
        return read_table(spark, folder, name)
    if databases and database in databases:
        return read_table(spark, databases[database], name)
    return spark.table(".".join(f"`{part.replace('`', '``')}`" for part in (database, name)))


def scan_behavior(spark: SparkSession, folder: str, *metrics: Metric, databases: Mapping[str, str] | None = None) -> DataFrame:
    """The source table of one or more metrics, narrowed to what they read: their keys, their time columns and
    the columns named in their value and filter expressions (matched as whole words), so the
    scan reads only those."""
    df = find_table(spark, folder, metrics[0].source, metrics[0].database, databases)
    text = " ".join(part for m in metrics for part in (m.value, m.predicate or ""))
    named = {c for c in df.columns if re.search(rf"(?<![A-Za-z0-9_]){re.escape(c)}(?![A-Za-z0-9_])", text, re.IGNORECASE)}
    keys = {c for m in metrics for c in (m.join_key, m.time_col)}
    return df.select(*(c for c in df.columns if c in keys or c in named))
