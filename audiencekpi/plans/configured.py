"""The KPI job as a configuration file asks for it."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekpi.config_file import read_run_file
from audiencekpi.operators import metrics as met
from audiencekpi.plans.daily import build_members, load_tables
from audiencekpi.session import written_once
from audiencekpi.sources.tables import scan_behavior
from audiencekpi.sources.versions import replace_table
from audiencekpi.specs import Metric

KPI_COLUMNS = ("uniques", "total", "average")


def metric_sources(spark: SparkSession, tables_dir: str, metrics: tuple[Metric, ...], databases: Mapping[str, str]) -> dict[str, DataFrame]:
    """Each source table of the metrics, narrowed to the columns that its metrics read."""
    by_table: dict[str, list[Metric]] = {}
    for m in metrics:
        by_table.setdefault(m.table, []).append(m)
    return {table: scan_behavior(spark, tables_dir, *group, databases=databases) for table, group in by_table.items()}


def run_configured_metrics(spark: SparkSession, tables_dir: str, config_path: str, output: str,
                           databases: Mapping[str, str] | None = None, as_of: datetime | None = None) -> DataFrame:
    """Measure the segments and metrics of a configuration file and write one table per metric.

    ``tables_dir`` holds the catalog documents, the profiles and the tables that segment rules read. A metric's
    source is found by database and table name: ``databases`` gives the folders of Parquet tables that are known by a
    database name, and any other database is looked up in the session's catalog. Each table,
    ``<output>/<project_prefix>_<metric>``, replaces the one of an earlier run. ``as_of`` is the time from which a window
    looks back, by default the present.

    Returns one row per segment and metric with an active member: ``ps_name, segment_id, metric, uniques, total, average``.
    """
    run = read_run_file(config_path)
    config = run.config.with_(as_of=as_of or datetime.now(timezone.utc))
    members = build_members(spark, load_tables(spark, tables_dir), config)
    sources = metric_sources(spark, tables_dir, config.metrics, databases or {})
    per_profile = met.profile_metrics(sources, config.metrics, config.window, config.as_of)
    wide = written_once(met.segment_metrics(members.sets, per_profile, config.metrics, members.segments, len(members.rules)), "configured_kpis")
    found = None
    for m in config.metrics:
        name = "_".join(filter(None, (run.prefix, m.name)))
        stored = replace_table(met.single_metric_kpis(wide, m), f"{output.rstrip('/')}/{name}")
        rows = stored.select("ps_name", "segment_id", F.lit(m.name).alias("metric"), *(F.col(f"{m.name}_{k}").alias(k) for k in KPI_COLUMNS))
        found = rows if found is None else found.unionByName(rows)
    return found
