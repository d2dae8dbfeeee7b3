"""The daily run: catalog, selection, membership, KPI snapshot and history.

Each stage writes its table under a run folder and the next stage reads it back, which
cuts lineage (an executor lost late in the run costs one stage, not the whole plan) and
lets a stopped run resume: a stage whose table is complete (``_SUCCESS``) is read instead
of recomputed, as long as the configuration and the input tables are still the same. A
finished run is never resumed; starting its day again computes everything anew. Writing the history replaces only the run's day, so a rerun never appends
a second copy.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekpi.operators import history as hist
from audiencekpi.operators import membership as mem
from audiencekpi.operators import metrics as met
from audiencekpi.operators.catalog import select_segments
from audiencekpi.plans.catalog_build import build_catalog
from audiencekpi.operators.rule_checks import usable_rules
from audiencekpi.session import checkpoint_root, written_once
from audiencekpi.sources import sinks
from audiencekpi.sources.tables import BEHAVIOUR_TABLES, CATALOG_TABLE, PROFILE_TABLE, read_table
from audiencekpi.sources.versions import current_path, read_current, replace_table
from audiencekpi.specs import RunConfig

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunFolders:
    """Where one run keeps its tables."""

    root: str

    def stage(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def catalog(self) -> str:
        return self.stage("catalog")

    @property
    def selected(self) -> str:
        return self.stage("selected_segments")

    @property
    def segments(self) -> str:
        return self.stage("segment_dimension")

    @property
    def member_sets(self) -> str:
        return self.stage("member_sets")

    @property
    def membership(self) -> str:
        return self.stage("membership")

    @property
    def finished(self) -> str:
        return self.stage("finished")


def unfinished_run(spark: SparkSession, tables_dir: str, run_root: str, config: RunConfig) -> RunFolders:
    """The folders of the day's run that was stopped half-way on this input, or else new ones."""
    names = (CATALOG_TABLE, PROFILE_TABLE) + BEHAVIOUR_TABLES
    inputs = [sinks.table_state(spark, f"{tables_dir.rstrip('/')}/{n}.parquet") for n in names]
    mark = hashlib.sha256(repr((config, inputs)).encode()).hexdigest()[:12]
    attempts = (RunFolders(f"{run_root.rstrip('/')}/{config.event_date}/{mark}-{n}") for n in count(1))
    return next(f for f in attempts if not sinks.path_exists(spark, f"{f.finished}/_SUCCESS"))


def stage_table(spark: SparkSession, path: str, build, resume: bool = True) -> DataFrame:
    """Read a finished stage, or build, write and read it back; without ``resume`` it replaces an earlier one."""
    if resume and current_path(spark, path):
        log.info("stage %s already written; reading it", path)
        return read_current(spark, path)
    return replace_table(build(), path)


@dataclass
class Members:
    """Membership of a run: the dimension of selected segments, the numbered segment list (one entry per
    ``(ps_name, segment_id)``), member sets and the long membership table."""

    dimension: DataFrame
    rules: list[mem.SegmentRule]
    segments: DataFrame
    sets: DataFrame
    membership: DataFrame


def load_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    names = (CATALOG_TABLE, PROFILE_TABLE) + BEHAVIOUR_TABLES
    return {n: read_table(spark, tables_dir, n) for n in names}


def build_members(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    config: RunConfig,
    folders: RunFolders | None = None,
    resume: bool = True,
) -> Members:
    """Catalog → selection → member sets → long membership.

    Without ``folders`` only the member sets are written; with them every stage is. A rule that
    fails when it runs is set aside, and the other segments are measured.
    """
    docs = tables[CATALOG_TABLE]
    profiles = tables[PROFILE_TABLE]
    if folders is None:
        selected = select_segments(build_catalog(docs, config.folder_depth), config.filters)
    else:
        catalog = stage_table(spark, folders.catalog, lambda: build_catalog(docs, config.folder_depth), resume)
        selected = stage_table(spark, folders.selected, lambda: select_segments(catalog, config.filters), resume)
    rules = mem.collect_segment_rules(selected)
    segments = mem.rules_frame(spark, rules)
    others = {k: v for k, v in tables.items() if k != CATALOG_TABLE}

    def build_sets(usable: list[mem.SegmentRule] = rules) -> DataFrame:
        return mem.member_sets(spark, profiles, usable, others)

    def store(build) -> DataFrame:
        return written_once(build(), "member_sets") if folders is None else stage_table(spark, folders.member_sets, build, resume)

    try:
        sets = store(build_sets)
    except Exception:
        usable = usable_rules(spark, profiles, rules, others)
        if len(usable) == len(rules):
            raise
        log.warning("segments without members, as their rules fail: %s", sorted({r.segment_id for r in rules} - {r.segment_id for r in usable}))
        sets = store(lambda: build_sets(usable))
    if folders is None:
        membership = mem.explode_members(sets, segments, len(rules))
    else:
        segments = stage_table(spark, folders.segments, lambda: segments, resume)
        membership = stage_table(spark, folders.membership, lambda: mem.explode_members(sets, segments, len(rules)), resume)
    return Members(mem.dimension_frame(spark, rules), rules, segments, sets, membership)


def wide_kpis(tables: Mapping[str, DataFrame], members: Members, config: RunConfig, approx_rsd: float | None = None) -> DataFrame:
    """All configured metrics per selected segment (segments without activity included, with nulls). A segment
    selected under two folders has a row for each, with the same KPIs.

    Uniques are exact unless ``approx_rsd`` (or the config's ``approx_uniques_rsd``) asks for
    HyperLogLog++ estimates.
    """
    approx_rsd = approx_rsd if approx_rsd is not None else config.approx_uniques_rsd
    per_profile = met.profile_metrics(tables, config.metrics, config.window, config.as_of)
    per_segment = met.segment_metrics(
        members.sets, per_profile, config.metrics, members.segments, len(members.rules), approx_rsd=approx_rsd
    )
    return met.widen_metrics(members.dimension, per_segment, config.metrics)


def flag_against_history(stamped: DataFrame, spark: SparkSession, history_path: str | None, event_date: str) -> DataFrame:
    """``query_change`` against the latest run before the run's day; all 0 on a first run."""
    prior = None
    if history_path and sinks.path_exists(spark, history_path):
        prior = hist.runs_before(sinks.read_history(spark, history_path), event_date)
        if prior.isEmpty():
            prior = None
    flagged = hist.first_run_flags(stamped) if prior is None else hist.flag_rule_change(stamped, hist.latest_snapshot(prior))
    return flagged.select(hist.history_order(flagged.columns))


def daily_snapshot(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    config: RunConfig,
    history_path: str,
    folders: RunFolders,
    resume: bool = True,
) -> DataFrame:
    """Run the day: write the stages and the snapshot into the history; return the day's rows."""
    checkpoint_root(spark)
    members = build_members(spark, tables, config, folders, resume)
    stamped = hist.stamp_snapshot(wide_kpis(tables, members, config), config.as_of)
    snapshot = flag_against_history(stamped, spark, history_path, config.event_date)
    # The snapshot is small (one row per segment); a reliable checkpoint cuts its lineage from
    # the history it was compared with before that history is rewritten.
    snapshot = snapshot.checkpoint(eager=True)
    sinks.append_snapshot(snapshot, history_path)
    return sinks.read_history(spark, history_path).where(F.col("event_date") == F.lit(config.event_date))


def run_daily(
    spark: SparkSession,
    tables_dir: str,
    history_path: str,
    run_root: str,
    config: RunConfig,
    export_folder: str | None = None,
) -> DataFrame:
    """The scheduled end-to-end run for ``config.as_of``.

    Stages are kept under ``<run_root>/<event_date>``, so starting the same day again after
    a stop resumes from the first unfinished stage; after a finished run, or with changed
    input or configuration, it starts over. The history write replaces the day.
    With ``export_folder`` the history and catalog are also published, cast for BI use.
    """
    tables = load_tables(spark, tables_dir)
    folders = unfinished_run(spark, tables_dir, run_root, config)
    day = daily_snapshot(spark, tables, config, history_path, folders, resume=True)
    if export_folder:
        sinks.write_overwrite(
            sinks.conform_export(sinks.read_history(spark, history_path), {"date": ["event_date"]}),
            f"{export_folder.rstrip('/')}/kpi_history",
        )
        sinks.write_overwrite(sinks.conform_export(read_current(spark, folders.catalog)), f"{export_folder.rstrip('/')}/segment_catalog")
    sinks.write_overwrite(spark.range(1), folders.finished)
    return day
