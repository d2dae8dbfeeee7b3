"""Runs over a folder of tables with the shipped configuration.

Each function takes a session and the folder holding the input tables (one
``<name>.parquet`` per table) and returns a DataFrame. The shipped configuration: run time
2027-01-01 07:00 UTC, a 20-month look-back window, generations V5 and V4, parent pattern
``ml_|test``, folder pattern ``rfm|nba|next|test``, folder depth 10, and the nine metrics
of ``audiencekpi.specs.SHIPPED_METRICS``. Jobs that keep a table replace the one they
kept before for the same folder, below the session's checkpoint folder, and return it as stored.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencekpi.operators import active_members, audiences, campaigns, rule_checks, rule_impact
from audiencekpi.operators import catalog as cat
from audiencekpi.operators import history as hist
from audiencekpi.operators import membership as mem
from audiencekpi.operators import metrics as met
from audiencekpi.operators import orders as order_reports
from audiencekpi.operators import reports as rep
from audiencekpi.plans import configured
from audiencekpi.plans.catalog_build import build_catalog, catalog_parts
from audiencekpi.plans.daily import Members, build_members, load_tables, wide_kpis
from audiencekpi.session import lasting_folder, work_folder, written_once
from audiencekpi.sources import catalog_documents as docs_src
from audiencekpi.sources import sinks
from audiencekpi.sources.tables import read_table
from audiencekpi.sources.tables import scan_behavior as scan_source
from audiencekpi.sources.versions import current_path, read_current, replace_table
from audiencekpi.specs import SHIPPED_METRICS, SHIPPED_RUN, Metric, TimeWindow, epoch_seconds, metric_by_name

RUN = SHIPPED_RUN
# The flagship's fixed half-year.
HALF_YEAR = TimeWindow.between("2026-01-01", "2026-07-01")
# The folder listed by segments_in_folder.
FOLDER_NAME = "RFM"
# The A/B pair compared by compare_segments.
AB_SEGMENTS = ("NBA - Offer A", "NBA - Offer B")
# The drill-down of slice_history.
SLICE = dict(parent="ml_", folder="rfm|nba", segment="", start="2026-10-01", end="2026-11-01")
# Relations of the dashboard's data model.
MODEL_RELATIONS = [
    *(sinks.Relation(name, "profiles", ("canonical_id",)) for name in ("page_views", "transactions", "email_activity")),
    sinks.Relation("profiles", "flatten_parents_v4", ("parent_id",), ("ps_id",)),
    sinks.Relation("kpi_history", "build_segment_catalog", ("segment_id",)),
]
# Profile attributes in which segments are compared with their parent.
TRAITS = ("tier", "country", "city", "gender", "preferred_channel")
# First and last day for which the members active in the 28 days up to it are counted.
ACTIVE_DAYS = ("2025-05-28", "2026-12-31")
# Page views that the stream takes in one batch: every batch costs seconds of its own, however few rows it has.
STREAM_BATCH_BYTES = 512 << 20
# Accuracy of the sketch-based uniques (relative standard deviation).
SKETCH_RSD = 0.01


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "catalog_documents")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_catalog(_docs(spark, tables_dir), RUN.folder_depth)


def _selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.select_segments(_catalog(spark, tables_dir), RUN.filters)


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "kpi_history")


def _members(spark: SparkSession, tables_dir: str) -> tuple[dict[str, DataFrame], Members]:
    tables = load_tables(spark, tables_dir)
    return tables, build_members(spark, tables, RUN)


def _keep(df: DataFrame, tables_dir: str, name: str) -> DataFrame:
    """Replace the table that the job keeps for these input tables, and return it as stored."""
    return replace_table(df, lasting_folder(df.sparkSession, tables_dir, name))


# ---- catalog ------------------------------------------------------------------------


def flatten_parents_v4(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs_src.flatten_parents_v4(_docs(spark, tables_dir))


def match_v5_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_parts(_docs(spark, tables_dir)).matched_v5


def rekey_v5_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_parts(_docs(spark, tables_dir)).twins


def union_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_parts(_docs(spark, tables_dir)).parents


def flatten_folders_v4(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs_src.flatten_folders_v4(_docs(spark, tables_dir))


def flatten_folders_v5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs_src.flatten_folders_v5(_docs(spark, tables_dir), RUN.folder_depth)


def _segment_columns(df: DataFrame) -> DataFrame:
    return df.select("ps_id", "folder_id", "segment_id", "segment_name", "segment_population", "realtime", "rule")


def flatten_segments_v4(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segment_columns(docs_src.flatten_segments_v4(_docs(spark, tables_dir)))


def flatten_segments_v5(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _segment_columns(docs_src.flatten_segments_v5(_docs(spark, tables_dir), RUN.folder_depth))


def flag_realtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.flag_realtime(catalog_parts(_docs(spark, tables_dir)).segments)


def union_generations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_parts(_docs(spark, tables_dir)).folders.select("ps_id", "folder_id", "folder_name", "v5_flag")


def join_parent_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_parts(_docs(spark, tables_dir)).parent_folders


def join_folder_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_parts(_docs(spark, tables_dir)).joined.select(cat.CATALOG_COLUMNS)


def clean_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_parts(_docs(spark, tables_dir)).cleaned.select(cat.CATALOG_COLUMNS)


def dedupe_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_parts(_docs(spark, tables_dir)).catalog


def build_segment_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalog table, overwritten and read back."""
    return _keep(_catalog(spark, tables_dir), tables_dir, "catalog")


def quarantine_catalog_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable catalog documents, written apart from the catalog."""
    return _keep(docs_src.quarantined_documents(_docs(spark, tables_dir)), tables_dir, "quarantined_documents")


def folder_descendants(spark: SparkSession, tables_dir: str) -> DataFrame:
    walk = docs_src.folder_descendants(docs_src.v5_entities(_docs(spark, tables_dir)), RUN.folder_depth)
    return walk.select("root_folder", "entity_id", "entity_type", "depth")


def folder_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return docs_src.folder_paths(_docs(spark, tables_dir), RUN.folder_depth)


def catalog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_summary(_catalog(spark, tables_dir))


def resolve_parent_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    resolved = cat.resolve_parent_id(_catalog(spark, tables_dir))
    return resolved.select("ps_id", "catalog_ps_id", "v5_flag", "folder_id", "segment_id", "segment_name")


def filter_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.filter_generation(_catalog(spark, tables_dir), [1])


def filter_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = RUN.filters
    return cat.filter_names(_catalog(spark, tables_dir), f.parent_pattern, f.folder_pattern, f.segment_pattern)


def filter_eligible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.filter_eligible(_catalog(spark, tables_dir), RUN.filters.min_rule_length)


def select_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The selected segments, overwritten and read back."""
    return _keep(_selected(spark, tables_dir), tables_dir, "selected_segments")


def segments_in_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.segments_in_folder(_selected(spark, tables_dir), FOLDER_NAME)


def segment_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mem.segment_dimension(_selected(spark, tables_dir))


# ---- membership ---------------------------------------------------------------------


def segment_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = read_table(spark, tables_dir, "profiles")
    return mem.segment_membership(spark, profiles, _selected(spark, tables_dir))


def union_segment_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_tables(spark, tables_dir)
    return mem.union_segment_queries(spark, tables["profiles"], _selected(spark, tables_dir), tables)


def map_segments_to_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily membership job: its stages and the membership table replace those of an earlier run."""
    from audiencekpi.plans.daily import RunFolders

    tables = load_tables(spark, tables_dir)
    folders = RunFolders(lasting_folder(spark, tables_dir, "membership_run"))
    return build_members(spark, tables, RUN, folders, resume=False).membership


def member_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, members = _members(spark, tables_dir)
    return mem.member_counts(members.dimension, members.membership)


def check_segment_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status of every selected segment's rule; usable and rejected rules are kept as separate tables."""
    profiles, selected = read_table(spark, tables_dir, "profiles"), written_once(_selected(spark, tables_dir), "rules_to_check")
    others = {name: read_table(spark, tables_dir, name) for name in ("transactions", "email_activity")}
    checked = rule_checks.check_segment_rules(spark, profiles, selected, others)
    checked = written_once(checked, "checked_rules")
    usable, rejected = (_keep(checked.where(test), tables_dir, name) for test, name in (("status = 'ok'", "usable_rules"), ("status != 'ok'", "rejected_rules")))
    return usable.unionByName(rejected)


def segment_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members shared by each two selected segments of one parent."""
    _, members = _members(spark, tables_dir)
    names = _selected(spark, tables_dir).groupBy("ps_name", "segment_id").agg(F.min("segment_name").alias("segment_name"))
    return audiences.segment_overlap(members.sets, members.segments, names)


# ---- metrics ------------------------------------------------------------------------


def _kpis_of(spark: SparkSession, tables_dir: str, metric: Metric, window: TimeWindow | None) -> DataFrame:
    tables, members = _members(spark, tables_dir)
    per_profile = met.profile_metrics(tables, [metric], window, RUN.as_of)
    wide = met.segment_metrics(members.sets, per_profile, [metric], members.segments, len(members.rules))
    out = met.single_metric_kpis(wide, metric)
    return _keep(out, tables_dir, f"{metric.name}_kpis")


def segment_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: buyers, spend and spend per buyer per selected segment over the first half of 2026."""
    return _kpis_of(spark, tables_dir, metric_by_name("spend"), HALF_YEAR)


def pageviews_kpis(spark, tables_dir):
    return _kpis_of(spark, tables_dir, metric_by_name("pageviews"), RUN.window)


def ad_clicks_kpis(spark, tables_dir):
    return _kpis_of(spark, tables_dir, metric_by_name("ad_clicks"), RUN.window)


def social_clicks_kpis(spark, tables_dir):
    return _kpis_of(spark, tables_dir, metric_by_name("social_clicks"), RUN.window)


def search_clicks_kpis(spark, tables_dir):
    return _kpis_of(spark, tables_dir, metric_by_name("search_clicks"), RUN.window)


def cpc_clicks_kpis(spark, tables_dir):
    return _kpis_of(spark, tables_dir, metric_by_name("cpc_clicks"), RUN.window)


def spend_kpis(spark, tables_dir):
    return _kpis_of(spark, tables_dir, metric_by_name("spend"), RUN.window)


def orders_count_kpis(spark, tables_dir):
    return _kpis_of(spark, tables_dir, metric_by_name("orders_count"), RUN.window)


def email_sends_kpis(spark, tables_dir):
    return _kpis_of(spark, tables_dir, metric_by_name("email_sends"), RUN.window)


def email_opens_kpis(spark, tables_dir):
    return _kpis_of(spark, tables_dir, metric_by_name("email_opens"), RUN.window)


def email_clicks_kpis(spark, tables_dir):
    return _kpis_of(spark, tables_dir, metric_by_name("email_clicks"), RUN.window)


def items_purchased_kpis(spark, tables_dir):
    return _kpis_of(spark, tables_dir, metric_by_name("items_purchased"), RUN.window)


def all_time_orders_kpis(spark, tables_dir):
    return _kpis_of(spark, tables_dir, metric_by_name("orders_count"), TimeWindow.none())


def _wide(spark: SparkSession, tables_dir: str, approx_rsd: float | None = None) -> DataFrame:
    tables, members = _members(spark, tables_dir)
    per_profile = met.profile_metrics(tables, RUN.metrics, RUN.window, RUN.as_of)
    return met.segment_metrics(members.sets, per_profile, RUN.metrics, members.segments, len(members.rules), approx_rsd=approx_rsd)


def multi_metric_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine shipped metrics in one job, each behaviour table read once."""
    return met.metric_long(_wide(spark, tables_dir), RUN.metrics)


def weekly_activity_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nine shipped metrics per segment and week of the events."""
    tables, members = _members(spark, tables_dir)
    per_profile = met.profile_metrics(tables, RUN.metrics, RUN.window, RUN.as_of, weekly=True)
    wide = met.segment_metrics(members.sets, per_profile, RUN.metrics, members.segments, len(members.rules))
    return met.metric_long(wide, RUN.metrics).drop("segment_name").select("ps_name", "segment_id", "metric", met.WEEK, "uniques", "total", "average")


def campaign_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reach, opens, clicks and credited orders of each email campaign per segment."""
    tables, members = _members(spark, tables_dir)
    email, orders = (tables[name].where(met.window_test(tables[name], "time", RUN.window, RUN.as_of)) for name in ("email_activity", "transactions"))
    return campaigns.campaign_kpis(members.sets, members.segments, len(members.rules), email, orders)


def ab_spend_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the two A/B segments differ in spend per member."""
    tables, members = _members(spark, tables_dir)
    spend = met.profile_metric(tables["transactions"], metric_by_name("spend"), RUN.window, RUN.as_of)
    return audiences.ab_test(members.membership, spend, "spend", *AB_SEGMENTS)


def traffic_source_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue in the look-back window by the traffic source that led to them; earlier page views count too."""
    tables, members = _members(spark, tables_dir)
    start, end = RUN.window.bounds(RUN.as_of)
    within = lambda name, since: tables[name].where(met.window_test(tables[name], "time", TimeWindow.seconds(since, end)))
    views, orders = within("page_views", start - order_reports.CREDIT_SECONDS), within("transactions", start)
    return order_reports.traffic_source_revenue(members.sets, members.segments, len(members.rules), views, orders)


def repeat_buyer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How loyal each segment's buyers are, over all orders before the day of the run."""
    tables, members = _members(spark, tables_dir)
    orders = tables["transactions"].where(met.window_test(tables["transactions"], "time", TimeWindow.seconds(None, epoch_seconds(RUN.event_date))))
    return order_reports.repeat_buyer_cohorts(members.sets, members.segments, len(members.rules), orders)


def segment_traits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What sets each segment's members apart from all profiles of their parent."""
    tables, members = _members(spark, tables_dir)
    return audiences.segment_traits(members.sets, members.segments, tables["profiles"], TRAITS)


def rolling_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members active in 28 days, day by day, from stored daily summaries that answer any other span too."""
    tables, members = _members(spark, tables_dir)
    summaries = _keep(active_members.daily_summaries(members.sets, members.segments, len(members.rules), tables, RUN.metrics), tables_dir, "daily_active_members")
    return active_members.rolling_active_members(summaries, *ACTIVE_DAYS, days=28)


def approx_multi_metric_uniques(spark: SparkSession, tables_dir: str) -> DataFrame:
    long = met.metric_long(_wide(spark, tables_dir, SKETCH_RSD), RUN.metrics, uniques_type="double")
    return long.select("ps_name", "segment_id", "metric", F.col("uniques").alias("uniques_estimate"))


def approx_segment_uniques(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, members = _members(spark, tables_dir)
    m = metric_by_name("pageviews")
    per_profile = met.profile_metrics(tables, [m], RUN.window, RUN.as_of)
    wide = met.segment_metrics(members.sets, per_profile, [m], members.segments, len(members.rules), approx_rsd=SKETCH_RSD)
    return wide.where(F.col("pageviews_uniques").isNotNull()).select(
        "ps_name", "segment_id", F.col("pageviews_uniques").cast("double").alias("uniques_estimate")
    )


def widen_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, members = _members(spark, tables_dir)
    return wide_kpis(tables, members, RUN)


def stamp_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.stamp_snapshot(widen_metrics(spark, tables_dir), RUN.as_of)


def _flagged(spark: SparkSession, tables_dir: str, flag) -> DataFrame:
    stamped = hist.stamp_snapshot(segment_dimension(spark, tables_dir), RUN.as_of)
    prior = hist.runs_before(_history(spark, tables_dir), RUN.event_date)
    flagged = flag(stamped, hist.latest_snapshot(prior))
    return flagged.select("ps_name", "segment_id", "segment_query", "query_change")


def flag_rule_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flagged(spark, tables_dir, hist.flag_rule_change)


def flag_unseen_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _flagged(spark, tables_dir, hist.flag_unseen_rule)


def profile_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per buyer over all transactions, unrounded."""
    return met.profile_metric(read_table(spark, tables_dir, "transactions"), metric_by_name("spend"))


def _spend_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables, members = _members(spark, tables_dir)
    per_profile = met.profile_metric(tables["transactions"], metric_by_name("spend"))
    return met.join_member_metric(members.sets, members.segments, len(members.rules), per_profile, "spend")


def join_member_metric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _spend_members(spark, tables_dir)


def segment_uniques(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.segment_uniques(_spend_members(spark, tables_dir), "spend")


def segment_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.segment_total(_spend_members(spark, tables_dir), "spend")


def segment_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.segment_average(_spend_members(spark, tables_dir), "spend")


def scan_behavior(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the ad-click metric reads of the page views: key, time and URL."""
    return scan_source(spark, tables_dir, metric_by_name("ad_clicks"))


def run_configured_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest order, app orders and bounced mails per segment, as the configuration file beside this module asks.

    The file's database ml_dev stands for the folder of tables.
    """
    with resources.as_file(resources.files("audiencekpi.plans") / "order_and_bounce_metrics.yml") as config:
        return configured.run_configured_metrics(spark, tables_dir, str(config), lasting_folder(spark, tables_dir, "configured_metrics"), {"ml_dev": tables_dir}, RUN.as_of)


def filter_metric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.filter_metric_rows(read_table(spark, tables_dir, "page_views"), metric_by_name("ad_clicks"))


def filter_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.filter_lookback(read_table(spark, tables_dir, "transactions"), "time", "-20M", RUN.as_of)


def filter_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.filter_time_range(read_table(spark, tables_dir, "email_activity"), "time", "2026-01-01", "2026-07-01")


def metric_input_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = load_tables(spark, tables_dir)
    return met.metric_input_counts(tables, SHIPPED_METRICS, RUN.window, RUN.as_of)


def quarantine_order_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions whose order value is not a number, written apart from the clean rows in one pass."""
    tagged = read_table(spark, tables_dir, "transactions").withColumn("reason", met.value_problem(F.col("order_value")))
    parts = tagged.withColumn("quarantined", F.col("reason").isNotNull())
    return replace_table(parts, lasting_folder(spark, tables_dir, "order_values"), ["quarantined"]).where("quarantined").drop("quarantined")


def late_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return met.late_page_views(read_table(spark, tables_dir, "page_views"))


# ---- history and reports ------------------------------------------------------------


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.latest_snapshot(_history(spark, tables_dir))


def detect_rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.detect_rule_changes(_history(spark, tables_dir))


def rule_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.rule_change_log(_history(spark, tables_dir))


def rule_edit_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each rule edit added and dropped, with the two groups' spend in the look-back window."""
    tables, spend = load_tables(spark, tables_dir), metric_by_name("spend")
    per_profile = met.profile_metrics(tables, [spend], RUN.window, RUN.as_of)
    return rule_impact.rule_edit_impact(spark, rule_change_log(spark, tables_dir), union_parents(spark, tables_dir), tables["profiles"], tables, per_profile, spend)


def dedupe_history_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.dedupe_history_reruns(_history(spark, tables_dir))


def latest_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.latest_by_segment(_history(spark, tables_dir))


def population_growth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.population_growth_daily(_history(spark, tables_dir))


def population_growth_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.population_growth_weekly(_history(spark, tables_dir))


def population_growth_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-to-month segment population from each month's last snapshot."""
    return rep.population_growth(_history(spark, tables_dir), "month")


def kpi_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly page-view, spend and email-open KPIs per segment from each month's last snapshot."""
    return rep.kpi_trend(_history(spark, tables_dir), "month")


def kpi_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.kpi_trend_daily(_history(spark, tables_dir))


def kpi_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.kpi_trend_weekly(_history(spark, tables_dir))


def slice_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.slice_history(_history(spark, tables_dir), **SLICE)


def compare_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.compare_segments(_history(spark, tables_dir), *AB_SEGMENTS, metric="spend", generation=0)


def totals_vs_uniques(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rep.totals_vs_uniques(_history(spark, tables_dir), [m.name for m in RUN.metrics])


def conform_export_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history cast for BI use, ``event_date`` as a date, written over the export table."""
    conformed = sinks.conform_export(_history(spark, tables_dir), {"date": ["event_date"]})
    return _keep(conformed, tables_dir, "export_history")


def publish_bi_model_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the conformed history and catalog as the tables of a dashboard data model.

    Returns one row per published table: name, path, row count and column count.
    """
    published = {
        "kpi_history": sinks.conform_export(_history(spark, tables_dir), {"date": ["event_date"]}),
        "segment_catalog": sinks.conform_export(_catalog(spark, tables_dir)),
    }
    rows = []
    for name, df in published.items():
        stored = _keep(df, tables_dir, f"bi_model/{name}")
        rows.append((name, current_path(spark, lasting_folder(spark, tables_dir, f"bi_model/{name}")), stored.count(), len(stored.columns)))
    return spark.createDataFrame(rows, "table_name string, path string, row_count bigint, column_count int")


def join_export_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported history joined to the exported catalog on ``(ps_name, segment_id)``,
    adding each segment's parent id, root folder, folder id and real-time flag."""
    history = sinks.conform_export(_history(spark, tables_dir), {"date": ["event_date"]})
    catalog = sinks.conform_export(_catalog(spark, tables_dir)).select(
        "ps_name", "segment_id", "ps_id", "root_folder", "folder_id", "realtime"
    )
    tables = {"kpi_history": history, "segment_catalog": catalog}
    return sinks.join_relations(tables, "kpi_history", [sinks.Relation("kpi_history", "segment_catalog", ("ps_name", "segment_id"))])


def check_model_relations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, unmatched and repeated keys in the relations of the dashboard's data model."""
    tables = load_tables(spark, tables_dir) | {
        "kpi_history": _history(spark, tables_dir), "build_segment_catalog": _catalog(spark, tables_dir), "flatten_parents_v4": flatten_parents_v4(spark, tables_dir)}
    return sinks.check_relations(tables, MODEL_RELATIONS)


# ---- streaming ----------------------------------------------------------------------


def streaming_pageview_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-view KPIs per segment kept by a stream over the page-view table; no window, so
    late and back-filled rows count. Returns the per-segment table after the stream has
    taken every file available."""
    from audiencekpi.streaming.segment_kpis import file_stream, start_segment_kpi_stream

    from audiencekpi.plans.daily import RunFolders

    folder = work_folder(spark, "pageview_stream")
    members = build_members(spark, load_tables(spark, tables_dir), RUN, RunFolders(f"{folder}/members"))
    schema = read_table(spark, tables_dir, "page_views").schema
    table = f"{tables_dir.rstrip('/')}/page_views.parquet"
    if sinks.is_directory(spark, table):  # a table kept as a folder of part files
        stream = file_stream(spark, table, schema, max_bytes_per_trigger=STREAM_BATCH_BYTES)
    else:  # a table kept as one file in the folder of tables
        stream = file_stream(spark, tables_dir, schema, file_glob="page_views.parquet", max_bytes_per_trigger=STREAM_BATCH_BYTES)
    query = start_segment_kpi_stream(
        spark, stream, members.sets, members.segments, len(members.rules),
        metric_by_name("pageviews"), f"{folder}/state", f"{folder}/segment_kpis",
    )
    query.awaitTermination()
    return read_current(spark, f"{folder}/segment_kpis")
