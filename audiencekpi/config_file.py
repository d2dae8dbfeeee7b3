"""The run's configuration file: which segments to measure, over what time, by which metrics.

The file is YAML (or JSON, which is a form of it)::

    project_prefix: segment_analytics
    folder_depth: 10
    filters:
      v5_flag: 1, 0
      ps_to_include: 'ml_|test'
      folders_to_include: 'rfm|nba'
      segments_to_include:
      apply_time_filter: 'yes'
      time_filter_type: TD_INTERVAL
      time_interval_start_date: now
      lookback_period: -20M
    aggregate_metrics_tables:
      - metric: spend
        agg: sum
        agg_col_name: order_value
        src_db: shop
        src_table: transactions
        join_key: canonical_id
        unixtime_col: time
        filter: WHERE channel = 'web'

``SegmentFilters``, ``TimeWindow`` and ``Metric`` explain the values; further entries are ignored.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from audiencekpi.specs import Metric, RunConfig, SegmentFilters, TimeWindow


@dataclass(frozen=True)
class RunFile:
    """The configuration of a run and the prefix of the tables it writes."""

    config: RunConfig
    prefix: str = ""


def _generations(value: object) -> tuple[int, ...]:
    """``1, 0`` is read as text, a single generation as a number, and a list as it is."""
    items = value if isinstance(value, list) else str(value).split(",")
    return tuple(int(str(item).strip()) for item in items)


def parse_run(settings: Mapping) -> RunFile:
    """Check the file's settings and turn them into a run configuration; a blank pattern matches every name."""
    filters = settings.get("filters") or {}
    default = SegmentFilters()
    pattern = lambda name: str(filters.get(name) or "")
    entries = settings.get("aggregate_metrics_tables") or []
    for entry in entries:
        if missing := [k for k in ("metric", "src_table") if not entry.get(k)]:
            raise ValueError(f"a metric needs {' and '.join(missing)}: {dict(entry)}")
    metrics = tuple(Metric.from_dict(entry) for entry in entries)
    names = [m.name for m in metrics]
    if not metrics or len(set(names)) < len(names):
        raise ValueError(f"aggregate_metrics_tables must list metrics with different names, not {names}")
    config = RunConfig(
        metrics=metrics, window=TimeWindow.from_config(filters), folder_depth=int(settings.get("folder_depth") or RunConfig.folder_depth),
        filters=SegmentFilters(_generations(filters["v5_flag"]) if filters.get("v5_flag") is not None else default.generations,
                               pattern("ps_to_include"), pattern("folders_to_include"), pattern("segments_to_include")))
    return RunFile(config, str(settings.get("project_prefix") or ""))


def read_run_file(path: str) -> RunFile:
    """Read a configuration file on the machine that starts the run."""
    import yaml

    with open(path, encoding="utf-8") as file:
        return parse_run(yaml.safe_load(file) or {})
