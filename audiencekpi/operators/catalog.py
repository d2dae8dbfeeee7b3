"""Catalog operators: parents and their V5 twins, folder and segment joins, selection.

The catalog is small (it grows with the number of audiences, not with behaviour data),
but every step is still a plain DataFrame plan so it runs where the data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencekpi.functions.text import name_matches
from audiencekpi.specs import SegmentFilters

PARENT_COLUMNS = ["ps_id", "ps_name", "ps_population", "root_folder", "v5_flag"]
CATALOG_COLUMNS = PARENT_COLUMNS + [
    "folder_id",
    "folder_name",
    "segment_id",
    "segment_name",
    "segment_population",
    "realtime",
    "rule",
]
SELECTED_COLUMNS = [
    "ps_id",
    "ps_name",
    "ps_population",
    "v5_flag",
    "folder_name",
    "segment_id",
    "segment_name",
    "segment_population",
    "rule",
]
DEDUPE_KEY = ["root_folder", "folder_id", "folder_name", "segment_id", "segment_name"]
# Which generation's record a catalog segment row came from (0: V4 record, 1: V5 entity).
SEGMENT_GENERATION = "segment_generation"


def match_v5_parents(parents_v4: DataFrame, v5_ids: DataFrame) -> DataFrame:
    """V4 parents that are also listed in the V5 parent list."""
    return parents_v4.join(v5_ids.select("ps_id"), "ps_id", "left_semi")


def rekey_v5_parents(matched: DataFrame) -> DataFrame:
    """The V5 twin of each matched parent: ids swapped at once, ``' Root'`` appended, ``v5_flag=1``."""
    return matched.select(
        F.col("root_folder").alias("ps_id"),
        F.concat(F.col("ps_name"), F.lit(" Root")).alias("ps_name"),
        F.col("ps_population"),
        F.col("ps_id").alias("root_folder"),
        F.lit(1).cast("int").alias("v5_flag"),
    )


def union_parents(parents_v4: DataFrame, twins: DataFrame) -> DataFrame:
    """V4 parents stacked with their V5 twins (only V4 rows when the V5 list is unusable)."""
    return parents_v4.select(PARENT_COLUMNS).unionByName(twins.select(PARENT_COLUMNS))


def union_generations(v4: DataFrame, v5: DataFrame) -> DataFrame:
    """Rows of both generations stacked, each tagged with its ``v5_flag``."""
    return v4.withColumn("v5_flag", F.lit(0).cast("int")).unionByName(
        v5.withColumn("v5_flag", F.lit(1).cast("int"))
    )


def join_parent_folders(parents: DataFrame, folders: DataFrame) -> DataFrame:
    """Folders attached to parents on ``ps_id``; parents without folders keep one row."""
    f = folders.select("ps_id", "folder_id", "folder_name")
    return parents.select(PARENT_COLUMNS).join(f, "ps_id", "left").select(PARENT_COLUMNS + ["folder_id", "folder_name"])


def join_folder_segments(parent_folders: DataFrame, segments: DataFrame) -> DataFrame:
    """Segments of either generation attached by ``folder_id`` alone (null ids never match).

    ``segments`` carries ``segment_generation`` (0 for a V4 record, 1 for a V5 entity) and
    ``position``; both are kept so a later dedupe can prefer the V4 record.
    """
    seg = segments.select(
        F.col("folder_id").alias("_seg_folder"),
        "segment_id",
        "segment_name",
        "segment_population",
        "realtime",
        "rule",
        SEGMENT_GENERATION,
        "position",
    )
    joined = parent_folders.join(seg, parent_folders["folder_id"] == seg["_seg_folder"], "left")
    return joined.select(CATALOG_COLUMNS + [SEGMENT_GENERATION, "position"])


def flag_realtime(segments: DataFrame) -> DataFrame:
    """``ps_id, segment_id, v5_flag, realtime`` of stacked segment records of both generations
    (``segment_generation`` 0 for V4, 1 for V5), whose ``realtime`` the flatteners already
    turned into 0/1."""
    return segments.select("ps_id", "segment_id", F.col(SEGMENT_GENERATION).cast("int").alias("v5_flag"), "realtime")


def clean_catalog(catalog: DataFrame) -> DataFrame:
    """Rows with a segment only; null segment population and realtime become 0."""
    return (
        catalog.where(F.col("segment_id").isNotNull())
        .withColumn("segment_population", F.coalesce(F.col("segment_population"), F.lit(0)).cast("bigint"))
        .withColumn("realtime", F.coalesce(F.col("realtime"), F.lit(0)).cast("int"))
    )


def dedupe_catalog(catalog: DataFrame) -> DataFrame:
    """One row per parent root, folder and segment, the V4 segment record winning.

    Nulls in the key are equal to each other (grouping semantics). Between copies of
    one record the first listed wins.
    """
    others = [c for c in CATALOG_COLUMNS if c not in DEDUPE_KEY]
    order = F.struct(
        F.coalesce(F.col(SEGMENT_GENERATION), F.lit(9)),
        F.col("v5_flag"),
        F.col("ps_id"),
        F.coalesce(F.col("position"), F.lit(0)),
    )
    best = F.min_by(F.struct(*others), order)
    return catalog.groupBy(*DEDUPE_KEY).agg(best.alias("_row")).select(
        *[F.col(c) if c in DEDUPE_KEY else F.col(f"_row.{c}").alias(c) for c in CATALOG_COLUMNS]
    )


def resolve_parent_id(catalog: DataFrame) -> DataFrame:
    """The real parent id: ``root_folder`` for V5 twins, ``ps_id`` otherwise (kept as ``catalog_ps_id``)."""
    real = F.when(F.col("v5_flag") == 1, F.col("root_folder")).otherwise(F.col("ps_id"))
    return catalog.withColumn("catalog_ps_id", F.col("ps_id")).withColumn("ps_id", real)


def filter_generation(catalog: DataFrame, generations) -> DataFrame:
    return catalog.where(F.col("v5_flag").isin(*[int(g) for g in generations]))


def filter_names(catalog: DataFrame, parent: str | None, folder: str | None, segment: str | None) -> DataFrame:
    """Three unanchored regexes on the lower-cased parent, folder and segment names, ANDed."""
    return catalog.where(
        name_matches(F.col("ps_name"), parent)
        & name_matches(F.col("folder_name"), folder)
        & name_matches(F.col("segment_name"), segment)
    )


def filter_eligible(catalog: DataFrame, min_rule_length: int = 8) -> DataFrame:
    """Segments with a name, a positive population and a rule text longer than ``min_rule_length``."""
    return catalog.where(
        F.col("segment_name").isNotNull()
        & (F.col("segment_population") > 0)
        & (F.length(F.col("rule")) > F.lit(min_rule_length))
    )


def select_segments(catalog: DataFrame, filters: SegmentFilters = SegmentFilters()) -> DataFrame:
    """Catalog segments to measure, with the real parent id restored (9 columns)."""
    chosen = filter_eligible(
        filter_names(
            filter_generation(catalog, filters.generations),
            filters.parent_pattern,
            filters.folder_pattern,
            filters.segment_pattern,
        ),
        filters.min_rule_length,
    )
    return resolve_parent_id(chosen).select(SELECTED_COLUMNS)


def segments_in_folder(selected: DataFrame, folder_name: str) -> DataFrame:
    """Selected segments of one folder, matched exactly by name."""
    return selected.where(F.col("folder_name") == F.lit(folder_name)).select("ps_id", "v5_flag", "segment_id", "rule")


def catalog_summary(catalog: DataFrame) -> DataFrame:
    """Per generation: distinct parents, folders and segments, and their populations.

    A parent's population repeats on each of its rows, so it is summed once per parent;
    segment populations are summed once per ``(ps_id, segment_id)``.
    """
    counts = catalog.groupBy("v5_flag").agg(
        F.count_distinct("ps_id").alias("parents"),
        F.count_distinct("folder_id").alias("folders"),
        F.count_distinct("segment_id").alias("segments"),
    )
    parents = (
        catalog.groupBy("v5_flag", "ps_id").agg(F.max("ps_population").alias("p"))
        .groupBy("v5_flag").agg(F.sum("p").cast("bigint").alias("parent_population"))
    )
    segments = (
        catalog.groupBy("v5_flag", "ps_id", "segment_id").agg(F.max("segment_population").alias("s"))
        .groupBy("v5_flag").agg(F.sum("s").cast("bigint").alias("segment_population"))
    )
    return counts.join(parents, "v5_flag", "left").join(segments, "v5_flag", "left").select(
        "v5_flag", "parents", "folders", "segments", "parent_population", "segment_population"
    )
