"""Landed catalog responses: which are usable, and their flattened rows.

A landed document is ``(kind, scope_id, payload, fetched_at)``. Kinds and payload shapes:

* ``v4_parents``  ``[{id, name, population, rootFolderId}]``, account-wide
* ``v5_parents``  ``{data: [{id}], meta}``, account-wide
* ``v4_folders``  ``[{id, name}]`` for the parent ``scope_id``
* ``v4_segments`` ``[{id, name, segmentFolderId, population, realtime, rule}]`` for the parent ``scope_id``
* ``v5_entities`` ``{data: [{id, type, attributes: {name, population, rule},
  relationships: {parentFolder: {data: {id}}}}]}`` under the root folder ``scope_id``

A document is usable when its payload is JSON of its kind's shape: an array for V4 kinds,
an object holding a ``data`` array for V5 kinds. Error objects, non-JSON bodies (such as an
HTML error page) and other shapes are skipped, and re-deliveries of a document count once.
Every payload is parsed with a declared schema; ``rule`` is read as a VARIANT so that it
comes back as exact JSON text whatever its shape (object, string, ``{}``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencekpi.session import written_once

V4_KINDS = ("v4_parents", "v4_folders", "v4_segments")
V5_KINDS = ("v5_parents", "v5_entities")

V4_PARENTS_SCHEMA = "array<struct<id:string, name:string, population:bigint, rootFolderId:string>>"
V5_PARENTS_SCHEMA = "struct<data:array<struct<id:string>>>"
V4_FOLDERS_SCHEMA = "array<struct<id:string, name:string>>"
V4_SEGMENTS_SCHEMA = (
    "array<struct<id:string, name:string, segmentFolderId:string, population:bigint,"
    " realtime:boolean, rule:variant>>"
)
V5_ENTITIES_SCHEMA = (
    "struct<data:array<struct<id:string, type:string,"
    " attributes:struct<name:string, population:bigint, rule:variant>,"
    " relationships:struct<parentFolder:struct<data:struct<id:string>>>>>>"
)

# Catalog depth the folder walk follows below a V5 root folder.
DEFAULT_FOLDER_DEPTH = 10


def latest_deliveries(docs: DataFrame) -> DataFrame:
    """One document per ``(kind, scope_id)``; re-deliveries collapse to the latest one."""
    latest = F.max_by(F.struct("payload", "fetched_at"), "fetched_at")
    return (
        docs.groupBy("kind", "scope_id")
        .agg(latest.alias("_doc"))
        .select("kind", "scope_id", "_doc.payload", "_doc.fetched_at")
    )


def document_problem(kind: Column, payload: Column) -> Column:
    """Why a document is unusable (``not_json``, ``error``, ``wrong_shape``), or null when usable."""
    # These functions read the text as it is; building a VARIANT would refuse repeated keys and large documents.
    is_json = F.get_json_object(payload, "$").isNotNull() | (F.trim(payload, F.lit(" \t\n\r")) == "null")
    is_array = F.json_array_length(payload).isNotNull()
    has_error = F.coalesce(F.array_contains(F.json_object_keys(payload), F.lit("error")), F.lit(False))
    has_data_array = F.json_array_length(F.get_json_object(payload, "$.data")).isNotNull()
    shape_ok = (
        F.when(kind.isin(*V4_KINDS), is_array)
        .when(kind.isin(*V5_KINDS), has_data_array)
        .otherwise(F.lit(False))
    )
    return (
        F.when(~F.coalesce(is_json, F.lit(False)), F.lit("not_json"))
        .when(has_error, F.lit("error"))
        .when(~shape_ok, F.lit("wrong_shape"))
    )


def classify_documents(docs: DataFrame) -> DataFrame:
    """Latest deliveries with a ``problem`` column (null when usable)."""
    latest = latest_deliveries(docs)
    return latest.withColumn("problem", document_problem(F.col("kind"), F.col("payload")))


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Latest deliveries with their ``problem`` column, classified once for all flatteners
    of one catalog build, which each read this small table (one row per landed document)."""
    return written_once(classify_documents(docs), "catalog-documents")


def usable_documents(docs: DataFrame, kind: str | None = None) -> DataFrame:
    """Usable documents (of one kind); ``docs`` may be raw or already prepared."""
    classified = docs if "problem" in docs.columns else classify_documents(docs)
    test = F.col("problem").isNull()
    if kind is not None:
        test = test & (F.col("kind") == kind)
    return classified.where(test).drop("problem")


def quarantined_documents(docs: DataFrame) -> DataFrame:
    """Documents a catalog build skips, one per ``(kind, scope_id)``, with the reason."""
    known = F.col("kind").isin(*(V4_KINDS + V5_KINDS))
    classified = docs if "problem" in docs.columns else classify_documents(docs)
    return (
        classified
        .where(F.col("problem").isNotNull() & known)
        .select("kind", "scope_id", "fetched_at", F.col("problem").alias("reason"))
    )


def _rule_json(rule: Column) -> Column:
    """A VARIANT rule as JSON text; absent or JSON null stays null."""
    return F.when(rule.isNull() | F.is_variant_null(rule), F.lit(None)).otherwise(F.to_json(rule))


def flatten_parents_v4(docs: DataFrame) -> DataFrame:
    """One row per V4 parent: ``ps_id, ps_name, ps_population (null→0), root_folder, v5_flag=0``."""
    rows = usable_documents(docs, "v4_parents").select(
        F.explode(F.from_json("payload", V4_PARENTS_SCHEMA)).alias("p")
    )
    return rows.select(
        F.col("p.id").alias("ps_id"),
        F.col("p.name").alias("ps_name"),
        F.coalesce(F.col("p.population"), F.lit(0)).cast("bigint").alias("ps_population"),
        F.col("p.rootFolderId").alias("root_folder"),
        F.lit(0).cast("int").alias("v5_flag"),
    )


def realtime_flag_v4(realtime: Column) -> Column:
    """1 when a V4 segment's real-time value is true, else 0 (null and false give 0)."""
    return F.when(realtime, F.lit(1)).otherwise(F.lit(0)).cast("int")


def realtime_flag_v5(entity_type: Column) -> Column:
    """1 when a V5 entity type starts with ``segment-re`` (case-sensitive), else 0."""
    return F.when(entity_type.startswith("segment-re"), F.lit(1)).otherwise(F.lit(0)).cast("int")


def v5_parent_ids(docs: DataFrame) -> DataFrame:
    """Ids in the usable V5 parent list, one column ``ps_id``."""
    rows = usable_documents(docs, "v5_parents").select(
        F.explode(F.from_json("payload", V5_PARENTS_SCHEMA).getField("data")).alias("p")
    )
    return rows.select(F.col("p.id").alias("ps_id")).where(F.col("ps_id").isNotNull()).distinct()


def flatten_folders_v4(docs: DataFrame) -> DataFrame:
    """One row per entry of each usable V4 folder list: ``ps_id, folder_id, folder_name``."""
    rows = usable_documents(docs, "v4_folders").select(
        F.col("scope_id"), F.explode(F.from_json("payload", V4_FOLDERS_SCHEMA)).alias("f")
    )
    return rows.select(
        F.col("scope_id").alias("ps_id"),
        F.col("f.id").alias("folder_id"),
        F.col("f.name").alias("folder_name"),
    )


def flatten_segments_v4(docs: DataFrame) -> DataFrame:
    """One row per V4 segment record.

    ``realtime`` is 1 only when the flag is true; population stays null when absent;
    ``position`` is the record's place in its list.
    """
    rows = usable_documents(docs, "v4_segments").select(
        F.col("scope_id"), F.posexplode(F.from_json("payload", V4_SEGMENTS_SCHEMA)).alias("position", "s")
    )
    return rows.select(
        F.col("scope_id").alias("ps_id"),
        F.col("s.segmentFolderId").alias("folder_id"),
        F.col("s.id").alias("segment_id"),
        F.col("s.name").alias("segment_name"),
        F.col("s.population").alias("segment_population"),
        realtime_flag_v4(F.col("s.realtime")).alias("realtime"),
        _rule_json(F.col("s.rule")).alias("rule"),
        F.col("position"),
    )


def v5_entities(docs: DataFrame) -> DataFrame:
    """Entities of each usable V5 entity list, one per ``(root_folder, entity_id)``.

    ``root_folder`` is the document's scope; an id listed twice in one document keeps
    its first listing.
    """
    rows = usable_documents(docs, "v5_entities").select(
        F.col("scope_id").alias("root_folder"),
        F.posexplode(F.from_json("payload", V5_ENTITIES_SCHEMA).getField("data")).alias("position", "e"),
    )
    flat = rows.select(
        "root_folder",
        F.col("e.id").alias("entity_id"),
        F.col("e.type").alias("entity_type"),
        F.col("e.relationships.parentFolder.data.id").alias("parent_id"),
        F.col("e.attributes.name").alias("name"),
        F.col("e.attributes.population").alias("population"),
        _rule_json(F.col("e.attributes.rule")).alias("rule"),
        "position",
    ).where(F.col("entity_id").isNotNull())
    first = F.min_by(F.struct(*[c for c in flat.columns if c not in ("root_folder", "entity_id")]), "position")
    return (
        flat.groupBy("root_folder", "entity_id")
        .agg(first.alias("_e"))
        .select("root_folder", "entity_id", "_e.*")
    )


def _walk_sql(max_depth: int, broadcast: bool) -> str:
    """One statement that follows the parent chain of every entity ``max_depth`` steps up.

    ``a1`` is the entity's parent, ``a2`` the grandparent and so on (left joins, so a
    chain that reaches an unknown id simply stops). The depth is the first step at which
    the chain reaches the root folder; the names run from depth 1 down to the entity.
    """
    hops = max_depth - 1
    parent = ["e.parent_id"] + [f"a{k}.parent_id" for k in range(1, hops + 1)]
    depth = " ".join(f"WHEN {parent[k]} = e.root_folder THEN {k + 1}" for k in range(max_depth))
    names = []
    for k in range(max_depth):
        chain = [f"coalesce(a{j}.name, '')" for j in range(k, 0, -1)] + ["coalesce(e.name, '')"]
        names.append(f"WHEN {parent[k]} = e.root_folder THEN array({', '.join(chain)})")
    joins = "\n".join(
        f"LEFT JOIN {{entities}} a{k} ON a{k}.root_folder = e.root_folder AND a{k}.entity_id = {parent[k - 1]}"
        for k in range(1, hops + 1)
    )
    hint = f"/*+ BROADCAST({', '.join(f'a{k}' for k in range(1, hops + 1))}) */" if broadcast and hops else ""
    return f"""
    SELECT {hint} e.root_folder, e.entity_id,
           CAST(CASE {depth} END AS INT) AS depth,
           CASE {' '.join(names)} END AS names
    FROM {{entities}} e
    {joins}
    WHERE e.entity_id <> e.root_folder
    """


def _walk_up(entities: DataFrame, max_depth: int) -> DataFrame:
    """Entities whose parent-folder chain reaches their root folder within ``max_depth``
    steps: ``root_folder, entity_id, depth, names``.

    A child of the root has depth 1. Chains that end at an unknown id stop; loops never
    reach the root. The walk is a linear chain of ``max_depth - 1`` joins of the entity
    table with itself. Adaptive execution measures the entity table (one shuffle, reused
    by every step) and turns the joins into broadcast joins when it is small.
    """
    table = entities.select("root_folder", "entity_id", "parent_id", "name")
    walk = entities.sparkSession.sql(_walk_sql(int(max_depth), False), entities=table)
    return walk.where(F.col("depth").isNotNull())


def folder_descendants(entities: DataFrame, max_depth: int = DEFAULT_FOLDER_DEPTH) -> DataFrame:
    """Entities within ``max_depth`` parent-folder steps below their root folder, with the depth.

    A child of the root has depth 1. Entities whose chain ends at an unknown id, or that
    sit in a loop, never reach the root and are left out.
    """
    entities = written_once(entities, "catalog-entities")
    walk = _walk_up(entities, max_depth)
    return walk.join(entities, ["root_folder", "entity_id"], "inner").select(
        "root_folder", "entity_id", "entity_type", "depth", "parent_id", "name", "population", "rule", "position", "names"
    )


def flatten_folders_v5(docs: DataFrame, max_depth: int = DEFAULT_FOLDER_DEPTH, under: DataFrame | None = None) -> DataFrame:
    """Every V5 entity within ``max_depth`` steps of its root, read as a folder whatever its type.

    ``under`` may pass an already computed ``folder_descendants`` result.
    """
    under = folder_descendants(v5_entities(docs), max_depth) if under is None else under
    return under.select(
        F.col("root_folder").alias("ps_id"),
        F.col("entity_id").alias("folder_id"),
        F.col("name").alias("folder_name"),
    )


def flatten_segments_v5(docs: DataFrame, max_depth: int = DEFAULT_FOLDER_DEPTH, under: DataFrame | None = None) -> DataFrame:
    """V5 entities of a ``segment-`` type within ``max_depth`` steps of their root.

    ``realtime`` is 1 when the type starts with ``segment-re`` (case-sensitive).
    """
    under = folder_descendants(v5_entities(docs), max_depth) if under is None else under
    return under.where(F.col("entity_type").startswith("segment-")).select(
        F.col("root_folder").alias("ps_id"),
        F.col("parent_id").alias("folder_id"),
        F.col("entity_id").alias("segment_id"),
        F.col("name").alias("segment_name"),
        F.col("population").alias("segment_population"),
        realtime_flag_v5(F.col("entity_type")).alias("realtime"),
        F.col("rule"),
        F.col("position"),
    )


def folder_paths(docs: DataFrame, max_depth: int = DEFAULT_FOLDER_DEPTH) -> DataFrame:
    """Full ``' / '``-joined path of folder names from depth 1 down to each V5 folder
    (entity type ``folder-segment``); a null name reads as the empty string."""
    under = folder_descendants(v5_entities(docs), max_depth)
    return under.where(F.col("entity_type") == "folder-segment").select(
        "root_folder", F.col("entity_id").alias("folder_id"), "depth", F.array_join("names", " / ").alias("path")
    )
