"""Catalog build on hand-made documents: twins, bad documents, folder depth, V4 preference."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from audiencekpi.operators import catalog as cat
from audiencekpi.plans.catalog_build import build_catalog, catalog_parts
from audiencekpi.sources import catalog_documents as cd
from audiencekpi.specs import SegmentFilters

T0 = datetime(2027, 1, 1, 6, 0)
GOLD = {"predicate": "tier = 'gold'"}


def _docs(spark, extra=()):
    rows = [
        ("v4_parents", None, json.dumps([
            {"id": "1", "name": "ML_Shop", "population": 10, "rootFolderId": "100"},
            {"id": "2", "name": "Test Empty", "population": None, "rootFolderId": "200"},
            {"id": "3", "name": "Retail", "population": 5, "rootFolderId": "300"},
        ])),
        ("v5_parents", None, json.dumps({"data": [{"id": "1"}, {"id": "99"}], "meta": {}})),
        ("v4_folders", "1", json.dumps([{"id": "101", "name": "RFM"}])),
        ("v4_folders", "3", json.dumps([{"id": "301", "name": "RFM"}])),
        ("v4_folders", "2", json.dumps({"error": "x"})),
        ("v4_segments", "1", json.dumps([
            {"id": "11", "name": "Gold", "segmentFolderId": "101", "population": 3, "realtime": True, "rule": GOLD},
            {"id": "12", "name": "No Rule", "segmentFolderId": "101", "population": 2, "realtime": None, "rule": None},
        ])),
        ("v4_segments", "3", json.dumps([
            {"id": "31", "name": "Other", "segmentFolderId": "301", "population": 3, "realtime": False, "rule": GOLD},
        ])),
        ("v5_entities", "100", json.dumps({"data": [
            {"id": "101", "type": "folder-segment", "attributes": {"name": "RFM"},
             "relationships": {"parentFolder": {"data": {"id": "100"}}}},
            {"id": "11", "type": "segment-batch", "attributes": {"name": "Gold", "population": 4, "rule": GOLD},
             "relationships": {"parentFolder": {"data": {"id": "101"}}}},
            {"id": "13", "type": "segment-realtime", "attributes": {"name": "Live", "population": None, "rule": GOLD},
             "relationships": {"parentFolder": {"data": {"id": "101"}}}},
        ]})),
    ] + list(extra)
    return spark.createDataFrame([(k, s, p, T0) for k, s, p in rows], "kind string, scope_id string, payload string, fetched_at timestamp")


def test_catalog_rows(spark):
    rows = build_catalog(_docs(spark)).collect()
    got = {(r.ps_id, r.v5_flag, r.segment_id): (r.ps_name, r.segment_population, r.realtime) for r in rows}
    assert got == {
        ("1", 0, "11"): ("ML_Shop", 3, 1),
        ("1", 0, "12"): ("ML_Shop", 2, 0),
        ("1", 0, "13"): ("ML_Shop", 0, 1),
        ("3", 0, "31"): ("Retail", 3, 0),
        # the twin sees the V4 record of segment 11 (population 3), not the V5 one (4)
        ("100", 1, "11"): ("ML_Shop Root", 3, 1),
        ("100", 1, "12"): ("ML_Shop Root", 2, 0),
        ("100", 1, "13"): ("ML_Shop Root", 0, 1),
    }


def test_selection_keeps_segment_once_per_generation(spark):
    selected = cat.select_segments(build_catalog(_docs(spark)), SegmentFilters(parent_pattern="ml_", folder_pattern="rfm"))
    rows = sorted((r.ps_id, r.v5_flag, r.segment_id) for r in selected.collect())
    # 12 has no rule, 13 has no population; the twin's parent id is restored
    assert rows == [("1", 0, "11"), ("1", 1, "11")]


def test_bad_documents_are_quarantined_and_skipped(spark):
    extra = [
        ("v4_folders", "3", "<html>502</html>"),  # made-up error page
        ("v4_segments", "2", json.dumps({"data": []})),
        ("v4_segments", "2", json.dumps({"data": []})),
        ("v4_folders", "9", "[]"),
    ]
    docs = _docs(spark).where("NOT (kind = 'v4_folders' AND scope_id = '3')").unionByName(_docs(spark, extra).where(
        "scope_id IN ('9') OR (kind = 'v4_segments' AND scope_id = '2') OR (kind = 'v4_folders' AND scope_id = '3' AND payload LIKE '<%')"
    ))
    reasons = {(r.kind, r.scope_id): r.reason for r in cd.quarantined_documents(docs).collect()}
    assert reasons == {("v4_folders", "2"): "error", ("v4_folders", "3"): "not_json", ("v4_segments", "2"): "wrong_shape"}
    assert cd.flatten_folders_v4(docs).where(F.col("ps_id") == "3").count() == 0


def _chain_doc(depth):
    data = []
    parent = "R"
    for i in range(1, depth + 1):
        data.append({"id": f"f{i}", "type": "folder-segment", "attributes": {"name": f"L{i}"},
                     "relationships": {"parentFolder": {"data": {"id": parent}}}})
        parent = f"f{i}"
    data.append({"id": "orphan", "type": "folder-segment", "attributes": {"name": None},
                 "relationships": {"parentFolder": {"data": {"id": "nowhere"}}}})
    data.append({"id": "x1", "type": "folder-segment", "attributes": {"name": "loop"},
                 "relationships": {"parentFolder": {"data": {"id": "x2"}}}})
    data.append({"id": "x2", "type": "folder-segment", "attributes": {"name": "loop"},
                 "relationships": {"parentFolder": {"data": {"id": "x1"}}}})
    data.append({"id": "f1", "type": "folder-segment", "attributes": {"name": "second listing"},
                 "relationships": {"parentFolder": {"data": {"id": "nowhere"}}}})
    return json.dumps({"data": data})


def test_folder_walk_depth_loops_and_unknown_parents(spark):
    docs = spark.createDataFrame([("v5_entities", "R", _chain_doc(12), T0)], "kind string, scope_id string, payload string, fetched_at timestamp")
    walk = {r.entity_id: r.depth for r in cd.folder_descendants(cd.v5_entities(docs)).collect()}
    assert walk == {f"f{i}": i for i in range(1, 11)}
    paths = {r.folder_id: r.path for r in cd.folder_paths(docs).collect()}
    assert paths["f3"] == "L1 / L2 / L3"
    assert len(paths) == 10


def test_parent_list_unusable_gives_v4_parents_only(spark):
    docs = _docs(spark).where("kind <> 'v5_parents'").unionByName(
        spark.createDataFrame([("v5_parents", None, "not json", T0)], "kind string, scope_id string, payload string, fetched_at timestamp"))
    parts = catalog_parts(docs)
    assert parts.twins.count() == 0
    assert sorted(r.ps_id for r in parts.parents.collect()) == ["1", "2", "3"]
    assert {r.ps_id: r.ps_population for r in parts.parents_v4.collect()}["2"] == 0


def test_rule_json_text_is_exact(spark):
    rows = {r.segment_id: r.rule for r in cd.flatten_segments_v4(_docs(spark, [
        ("v4_segments", "5", json.dumps([{"id": "51", "rule": "None"}, {"id": "52", "rule": {}}, {"id": "53"}]))
    ])).collect()}
    assert rows["51"] == '"None"' and rows["52"] == "{}" and rows["53"] is None
    assert json.loads(rows["11"]) == GOLD
