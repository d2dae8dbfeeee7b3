"""A brute-force model of the catalog build, membership and KPIs for checking the Spark jobs.

Plain Python over the landed JSON documents, DuckDB for rules and aggregates. It follows
the written definitions step by step, with no attempt at efficiency.
"""

from __future__ import annotations

import json
import re


V4 = ("v4_parents", "v4_folders", "v4_segments")
V5 = ("v5_parents", "v5_entities")


def usable_docs(con, folder):
    rows = con.sql(
        f"SELECT kind, scope_id, payload, fetched_at FROM read_parquet('{folder}/catalog_documents.parquet')"
    ).fetchall()
    latest = {}
    for kind, scope, payload, fetched in rows:
        k = (kind, scope)
        if k not in latest or fetched > latest[k][1]:
            latest[k] = (payload, fetched)
    usable, problems = {}, {}
    for (kind, scope), (payload, fetched) in latest.items():
        try:
            doc = json.loads(payload)
        except (TypeError, ValueError):
            problems[(kind, scope)] = "not_json"
            continue
        if isinstance(doc, dict) and "error" in doc:
            problems[(kind, scope)] = "error"
            continue
        ok = isinstance(doc, list) if kind in V4 else isinstance(doc, dict) and isinstance(doc.get("data"), list)
        if not ok:
            problems[(kind, scope)] = "wrong_shape"
            continue
        usable[(kind, scope)] = doc
    return usable, problems


def _rule_text(rule):
    return None if rule is None else json.dumps(rule)


def walk(entities, root, max_depth=10):
    """entities: id -> entity (first listing). Returns id -> (depth, names)."""
    out = {}
    for eid, e in entities.items():
        if eid == root:
            continue
        depth, cur, names = None, ((e.get("relationships") or {}).get("parentFolder") or {}).get("data") or {}, [(e.get("attributes") or {}).get("name") or ""]
        cur = cur.get("id")
        for step in range(1, max_depth + 1):
            if cur == root:
                depth = step
                break
            if cur is None or cur not in entities:
                break
            parent = entities[cur]
            names.insert(0, (parent.get("attributes") or {}).get("name") or "")
            cur = (((parent.get("relationships") or {}).get("parentFolder") or {}).get("data") or {}).get("id")
        if depth is not None:
            out[eid] = (depth, names)
    return out


def build_catalog(con, folder, max_depth=10):
    usable, _ = usable_docs(con, folder)
    parents = []
    for e in usable.get(("v4_parents", None), []):
        parents.append(dict(ps_id=e.get("id"), ps_name=e.get("name"), ps_population=e.get("population") or 0,
                            root_folder=e.get("rootFolderId"), v5_flag=0))
    v5_ids = {e.get("id") for e in (usable.get(("v5_parents", None)) or {}).get("data", [])}
    twins = [dict(ps_id=p["root_folder"], ps_name=p["ps_name"] + " Root", ps_population=p["ps_population"],
                  root_folder=p["ps_id"], v5_flag=1) for p in parents if p["ps_id"] in v5_ids]
    all_parents = parents + twins
    folders, segments = [], []
    for (kind, scope), doc in usable.items():
        if kind == "v4_folders":
            folders += [dict(ps_id=scope, folder_id=e.get("id"), folder_name=e.get("name")) for e in doc]
        if kind == "v4_segments":
            for pos, e in enumerate(doc):
                segments.append(dict(folder_id=e.get("segmentFolderId"), segment_id=e.get("id"), segment_name=e.get("name"),
                                     segment_population=e.get("population"), realtime=1 if e.get("realtime") is True else 0,
                                     rule=_rule_text(e.get("rule")) if "rule" in e else None, gen=0, pos=pos))
        if kind == "v5_entities":
            ents = {}
            for pos, e in enumerate(doc["data"]):
                if e.get("id") is not None and e["id"] not in ents:
                    ents[e["id"]] = dict(e, _pos=pos)
            reach = walk(ents, scope, max_depth)
            for eid, (depth, names) in reach.items():
                e = ents[eid]
                attrs = e.get("attributes") or {}
                folders.append(dict(ps_id=scope, folder_id=eid, folder_name=attrs.get("name")))
                etype = e.get("type") or ""
                if etype.startswith("segment-"):
                    parent = (((e.get("relationships") or {}).get("parentFolder") or {}).get("data") or {}).get("id")
                    segments.append(dict(folder_id=parent, segment_id=eid, segment_name=attrs.get("name"),
                                         segment_population=attrs.get("population"),
                                         realtime=1 if etype.startswith("segment-re") else 0,
                                         rule=_rule_text(attrs.get("rule")) if "rule" in attrs else None, gen=1, pos=e["_pos"]))
    rows = []
    for p in all_parents:
        fs = [f for f in folders if f["ps_id"] == p["ps_id"]] or [dict(folder_id=None, folder_name=None)]
        for f in fs:
            ss = [s for s in segments if f["folder_id"] is not None and s["folder_id"] == f["folder_id"]]
            for s in ss:
                rows.append(dict(p, folder_id=f["folder_id"], folder_name=f["folder_name"], segment_id=s["segment_id"],
                                 segment_name=s["segment_name"], segment_population=s["segment_population"] or 0,
                                 realtime=s["realtime"] or 0, rule=s["rule"], _gen=s["gen"]))
    rows = [r for r in rows if r["segment_id"] is not None]
    best = {}
    for r in rows:
        k = (r["root_folder"], r["folder_id"], r["folder_name"], r["segment_id"], r["segment_name"])
        if k not in best or r["_gen"] < best[k]["_gen"]:
            best[k] = r
    return list(best.values())


def select_segments(catalog, parent="ml_|test", folder="rfm|nba|next|test", segment=""):
    def match(name, pattern):
        if name is None:
            return False
        return True if not pattern else re.search(pattern, name.lower()) is not None

    out = []
    for r in catalog:
        if r["v5_flag"] not in (1, 0):
            continue
        if not (match(r["ps_name"], parent) and match(r["folder_name"], folder) and match(r["segment_name"], segment)):
            continue
        if r["segment_name"] is None or not (r["segment_population"] > 0) or r["rule"] is None or len(r["rule"]) <= 8:
            continue
        out.append(dict(r, ps_id=r["root_folder"] if r["v5_flag"] == 1 else r["ps_id"]))
    return out


def membership(con, folder, selected):
    for t in ("profiles", "transactions", "email_activity", "page_views"):
        con.sql(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = []
    for s in selected:
        rule = json.loads(s["rule"])
        if not isinstance(rule, dict):
            continue
        if isinstance(rule.get("predicate"), str) and rule["predicate"].strip():
            sql = f"SELECT canonical_id FROM profiles WHERE parent_id = $p AND ({rule['predicate']})"
        elif isinstance(rule.get("query"), str) and rule["query"].strip():
            sql = (f"SELECT canonical_id FROM profiles WHERE parent_id = $p AND canonical_id IN "
                   f"(SELECT canonical_id FROM ({rule['query']}))")
        else:
            continue
        for (cid,) in con.execute(sql, {"p": s["ps_id"]}).fetchall():
            rows.append((s["ps_name"], s["segment_id"], s["segment_name"], cid))
    return sorted(set(rows))


NUMBER = r"^\s*-?[0-9]+(\.[0-9]+)?\s*$"


def kpis(con, folder, members, source, value, agg, where, lo, hi):
    """Per segment: uniques, total, average of one metric, as three rounded numbers."""
    con.execute("CREATE OR REPLACE TEMP TABLE members(ps_name VARCHAR, segment_id VARCHAR, segment_name VARCHAR, canonical_id VARCHAR)")
    if members:
        con.executemany("INSERT INTO members VALUES (?, ?, ?, ?)", members)
    val = value if value in ("1", "time", "item_count") else f"CASE WHEN regexp_matches({value}, '{NUMBER}') THEN CAST(trim({value}) AS DOUBLE) END"
    win = "" if lo is None else f" AND time >= {lo} AND time < {hi}"
    flt = f" AND ({where})" if where else ""
    sql = f"""
    WITH v AS (
      SELECT canonical_id, {agg}(CAST({val} AS DOUBLE)) AS v FROM read_parquet('{folder}/{source}.parquet')
      WHERE canonical_id IS NOT NULL {win} {flt} GROUP BY canonical_id)
    SELECT m.ps_name, m.segment_id, count(*) AS u, sum(v.v) AS t, avg(v.v) AS a
    FROM members m JOIN v USING (canonical_id) GROUP BY 1, 2
    """
    return {(r[0], r[1]): (r[2], r[3], r[4]) for r in con.sql(sql).fetchall()}
