"""Plain-Python brute-force versions of the jobs, row by row, for the tests.

They follow the documented rules literally (sequential application, explicit
sorting, recursive traversal) so that the Spark jobs can be compared with an
independent, obviously-correct version on small inputs.
"""

from __future__ import annotations

import json
from collections import defaultdict

DOCS = ("manifest", "run_results", "semantic_manifest")
ARCHIVE = ("invocation_id", "generated_at", "manifest", "run_results", "semantic_manifest",
           "user_id", "project_name", "db_name", "schema_name", "target_name")
FILES = {"manifest.json": "manifest", "run_results.json": "run_results",
         "semantic_manifest.json": "semantic_manifest"}


def parse(text):
    """The parsed document, or a sentinel when it is NULL or not valid JSON."""
    if text is None:
        return INVALID

    def bad(name):
        raise ValueError(name)
    try:
        return json.loads(text, parse_constant=bad)
    except ValueError:
        return INVALID


INVALID = object()


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def order_key(row, fields):
    return tuple((row[f] is not None, row[f] or "") for f in fields)


RUN_ORDER = ("generated_at", "invocation_id", "manifest", "run_results", "semantic_manifest")


def latest(rows, target):
    cands = [r for r in rows if r["target_name"] == target]
    if not cands:
        return None
    return max(cands, key=lambda r: order_key(r, RUN_ORDER))


def latest_per_target(rows):
    out = []
    for t in {r["target_name"] for r in rows if r["target_name"] is not None}:
        best = latest(rows, t)
        n = sum(1 for r in rows if r["target_name"] == t)
        out.append((t, best["invocation_id"], best["generated_at"], best["manifest"],
                    best["run_results"], best["semantic_manifest"], n))
    return out


def result_entries(run_results):
    d = parse(run_results)
    if not isinstance(d, dict) or not isinstance(d.get("results"), list):
        return []
    out = []
    for e in d["results"]:
        if isinstance(e, dict):
            t = e.get("execution_time")
            out.append((as_text(e.get("unique_id")), as_text(e.get("status")),
                        float(t) if isinstance(t, (int, float)) and not isinstance(t, bool) else None))
    return out


def run_node_results(rows):
    seen = set()
    out = []
    for r in rows:
        k = tuple(r[c] for c in ARCHIVE)
        if k in seen:
            continue
        seen.add(k)
        for uid, status, t in result_entries(r["run_results"]):
            out.append((r["invocation_id"], r["generated_at"], r["target_name"], uid, status, t))
    return out


def failed_nodes(rows):
    run = latest(rows, "prod")
    if run is None:
        return []
    return [(run["invocation_id"], uid, st) for uid, st, _ in result_entries(run["run_results"])
            if st in ("error", "fail")]


def validity_audit(rows):
    out = []
    for r in rows:
        for d in DOCS:
            if r[d] is not None and parse(r[d]) is INVALID:
                out.append((r["invocation_id"], r["generated_at"], r["target_name"], d))
    return out


def metadata_audit(rows):
    out = []
    for r in rows:
        d = parse(r["manifest"])
        if d is INVALID:
            continue
        meta = d.get("metadata") if isinstance(d, dict) else None
        for f in ("invocation_id", "generated_at", "user_id", "project_name"):
            found = as_text(meta.get(f)) if isinstance(meta, dict) else None
            if found != r[f]:
                out.append((r["invocation_id"], f, r[f], found))
    return out


def archive_runs(files, run_targets, profiles):
    """(archived rows, rejected run_dirs) by the archive rules."""
    docs = defaultdict(dict)
    for f in files:
        if f["file_name"] in FILES:
            docs[f["run_dir"]][FILES[f["file_name"]]] = f["content"]
    prof = {p["target_name"]: p for p in profiles}
    archived, rejected = [], []
    for rt in run_targets:
        target = rt["target_name"]
        if target == "local":
            continue
        d = docs.get(rt["run_dir"], {})
        ok = (all(d.get(c) not in (None, "") for c in DOCS)
              and parse(d["manifest"]) is not INVALID and target in prof)
        if not ok:
            rejected.append(rt["run_dir"])
            continue
        m = parse(d["manifest"])
        meta = m.get("metadata") if isinstance(m, dict) else None
        get = (lambda f: as_text(meta.get(f)) if isinstance(meta, dict) else None)
        archived.append((get("invocation_id"), get("generated_at"), d["manifest"], d["run_results"],
                         d["semantic_manifest"], get("user_id"), get("project_name"),
                         prof[target]["db_name"], prof[target]["schema_name"], target))
    return archived, rejected


def manifest_nodes(text):
    d = parse(text)
    if not isinstance(d, dict) or not isinstance(d.get("nodes"), dict):
        return None
    out = {}
    for k, node in d["nodes"].items():
        checksum = None
        parents = []
        if isinstance(node, dict):
            c = node.get("checksum")
            checksum = as_text(c.get("checksum")) if isinstance(c, dict) else None
            dep = node.get("depends_on")
            if isinstance(dep, dict) and isinstance(dep.get("nodes"), list):
                parents = [p for p in dep["nodes"] if isinstance(p, str)]
        out[k] = (checksum, parents)
    return out


def node_states(files, archive_rows):
    prod = latest(archive_rows, "prod")
    prod_nodes = (manifest_nodes(prod["manifest"]) if prod else None) or {}
    out = {}
    for f in files:
        if f["file_name"] != "manifest.json":
            continue
        nodes = manifest_nodes(f["content"])
        if nodes is None:
            continue
        states = {}
        for k, (checksum, _) in nodes.items():
            if k not in prod_nodes:
                states[k] = "new"
            elif prod_nodes[k][0] != checksum:
                states[k] = "modified"
        out[f["run_dir"]] = (nodes, states)
    return out


def modified_nodes(files, archive_rows):
    return [(run, k, s) for run, (_, states) in node_states(files, archive_rows).items()
            for k, s in states.items()]


def rebuild_selection(files, archive_rows):
    failed = {uid for _, uid, _ in failed_nodes(archive_rows)}
    out = []
    for run, (nodes, states) in node_states(files, archive_rows).items():
        reason = dict(states)
        for k in nodes:
            if k not in reason and k in failed:
                reason[k] = "failed"
        children = defaultdict(set)
        for k, (_, parents) in nodes.items():
            for p in parents:
                children[p].add(k)
        stack = list(reason)
        while stack:
            n = stack.pop()
            for c in children.get(n, ()):
                if c not in reason:
                    reason[c] = "downstream"
                    stack.append(c)
        out += [(run, k, r) for k, r in reason.items()]
    return out


MESSAGE_COLUMNS = ("origin_id", "event_id", "message", "created_at", "inserted_at", "updated_at")


def apply_changes(table, changes, load_time):
    """Apply distinct changes one at a time in change_seq order (last wins)."""
    table = {r["event_id"]: dict(r) for r in table}
    distinct = {tuple(sorted(c.items(), key=lambda kv: kv[0])): c for c in changes}.values()
    for c in sorted(distinct, key=lambda c: c["change_seq"]):
        k = c["event_id"]
        if k is None:
            continue
        if k in table:
            row = table[k]
        else:
            row = {col: None for col in MESSAGE_COLUMNS}
            row.update(event_id=k, inserted_at=load_time, updated_at=load_time)
            table[k] = row
        for col in ("origin_id", "message", "created_at"):
            row[col] = c[col]
    return [tuple(r[c] for c in MESSAGE_COLUMNS) for r in table.values()]


def batch_history(table, changes):
    keys = {r["event_id"] for r in table}
    distinct = list({tuple(sorted(c.items(), key=lambda kv: kv[0])): c for c in changes}.values())
    out = []
    for b in sorted({c["batch_id"] for c in distinct}):
        rows = [c for c in distinct if c["batch_id"] == b]
        batch_keys = {c["event_id"] for c in rows if c["event_id"] is not None}
        inserted = batch_keys - keys
        keys |= batch_keys
        out.append((b, len(inserted), len(batch_keys) - len(inserted),
                    sum(1 for c in rows if c["event_id"] is None), len(keys)))
    return out
