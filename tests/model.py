"""A brute-force, single-process model of the edit-history rules, used as a test oracle.

It follows the same rules with plain Python (string scanning, sets and loops) and
shares no code with the library.  It is only meant for small tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re
import statistics
from collections import Counter, defaultdict

import regex

UTC = dt.timezone.utc
SINCE = dt.datetime(2024, 6, 19, tzinfo=UTC)
RDF_TYPE = "http://www.w3.org/1999/02/22-rdf-syntax-ns#type"
XSD_STRING_SUFFIX = "^^<http://www.w3.org/2001/XMLSchema#string>"
OWL = "http://www.w3.org/2002/07/owl#"
BASE = "http://models.example.org/"
TITLE = "http://purl.org/dc/elements/1.1/title"
STATE = "http://vocab.example.org/terms/modelstate"
WS = " \t\n\r\x0b\x0c"

_IRI = regex.compile(r'<[^<>"{}|^`\\\x00-\x20]*>')
_BNODE = regex.compile(r"_:[\p{L}\p{N}_](?:[\p{L}\p{N}_.\-]*[\p{L}\p{N}_\-])?")
_LANG = re.compile(r"@[A-Za-z]+(?:-[A-Za-z0-9]+)*")


def naive(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(UTC).replace(tzinfo=None)


# ---------------------------------------------------------------------------------- commit log
def parse_records(records):
    commits, rejects = [], []
    for rec in sorted(set(r for r in records if r is not None)):
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in rec.split("\n")]
        m = re.fullmatch(r"@([0-9a-fA-F]{40})\|(.*)", lines[0], flags=re.S)
        t = None
        if m:
            try:
                t = dt.datetime.fromisoformat(m.group(2))
                if t.tzinfo is None:
                    t = None
            except ValueError:
                t = None
        if not m or t is None:
            rejects.append(rec)
            continue
        changes = []
        for ln in lines[1:]:
            if not ln.startswith(":") or "\t" not in ln:
                continue
            head, path = ln.split("\t", 1)
            f = head[1:].split()
            if len(f) != 5:
                continue
            changes.append(dict(old_oid=f[2], new_oid=f[3], status=f[4], path=path))
        commits.append(dict(sha=m.group(1), commit_time=t, changes=changes))
    return commits, rejects


def change_rows(commits):
    return [dict(sha=c["sha"], commit_time=c["commit_time"], **ch) for c in commits for ch in c["changes"]]


def is_deletion(ch):
    return ch["status"].startswith("D") or re.fullmatch("0+", ch["new_oid"]) is not None


def saves_of(commits):
    out = []
    for c in commits:
        if c["commit_time"] < SINCE:
            continue
        kept = [ch for ch in c["changes"] if ch["path"].startswith("models/") and not is_deletion(ch)]
        if len(kept) > 10:
            continue
        for ch in kept:
            m = re.fullmatch(r"models/([0-9a-f]{16})\.ttl", ch["path"])
            if m:
                out.append(dict(model_id=m.group(1), sha=c["sha"], commit_time=c["commit_time"],
                                blob_oid=ch["new_oid"]))
    return out


# ---------------------------------------------------------------------------------- turtle
def tokenize(text):
    toks, i, n = [], 0, len(text)
    while i < n:
        c = text[i]
        if c in WS:
            i += 1
        elif c == "#":
            while i < n and text[i] not in "\r\n":
                i += 1
        elif c == "<":
            m = _IRI.match(text, i)
            if not m:
                return None
            toks.append(m.group(0))
            i = m.end()
        elif text.startswith("_:", i):
            m = _BNODE.match(text, i)
            if not m:
                return None
            toks.append(m.group(0))
            i = m.end()
        elif c == '"':
            j = i + 1
            while True:
                if j >= n or text[j] in "\r\n":
                    return None
                if text[j] == "\\":
                    if j + 1 >= n or text[j + 1] in "\r\n\x85  ":
                        return None
                    j += 2
                    continue
                if text[j] == '"':
                    break
                j += 1
            j += 1
            if text.startswith("^^", j):
                m = _IRI.match(text, j + 2)
                if not m:
                    return None
                j = m.end()
            elif j < n and text[j] == "@":
                m = _LANG.match(text, j)
                if not m:
                    return None
                j = m.end()
            toks.append(text[i:j])
            i = j
        elif c in ";,.":
            toks.append(c)
            i += 1
        elif c == "a" and i + 1 < n and (text[i + 1] in WS or text[i + 1] in '<"_#'):
            toks.append("a")
            i += 1
        else:
            return None
    return toks


def _term(tok):
    if tok.startswith("<"):
        return tok[1:-1]
    if tok.startswith("_:"):
        return tok[2:]
    if tok.endswith(XSD_STRING_SUFFIX):
        return tok[: -len(XSD_STRING_SUFFIX)]
    return tok


def parse_turtle(data: bytes):
    """List of (subj, subj_is_bnode, pred, obj, obj_is_literal), or None when rejected."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return None
    toks = tokenize(text)
    if toks is None:
        return None
    out, state, subj, pred = [], "S", None, None
    for t in toks:
        kind = "I" if t.startswith("<") else "B" if t.startswith("_:") else "L" if t.startswith('"') else t
        if state == "S":
            if kind not in "IB":
                return None
            subj, state = t, "P"
        elif state in ("P", "P;"):
            if kind in ("I", "a"):
                pred, state = (RDF_TYPE if t == "a" else t[1:-1]), "O"
            elif state == "P;" and kind == ";":
                pass
            elif state == "P;" and kind == ".":
                state = "S"
            else:
                return None
        elif state == "O":
            if kind not in ("I", "B", "L"):
                return None
            out.append((_term(subj), subj.startswith("_:"), pred, _term(t), t.startswith('"')))
            state = "AO"
        elif state == "AO":
            if kind == ",":
                state = "O"
            elif kind == ";":
                state = "P;"
            elif kind == ".":
                state = "S"
            else:
                return None
    return out if state == "S" else None


# ---------------------------------------------------------------------------------- the build
class Model:
    def __init__(self, commit_records, blob_rows, catalog_entries):
        self.commits, self.rejected_records = parse_records(commit_records)
        self.changes = change_rows(self.commits)
        self.saves = saves_of(self.commits)
        self.blobs = {}
        for oid, content in blob_rows:
            if oid is not None:
                self.blobs.setdefault(oid, bytes(content))
        self.available = [s for s in self.saves if s["blob_oid"] in self.blobs]
        self.parsed = {s["blob_oid"]: parse_turtle(self.blobs[s["blob_oid"]]) for s in self.available}
        usable = [s for s in self.available if self.parsed[s["blob_oid"]] is not None]
        usable.sort(key=lambda s: (-s["commit_time"].timestamp(), s["sha"].encode(), s["model_id"].encode()))
        self.versions = [dict(version_id=i, **s) for i, s in enumerate(usable)]
        by_model = defaultdict(list)
        for v in self.versions:
            by_model[v["model_id"]].append(v)
        for vs in by_model.values():
            vs.sort(key=lambda v: (v["commit_time"].timestamp(), v["version_id"]))
            for k, v in enumerate(vs, 1):
                v["ord"] = k
        self.by_model = by_model
        for k, m in enumerate(sorted(by_model, key=lambda x: x.encode()), 1):
            for v in by_model[m]:
                v["model_idx"] = k
        self.catalog = parse_catalog(catalog_entries)
        self._triples()
        self._metrics()

    def _triples(self):
        self.raw = []
        self.triples = []
        self.skolem = {}
        for v in self.versions:
            stmts = self.parsed[v["blob_oid"]]
            keys = defaultdict(lambda: [None, None, None])
            for s, sb, p, o, ol in stmts:
                self.raw.append((v["version_id"], s, sb, p, o, ol))
                if sb:
                    keys[s]
                    for idx, kp in enumerate(("annotatedSource", "annotatedProperty", "annotatedTarget")):
                        if p == OWL + kp and (keys[s][idx] is None or o.encode() > keys[s][idx].encode()):
                            keys[s][idx] = o
            sk = {}
            for b, (a, pr, t) in keys.items():
                text = "|".join(x if x is not None else "" for x in (a, pr, t))
                sk[b] = "urn:skolem:axiom:" + hashlib.md5(text.encode()).hexdigest()
                self.skolem[(v["version_id"], b)] = (a, pr, t, sk[b])
            for s, sb, p, o, ol in stmts:
                self.triples.append((v["version_id"], sk[s] if sb else s, p, o, ol))
        self.bag = defaultdict(Counter)
        for vid, s, p, o, _ in self.triples:
            self.bag[vid][(s, p, o)] += 1

    def _metrics(self):
        self.metrics, self.compat = {}, {}
        self.diff_rows, self.successor = [], []
        for m, vs in self.by_model.items():
            prev_set, prev_bag, prev_vid = set(), Counter(), None
            for v in vs:
                bag = self.bag.get(v["version_id"], Counter())
                cur = set(bag)
                added, removed = cur - prev_set, prev_set - cur
                self.metrics[v["version_id"]] = (len(cur), len(added), len(removed))
                if bag:
                    b_prev = sum(prev_bag.values())
                    self.compat[v["version_id"]] = (sum(bag.values()), len(added),
                                                    len(removed) + b_prev - len(prev_set))
                else:
                    self.compat[v["version_id"]] = (None, None, None)
                for t in added:
                    self.diff_rows.append((v["version_id"], m, v["ord"], "added", *t))
                for t in removed:
                    self.diff_rows.append((v["version_id"], m, v["ord"], "removed", *t))
                    self.successor.append((v["version_id"], prev_vid, *t))
                prev_set, prev_bag, prev_vid = cur, bag, v["version_id"]

    # -- per model -----------------------------------------------------------------------------
    def annotations(self):
        latest = {}
        for v in self.versions:
            for (s, p, o), _ in self.bag.get(v["version_id"], {}).items():
                if p in (TITLE, STATE) and s == BASE + v["model_id"]:
                    val = o[1:] if o.startswith('"') else o
                    val = val[:-1] if val.endswith('"') else val
                    key = (v["model_id"], p)
                    cand = (v["ord"], val.encode(), val)
                    if key not in latest or cand[:2] > latest[key][:2]:
                        latest[key] = cand
        return {k: (c[2], c[0]) for k, c in latest.items()}

    def curation(self):
        ann = self.annotations()
        rows = {}
        for m, vs in self.by_model.items():
            times = [naive(v["commit_time"]) for v in vs]
            days = sorted({t.date() for t in times})
            first, last = min(times), max(times)
            row = dict(model_id=m, n_saves=len(vs), n_active_days=len(days), first=first, last=last,
                       calendar_span_days=math.floor((last - first).total_seconds() / 86400), n_versions=len(vs))
            sizes = [self.metrics[v["version_id"]] for v in vs]
            row.update(max_triples=max(s[0] for s in sizes), total_added=sum(s[1] for s in sizes),
                       total_removed=sum(s[2] for s in sizes))
            row["total_churn"] = row["total_added"] + row["total_removed"]
            for g in (30, 60):
                sess = sessions(times, g)
                secs = sum((b - a).total_seconds() for a, b in sess)
                row[f"sessions_{g}m"] = len(sess)
                row[f"active_min_{g}m"] = round(secs / 60, 1)
                row[f"adj_min_{g}m"] = round(secs / 60 + 5 * len(sess), 1)
            for d in (1, 7, 30):
                row[f"campaigns_{d}d"] = campaigns(days, d)
            row["title"] = ann.get((m, TITLE), (None,))[0]
            row["state"] = ann.get((m, STATE), (None,))[0]
            c = self.catalog.get(m)
            row["in_catalog"] = c is not None
            row["n_activities"] = c["n_activities"] if c else None
            row["taxon"] = c["taxon"] if c else None
            row["longest_path"] = c["longest_path"] if c else None
            rows[m] = row
        return rows


def sessions(times, gap_min):
    """Cut the ordered times wherever more than the gap lies between two of them."""
    ts = sorted(times)
    cuts = [k for k in range(1, len(ts)) if ts[k] - ts[k - 1] > dt.timedelta(minutes=gap_min)]
    return [(ts[a], ts[b - 1]) for a, b in zip([0, *cuts], [*cuts, len(ts)])]


def campaigns(days, gap):
    """Days without another active day in the ``gap`` days before them."""
    return sum(not any(0 < (day - other).days <= gap for other in days) for day in days)


def pattern(r):
    if r["n_saves"] <= 1:
        return "stub"
    if r["sessions_60m"] <= 1:
        return "blitz"
    if r["campaigns_7d"] >= 4 and r["n_saves"] / max(r["campaigns_7d"], 1) < 3:
        return "slow_burn"
    return "revisit_burst"


def parse_catalog(entries):
    best = {}
    for e in set(x for x in entries if x is not None):
        try:
            j = json.loads(e)
        except ValueError:
            continue
        if not isinstance(j, dict) or j.get("id") is None:
            continue
        mid = j["id"][len("model:"):] if j["id"].startswith("model:") else j["id"]
        key = (j.get("date_modified") is not None, (j.get("date_modified") or "").encode(), e.encode())
        row = dict(model_id=mid, title=j.get("title"), status=j.get("status"), taxon=j.get("taxon_label"),
                   n_activities=j.get("number_of_activities"),
                   longest_path=j.get("length_of_longest_causal_association_path"),
                   n_scc=j.get("number_of_strongly_connected_components"), date_modified=j.get("date_modified"))
        if mid not in best or key > best[mid][0]:
            best[mid] = (key, row)
    return {m: r for m, (_, r) in best.items()}


def summary(values, rounder):
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None
    return rounder(statistics.median(vals)), rounder(sum(vals) / len(vals))
