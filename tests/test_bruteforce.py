"""Spark results against straightforward Python over the same tables.

The Python here walks manifests, files and contracts with loops and
dictionaries (file bytes are decoded with the same parser the Spark scan
uses); the Spark queries answer with joins and aggregates. They must agree.
"""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from callgate import queries as q
from callgate.functions.types import ALLOWED_TYPES
from callgate.sources.parse import parse_file

MAIN = "call_main.csv"


def _rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _trim(s):
    return None if s is None else s.strip()


def _resolve(folder):
    if folder is None or folder.startswith("/") or re.match(r"^[A-Za-z]:", folder):
        return None
    kept = []
    for seg in folder.split("/"):
        if seg in ("", "."):
            continue
        if seg == "..":
            if not kept:
                return None
            kept.pop()
        else:
            kept.append(seg)
    return "/".join(kept) or None


def _glob(pattern):
    return re.compile("".join(".*" if c == "*" else "." if c == "?" else re.escape(c) for c in pattern), re.S)


def _fold(s):
    return None if s is None else s.strip().lower()


@pytest.fixture(scope="module")
def expected(small_tables):
    files = _rows(small_tables, "submitted_files")
    current = {}
    for f in files:
        k = (f["modified_at"], f["file_id"])
        if f["path"] not in current or k > current[f["path"]][0]:
            current[f["path"]] = (k, f)
    current = [v[1] for v in current.values()]
    lines = {(r["manifest"], r["line_no"]): r for r in _rows(small_tables, "manifest_rows")}
    entries = [r for (m, _), r in sorted(lines.items()) if m == MAIN]
    contracts = {c["contract"]: c for c in _rows(small_tables, "table_contracts")}

    attempts = []
    for e in entries:
        folder = _resolve(_trim(e["source_folder"]))
        pattern = _trim(e["file_pattern"])
        if folder is None or pattern is None:
            continue
        rx = _glob(pattern)
        for f in current:
            name = f["path"].rsplit("/", 1)[-1]
            if f["path"].startswith(folder + "/") and rx.fullmatch(name):
                attempts.append((e, f))

    verdicts = {}
    for e, f in attempts:
        name = f["path"].rsplit("/", 1)[-1]
        ext = ("." + name.rsplit(".", 1)[-1]).lower() if "." in name else ""
        fmt = {".csv": "csv", ".tsv": "tsv", ".xlsx": "xlsx"}.get(ext)
        key = (e["line_no"], f["file_id"])
        if fmt is None or f["length"] == 0:
            verdicts[key] = ("failed", None, None, None)
            continue
        parsed = parse_file(f["content"], fmt, keep_records=False)
        if parsed.ragged or parsed.corrupt:
            verdicts[key] = ("failed", None, None, None)
            continue
        header = parsed.header or []
        folded = [_fold(h) for h in header]
        contract = contracts[_trim(e["contract"])]
        errors, all_aliases = [], set()
        for col in contract["columns"]:
            all_aliases.update(_fold(a) for a in (col["accepts"] or []))
        for col in contract["columns"]:
            if col["type"].upper() not in ALLOWED_TYPES:
                errors.append(
                    f"Unsupported column type '{col['type']}' for column '{col['canonical']}'. "
                    f"Allowed types: {', '.join(ALLOWED_TYPES)}"
                )
                continue
            bound = any(_fold(a) in folded for a in (col["accepts"] or []))
            if col["required"] and not bound:
                errors.append(
                    f"Missing required column '{col['canonical']}' (looked for [{', '.join(col['accepts'] or [])}])"
                )
        extra = [(h or "").strip() for h, fo in zip(header, folded) if fo not in all_aliases]
        warning = None
        if extra:
            warning = "Ignoring unexpected columns: [" + ", ".join(sorted(extra, key=lambda n: (n.lower(), n))) + "]"
        status = "quarantined" if errors else "valid"
        verdicts[key] = (status, "; ".join(errors) or None, warning, parsed.record_count)
    return attempts, verdicts


def test_expansion_matches_python(spark, small_tables, expected):
    attempts, _ = expected
    got = {(r["line_no"], r["file_id"]) for r in q.manifest_expansion(spark, small_tables).collect()}
    assert got == {(e["line_no"], f["file_id"]) for e, f in attempts}
    assert len(got) == len(attempts)


def test_verdicts_match_python(spark, small_tables, expected):
    _, verdicts = expected
    got = {
        (r["line_no"], r["file_id"]): (r["status"], r["error_message"], r["warning"], r["row_count"])
        for r in q.file_verdicts(spark, small_tables).collect()
    }
    assert got == verdicts


def test_overlaps_and_collisions_match_python(spark, small_tables, expected):
    attempts, _ = expected
    per_file = defaultdict(list)
    for e, f in attempts:
        per_file[f["file_id"]].append(e["line_no"])
    want = {fid: sorted(lines) for fid, lines in per_file.items() if len(lines) > 1}
    got = {r["file_id"]: list(r["line_nos"]) for r in q.overlapping_matches(spark, small_tables).collect()}
    assert got == want


def test_visible_files_per_run_match_python(spark, small_tables):
    files = _rows(small_tables, "submitted_files")
    runs = sorted(
        (r for r in _rows(small_tables, "load_runs") if r["manifest"] == MAIN and not r["generate_sql"]),
        key=lambda r: (r["run_at"], r["run_id"]),
    )
    want = set()
    for run in runs:
        latest = {}
        for f in files:
            if f["modified_at"] <= run["run_at"]:
                k = (f["modified_at"], f["file_id"])
                if f["path"] not in latest or k > latest[f["path"]][0]:
                    latest[f["path"]] = (k, f["file_id"])
        want |= {(run["run_id"], fid) for _, fid in latest.values()}
    t = q.IntakeTables.read(spark, small_tables)
    got = {(r["run_id"], r["file_id"]) for r in q.RunSet(t, q.schedule(t)).visible.collect()}
    assert got == want


def test_alias_resolution_matches_python(spark, small_tables, expected):
    attempts, _ = expected
    contracts = {c["contract"]: c for c in _rows(small_tables, "table_contracts")}
    want = set()
    for e, f in attempts:
        name = f["path"].rsplit("/", 1)[-1]
        ext = ("." + name.rsplit(".", 1)[-1]).lower() if "." in name else ""
        fmt = {".csv": "csv", ".tsv": "tsv", ".xlsx": "xlsx"}.get(ext)
        if fmt is None or f["length"] == 0:
            continue
        parsed = parse_file(f["content"], fmt, keep_records=False)
        if parsed.ragged or parsed.corrupt:
            continue
        folded = [_fold(h) for h in (parsed.header or [])]
        for no, col in enumerate(contracts[_trim(e["contract"])]["columns"], start=1):
            if col["type"].upper() not in ALLOWED_TYPES:
                continue
            for alias in col["accepts"] or []:
                if _fold(alias) in folded:
                    want.add((e["line_no"], f["file_id"], no, alias, folded.index(_fold(alias)) + 1))
                    break
    got = {
        (r["line_no"], r["file_id"], r["column_no"], r["alias"], r["position"])
        for r in q.alias_resolution(spark, small_tables).collect()
    }
    assert got == want


def test_unexpected_columns_match_python(spark, small_tables, expected):
    attempts, _ = expected
    contracts = {c["contract"]: c for c in _rows(small_tables, "table_contracts")}
    want = set()
    for e, f in attempts:
        name = f["path"].rsplit("/", 1)[-1]
        ext = ("." + name.rsplit(".", 1)[-1]).lower() if "." in name else ""
        fmt = {".csv": "csv", ".tsv": "tsv", ".xlsx": "xlsx"}.get(ext)
        if fmt is None or f["length"] == 0:
            continue
        parsed = parse_file(f["content"], fmt, keep_records=False)
        if parsed.ragged or parsed.corrupt:
            continue
        aliases = {_fold(a) for col in contracts[_trim(e["contract"])]["columns"] for a in (col["accepts"] or [])}
        for pos, h in enumerate(parsed.header or [], start=1):
            if h is None or _fold(h) not in aliases:
                want.add((e["line_no"], f["file_id"], pos, (h or "").strip()))
    got = {(r["line_no"], r["file_id"], r["position"], r["name"]) for r in q.unexpected_columns(spark, small_tables).collect()}
    assert got == want


def test_object_names_match_python(spark, small_tables, expected):
    import hashlib

    import regex

    def sanitize(s):
        if not s:
            return "_"
        out = regex.sub(r"[^\p{L}\p{Nd}_]", "_", s)
        return "_" + out if regex.match(r"^\p{Nd}", out) else out

    attempts, _ = expected
    contracts = {c["contract"]: c for c in _rows(small_tables, "table_contracts")}
    want = set()
    for e, f in attempts:
        name = f["path"].rsplit("/", 1)[-1]
        stem = name[: name.rfind(".")] if "." in name else name
        digest = hashlib.sha256(stem.encode("utf-8")).hexdigest()[:8]
        table = contracts[_trim(e["contract"])]["table_name"]
        want.add((e["line_no"], f["file_id"], f"{sanitize(table)}_{sanitize(_trim(e['submitter']))}_{digest}"))
    got = {(r["line_no"], r["file_id"], r["object_name"]) for r in q.object_names(spark, small_tables).collect()}
    assert got == want


def test_match_guard_matches_python(spark, small_tables, expected):
    attempts, _ = expected
    lines = {(r["manifest"], r["line_no"]): r for r in _rows(small_tables, "manifest_rows")}
    inside = [ln for (m, ln), r in lines.items() if m == MAIN and _resolve(_trim(r["source_folder"])) is not None]
    counts = defaultdict(int)
    for e, _f in attempts:
        counts[e["line_no"]] += 1
    want = {(ln, counts[ln], "no_files" if counts[ln] == 0 else "ok") for ln in inside}
    got = {(r["line_no"], r["matches"], r["status"]) for r in q.match_guard(spark, small_tables).collect()}
    assert got == want
