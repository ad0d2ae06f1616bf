"""A plain-Python statement of the load's rules, used to check the Spark jobs on small tables.

It walks the runs one by one with dicts and the standard json/csv modules, so it
shares no code with the library.
"""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import json

import pyarrow.parquet as pq


def read_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def lineage(path: str) -> dict:
    segs = path.split("/")
    name = segs[-1]
    return {
        "source": segs[-2],
        "top_source": segs[0],
        "file_name": name,
        "stem": name.split(".", 1)[0],
        "file_format": name.rsplit(".", 1)[1] if "." in name else "",
        "direct": len(segs) == 2,
    }


def second(ts: dt.datetime) -> dt.datetime:
    return ts.replace(microsecond=0)


def stamp(ts: dt.datetime) -> tuple[str, str]:
    u = ts.astimezone(dt.timezone.utc)
    return u.strftime("%Y-%m-%d"), u.strftime("%H-%M-%S")


def names(path: str, ts: dt.datetime) -> tuple[str | None, str]:
    li = lineage(path)
    d, h = stamp(second(ts))
    typed = f"{li['top_source']}%{li['file_format']}%{li['stem']}%{d}%{h}.avro" if li["direct"] else None
    raw = f"{li['source']}%{li['stem']}%{d}%{h}" + (f".{li['file_format']}" if li["file_format"] else "")
    return typed, raw


# ---------------------------------------------------------------- validation


def _parse_type(t):
    if isinstance(t, list):
        nn = [x for x in t if x != "null"]
        name, _, sub = _parse_type(nn[0])
        return name, len(nn) < len(t), sub
    if isinstance(t, dict):
        return "record", False, [(f["name"],) + _parse_type(f["type"]) for f in t["fields"]]
    return t, False, None


def schema_fields(schema_json: str):
    return [(f["name"],) + _parse_type(f["type"]) for f in json.loads(schema_json)["fields"]]


def _type_ok(kind: str, v) -> bool:
    if kind == "string":
        return isinstance(v, str)
    if kind == "boolean":
        return isinstance(v, bool)
    if kind == "int":
        return isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
    if kind == "long":
        return isinstance(v, int) and not isinstance(v, bool)
    if kind in ("float", "double"):
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    return False


def record_errors(rec: dict, fields, prefix="") -> list[tuple[str, str | None]]:
    errs = []
    for name, kind, nullable, sub in fields:
        v = rec.get(name)
        if v is None:
            if not nullable:
                errs.append(("missing_required", prefix + name))
            continue
        if kind == "record":
            if not isinstance(v, dict):
                errs.append(("bad_type", prefix + name))
            else:
                errs.extend(record_errors(v, sub, prefix + name + "."))
        elif not _type_ok(kind, v):
            errs.append(("bad_type", prefix + name))
    declared = {f[0] for f in fields}
    errs.extend(("undeclared_field", prefix + k) for k in rec if k not in declared)
    return errs


def _no_float_ints(s):
    return json.loads(s)


def parse_file(fmt: str, content: bytes):
    """(records or None, file_error). JSON records are dicts; CSV records are (header, values)."""
    if fmt == "json":
        try:
            doc = json.loads(content.decode("utf-8"))
        except (UnicodeDecodeError, ValueError):
            return None, "unparsable"
        if not isinstance(doc, list) or not all(isinstance(x, dict) for x in doc):
            return None, "unparsable"
        return doc, None
    if fmt == "csv":
        try:
            text = content.decode("utf-8")
        except UnicodeDecodeError:
            return None, "unparsable"
        rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
        if not rows:
            return [], None
        return [(rows[0], r) for r in rows[1:]], None
    return ([], None) if len(content) == 0 else (None, "not_empty_other_format")


def csv_errors(header, values, fields):
    errs = []
    for name, kind, nullable, _ in fields:
        v = values[header.index(name)] if name in header and header.index(name) < len(values) else None
        if v is None:
            if not nullable:
                errs.append(("missing_required", name))
        elif kind != "string":
            errs.append(("bad_type", name))
    declared = {f[0] for f in fields}
    errs.extend(("undeclared_field", k) for k in header if k not in declared)
    if len(values) > len(header):
        errs.append(("too_many_values", None))
    return errs


def validate(fmt: str, content: bytes, fields) -> tuple[bool, str | None, int | None]:
    recs, ferr = parse_file(fmt, content)
    if ferr:
        return False, ferr, None
    for r in recs:
        e = record_errors(r, fields) if fmt == "json" else csv_errors(r[0], r[1], fields)
        if e:
            return False, e[0][0], len(recs)
    return True, None, len(recs)


# ---------------------------------------------------------------- staging runs


def stage(landing: list[dict], schemas: dict[str, str], mode: str = "typed"):
    """Return (typed rows, raw rows, route rows, file status rows) over runs in scan order."""
    staged: set[str] = set()
    typed_out, raw_out, routes, status_rows = [], [], [], []
    for k in sorted({r["scan_id"] for r in landing}):
        listing = {}
        for r in landing:
            if r["scan_id"] == k:
                listing.setdefault(r["path"], r)
        new = []
        for path, r in listing.items():
            t, w = names(path, r["modified_at"])
            is_new = not ((t is not None and t in staged) or w in staged)
            status_rows.append((k, path, "new" if is_new else "already_staged"))
            if is_new:
                new.append((path, r, t, w))
        by_source: dict[str, list] = {}
        for item in new:
            by_source.setdefault(lineage(item[0])["top_source"], []).append(item)
        run_names = set()
        for src, items in sorted(by_source.items()):
            fields = schema_fields(schemas[src]) if src in schemas else None
            n_invalid = 0
            checks = {}
            if mode == "typed" and fields is not None:
                for path, r, t, w in items:
                    if lineage(path)["direct"]:
                        ok, err, n = validate(lineage(path)["file_format"], r["content"], fields)
                        checks[path] = (ok, err, n)
                        n_invalid += 0 if ok else 1
            route = "typed" if (mode == "typed" and fields is not None and n_invalid == 0) else "raw"
            n_direct = sum(1 for p, *_ in items if lineage(p)["direct"])
            routes.append((k, src, n_direct, route, n_invalid if fields is not None else 0))
            for path, r, t, w in sorted(items):
                li = lineage(path)
                if route == "typed":
                    if not li["direct"] or t in run_names:
                        continue
                    run_names.add(t)
                    typed_out.append((t, src, li["file_format"], li["stem"], second(r["modified_at"]), k, checks[path][2]))
                else:
                    if w in run_names:
                        continue
                    run_names.add(w)
                    raw_out.append(
                        (w, li["source"], li["stem"], li["file_format"], second(r["modified_at"]), k, len(r["content"]),
                         hashlib.sha256(r["content"]).hexdigest())
                    )
        staged |= run_names
    return typed_out, raw_out, routes, status_rows
