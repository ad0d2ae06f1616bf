"""Avro object container files: encoding and decoding of the subset the lake uses.

Spark's own Avro reader/writer ships as a separate module; where it is not
deployed, staged typed files are still written as standard Avro containers
(Avro 1.x specification: magic ``Obj\\x01``, a metadata map holding
``avro.schema`` and ``avro.codec``, a 16-byte sync marker, then blocks of
records). Supported types are those the source schemas use: null, boolean,
int, long, float, double, string, bytes, records and unions such as
``["string", "null"]``. Codecs: ``null`` and ``deflate``.

These functions run inside Arrow-batched Python UDFs on executors, one call per
staged file; the Spark jobs around them decide what is encoded.
"""

from __future__ import annotations

import hashlib
import io
import json
import struct
import zlib

MAGIC = b"Obj\x01"
BLOCK_RECORDS = 4096


# ------------------------------------------------------------------ primitives


def _write_long(out: io.BytesIO, n: int) -> None:
    n = (n << 1) ^ (n >> 63)
    while n & ~0x7F:
        out.write(bytes(((n & 0x7F) | 0x80,)))
        n >>= 7
    out.write(bytes((n,)))


def _read_long(buf: memoryview, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
    return (acc >> 1) ^ -(acc & 1), pos


def _write_bytes(out: io.BytesIO, b: bytes) -> None:
    _write_long(out, len(b))
    out.write(b)


def _read_bytes(buf: memoryview, pos: int) -> tuple[bytes, int]:
    n, pos = _read_long(buf, pos)
    return bytes(buf[pos : pos + n]), pos + n


# ------------------------------------------------------------------ datums


def _branch_matches(t, value) -> bool:
    name = t if isinstance(t, str) else t.get("type")
    if value is None:
        return name == "null"
    if name == "null":
        return False
    if name == "boolean":
        return isinstance(value, bool)
    if name in ("int", "long"):
        return isinstance(value, int) and not isinstance(value, bool)
    if name in ("float", "double"):
        return isinstance(value, (int, float)) and not isinstance(value, bool)
    if name in ("string",):
        return isinstance(value, str)
    if name == "bytes":
        return isinstance(value, (bytes, str))
    if name == "record":
        return isinstance(value, dict)
    return False


def encode_datum(t, value, out: io.BytesIO) -> None:
    if isinstance(t, list):
        for i, branch in enumerate(t):
            if _branch_matches(branch, value):
                _write_long(out, i)
                encode_datum(branch, value, out)
                return
        raise ValueError(f"value {value!r} matches no branch of {t!r}")
    name = t if isinstance(t, str) else t["type"]
    if name == "null":
        return
    if name == "boolean":
        out.write(b"\x01" if value else b"\x00")
    elif name in ("int", "long"):
        _write_long(out, int(value))
    elif name == "float":
        out.write(struct.pack("<f", float(value)))
    elif name == "double":
        out.write(struct.pack("<d", float(value)))
    elif name == "string":
        _write_bytes(out, value.encode("utf-8"))
    elif name == "bytes":
        _write_bytes(out, value.encode("utf-8") if isinstance(value, str) else value)
    elif name == "record":
        for f in t["fields"]:
            encode_datum(f["type"], value.get(f["name"]), out)
    elif isinstance(t, dict):
        encode_datum(t["type"], value, out)
    else:
        raise ValueError(f"unsupported type {t!r}")


def decode_datum(t, buf: memoryview, pos: int):
    if isinstance(t, list):
        i, pos = _read_long(buf, pos)
        return decode_datum(t[i], buf, pos)
    name = t if isinstance(t, str) else t["type"]
    if name == "null":
        return None, pos
    if name == "boolean":
        return buf[pos] != 0, pos + 1
    if name in ("int", "long"):
        return _read_long(buf, pos)
    if name == "float":
        return struct.unpack_from("<f", buf, pos)[0], pos + 4
    if name == "double":
        return struct.unpack_from("<d", buf, pos)[0], pos + 8
    if name == "string":
        b, pos = _read_bytes(buf, pos)
        return b.decode("utf-8"), pos
    if name == "bytes":
        return _read_bytes(buf, pos)
    if name == "record":
        rec = {}
        for f in t["fields"]:
            rec[f["name"]], pos = decode_datum(f["type"], buf, pos)
        return rec, pos
    if isinstance(t, dict):
        return decode_datum(t["type"], buf, pos)
    raise ValueError(f"unsupported type {t!r}")


# ------------------------------------------------------------------ containers


def sync_marker(seed: str) -> bytes:
    """A deterministic sync marker, so re-encoding the same file gives the same bytes."""
    return hashlib.md5(seed.encode("utf-8")).digest()


def write_container(schema_json: str, records: list[dict], seed: str = "", codec: str = "null") -> bytes:
    schema = json.loads(schema_json)
    sync = sync_marker(seed)
    out = io.BytesIO()
    out.write(MAGIC)
    meta = {"avro.schema": schema_json.encode("utf-8"), "avro.codec": codec.encode("utf-8")}
    _write_long(out, len(meta))
    for k, v in meta.items():
        _write_bytes(out, k.encode("utf-8"))
        _write_bytes(out, v)
    _write_long(out, 0)
    out.write(sync)
    for start in range(0, len(records), BLOCK_RECORDS):
        chunk = records[start : start + BLOCK_RECORDS]
        body = io.BytesIO()
        for r in chunk:
            encode_datum(schema, r, body)
        data = body.getvalue()
        if codec == "deflate":
            c = zlib.compressobj(6, zlib.DEFLATED, -15)
            data = c.compress(data) + c.flush()
        elif codec != "null":
            raise ValueError(f"unsupported codec {codec}")
        _write_long(out, len(chunk))
        _write_bytes(out, data)
        out.write(sync)
    return out.getvalue()


def read_header(data: bytes) -> tuple[dict, bytes, int]:
    buf = memoryview(data)
    if bytes(buf[:4]) != MAGIC:
        raise ValueError("not an Avro object container")
    pos = 4
    meta = {}
    while True:
        n, pos = _read_long(buf, pos)
        if n == 0:
            break
        if n < 0:
            _, pos = _read_long(buf, pos)
            n = -n
        for _ in range(n):
            k, pos = _read_bytes(buf, pos)
            v, pos = _read_bytes(buf, pos)
            meta[k.decode("utf-8")] = v
    sync = bytes(buf[pos : pos + 16])
    return meta, sync, pos + 16


def read_schema(data: bytes) -> str:
    meta, _, _ = read_header(data)
    return meta["avro.schema"].decode("utf-8")


def read_container(data: bytes) -> tuple[str, list[dict]]:
    meta, sync, pos = read_header(data)
    schema_json = meta["avro.schema"].decode("utf-8")
    schema = json.loads(schema_json)
    codec = meta.get("avro.codec", b"null").decode("utf-8")
    buf = memoryview(data)
    records = []
    while pos < len(buf):
        count, pos = _read_long(buf, pos)
        size, pos = _read_long(buf, pos)
        block = bytes(buf[pos : pos + size])
        pos += size
        if bytes(buf[pos : pos + 16]) != sync:
            raise ValueError("bad sync marker")
        pos += 16
        if codec == "deflate":
            block = zlib.decompress(block, -15)
        elif codec != "null":
            raise ValueError(f"unsupported codec {codec}")
        bview = memoryview(block)
        bpos = 0
        for _ in range(count):
            rec, bpos = decode_datum(schema, bview, bpos)
            records.append(rec)
    return schema_json, records
