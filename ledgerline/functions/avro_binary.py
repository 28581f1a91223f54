"""Avro binary bodies for records of primitive fields.

Spark ships ``from_avro``/``to_avro`` only with the external Avro package;
this module covers the record shapes used on the customer log (strings,
ints, longs, floats, doubles, booleans and ``[null, T]`` unions) so that the
codec runs inside Arrow batches on the executors. Avro container files use
Spark's own Avro file format instead.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass, field
from typing import Any

NO_DEFAULT = object()


@dataclass(frozen=True)
class AvroField:
    name: str
    type: Any  # a primitive name, or ["null", primitive]
    default: Any = NO_DEFAULT

    @property
    def nullable(self) -> bool:
        return isinstance(self.type, list)

    @property
    def base(self) -> str:
        return [t for t in self.type if t != "null"][0] if self.nullable else self.type


@dataclass(frozen=True)
class AvroRecord:
    name: str
    fields: tuple[AvroField, ...] = field(default_factory=tuple)
    namespace: str | None = None

    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]

    def to_json(self) -> str:
        out = {"type": "record", "name": self.name, "fields": []}
        if self.namespace:
            out["namespace"] = self.namespace
        for f in self.fields:
            d = {"name": f.name, "type": f.type}
            if f.default is not NO_DEFAULT:
                d["default"] = f.default
            out["fields"].append(d)
        return json.dumps(out)


class AvroDecodeError(ValueError):
    pass


def _read_long(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    result = 0
    shift = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise AvroDecodeError("body too short")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return (result >> 1) ^ -(result & 1), pos
        shift += 7
    raise AvroDecodeError("malformed varint")


def _read_value(kind: str, buf: bytes, pos: int) -> tuple[Any, int]:
    if kind == "int":
        v, pos = _read_long(buf, pos, 5)
        if not -(2 ** 31) <= v < 2 ** 31:
            raise AvroDecodeError("int out of range")
        return v, pos
    if kind == "long":
        return _read_long(buf, pos, 10)
    if kind == "string" or kind == "bytes":
        n, pos = _read_long(buf, pos, 10)
        if n < 0:
            raise AvroDecodeError("negative length")
        if pos + n > len(buf):
            raise AvroDecodeError("body too short")
        raw = buf[pos:pos + n]
        if kind == "bytes":
            return raw, pos + n
        try:
            return raw.decode("utf-8"), pos + n
        except UnicodeDecodeError as e:
            raise AvroDecodeError("invalid utf-8 text") from e
    if kind == "float" or kind == "double":
        width = 4 if kind == "float" else 8
        if pos + width > len(buf):
            raise AvroDecodeError("body too short")
        return struct.unpack("<f" if width == 4 else "<d", buf[pos:pos + width])[0], pos + width
    if kind == "boolean":
        if pos >= len(buf):
            raise AvroDecodeError("body too short")
        if buf[pos] > 1:
            raise AvroDecodeError("malformed boolean")
        return buf[pos] == 1, pos + 1
    if kind == "null":
        return None, pos
    raise AvroDecodeError(f"unsupported type {kind}")


def decode(schema: AvroRecord, body: bytes) -> dict[str, Any]:
    """Decode exactly one record; leftover bytes are an error."""
    pos = 0
    out: dict[str, Any] = {}
    for f in schema.fields:
        if f.nullable:
            branch, pos = _read_long(body, pos, 5)
            if branch < 0 or branch >= len(f.type):
                raise AvroDecodeError(f"bad union branch in {f.name}")
            out[f.name], pos = _read_value(f.type[branch], body, pos)
        else:
            out[f.name], pos = _read_value(f.type, body, pos)
    if pos != len(body):
        raise AvroDecodeError("bytes left after the record")
    return out


def _write_long(v: int) -> bytes:
    n = (v << 1) ^ (v >> 63)
    out = bytearray()
    while n > 0x7F:
        out.append((n & 0x7F) | 0x80)
        n >>= 7
    out.append(n)
    return bytes(out)


def _write_value(kind: str, v: Any) -> bytes:
    if kind in ("int", "long"):
        return _write_long(int(v))
    if kind == "string":
        raw = v.encode("utf-8")
        return _write_long(len(raw)) + raw
    if kind == "bytes":
        return _write_long(len(v)) + bytes(v)
    if kind == "float":
        return struct.pack("<f", v)
    if kind == "double":
        return struct.pack("<d", v)
    if kind == "boolean":
        return b"\x01" if v else b"\x00"
    if kind == "null":
        return b""
    raise ValueError(f"unsupported type {kind}")


def encode(schema: AvroRecord, record: dict[str, Any]) -> bytes:
    parts = []
    for f in schema.fields:
        v = record.get(f.name)
        if f.nullable:
            branch = f.type.index("null") if v is None else f.type.index(f.base)
            parts.append(_write_long(branch))
            parts.append(_write_value(f.type[branch], v))
        else:
            if v is None:
                raise ValueError(f"field {f.name} is required")
            parts.append(_write_value(f.type, v))
    return b"".join(parts)


def frame(schema_id: int, body: bytes) -> bytes:
    """Message framing: a zero byte, the 4-byte big-endian schema id, the body."""
    return b"\x00" + struct.pack(">i", schema_id) + body
