"""Avro binary encoding of flat records, for use inside Arrow batch functions.

Covers what change topics carry: records of ``null, boolean, int, long,
float, double, bytes, string`` fields and unions of them (``["null", T]``).
A schema is a list of ``(field name, type)`` pairs, a union being a list of
type names.  Decoding is strict: the bytes must hold exactly one record.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

Field = tuple[str, "str | list[str]"]

# Framing of registry-encoded messages: a zero marker byte and a 4-byte big-endian schema id.
MAGIC_BYTE = 0
HEADER_BYTES = 5


class AvroError(ValueError):
    """Bytes that do not hold a record of the expected schema."""


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = 0
    acc = 0
    while True:
        if pos >= len(buf):
            raise AvroError("record is cut short")
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise AvroError("varint is too long")
    if acc >= 1 << 64:
        raise AvroError("whole number is too large")
    return (acc >> 1) ^ -(acc & 1), pos


def _take(buf: bytes, pos: int, n: int) -> tuple[bytes, int]:
    if n < 0 or pos + n > len(buf):
        raise AvroError("record is cut short")
    return buf[pos:pos + n], pos + n


def _read_value(buf: bytes, pos: int, kind):
    if isinstance(kind, list):
        branch, pos = _read_long(buf, pos)
        if not 0 <= branch < len(kind):
            raise AvroError(f"union branch {branch} out of range")
        return _read_value(buf, pos, kind[branch])
    if kind == "null":
        return None, pos
    if kind == "boolean":
        raw, pos = _take(buf, pos, 1)
        if raw[0] > 1:
            raise AvroError("bad boolean")
        return raw[0] == 1, pos
    if kind in ("int", "long"):
        return _read_long(buf, pos)
    if kind == "float":
        raw, pos = _take(buf, pos, 4)
        return struct.unpack("<f", raw)[0], pos
    if kind == "double":
        raw, pos = _take(buf, pos, 8)
        return struct.unpack("<d", raw)[0], pos
    if kind in ("bytes", "string"):
        n, pos = _read_long(buf, pos)
        raw, pos = _take(buf, pos, n)
        if kind == "bytes":
            return raw, pos
        try:
            return raw.decode("utf-8"), pos
        except UnicodeDecodeError:
            raise AvroError("string is not UTF-8") from None
    raise AvroError(f"unsupported Avro type {kind!r}")


def decode_record(buf: bytes, fields: Sequence[Field]) -> list:
    """Values of one record, in field order; raise ``AvroError`` on short or surplus bytes."""
    pos = 0
    out = []
    for _, kind in fields:
        value, pos = _read_value(buf, pos, kind)
        out.append(value)
    if pos != len(buf):
        raise AvroError(f"{len(buf) - pos} surplus bytes after the record")
    return out


def _write_long(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        if z & ~0x7F:
            out.append((z & 0x7F) | 0x80)
            z >>= 7
        else:
            out.append(z)
            return bytes(out)


def _write_value(value, kind) -> bytes:
    if isinstance(kind, list):
        for i, branch in enumerate(kind):
            if (value is None) == (branch == "null"):
                return _write_long(i) + _write_value(value, branch)
        raise AvroError("no union branch fits the value")
    if kind == "null":
        return b""
    if value is None:
        raise AvroError(f"NULL for non-nullable {kind}")
    if kind == "boolean":
        return b"\x01" if value else b"\x00"
    if kind in ("int", "long"):
        return _write_long(int(value))
    if kind == "float":
        return struct.pack("<f", value)
    if kind == "double":
        return struct.pack("<d", value)
    if kind == "string":
        raw = value.encode("utf-8")
        return _write_long(len(raw)) + raw
    if kind == "bytes":
        return _write_long(len(value)) + bytes(value)
    raise AvroError(f"unsupported Avro type {kind!r}")


def encode_record(values: Sequence, fields: Sequence[Field]) -> bytes:
    """Avro binary encoding of one record."""
    return b"".join(_write_value(v, kind) for v, (_, kind) in zip(values, fields))


def split_frame(message: bytes | None) -> tuple[int, bytes]:
    """``(schema id, record bytes)`` of a registry-framed message; raise ``AvroError`` if unframed."""
    if message is None or len(message) < HEADER_BYTES:
        raise AvroError("message is shorter than its header")
    if message[0] != MAGIC_BYTE:
        raise AvroError(f"bad marker byte {message[0]}")
    return int.from_bytes(message[1:HEADER_BYTES], "big"), bytes(message[HEADER_BYTES:])


def frame(schema_id: int, record: bytes) -> bytes:
    """A registry-framed message: marker byte, schema id, record bytes."""
    return bytes([MAGIC_BYTE]) + schema_id.to_bytes(4, "big") + record
