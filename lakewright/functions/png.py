"""Decoding PNG bytes to RGB pixels, for use inside Arrow batch functions.

Handles the standard colour types (grey, grey+alpha, RGB, RGBA, palette) at
bit depths 1 to 16, non-interlaced and Adam7-interlaced.  Output is always
8-bit RGB, rows top to bottom: grey is repeated to three channels, alpha is
dropped (not blended) and 16-bit samples keep their high byte.  Anything that
is not a complete PNG (empty, cut before the ``IEND`` chunk, bad checksum,
bad compressed data) raises ``ValueError``.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SIGNATURE = b"\x89PNG\r\n\x1a\n"
CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}
# Adam7 passes: (row start, column start, row step, column step).
ADAM7 = [(0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1)]


def _chunks(data: bytes):
    pos = len(SIGNATURE)
    while True:
        if pos + 8 > len(data):
            raise ValueError("data ends before the IEND chunk")
        length, kind = struct.unpack(">I4s", data[pos:pos + 8])
        end = pos + 8 + length + 4
        if end > len(data):
            raise ValueError(f"chunk {kind!r} is cut short")
        body = data[pos + 8:pos + 8 + length]
        (crc,) = struct.unpack(">I", data[end - 4:end])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise ValueError(f"chunk {kind!r} fails its checksum")
        yield kind, body
        if kind == b"IEND":
            return
        pos = end


def _unfilter(raw: memoryview, height: int, row_bytes: int, bpp: int) -> np.ndarray:
    """Undo the per-row PNG filters; returns ``height x row_bytes`` uint8.

    None and Up are whole-row NumPy operations and Sub is a per-channel
    cumulative sum; Average and Paeth depend on the byte to their left, so
    they run as plain integer loops, which is far quicker than indexing
    NumPy scalars.
    """
    if len(raw) < height * (row_bytes + 1):
        raise ValueError("image data is shorter than the image")
    out = np.zeros((height, row_bytes), dtype=np.uint8)
    prior = np.zeros(row_bytes, dtype=np.uint8)
    for y in range(height):
        start = y * (row_bytes + 1)
        ftype = raw[start]
        line = np.frombuffer(raw[start + 1:start + 1 + row_bytes], dtype=np.uint8)
        if ftype == 0:
            cur = line
        elif ftype == 2:
            cur = line + prior
        elif ftype == 1:
            if row_bytes % bpp == 0:
                cur = line.reshape(-1, bpp).cumsum(axis=0, dtype=np.uint64).astype(np.uint8).reshape(-1)
            else:
                vals = line.tolist()
                for i in range(bpp, row_bytes):
                    vals[i] = (vals[i] + vals[i - bpp]) & 0xFF
                cur = np.array(vals, dtype=np.uint8)
        elif ftype == 3:
            vals, up = line.tolist(), prior.tolist()
            for i in range(min(bpp, row_bytes)):
                vals[i] = (vals[i] + (up[i] >> 1)) & 0xFF
            for i in range(bpp, row_bytes):
                vals[i] = (vals[i] + ((vals[i - bpp] + up[i]) >> 1)) & 0xFF
            cur = np.array(vals, dtype=np.uint8)
        elif ftype == 4:
            vals, up = line.tolist(), prior.tolist()
            for i in range(min(bpp, row_bytes)):
                vals[i] = (vals[i] + up[i]) & 0xFF
            for i in range(bpp, row_bytes):
                a, b, c = vals[i - bpp], up[i], up[i - bpp]
                pa, pb, pc = abs(b - c), abs(a - c), abs(a + b - c - c)
                vals[i] = (vals[i] + (a if pa <= pb and pa <= pc else (b if pb <= pc else c))) & 0xFF
            cur = np.array(vals, dtype=np.uint8)
        else:
            raise ValueError(f"unknown filter type {ftype}")
        out[y] = cur
        prior = out[y]
    return out


def _samples(rows: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Unpack filtered rows to ``height x width x channels`` samples (uint16 for 16-bit)."""
    h = rows.shape[0]
    if depth == 8:
        return rows[:, : width * channels].reshape(h, width, channels)
    if depth == 16:
        wide = rows[:, : width * channels * 2].reshape(h, width * channels, 2).astype(np.uint16)
        return ((wide[:, :, 0] << 8) | wide[:, :, 1]).reshape(h, width, channels)
    bits = np.unpackbits(rows, axis=1)[:, : width * depth].reshape(h, width, depth)
    weights = (1 << np.arange(depth - 1, -1, -1)).astype(np.uint8)
    return (bits * weights).sum(axis=2, dtype=np.uint16).reshape(h, width, 1)


def _to_rgb(samples: np.ndarray, color: int, depth: int, palette: np.ndarray | None) -> np.ndarray:
    if color == 3:
        if palette is None:
            raise ValueError("palette image without a palette")
        idx = samples[:, :, 0].astype(np.int64)
        if idx.max(initial=0) >= len(palette):
            raise ValueError("palette index out of range")
        return palette[idx]
    if depth == 16:
        eight = (samples >> 8).astype(np.uint8)
    elif depth < 8:
        eight = (samples.astype(np.uint32) * 255 // ((1 << depth) - 1)).astype(np.uint8)
    else:
        eight = samples.astype(np.uint8)
    if color in (0, 4):
        return np.repeat(eight[:, :, :1], 3, axis=2)
    return eight[:, :, :3]


def decode_png(data: bytes) -> tuple[int, int, bytes]:
    """Decode PNG bytes to ``(height, width, rgb_bytes)``; raise ``ValueError`` if not a whole PNG."""
    if not data:
        raise ValueError("empty content")
    if not data.startswith(SIGNATURE):
        raise ValueError("not a PNG image")
    header = None
    palette = None
    idat = []
    for kind, body in _chunks(data):
        if kind == b"IHDR":
            if len(body) != 13:
                raise ValueError("bad IHDR chunk")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(body)
    if header is None:
        raise ValueError("no IHDR chunk")
    width, height, depth, color, _, _, interlace = header
    if color not in CHANNELS or depth not in (1, 2, 4, 8, 16) or width == 0 or height == 0:
        raise ValueError(f"unsupported PNG layout (colour type {color}, depth {depth})")
    try:
        raw = memoryview(zlib.decompress(b"".join(idat)))
    except zlib.error as exc:
        raise ValueError(f"bad image data: {exc}") from None
    channels = CHANNELS[color]
    bits_pp = channels * depth
    bpp = max(1, bits_pp // 8)
    if interlace == 0:
        row_bytes = (width * bits_pp + 7) // 8
        rows = _unfilter(raw, height, row_bytes, bpp)
        samples = _samples(rows, width, channels, depth)
    else:
        samples = np.zeros((height, width, channels), dtype=np.uint16 if depth == 16 else np.uint8)
        pos = 0
        for y0, x0, dy, dx in ADAM7:
            pw = (width - x0 + dx - 1) // dx if width > x0 else 0
            ph = (height - y0 + dy - 1) // dy if height > y0 else 0
            if pw == 0 or ph == 0:
                continue
            row_bytes = (pw * bits_pp + 7) // 8
            size = ph * (row_bytes + 1)
            rows = _unfilter(raw[pos:pos + size], ph, row_bytes, bpp)
            pos += size
            samples[y0::dy, x0::dx] = _samples(rows, pw, channels, depth)
    rgb = _to_rgb(samples, color, depth, palette)
    return height, width, np.ascontiguousarray(rgb, dtype=np.uint8).tobytes()


def image_kind(data: bytes | None) -> str:
    """``png``, ``jpeg`` or ``unknown``, judged by the leading bytes."""
    if data and data.startswith(SIGNATURE):
        return "png"
    if data and data[:3] == b"\xff\xd8\xff":
        return "jpeg"
    return "unknown"
