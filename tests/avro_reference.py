"""A plain-Python reader and writer of flat Avro records, for checking the Spark jobs."""

from __future__ import annotations


def write_long(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode(fields, values, schema_id: int) -> bytes:
    out = bytearray(b"\x00" + schema_id.to_bytes(4, "big", signed=True))
    for (_, t), v in zip(fields, values):
        if t == "int":
            out += write_long(v)
        else:
            raw = v.encode("utf-8")
            out += write_long(len(raw)) + raw
    return bytes(out)


def read_long(buf: bytes, pos: int):
    z, shift, n = 0, 0, 0
    while True:
        if pos + n >= len(buf) or n >= 5:
            return None, pos
        b = buf[pos + n]
        z |= (b & 0x7F) << shift
        shift += 7
        n += 1
        if b < 0x80:
            break
    if z > 0xFFFFFFFF:
        return None, pos
    return (z >> 1) ^ -(z & 1), pos + n


def decode(fields, body: bytes):
    """(values, end) for a complete record, else (None, None)."""
    pos, values = 0, []
    for _, t in fields:
        if t == "int?":
            branch, pos = read_long(body, pos)
            if branch not in (0, 1):
                return None, None
            if branch == 0:
                values.append(None)
                continue
            t = "int"
        v, pos2 = read_long(body, pos)
        if v is None:
            return None, None
        if t == "int":
            values.append(v)
            pos = pos2
        else:
            if v < 0 or pos2 + v > len(body):
                return None, None
            values.append(body[pos2:pos2 + v].decode("utf-8", errors="replace"))
            pos = pos2 + v
    return values, pos
