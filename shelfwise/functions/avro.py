"""Schema-framed Avro messages as Spark column expressions.

A message key or value is byte 0x00, the schema id as a 4-byte big-endian
integer, then the Avro binary encoding of a flat record of ``int`` and
``string`` fields: an int is its zig-zag value as a little-endian base-128
varint, a string is its UTF-8 length as such an int followed by the bytes.

Both directions are built from Spark's own hex, substring and bit functions,
so encoding and decoding run inside generated JVM code on the executors, with
no Python worker and no connector jar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_INT_VARINT_BYTES = 5
UNSIGNED_32 = (1 << 32) - 1


# ------------------------------------------------------------------ encoding

def zigzag(n: Column) -> Column:
    """Zig-zag mapping of a 32-bit int to a non-negative long."""
    n = n.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def varint_hex(z: Column) -> Column:
    """Hex text of the base-128 varint of a non-negative long below 2^35."""
    parts = []
    for k in range(MAX_INT_VARINT_BYTES):
        rest = F.shiftright(z, 7 * k)
        group = rest.bitwiseAND(0x7F)
        more = F.shiftright(z, 7 * (k + 1)) > 0
        byte = F.when(more, group.bitwiseOR(0x80)).otherwise(group)
        present = F.lit(True) if k == 0 else rest > 0
        parts.append(F.when(present, F.lpad(F.hex(byte), 2, "0")).otherwise(F.lit("")))
    return F.concat(*parts)


def field_hex(value: Column, avro_type: str) -> Column:
    if avro_type == "int":
        return varint_hex(zigzag(value))
    if avro_type == "string":
        raw = value.cast("binary")
        return F.concat(varint_hex(zigzag(F.octet_length(raw))), F.hex(raw))
    raise ValueError(f"unsupported Avro field type {avro_type!r}")


def header_hex(schema_id: int) -> str:
    return f"00{schema_id & UNSIGNED_32:08X}"


def encode_record(fields: Sequence[tuple[str, str]], schema_id: int) -> Column:
    """Framed Avro bytes of the named columns; null if any field is null."""
    pieces = [F.lit(header_hex(schema_id))] + [field_hex(F.col(n), t) for n, t in fields]
    return F.unhex(F.concat(*pieces))


# ------------------------------------------------------------------ decoding

def magic_byte(message: Column) -> Column:
    """First byte as an unsigned int; null for an empty message."""
    return F.conv(F.hex(F.substring(message, 1, 1)), 16, 10).cast("int")


def schema_id(message: Column) -> Column:
    """Bytes 2 to 5 as a big-endian signed 32-bit int; null if the message is shorter."""
    raw = F.conv(F.hex(F.substring(message, 2, 4)), 16, 10).cast("long")
    signed = F.when(raw >= (1 << 31), raw - (1 << 32)).otherwise(raw).cast("int")
    return F.when(F.octet_length(message) >= 5, signed)


def body(message: Column) -> Column:
    """Everything after the 5-byte header (empty if there is nothing after it)."""
    return F.substring(message, F.lit(6), F.octet_length(message))


def _read_int(df: DataFrame, payload: str, at: Column, into: str) -> DataFrame:
    """Add ``into``, the number whose varint starts ``at`` a 0-based offset, and ``into_end``, where it ends.

    Both are null if no 32-bit number ends within the payload.  The five bytes
    it may take are read as one integer, first byte highest; bytes past the end
    count as unfinished.
    """
    five = F.rpad(F.hex(F.substr(F.col(payload), (at + 1).cast("int"), F.lit(MAX_INT_VARINT_BYTES))),
                  2 * MAX_INT_VARINT_BYTES, "F")
    high = 8 * (MAX_INT_VARINT_BYTES - 1)
    window, size, zigzagged = f"{into}_window", f"{into}_size", f"{into}_zigzag"
    byte = [F.shiftright(F.col(window), high - 8 * i).bitwiseAND(0xFF) for i in range(MAX_INT_VARINT_BYTES)]
    length = F.when(byte[0] < 128, 1)
    z = byte[0].bitwiseAND(0x7F)
    for i in range(1, MAX_INT_VARINT_BYTES):
        length = length.when(byte[i] < 128, i + 1)
        z = z + F.when(F.col(size) > i, F.shiftleft(byte[i].bitwiseAND(0x7F), 7 * i)).otherwise(F.lit(0).cast("long"))
    out = (df.withColumn(window, F.conv(five, 16, 10).cast("long")).withColumn(size, length)
           .withColumn(zigzagged, F.when(F.col(size).isNotNull(), z)))
    zz = F.col(zigzagged)
    fits = zz <= UNSIGNED_32
    return out.withColumns({into: F.when(fits, F.shiftright(zz, 1).bitwiseXOR(-zz.bitwiseAND(1))),
                            f"{into}_end": F.when(fits, at + F.col(size))}).drop(window, size, zigzagged)


def decode_fields(df: DataFrame, payload: str, fields: Sequence[tuple[str, str]],
                  prefix: str = "") -> DataFrame:
    """Decode the Avro record in column ``payload`` into one column per field.

    Field types are ``int``, ``string`` and ``int?``, a union of null and int.
    Adds ``{prefix}<field>`` for every field (typed), ``_avro_end`` (bytes
    read) and ``_avro_ok`` (true when every field was read completely within
    the payload).  Fields from the first failure on are null.

    Each field's start is the previous field's end, kept as its own column, so
    the projections stay small and run in one generated-code stage.  The
    decoded row then passes through a one-element ``inline``: filters on the
    decoded fields stop there instead of being rewritten, through every
    projection, into one nested expression per field.
    """
    pos, ok = "_avro_pos", "_avro_ok"
    size = F.octet_length(F.col(payload)).cast("long")
    out = df.withColumns({pos: F.lit(0).cast("long"), ok: F.col(payload).isNotNull()})
    for index, (name, avro_type) in enumerate(fields):
        number, branch = f"_avro_n{index}", f"_avro_b{index}"
        if avro_type == "int?":
            out = _read_int(out, payload, F.col(pos), branch)
            out = _read_int(out, payload, F.col(f"{branch}_end"), number)
            absent = F.col(branch) == 0
            good = absent | ((F.col(branch) == 1) & F.col(number).isNotNull())
            decoded = F.when(~absent, F.col(number).cast("int"))
            end = F.when(absent, F.col(f"{branch}_end")).otherwise(F.col(f"{number}_end"))
        elif avro_type == "int":
            out = _read_int(out, payload, F.col(pos), number)
            good, decoded, end = F.col(number).isNotNull(), F.col(number).cast("int"), F.col(f"{number}_end")
        elif avro_type == "string":
            out = _read_int(out, payload, F.col(pos), number)
            start, length = F.col(f"{number}_end"), F.col(number)
            end = start + length
            good = (length >= 0) & (end <= size)
            decoded = F.substr(F.col(payload), (start + 1).cast("int"), length.cast("int")).cast("string")
        else:
            raise ValueError(f"unsupported Avro field type {avro_type!r}")
        good = F.col(ok) & F.coalesce(good, F.lit(False))
        out = out.withColumns({f"{prefix}{name}": F.when(good, decoded), ok: good,
                               pos: F.when(good, end).otherwise(F.col(pos))})
        out = out.drop(number, f"{number}_end", branch, f"{branch}_end")
    names = [f"{prefix}{n}" for n, _ in fields]
    record = F.struct(*[F.col(c) for c in names], F.col(ok).alias(ok), F.col(pos).alias("_avro_end"))
    keep = [c for c in df.columns]
    return out.select(*keep, F.inline(F.array(record)))


def decoded_struct(fields: Sequence[tuple[str, str]], prefix: str = "") -> Column:
    return F.struct(*[F.col(f"{prefix}{n}").alias(n) for n, _ in fields])
