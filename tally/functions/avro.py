"""Avro binary encoding for flat records, run over Arrow batches.

Spark's Avro functions need the spark-avro package, which a cluster may not
ship; this kernel covers the flat records the message topics use: ``int``,
``long`` (zig-zag varints), ``float``, ``double`` (little-endian IEEE),
``string`` (length-prefixed UTF-8), ``boolean`` and the nullable union
``["null", X]`` (branch index, then the value).  It runs inside
``mapInArrow`` tasks, so Spark partitions the work.

A schema here is a list of ``(name, type, nullable)`` triples, in field order.
``encode_arrow`` and ``decode_arrow`` write and read one field of all records of an
Arrow batch at a time with NumPy; ``encode_record`` and ``decode_record`` are the plain
one-record forms of the same encoding.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

INT_RANGE = (-(2**31), 2**31 - 1)
LONG_RANGE = (-(2**63), 2**63 - 1)

ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
}


class AvroError(ValueError):
    pass


def zigzag_varint(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def read_varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    z = 0
    shift = 0
    for i in range(max_bytes):
        if pos >= len(buf):
            raise AvroError("truncated varint")
        b = buf[pos]
        pos += 1
        z |= (b & 0x7F) << shift
        if not b & 0x80:
            if z >> 64:
                break
            return (z >> 1) ^ -(z & 1), pos
        shift += 7
    raise AvroError("varint too long")


def _encode_value(kind: str, v, out: bytearray) -> None:
    if kind == "int":
        if not INT_RANGE[0] <= v <= INT_RANGE[1]:
            raise AvroError("int out of range")
        out += zigzag_varint(int(v))
    elif kind == "long":
        out += zigzag_varint(int(v))
    elif kind == "float":
        out += struct.pack("<f", v)
    elif kind == "double":
        out += struct.pack("<d", v)
    elif kind == "string":
        data = v.encode("utf-8")
        out += zigzag_varint(len(data))
        out += data
    elif kind == "boolean":
        out.append(1 if v else 0)
    else:
        raise AvroError(f"unsupported type {kind}")


def encode_record(fields: Sequence[tuple[str, str, bool]], values: Sequence) -> bytes:
    out = bytearray()
    for (name, kind, nullable), v in zip(fields, values):
        if nullable:
            if v is None:
                out.append(0)
                continue
            out.append(2)
        elif v is None:
            raise AvroError(f"{name} is null")
        _encode_value(kind, v, out)
    return bytes(out)


def _decode_value(kind: str, buf: bytes, pos: int):
    if kind == "int":
        v, pos = read_varint(buf, pos, 5)
        if not INT_RANGE[0] <= v <= INT_RANGE[1]:
            raise AvroError("int out of range")
        return v, pos
    if kind == "long":
        return read_varint(buf, pos, 10)
    if kind == "float":
        if pos + 4 > len(buf):
            raise AvroError("truncated float")
        return struct.unpack_from("<f", buf, pos)[0], pos + 4
    if kind == "double":
        if pos + 8 > len(buf):
            raise AvroError("truncated double")
        return struct.unpack_from("<d", buf, pos)[0], pos + 8
    if kind == "string":
        n, pos = read_varint(buf, pos, 10)
        if n < 0 or pos + n > len(buf):
            raise AvroError("truncated string")
        try:
            return buf[pos : pos + n].decode("utf-8"), pos + n
        except UnicodeDecodeError as exc:
            raise AvroError("string is not UTF-8") from exc
    if kind == "boolean":
        if pos >= len(buf) or buf[pos] > 1:
            raise AvroError("bad boolean")
        return bool(buf[pos]), pos + 1
    raise AvroError(f"unsupported type {kind}")


def decode_record(fields: Sequence[tuple[str, str, bool]], buf: bytes, pos: int = 0) -> list:
    """Decode one record that must use every byte from ``pos`` on."""
    values = []
    for _name, kind, nullable in fields:
        if nullable:
            branch, pos = read_varint(buf, pos, 10)
            if branch == 0:
                values.append(None)
                continue
            if branch != 1:
                raise AvroError("bad union branch")
        v, pos = _decode_value(kind, buf, pos)
        values.append(v)
    if pos != len(buf):
        raise AvroError("bytes left over")
    return values


# ---------------------------------------------------------------- whole batches
#
# The bytes of a field are a flat array with the number of bytes of each row.

Pieces = tuple[np.ndarray, np.ndarray]


def _positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all bytes of ranges that start at ``starts``, one range after another."""
    first = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - first, lengths)


def _interleaved(fields: list[Pieces]) -> Pieces:
    """Rows that hold the bytes of several fields, one field after another."""
    lengths = sum(n for _, n in fields)
    out = np.empty(int(lengths.sum()), np.uint8)
    at = np.cumsum(lengths) - lengths
    for flat, n in fields:
        out[_positions(at, n)] = flat
        at = at + n
    return out, lengths


def _varints(values: np.ndarray) -> Pieces:
    v = values.astype(np.int64)
    rest = ((v << 1) ^ (v >> 63)).view(np.uint64)[:, None] >> (np.arange(10, dtype=np.uint64) * np.uint64(7))
    used = rest != 0
    used[:, 0] = True
    more = np.concatenate([used[:, 1:], np.zeros((len(v), 1), bool)], axis=1)
    data = ((rest & np.uint64(0x7F)) | (more.astype(np.uint64) << np.uint64(7))).astype(np.uint8)
    return data[used], used.sum(axis=1)


def _binary_parts(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array, and the offsets of its values; null is empty."""
    arr = pa.compute.fill_null(arr.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(arr.buffers()[1], dtype=np.int64)[arr.offset : arr.offset + len(arr) + 1]
    raw = arr.buffers()[2]
    return np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8), offsets


def _encoded(arr: pa.Array, kind: str) -> Pieces:
    if kind in ("int", "long"):
        return _varints(np.asarray(pa.compute.fill_null(arr, 0).cast(pa.int64())))
    if kind in ("float", "double"):
        values = np.asarray(pa.compute.fill_null(arr.cast(pa.float64()), 0.0)).astype("<f4" if kind == "float" else "<f8")
        return values.view(np.uint8), np.full(len(arr), values.itemsize)
    if kind == "boolean":
        return np.asarray(pa.compute.fill_null(arr, False)).astype(np.uint8), np.ones(len(arr), np.int64)
    if kind == "string":
        data, offsets = _binary_parts(arr)
        return _interleaved([_varints(np.diff(offsets)), (data[offsets[0] : offsets[-1]], np.diff(offsets))])
    raise AvroError(f"unsupported type {kind}")


def encode_arrow(batch: pa.RecordBatch, fields: Sequence[tuple[str, str, bool]]) -> pa.Array:
    """The Avro binary of every row's record, as one binary array.

    Rows must be encodable (non-nullable fields present, ints in range).
    """
    pieces = []
    for name, kind, nullable in fields:
        arr = batch.column(batch.schema.get_field_index(name))
        flat, lengths = _encoded(arr, kind)
        if nullable:
            present = np.asarray(arr.is_valid())
            pieces.append((np.where(present, 2, 0).astype(np.uint8), np.ones(len(arr), np.int64)))
            flat, lengths = flat[np.repeat(present, lengths)], lengths * present
        pieces.append((flat, lengths))
    payload, lengths = _interleaved(pieces)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(payload)])


def encode_batches(batches: Iterator[pa.RecordBatch], fields, keep: Sequence[str] = (), name: str = "value"):
    """``mapInArrow`` body: the columns in ``keep`` plus the encoded record as ``name``."""
    for batch in batches:
        values = encode_arrow(batch, fields).cast(pa.binary())
        arrays = [batch.column(batch.schema.get_field_index(k)) for k in keep]
        yield pa.RecordBatch.from_arrays(arrays + [values], names=list(keep) + [name])


def _valid_utf8(values: pa.Array) -> np.ndarray:
    """Which binary values are UTF-8; halves are looked at apart until the others are found."""
    try:
        values.cast(pa.string())
        return np.ones(len(values), bool)
    except pa.ArrowInvalid:
        if len(values) == 1:
            return np.zeros(1, bool)
        half = len(values) // 2
        return np.concatenate([_valid_utf8(values[:half]), _valid_utf8(values[half:])])


class _Reader:
    """The records of a batch, read field by field; rows with an error are left where it occurred."""

    def __init__(self, values: pa.Array, skip: int) -> None:
        self.data, offsets = _binary_parts(values)
        self.at, self.end = offsets[:-1] + skip, offsets[1:]
        self.reasons: list[str | None] = [None]
        self.error = np.zeros(len(values), np.int64)
        self.fail(~np.asarray(values.is_valid()), "null value")
        self.fail(self.at > self.end, "value too short")

    def fail(self, rows: np.ndarray, reason: str) -> None:
        rows = rows & self.good()
        if rows.any():
            self.error[rows] = len(self.reasons)
            self.reasons.append(reason)

    def good(self) -> np.ndarray:
        return self.error == 0

    def bytes(self, rows: np.ndarray, size: int) -> np.ndarray:
        """The next bytes of some rows, a row of the result each."""
        where = self.at[rows][:, None] + np.arange(size)
        self.at[rows] += size
        return self.data[where]

    def varints(self, rows: np.ndarray, size: int) -> np.ndarray:
        value, more = np.zeros(len(rows), np.uint64), rows & self.good()
        for i in range(size):
            self.fail(more & (self.at >= self.end), "truncated varint")
            more &= self.good()
            byte = self.bytes(more, 1)[:, 0].astype(np.uint64)
            value[more] |= (byte & np.uint64(0x7F)) << np.uint64(7 * i)
            if i == 9:
                self.fail(_where(more, byte > 1), "varint too long")
            more[more] = byte >= 0x80
        self.fail(more, "varint too long")
        return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)

    def field(self, kind: str, rows: np.ndarray) -> pa.Array:
        """The values of some rows' next field; null in all other rows."""
        if kind in ("int", "long"):
            values = self.varints(rows, 5 if kind == "int" else 10)
            if kind == "int":
                self.fail(rows & ((values < INT_RANGE[0]) | (values > INT_RANGE[1])), "int out of range")
                values = values.astype(np.int32)
        elif kind in ("float", "double"):
            size = 4 if kind == "float" else 8
            self.fail(rows & (self.at + size > self.end), f"truncated {kind}")
            values = np.zeros(len(rows), f"<f{size}")
            rows = rows & self.good()
            values[rows] = self.bytes(rows, size).view(f"<f{size}")[:, 0]
        elif kind == "boolean":
            self.fail(rows & (self.at >= self.end), "bad boolean")
            values = np.zeros(len(rows), np.uint8)
            rows = rows & self.good()
            values[rows] = self.bytes(rows, 1)[:, 0]
            self.fail(rows & (values > 1), "bad boolean")
            values = values == 1
        elif kind == "string":
            return self._strings(rows)
        else:
            raise AvroError(f"unsupported type {kind}")
        return pa.array(values, ARROW_TYPES[kind], mask=~(rows & self.good()))

    def _strings(self, rows: np.ndarray) -> pa.Array:
        lengths = self.varints(rows, 10)
        self.fail(rows & ((lengths < 0) | (lengths > self.end - self.at)), "truncated string")
        lengths = np.where(rows & self.good(), lengths, 0)
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        flat = np.ascontiguousarray(self.data[_positions(self.at, lengths)])
        self.at = self.at + lengths
        values = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
        self.fail(rows & ~_valid_utf8(values), "string is not UTF-8")
        wanted = pa.array(rows & self.good())
        return pa.compute.if_else(wanted, values, pa.scalar(None, pa.large_binary())).cast(pa.string())


def _where(rows: np.ndarray, found: np.ndarray) -> np.ndarray:
    """``found``, which says something about ``rows`` only, as a mask of all rows."""
    out = rows.copy()
    out[rows] = found
    return out


def decode_arrow(values: pa.Array, fields: Sequence[tuple[str, str, bool]], skip: int = 0) -> tuple[list[pa.Array], pa.Array]:
    """The fields of every value's record, which begins after ``skip`` bytes, and why a value is not one."""
    reader = _Reader(values, skip)
    columns = []
    for _name, kind, nullable in fields:
        rows = reader.good()
        if nullable:
            branch = reader.varints(rows, 10)
            reader.fail(rows & (branch != 0) & (branch != 1), "bad union branch")
            rows = reader.good() & (branch == 1)
        columns.append(reader.field(kind, rows))
    reader.fail(reader.at != reader.end, "bytes left over")
    good = pa.array(reader.good())
    columns = [pa.compute.if_else(good, c, pa.scalar(None, c.type)) for c in columns]
    return columns, pa.array(reader.reasons, pa.string()).take(pa.array(reader.error))


def decode_batches(batches: Iterator[pa.RecordBatch], fields, value_column: str = "value", skip: int = 0):
    """``mapInArrow`` body: decode ``value_column`` (after ``skip`` header bytes) into typed fields.

    A null, short, malformed or over-long value gives null fields and an
    ``error`` text; other columns pass through.
    """
    for batch in batches:
        columns, errors = decode_arrow(batch[value_column], fields, skip)
        keep = [n for n in batch.schema.names if n != value_column]
        names = [*keep, *(f[0] for f in fields), "error"]
        yield pa.RecordBatch.from_arrays([*(batch[n] for n in keep), *columns, errors], names=names)


def decode_versioned(
    batches: Iterator[pa.RecordBatch], schemas: dict[int, Sequence], version_column: str, value_column: str = "value", skip: int = 0
):
    """``mapInArrow`` body: decode each value with the schema that its version names.

    Fields that a version lacks are null.  Values of a version that has no schema get null
    fields and no ``error``; other columns pass through.
    """
    kinds = {name: kind for fields in schemas.values() for name, kind, _ in fields}
    for batch in batches:
        keep = [n for n in batch.schema.names if n != value_column]
        version = pa.compute.fill_null(batch[version_column], -1)
        known = pa.array(list(schemas), version.type)
        parts = [(fields, pa.compute.equal(version, pa.scalar(v, version.type))) for v, fields in schemas.items()]
        parts.append(([], pa.compute.invert(pa.compute.is_in(version, known))))
        for fields, rows in parts:
            part = batch.filter(rows)
            columns, errors = decode_arrow(part[value_column], fields, skip)
            found = dict(zip((f[0] for f in fields), columns))
            if not fields:
                errors = pa.nulls(len(part), pa.string())
            decoded = [found.get(n, pa.nulls(len(part), ARROW_TYPES[kind])) for n, kind in kinds.items()]
            yield pa.RecordBatch.from_arrays([*(part[n] for n in keep), *decoded, errors], names=[*keep, *kinds, "error"])
