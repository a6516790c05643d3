"""Binary message payloads (Avro datums and protocol-buffer messages) as typed columns, and back.

A payload holds one record without a header, so a declared schema says how to read it. Whole Arrow batches are decoded
a field at a time with numpy: each row has a position in the batch's bytes, and all rows read their next value together.
Fields may be ``string``, ``int``, ``bigint``, ``boolean`` or ``double``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KINDS = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}
#: How a protocol-buffer field of each type is laid out: 0 a number, 1 eight bytes, 2 a length and as many bytes.
WIRE = {"string": 2, "int": 0, "bigint": 0, "boolean": 0, "double": 1}


def _fields(schema: str) -> list[tuple[str, str]]:
    fields = [(f.name, f.dataType.simpleString()) for f in StructType.fromDDL(schema)]
    unknown = [f"{name} {kind}" for name, kind in fields if kind not in KINDS]
    if unknown:
        raise ValueError(f"payload fields of these types can't be read: {', '.join(unknown)}")
    return fields


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of ``sizes`` bytes from each start on, one row after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column and the bounds of its rows; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


class _Reader:
    """A position in the payload of every row; ``ok`` is false for rows whose payload turned out malformed."""

    def __init__(self, payloads: pa.Array):
        data, bounds = _bytes_of(payloads)
        self.data = np.append(data, np.zeros(8, np.uint8))  # so that rows at their end have something to look at
        self.at, self.end = bounds[:-1].copy(), bounds[1:]
        self.ok = pc.is_valid(payloads).to_numpy(zero_copy_only=False).copy()

    def skip(self, rows: np.ndarray, sizes) -> np.ndarray:
        """Where the next ``sizes`` bytes of the rows start; rows that have fewer left are malformed."""
        start = self.at.copy()
        fits = (sizes >= 0) & (sizes <= self.end - start)
        self.ok &= fits | ~rows
        self.at = np.where(rows & fits, start + sizes, start)
        return start

    def number(self, rows: np.ndarray) -> np.ndarray:
        """The next number of the rows, in groups of seven bits, lowest first."""
        value, more = np.zeros(len(rows), np.uint64), rows & self.ok
        for shift in range(0, 70, 7):
            byte = self.data[self.skip(more, 1)]
            more = more & self.ok
            value |= np.where(more, byte & 127, 0).astype(np.uint64) << np.uint64(shift)
            more = more & (byte > 127)
            if not more.any():
                break
        self.ok &= ~more
        return value

    def doubles(self, starts: np.ndarray) -> np.ndarray:
        return self.data[np.minimum(starts, len(self.data) - 8)[:, None] + np.arange(8)].copy().view("<f8")[:, 0]

    def column(self, kind: str, value: np.ndarray, sizes: np.ndarray) -> pa.Array:
        if kind != "string":
            return pa.array(value.astype(KINDS[kind].to_pandas_dtype()))
        sizes = np.where(self.ok, sizes, 0)
        bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
        return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(bounds), pa.py_buffer(self.data[_spread(value, sizes)]))


def _signed(value: np.ndarray) -> np.ndarray:
    """Avro numbers alternate between signs: 0, -1, 1, -2 and so on."""
    return (value >> np.uint64(1)).astype(np.int64) ^ -(value & np.uint64(1)).astype(np.int64)


def _read_avro(r: _Reader, fields: list[tuple[str, str]]) -> list[tuple]:
    found, none = [], np.zeros(len(r.ok), np.int64)
    for _, kind in fields:
        if kind == "double":
            found.append((r.doubles(r.skip(r.ok, 8)), none))
        elif kind == "boolean":
            found.append((r.data[r.skip(r.ok, 1)], none))
        else:
            value = _signed(r.number(r.ok))
            if kind == "int":
                r.ok &= value == value.astype(np.int32)
            found.append((r.skip(r.ok, value), value) if kind == "string" else (value, none))
    r.ok &= r.at == r.end
    return found


def _read_protobuf(r: _Reader, fields: list[tuple[str, str]]) -> list[tuple]:
    none = np.zeros(len(r.ok), np.int64)
    found = [(none.astype(float) if kind == "double" else none, none) for _, kind in fields]
    while (left := r.ok & (r.at < r.end)).any():
        tag = r.number(left)
        field, wire = tag >> np.uint64(3), np.where(left, tag & np.uint64(7), 9)
        r.ok &= np.isin(wire, (0, 1, 2, 5, 9)) & ((field > 0) | ~left)
        number = r.number((wire == 0) | (wire == 2)).astype(np.int64)
        sizes = np.select([wire == 1, wire == 2, wire == 5], [8, number, 4], 0)
        start = r.skip(left & r.ok, sizes)
        for i, (_, kind) in enumerate(fields):
            hit = left & r.ok & (field == i + 1) & (wire == WIRE[kind])
            if hit.any():
                value = {0: lambda: number, 1: lambda: r.doubles(start), 2: lambda: start}[WIRE[kind]]()
                found[i] = np.where(hit, value, found[i][0]), np.where(hit, sizes, found[i][1])
    return found


READERS = {"avro": _read_avro, "protobuf": _read_protobuf}


def decode_payloads(payload: Column, encoding: str, schema: str) -> Column:
    """The record in each payload as a struct of the fields of ``schema``, in the order the payloads have them.

    ``encoding`` is ``avro`` (one datum; every field is there) or ``protobuf`` (fields are numbered from 1 in the order
    of ``schema``; a missing one has its default, of a repeated one the last counts, and others are passed over).
    A null or malformed payload gives a null struct. Texts aren't checked to be valid UTF-8.
    """
    fields, read = _fields(schema), READERS[encoding]

    def decode(payloads: pa.Array) -> pa.Array:
        r = _Reader(payloads)
        found = read(r, fields)
        columns = [r.column(kind, *values) for (_, kind), values in zip(fields, found)]
        return pa.StructArray.from_arrays(columns, [name for name, _ in fields], mask=pa.array(~r.ok))

    return F.arrow_udf(decode, StructType.fromDDL(schema))(payload)


def _number_bytes(value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    groups = value.astype(np.uint64)[:, None] >> np.arange(0, 70, 7, dtype=np.uint64)
    sizes = np.maximum((groups > 0).sum(axis=1), 1)
    place = np.arange(10)
    last = place == sizes[:, None] - 1
    return ((groups & np.uint64(127)) | np.where(last, 0, 128).astype(np.uint64)).astype(np.uint8)[place < sizes[:, None]], sizes


def _written(column: pa.Array, kind: str, encoding: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """The pieces that make up a field: for each, the bytes of all rows and each row's share of them."""
    n = len(column)
    if kind == "string":
        data, bounds = _bytes_of(column)
        sizes = np.diff(bounds)
        return [_number_bytes(sizes * 2 if encoding == "avro" else sizes), (data[bounds[0] : bounds[-1]], sizes)]
    value = pc.fill_null(column, False if kind == "boolean" else 0).to_numpy(zero_copy_only=False)
    if kind == "double":
        return [(value.astype("<f8").view(np.uint8), np.full(n, 8))]
    value = value.astype(np.int64)
    return [_number_bytes((value << 1) ^ (value >> 63) if encoding == "avro" and kind != "boolean" else value)]


def encode_payloads(record: Column, encoding: str, schema: str) -> Column:
    """Payloads of the structs in ``record``, the reverse of :func:`decode_payloads`.

    ``schema`` names the struct's fields in order. A null field is written as its type's default (empty, 0 or false),
    which protocol-buffer messages leave out. A null struct gives a null payload.
    """
    fields = _fields(schema)

    def encode(records: pa.Array) -> pa.Array:
        pieces = []
        for i, ((_, kind), column) in enumerate(zip(fields, records.flatten())):
            own = _written(column, kind, encoding)
            if encoding == "protobuf":
                tag, size = _number_bytes(np.full(len(column), (i + 1) << 3 | WIRE[kind]))
                own.insert(0, (tag, size))
                bits = own[-1][1] if kind == "string" else pc.fill_null(column, False if kind == "boolean" else 0).to_numpy(zero_copy_only=False)
                there = (bits.view(np.int64) if kind == "double" else bits) != 0  # -0.0 isn't the default
                own = [(data[np.repeat(there, sizes)], np.where(there, sizes, 0)) for data, sizes in own]
            pieces += own
        sizes = np.sum([size for _, size in pieces], axis=0, dtype=np.int64)
        bounds = np.append(0, np.cumsum(sizes))
        out, at = np.empty(bounds[-1], np.uint8), bounds[:-1].copy()
        for data, size in pieces:
            out[_spread(at, size)] = data
            at += size
        payloads = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(out)])
        return pc.if_else(pc.is_valid(records), payloads, None)

    return F.arrow_udf(encode, "binary")(record)
