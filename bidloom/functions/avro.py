"""Avro binary encoding and decoding for flat records.

Spark's Avro module is an optional package that many clusters lack. The encoders here take and return
SQL expressions. Decoding requires tracking a byte offset per row, which is much faster in NumPy than in SQL.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, make_valid_utf8, struct, when

from bidloom.functions.evaluation import pushdown_barrier

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _encode_varint(unsigned: str, bytes_left: int, shift: int = 0) -> str:
    shifted = f"shiftrightunsigned({unsigned}, {shift})"
    last_byte = f"unhex(hex({shifted}))"
    if bytes_left == 1:
        return last_byte
    multi_byte = f"concat(unhex(hex(({shifted} & 127) | 128)), {_encode_varint(unsigned, bytes_left - 1, shift + 7)})"
    return f"if(({shifted} & -128) = 0, {last_byte}, {multi_byte})"


def _encode_zigzag(number: str) -> str:
    return f"(shiftleft(bigint({number}), 1) ^ shiftright(bigint({number}), 63))"


def encode_long(number: str) -> str:
    return _encode_varint(_encode_zigzag(number), 10)


def encode_int(number: str) -> str:
    return _encode_varint(_encode_zigzag(number), 5)


def encode_string(text: str) -> str:
    return f"concat({encode_int(f'octet_length({text})')}, binary({text}))"


def _reverse_bytes(bits: str) -> str:
    return f"bigint(java_method('java.lang.Long', 'reverseBytes', {bits}))"


def encode_double(number: str) -> str:
    bits = f"bigint(java_method('java.lang.Double', 'doubleToLongBits', {number}))"
    return (
        f"if({number} IS NULL, NULL, unhex(lpad(hex({_reverse_bytes(bits)}), 16, '0')))"
    )


def encode_enum(symbol: str, symbols: Sequence[str]) -> str:
    """Encode an enum value as its index, or null if it is not in ``symbols``."""
    symbol_literals = ", ".join(f"'{name}'" for name in symbols)
    return encode_int(
        f"nullif(array_position(array({symbol_literals}), {symbol}), 0) - 1"
    )


def encode_optional(value: str, encode: Callable[[str], str]) -> str:
    """Encode a union of null and one other type, with null as the first branch."""
    return f"if({value} IS NULL, X'00', concat(X'02', {encode(value)}))"


class _BatchReader:
    """Vectorized reader that decodes one field at a time across a batch. ``ok`` is false for truncated records."""

    def __init__(self, records: pa.Array) -> None:
        non_null_records = pa.concat_arrays(
            [records.fill_null(b"").cast(pa.large_binary())]
        )
        _, offsets_buffer, data_buffer = non_null_records.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64, len(records) + 1)
        self._data = np.pad(np.frombuffer(data_buffer or b"", np.uint8), (0, 8))
        self._at, self._end = offsets[:-1], offsets[1:]
        self.ok = np.ones(len(records), bool)

    def _advance(self, sizes: np.ndarray | int) -> np.ndarray:
        self.ok &= (sizes >= 0) & (sizes <= self._end - self._at)
        start, self._at = self._at, self._at + sizes * self.ok
        return start

    def long(self) -> np.ndarray:
        bits = np.zeros(len(self.ok), np.uint64)
        has_more = self.ok.copy()
        for shift in range(0, 64, 7):
            byte = self._data[self._advance(has_more)] * (has_more & self.ok)
            bits |= (byte & 127).astype(np.uint64) << shift
            has_more = byte > 127
            if not has_more.any():
                break
        self.ok &= ~has_more
        return (bits >> 1).view(np.int64) ^ -(bits & 1).view(np.int64)

    def string(self) -> pa.Array:
        start = self._advance(self.long())
        offsets = np.append(np.column_stack([start, self._at]), len(self._data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)[
            ::2
        ].cast(pa.binary())

    def double(self) -> np.ndarray:
        return self._data[self._advance(8)[:, None] + np.arange(8)].view("<f8").ravel()


def with_decoded_record(
    df: DataFrame, output_col: str, encoded_expr: str, fields: Mapping[str, str]
) -> DataFrame:
    """Add a decoded struct of string, long and double fields; null for truncated data or a negative length."""

    @arrow_udf(
        ", ".join(
            f"{field} {avro_type.replace('string', 'binary')}"
            for field, avro_type in fields.items()
        )
    )
    def decode_batch(records: pa.Array) -> pa.Array:
        reader = _BatchReader(records)
        values = [getattr(reader, avro_type)() for avro_type in fields.values()]
        return pa.StructArray.from_arrays(
            values, list(fields), mask=pa.array(~reader.ok)
        )

    raw = col(output_col)
    values = (
        (
            make_valid_utf8(raw[field].cast("string"))
            if avro_type == "string"
            else raw[field]
        ).alias(field)
        for field, avro_type in fields.items()
    )
    decoded = df.select(
        "*", pushdown_barrier(decode_batch(expr(encoded_expr))).alias(output_col)
    )
    return decoded.withColumn(output_col, when(raw.isNotNull(), struct(*values)))
