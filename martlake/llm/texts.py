"""Shared pieces of the text operators: word rules, Arrow column helpers and stored intermediates.

A word is a run of characters other than the space and the five ASCII
controls from tab to carriage return. ``bytes.split()`` cuts UTF-8 at exactly
those six, so Python code works on the encoded text without decoding it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlake.sources.warehouse import scratch_root

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\v\f\r"
BATCH_BYTES = 8 * 1024 * 1024


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, prefixed until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def _slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``size`` bytes in ``column``, one row at least."""
    rows = max(1, int(batch.num_rows * size / max(1, batch.column(column).nbytes)))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def add_columns(
    df: DataFrame,
    column: str,
    fields: list[T.StructField],
    compute: Callable[[pa.Array], list],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """``df`` with the columns that ``compute`` makes from one of its columns, batch by batch.

    ``compute`` takes the column as an Arrow array and returns one Arrow array
    or list per field. It gets about ``batch_bytes`` of the column at a time.
    """
    names = [*df.columns, *(f.name for f in fields)]
    types = [_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, column, batch_bytes):
                made = [pa.array(x, t) for x, t in zip(compute(part.column(column)), types)]
                yield pa.RecordBatch.from_arrays([*part.columns, *made], names=names)

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *fields]))


def _arrow_type(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow_type(kind.elementType))
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
            "boolean": pa.bool_(), "binary": pa.binary()}[kind.simpleString()]


def byte_characters() -> dict[str, int]:
    """Character of a byte-level vocabulary to the byte it stands for.

    Printable characters of Latin-1 stand for themselves, and those from 256 on for all other bytes in order.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def encoded(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8; NULL reads as empty."""
    return [x or b"" for x in texts.cast(pa.binary()).to_pylist()]


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    The copy survives lost executors, is computed once however often it is
    read, and has a known size, by which Spark decides whether to broadcast it.
    """
    path = f"{scratch_root(df.sparkSession)}/llm-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
