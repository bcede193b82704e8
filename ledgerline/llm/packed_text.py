"""Compress texts one by one before they are shuffled, and restore them behind the shuffle.

Long texts make up nearly all of what a shuffle writes; packed, they take about
half of what Spark's own fast compression leaves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from ..functions.shipping import ship_with_tasks

#: Rows handled at a time: unpacked texts take several times the room of packed ones.
ROWS = 500


def _each(df: DataFrame, columns: list[str], kind: DataType, to: pa.DataType,
          prepare: Callable[[], Callable]) -> DataFrame:
    """Replace the values of some columns by a function of each value; nulls stay."""
    places = [df.columns.index(c) for c in columns]
    schema = StructType([StructField(f.name, kind) if i in places else f for i, f in enumerate(df.schema)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        change = prepare()
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, b.num_rows, ROWS)):
            values = list(batch.columns)
            for i in places:
                values[i] = pa.array([None if v is None else change(v) for v in values[i].to_pylist()], to)
            yield pa.RecordBatch.from_arrays(values, schema.names)

    return df.mapInArrow(run, schema)


def pack(df: DataFrame, *columns: str) -> DataFrame:
    """The same rows with the text in ``columns`` compressed to binary."""
    def prepare():
        compress = zstandard.ZstdCompressor().compress
        return lambda text: compress(text.encode("utf-8", "surrogatepass"))

    return _each(df, list(columns), BinaryType(), pa.binary(), prepare)


def unpack(df: DataFrame, *columns: str) -> DataFrame:
    """The same rows with packed ``columns`` as text again."""
    def prepare():
        decompress = zstandard.ZstdDecompressor().decompress
        return lambda packed: decompress(packed).decode("utf-8", "surrogatepass")

    return _each(df, list(columns), StringType(), pa.string(), prepare)


ship_with_tasks(__name__)
