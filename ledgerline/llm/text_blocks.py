"""Run a Python function over a text column in blocks of bounded size.

Spark splits the table into partitions and streams each one to Python as Arrow
batches; here every batch is cut further, so that a function never holds more
than a few million characters at once, unless one text alone is longer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.shipping import ship_with_tasks

Compute = Callable[[list[str]], list[pa.Array]]
BLOCK_BYTES = 4_000_000


def blocks(batch: pa.RecordBatch, column: int, block_bytes: int) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Consecutive slices of a batch with their texts; a null text is read as empty."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > block_bytes:
            part = batch.slice(start, i - start)
            yield part, [t or "" for t in part.column(column).to_pylist()]
            start, held = i, 0
        held += size
    if start < len(sizes):
        part = batch.slice(start)
        yield part, [t or "" for t in part.column(column).to_pylist()]


def add_from_text(df: DataFrame, text: str, fields: str, prepare: Callable[[], Compute],
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add the columns ``fields`` (DDL), computed from the text column by a Python function.

    ``prepare`` runs once per task and returns the function from a list of texts
    to one Arrow array per new column. All other columns pass through; one that
    has the name of a new column is replaced by it.
    """
    new = StructType.fromDDL(fields)
    source = df.withColumn("_text_read", F.col(text)) if text.lower() in {f.name.lower() for f in new} else df
    text_read = "_text_read" if source is not df else text
    source = source.drop(*new.names)
    at = [c.lower() for c in source.columns].index(text_read.lower())
    kept = [i for i, c in enumerate(source.columns) if c != "_text_read"]
    schema = StructType([source.schema[i] for i in kept] + new.fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part, texts in blocks(batch, at, block_bytes):
                yield pa.RecordBatch.from_arrays([part.column(i) for i in kept] + compute(texts), names)

    return source.mapInArrow(run, schema)


ship_with_tasks(__name__)
