"""Numbered outputs of a streaming query whose tables appear together or not at all.

A batch writes all of its tables into a folder of its own, which one rename then moves
to its number. So a crash at any moment leaves either the whole batch or nothing of
it, and a batch that runs again finds its number taken and writes nothing. The rename
must be atomic, as it is on HDFS and on local disks.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..plans.storage import exists, file_system, join_path

#: After so many batches all current rows are written together, and earlier updates are read no more.
SNAPSHOT_EVERY = 50
SNAPSHOT = "_all"
COMPACTED = "_compacted"


class Batches:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def path(self, number: int, table: str = "") -> str:
        return join_path(self.folder, f"{number:010d}", table) if table else join_path(self.folder, f"{number:010d}")

    def numbers(self, upto: int | None = None) -> list[int]:
        """The numbers of all published batches, in order."""
        fs, folder = file_system(self.spark, self.folder)
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(n) for n in names if n.isdigit() and (upto is None or int(n) <= upto))

    def last(self) -> int:
        return max(self.numbers(), default=-1)

    def publish(self, number: int, tables: dict[str, DataFrame]) -> None:
        """Write the tables of a batch, with its number as ``batch_id``; nothing happens if it is published already."""
        if not exists(self.spark, self.path(number)):
            self._move({t: rows.withColumn("batch_id", F.lit(number).cast("bigint")) for t, rows in tables.items()},
                       self.path(number))

    def compact(self, number: int, tables: dict[str, DataFrame]) -> None:
        """Write what still counts of the batches up to ``number``; readers of all batches take this instead of them.

        The rows keep their ``batch_id``. The batches themselves stay for queries that
        have not followed them yet, and can be deleted once all have.
        """
        if not exists(self.spark, self._compacted_path(number)):
            fs, folder = file_system(self.spark, join_path(self.folder, COMPACTED))
            fs.mkdirs(folder)
            self._move(tables, self._compacted_path(number))

    def _compacted_path(self, number: int) -> str:
        return join_path(self.folder, COMPACTED, f"{number:010d}")

    def _compacted(self, table: str, upto: int | None) -> int:
        """The last batch whose compaction holds ``table``; -1 if there is none."""
        done = Batches(self.spark, join_path(self.folder, COMPACTED)).numbers(upto)
        return next((n for n in reversed(done) if exists(self.spark, join_path(self._compacted_path(n), table))), -1)

    def _move(self, tables: dict[str, DataFrame], path: str) -> None:
        staging = join_path(self.folder, "_staging", uuid.uuid4().hex)
        for name, rows in tables.items():
            rows.write.option("compression", "zstd").parquet(join_path(staging, name))
        fs, made = file_system(self.spark, staging)
        if not fs.rename(made, file_system(self.spark, path)[1]):
            raise OSError(f"could not move {staging} to {path}")

    def parts(self, table: str, after: int = -1, upto: int | None = None) -> list[str]:
        """Where ``read`` finds its rows. In a single part no row is replaced by another."""
        paths = []
        if after < 0 and (after := self._compacted(table, upto)) >= 0:
            paths.append(join_path(self._compacted_path(after), table))
        return paths + [self.path(n, table) for n in self.numbers(upto) if n > after]

    def read(self, table: str, schema: str, after: int = -1, upto: int | None = None) -> DataFrame:
        """The rows of ``table`` from all batches behind ``after``, up to ``upto``, with their ``batch_id``."""
        paths = self.parts(table, after, upto)
        schema += ", batch_id bigint"
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)  # so Spark plans no joins with it
        return self.spark.read.schema(schema).parquet(*paths)

    def _snapshot(self, table: str, upto: int | None) -> int:
        return next((n for n in reversed(self.numbers(upto)) if exists(self.spark, self.path(n, table + SNAPSHOT))), -1)

    def updating(self, table: str, schema: str, keys: Sequence[str], rows: DataFrame) -> dict[str, DataFrame]:
        """The tables to publish for new ``rows`` of some keys; now and then with a snapshot of all keys."""
        held = self._snapshot(table, None)
        if len([n for n in self.numbers() if n > held]) + 1 < SNAPSHOT_EVERY:
            return {table: rows}
        others = self.current(table, schema, keys).join(rows.select(*keys).distinct(), list(keys), "left_anti")
        return {table: rows, table + SNAPSHOT: others.select(*rows.columns).unionByName(rows)}

    def current(self, table: str, schema: str, keys: Sequence[str], upto: int | None = None,
                numbered: bool = False) -> DataFrame:
        """The rows of each key from the last batch that wrote any (``numbered``: with its ``batch_id``)."""
        held = self._snapshot(table, upto)
        if self._compacted(table, upto) >= held:
            held = -1
        rows = self.read(table, schema, held, upto)
        if held >= 0:
            rows = rows.unionByName(self.spark.read.schema(schema + ", batch_id bigint").parquet(
                self.path(held, table + SNAPSHOT)))
        if len(self.parts(table, held, upto)) + (held >= 0) < 2:
            return rows if numbered else rows.drop("batch_id")
        last = F.max("batch_id").over(Window.partitionBy(*keys))
        return rows.withColumn("_last", last).where(F.col("batch_id") == F.col("_last")).drop(
            "_last", *([] if numbered else ["batch_id"]))
