"""Remove lines that many documents repeat, with an index that documents can join and leave.

A line is known by a 128-bit digest of its text without case and outer white space.
The index holds three tables:

* ``lines``: which document holds which line;
* ``counts``: how many documents hold a line, and the last of them;
* ``filters``: one cuckoo filter a shard, with the lines that enough documents hold.

The filters take two bytes a line and answer for nearly all lines that they are not
repeated; only the others are looked up in the exact counts. Fingerprints can be taken
out of a cuckoo filter again, so a document that leaves brings back exactly the lines
that were dropped on its account.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .tables import keep
from .text_blocks import BLOCK_BYTES, blocks

#: A line counts from this many code points on, and is dropped from this many documents on.
LEAST_LENGTH, LEAST_DOCUMENTS = 20, 3
#: Filters of the index, and bytes of filters that a task holds at a time.
SHARDS, FILTER_BYTES = 64, 64_000_000
#: A line of very many documents is looked up in as many places.
SPREAD = 16
_SPACE = b" \t\n\x0b\x0c\r"
_SLOTS, _MOVES = 4, 500


def line_key(line: bytes) -> bytes | None:
    """The digest of a line in lower case (A-Z only); None for one too short to count."""
    line = line.strip(_SPACE)
    if len(line) < LEAST_LENGTH or not line.isascii() and len(line.decode("utf-8", "surrogatepass")) < LEAST_LENGTH:
        return None
    return xxhash.xxh3_128_digest(line)


class CuckooFilter:
    """A set of keys as 16-bit fingerprints, each in one of two buckets; fingerprints can be taken out again."""

    def __init__(self, table: np.ndarray):
        self.table = table

    @staticmethod
    def holding(keys: list[bytes], spare: float = 1.5) -> CuckooFilter:
        """A filter of these distinct keys, with room for half as many more."""
        buckets = 1 << max(1, int(np.ceil(np.log2(max(1, len(keys)) * spare / _SLOTS))))
        while True:
            made = CuckooFilter(np.zeros((buckets, _SLOTS), "<u2"))
            if all(map(made.add, keys)):
                return made
            buckets *= 2

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint and both buckets of keys, given as rows of two 64-bit numbers."""
        marks = keys[:, 0] % np.uint64(65535) + np.uint64(1)
        first = keys[:, 1] & np.uint64(len(self.table) - 1)
        return marks, first, self.other(first, marks)

    def other(self, bucket: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return bucket ^ (marks * np.uint64(0x5BD1E995) & np.uint64(len(self.table) - 1))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self.places(keys)
        marks = marks[:, None]
        return (self.table[first] == marks).any(axis=1) | (self.table[second] == marks).any(axis=1)

    def _slot(self, bucket: int, mark: int) -> int:
        found = np.flatnonzero(self.table[bucket] == mark)
        return int(found[0]) if len(found) else -1

    def add(self, key: bytes) -> bool:
        """Whether the key found room; if not, the filter must be made anew, larger."""
        marks, *both = self.places(np.frombuffer(key, "<u8").reshape(1, 2))
        mark, buckets = marks[0], [int(b[0]) for b in both]
        for bucket in buckets:
            if (slot := self._slot(bucket, 0)) >= 0:
                self.table[bucket, slot] = mark
                return True
        bucket = buckets[0]
        for move in range(_MOVES):
            slot = move % _SLOTS
            mark, self.table[bucket, slot] = np.uint64(self.table[bucket, slot]), mark
            bucket = int(self.other(np.uint64(bucket), mark))
            if (slot := self._slot(bucket, 0)) >= 0:
                self.table[bucket, slot] = mark
                return True
        return False

    def remove(self, key: bytes) -> None:
        """Take out a key that was added."""
        marks, *both = self.places(np.frombuffer(key, "<u8").reshape(1, 2))
        for bucket in (int(b[0]) for b in both):
            if (slot := self._slot(bucket, int(marks[0]))) >= 0:
                self.table[bucket, slot] = 0
                return


def _lines(docs: DataFrame, text: str) -> DataFrame:
    """The distinct lines of each document that count: doc_id, key, shard."""
    kind = docs.schema["doc_id"].dataType

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in blocks(batch, 1, BLOCK_BYTES):
                owners, keys = [], []
                for i, t in enumerate(texts):
                    found = set(map(line_key, t.encode("utf-8", "surrogatepass").lower().split(b"\n"))) - {None}
                    owners.extend([i] * len(found))
                    keys.extend(found)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(pa.array(owners, pa.int64())), pa.array(keys, pa.binary()),
                    pa.array([k[0] % SHARDS for k in keys], pa.int32())], ["doc_id", "key", "shard"])

    known = docs.where(F.col("doc_id").isNotNull()).select("doc_id", text)
    return known.mapInArrow(find, f"doc_id {kind.simpleString()}, key binary, shard int")


def _counted(rows: DataFrame, documents: Column, last: str) -> DataFrame:
    return rows.groupBy("shard", "key").agg(F.sum(documents).alias("documents"), F.max(last).alias("last_doc"))


def _changed_filter(shard: tuple, held: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """The filter of a shard once keys have joined (``repeated``) or left; made anew from its keys if too full."""
    joined = [bytes(k) for k in changes.loc[changes["joined"], "key"]]
    if len(held):
        made = CuckooFilter(np.frombuffer(held["filter"].iloc[0], "<u2").reshape(-1, _SLOTS).copy())
        for key in changes.loc[changes["left"], "key"]:
            made.remove(bytes(key))
        if all(map(made.add, joined)):
            return pd.DataFrame({"shard": [shard[0]], "filter": [made.table.tobytes()]})
    made = CuckooFilter.holding([bytes(k) for k in changes.loc[changes["repeated"], "key"]])
    return pd.DataFrame({"shard": [shard[0]], "filter": [made.table.tobytes()]})


@dataclass(frozen=True)
class LineIndex:
    """Written tables of the lines of some documents; ``add`` and ``remove`` return the index that follows."""

    lines: DataFrame
    counts: DataFrame
    filters: DataFrame
    least_documents: int = LEAST_DOCUMENTS

    @staticmethod
    def of(docs: DataFrame, text: str = "text", least_documents: int = LEAST_DOCUMENTS) -> LineIndex:
        """The index of all documents (doc_id, text).

        Rows that share an id count as documents of their own; those without one are left out.
        """
        lines = keep(_lines(docs, text), "lines")
        counts = keep(_counted(lines, F.lit(1), "doc_id"), "line-counts")
        none = docs.sparkSession.createDataFrame([], "shard int, filter binary")
        return LineIndex(lines, counts, none, least_documents)._refreshed(
            counts.select("shard", "key", F.lit(0).alias("before"), F.col("documents").alias("after")))

    def _refreshed(self, changes: DataFrame) -> LineIndex:
        """The index with its filters brought in line with changed counts (shard, key, before, after)."""
        was, now = (F.coalesce(c, F.lit(0)) >= self.least_documents for c in ("before", "after"))
        changed = changes.select("shard", "key", (now & ~was).alias("joined"), (was & ~now).alias("left"),
                                 now.alias("repeated")).where("joined OR left OR repeated")
        filters = self.filters.groupBy("shard").cogroup(changed.groupBy("shard")).applyInPandas(
            _changed_filter, "shard int, filter binary")
        return LineIndex(self.lines, self.counts, keep(filters, "line-filters"), self.least_documents)

    def _with(self, lines: DataFrame, counts: DataFrame) -> LineIndex:
        before = self.counts.select("shard", "key", F.col("documents").alias("before"))
        after = counts.select("shard", "key", F.col("documents").alias("after"))
        index = LineIndex(lines, counts, self.filters, self.least_documents)
        return index._refreshed(before.join(after, ["shard", "key"], "full_outer"))

    def add(self, docs: DataFrame, text: str = "text") -> LineIndex:
        """With more documents, which the index must not hold yet."""
        new = keep(_lines(docs, text), "lines")
        both = self.counts.unionByName(_counted(new, F.lit(1), "doc_id"))
        return self._with(self.lines.unionByName(new), keep(_counted(both, F.col("documents"), "last_doc"), "line-counts"))

    def remove(self, doc_ids: DataFrame) -> LineIndex:
        """Without the documents of ``doc_ids`` (doc_id)."""
        gone = self.lines.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
        left = keep(self.lines.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti"), "lines")
        # Only lines of removed documents are counted again.
        touched = keep(gone.select("shard", "key").distinct(), "line-changes")
        again = _counted(left.join(touched, ["shard", "key"], "left_semi"), F.lit(1), "doc_id")
        rest = self.counts.join(touched, ["shard", "key"], "left_anti")
        return self._with(left, keep(rest.unionByName(again), "line-counts"))

    def _suspects(self) -> Iterator[DataFrame]:
        """Lines that the filters take for repeated, with as many filters at a time as a task may hold."""
        sizes = self.filters.select("shard", F.octet_length("filter").alias("size")).orderBy("shard").collect()
        group, held = [], 0
        for row in [*sizes, None]:
            if group and (row is None or held + row["size"] > FILTER_BYTES):
                yield self._suspected(group)
                group, held = [], 0
            if row is not None:
                group, held = [*group, row["shard"]], held + row["size"]

    def _suspected(self, shards: list[int]) -> DataFrame:
        mine = F.col("shard").isin(shards)
        shared = self.lines.sparkSession.sparkContext.broadcast(
            {r["shard"]: bytes(r["filter"]) for r in self.filters.where(mine).collect()})

        def test(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filters = {s: CuckooFilter(np.frombuffer(f, "<u2").reshape(-1, _SLOTS)) for s, f in shared.value.items()}
            for batch in batches:
                keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u8").reshape(-1, 2)
                shard = batch.column(2).to_numpy()
                passed = np.zeros(len(shard), bool)
                for s in np.unique(shard):
                    at = np.flatnonzero(shard == s)
                    passed[at] = filters[s].holds(keys[at])
                yield batch.filter(pa.array(passed))

        return self.lines.where(mine).mapInArrow(test, self.lines.schema)

    def repeated(self) -> DataFrame:
        """The lines to drop, as doc_id and ``keys``: those of enough documents, except in the last document."""
        counts = self.counts.where(F.col("documents") >= self.least_documents).select(
            "key", "last_doc", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("place"))
        found = None
        for suspects in self._suspects():
            placed = suspects.withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).cast("int"))
            lines = placed.join(counts, ["key", "place"]).where(F.col("doc_id") < F.col("last_doc")).select("doc_id", "key")
            found = lines if found is None else found.unionByName(lines)
        if found is None:
            found = self.lines.select("doc_id", "key").limit(0)
        return found.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    def clean(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Indexed documents without their repeated lines, with ``n_lines`` (before) and ``n_dropped``.

        A null text is read as empty, which is one empty line. Documents that the
        index does not hold stay whole. Other columns pass through unless they are
        named like the new ones.
        """
        dropped = self.repeated().select(F.col("doc_id").alias("_of"), F.col("keys").alias("_keys"))
        rows = docs.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_doc"), F.coalesce(text, F.lit("")).alias("_text"))
        rows = rows.join(dropped, F.col("_doc") == F.col("_of"), "left")

        @F.pandas_udf("text string, dropped bigint")
        def without(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
            kept, counts = [], []
            for t, gone in zip(texts, keys):
                if t is None:
                    kept.append(None)
                    counts.append(0)
                    continue
                gone, lines = {bytes(k) for k in gone}, t.split("\n")
                stay = [x for x in lines if line_key(x.encode("utf-8", "surrogatepass").lower()) not in gone]
                kept.append("\n".join(stay))
                counts.append(len(lines) - len(stay))
            return pd.DataFrame({"text": kept, "dropped": counts})

        # Only the texts that lose a line go to Python.
        cut = without(F.when(F.col("_keys").isNotNull(), F.col("_text")), F.col("_keys"))
        rows = rows.withColumn("_cut", cut)
        new = {"n_lines", "n_dropped"}
        same = [F.coalesce("_cut.text", "_text").alias(c) if c.lower() == text.lower() else F.col("_row")[c].alias(c)
                for c in docs.columns if c.lower() not in new]
        lines = F.length("_text") - F.length(F.replace(F.col("_text"), F.lit("\n"))) + 1
        return rows.select(*same, lines.cast("bigint").alias("n_lines"), F.col("_cut.dropped").alias("n_dropped"))


ship_with_tasks(__name__)
