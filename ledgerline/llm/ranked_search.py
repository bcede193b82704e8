"""Ranked lexical search in which documents that must score alike are scored once.

A query can only tell documents apart by how often they hold its terms and by their
length. Each document is therefore cut down to the terms of the queries; documents
with the same counts and the same length factor form a class. Classes are found by
hash and verified by value, scored once, and replaced by their documents at the end.
Only the first ``k`` documents of a class can be among the first ``k`` of a query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .tables import keep
from .text_blocks import add_from_text

#: Terms of the queries that are searched together, counted once a query.
TERMS_AT_ONCE = 50_000
#: Numbers that a scoring step holds.
_SCORED_AT_ONCE = 4_000_000
#: Letters and digits stay, A-Z in lower case, and so does every byte of other characters; the rest parts terms.
_PARTS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_PARTS).split()


def _query_blocks(queries: DataFrame, text: str) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The queries with their distinct terms, some at a time; rows that share an id are one query."""
    grouped = queries.groupBy("item_id").agg(F.array_join(F.collect_list(text), " ").alias("text"))
    block, held = [], 0
    for row in grouped.toLocalIterator():
        own = sorted(set(terms(row["text"])))
        if block and held + len(own) > TERMS_AT_ONCE:
            yield block
            block, held = [], 0
        if own:
            block.append((row["item_id"], own))
            held += len(own)
    if block:
        yield block


def _bags(docs: DataFrame, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: ``n``, the number of all its terms, and ``bag``, the numbers and then the counts of known ones."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def prepare():
        number = shared.value

        def compute(texts: list[str]) -> list[pa.Array]:
            sizes, bags = [], []
            for t in texts:
                words = terms(t)
                sizes.append(len(words))
                times = Counter(words)
                known = sorted((number[w], times[w]) for w in times.keys() & number.keys())
                bags.append(np.array(known, "<u4").T.tobytes())
            return [pa.array(sizes, pa.int64()), pa.array(bags, pa.binary())]

        return compute

    rows = docs.select("doc_id", F.col(text).alias("_text"))
    return add_from_text(rows, "_text", "n bigint, bag binary", prepare).drop("_text")


def _holders(bags: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for bag in batch.column(0).to_pylist():
                total[np.frombuffer(bag, "<u4", len(bag) // 8)] += 1
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held], pa.int64())], ["term", "n"])

    rows = bags.select("bag").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(size, np.int64)
    for row in rows:
        found[row["term"]] = row["n"]
    return found


def _classes(bags: DataFrame, k: int) -> DataFrame:
    """The distinct (factor, bag), each with the ``k`` smallest ids of its documents."""
    same = ["hash", "factor", "bag"]
    hashed = bags.withColumn("hash", F.xxhash64("factor", "bag"))
    first = F.row_number().over(Window.partitionBy(*same).orderBy("doc_id"))
    few = hashed.withColumn("place", first).where(F.col("place") <= k)
    return few.groupBy(*same).agg(F.sort_array(F.collect_list("doc_id")).alias("docs")).select("factor", "bag", "docs")


def _scored(classes: DataFrame, weights: np.ndarray, queries: list[np.ndarray], k: int) -> DataFrame:
    """The best classes of each query among those that a task scores: query, score, docs."""
    shared = classes.sparkSession.sparkContext.broadcast((weights, np.concatenate(queries), [len(q) for q in queries]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, sought, sizes = shared.value
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        rows_at_once = max(1, _SCORED_AT_ONCE // (len(weight) + len(sought)))
        best: list[list[tuple]] = [[] for _ in sizes]
        least = np.ones(len(sizes), np.int64)
        for batch in (b.slice(i, rows_at_once) for b in batches for i in range(0, b.num_rows, rows_at_once)):
            factors, bags, docs = (c.to_pylist() for c in batch.columns)
            worth = np.zeros((len(bags), len(weight)), np.int64)
            for i, (factor, bag) in enumerate(zip(factors, bags)):
                held, times = np.frombuffer(bag, "<u4").reshape(2, -1).astype(np.int64)
                worth[i, held] = weight[held] * (1_000_000_000 * times // (1000 * times + 8 * factor))
            scores = np.add.reduceat(worth[:, sought], starts, axis=1)
            for i, q in zip(*np.nonzero(scores >= least)):
                best[q].append((-int(scores[i, q]), docs[i]))
            for q in np.flatnonzero((scores >= least).any(axis=0)):
                # Equal scores go by the smallest id, with which the lists of ids begin.
                best[q] = sorted(best[q])[:k]
                if len(best[q]) == k:
                    least[q] = -best[q][-1][0]
        found = [(q, -score, ids) for q, own in enumerate(best) for score, ids in own]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(
            columns, (pa.int32(), pa.int64(), pa.list_(pa.int64())))], ["query", "score", "docs"])

    return classes.mapInArrow(score, "query int, score bigint, docs array<bigint>")


def search(docs: DataFrame, queries: DataFrame, k: int = 10, text: str = "text") -> DataFrame:
    """The ``k`` best documents (doc_id, text) of each query (item_id, text): item_id, rank, doc_id, score.

    A document's score sums, over the query's distinct terms, a weight for how few
    documents hold the term times a value that rises with its count and falls with
    the document's length. Only scores above 0 count; equal ones go by doc_id. Null
    texts have no terms. Repeated rows are documents of their own. Documents without
    an id count in the statistics but are never found. Any number of queries can be
    given: they are searched in blocks, each reading all documents.
    """
    result = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in _query_blocks(queries, text):
        vocabulary = {t: i for i, t in enumerate(sorted({t for _, own in block for t in own}))}
        bags = keep(_bags(docs, text, vocabulary), "term-counts")
        filled, total = bags.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).head()
        if not total:
            continue
        weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * int(df) + 1)))
                            for df in _holders(bags, len(vocabulary))], np.int64)
        factor = 10 + F.call_function("div", F.lit(90 * filled).cast("bigint") * F.col("n"), F.lit(total).cast("bigint"))
        known = bags.where((F.octet_length("bag") > 0) & F.col("doc_id").isNotNull())
        classes = _classes(known.select(F.col("doc_id").cast("bigint").alias("doc_id"), factor.alias("factor"), "bag"), k)
        own = [np.array([vocabulary[t] for t in sought]) for _, sought in block]
        found = _scored(classes, weights, own, k).select("query", "score", F.explode("docs").alias("doc_id"))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], "query int, item_id bigint")
        result = result.unionByName(ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score"))
    return result


ship_with_tasks(__name__)
