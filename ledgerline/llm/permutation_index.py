"""Approximate nearest neighbours with a permutation index.

A vector is represented by the order in which it sees a set of pivots, nearest
first; vectors close to each other see the pivots in a similar order. Each pivot
has an inverted file of the places that vectors give it. A query reads the files of
its nearest pivots, which add up to the footrule distance between its order and
every other one, and measures the true distance to the best of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.shipping import ship_with_tasks
from .tables import keep

#: Pivots, those of them whose files a query reads, and the share of vectors that it measures.
PIVOTS, READ, RERANKED = 128, 96, 0.1
#: So many vectors of a block are always measured.
LEAST_RERANKED = 500
#: Vectors and queries that meet in one task.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4096


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """Rows with an id whose vector has only finite components and is neither empty nor zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))


def orders(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector its pivots' places, 0 for the nearest; ties go to the earlier pivot."""
    distance = (pivots**2).sum(axis=1) - 2 * (x @ pivots.T)
    near = np.argsort(distance, axis=1, kind="stable")
    places = np.empty(near.shape, dtype=np.int16)
    np.put_along_axis(places, near, np.arange(len(pivots), dtype=np.int16)[None], axis=1)
    return places


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, size)


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS, seed: int = 3) -> np.ndarray:
    """Pivots drawn from the distinct vectors by a hash; a bounded number whatever the table's size."""
    rows = (vectors.select("vector").distinct().orderBy(F.xxhash64(F.lit(seed), "vector"), "vector")
            .limit(pivots).collect())
    return np.array([r["vector"] for r in rows], dtype=np.float64)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, vector: str = "embedding",
            pivots: int = PIVOTS, read: int = READ, reranked: float = RERANKED) -> DataFrame:
    """The ``k`` nearest vectors found for every query: query_id, rank, vec_id and the Euclidean ``distance``.

    Both tables hold ``vec_id`` and ``vector``; a query is not its own neighbour. Null
    ids and vectors that are null, empty, zero or not finite take no part, nor do
    those whose length is not the most common one. Ties go to the smaller id, and a
    repeated row counts once. Other columns are ignored.

    Vectors and queries are both dealt to blocks of bounded size, and every pair of
    blocks meets in a task of its own, which keeps the ``k`` best of each query.
    """
    def plain(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").cast("bigint"), F.col(vector).cast("array<double>").alias("vector"))
        return usable(rows, "vector")

    indexed = plain(vectors)
    sizes = indexed.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").head()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, distance double")
    size = sizes["size"]
    indexed, asked = (df.where(F.size("vector") == size) for df in (indexed, plain(queries)))
    shared = vectors.sparkSession.sparkContext.broadcast(choose_pivots(indexed, pivots))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = orders(_matrix(batch.column(1), size), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([x.tobytes() for x in found], pa.binary())],
                ["vec_id", "vector", "places"])

    schema = "vec_id bigint, vector array<double>, places binary"
    index = keep(indexed.mapInArrow(place, schema), "permutations")
    questions = keep(asked.mapInArrow(place, schema), "permutation-queries")
    blocks = -(-index.count() // BLOCK_VECTORS) or 1
    parts = -(-questions.count() // BLOCK_QUERIES) or 1

    def dealt(df: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other), F.lit(own == "part").alias("asks"))

    met = dealt(index, "block", blocks, "part", parts).unionByName(dealt(questions, "part", parts, "block", blocks))

    def search(table: pa.Table) -> pa.Table:
        return search_block(table, size, k, read, reranked)

    found = met.groupBy("block", "part").applyInArrow(search, "query_id bigint, vec_id bigint, distance double")
    order = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "distance")


def search_block(table: pa.Table, size: int, k: int, read: int, reranked: float) -> pa.Table:
    """The nearest vectors of one block for each query of one block of queries."""
    table = table.sort_by("vec_id").combine_chunks()
    asks = np.array(table["asks"].to_pylist())
    ids = table["vec_id"].to_numpy()
    vectors = _matrix(table["vector"].combine_chunks(), size)
    places = np.frombuffer(b"".join(table["places"].to_pylist()), dtype=np.int16).reshape(len(ids), -1)

    def distinct(rows: np.ndarray) -> np.ndarray:
        return rows[np.append(True, ids[rows][1:] != ids[rows][:-1])] if len(rows) else rows

    stored, queries = distinct(np.flatnonzero(~asks)), distinct(np.flatnonzero(asks))
    files = np.ascontiguousarray(places[stored].T)
    kept = min(len(stored), max(LEAST_RERANKED, k + 1, int(reranked * len(stored))))
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query in queries if kept else []:
        footrule = np.zeros(len(stored), dtype=np.int32)
        for place, pivot in enumerate(np.argsort(places[query])[:read]):
            footrule += np.abs(files[pivot] - np.int16(place))
        # Equal footrules are told apart by the order of the ids, so that the cut is always the same.
        near = np.argpartition(footrule * np.int64(len(stored)) + np.arange(len(stored)), kept - 1)[:kept]
        near = stored[near]
        near = near[ids[near] != ids[query]]
        distance = np.sqrt(((vectors[near] - vectors[query]) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], distance))[:k]
        out.append((np.full(len(best), ids[query]), ids[near][best], distance[best]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))],
                    names=["query_id", "vec_id", "distance"])


ship_with_tasks(__name__)
