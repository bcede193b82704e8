"""Report queries over the served tables: leader report, board and summary lookups.

Lookups read the whole table and filter, so an answer always covers all data.
The leader report numbers its rows in a global order without pulling the table
into one partition: rows are range-partitioned and sorted, each partition is
counted, and a row's position is the count of all earlier partitions plus its
place within its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json_fields import id_text
from ..plans.storage import shared_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def with_position(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position``: the 1-based place of each row in ``order`` (ties broken by the order given).

    The sorted rows are checkpointed so that partition boundaries and row ids
    stay fixed between the count of each partition and the numbering of its rows.
    """
    shared_root(df.sparkSession)  # checkpoints go to the shared folder
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a tiny table, numbered in a single task and broadcast back.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    numbered = sorted_rows.join(F.broadcast(offsets), part == F.col("_part"))
    position = F.coalesce(F.col("_before"), F.lit(0)) + local + 1
    return numbered.select(position.cast("bigint").alias("position"), *df.columns)


def leader_report(leaders: DataFrame) -> DataFrame:
    """Leaders listed by price from highest to lowest, ties by id text ascending."""
    return with_position(leaders, [F.col("price").desc(), F.col("id").asc()])


def leader_pages(leaders: DataFrame, page_size: int = 100) -> DataFrame:
    """The leader report cut into pages of ``page_size`` positions, both counted from 1."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    page = F.floor((F.col("position") - 1) / page_size) + 1
    return leader_report(leaders).select(page.cast("bigint").alias("page"), "position", "id", "description", "price")


def positions(pages: DataFrame, first: int, last: int) -> DataFrame:
    """The rows of a kept report from position ``first`` to ``last``; empty beyond its end."""
    return pages.where(F.col("position").between(first, last)).orderBy("position")


def board_by_key(board: DataFrame, product_key: str) -> DataFrame:
    """One product's board entries, looked up by exact product id text; empty when absent."""
    found = board.where(id_text(F.col("product_id")) == F.lit(product_key))
    return found.select(
        "rank", "price", "salesman_id", "salesman_name", "product_id", "product_name",
        (F.col("rank") == 1).alias("first"),
    )


def summary_by_id(summaries: DataFrame, salesman_id: int) -> DataFrame:
    """One salesman's summary; no rows when absent."""
    return summaries.where(F.col("id") == F.lit(salesman_id).cast("bigint"))
