"""Record quality: split usable records from rejected ones, and find what is missing or sent twice.

Undecodable or invalid records never stop a job. They are set aside with their
raw value and the first reason that applies, so lost records can be traced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .running import running_min

REJECTED_COLUMNS = ["topic", "partition", "offset", "reason", "value"]


def usable_flags(decoded_sales: DataFrame) -> DataFrame:
    """Per sale record: ok when usable, otherwise the reason it is not."""
    return decoded_sales.select(
        "partition", "offset", F.col("reason").isNull().alias("ok"), "reason"
    )


def rejected(decoded: DataFrame) -> DataFrame:
    """Rejected records of one decoded topic, with topic, id, reason and raw value."""
    return decoded.where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


def rejected_records(decoded_sales: DataFrame, decoded_salesmen: DataFrame, decoded_products: DataFrame) -> DataFrame:
    """Quarantine of all three topics."""
    return rejected(decoded_sales).unionByName(rejected(decoded_salesmen)).unionByName(rejected(decoded_products))


#: Offsets are joined to ranges within blocks of this many, so no task sees all offsets of a partition.
OFFSET_BLOCK = 1_000_000


def offset_ranges(records: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """The unbroken ranges of offsets each (topic, partition) holds, and how many are missing before each.

    ``repeats`` counts the rows beyond one per offset. Ranges are found within
    blocks of offsets first; only whole ranges are then joined across blocks.
    """
    log = ["topic", "partition"]
    offsets = records.groupBy(*log, "offset").agg(F.count(F.lit(1)).alias("rows"))
    offsets = offsets.withColumn("block", F.floor(F.col("offset") / block))
    place = F.row_number().over(Window.partitionBy(*log, "block").orderBy("offset"))
    short = offsets.withColumn("run", F.col("offset") - place).groupBy(*log, "block", "run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        (F.sum("rows") - F.count(F.lit(1))).alias("repeats"))
    order = Window.partitionBy(*log).orderBy("first_offset")
    begins = F.coalesce(F.col("first_offset") > F.lag("last_offset").over(order) + 1, F.lit(True))
    runs = short.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(order))
    ranges = runs.groupBy(*log, "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("repeats").alias("repeats"))
    missing = F.col("first_offset") - F.lag("last_offset").over(order) - 1
    return ranges.select(*log, "first_offset", "last_offset", missing.alias("missing_before"), "repeats")


def resent_sales(sales: DataFrame, max_gap_seconds: int = 3) -> DataFrame:
    """Sales stamped at most ``max_gap_seconds`` after the one before with the same ``value`` text.

    Each names the sale that began its run of repeats. Both the sale before and
    the beginning of the run are running extremes, taken range by range (see
    ``running``), so a text that very many sales share is spread over many tasks.
    """
    # The latest of the earlier sales is the smallest in reversed order.
    reverse = F.struct((-F.unix_micros("timestamp")).alias("ts"), (-F.col("partition")).alias("p"),
                       (-F.col("offset")).alias("o"))
    follows = running_min(sales, "value", reverse, with_previous=True)
    gap = F.unix_micros("timestamp") + F.col("_prev_min.ts")
    marked = follows.select(*sales.columns, F.coalesce(gap <= max_gap_seconds * 1_000_000, F.lit(False)).alias("again"))
    runs = running_min(marked, "value", F.when(~F.col("again"), reverse))
    return runs.where("again").select(
        "partition", "offset", "timestamp", "salesman_id", "product_id", "price",
        (-F.col("_min.p")).cast("int").alias("first_partition"), (-F.col("_min.o")).alias("first_offset"))
