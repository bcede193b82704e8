"""Readers for the raw inputs of the sales workload.

Topic tables hold one row per delivered record, with the usual stream-reader
columns (key, value, topic, partition, offset, timestamp, timestampType). A record
is identified by (partition, offset); a redelivered record repeats that pair with
identical contents, while a payload re-sent by a producer gets a new offset and
is a record of its own.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SALES = "sale_topic"
SALESMEN = "salesman_topic"
PRODUCTS = "product_topic"
#: What the records of each topic table name as their topic.
NAMES = {SALES: "sales", SALESMEN: "salesmen", PRODUCTS: "products"}
CONSOLE_LINES = "console_lines"
API_REQUESTS = "api_requests"

RECORD_ID = ["partition", "offset"]

TOPIC_SCHEMA = (
    "key string, value string, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One input table stored as Parquet under ``base``."""
    return spark.read.parquet(table_path(base, name))


def read_topic(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A topic table with its timestamp as an instant (the files store UTC)."""
    df = read_table(spark, base, name)
    return df.withColumn("timestamp", F.col("timestamp").cast("timestamp"))


def distinct_records(records: DataFrame, columns: list[str] | None = None, count_copies: bool = False,
                     id_columns: list[str] | None = None) -> DataFrame:
    """One row per record id (partition, offset): repeated deliveries collapse to one.

    Copies are identical, so any of them serves. The shuffle is keyed on the record
    id, which spreads evenly however skewed the payloads are, and partial aggregation
    removes most copies before the exchange. Keep ``columns`` narrow and fixed-width
    where possible so the aggregate stays hash-based. ``count_copies`` adds
    ``repeats``. Filters written on the result stay above this aggregate.
    """
    ids = id_columns or RECORD_ID
    others = [c for c in (columns or records.columns) if c not in ids]
    aggs = [F.first(c).alias(c) for c in others]
    if count_copies:
        aggs.append(F.count(F.lit(1)).alias("repeats"))
    return records.groupBy(*ids).agg(*aggs)


def sale_order(prefix: str = "") -> list[Column]:
    """Arrival order of sales: (timestamp, partition, offset), ascending."""
    return [F.col(prefix + "timestamp"), F.col(prefix + "partition"), F.col(prefix + "offset")]


def sale_seq(prefix: str = "") -> Column:
    """The sale order as one comparable struct."""
    return F.struct(*[c.alias(n) for c, n in zip(sale_order(prefix), ["ts", "p", "o"])])


def last_in_order(value: Column, order: Column) -> Column:
    """Aggregate: ``value`` of the row with the greatest ``order`` (which must be unique in the group).

    Written as ``max`` over a struct whose first field is the order, which plans
    as an ordinary aggregate that Spark can recognise and reuse across a plan.
    """
    return F.max(F.struct(order.alias("k"), value.alias("v")))["v"]


def first_in_order(value: Column, order: Column) -> Column:
    """Aggregate: ``value`` of the row with the smallest ``order`` (unique in the group)."""
    return F.min(F.struct(order.alias("k"), value.alias("v")))["v"]
