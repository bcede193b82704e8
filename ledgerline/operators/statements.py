"""Monthly sales statements that stay as issued; sales that arrive late are corrections in a later one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .running import running_min

STATEMENT_SCHEMA = (
    "id bigint, statement_month date, sales_month date, sales_count bigint, total_amount_sales decimal(28,2)"
)
_KEY = ["id", "statement_month", "sales_month"]


def arrivals(records: DataFrame) -> DataFrame:
    """When each record arrived: the latest timestamp in its partition up to its offset.

    ``records`` are in ranges by partition and offset (see ``running``), so a
    partition's records are spread over many tasks.
    """
    latest = running_min(records, "partition", -F.unix_micros("timestamp"), order=[F.col("offset")])
    return latest.select("partition", "offset", F.timestamp_micros(-F.col("_min")).alias("arrived"))


def monthly_statements(enriched: DataFrame, arrived: DataFrame) -> DataFrame:
    """Each salesman's sales by the month in which they arrived and the month in which they were made (UTC)."""
    months = enriched.join(arrived, ["partition", "offset"]).groupBy(
        F.col("salesman_id").alias("id"), F.trunc("arrived", "month").alias("statement_month"),
        F.trunc("timestamp", "month").alias("sales_month"))
    return months.agg(F.count(F.lit(1)).alias("sales_count"),
                      F.sum("price").cast("decimal(28,2)").alias("total_amount_sales"))


def first_open_month(records: DataFrame) -> dt.date | None:
    """The first month that a partition has not passed yet: months before it are closed."""
    latest = records.groupBy("partition").agg(F.max("timestamp").alias("latest"))
    return latest.agg(F.trunc(F.min("latest"), "month")).head()[0]


def issue(computed: DataFrame, issued: DataFrame, open_month: dt.date) -> DataFrame:
    """All statements, with those ``issued`` for months before ``open_month`` as they are.

    Whatever these lack or have too much by now, such as sales whose salesman
    became known later, is corrected in the statement of ``open_month``.
    """
    closed = F.col("statement_month") < F.lit(open_month)
    issued = issued.where(closed)
    taken_back = issued.withColumns({"sales_count": -F.col("sales_count"),
                                     "total_amount_sales": (-F.col("total_amount_sales")).cast("decimal(28,2)")})
    month = F.when(closed, F.lit(open_month)).otherwise(F.col("statement_month"))
    later = computed.unionByName(taken_back).withColumn("statement_month", month).groupBy(*_KEY).agg(
        F.sum("sales_count").alias("sales_count"),
        F.sum("total_amount_sales").cast("decimal(28,2)").alias("total_amount_sales"))
    return issued.unionByName(later.where((F.col("sales_count") != 0) | (F.col("total_amount_sales") != 0)))
