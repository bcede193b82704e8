"""Per-salesman summaries: count, exact total, rounded-up average and latest name.

All aggregates cover all time and are insert-only. Counts and decimal sums
combine map-side, so a salesman holding a large share of the sales costs one
partial row per input partition in the shuffle, not one row per sale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.decimals import ceil_average, ceil_average_at
from ..sources.topics import last_in_order, sale_seq
from .running import KEY_RANGE, running_count_sum

SUMMARY_COLUMNS = ["id", "name", "sales_count", "total_amount_sales", "avg_amount_sales"]


def _total(price: Column) -> Column:
    return F.sum(price).cast("decimal(28,2)")


def summarize(enriched: DataFrame, key: str = "salesman_id", name: str = "salesman_name") -> DataFrame:
    """One row per group with at least one sale: name of its last sale, count, total, average."""
    agg = enriched.groupBy(key).agg(
        last_in_order(F.col(name), sale_seq()).alias("name"),
        F.count(F.lit(1)).alias("sales_count"),
        _total(F.col("price")).alias("total_amount_sales"),
    )
    return agg.select(
        F.col(key).alias("id"),
        "name",
        "sales_count",
        "total_amount_sales",
        ceil_average(F.col("total_amount_sales"), F.col("sales_count")).alias("avg_amount_sales"),
    )


def ceiling_average(enriched: DataFrame, key: str = "product_id") -> DataFrame:
    """Per group: row count, exact total and the exact quotient rounded up to cents."""
    agg = enriched.groupBy(key).agg(
        F.count(F.lit(1)).alias("sales"), _total(F.col("price")).alias("total")
    )
    return agg.select(
        key, "sales", "total", ceil_average(F.col("total"), F.col("sales")).alias("avg_price_up")
    )


def average_at_written_scale(enriched: DataFrame, key: str = "salesman_id") -> DataFrame:
    """Per group: the rounded-up average at the largest number of decimals written in its prices.

    This is how an unbounded-decimal running total behaves: its scale is the
    largest scale added to it, and the division keeps that scale.
    """
    agg = enriched.groupBy(key).agg(
        F.count(F.lit(1)).alias("sales_count"),
        _total(F.col("price")).alias("_total"),
        F.max("price_scale").cast("int").alias("avg_scale"),
    )
    return agg.select(
        F.col(key).alias("id"),
        "sales_count",
        "avg_scale",
        ceil_average_at(F.col("_total"), F.col("sales_count"), F.col("avg_scale")).alias("avg_amount_sales"),
    )


def latest_name(enriched: DataFrame, key: str = "salesman_id") -> DataFrame:
    """Per group, the name on its most recent sale (kept when null) and that sale's id."""
    agg = enriched.groupBy(key).agg(
        last_in_order(F.struct("salesman_name", "partition", "offset"), sale_seq()).alias("last")
    )
    return agg.select(
        F.col(key).alias("id"),
        F.col("last.salesman_name").alias("name"),
        F.col("last.partition").alias("last_partition"),
        F.col("last.offset").alias("last_offset"),
    )


def running_summary(enriched: DataFrame, keep_time: bool = False) -> DataFrame:
    """After each sale, its salesman's summary so far, named after this sale.

    Computed range by range of each salesman's sales (see ``running``), so a
    salesman with a large share of the sales is spread over many tasks.
    """
    base = enriched.select("partition", "offset", "timestamp", "salesman_id", "salesman_name", "price", KEY_RANGE)
    running = running_count_sum(base, "salesman_id", "price")
    total = F.col("_sum").cast("decimal(28,2)")
    return running.select(
        "partition",
        "offset",
        *(["timestamp"] if keep_time else []),
        F.col("salesman_id").alias("id"),
        F.col("salesman_name").alias("name"),
        F.col("_count").alias("sales_count"),
        total.alias("total_amount_sales"),
        ceil_average(total, F.col("_count")).alias("avg_amount_sales"),
    )


def summary_as_of(enriched: DataFrame, cutoff: Column) -> DataFrame:
    """Summaries as they stood at ``cutoff``: only sales stamped strictly before it count."""
    return summarize(enriched.where(F.col("timestamp") < cutoff))


def merge_summaries(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert the summaries of a new batch of sales into an existing summary table.

    Counts and totals add up, the name comes from the batch's last sale when the
    salesman sold in the batch, and the average is recomputed from the new total
    and count, so rounding never accumulates. Equal to a full recompute.
    """
    delta = summarize(batch).select(
        "id",
        F.col("name").alias("b_name"),
        F.col("sales_count").alias("b_count"),
        F.col("total_amount_sales").alias("b_total"),
    )
    merged = existing.join(delta, "id", "full_outer")
    count = F.coalesce(F.col("sales_count"), F.lit(0)) + F.coalesce(F.col("b_count"), F.lit(0))
    total = (
        F.coalesce(F.col("total_amount_sales"), F.lit(0)) + F.coalesce(F.col("b_total"), F.lit(0))
    ).cast("decimal(28,2)")
    return merged.select(
        "id",
        F.when(F.col("b_count").isNotNull(), F.col("b_name")).otherwise(F.col("name")).alias("name"),
        count.cast("bigint").alias("sales_count"),
        total.alias("total_amount_sales"),
        ceil_average(total, count).alias("avg_amount_sales"),
    )


def monthly_product_sales(enriched: DataFrame) -> DataFrame:
    """Each product's sales by calendar month (UTC) and the change from the month before.

    A month right after one with sales is listed even if it has none, up to the
    last month of any sale, so that a stop shows.
    """
    month = F.trunc("timestamp", "month")
    sold = enriched.groupBy("product_id", month.alias("month")).agg(
        last_in_order(F.col("product_name"), sale_seq()).alias("description"),
        F.count(F.lit(1)).alias("sales_count"),
        _total(F.col("price")).alias("total"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    own = sold.select("*", zero.alias("before"), F.lit(True).alias("own"))
    after = sold.select(
        "product_id", F.add_months("month", 1).alias("month"), "description", F.lit(0).cast("bigint").alias("sales_count"),
        zero.alias("total"), F.col("total").alias("before"), F.lit(False).alias("own"))
    last = sold.select(F.max("month")).scalar()
    months = own.unionByName(after.where(F.col("month") <= last)).groupBy("product_id", "month").agg(
        last_in_order(F.col("description"), F.col("own")).alias("description"),
        F.sum("sales_count").alias("sales_count"),
        _total(F.col("total")).alias("total_amount_sales"),
        _total(F.col("before")).alias("before"),
    )
    change = (F.col("total_amount_sales") - F.col("before")).cast("decimal(28,2)")
    return months.select("product_id", "month", "description", "sales_count", "total_amount_sales",
                         change.alias("change_amount"))
