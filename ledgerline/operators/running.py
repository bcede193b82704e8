"""Running aggregates per key that stay parallel when one key holds a large share of the rows.

A running count, sum or minimum over each key's rows in sale order is a window
partitioned by the key, which puts all rows of a key into one task. So the keys with
very many rows are cut into ranges first:

1. ``split_ranges`` numbers the ranges of such a key, each of about equal length
   wherever its rows lie in time; all other keys stay in one piece and get no number;
2. rows are windowed per (key, range), which spreads a hot key over as many tasks
   as it has ranges. Only this step moves all rows, once;
3. each numbered (key, range) is reduced to one row (its count, total or minimum)
   where its rows lie, and a window over these few rows adds up the ranges before each one;
4. the carry of earlier ranges joins back to the rows on (key, range), the
   partitioning the rows already have, so only the small side moves.

The result equals the plain window exactly, for any numbering of ranges that rises
with the order of a key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.storage import fresh_folder
from ..sources.topics import sale_order

#: The column that numbers the ranges of a key; null for all rows of a key in one piece.
KEY_RANGE = "key_range"
#: About how many rows a range holds at most.
ROWS_PER_RANGE = 2_000_000
#: The limits between ranges are drawn from a sample of so many rows for each range.
SAMPLED_PER_RANGE = 100


def split_ranges(rows: DataFrame, key: str, order: Sequence[Column] = (), rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``rows`` with ``key_range``, the number of their range within ``key`` by ``order`` (by default, sale order).

    A sample only sets where ranges begin, so how equal they are; every row is numbered.
    The limits are written once, so the numbers stay the same however often the result
    is evaluated. ``rows`` are read several times, so they should be a written table.
    """
    spark, total = rows.sparkSession, rows.count()
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // rows_per_range))
    share = min(1.0, SAMPLED_PER_RANGE * ranges / max(total, 1))
    place = F.struct(*[c.alias(f"at{i}") for i, c in enumerate(order or sale_order())])
    nth = F.row_number().over(Window.partitionBy(key).orderBy("_place"))
    begins = nth % F.lit(max(1, int(total * share / ranges))) == 0
    limits = rows.select(key, place.alias("_place")).sample(share).withColumn("_begins", begins).where("_begins")
    limits = limits.groupBy(key).agg(F.collect_list("_place").alias("_limits"))
    path = fresh_folder(spark, "range-limits")
    limits.write.parquet(path)
    limits = spark.read.schema(limits.schema).parquet(path)  # at most about one limit for each range
    number = F.when(F.col("_limits").isNotNull(), F.size(F.filter("_limits", lambda limit: limit <= place)))
    return rows.join(F.broadcast(limits), key, "left").select(*rows.columns, number.alias(KEY_RANGE))


def stretch_of(ts: Column, seconds: int) -> Column:
    """The number of the stretch of ``seconds`` in which an instant lies."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def _in_range(key: str, order: Sequence[Column] = ()) -> Window:
    return Window.partitionBy(key, KEY_RANGE).orderBy(*(order or sale_order()))


def _before_range(key: str) -> Window:
    return Window.partitionBy(key).orderBy(KEY_RANGE).rowsBetween(Window.unboundedPreceding, -1)


def _split(rows: DataFrame) -> DataFrame:
    """The rows of keys that have several ranges."""
    return rows.where(F.col(KEY_RANGE).isNotNull())


def running_count_sum(rows: DataFrame, key: str, value: str, order: Sequence[Column] = ()) -> DataFrame:
    """Add ``_count`` and ``_sum``: rows and total of ``value`` of the key so far, this row included.

    ``order`` is that of ``split_ranges``.
    """
    columns = [c for c in rows.columns if c != KEY_RANGE]
    upto = _in_range(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = _split(rows).groupBy(key, KEY_RANGE).agg(F.count(F.lit(1)).alias("_rc"), F.sum(value).alias("_rs"))
    rows = rows.withColumn("_c", F.count(F.lit(1)).over(upto)).withColumn("_s", F.sum(value).over(upto))
    carry = totals.select(
        key, KEY_RANGE,
        F.sum("_rc").over(_before_range(key)).alias("_pc"),
        F.sum("_rs").over(_before_range(key)).alias("_ps"),
    )
    out = rows.join(carry, [key, KEY_RANGE], "left")
    return out.select(
        *columns,
        (F.col("_c") + F.coalesce(F.col("_pc"), F.lit(0))).alias("_count"),
        (F.col("_s") + F.coalesce(F.col("_ps"), F.lit(0))).alias("_sum"),
    )


def running_min(rows: DataFrame, key: str, item: Column, with_previous: bool = False, order: Sequence[Column] = ()) -> DataFrame:
    """Add ``_min``: the smallest ``item`` (any orderable value) of the key so far, this row included.

    With ``with_previous`` also ``_prev_min``, the running minimum as it stood
    before this row (null for the key's first row). ``order`` is that of ``split_ranges``.
    """
    columns = rows.columns
    upto = _in_range(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lowest = _split(rows).groupBy(key, KEY_RANGE).agg(F.min(item).alias("_rm"))
    rows = rows.withColumn("_item", item).withColumn("_m", F.min("_item").over(upto))
    if with_previous:
        rows = rows.withColumn("_pm", F.lag("_m").over(_in_range(key, order)))
    carry = lowest.select(key, KEY_RANGE, F.min("_rm").over(_before_range(key)).alias("_carry"))
    out = rows.join(carry, [key, KEY_RANGE], "left")
    cols = [*columns, F.least(F.col("_m"), F.col("_carry")).alias("_min")]
    if with_previous:
        cols.append(F.least(F.col("_pm"), F.col("_carry")).alias("_prev_min"))
    return out.select(*cols)
