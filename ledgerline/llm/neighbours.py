"""Put the next row of a total order beside each row, without sorting in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, order: str, columns: dict[str, str], ranges: int | None = None,
              keys: DataFrame | None = None) -> DataFrame:
    """Add columns of the next row by the integer column ``order``; after the last comes the first.

    ``columns`` leads from a column's name to that of its copy from the next row.
    Rows are dealt to ranges of the order, so each is sorted by itself, and the
    first row of every range also goes to the end of the range before it: wide
    rows move once. The bounds of the ranges are quantiles of ``order`` (a pass
    over that column alone), as many as ``ranges``, by default four to a shuffle
    partition; ``keys`` may name a table that gives that column more cheaply than
    ``df``. A null order comes first. With one row, its next is itself; an
    empty table stays empty.
    """
    spark = df.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce(F.col(order).cast("bigint"), F.lit(-(2**63)))
    share = [i / ranges for i in range(ranges)]
    found = (keys or df).select(key.alias("k")).agg(
        F.percentile_approx("k", share, max(10_000, 10 * ranges)).alias("cuts"), F.min("k").alias("least")).head()
    # Every bound is a value of the column, so no range is empty and each begins with its bound.
    bounds = sorted({found["least"], *(found["cuts"] or [])} - {None})
    if not bounds:
        return df.select("*", *[F.col(c).alias(new) for c, new in columns.items()])
    step = math.isqrt(len(bounds)) + 1
    # The last bound at or below the key, found among every step-th bound and then between two of those.
    coarse = _at_or_below(F.lit(bounds[::step]), key) - 1
    at = coarse * step + _at_or_below(F.slice(F.lit(bounds), coarse * step + 1, step), key) - 1
    begins = F.element_at(F.lit(bounds), at + 1) == key
    own = F.struct(at.alias("range"), F.lit(False).alias("echo"))
    echo = F.struct(((at + len(bounds) - 1) % len(bounds)).alias("range"), F.lit(True).alias("echo"))
    dealt = df.select(F.struct("*").alias("row"), key.alias("k"),
                      F.explode(F.when(begins, F.array(own, echo)).otherwise(F.array(own))).alias("to"))
    following = Window.partitionBy("to.range").orderBy("to.echo", "k")
    beside = dealt.select("row", "to.echo", *[F.lead(F.col("row")[c]).over(following).alias(f"_next_{i}")
                                              for i, c in enumerate(columns)])
    kept = [c for c in df.columns if c.lower() not in {new.lower() for new in columns.values()}]
    return beside.where(~F.col("echo")).select(
        *[F.col("row")[c].alias(c) for c in kept],
        *[F.col(f"_next_{i}").alias(new) for i, new in enumerate(columns.values())])


def _at_or_below(bounds: Column, key: Column) -> Column:
    return F.size(F.filter(bounds, lambda bound: bound <= key))
