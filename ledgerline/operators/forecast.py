"""Forecast of each product's daily sales from its share of recent sales and the trend of all sales.

A product's share weighs its past sales by age: one ``half_life`` days old counts
half. The total runs on from the last two weeks with the growth over the two
weeks before them, fully, by half or not at all. Which half-life and which part of
the growth to take is decided by a trial: each pair forecasts the last 28 days from
the days before them, and the one with the smallest squared error is used.

Only one row of totals at a time reaches the driver, whatever the number of products.
"""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAYS = 28
HALF_LIVES = (14, 28, 56)
GROWTH_PARTS = (0.0, 0.5, 1.0)
#: Growth over two weeks is taken to lie within these bounds, so that few sales cannot make it explode.
GROWTH_BOUNDS = (0.5, 2.0)


def daily_sales(enriched: DataFrame) -> DataFrame:
    """The number of sales of each product on each day (UTC) with any."""
    return enriched.groupBy("product_id", F.to_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("sales"))


def _trend(daily: DataFrame, origin: dt.date) -> tuple[float, float]:
    """Sales a day in the two weeks before ``origin``, and their growth over the two weeks before those."""
    age = F.datediff(F.lit(origin), "day")
    row = daily.agg(F.sum(F.when(age.between(1, 14), F.col("sales"))), F.sum(F.when(age.between(15, 28), F.col("sales")))).head()
    last, before = row[0] or 0, row[1] or 0
    low, high = GROWTH_BOUNDS
    return last / 14, min(max(last / before, low), high) if before else 1.0


def _weight(origin: dt.date, half_life: int) -> Column:
    """Aggregate: a product's sales before ``origin``, weighed by age."""
    age = F.datediff(F.lit(origin), "day")
    weight = F.col("sales") * F.pow(F.lit(0.5), age / F.lit(float(half_life)))
    return F.coalesce(F.sum(F.when(age > 0, weight)), F.lit(0.0))


def _factor(growth: float, part: float, ahead: Column | int) -> Column | float:
    """Growth from the middle of the last two weeks to the day ``ahead`` of the origin."""
    exponent = (ahead + 7.5) * (part / 14)
    return F.pow(F.lit(growth), exponent) if isinstance(ahead, Column) else growth**exponent


def choose(daily: DataFrame, as_of: dt.date) -> tuple[int, float]:
    """The half-life and the part of the growth that would have forecast the last 28 days best."""
    origin = as_of - dt.timedelta(days=DAYS)
    level, growth = _trend(daily, origin)
    ahead = F.datediff("day", F.lit(origin))
    sold = {g: F.coalesce(F.sum(F.when(ahead >= 0, F.col("sales") * _factor(growth, g, ahead))), F.lit(0.0)) for g in GROWTH_PARTS}
    by_product = daily.groupBy("product_id").agg(
        *[_weight(origin, h).alias(f"w{h}") for h in HALF_LIVES], *[c.alias(f"s{i}") for i, c in enumerate(sold.values())])
    # The squared error of a forecast f is the sum of f*f - 2*f*actual, and a part that is the same for all.
    sums = by_product.agg(
        *[F.sum(f"w{h}").alias(f"w{h}") for h in HALF_LIVES],
        *[F.sum(F.col(f"w{h}") * F.col(f"w{h}")).alias(f"ww{h}") for h in HALF_LIVES],
        *[F.sum(F.col(f"w{h}") * F.col(f"s{i}")).alias(f"w{h}s{i}") for h in HALF_LIVES for i in range(len(GROWTH_PARTS))]).head()

    def error(choice: tuple[int, float]) -> float:
        h, part = choice
        if not sums[f"w{h}"]:
            return 0.0
        scale = level / sums[f"w{h}"]
        squares = sum(_factor(growth, part, day) ** 2 for day in range(DAYS))
        return scale * scale * sums[f"ww{h}"] * squares - 2 * scale * sums[f"w{h}s{GROWTH_PARTS.index(part)}"]

    return min(product(HALF_LIVES, GROWTH_PARTS), key=error)


def forecast(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected sales of each product on each of the 28 days from ``as_of`` on.

    ``daily`` holds the ``daily_sales`` before ``as_of`` and is read several times, so it should be a written table.
    """
    half_life, part = choose(daily, as_of)
    level, growth = _trend(daily, as_of)
    weights = daily.groupBy("product_id").agg(_weight(as_of, half_life).alias("weight"))
    total = weights.agg(F.sum("weight")).head()[0] or 0.0
    scale = level / total if total else 0.0
    ahead = F.explode(F.sequence(F.lit(0), F.lit(DAYS - 1))).alias("ahead")
    return weights.select("product_id", "weight", ahead).select(
        "product_id", F.date_add(F.lit(as_of), F.col("ahead")).alias("day"),
        (F.col("weight") * F.lit(scale) * _factor(growth, part, F.col("ahead"))).alias("expected_sales"))
