"""Sales whose price is probably a mistake, judged by what their product usually costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running import running_count_sum


def price_counts(enriched: DataFrame) -> DataFrame:
    """How many sales each product has at each price."""
    return enriched.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("sales"))


def usual_prices(counts: DataFrame) -> DataFrame:
    """Each product's middle sale price, the lower one of two.

    ``counts`` are the ``price_counts`` in ranges by product and price (see
    ``running``), so a product with very many prices is spread over many tasks.
    """
    upto = running_count_sum(counts, "product_id", "sales", [F.col("price")])
    totals = counts.groupBy("product_id").agg(F.sum("sales").alias("_all"))
    reached = upto.join(totals, "product_id").where(F.col("_sum") * 2 >= F.col("_all"))
    return reached.groupBy("product_id").agg(F.min("price").alias("usual_price"))


def is_mistaken(factor: int) -> Column:
    """Condition: the price is more than ``factor`` times below or above the usual one.

    Nothing is judged by a usual price of zero or less.
    """
    price, usual = F.col("price"), F.col("usual_price")
    return (usual > 0) & ((price * F.lit(factor) < usual) | (price > usual * F.lit(factor)))
