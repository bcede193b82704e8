"""What late salesman and product records change in an enriched sales log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.topics import RECORD_ID
from .enrich import SALE_COLUMNS, id_text, with_versions

CONTENT = ["salesman_id", "salesman_name", "product_id", "product_name"]


def reached_sales(sales: DataFrame, late_salesmen: DataFrame, late_products: DataFrame) -> DataFrame:
    """The sales that late records (key, timestamp) can change: those of their keys, from their time on."""
    found = sales
    for side, ident in ((late_salesmen, "salesman_id"), (late_products, "product_id")):
        since = side.groupBy(F.col("key").alias("_key")).agg(F.min("timestamp").alias("_since"))
        found = found.join(since, id_text(F.col(ident)) == F.col("_key"), "left").withColumn(
            "_by_" + ident, F.coalesce(F.col("timestamp") >= F.col("_since"), F.lit(False))).drop("_key", "_since")
    return found.where(F.col("_by_salesman_id") | F.col("_by_product_id")).select(*sales.columns)


def corrections(sales: DataFrame, old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Every sale whose enriched row differs between two pairs of salesman and product time lines.

    ``change`` is 'added', 'withdrawn' or 'changed'. The columns of the side that has
    no row are null; those of the old log begin with ``old_``. ``timestamp`` is the sale's.
    """
    was = with_versions(sales.select(*SALE_COLUMNS), *old).select(
        *SALE_COLUMNS[:3], "price", F.struct("change", *CONTENT).alias("was"),
        F.col("sale_salesman_id").alias("salesman_id"), F.col("sale_product_id").alias("product_id"))
    both = with_versions(was, *new).withColumn("now", F.struct("change", *CONTENT)).where(F.col("now") != F.col("was"))
    kind = F.when(F.col("was.change") == 0, "added").when(F.col("now.change") == 0, "withdrawn").otherwise("changed")
    return both.select(*RECORD_ID, "timestamp", kind.alias("change"), "price", *["now." + c for c in CONTENT],
                       *[F.col("was." + c).alias("old_" + c) for c in CONTENT])


def corrected_log(log: DataFrame, changes: DataFrame) -> DataFrame:
    """The enriched log with all ``changes`` applied; ``changes`` also holds each sale's ``timestamp``."""
    stays = log.join(changes.select(*RECORD_ID), RECORD_ID, "left_anti")
    return stays.unionByName(changes.where(F.col("change") != "withdrawn").select(*log.columns))
