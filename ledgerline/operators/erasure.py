"""Forget the names of deleted salesmen while their sales stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .decode import DELETE
from .enrich import ENRICHED_COLUMNS, enrich_as_of


def erase_deleted(timeline: DataFrame) -> DataFrame:
    """A time line of versions without the names given before their key's last delete; those are ``erased``.

    Names given after the last delete stay, so a salesman created again keeps the new one.
    """
    place = F.struct("valid_from", "offset", "partition")
    last_delete = F.max(F.when(F.col("kind") == DELETE, place)).over(Window.partitionBy("key"))
    marked = timeline.withColumn("erased", F.coalesce(place < last_delete, F.lit(False)))
    return marked.withColumn("name", F.when(~F.col("erased"), F.col("name")))


def erased_log(sales: DataFrame, erased_timeline: DataFrame, product_timeline: DataFrame) -> DataFrame:
    """Point-in-time enriched sales from a time line of ``erase_deleted``, each with ``erased``."""
    # The flag travels with the name through the join.
    named = erased_timeline.withColumn("name", F.struct("name", "erased"))
    log = enrich_as_of(sales, named, product_timeline).select(*ENRICHED_COLUMNS)
    return log.withColumn("erased", F.col("salesman_name.erased")).withColumn("salesman_name", F.col("salesman_name.name"))
