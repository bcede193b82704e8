"""Repair of quarantined records whose field names or keys are wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import id_text, parse_map
from .decode import DIMENSION_FIELDS, SALE_FIELDS, UPSERT, dimension_fields, kind_text, sale_fields

REPAIRED_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def _renamed(records: DataFrame, fields: list[str]) -> DataFrame:
    """Records with a new ``value`` holding ``fields``, found by name without case and underscores.

    Records in which two names match one field are left out, as it is unclear which is meant.
    """
    found = records.withColumn("_entries", F.map_entries(parse_map(F.col("value"))))

    def matches(field: str) -> Column:
        plain = F.lit(field.replace("_", ""))
        return F.filter("_entries", lambda e: F.translate(
            e["key"], "ABCDEFGHIJKLMNOPQRSTUVWXYZ_", "abcdefghijklmnopqrstuvwxyz") == plain)

    found = found.select(*records.columns, "_entries", *[matches(f).alias("_" + f) for f in fields])
    clear = F.col("_entries").isNotNull()
    for f in fields:
        clear = clear & (F.size("_" + f) <= 1)
    value = F.to_json(F.struct(*[F.get(F.col("_" + f), F.lit(0))["value"].alias(f) for f in fields]))
    return found.where(clear).withColumn("value", value).select(*records.columns)


def repair_sales(rejected: DataFrame) -> DataFrame:
    """Rejected sale records that are valid once their fields are named rightly."""
    fixed = sale_fields(_renamed(rejected, SALE_FIELDS))
    return fixed.where(F.col("reason_code") == 0).select(*REPAIRED_COLUMNS, *SALE_FIELDS)


def repair_dimension(rejected: DataFrame) -> DataFrame:
    """Rejected salesman or product records that are valid once named rightly and keyed by their id."""
    fixed = dimension_fields(_renamed(rejected, DIMENSION_FIELDS))
    upserts = fixed.where(kind_text(F.col("kind_code")) == UPSERT)
    return upserts.withColumn("key", F.coalesce("key", id_text(F.col("id")))).select(*REPAIRED_COLUMNS, *DIMENSION_FIELDS)
