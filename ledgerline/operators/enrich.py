"""Enrichment of sales with salesman and product versions.

A sale carries ids; the dimensions are keyed by record key text. A sale matches
the dimension whose key equals its id written as plain decimal text, so '0123'
or '123 ' never match 123. The enriched row takes ids and names from the
dimension payloads (they may differ from the sale's ids) and only the price and
time from the sale. A sale without a match is dropped.

Two flavours:

* latest snapshot -- the dimension tables as they stand after the whole log;
* point in time -- the version in force at the sale's own timestamp, which is
  what a stream computes when each sale is joined on arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import id_text
from .changelog import in_force, with_first_version
from .decode import DELETE, UPSERT

SALE_COLUMNS = ["partition", "offset", "timestamp", "salesman_id", "product_id", "price"]
ENRICHED_COLUMNS = [
    "partition", "offset", "timestamp", "salesman_id", "product_id", "salesman_name", "product_name", "price",
]


def valid_sales(decoded: DataFrame, keep_scale: bool = False) -> DataFrame:
    """Usable sales from decoded sale records (one row per record id)."""
    cols = SALE_COLUMNS + (["price_scale"] if keep_scale else [])
    return decoded.where(F.col("reason_code") == 0).select(*cols)


def rekey_sales(sales: DataFrame) -> DataFrame:
    """Key each sale by its salesman id as text; the original record key is discarded."""
    return sales.select("partition", "offset", id_text(F.col("salesman_id")).alias("key"),
                        "salesman_id", "product_id", "price")


def _prefixed(side: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return side.select(*[F.col(c).alias(prefix + c) for c in cols])


def join_salesman(sales: DataFrame, salesmen: DataFrame) -> DataFrame:
    """Pair each sale with the live salesman whose key is the sale's salesman id text, nested."""
    keyed = rekey_sales(sales)
    s = _prefixed(salesmen, "s_", ["key", "id", "name"])
    joined = keyed.join(s, F.col("key") == F.col("s_key"))
    return joined.select(
        "partition",
        "offset",
        F.struct(F.col("s_id").alias("id"), F.col("s_name").alias("name")).alias("salesman"),
        F.struct("salesman_id", "product_id", "price").alias("sale"),
    )


def _flatten(joined: DataFrame, extra: list[str]) -> DataFrame:
    return joined.select(
        "partition", "offset", "timestamp",
        F.col("s_id").alias("salesman_id"),
        F.col("p_id").alias("product_id"),
        F.col("s_name").alias("salesman_name"),
        F.col("p_name").alias("product_name"),
        "price",
        *extra,
    )


def enrich_latest(sales: DataFrame, salesmen: DataFrame, products: DataFrame) -> DataFrame:
    """Each sale with the live salesman and product found by record key (latest snapshot)."""
    extra = [c for c in sales.columns if c not in SALE_COLUMNS]
    s = _prefixed(salesmen, "s_", ["key", "id", "name"])
    p = _prefixed(products, "p_", ["key", "id", "name"])
    joined = sales.join(s, id_text(F.col("salesman_id")) == F.col("s_key"))
    joined = joined.join(p, id_text(F.col("product_id")) == F.col("p_key"))
    return _flatten(joined, extra)


def _upserts(timeline: DataFrame, prefix: str) -> DataFrame:
    return _prefixed(timeline.where(F.col("kind") == UPSERT), prefix, ["key", "id", "name", "valid_from", "valid_to"])


def enrich_as_of(sales: DataFrame, salesman_timeline: DataFrame, product_timeline: DataFrame,
                 after_salesman=None) -> DataFrame:
    """Each sale with the salesman and product versions in force at the sale's timestamp.

    The version timelines tile each key's time line into disjoint spans, so the
    equi-join on key plus a span condition yields at most one version per sale:
    a sort-merge or broadcast hash join, never a cross product. ``after_salesman``
    may wrap the sales that found their salesman (to observe that stage).
    """
    extra = [c for c in sales.columns if c not in SALE_COLUMNS]
    return _flatten(_join_as_of(sales, salesman_timeline, product_timeline, after_salesman), extra)


def _join_as_of(sales: DataFrame, salesman_timeline: DataFrame, product_timeline: DataFrame,
                after_salesman=None) -> DataFrame:
    s = _upserts(salesman_timeline, "s_")
    p = _upserts(product_timeline, "p_")
    ts = F.col("timestamp")
    joined = sales.join(
        s,
        (id_text(F.col("salesman_id")) == F.col("s_key")) & in_force(ts, F.col("s_valid_from"), F.col("s_valid_to")),
    )
    if after_salesman is not None:
        joined = after_salesman(joined)
    return joined.join(
        p,
        (id_text(F.col("product_id")) == F.col("p_key")) & in_force(ts, F.col("p_valid_from"), F.col("p_valid_to")),
    )


def with_versions(sales: DataFrame, salesman_timeline: DataFrame, product_timeline: DataFrame) -> DataFrame:
    """All sales, enriched if a salesman and a product version are in force: ``change`` is then 1, else 0.

    The ids that the sale was made with are kept as ``sale_salesman_id`` and
    ``sale_product_id``, so that the sale can be looked up again when versions change.
    """
    s, p, ts = _upserts(salesman_timeline, "s_"), _upserts(product_timeline, "p_"), F.col("timestamp")
    found = sales.join(s, (id_text(F.col("salesman_id")) == F.col("s_key"))
                       & in_force(ts, F.col("s_valid_from"), F.col("s_valid_to")), "left")
    found = found.join(p, (id_text(F.col("product_id")) == F.col("p_key"))
                       & in_force(ts, F.col("p_valid_from"), F.col("p_valid_to")), "left")
    both = F.col("s_id").isNotNull() & F.col("p_id").isNotNull()  # every usable version has an id
    extra = [c for c in sales.columns if c not in SALE_COLUMNS]
    return found.select(
        "partition", "offset", "timestamp",
        *[F.when(both, F.col(c)).alias(name) for c, name in (
            ("s_id", "salesman_id"), ("p_id", "product_id"), ("s_name", "salesman_name"), ("p_name", "product_name"))],
        "price", both.cast("int").alias("change"),
        F.col("salesman_id").alias("sale_salesman_id"), F.col("product_id").alias("sale_product_id"), *extra)


def recover_early_sales(sales: DataFrame, salesman_timeline: DataFrame, product_timeline: DataFrame) -> DataFrame:
    """Sales stamped before the first record of their salesman or product, with the earliest version of it.

    They are the sales that point-in-time enrichment drops only because a record
    came later; those made during a deletion stay dropped.
    """
    def early(row: DataFrame) -> DataFrame:
        return row.where(F.col("s_valid_from").isNull() | F.col("p_valid_from").isNull())

    found = _join_as_of(sales, with_first_version(salesman_timeline), with_first_version(product_timeline))
    return _flatten(early(found), [])


def _span_lookup(sales: DataFrame, timeline: DataFrame, prefix: str, id_col: str) -> DataFrame:
    side = _prefixed(timeline, prefix, ["key", "kind", "valid_from", "valid_to", "has_upsert"])
    cond = (id_text(F.col(id_col)) == F.col(prefix + "key")) & in_force(
        F.col("timestamp"), F.col(prefix + "valid_from"), F.col(prefix + "valid_to")
    )
    return sales.join(side, cond, "left")


def _reason(prefix: str, what: str):
    kind, has = F.col(prefix + "kind"), F.col(prefix + "has_upsert")
    return (
        F.when(kind.isNull() | ~has, F.lit(f"no_{what}"))
        .when(kind == "before", F.lit(f"{what}_not_yet"))
        .when(kind == DELETE, F.lit(f"{what}_deleted"))
    )


def unmatched_sales(sales: DataFrame, salesman_timeline: DataFrame, product_timeline: DataFrame) -> DataFrame:
    """Sales that point-in-time enrichment drops, with the first reason found (salesman, then product)."""
    looked = _span_lookup(sales, salesman_timeline, "s_", "salesman_id")
    looked = _span_lookup(looked, product_timeline, "p_", "product_id")
    reason = F.coalesce(_reason("s_", "salesman"), _reason("p_", "product"))
    return looked.select(*SALE_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())
