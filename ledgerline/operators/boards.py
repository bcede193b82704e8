"""Per-product price boards and leaders.

A board keeps a product group's three lowest distinct sale prices, each held by
the first sale made at that price; the leader is the board's head. Inserting
sales one by one into a set that ignores a price it holds and evicts its highest
price when over three gives exactly the three lowest prices of the
first-sale-per-price table, because an evicted price can never come back. So
the batch form is two set operations:

1. ``distinct_price_first`` -- aggregate by (product, price) keeping the earliest
   sale. Partial aggregation collapses repeated prices map-side, and the key
   (product, price) spreads a hot product over many reducers;
2. ``product_board`` -- rank prices within each product and keep the top three.
   Catalyst plans this as a WindowGroupLimit, which trims every partition to
   three rows per product before the shuffle.

``ascending=False`` gives the highest prices instead, as the board's name
promises.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json_fields import id_text
from ..sources.topics import first_in_order, last_in_order, sale_order, sale_seq
from .running import KEY_RANGE, running_min

BOARD_COLUMNS = ["product_id", "rank", "price", "salesman_id", "salesman_name", "product_name"]
ENTRY_FIELDS = ["salesman_id", "product_id", "salesman_name", "product_name", "price"]
ENTRY_TYPE = (
    "array<struct<salesman_id:bigint,product_id:bigint,salesman_name:string,"
    "product_name:string,price:decimal(18,2)>>"
)


def distinct_price_first(enriched: DataFrame) -> DataFrame:
    """One row per (product group, distinct price): the earliest sale at that price.

    Prices compare by value, so 500 equals 500.0.
    """
    agg = enriched.groupBy("product_id", "price").agg(
        first_in_order(
            F.struct("partition", "offset", "timestamp", "salesman_id", "salesman_name", "product_name"),
            sale_seq(),
        ).alias("first")
    )
    return agg.select(
        "product_id",
        "price",
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.col("first.timestamp").alias("timestamp"),
        F.col("first.salesman_id").alias("salesman_id"),
        F.col("first.salesman_name").alias("salesman_name"),
        F.col("first.product_name").alias("product_name"),
    )


def rank_board(firsts: DataFrame, n: int = 3, ascending: bool = True, also: Sequence[str] = ()) -> DataFrame:
    """Keep the ``n`` lowest (or highest) prices of each product from first-sale-per-price rows.

    ``also`` names further columns of ``firsts`` to keep.
    """
    order = F.col("price").asc() if ascending else F.col("price").desc()
    w = Window.partitionBy("product_id").orderBy(order)
    ranked = firsts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(*BOARD_COLUMNS, *also)


def product_board(enriched: DataFrame, n: int = 3, ascending: bool = True) -> DataFrame:
    """Each product group's board, one row per kept price ranked 1..n."""
    return rank_board(distinct_price_first(enriched), n, ascending)


def board_arrays(board: DataFrame) -> DataFrame:
    """Nest flat board rows into one row per product with its entries sorted by rank."""
    entry = F.struct(*[F.col(c) for c in ENTRY_FIELDS])
    nested = board.groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("rank"), entry.alias("e")))).alias("_entries")
    )
    return nested.select(
        "product_id", F.transform("_entries", lambda x: x["e"]).cast(ENTRY_TYPE).alias("high_sales")
    )


def flatten_boards(boards: DataFrame) -> DataFrame:
    """Flat rows from nested boards: rank is the 1-based position in ``high_sales``."""
    exploded = boards.select("product_id", F.posexplode("high_sales").alias("pos", "e"))
    return exploded.select(
        "product_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.price").alias("price"),
        F.col("e.salesman_id").alias("salesman_id"),
        F.col("e.salesman_name").alias("salesman_name"),
        F.col("e.product_name").alias("product_name"),
    )


def _leader_order(ascending: bool) -> Column:
    price = F.col("price") if ascending else -F.col("price")
    return F.struct(price.alias("p"), *[c.alias(n) for c, n in zip(sale_order(), ["ts", "pa", "o"])])


def product_leader(enriched: DataFrame, ascending: bool = True) -> DataFrame:
    """Each product group's board head: the lowest (highest) price, earliest sale among ties.

    A single aggregate: the head of the board needs no ranking.
    """
    agg = enriched.groupBy("product_id").agg(
        first_in_order(F.struct("product_name", "price"), _leader_order(ascending)).alias("lead")
    )
    return agg.select(
        id_text(F.col("product_id")).alias("id"),
        F.col("lead.product_name").alias("description"),
        F.col("lead.price").alias("price"),
    )


def _running_lead(enriched: DataFrame, with_previous: bool = False) -> DataFrame:
    """Each sale with the leader of its product group over the sales up to and including it.

    The leader is the smallest (price, timestamp, partition, offset) so far; the
    running minimum is taken range by range of each product's sales (see
    ``running``), so a hot product is spread over many tasks.
    """
    item = F.struct(
        F.col("price").alias("price"), F.col("timestamp").alias("ts"), F.col("partition").alias("partition"),
        F.col("offset").alias("offset"), F.col("product_name").alias("product_name"),
    )
    base = enriched.select("partition", "offset", "timestamp", "product_id", "price", "product_name", KEY_RANGE)
    led = running_min(base, "product_id", item, with_previous)
    cols = ["partition", "offset", "timestamp", "product_id", F.col("_min").alias("lead")]
    if with_previous:
        cols.append(F.col("_prev_min").alias("prev_lead"))
    return led.select(*cols)


def running_leader_rows(enriched: DataFrame) -> DataFrame:
    """After each sale, the current leader of its product group, with the sale's timestamp."""
    return _running_lead(enriched).select(
        "partition",
        "offset",
        "timestamp",
        id_text(F.col("product_id")).alias("id"),
        F.col("lead.product_name").alias("description"),
        F.col("lead.price").alias("price"),
    )


def running_leader(enriched: DataFrame) -> DataFrame:
    """After each sale, the current leader of its product group, emitted even when unchanged."""
    return running_leader_rows(enriched).drop("timestamp")


def leader_changes(enriched: DataFrame) -> DataFrame:
    """Each sale after which its product's leader sale differs from the one before.

    The group's first sale always counts; a later sale at the same lowest price
    changes nothing because the earlier sale keeps the lead.
    """
    leads = _running_lead(enriched, with_previous=True)
    changed = leads.where(F.col("prev_lead").isNull() | (F.col("prev_lead") != F.col("lead")))
    return changed.select(
        "product_id",
        "partition",
        "offset",
        F.col("lead.price").alias("price"),
        F.col("lead.product_name").alias("description"),
    )


def product_key_groups(products: DataFrame) -> DataFrame:
    """Payload ids reached through two or more live product keys, with the keys and their names."""
    agg = products.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sort_array(F.collect_list(F.struct("key", "name"))).alias("_kn"),
    )
    return agg.where(F.col("n_keys") >= 2).select(
        "id",
        "n_keys",
        F.transform("_kn", lambda x: x["key"]).alias("keys"),
        F.transform("_kn", lambda x: x["name"]).alias("names"),
    )


def merge_boards(existing: DataFrame, batch: DataFrame, n: int = 3) -> DataFrame:
    """Merge a batch of enriched sales into existing boards; equal to rebuilding from all sales.

    A batch price enters only if the board lacks it: at an equal price the old
    entry wins. An evicted price is above every kept one and so can never return,
    which makes the old board plus the batch enough to decide the new board.
    """
    old = existing.select(
        "product_id", "price", "salesman_id", "salesman_name", "product_name",
        F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("_ts"),
        F.lit(None).cast("int").alias("_p"), F.lit(None).cast("bigint").alias("_o"),
    )
    new = distinct_price_first(batch).select(
        "product_id", "price", "salesman_id", "salesman_name", "product_name",
        F.lit(1).alias("_src"), F.col("timestamp").alias("_ts"),
        F.col("partition").alias("_p"), F.col("offset").alias("_o"),
    )
    both = old.unionByName(new)
    held = both.groupBy("product_id", "price").agg(
        first_in_order(
            F.struct("salesman_id", "salesman_name", "product_name"),
            F.struct("_src", "_ts", "_p", "_o"),
        ).alias("e")
    )
    firsts = held.select("product_id", "price", "e.*")
    return rank_board(firsts, n)


_SALE_FIELDS = ["price", "timestamp", "partition", "offset", "salesman_id", "salesman_name", "product_name"]


def _boards_so_far(sales: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int) -> DataFrame:
    """Add ``board``: the first sales at the ``n`` lowest distinct prices of the group so far, this row included.

    Every sale is offered to the board's first place. A place keeps the lower of what
    it holds and what it is offered, and offers the other to the next place; a price
    that a place already holds goes no further. All places share one window order, so
    the rows are shuffled and sorted once.
    """
    earlier = Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    columns = sales.columns
    rows = sales.withColumn("_offered", F.struct(*_SALE_FIELDS))
    places = [f"_place{i}" for i in range(n)]
    for place in places:
        rows = rows.withColumn("_held", F.min("_offered").over(earlier))
        rows = rows.withColumns({
            place: F.least("_offered", "_held"),
            "_offered": F.when(F.col("_offered.price") != F.col("_held.price"), F.greatest("_offered", "_held")),
        })
    return rows.select(*columns, F.filter(F.array(*places), lambda e: e.isNotNull()).alias("board"))


def running_board(enriched: DataFrame, n: int = 3) -> DataFrame:
    """After each sale, its product's whole board as it then stood.

    Each product's sales come in ranges (as for running leaders), and:

    1. each range of a product that has several is reduced to the first sales at its n lowest prices, and boards
       over these few rows give the board with which every range ends;
    2. a range opens with the entries of the board before it, as if they were its
       first sales, and its own sales follow.

    No window holds more than one range of one product, or n rows for each range.
    """
    sales = enriched.select("product_id", KEY_RANGE, *_SALE_FIELDS)
    in_range = ["product_id", KEY_RANGE]
    firsts = sales.where(F.col(KEY_RANGE).isNotNull()).groupBy(*in_range, "price").agg(first_in_order(F.struct(*_SALE_FIELDS[1:]), sale_seq()).alias("first"))
    by_price = Window.partitionBy(*in_range).orderBy("price")
    lowest = firsts.withColumn("_r", F.row_number().over(by_price)).where(F.col("_r") <= n)
    ends = _boards_so_far(lowest.select(*in_range, "price", "first.*"), ["product_id"], [KEY_RANGE, *sale_order()], n)
    ends = ends.groupBy(*in_range).agg(last_in_order(F.col("board"), sale_seq()).alias("board"))
    before = F.lag("board").over(Window.partitionBy("product_id").orderBy(KEY_RANGE))
    opening = ends.select(*in_range, before.alias("board")).select(*in_range, F.inline("board"))

    rows = opening.withColumn("_sold", F.lit(False)).unionByName(sales.withColumn("_sold", F.lit(True)))
    entry = F.transform("board", lambda e: F.struct(
        e["salesman_id"].alias("salesman_id"), F.col("product_id"), e["salesman_name"].alias("salesman_name"),
        e["product_name"].alias("product_name"), e["price"].alias("price")))
    return _boards_so_far(rows, in_range, sale_order(), n).where("_sold").select(
        "partition", "offset", "product_id", entry.cast(ENTRY_TYPE).alias("high_sales"))
