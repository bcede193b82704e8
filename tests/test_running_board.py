"""Running boards equal a sequential insert-and-evict model run sale by sale."""

import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import boards
from ledgerline.operators.running import KEY_RANGE, split_ranges, stretch_of
from ledgerline.plans.flow import SalesData


def _by_time(sales, seconds):
    """Sales numbered by stretches of time: any numbering that rises with their order serves."""
    return sales.withColumn(KEY_RANGE, stretch_of(F.col("timestamp"), seconds).cast("int"))


def _model(rows, n=3):
    """Plain sequential model: per product, insert each sale in order into a board of n distinct prices."""
    state, out = {}, {}
    for r in sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset)):
        board = state.setdefault(r.product_id, [])
        if all(e[0] != r.price for e in board):
            board.append((r.price, r.salesman_name))
            board.sort(key=lambda e: e[0])
            del board[n:]
        out[(r.partition, r.offset)] = [e[0] for e in board]
    return out


def test_running_board_matches_sequential_model(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    enriched = SalesData(spark, base).enriched(as_of=True)
    want = _model(enriched.collect())
    # Small ranges so that products span many of them.
    got = {
        (r.partition, r.offset): [e.price for e in r.high_sales]
        for r in boards.running_board(_by_time(enriched, 3600)).collect()
    }
    assert got == want


def test_running_board_across_ranges_on_a_falling_price(spark, scratch):
    from topics_fixture import Topics
    t = Topics()
    t.salesman(0, "1", 1, "Ann").product(0, "10", 10, "Pen")
    prices = ["9", "8", "8", "7", "10", "6", "5", "6", "1"]
    for i, p in enumerate(prices):
        t.sale(10 + 30 * i, 1, 10, p)
    base = t.write(scratch)
    enriched = SalesData(spark, base).enriched(as_of=True)
    got = {r.offset: [e.price for e in r.high_sales] for r in boards.running_board(_by_time(enriched, 3600)).collect()}
    D = Decimal
    assert got[0] == [D("9.00")]
    assert got[3] == [D("7.00"), D("8.00"), D("9.00")]
    assert got[4] == [D("7.00"), D("8.00"), D("9.00")]
    assert got[8] == [D("1.00"), D("5.00"), D("6.00")]


def test_small_ranges_equal_reference_sql(spark):
    from compare import data_dir, diff, duckdb_rows, spark_rows
    from ledgerline.operators import summary
    from ledgerline.plans.reference_sql import LEADER_CHANGES, RUNNING_LEADER, RUNNING_SUMMARY

    base = data_dir("sf0.001")
    data = SalesData(spark, base)
    latest, as_of = data.enriched(as_of=False), data.enriched(as_of=True)
    for got, sql in [
        (summary.running_summary(_by_time(latest, 1800)), RUNNING_SUMMARY),
        (boards.running_leader(_by_time(latest, 1800)), RUNNING_LEADER),
        (boards.leader_changes(_by_time(as_of, 1800)), LEADER_CHANGES),
    ]:
        a, b = spark_rows(got), duckdb_rows(sql, base)
        assert a == b, diff(a, b)


def test_a_burst_of_one_key_fills_several_balanced_ranges(spark, scratch):
    from ledgerline.operators import summary

    # All sales of one salesman, within the same second and many at the same instant.
    rows = spark.range(20_000).select(
        (F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset"),
        F.timestamp_micros(F.lit(1_772_323_200_000_000) + F.col("id") % 7).alias("timestamp"),
        F.lit(1).cast("bigint").alias("salesman_id"), F.lit("Ann").alias("salesman_name"),
        (F.col("id") % 100).cast("decimal(18,2)").alias("price"))
    split_ranges(rows, "salesman_id", rows_per_range=1_000).write.parquet(scratch + "/ranges")
    ranged = spark.read.parquet(scratch + "/ranges")
    sizes = [r["count"] for r in ranged.groupBy(KEY_RANGE).count().collect()]
    assert len(sizes) >= 15 and max(sizes) <= 2_000
    found = {(r.partition, r.offset): (r.sales_count, r.total_amount_sales)
             for r in summary.running_summary(ranged).collect()}
    count, total = 0, Decimal(0)
    for r in sorted(rows.collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        count, total = count + 1, total + r.price
        assert found[(r.partition, r.offset)] == (count, total)


def test_a_hot_product_across_many_ranges_matches_the_model(spark, scratch):
    # Prices fall slowly and repeat, and many sales share an instant.
    i = F.col("id")
    rows = spark.range(3_000).select(
        (i % 3).cast("int").alias("partition"), i.alias("offset"), F.timestamp_seconds(F.lit(1_772_323_200) + F.floor(i / 7)).alias("timestamp"),
        F.when(i % 5 == 0, 2).otherwise(1).cast("bigint").alias("product_id"), (i % 9).alias("salesman_id"),
        F.concat(F.lit("n"), i % 9).alias("salesman_name"), F.lit("Pen").alias("product_name"),
        (F.lit(90) - F.floor(i / 40) + F.crc32(i.cast("string").cast("binary")) % 30).cast("decimal(18,2)").alias("price"))
    rows.write.parquet(scratch + "/rows")
    split_ranges(spark.read.parquet(scratch + "/rows"), "product_id", rows_per_range=100).write.parquet(scratch + "/ranges")
    ranged = spark.read.parquet(scratch + "/ranges")
    assert ranged.where("product_id = 1").select(KEY_RANGE).distinct().count() > 10
    got = {(r.partition, r.offset): [(e.price, e.salesman_name) for e in r.high_sales] for r in boards.running_board(ranged).collect()}
    state, want = {}, {}
    for r in sorted(rows.collect(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        held = state.setdefault(r.product_id, {})
        held.setdefault(r.price, r.salesman_name)
        want[(r.partition, r.offset)] = sorted(held.items())[:3]
    assert got == want
