"""Edge cases of decoding, joining, rounding and boards, each on a few records built here."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.decimals import ceil_average, ceil_average_at
from ledgerline.plans import queries
from topics_fixture import Topics


def _avg(spark, prices, scale=None):
    df = spark.createDataFrame([(D(p),) for p in prices], "price decimal(18,2)")
    agg = df.agg(F.sum("price").alias("t"), F.count(F.lit(1)).alias("n"))
    if scale is None:
        return agg.select(ceil_average(F.col("t"), F.col("n")).alias("a")).first().a
    return agg.select(ceil_average_at(F.col("t"), F.col("n"), F.lit(scale)).alias("a")).first().a


@pytest.mark.parametrize("prices,want", [
    (["3", "3", "4"], "3.34"), (["-3", "-3", "-4"], "-3.33"), (["0.01", "0", "0"], "0.01"),
    (["10", "10", "10"], "10.00"), (["-10", "0", "0"], "-3.33"),
])
def test_ceiling_average_two_decimals(spark, prices, want):
    assert _avg(spark, prices) == D(want)


@pytest.mark.parametrize("prices,scale,want", [
    (["3", "3", "4"], 0, "4"), (["3", "3", "4"], 1, "3.4"), (["3", "3", "4"], 2, "3.34"),
    (["-3", "-3", "-4"], 0, "-3"), (["0.01", "0", "0"], 2, "0.01"), (["3", "3", "4"], 3, "3.334"),
    (["9.99", "10", "10"], 1, "10.0"), (["-0.01", "0", "0"], 2, "0.00"), (["-3", "-3", "-4"], 4, "-3.3333"),
    (["5", "5"], 3, "5.000"), (["0", "0"], 1, "0.0"),
])
def test_ceiling_average_at_written_scale(spark, prices, scale, want):
    assert _avg(spark, prices, scale) == want


def test_average_never_rounds_an_intermediate(spark):
    # 99,999 prices of 1.00 and one of 1.01: the exact quotient is just above 1.00.
    df = spark.range(100_000).select(F.when(F.col("id") == 0, D("1.01")).otherwise(D("1.00")).cast("decimal(18,2)").alias("p"))
    agg = df.agg(F.sum("p").alias("t"), F.count(F.lit(1)).alias("n"))
    assert agg.select(ceil_average(F.col("t"), F.col("n"))).first()[0] == D("1.01")


@pytest.mark.parametrize("total,count,want", [
    ("9999999999999999.99", 3, "3333333333333333.33"), ("10000000000000000.00", 3, "3333333333333333.34"),
    ("-9999999999999999.98", 3, "-3333333333333333.32"), ("-10000000000000000.00", 3, "-3333333333333333.33"),
    ("123456789012345678901234.56", 10**9, "123456789012345.68"), ("-0.01", 2, "0.00"),
])
def test_average_is_exact_for_totals_of_any_length(spark, total, count, want):
    row = spark.createDataFrame([(D(total), count)], "t decimal(28,2), n bigint")
    assert row.select(ceil_average(F.col("t"), F.col("n"))).first()[0] == D(want)


def _world(spark, folder, build):
    t = Topics()
    t.salesman(0, "1", 1, "Ann").salesman(0, "2", 2, "Bob").product(0, "10", 10, "Pen").product(0, "11", 11, "Ink")
    build(t)
    return t.write(folder)


def test_lenient_and_rejected_payloads(spark, scratch):
    def build(t):
        t.sale(5, None, None, None, raw='{"salesman_id": "1", "product_id": 10.0, "price": "2.50", "x": {"a": [1]}}')
        t.sale(6, None, None, None, raw='{"price":')
        t.sale(7, None, None, None, raw='{"salesmanId": 1, "product_id": 10, "price": 1}')
        t.sale(8, None, None, None, raw='{"salesman_id": 1, "product_id": 10, "price": 1.005}')
        t.sale(9, None, None, None, null_value=True)
        t.sale(10, None, None, None, raw='{"salesman_id": true, "product_id": 10, "price": 1}')
        t.sale(11, None, None, None, raw='{"salesman_id": 1, "product_id": 10, "price": null}')
        t.sale(12, None, None, None, raw='[{"salesman_id": 1, "product_id": 10, "price": 1}]')
        t.sale(13, None, None, None, raw='{\n "salesman_id": 2,\n "product_id": 11,\n "price": -4\n}')
    base = _world(spark, scratch, build)
    flags = {r.offset: (r.ok, r.reason) for r in queries.skip_malformed(spark, base).collect()}
    assert flags == {
        0: (True, None), 1: (False, "bad_json"), 2: (False, "missing_field"), 3: (False, "bad_number"),
        4: (False, "null_value"), 5: (False, "bad_number"), 6: (False, "missing_field"), 7: (False, "bad_json"),
        8: (True, None),
    }
    sales = {r.offset: (r.salesman_id, r.product_id, r.price) for r in queries.scan_sales(spark, base).collect()}
    assert sales == {0: (1, 10, D("2.50")), 8: (2, 11, D("-4.00"))}
    decoded = {r.offset: r for r in queries.json_decode(spark, base).collect()}
    assert decoded[4].corrupt is False and decoded[1].corrupt is True
    assert decoded[2].salesman_id is None and decoded[2].product_id == 10


def test_replays_and_resends(spark, scratch):
    def build(t):
        t.sale(5, 1, 10, "3").copy_last_sale()   # the same record delivered twice
        t.sale(5.01, 1, 10, "3")                 # re-sent by the producer under a new offset
    base = _world(spark, scratch, build)
    summary = queries.salesman_summary(spark, base).first()
    assert (summary.sales_count, summary.total_amount_sales) == (2, D("6.00"))
    board = queries.product_board(spark, base).collect()
    assert [(r.rank, r.price) for r in board] == [(1, D("3.00"))]
    repeats = sorted(r.repeats for r in queries.dedupe_replayed_records(spark, base).collect())
    assert repeats == [1, 2]


def test_ties_and_evictions(spark, scratch):
    def build(t):
        t.sale(5, 1, 10, "500").sale(6, 2, 10, "500.0")
        for i, p in enumerate(["4", "3", "2", "1", "4"]):
            t.sale(10 + i, 1, 11, p)
    base = _world(spark, scratch, build)
    board = {(r.product_id, r.rank): (r.price, r.salesman_name) for r in queries.product_board(spark, base).collect()}
    assert board == {
        (10, 1): (D("500.00"), "Ann"),
        (11, 1): (D("1.00"), "Ann"), (11, 2): (D("2.00"), "Ann"), (11, 3): (D("3.00"), "Ann"),
    }


def test_point_in_time_versions(spark, scratch):
    t = Topics()
    t.product(0, "10", 10, "Pen")
    t.sale(1, 1, 10, "1")                       # before salesman 1 exists: dropped
    t.salesman(2, "1", 1, "Ann")
    t.sale(3, 1, 10, "2")                       # Ann
    t.salesman(4, "1", 1, "ANN ")               # rename
    t.sale(5, 1, 10, "3")                       # ANN
    t.salesman(6, "1", delete=True)
    t.sale(7, 1, 10, "4")                       # deleted: dropped
    t.salesman(8, "1", 1, "Anna")               # re-created
    t.sale(9, 1, 10, "5")                       # Anna
    t.sale(2.5, 1, 10, "6")                     # late, stamped while Ann was in force
    t.salesman(9, "01", 1, "Zero")              # a key with a leading zero never matches id 1
    t.sale(10, 1, 99, "7")                      # unknown product
    base = t.write(scratch)
    got = sorted((r.price, r.salesman_name) for r in queries.enrich_as_of(spark, base).collect())
    assert got == [(D("2.00"), "Ann"), (D("3.00"), "ANN "), (D("5.00"), "Anna"), (D("6.00"), "Ann")]
    reasons = sorted((r.price, r.reason) for r in queries.unmatched_sales(spark, base).collect())
    assert reasons == [(D("1.00"), "salesman_not_yet"), (D("4.00"), "salesman_deleted"), (D("7.00"), "no_product")]
    summary = queries.report_summaries(spark, base).first()
    assert (summary.name, summary.sales_count) == ("Anna", 4)
    versions = sorted((r.name, r.valid_to is None) for r in queries.dimension_versions(spark, base).collect())
    assert versions == [("ANN ", False), ("Ann", False), ("Anna", True), ("Zero", True)]
    latest = {r.key: r.name for r in queries.latest_by_key(spark, base).collect()}
    assert latest == {"1": "Anna", "01": "Zero"}


def test_incremental_merges_equal_full_recompute(spark):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    def same(a, b):
        return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert same(queries.incremental_summary_merge(spark, base), queries.report_summaries(spark, base))
    assert same(queries.incremental_board_merge(spark, base), queries.report_boards(spark, base))
