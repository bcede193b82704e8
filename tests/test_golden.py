"""A small sample data set end to end: summaries, boards in both directions, leaders and lookups."""

from decimal import Decimal as D

import pytest

from ledgerline.plans import queries
from topics_fixture import golden


@pytest.fixture(scope="module")
def base(tmp_path_factory):
    return golden(str(tmp_path_factory.mktemp("golden")))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_summaries(spark, base):
    want = [
        (1, "Charles", 2, D("1800.00"), D("900.00")),
        (2, "Sarah", 3, D("94500.00"), D("31500.00")),
        (3, "Peter", 2, D("13000.00"), D("6500.00")),
        (4, "Leonard", 2, D("1700.00"), D("850.00")),
        (5, "Louise", 1, D("500.00"), D("500.00")),
    ]
    cols = ("id", "name", "sales_count", "total_amount_sales", "avg_amount_sales")
    assert rows(queries.salesman_summary(spark, base), *cols) == want
    assert rows(queries.report_summaries(spark, base), *cols) == want


def test_boards_both_directions(spark, base):
    cols = ("product_id", "rank", "price", "salesman_name", "product_name")
    asc = [
        (1, 1, D("500.00"), "Leonard", "iPhone"),
        (1, 2, D("800.00"), "Charles", "Nintendo Switch"),
        (1, 3, D("1000.00"), "Charles", "iPhone"),
        (6, 1, D("1200.00"), "Leonard", "iPad"),
        (6, 2, D("9000.00"), "Peter", "iPad"),
        (6, 3, D("90000.00"), "Sarah", "iPad"),
    ]
    desc = [
        (1, 1, D("4000.00"), "Peter", "iPhone"),
        (1, 2, D("2500.00"), "Sarah", "Nintendo Switch"),
        (1, 3, D("2000.00"), "Sarah", "iPhone"),
        (6, 1, D("90000.00"), "Sarah", "iPad"),
        (6, 2, D("9000.00"), "Peter", "iPad"),
        (6, 3, D("1200.00"), "Leonard", "iPad"),
    ]
    assert rows(queries.product_board(spark, base), *cols) == asc
    assert rows(queries.backfill_from_history(spark, base), *cols) == asc
    assert rows(queries.product_board_desc(spark, base), *cols) == desc


def test_leader_reports(spark, base):
    report = queries.report_leaders(spark, base).orderBy("position").collect()
    assert [(r.position, r.id, r.description, r.price) for r in report] == [
        (1, "6", "iPad", D("1200.00")), (2, "1", "iPhone", D("500.00"))]
    report = queries.report_leaders_desc(spark, base).orderBy("position").collect()
    assert [(r.id, r.price) for r in report] == [("6", D("90000.00")), ("1", D("4000.00"))]
    served = queries.serve_reports(spark, base).orderBy("position").collect()
    assert [(r.id, r.price) for r in served] == [("6", D("1200.00")), ("1", D("500.00"))]


def test_board_lookup(spark, base):
    found = queries.report_board_by_id(spark, base, "1").orderBy("rank").collect()
    assert [(r.rank, r.price, r.first) for r in found] == [
        (1, D("500.00"), True), (2, D("800.00"), False), (3, D("1000.00"), False)]
    for missing in ["2", "3", "4", "01"]:
        assert queries.report_board_by_id(spark, base, missing).count() == 0


def test_summary_lookup(spark, base):
    assert [r.sales_count for r in queries.report_summary_by_id(spark, base, 2).collect()] == [3]
    assert queries.report_summary_by_id(spark, base, 99).count() == 0


def test_running_summary_and_leader(spark, base):
    running = {(r.offset): r for r in queries.running_summary(spark, base).collect()}
    assert (running[9].sales_count, running[9].total_amount_sales, running[9].avg_amount_sales) == (
        3, D("94500.00"), D("31500.00"))
    leaders = {r.offset: (r.id, r.price) for r in queries.running_leader(spark, base).collect()}
    assert leaders[0] == ("1", D("1000.00"))
    assert leaders[3] == ("1", D("500.00"))
    assert leaders[8] == ("1", D("500.00"))
    assert leaders[9] == ("6", D("1200.00"))


def test_running_board_and_changes(spark, base):
    boards = {r.offset: [e.price for e in r.high_sales] for r in queries.running_board(spark, base).collect()}
    assert boards[2] == [D("1000.00"), D("2000.00"), D("4000.00")]
    assert boards[4] == [D("500.00"), D("800.00"), D("1000.00")]
    assert boards[9] == [D("1200.00"), D("9000.00"), D("90000.00")]
    changes = sorted((r.product_id, r.offset) for r in queries.leader_changes(spark, base).collect())
    assert changes == [(1, 0), (1, 3), (6, 6), (6, 7)]


def test_served_tables_answer_reports(spark, base):
    from ledgerline.plans.flow import SalesData
    from ledgerline.plans.outputs import FlowOutputs

    served = FlowOutputs.fresh(spark, "golden-serve").serve(SalesData(spark, base))
    assert [r.sales_count for r in served.summary_of(2).collect()] == [3]
    assert served.summary_of(42).count() == 0
    assert [(r.rank, r.price) for r in served.board_of("6").orderBy("rank").collect()] == [
        (1, D("1200.00")), (2, D("9000.00")), (3, D("90000.00"))]
    assert served.board_of("06").count() == 0
    served.register("golden_")
    assert spark.sql("SELECT count(*) AS n FROM golden_summaries").first().n == 5
