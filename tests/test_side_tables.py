"""Jobs that write tables of their own beside the served ones: statements, plausible prices, erased names."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from ledgerline.operators.statements import STATEMENT_SCHEMA
from ledgerline.plans import queries
from ledgerline.plans.outputs import SERVED
from ledgerline.plans.storage import TableVersions, join_path, kept_root
from topics_fixture import Topics

MARCH, APRIL, MAY = (dt.date(2026, m, 1) for m in (3, 4, 5))
IN_APRIL, IN_MAY = 45_000, 88_000  # minutes after the beginning of March


@pytest.fixture()
def tables(spark, scratch):
    spark.conf.set("spark.ledgerline.tables", os.path.join(scratch, "tables"))
    yield lambda name: TableVersions(spark, join_path(kept_root(spark, scratch), name))
    spark.conf.unset("spark.ledgerline.tables")


def test_statements_of_closed_months_stay_as_issued(spark, scratch, tables):
    def issued():
        rows = queries.salesman_statements(spark, t.write(scratch)).collect()
        return {(r.id, r.statement_month, r.sales_month): (r.sales_count, r.total_amount_sales, r.correction) for r in rows}

    t = Topics().salesman(1, "1", 1, "Ann").product(1, "7", 7, "Pen")
    t.sale(10, 1, 7, "1.00").sale(15, 2, 7, "2.00").sale(IN_APRIL, 1, 7, "3.00").sale(20, 1, 7, "4.00")
    first = {(1, MARCH, MARCH): (1, Decimal("1.00"), False), (1, APRIL, APRIL): (1, Decimal("3.00"), False),
             (1, APRIL, MARCH): (1, Decimal("4.00"), True)}
    assert issued() == first
    assert issued() == first
    # Bob's record comes late: his sale in March is corrected in April, as March is closed.
    t.salesman(1, "2", 2, "Bob").sale(IN_MAY, 1, 7, "5.00")
    assert issued() == first | {(2, APRIL, MARCH): (1, Decimal("2.00"), True), (1, MAY, MAY): (1, Decimal("5.00"), False)}
    kept = tables("issued").read("statements", STATEMENT_SCHEMA + ", closed boolean")
    assert {r.statement_month for r in kept.where("closed").collect()} == {MARCH, APRIL}


def test_leaders_without_mistaken_prices(spark, scratch, tables):
    t = Topics().salesman(1, "1", 1, "Ann").product(1, "7", 7, "Pen").product(1, "8", 8, "Gift")
    for i, price in enumerate(["100", "9.99", "10", "100", "1000", "1000.01", "-5", "100"]):
        t.sale(10 + i, 1, 7, price)
    t.sale(30, 1, 8, "0").sale(31, 1, 8, "0").sale(32, 1, 8, "50")
    found = queries.mistaken_prices(spark, t.write(scratch)).collect()
    assert {(r.offset, r.usual_price) for r in found} == {(o, Decimal("100.00")) for o in (1, 5, 6)}
    leaders = tables("plausible").read("leaders", SERVED["leaders"][1])
    assert {r.id: r.price for r in leaders.collect()} == {"7": Decimal("10.00"), "8": Decimal("0.00")}
    assert {r.price for r in queries.report_leaders(spark, scratch).collect()} == {Decimal("-5.00"), Decimal("0.00")}


def test_deleted_names_are_nowhere_in_the_rebuilt_tables(spark, scratch, tables):
    t = Topics().product(1, "7", 7, "Pen").salesman(1, "1", 1, "Ann").salesman(1, "2", 2, "Ann").salesman(1, "01", 1, "Ann")
    t.salesman(20, "1", delete=True).salesman(30, "1", 1, "Anya").salesman(31, "2", raw="not json")
    t.sale(10, 1, 7, "1.00").sale(11, 2, 7, "2.00").sale(25, 1, 7, "3.00").sale(35, 1, 7, "4.00")
    log = queries.erase_deleted_salesmen(spark, t.write(scratch))
    assert {r.offset: (r.salesman_name, r.erased) for r in log.collect()} == {0: (None, True), 1: ("Ann", False), 3: ("Anya", False)}
    erased = tables("erased")
    summaries = erased.read("summaries", SERVED["summaries"][1]).collect()
    assert {r.id: (r.name, r.sales_count) for r in summaries} == {1: ("Anya", 2), 2: ("Ann", 1)}
    versions = spark.read.parquet(join_path(erased.current(), "salesman_versions")).where("kind = 'upsert'").collect()
    assert sorted((r.key, r.name or "") for r in versions) == [("01", "Ann"), ("1", ""), ("1", "Anya"), ("2", "Ann")]
