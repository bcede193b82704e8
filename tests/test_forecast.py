"""Forecast sales: exact where sales are steady, and better than a plain average on the given sales."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from ledgerline.operators.forecast import forecast
from ledgerline.plans import queries

AS_OF = dt.date(2026, 6, 3)


def test_steady_sales_go_on(spark):
    days = [(p, AS_OF - dt.timedelta(days=d), n) for p, n in ((1, 2), (2, 5)) for d in range(1, 90)]
    rows = forecast(spark.createDataFrame(days, "product_id long, day date, sales long"), AS_OF).collect()
    assert {r.day for r in rows} == {AS_OF + dt.timedelta(days=d) for d in range(28)} and len(rows) == 56
    assert all(r.expected_sales == pytest.approx({1: 2, 2: 5}[r.product_id]) for r in rows)


def test_few_or_no_sales(spark):
    schema = "product_id long, day date, sales long"
    assert forecast(spark.createDataFrame([], schema), AS_OF).count() == 0
    old = forecast(spark.createDataFrame([(1, AS_OF - dt.timedelta(days=900), 3)], schema), AS_OF).collect()
    assert len(old) == 28 and all(r.expected_sales == 0 for r in old)


def test_closer_than_a_plain_average(spark):
    base = data_dir("sf0.01")
    expected = {(r.product_id, r.day): r.expected_sales for r in queries.forecast_product_sales(spark, base).collect()}
    sold = queries.enrich_as_of(spark, base).groupBy("product_id", F.to_date("timestamp").alias("day")).count().collect()
    actual = {(r.product_id, r.day): r["count"] for r in sold}
    plain: dict[int, float] = {}
    for (p, day), n in actual.items():
        if 1 <= (AS_OF - day).days <= 28:
            plain[p] = plain.get(p, 0) + n / 28
    assert {p for p, _ in expected} == {p for p, day in actual if day < AS_OF}
    error = sum((e - actual.get(k, 0)) ** 2 for k, e in expected.items())
    assert error < sum((plain.get(k[0], 0) - actual.get(k, 0)) ** 2 for k in expected)
