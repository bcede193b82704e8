"""Payloads count only as one JSON object; numbers and field names keep what was written. All texts are made up."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.decimals import ceil_average_at
from ledgerline.functions.json_fields import (
    cent_amount,
    decimal_value,
    parse_object,
    plain_cent_amount,
    plain_whole_number,
    snake_case_keys,
    whole_number,
    written_scale,
)
from ledgerline.operators import ingest

SALE = '{"salesman_id":1,"product_id":2,"price":3}'


def _one(spark, column, value):
    return spark.createDataFrame([(value,)], "v string").select(column.alias("r")).first()["r"]


@pytest.mark.parametrize("text, ok", [
    (SALE, True), (f" {SALE} \n", True), ("{}", True), (SALE + ' {"x":2}', False), (SALE + "}", False),
    (SALE.replace('"', "'"), False), ('{"salesman_id":NaN}', False), (f"[{SALE}]", False), ("12", False),
    ('"text"', False), ("", False), ("null", False), (SALE[:-1], False), (None, False), (SALE + ",", False),
])
def test_only_one_object_is_accepted(spark, text, ok):
    assert _one(spark, parse_object(F.col("v"), ["price"]).isNotNull(), text) is ok


def test_digits_far_behind_the_point_are_checked(spark):
    price = cent_amount(parse_object(F.col("v"), ["price"])["price"])
    assert _one(spark, price, '{"price":1.0000000000000000001}') is None
    assert str(_one(spark, price, '{"price":1.5000}')) == "1.50"


def test_written_scale_is_that_of_the_top_level_field(spark):
    scale = written_scale(F.col("v"), "price")
    assert _one(spark, scale, '{"m":{"price":1.00},"price":5}') == 0
    assert _one(spark, scale, '{"m":{"a":{"price":1.00}},"price":5.250}') == 3
    assert _one(spark, scale, '{"price":1.50e1}') == 1
    assert _one(spark, scale, '{"price":5E3}') == 0


@pytest.mark.parametrize("scale, expected", [
    (0, "1"), (1, "0.1"), (2, "0.01"), (4, "0.0050"), (7, "0.0049996"), (25, "0.0049995000499950004999501"),
])
def test_average_at_any_written_scale(spark, scale, expected):
    row = spark.range(1).select(ceil_average_at(
        F.lit("50.00").cast("decimal(18,2)"), F.lit(10_001), F.lit(scale)).alias("a")).first()
    assert row.a == expected


def test_renamed_fields_keep_their_values(spark):
    text = '{"bigPrice": 9007199254740993.01, "aB": {"cD": ["eF: x", "gH\\":"]}, "k": 1.50}'
    assert _one(spark, snake_case_keys(F.col("v")), text) == (
        '{"big_price": 9007199254740993.01, "a_b": {"c_d": ["eF: x", "gH\\":"]}, "k": 1.50}')
    assert json.loads(text)["bigPrice"]


def test_a_huge_price_does_not_stop_publishing(spark):
    body = '{"salesmanId":1,"productId":2,"price":12345678901234567.5}'
    rows = spark.createDataFrame([(1, "2026-03-01", "/sales/sale", body)], "request_id long, received_at string, path string, body string")
    row = ingest.published_sales(rows).first()
    assert row.price is None
    assert row.value == '{"salesman_id":1,"product_id":2,"price":12345678901234567.5}'


def test_a_price_is_published_with_all_its_digits(spark):
    bodies = ['{"price":10.005}', '{"price":"7.10"}', '{"price":true}', '{"price":null}']
    rows = spark.createDataFrame([(i, "2026-03-01", "/sales/sale", b) for i, b in enumerate(bodies)],
                                 "request_id long, received_at string, path string, body string")
    got = {r.request_id: (r.price and str(r.price), json.loads(r.value)) for r in ingest.published_sales(rows).collect()}
    assert got == {0: (None, {"price": 10.005}), 1: ("7.10", {"price": 7.1}), 2: (None, {}), 3: (None, {})}


def test_a_line_loses_one_carriage_return(spark):
    rows = spark.createDataFrame([("console/sales/a.txt", 1, "k|v\r\r")], "path string, line_no long, line string")
    assert ingest.keyed_lines(rows).first()["value"] == "v\r"


def test_exponents_do_not_hide_digits(spark):
    values = ["1e-30", '"1e-30"', "1.5e1", "1e2", "-2.5E-1", "0e-30", "1e-18", "12345678901234567.89", "true"]
    rows = spark.createDataFrame([(i, '{"n": %s}' % v) for i, v in enumerate(values)], "i int, value string")
    parsed = rows.select("i", parse_object(F.col("value"), ["n"]).alias("o"))
    found = {r.i: r.d for r in parsed.select("i", decimal_value(F.col("o")["n"]).alias("d")).collect()}
    expected = [None, None, 15, 100, "-0.25", 0, "1e-18", "12345678901234567.89", None]
    assert found == {i: None if e is None else Decimal(e) for i, e in enumerate(expected)}


def test_the_written_scale_is_that_of_the_top_level(spark):
    deep = '{"a":' * 9 + '{"price": 1.2345}' + "}" * 9
    values = {'{"note":"a{b","price":1.00}': 2, '{"x":%s,"price": 7.5}' % deep: 1, '{"price":"3.250","x":{"price":1}}': 3,
              '{"x":[{"price":1.234}],"price":8}': 0, '{"note":"\\"price\\": 1.234 {","price":1.5e1}': 0, '{"price":12.50}': 2}
    rows = spark.createDataFrame([(v,) for v in values], "value string")
    found = {r.value: r.s for r in rows.select("value", written_scale(F.col("value"), "price").alias("s")).collect()}
    assert found == values


def test_plain_numbers_are_read_without_the_slow_checks(spark):
    plain = ["12", "-7", "0", "12.50", "12.0"]
    other = ['"12"', "1e2", "true", "null", "0.001", "1.0000000000000000001", "99999999999999999.5", '{"n,1)":1.5}']
    rows = spark.createDataFrame([(v, '{"n": %s}' % v) for v in plain + other], "v string, value string")
    n = F.col("o")["n"]
    found = rows.select("v", parse_object(F.col("value"), ["n"]).alias("o")).select(
        "v", plain_whole_number(n).alias("id"), whole_number(n).alias("exact_id"),
        plain_cent_amount(n).alias("price"), cent_amount(n).alias("exact_price")).collect()
    assert {r.v for r in found if r.id is not None} == {"12", "-7", "0"}
    assert {r.v for r in found if r.price is not None} == set(plain)
    assert all(r.id in (None, r.exact_id) and r.price in (None, r.exact_price) for r in found)
