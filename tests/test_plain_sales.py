"""Sales that are written plainly are read from their text, with the same result as by the JSON parser."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.functions.json_fields import plain_object
from ledgerline.operators.decode import SALE_FIELDS, sale_fields

# Sale texts made up for this test: the text, whether it is plain, and its ids, price, written scale and reason code.
SALES = [
    ('{"salesman_id": 7, "product_id": 8, "price": 12.50}', True, (7, 8, "12.50", 2, 0)),
    ('{"price":9000.0,"product_id":8.0,"salesman_id":-7}', True, (-7, 8, "9000.00", 1, 0)),
    ('{"product_id": 8, "salesman_id": 7, "price": 3, "channel": "web shop"}', True, (7, 8, "3.00", 0, 0)),
    ('{"product_id": 8, "salesman_id": 7, "price": 3, "price": "4.5"}', False, (7, 8, "4.50", None, 0)),
    ('{"salesman_id": 7, "salesman_id": 9, "price": 3}', False, (9, None, "3.00", 0, 3)),
    ('{"salesman_id": "7", "product_id": 8, "price": 1.50e1}', False, (7, 8, "15.00", 1, 0)),
    ('{"salesman_id": 7, "product_id": 8, "price": 1.005}', False, (7, 8, None, 3, 4)),
    ('{"salesman_id": 7, "product_id": 8, "price": 01}', False, (None, None, None, None, 2)),
    ('{"salesman_id": 7, "product_id": 8, "price": 1} x', False, (None, None, None, 0, 2)),
    (None, None, (None, None, None, None, 1)),
]


def test_plain_sales_need_no_parser_and_all_others_get_it(spark):
    rows = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(SALES)], "i int, value string")
    plain = plain_object(F.col("value"), SALE_FIELDS[:2], SALE_FIELDS[2:]).isNotNull().alias("plain")
    found = {r.i: r for r in sale_fields(rows).select("*", plain).collect()}
    for i, (text, is_plain, (salesman, product, price, scale, reason)) in enumerate(SALES):
        row = found[i]
        assert row.plain == bool(is_plain), text
        assert (row.salesman_id, row.product_id, row.reason_code) == (salesman, product, reason), text
        assert row.price == (None if price is None else Decimal(price)), text
        assert scale is None or row.price_scale == scale, text
