"""Late salesman and product records correct exactly the sales that they change."""

from pyspark.sql import functions as F

from compare import data_dir
from ledgerline.operators.changelog import version_timeline
from ledgerline.operators.enrich import ENRICHED_COLUMNS, enrich_as_of
from ledgerline.plans import queries
from ledgerline.plans.flow import SalesData
from topics_fixture import Topics

CONTENT = ["salesman_id", "salesman_name", "product_id", "product_name"]


def _by_sale(log):
    return {(r.partition, r.offset): (r.price, *[r[c] for c in CONTENT]) for r in log.collect()}


def test_corrections_turn_the_old_log_into_the_new_one(spark):
    base = data_dir("sf0.01")
    data = SalesData(spark, base)
    outside = (F.col("timestamp") < F.lit(queries.OUTAGE[0]).cast("timestamp")) | (
        F.col("timestamp") >= F.lit(queries.OUTAGE[1]).cast("timestamp"))
    old_sides = [version_timeline(d.where(outside)) for d in (data.decoded_salesmen, data.decoded_products)]
    old = _by_sale(enrich_as_of(data.sales, *old_sides).select(*ENRICHED_COLUMNS))
    new = _by_sale(queries.enrich_as_of(spark, base))
    expected = set()
    for sale in old.keys() | new.keys():
        was, now = old.get(sale), new.get(sale)
        if was != now:
            kind = "added" if was is None else "withdrawn" if now is None else "changed"
            expected.add((*sale, kind, (now or was)[0], *(now or (None,) * 5)[1:], *(was or (None,) * 5)[1:]))
    found = queries.correct_logged_sales(spark, base)
    assert set(map(tuple, found.collect())) == expected and len({e[2] for e in expected}) >= 2


def test_each_kind_of_correction_reaches_the_reports(spark, scratch):
    spark.conf.set("spark.ledgerline.tables", scratch + "/tables")
    try:
        # Ann is renamed, Bob is created and Cy deleted while records are late; 57,600 minutes are 40 days.
        late = 57_700
        t = Topics().salesman(1, "1", 1, "Ann").salesman(1, "3", 3, "Cy").product(1, "7", 7, "Pen")
        t.salesman(late, "1", 1, "Anne").salesman(late, "2", 2, "Bob").salesman(late, "3", delete=True)
        for minutes in (5, late + 5):
            t.sale(minutes, 1, 7, "1.00").sale(minutes, 2, 7, "2.00").sale(minutes, 3, 7, "3.00")
        base = t.write(scratch)
        found = {(r.offset, r.change, r.old_salesman_name, r.salesman_name)
                 for r in queries.correct_logged_sales(spark, base).collect()}
        assert found == {(3, "changed", "Ann", "Anne"), (4, "added", None, "Bob"), (5, "withdrawn", "Cy", None)}
        rows = {r.name: r.sales_count for r in queries.report_summaries(spark, base).collect()}
        assert rows == {"Anne": 2, "Bob": 1, "Cy": 1}
        none = queries.correct_logged_sales(spark, base, queries.OUTAGE[0], queries.OUTAGE[0])
        assert none.count() == 0
    finally:
        spark.conf.unset("spark.ledgerline.tables")
