"""A backfill decodes sale records once, for its log and for its rejected records."""

from ledgerline.plans.flow import SalesData
from ledgerline.plans.outputs import FlowOutputs
from topics_fixture import Topics


def test_log_and_rejects_come_from_one_decoded_table(spark, scratch):
    t = Topics()
    t.salesman(0, "1", 1, "Ann").product(0, "10", 10, "Pen").sale(10, 1, 10, "9.5")
    t.sale(20, 1, 10, "8", raw="no json").sale(30, 1, 10, "8", null_value=True)  # made up to be rejected
    out = FlowOutputs.fresh(spark, "backfill-test")
    served = out.backfill(SalesData(spark, t.write(scratch)))
    decoded = {r.offset: r.value for r in spark.read.parquet(out.path("decoded")).collect()}
    assert decoded == {0: None, 1: "no json", 2: None}
    assert sorted((r.topic, r.offset, r.reason, r.value) for r in served.rejected.collect()) == [
        ("sales", 1, "bad_json", "no json"), ("sales", 2, "null_value", None)]
    assert [r.sales_count for r in served.summaries.collect()] == [1]
