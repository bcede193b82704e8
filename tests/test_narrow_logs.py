"""Written tables carry what their readers need, so that no more is shuffled and stored."""

from ledgerline.operators import corrections
from ledgerline.plans.flow import SalesData
from ledgerline.plans.outputs import FlowOutputs
from topics_fixture import Topics


def _sales(folder):
    return Topics().salesman(0, "1", 1, "Ann").product(0, "10", 10, "Pen").sale(1, 1, 10, 5).write(folder)


def test_a_log_of_one_side_leaves_out_the_other(spark, scratch):
    data, sale = SalesData(spark, _sales(scratch)), ["partition", "offset", "timestamp", "price"]
    for side, name in (("salesman", "Ann"), ("product", "Pen")):
        log = FlowOutputs.fresh(spark, "narrow").enriched_log(data, of=side)
        assert sorted(log.columns) == sorted([*sale, f"{side}_id", f"{side}_name"])
        assert [r[f"{side}_name"] for r in log.collect()] == [name]


def test_corrections_carry_the_time_of_their_sale(spark, scratch):
    data = SalesData(spark, _sales(scratch))
    new = data.salesman_timeline, data.product_timeline
    found = corrections.corrections(data.sales, tuple(t.limit(0) for t in new), new).collect()
    assert [(r.change, r.timestamp) for r in found] == [("added", data.sales.first().timestamp)]
