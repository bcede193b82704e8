"""The physical plans have the shape the design relies on."""

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from compare import data_dir
from ledgerline.operators import boards
from ledgerline.plans import queries

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_board_trims_before_the_shuffle(spark):
    plan = plan_of(queries.product_board(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_core_batch_plans_run_no_python(spark):
    base = data_dir("sf0.001")
    for name in ["scan_sales", "enrich_as_of", "salesman_summary", "product_board", "product_leader",
                 "unmatched_sales", "rejected_records", "report_summaries"]:
        plan = plan_of(getattr(queries, name)(spark, base))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_decode_filter_stays_above_the_record_aggregate(spark):
    plan = plan_of(queries.scan_sales(spark, data_dir("sf0.001")))
    # The filter on usable records sits on the de-duplicated rows, not on the parser's input.
    filter_line = next(line for line in plan.splitlines() if "Filter" in line)
    assert "from_json" not in filter_line


def test_running_board_has_no_per_product_window(spark):
    from ledgerline.plans.flow import SalesData

    sales = SalesData(spark, data_dir("sf0.001")).enriched(as_of=True).withColumn("key_range", F.col("partition"))
    plan = plan_of(boards.running_board(sales))
    specs = [part.split(")", 1)[0] for line in plan.splitlines() if "Window [" in line
             for part in line.split("windowspecdefinition(")[1:]]
    by_product = [spec for spec in specs if spec.startswith("product_id")]
    assert by_product
    # Every window keyed by product names the range: rows are windowed per (product, range), and the
    # only window per product runs over the rows per range in their order. (Dimension time lines are
    # windowed by record key, which holds a handful of versions.)
    assert all("key_range" in spec for spec in by_product), by_product
