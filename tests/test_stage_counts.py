"""Stage counts observed by the flow agree with counts of the stages computed on their own."""

import os

from compare import data_dir, duckdb_rows
from ledgerline.plans import queries
from ledgerline.plans.reference_sql import ENRICHED_AS_OF, SCAN_SALES
from topics_fixture import Topics


def test_stage_counts_match_independent_counts(spark):
    base = data_dir("sf0.001")
    got = {r.stage: r.rows for r in queries.stage_counts(spark, base).collect()}
    enriched = sum(duckdb_rows(ENRICHED_AS_OF, base).values())
    assert got["valid_sales"] == sum(duckdb_rows(SCAN_SALES, base).values())
    assert got["enriched_sales"] == enriched == got["summary_updates"] == got["leader_updates"]
    assert got["sale_records"] == queries.skip_malformed(spark, base).count()
    assert got["salesman_records"] == spark.read.parquet(os.path.join(base, "salesman_topic.parquet")).dropDuplicates(
        ["partition", "offset"]).count()
    assert got["valid_sales"] >= got["sales_with_salesman"] >= got["enriched_sales"]


def test_no_sales_give_zero_counts(spark, scratch):
    base = Topics().salesman(1, "1", 1, "Ann").write(scratch)
    got = {r.stage: r.rows for r in queries.stage_counts(spark, base).collect()}
    assert got.pop("salesman_records") == 1 and set(got.values()) == {0} and len(got) == 7
