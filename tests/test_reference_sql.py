"""Each core query equals its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from compare import data_dir, diff, duckdb_rows, spark_rows
from ledgerline.plans import queries
from ledgerline.plans.reference_sql import BY_QUERY

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    if not os.path.exists(os.path.join(base, "sale_topic.parquet")):
        pytest.skip(f"no tables for {scale}")
    got = spark_rows(getattr(queries, name)(spark, base))
    want = duckdb_rows(BY_QUERY[name], base)
    assert got == want, diff(got, want)
