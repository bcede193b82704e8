"""The stream keeps no copy of a whole micro-batch or log batch in memory."""

from ledgerline.streaming.pipeline import SalesStreamJob
from topics_fixture import Topics


def test_neither_raw_records_nor_the_log_are_cached(spark, scratch, monkeypatch):
    t = Topics()
    t.salesman(0, "1", 1, "Ann").product(0, "10", 10, "Pen").sale(10, 1, 10, "9.5").sale(20, 1, 10, "8")
    kind, cached = type(spark.range(1)), []
    persist = kind.persist
    monkeypatch.setattr(kind, "persist", lambda df, *a: cached.append(set(df.columns)) or persist(df, *a))
    job = SalesStreamJob.fresh(spark, t.write(scratch)).run_available()
    assert [r.sales_count for r in job.summaries().collect()] == [2]
    assert cached and not any("table" in c or "change" in c for c in cached)
