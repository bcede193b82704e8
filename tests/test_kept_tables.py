"""Tables kept between jobs: published once, replaced together, read by reports."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.quality import offset_ranges, resent_sales
from ledgerline.operators.running import KEY_RANGE, stretch_of
from ledgerline.plans import queries
from ledgerline.operators import summary
from ledgerline.plans.outputs import SERVED
from ledgerline.plans.storage import BUCKETS, TableVersions, append_new, keep_revised, write_buckets
from topics_fixture import Topics, at


@pytest.fixture()
def tables(spark, scratch):
    spark.conf.set("spark.ledgerline.tables", os.path.join(scratch, "tables"))
    yield os.path.join(scratch, "tables")
    spark.conf.unset("spark.ledgerline.tables")


def _topics(scratch):
    t = Topics()
    t.salesman(1, "1", 1, "Ann").product(1, "7", 7, "Pen")
    t.sale(0, 1, 7, "2.00").sale(2, 1, 7, "5.00").sale(3, 1, 7, "4.00").sale(4, 2, 7, "1.00")
    t.sale(5, 0, 0, 0, raw='{"salesmanId": 1, "productId": 7, "price": 9}')
    t.sale(6, 0, 0, 0, raw='{"salesmanId": 1, "salesman_id": 1, "product_id": 7, "price": "x"}')
    t.salesman(7, None, 3, "Cy").salesman(7, "4", raw='{"Id": 4, "name": "Di"}').salesman(7, None, delete=True)
    return t.write(scratch)


def _requests(folder):
    bodies = [("/sales/salesman", {"id": 2, "name": "Bob"}), ("/sales/sale", {"salesmanId": 2, "productId": 7, "price": 3})]
    pq.write_table(pa.table({
        "request_id": pa.array([1, 2, 2]), "received_at": pa.array([at(10), at(11), at(11)], pa.timestamp("us", tz="UTC")),
        "method": ["POST"] * 3, "path": [bodies[i][0] for i in (0, 1, 1)],
        "body": [json.dumps(bodies[i][1]) for i in (0, 1, 1)],
    }), os.path.join(folder, "api_requests.parquet"))


def test_appending_the_same_rows_again_adds_nothing(spark, scratch):
    path = os.path.join(scratch, "log")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    append_new(rows, path, ["id"])
    more = spark.createDataFrame([(2, "b"), (3, "c")], "id long, v string")
    assert sorted(append_new(more, path, ["id"]).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_a_version_that_was_not_finished_is_never_current(spark, scratch):
    versions = TableVersions(spark, scratch)
    assert versions.current() is None
    first = versions.next()
    spark.range(1).write.parquet(first + "/t")
    assert versions.current() is None
    versions.publish(first)
    spark.range(2).write.parquet(versions.next() + "/t")
    assert versions.current() == first and versions.next() != first


def test_reports_read_the_kept_tables_and_no_topic(spark, scratch, tables):
    base = _topics(scratch)
    before = queries.report_summaries(spark, base).collect()
    queries.backfill_from_history(spark, base)
    report = queries.report_summaries(spark, base)
    assert report.collect() == before and len(before) == 1
    assert all(tables in f for f in report.inputFiles() + queries.report_boards(spark, base).inputFiles())


def test_requests_join_the_topics_once(spark, scratch, tables):
    base = _topics(scratch)
    _requests(base)
    for _ in range(2):
        rows = {r.id: (r.name, r.sales_count) for r in queries.requests_to_reports(spark, base).collect()}
        assert rows == {1: ("Ann", 2), 2: ("Bob", 1)}


def test_early_sales_are_added_once(spark, scratch, tables):
    base = _topics(scratch)
    for _ in range(2):
        found = queries.recover_early_sales(spark, base).collect()
        assert [(r.offset, r.salesman_name, r.product_name) for r in found] == [(0, "Ann", "Pen")]
        assert queries.report_summaries(spark, base).first().sales_count == 3


def test_quarantined_records_are_repaired(spark, scratch, tables):
    base = _topics(scratch)
    for _ in range(2):
        got = sorted((r.topic, r.offset, r.key, r.salesman_id, r.id, r.name)
                     for r in queries.reprocess_quarantine(spark, base).collect())
        assert got == [("sales", 4, None, 1, None, None), ("salesmen", 1, "3", None, 3, "Cy"), ("salesmen", 2, "4", None, 4, "Di")]


def test_repaired_and_loaded_records_are_read_with_their_topics(spark, scratch, tables):
    base = _topics(scratch)
    lines = ["# made-up load", '2|{"id": 2, "name": "Bob"}', "3|no json"], ['{"salesman_id": 2, "product_id": 7, "price": 8}'] * 2
    rows = [(f"console/{topic}/2026-02-0{i}/load.txt", n, line) for i, (topic, part) in enumerate(
        zip(("salesmen", "sales"), lines), 1) for n, line in enumerate(part, 1)]
    pq.write_table(pa.table(dict(zip(("path", "line_no", "line"), map(list, zip(*rows))))),
                   os.path.join(base, "console_lines.parquet"))
    before = queries.scan_sales(spark, base).count()
    for _ in range(2):
        assert queries.load_console_files(spark, base).where("loaded").count() == 3
        queries.reprocess_quarantine(spark, base)
        # Two loaded sales and a repaired one.
        assert queries.scan_sales(spark, base).count() == before + 3
        assert {r.name for r in queries.latest_by_key(spark, base).collect()} == {"Ann", "Bob", "Cy", "Di"}
    loaded = queries.scan_sales(spark, base).where("price = 8").orderBy("offset").collect()
    assert loaded[1].offset == loaded[0].offset + 1


def test_each_folder_has_reports_of_its_own(spark, scratch, tables):
    first, second = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    os.makedirs(first)
    os.makedirs(second)
    _topics(first)
    Topics().salesman(1, "5", 5, "Eve").product(1, "7", 7, "Pen").sale(2, 5, 7, "3.00").write(second)
    for base in (first, second):
        queries.backfill_from_history(spark, base)
    assert [r.name for r in queries.report_summaries(spark, first).collect()] == ["Ann"]
    assert [r.name for r in queries.report_summaries(spark, second).collect()] == ["Eve"]


def test_late_sales_revise_the_changelog(spark, scratch, tables):
    def published(topics):
        topics.write(scratch)
        spark.catalog.refreshByPath(scratch)
        return {r.sale_offset: json.loads(r.value)["sales_count"] for r in queries.sink_summary_changelog(spark, scratch).collect()}

    t = Topics().salesman(1, "1", 1, "Ann").product(1, "7", 7, "Pen").sale(5, 1, 7, "2.00").sale(9, 1, 7, "2.00")
    assert published(t) == {0: 1, 1: 2}
    assert published(t.sale(7, 1, 7, "1.00")) == {0: 1, 1: 3, 2: 2}


def test_only_changes_are_appended(spark, scratch):
    def keep(rows):
        return sorted(map(tuple, keep_revised(spark.createDataFrame(rows, "k long, v string"), path, ["k"]).collect()))

    path = os.path.join(scratch, "log")
    for rows in ([(1, "a"), (2, "b"), (3, None)], [(1, "a"), (2, "c"), (4, "d")], [(1, "a"), (2, "c"), (4, "d")], [(3, "e")]):
        assert keep(rows) == rows
    assert spark.read.parquet(path).groupBy("revision").count().orderBy("revision").collect() == [(0, 3), (1, 3), (2, 4)]


def test_an_update_leaves_other_buckets_as_they_were(spark, scratch):
    tables = TableVersions(spark, scratch)
    start = tables.next()
    table = spark.range(500).selectExpr("id", "CAST('n' AS string) AS name", "1L AS sales_count",
                                        "CAST(1 AS decimal(28,2)) AS total_amount_sales", "CAST(1 AS decimal(18,2)) AS avg_amount_sales")
    write_buckets(table, os.path.join(start, "summaries"), "id")
    tables.publish(start)
    schema = SERVED["summaries"][1]
    before = set(tables.read("summaries", schema).inputFiles())
    batch = spark.createDataFrame([(0, 0, at(1), 7, 1, "new", None, 3)], "partition int, offset long, timestamp timestamp, "
                                  "salesman_id long, product_id long, salesman_name string, product_name string, price int")
    after = tables.update("summaries", "id", batch.selectExpr("salesman_id AS id"),
                          lambda held: summary.merge_summaries(held, batch), schema)
    assert after.count() == 500 and after.where("id = 7").first().sales_count == 2
    assert len(before - set(after.inputFiles())) == 1 and len(before) == BUCKETS
    # A lookup reads one bucket.
    assert len(tables.read("summaries", schema, 7).inputFiles()) == 1


def test_tables_made_one_by_one_are_read_by_reports(spark, scratch, tables):
    base = _topics(scratch)
    for table, report in ((queries.materialize_leaders, queries.report_leaders), (queries.materialize_summaries, queries.report_summaries),
                          (queries.materialize_boards, queries.report_boards)):
        table(spark, base)
        assert report(spark, base).count() > 0
    assert all(tables in f for f in queries.report_summaries(spark, base).inputFiles())


def test_ranges_join_across_blocks(spark):
    rows = spark.createDataFrame([("t", 0, o) for o in (1, 2, 3, 4, 5, 5, 9, 10)], "topic string, partition int, offset long")
    for block in (2, 3, 100):
        got = sorted(tuple(r) for r in offset_ranges(rows, block).collect())
        assert got == [("t", 0, 1, 5, None, 1), ("t", 0, 9, 10, 3, 0)]


def test_runs_of_resent_sales_join_across_ranges(spark):
    seconds = [0, 3, 6, 6, 10, 12]
    rows = spark.createDataFrame([(0, i, at(s / 60), 1, 1, None, "x") for i, s in enumerate(seconds)],
                                 "partition int, offset long, timestamp timestamp, salesman_id long, product_id long, "
                                 "price decimal(18,2), value string")
    for seconds_each in (2, 1000):
        ranged = rows.withColumn(KEY_RANGE, stretch_of(F.col("timestamp"), seconds_each))
        got = sorted((r.offset, r.first_offset) for r in resent_sales(ranged, 3).collect())
        assert got == [(1, 0), (2, 0), (3, 0), (5, 4)]
