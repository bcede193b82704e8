"""The streaming job ends with the same tables as the batch job, for any split and across a restart."""

import os
import shutil
import time

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from ledgerline.operators.changelog import version_timeline
from ledgerline.plans import queries
from ledgerline.plans.flow import SalesData
from ledgerline.plans.outputs import LEADER_VALUE_SCHEMA
from ledgerline.streaming import batches
from ledgerline.streaming.pipeline import SalesStreamJob
from topics_fixture import Topics


def _split_sales(src: str, dst: str, parts: int) -> list[str]:
    """Copy the topics, writing the sales topic as several files of consecutive offsets per partition."""
    for name in ["salesman_topic", "product_topic"]:
        shutil.copyfile(os.path.join(src, f"{name}.parquet"), os.path.join(dst, f"{name}.parquet"))
    sales = pq.read_table(os.path.join(src, "sale_topic.parquet"))
    top = pc.max(sales["offset"]).as_py() + 1
    files = []
    for k in range(parts):
        lo, hi = top * k // parts, top * (k + 1) // parts
        chunk = sales.filter(pc.and_(pc.greater_equal(sales["offset"], lo), pc.less(sales["offset"], hi)))
        path = os.path.join(dst, "staged", f"part-{k:03d}.parquet")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        pq.write_table(chunk, path)
        files.append(path)
    os.makedirs(os.path.join(dst, "sale_topic.parquet"))
    return files


def _release(files, dst):
    for f in files:
        shutil.move(f, os.path.join(dst, "sale_topic.parquet", os.path.basename(f)))


def _same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_stream_equals_batch_across_splits_and_restart(spark, scratch):
    src = data_dir("sf0.001")
    files = _split_sales(src, scratch, 4)
    state = os.path.join(scratch, "state")
    _release(files[:2], scratch)
    first = SalesStreamJob(spark, scratch, state, max_files_per_trigger=1).run_available()
    first.stop()
    _release(files[2:], scratch)
    # A new job object on the same folder resumes from the checkpoints.
    job = SalesStreamJob(spark, scratch, state, max_files_per_trigger=1).run_available()

    assert _same(job.enriched_log(), queries.enrich_as_of(spark, src))
    assert _same(job.summaries(), queries.report_summaries(spark, src))
    assert _same(job.boards(), queries.report_boards(spark, src))
    assert _same(job.rejected(), queries.rejected_records(spark, src))
    published = {r.batch_id for r in job.summary_updates().select("batch_id").distinct().collect()}
    assert len(published) >= 2


def test_replayed_batch_writes_nothing(spark, scratch):
    src = data_dir("sf0.001")
    files = _split_sales(src, scratch, 2)
    _release(files, scratch)
    state = os.path.join(scratch, "state")
    job = SalesStreamJob(spark, scratch, state).run_available()
    before = job.enriched_log().count()
    # Pretend the last enrich batch was never committed to the checkpoint: it runs again.
    commits = os.path.join(state, "checkpoints", "enrich", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    SalesStreamJob(spark, scratch, state).start_enrich().awaitTermination()
    assert job.enriched_log().count() == before


def test_copies_in_a_later_batch_count_once(spark, scratch):
    src = data_dir("sf0.001")
    files = _split_sales(src, scratch, 3)
    # Redeliver the first file's first hundred records inside the last file.
    first = pq.read_table(files[0]).slice(0, 100)
    last = pq.read_table(files[2])
    pq.write_table(pa.concat_tables([last, first.cast(last.schema)]), files[2])
    _release(files, scratch)
    job = SalesStreamJob(spark, scratch, os.path.join(scratch, "state"), max_files_per_trigger=1).run_available()
    assert _same(job.summaries(), queries.report_summaries(spark, src))
    assert _same(job.boards(), queries.report_boards(spark, src))


def test_files_out_of_offset_order_and_old_files_are_read(spark, scratch, monkeypatch):
    monkeypatch.setattr(batches, "SNAPSHOT_EVERY", 2)
    src = data_dir("sf0.001")
    files = _split_sales(src, scratch, 3)
    state = os.path.join(scratch, "state")
    for f in reversed(files):  # the highest offsets come first, in a file written long ago
        moved = os.path.join(scratch, "sale_topic.parquet", os.path.basename(f))
        shutil.move(f, moved)
        old = time.time() - 86_400 * 30 * (files.index(f) + 1)
        os.utime(moved, (old, old))
        SalesStreamJob(spark, scratch, state).run_available(summary=False, leaders=False)
    job = SalesStreamJob(spark, scratch, state)
    assert _same(job.enriched_log(), queries.enrich_as_of(spark, src))
    # Earlier sales that came later have taken their prices, across a snapshot of the boards.
    assert os.path.exists(os.path.join(state, "boards", "0000000001", "updates_all", "_SUCCESS"))
    assert _same(job.boards(), queries.report_boards(spark, src))


def _scattered(src: str, dst: str, parts: int, seed: int) -> list[list[str]]:
    """The records of all three topics dealt at random over ``parts`` deliveries of one file a topic."""
    rng = np.random.default_rng(seed)
    deliveries = [[] for _ in range(parts)]
    for name in ["sale_topic", "salesman_topic", "product_topic"]:
        rows = pq.read_table(os.path.join(src, f"{name}.parquet"))
        part = rng.integers(parts, size=len(rows))
        os.makedirs(os.path.join(dst, f"{name}.parquet"))
        for k in range(parts):
            path = os.path.join(dst, f"{name}-{k}.parquet")
            pq.write_table(rows.filter(pa.array(part == k)), path)
            deliveries[k].append(path)
    return deliveries


def _deliver(files: list[str]) -> None:
    for f in files:
        name, k = os.path.basename(f)[:-len(".parquet")].rsplit("-", 1)
        shutil.move(f, os.path.join(os.path.dirname(f), f"{name}.parquet", f"part-{k}.parquet"))


def _expected_versions(spark, base):
    data = SalesData(spark, base)
    sides = [version_timeline(d).where("kind = 'upsert'").select(
        F.lit(topic).alias("topic"), "partition", "offset", "key", "id", "name", "valid_from", "valid_to")
        for topic, d in (("salesmen", data.decoded_salesmen), ("products", data.decoded_products))]
    return sides[0].union(sides[1])


def _leader_rows(spark, base):
    log = queries.sink_leader_changelog(spark, base)
    return log.select("sale_partition", "sale_offset", "key", F.from_json("value", LEADER_VALUE_SCHEMA).alias("v")).select(
        "sale_partition", "sale_offset", "key", "v.description", "v.price")


def test_records_of_all_topics_may_come_in_any_order(spark, scratch):
    src, state = data_dir("sf0.001"), os.path.join(scratch, "state")
    for files in _scattered(src, scratch, 3, seed=4):
        _deliver(files)
        job = SalesStreamJob(spark, scratch, state).run_available()
    assert _same(job.versions(), _expected_versions(spark, src))
    assert _same(job.enriched_log(), queries.enrich_as_of(spark, src))
    assert _same(job.summaries(), queries.report_summaries(spark, src))
    assert _same(job.boards(), queries.report_boards(spark, src))
    assert _same(job.leader_changelog(), _leader_rows(spark, src))
    leaders = queries.materialize_leaders(spark, src)
    assert _same(job.leaders(), leaders)


def test_compaction_changes_no_result(spark, scratch):
    src, state = data_dir("sf0.001"), os.path.join(scratch, "state")
    *early, late = _scattered(src, scratch, 3, seed=9)
    for files in early:
        _deliver(files)
        job = SalesStreamJob(spark, scratch, state).run_available()
    tables = ("enriched_log", "versions", "summaries", "boards", "rejected", "leaders", "leader_changelog", "changelogs")
    before = {t: sorted(map(str, getattr(job, t)().collect())) for t in tables}
    files = len(job.enriched_log().inputFiles())
    for _ in range(2):
        job.compact()
        assert {t: sorted(map(str, getattr(job, t)().collect())) for t in tables} == before
    assert len(job.enriched_log().inputFiles()) < files
    # Later batches go on from what was compacted.
    _deliver(late)
    job = SalesStreamJob(spark, scratch, state).run_available()
    assert _same(job.enriched_log(), queries.enrich_as_of(spark, src))
    assert _same(job.summaries(), queries.report_summaries(spark, src))
    assert _same(job.boards(), queries.report_boards(spark, src))
    assert _same(job.leader_changelog(), _leader_rows(spark, src))


@pytest.mark.parametrize("lost", ["log", "seen", "rejected", "versions", "rename"])
def test_a_crash_between_two_writes_leaves_nothing_half_done(spark, scratch, monkeypatch, lost):
    first, second = os.path.join(scratch, "first"), os.path.join(scratch, "second")
    os.makedirs(first)
    os.makedirs(second)
    # Made-up sales: Ann is renamed, Bob comes late, and product 7 is known from the start.
    early = Topics().salesman(1, "1", 1, "Ann").product(1, "7", 7, "Pen").sale(2, 1, 7, "5.00").sale(3, 2, 7, "4.00")
    early.write(first)
    whole = early.sale(9, 1, 7, "6.00").salesman(2.5, "2", 2, "Bob").salesman(1.5, "1", 1, "Anne")
    whole.write(second)
    topics_dir, state = os.path.join(scratch, "topics"), os.path.join(scratch, "state")

    def deliver(folder, part):
        for name in ["sale_topic", "salesman_topic", "product_topic"]:
            os.makedirs(os.path.join(topics_dir, f"{name}.parquet"), exist_ok=True)
            shutil.copyfile(os.path.join(folder, f"{name}.parquet"), os.path.join(topics_dir, f"{name}.parquet", part))

    deliver(first, "1.parquet")
    SalesStreamJob(spark, topics_dir, state).run_available(leaders=False)
    deliver(second, "2.parquet")  # holds the first records again
    publish = batches.Batches.publish

    def crash(self, number, tables):
        written = {}
        for name, rows in tables.items():
            if name == lost:
                break
            written[name] = rows
        staging = os.path.join(self.folder, "_staging", "crashed")
        for name, rows in written.items():
            rows.write.parquet(os.path.join(staging, name))
        raise OSError("crashed for the test")

    monkeypatch.setattr(batches.Batches, "publish", crash)
    with pytest.raises(Exception, match="crashed for the test"):
        SalesStreamJob(spark, topics_dir, state).run_available(leaders=False)
    monkeypatch.setattr(batches.Batches, "publish", publish)
    job = SalesStreamJob(spark, topics_dir, state).run_available(leaders=False)
    assert _same(job.enriched_log(), queries.enrich_as_of(spark, second))
    assert sorted((r.name, r.sales_count) for r in job.summaries().collect()) == [("Anne", 2), ("Bob", 1)]
    assert _same(job.boards(), queries.report_boards(spark, second))


def test_continuous_start_stop_and_restart(spark, scratch):
    src = data_dir("sf0.001")
    files = _split_sales(src, scratch, 2)
    state = os.path.join(scratch, "state")
    for f in files:
        _release([f], scratch)
        job = SalesStreamJob(spark, scratch, state)
        for query in job.start_continuous():
            query.processAllAvailable()
        job.stop()
    job = SalesStreamJob(spark, scratch, state).run_available()
    assert _same(job.summaries(), queries.report_summaries(spark, src))
    assert _same(job.boards(), queries.report_boards(spark, src))
