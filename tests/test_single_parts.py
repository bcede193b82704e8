"""Tables written once are read as they are; only later batches or revisions make readers look for the last row."""

from pyspark.sql import functions as F

from ledgerline.plans.storage import join_path, keep_revised
from ledgerline.streaming.batches import Batches
from test_plans import plan_of


def test_a_single_batch_is_read_without_a_window(spark, scratch):
    store = Batches(spark, join_path(scratch, "store"))
    assert store.current("t", "id long, n int", ["id"]).count() == 0
    store.publish(0, {"t": spark.range(3).withColumn("n", F.lit(1))})
    first = store.current("t", "id long, n int", ["id"])
    assert "Window" not in plan_of(first) and sorted(map(tuple, first.collect())) == [(0, 1), (1, 1), (2, 1)]
    store.publish(1, {"t": spark.range(1).withColumn("n", F.lit(2))})
    assert sorted(map(tuple, store.current("t", "id long, n int", ["id"]).collect())) == [(0, 2), (1, 1), (2, 1)]


def test_a_log_without_revisions_is_read_without_a_window(spark, scratch):
    path = join_path(scratch, "log")
    first = keep_revised(spark.range(3).withColumn("n", F.lit(1)), path, ["id"])
    assert "Window" not in plan_of(first) and first.count() == 3
    again = keep_revised(spark.range(2).withColumn("n", F.lit(2)), path, ["id"])
    assert sorted(map(tuple, again.collect())) == [(0, 2), (1, 2)]
