"""Records that jobs append to the topics of an input folder.

Loads, published requests and repaired records each write to a partition of their
own. Their offsets follow each other in a stated order, without one task seeing all
records. What was appended is read with the topic by every later job on the folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.reports import with_position
from ..sources.topics import TOPIC_SCHEMA
from .storage import exists, join_path

#: The partitions of appended records, and their first offset: at equal times, a topic's other records come first.
PUBLISHED, LOADED, REPAIRED = 2**31 - 1, 2**31 - 2, 2**31 - 3
FIRST_OFFSET = 2**62
APPENDED_SCHEMA = TOPIC_SCHEMA + ", origin string"
TABLE = "appended"


def appended(spark: SparkSession, root: str | None) -> DataFrame | None:
    """All records appended under ``root`` so far; None if there are none."""
    path = join_path(root, TABLE) if root else None
    return spark.read.schema(APPENDED_SCHEMA).parquet(path) if path and exists(spark, path) else None


def append_records(records: DataFrame, root: str, partition: int, order: list[Column]) -> DataFrame:
    """Append ``records`` (topic, key, value, timestamp, origin) in ``order`` and read all records of the partition.

    ``origin`` tells where a record comes from; one whose origin the topic holds
    already is not appended again, so a load can be repeated. Offsets go on from
    the last one of the topic's partition.
    """
    spark = records.sparkSession
    held = appended(spark, root)
    before = spark.createDataFrame([], "topic string, next bigint")
    if held is not None:
        held = held.where(F.col("partition") == partition)
        records = records.join(held.select("topic", "origin"), ["topic", "origin"], "left_anti")
        before = held.groupBy("topic").agg((F.max("offset") + 1).alias("next"))
    placed = with_position(records, [F.col("topic"), *order])
    # One row for each of the three topics.
    begins = placed.groupBy("topic").agg(F.min("position").alias("first")).join(before, "topic", "left")
    rows = placed.join(F.broadcast(begins), "topic")
    offset = F.coalesce("next", F.lit(FIRST_OFFSET)) + F.col("position") - F.col("first")
    rows.select("key", "value", "topic", F.lit(partition).alias("partition"), offset.alias("offset"),
                F.col("timestamp").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"), "origin",
                ).write.mode("append").parquet(join_path(root, TABLE))
    return appended(spark, root).where(F.col("partition") == partition)
