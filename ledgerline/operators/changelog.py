"""Changelog operators: turn a keyed stream of versions into tables.

A dimension topic is a changelog: every record is a new version of its key, a
null value deletes the key and a later record re-creates it. Two views are built
from it:

* ``latest_by_key`` -- the table as it stands after the whole log (upsert by key,
  delete on null), ordered by (offset, partition) within a key;
* ``version_timeline`` -- every version with the time span in which it was in
  force, ordered by (timestamp, offset, partition), for point-in-time lookups.

Invalid records change nothing and records without a key are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.topics import last_in_order
from .decode import DELETE, UPSERT

# Kind of the span before a key's first record.
BEFORE = "before"


def live_versions(decoded: DataFrame) -> DataFrame:
    """Decoded dimension records that take part in the table: upserts and deletes with a key."""
    return decoded.where(F.col("key").isNotNull() & F.col("kind").isin(UPSERT, DELETE))


def latest_by_key(decoded: DataFrame) -> DataFrame:
    """The live table: each key's last record in (offset, partition) order, kept if it is an upsert.

    One aggregate of the latest record; partial aggregation keeps one candidate per key
    per input partition before the shuffle. Keys compare as exact text.
    """
    last = (
        live_versions(decoded)
        .groupBy("key")
        .agg(
            last_in_order(
                F.struct("kind", "id", "name", "offset"),
                F.struct("offset", "partition"),
            ).alias("v")
        )
    )
    return last.where(F.col("v.kind") == UPSERT).select(
        "key", F.col("v.id").alias("id"), F.col("v.name").alias("name"), F.col("v.offset").alias("offset")
    )


def version_timeline(decoded: DataFrame, keys: Sequence[str] = ("key",)) -> DataFrame:
    """Every upsert and delete of a key with its span [valid_from, valid_to), plus the span before it.

    ``keys`` are the columns that tell keys apart, for records of several topics.
    Versions of a key are ordered by (timestamp, offset, partition); a version ends where the
    next record of the key begins (null when none). At equal timestamps the later
    offset wins, so a version may have an empty span. Each key also gets a leading
    row of kind 'before' covering all time up to its first record, so the rows of a
    key tile the whole time line and any instant falls in exactly one of them.
    ``has_upsert`` tells whether the key ever had an upsert.

    The window is partitioned by dimension key, which holds a handful of versions,
    so it never meets the skew of the sales keys.
    """
    versions = live_versions(decoded).select(*keys, "kind", "id", "name", "partition", "offset", "timestamp")
    by_key = Window.partitionBy(*keys)
    ordered = by_key.orderBy("timestamp", "offset", "partition")
    spans = versions.select(
        *keys,
        "kind",
        "id",
        "name",
        "partition",
        "offset",
        F.col("timestamp").alias("valid_from"),
        F.lead("timestamp").over(ordered).alias("valid_to"),
        F.row_number().over(ordered).alias("_n"),
        F.max(F.col("kind") == UPSERT).over(by_key).alias("has_upsert"),
    )
    before = spans.where(F.col("_n") == 1).select(
        *keys,
        F.lit(BEFORE).alias("kind"),
        F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.col("valid_from").alias("valid_to"),
        "has_upsert",
    )
    return spans.drop("_n").unionByName(before)


def with_first_version(timeline: DataFrame) -> DataFrame:
    """A time line on which a key's earliest upsert also covers all time before its first record.

    Such a span keeps ``valid_from`` null, which tells it from the others.
    """
    version = F.struct("valid_from", "offset", "id", "name")
    earliest = F.min(F.when(F.col("kind") == UPSERT, version)).over(Window.partitionBy("key"))
    rows = timeline.withColumn("_first", earliest)
    early = (F.col("kind") == BEFORE) & F.col("has_upsert")
    return rows.withColumns({
        "id": F.when(early, F.col("_first.id")).otherwise(F.col("id")),
        "name": F.when(early, F.col("_first.name")).otherwise(F.col("name")),
        "kind": F.when(early, F.lit(UPSERT)).otherwise(F.col("kind")),
    }).drop("_first")


def dimension_versions(decoded: DataFrame) -> DataFrame:
    """One row per upsert with the span in which it was in force."""
    return version_timeline(decoded).where(F.col("kind") == UPSERT).select(
        "key", "offset", "id", "name", "valid_from", "valid_to"
    )


def in_force(ts, valid_from, valid_to):
    """Condition: instant ``ts`` lies in the span [valid_from, valid_to); nulls are open ends."""
    return (valid_from.isNull() | (ts >= valid_from)) & (valid_to.isNull() | (ts < valid_to))
