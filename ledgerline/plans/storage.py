"""Where jobs keep the tables they write.

Output tables, changelogs and streaming checkpoints go under the shared folder
the cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting uses a temporary folder, which all of its tasks share. Each run takes a fresh sub-folder, so a rerun
replaces outputs as a whole instead of mixing old and new files.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for checkpoints, as set on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder all executors share")
        # A local session has one machine, so a folder of its own is shared by all tasks.
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.sparkContext.setCheckpointDir(root)
    return root


def join_path(*parts: str) -> str:
    return "/".join(p.rstrip("/") for p in parts)


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job."""
    return join_path(shared_root(spark), "ledgerline", f"{name}-{uuid.uuid4().hex[:12]}")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as it takes it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def kept_root(spark: SparkSession, base: str) -> str | None:
    """The folder that later jobs on the same input share, under ``spark.ledgerline.tables``; None if that is unset.

    Every input folder has tables of its own, so a report never shows those of another.
    """
    kept = spark.conf.get("spark.ledgerline.tables", None)
    if not kept:
        return None
    fs, folder = file_system(spark, base)
    source = fs.makeQualified(folder).toString()
    return join_path(kept, f"{folder.getName()}-{hashlib.sha256(source.encode()).hexdigest()[:12]}")


def tables_root(spark: SparkSession, name: str, base: str) -> str:
    """Where jobs on ``base`` keep their tables: ``kept_root``, or a new folder for this run."""
    return kept_root(spark, base) or fresh_folder(spark, name)


def append_new(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append the rows whose ``keys`` the table at ``path`` does not hold yet, and read the whole table.

    Running the same input again adds nothing, so a job that failed can simply be repeated.
    """
    spark = rows.sparkSession
    if exists(spark, path):
        held = spark.read.schema(rows.schema).parquet(path).select(*keys)
        rows = rows.join(held, keys, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def keep_revised(rows: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Bring the log at ``path`` in line with ``rows`` by appending only what changed, and read its last revisions.

    A row that is new or has other values is appended with the next revision; one
    that no longer exists is appended as ``gone``. Earlier revisions stay in the log.
    """
    spark = rows.sparkSession
    schema = StructType([*rows.schema, StructField("gone", BooleanType()), StructField("revision", LongType())])

    def last() -> DataFrame:
        log = spark.read.schema(schema).parquet(path)
        if revision == 0:  # nothing has been revised yet
            return log.where(~F.col("gone")).select(*rows.columns)
        latest = F.max("revision").over(Window.partitionBy(*keys))
        return log.withColumn("_latest", latest).where((F.col("revision") == F.col("_latest")) & ~F.col("gone")).select(*rows.columns)

    new, revision = rows.withColumn("gone", F.lit(False)), 0
    if exists(spark, path):
        revision = (spark.read.schema(schema).parquet(path).agg(F.max("revision")).head()[0] or 0) + 1
        held = last()
        gone = held.join(rows, keys, "left_anti").withColumn("gone", F.lit(True))
        was = held.select(*keys, F.struct(*rows.columns).alias("_was"))
        changed = rows.join(was, keys, "left").where(~F.col("_was").eqNullSafe(F.struct(*rows.columns)))
        new = changed.select(*rows.columns, F.lit(False).alias("gone")).unionByName(gone)
    new.withColumn("revision", F.lit(revision).cast("bigint")).write.mode("append").option("compression", "zstd").parquet(path)
    return last()


#: Served tables are laid out in so many buckets by key.
BUCKETS = 32


def bucket_of(key: Column) -> Column:
    return (F.crc32(key.cast("string").cast("binary")) % BUCKETS).cast("int")


def write_buckets(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``df`` in buckets, each sorted by ``key``, and read it back."""
    rows = df.withColumn("bucket", bucket_of(F.col(key))).repartition("bucket").sortWithinPartitions("bucket", key)
    rows.write.partitionBy("bucket").parquet(path)
    schema = StructType([*df.schema, StructField("bucket", IntegerType())])
    return df.sparkSession.read.schema(schema).parquet(path).drop("bucket")


class TableVersions:
    """Tables that are replaced together, and updated in place by key.

    Each version is a folder, which counts once it is complete. It holds whole
    tables, or only the buckets of a table that an update touched; the other buckets
    stay where an earlier version wrote them. Readers of an older version keep their
    files; a version that failed half-way is never read.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.folder = spark, join_path(root, "versions")

    def _numbers(self, complete: bool) -> list[int]:
        fs, folder = file_system(self.spark, self.folder)
        found = fs.listStatus(folder) if fs.exists(folder) else []
        return [int(f.getPath().getName()) for f in found
                if not complete or fs.exists(f.getPath().suffix("/complete"))]

    def _path(self, number: int) -> str:
        return join_path(self.folder, f"{number:08d}")

    def current(self) -> str | None:
        done = self._numbers(complete=True)
        return self._path(max(done)) if done else None

    def next(self) -> str:
        return self._path(max(self._numbers(complete=False), default=0) + 1)

    def publish(self, version: str) -> None:
        """Make a completely written version the current one."""
        fs, mark = file_system(self.spark, join_path(version, "complete"))
        if not fs.mkdirs(mark):
            raise OSError(f"could not mark {version} as complete")

    def _buckets(self, table: str) -> dict[int, str] | None:
        """Where each bucket of a table was last written; None if no version holds the table."""
        found, known = {}, False
        for number in sorted(self._numbers(complete=True), reverse=True):
            fs, folder = file_system(self.spark, join_path(self._path(number), table))
            if not fs.exists(folder):
                continue
            known = True
            for status in fs.listStatus(folder):
                name = status.getPath().getName()
                if name.startswith("bucket="):
                    found.setdefault(int(name.split("=")[1]), status.getPath().toString())
            if not fs.exists(folder.suffix("/_touched")):
                break  # a whole table: what came before it counts no more
        return found if known else None

    def read(self, table: str, schema: StructType | str, key: object = None) -> DataFrame | None:
        """The table as it stands now, or only the bucket that holds ``key``; None if it was never written."""
        buckets = self._buckets(table)
        if buckets is None:
            return None
        wanted = None if key is None else zlib.crc32(str(key).encode()) % BUCKETS
        return self._read([p for b, p in sorted(buckets.items()) if wanted in (None, b)], schema)

    def _read(self, paths: list[str], schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def update(self, table: str, key: str, changed: DataFrame, merge: Callable[[DataFrame], DataFrame],
               schema: StructType | str) -> DataFrame:
        """Replace the buckets that hold the keys of ``changed`` (a column ``key``) by ``merge`` of their rows.

        ``merge`` must keep all keys. All other buckets' files stay as they are.
        """
        touched = {r[0] for r in changed.select(bucket_of(F.col(key))).distinct().collect()}
        held = self._read([p for b, p in (self._buckets(table) or {}).items() if b in touched], schema)
        version = self.next()
        write_buckets(merge(held), join_path(version, table), key)
        fs, mark = file_system(self.spark, join_path(version, table, "_touched"))
        fs.mkdirs(mark)
        self.publish(version)
        return self.read(table, schema)
