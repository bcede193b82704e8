"""Streaming jobs, one function per question, each taking (spark, topics folder).

Each runs the sales stream over everything available (``availableNow``) in a
fresh run folder under the shared checkpoint folder and returns the served
table it keeps, read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pipeline import SalesStreamJob


def process_sales_stream(spark: SparkSession, base: str) -> DataFrame:
    """The whole flow as streams; returns the salesman summary table it keeps."""
    return SalesStreamJob.fresh(spark, base).run_available().summaries()


def stream_enrich(spark: SparkSession, base: str) -> DataFrame:
    """The enriched sales log written by the stream."""
    return SalesStreamJob.fresh(spark, base).run_available(summary=False, board=False, leaders=False).enriched_log()


def stream_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """The salesman and product versions that the stream keeps, with the time each was in force."""
    return SalesStreamJob.fresh(spark, base).run_available(summary=False, board=False, leaders=False).versions()


def stream_summary(spark: SparkSession, base: str) -> DataFrame:
    """Salesman summaries kept by the query that follows the enriched log."""
    return SalesStreamJob.fresh(spark, base).run_available(board=False, leaders=False).summaries()


def stream_board(spark: SparkSession, base: str) -> DataFrame:
    """Product boards kept by the query that follows the enriched log."""
    return SalesStreamJob.fresh(spark, base).run_available(summary=False, leaders=False).boards()


def stream_leader_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The leader after every enriched sale, as the stream last published it."""
    return SalesStreamJob.fresh(spark, base).run_available(summary=False, board=False).leader_changelog()


def stream_updates(spark: SparkSession, base: str) -> DataFrame:
    """Every summary and board row published per micro-batch, tagged with its kind and batch id."""
    job = SalesStreamJob.fresh(spark, base).run_available(leaders=False)
    summaries = job.summary_updates().select(
        F.lit("summary").alias("kind"), "batch_id", F.col("id").cast("string").alias("key"),
        F.to_json(F.struct("id", "name", "sales_count", "total_amount_sales", "avg_amount_sales")).alias("value"),
    )
    boards = job.board_updates().select(
        F.lit("board").alias("kind"), "batch_id", F.col("product_id").cast("string").alias("key"),
        F.to_json(F.struct("product_id", "rank", "price", "salesman_id", "salesman_name", "product_name")).alias("value"),
    )
    return summaries.unionByName(boards)


def compact_stream_outputs(spark: SparkSession, base: str) -> DataFrame:
    """Compact all that the stream has written; returns both changelogs with the last record of each key."""
    job = SalesStreamJob.fresh(spark, base).run_available()
    job.compact()
    return job.changelogs()
