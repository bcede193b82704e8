"""Served outputs of the sales flow: changelogs and the tables rebuilt from them.

The flow publishes two changelogs, keyed records emitted after every enriched
sale: the salesman's new summary and the product's current leader. Report
tables are the last record per key of each changelog. Boards go to no
changelog; they are kept whole, one row per product.

Tables are written as Parquet under one new folder and read back; a backfill
then makes its folder the current version, which replaces all tables together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json_fields import id_text
from ..operators import boards, decode, enrich, quality, reports, summary
from ..operators.running import split_ranges
from ..sources.topics import last_in_order
from .flow import SalesData
from .storage import TableVersions, fresh_folder, join_path, kept_root, write_buckets

SUMMARY_VALUE_SCHEMA = (
    "id bigint, name string, sales_count bigint, total_amount_sales decimal(28,2), avg_amount_sales decimal(18,2)"
)
LEADER_VALUE_SCHEMA = "id string, description string, price decimal(18,2)"
#: The served tables, each with its key and schema.
SERVED = {
    "summaries": ("id", SUMMARY_VALUE_SCHEMA),
    "leaders": ("id", LEADER_VALUE_SCHEMA),
    "boards": ("product_id", f"product_id bigint, high_sales {boards.ENTRY_TYPE}"),
}


def summary_changelog(enriched: DataFrame) -> DataFrame:
    """After each sale, its salesman's new summary keyed by salesman id (null name left out)."""
    running = summary.running_summary(enriched, keep_time=True)
    value = F.to_json(F.struct(*summary.SUMMARY_COLUMNS))
    return running.select(
        F.col("partition").alias("sale_partition"),
        F.col("offset").alias("sale_offset"),
        F.col("timestamp").alias("sale_timestamp"),
        id_text(F.col("id")).alias("key"),
        value.alias("value"),
    )


def leader_changelog(enriched: DataFrame) -> DataFrame:
    """After each sale, its product's current leader keyed by product id."""
    lead = boards.running_leader_rows(enriched)
    value = F.to_json(F.struct("id", "description", "price"))
    return lead.select(
        F.col("partition").alias("sale_partition"),
        F.col("offset").alias("sale_offset"),
        F.col("timestamp").alias("sale_timestamp"),
        F.col("id").alias("key"),
        value.alias("value"),
    )


def _latest_value(log: DataFrame) -> DataFrame:
    seq = F.struct(F.col("sale_timestamp").alias("ts"), F.col("sale_partition").alias("p"),
                   F.col("sale_offset").alias("o"))
    return log.groupBy("key").agg(last_in_order(F.col("value"), seq).alias("value"))


def leaders_from_changelog(log: DataFrame) -> DataFrame:
    decoded = _latest_value(log).select(F.from_json("value", LEADER_VALUE_SCHEMA).alias("v"))
    return decoded.select("v.id", "v.description", "v.price")


def summaries_from_changelog(log: DataFrame) -> DataFrame:
    decoded = _latest_value(log).select(F.from_json("value", SUMMARY_VALUE_SCHEMA).alias("v"))
    return decoded.select(*[F.col("v." + c).alias(c) for c in summary.SUMMARY_COLUMNS])


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_leader_table(log: DataFrame, path: str) -> DataFrame:
    """The latest leader per product, written to ``path`` and read back."""
    return write_buckets(leaders_from_changelog(log), path, "id")


def materialize_summary_table(log: DataFrame, path: str) -> DataFrame:
    """The latest summary per salesman, written to ``path`` and read back."""
    return write_buckets(summaries_from_changelog(log), path, "id")


@dataclass
class Served:
    """The served tables, read from disk, with the report questions asked of them."""

    summaries: DataFrame
    leaders: DataFrame
    boards: DataFrame | None = None
    rejected: DataFrame | None = None

    @staticmethod
    def current(spark: SparkSession, base: str, key: object = None) -> "Served":
        """The tables that jobs on ``base`` have kept; one that was never kept is computed from the topics.

        Tables are kept between jobs where ``spark.ledgerline.tables`` names their
        folder. To look up one ``key``, only its bucket of a kept table is read.
        """
        root = kept_root(spark, base)
        found = {t: TableVersions(spark, root).read(t, schema, key) if root else None for t, (_, schema) in SERVED.items()}
        if None in found.values():
            enriched = SalesData(spark, base).enriched(as_of=True)
            computed = {"summaries": summary.summarize, "leaders": boards.product_leader,
                        "boards": lambda e: boards.board_arrays(boards.product_board(e))}
            found = {t: computed[t](enriched) if kept is None else kept for t, kept in found.items()}
        return Served(**found)

    def leader_report(self) -> DataFrame:
        return reports.leader_report(self.leaders)

    @staticmethod
    def lookup(spark: SparkSession, base: str, table: str, key: object) -> DataFrame:
        """A served table for one key: only its bucket is read if jobs on ``base`` have kept the table."""
        root = kept_root(spark, base)
        kept = TableVersions(spark, root).read(table, SERVED[table][1], key) if root else None
        return getattr(Served.current(spark, base), table) if kept is None else kept

    def summary_of(self, salesman_id: int) -> DataFrame:
        return reports.summary_by_id(self.summaries, salesman_id)

    def board_of(self, product_key: str) -> DataFrame:
        if self.boards is None:
            raise ValueError("no board table in this run")
        return reports.board_by_key(boards.flatten_boards(self.boards), product_key)

    def register(self, prefix: str = "sales_") -> None:
        """Expose the tables to SQL report queries as temporary views."""
        self.summaries.createOrReplaceTempView(prefix + "summaries")
        self.leaders.createOrReplaceTempView(prefix + "leaders")
        if self.boards is not None:
            self.boards.createOrReplaceTempView(prefix + "boards")


@dataclass(frozen=True)
class FlowOutputs:
    """One run folder holding the served tables."""

    root: str

    @staticmethod
    def fresh(spark: SparkSession, name: str) -> "FlowOutputs":
        return FlowOutputs(fresh_folder(spark, name))

    def path(self, table: str) -> str:
        return join_path(self.root, table)

    def written(self, df: DataFrame, table: str) -> DataFrame:
        """``df`` written as ``table`` of this run and read back."""
        return _write(df, self.path(table))

    def write_boards(self, enriched: DataFrame) -> DataFrame:
        """Whole boards, one row per product with entries sorted by price."""
        nested = boards.board_arrays(boards.product_board(enriched))
        return write_buckets(nested, self.path("boards"), "product_id")

    def enriched_log(self, data: SalesData, as_of: bool = True, of: str | None = None) -> DataFrame:
        """The enriched sales, written once and read back by every output.

        A written table is scanned again where it is needed, instead of another
        round of decoding, de-duplication and joins, and cuts the lineage. A log ``of``
        only the "salesman" or the "product" leaves out the other's id and name, which
        then need not pass through the joins either.
        """
        log = data.enriched(as_of=as_of)
        if of is not None:
            log = log.select(*[c for c in log.columns if c.startswith(of) or not c.endswith(("_id", "_name"))])
        return _write(log, self.path("enriched" if as_of else "enriched_latest"))

    def in_ranges(self, log: DataFrame, key: str, *order: Column) -> DataFrame:
        """A written log in ranges by ``key`` and ``order`` (by default, sale order), as running aggregates take it."""
        return split_ranges(log, key, order)

    def publish_summary_changelog(self, enriched: DataFrame) -> DataFrame:
        """Write the summary changelog (one record per enriched sale) and read it back."""
        return _write(summary_changelog(self.in_ranges(enriched, "salesman_id")), self.path("summary_changelog"))

    def publish_leader_changelog(self, enriched: DataFrame) -> DataFrame:
        """Write the leader changelog (one record per enriched sale) and read it back."""
        return _write(leader_changelog(self.in_ranges(enriched, "product_id")), self.path("leader_changelog"))

    def serve(self, data: SalesData) -> Served:
        """Publish both changelogs from the enriched log and materialise them into tables."""
        enriched = self.enriched_log(data)
        summary_log = self.publish_summary_changelog(enriched)
        leader_log = self.publish_leader_changelog(enriched)
        summaries = materialize_summary_table(summary_log, self.path("summaries"))
        leaders = materialize_leader_table(leader_log, self.path("leaders"))
        nested = self.write_boards(enriched)
        return Served(summaries, leaders, nested)

    def backfill(self, data: SalesData) -> Served:
        """Rebuild every output from the full history: summaries, leaders, boards and rejects.

        The batch twin of the streaming job: the same tables from one pass over
        all records. Tables come straight from the aggregates (the last changelog
        record per key equals the aggregate over all of the key's sales).
        """
        # Decoding costs most, so decoded records are written once, for the log and the
        # rejects. The enriched log is written once too and every table reads it back, as
        # the streaming job's aggregates read its enriched log.
        decoded = self.written(data.judged_sales, "decoded")
        log = enrich.enrich_as_of(enrich.valid_sales(decoded), data.salesman_timeline, data.product_timeline)
        served = self.write_tables(self.written(log.select(*enrich.ENRICHED_COLUMNS), "enriched"))
        unusable = decoded.withColumn("reason", decode.reason_text(F.col("reason_code")))
        served.rejected = _write(
            quality.rejected_records(unusable, data.decoded_salesmen, data.decoded_products), self.path("rejected"))
        return served

    def write_tables(self, enriched: DataFrame) -> Served:
        """Write the summary, leader and board tables of a written enriched log."""
        summaries = write_buckets(summary.summarize(enriched), self.path("summaries"), "id")
        leaders = write_buckets(boards.product_leader(enriched), self.path("leaders"), "id")
        return Served(summaries, leaders, self.write_boards(enriched))
