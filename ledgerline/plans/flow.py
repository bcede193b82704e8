"""The sales flow in batch: decoded topics, dimension tables and enriched sales.

``SalesData`` wires the operators together over one folder of topic tables and
memoises each stage as a lazy DataFrame, so a job that needs several outputs
builds one plan per stage. Nothing here collects data to the driver, and Spark
chooses each join by the sizes it finds.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changelog, decode, enrich
from ..sources import topics
from .storage import kept_root
from .topic_log import appended

# Session settings the flow relies on: adaptive execution re-plans joins from
# runtime sizes and splits partitions made oversized by a hot key.
FLOW_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    for k, v in FLOW_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def decoded_dimension(records: DataFrame) -> DataFrame:
    """One row per salesman or product record, decoded, with its kind and the reason if it is rejected."""
    cols = ["key", "value", "topic", "timestamp", "kind_code", "id", "name", "reason_code"]
    d = topics.distinct_records(decode.dimension_fields(records), cols)
    return d.withColumn("kind", decode.kind_text(F.col("kind_code"))).withColumn(
        "reason", decode.reason_text(F.col("reason_code")))


class SalesData:
    """Lazy stages of the sales flow over the topic tables stored under ``base``."""

    def __init__(self, spark: SparkSession, base: str, root: str | None = None):
        """``root`` holds records appended to the topics; by default, those that jobs on ``base`` have kept."""
        self.spark = prepare_session(spark)
        self.base = base
        self.root = root or kept_root(spark, base)
        self._topics: dict[str, DataFrame] = {}

    # ---- raw records -------------------------------------------------------
    def topic(self, name: str) -> DataFrame:
        """A topic table, read once per instance (listing files and footers is not free)."""
        if name not in self._topics:
            records = topics.read_topic(self.spark, self.base, name)
            more = appended(self.spark, self.root)
            if more is not None:
                records = records.unionByName(more.where(F.col("topic") == topics.NAMES[name]).select(*records.columns))
            self._topics[name] = records
        return self._topics[name]

    @cached_property
    def sale_records(self) -> DataFrame:
        """One row per distinct sale record, all topic columns."""
        return topics.distinct_records(self.topic(topics.SALES))

    def _distinct_dimension_records(self, name: str) -> DataFrame:
        return topics.distinct_records(self.topic(name))

    @cached_property
    def salesman_records(self) -> DataFrame:
        return self._distinct_dimension_records(topics.SALESMEN)

    @cached_property
    def product_records(self) -> DataFrame:
        return self._distinct_dimension_records(topics.PRODUCTS)

    # ---- decoded -----------------------------------------------------------
    # Each raw row is decoded once, before de-duplication; the de-duplicating
    # aggregate then carries only narrow decoded columns through the shuffle.
    @cached_property
    def _raw_decoded_sales(self) -> DataFrame:
        return decode.sale_fields(self.topic(topics.SALES))

    @cached_property
    def decoded_sales(self) -> DataFrame:
        """One row per sale record: decoded fields, corrupt flag and reason (null when usable)."""
        cols = ["timestamp", "salesman_id", "product_id", "price", "price_scale", "corrupt", "reason_code"]
        d = topics.distinct_records(self._raw_decoded_sales, cols)
        return d.withColumn("reason", decode.reason_text(F.col("reason_code")))

    @cached_property
    def rejected_sales(self) -> DataFrame:
        """Unusable sale records with topic, reason and raw value."""
        # The text of usable records stays out of the shuffle.
        text = F.when(F.col("reason_code") != 0, F.col("value"))
        raw = self._raw_decoded_sales.withColumn("value", text)
        d = topics.distinct_records(raw, ["topic", "reason_code", "value"])
        d = d.where(F.col("reason_code") != 0)
        return d.withColumn("reason", decode.reason_text(F.col("reason_code")))

    def rejected_records(self, name: str) -> DataFrame:
        """Whole topic records that are not usable, of any of the three topics."""
        columns = ["topic", "timestamp", "key", "value", "reason_code"]
        fields = decode.sale_fields if name == topics.SALES else decode.dimension_fields
        raw = fields(self.topic(name))
        for c in ("key", "value"):
            raw = raw.withColumn(c, F.when(F.col("reason_code") != 0, F.col(c)))
        return topics.distinct_records(raw, columns).where(F.col("reason_code") != 0).drop("reason_code")

    @cached_property
    def judged_sales(self) -> DataFrame:
        """One row per sale record, usable or not; only unusable ones keep their text.

        Jobs that need the sales and the rejected records write this once instead of decoding twice.
        """
        raw = self._raw_decoded_sales.withColumn("value", F.when(F.col("reason_code") != 0, F.col("value")))
        return topics.distinct_records(raw, [*enrich.SALE_COLUMNS[2:], "reason_code", "topic", "value"])

    @cached_property
    def sales_with_text(self) -> DataFrame:
        """Valid sales with the text of their records."""
        d = topics.distinct_records(self._raw_decoded_sales, [*enrich.SALE_COLUMNS[2:], "reason_code", "value"])
        return d.where(F.col("reason_code") == 0).drop("reason_code")

    @cached_property
    def sales(self) -> DataFrame:
        """Valid sales with the written price scale."""
        return enrich.valid_sales(self.decoded_sales, keep_scale=True)

    def _decoded_dimension(self, name: str) -> DataFrame:
        return decoded_dimension(self.topic(name))

    @cached_property
    def decoded_salesmen(self) -> DataFrame:
        return self._decoded_dimension(topics.SALESMEN)

    @cached_property
    def decoded_products(self) -> DataFrame:
        return self._decoded_dimension(topics.PRODUCTS)

    # ---- dimension tables --------------------------------------------------
    @cached_property
    def salesmen(self) -> DataFrame:
        return changelog.latest_by_key(self.decoded_salesmen)

    @cached_property
    def products(self) -> DataFrame:
        return changelog.latest_by_key(self.decoded_products)

    @cached_property
    def salesman_timeline(self) -> DataFrame:
        return changelog.version_timeline(self.decoded_salesmen)

    @cached_property
    def product_timeline(self) -> DataFrame:
        return changelog.version_timeline(self.decoded_products)

    # ---- enriched sales ----------------------------------------------------
    @cached_property
    def enriched_latest(self) -> DataFrame:
        """Sales enriched with the latest dimension snapshot (keeps price_scale)."""
        return enrich.enrich_latest(self.sales, self.salesmen, self.products)

    @cached_property
    def enriched_as_of(self) -> DataFrame:
        """Sales enriched with the versions in force at their timestamps."""
        return enrich.enrich_as_of(self.sales, self.salesman_timeline, self.product_timeline)

    def enriched(self, as_of: bool) -> DataFrame:
        df = self.enriched_as_of if as_of else self.enriched_latest
        return df.select(*enrich.ENRICHED_COLUMNS)


def timestamp_literal(text: str):
    return F.to_timestamp(F.lit(text))
