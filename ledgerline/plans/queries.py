"""Batch jobs of the sales flow, one function per question, each taking (spark, base folder).

Every job reads the topic tables under ``base`` and returns a lazy DataFrame;
jobs that keep tables write them under the session's shared checkpoint folder
and return what they wrote, read back from disk.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    boards,
    changelog,
    corrections,
    enrich,
    erasure,
    forecast,
    ingest,
    prices,
    quality,
    repair,
    reports,
    statements,
    summary,
)
from ..operators.decode import SALE_FIELDS
from ..sources import topics
from . import topic_log
from .flow import SalesData, timestamp_literal
from .outputs import (
    FlowOutputs,
    Served,
    leader_changelog,
    materialize_leader_table,
    materialize_summary_table,
    summary_changelog,
)
from .storage import TableVersions, append_new, join_path, keep_revised, tables_root, write_buckets

DEFAULT_CUTOFF = "2026-05-01T00:00:00Z"
#: The outage whose late records are applied by default.
OUTAGE = ("2026-04-10T00:00:00Z", "2026-05-01T00:00:00Z")
FORECAST_FROM = "2026-06-03T00:00:00Z"
DEFAULT_PRODUCT_KEY = "501"
DEFAULT_SALESMAN_ID = 101


# ---- scans and decoding ------------------------------------------------------------

def scan_sales(spark: SparkSession, base: str) -> DataFrame:
    """Valid sales decoded from the sales topic, one per record id."""
    return SalesData(spark, base).sales.drop("price_scale")


def scan_salesmen(spark: SparkSession, base: str) -> DataFrame:
    """Every salesman changelog record with a key: kind, id, name and position in the log."""
    d = SalesData(spark, base).decoded_salesmen
    return d.where(F.col("key").isNotNull()).select("key", "kind", "id", "name", "partition", "offset", "timestamp")


def latest_by_key(spark: SparkSession, base: str) -> DataFrame:
    """The live salesman table: last upsert per key, deleted keys left out."""
    return SalesData(spark, base).salesmen


def scan_products(spark: SparkSession, base: str) -> DataFrame:
    """The live product lookup table: last upsert per record key."""
    return SalesData(spark, base).products


def dedupe_replayed_records(spark: SparkSession, base: str) -> DataFrame:
    """Sale records with repeated deliveries collapsed, counting the copies."""
    raw = topics.read_topic(spark, base, topics.SALES)
    return topics.distinct_records(raw, count_copies=True).select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "repeats"
    )


def json_decode(spark: SparkSession, base: str) -> DataFrame:
    """Sale payloads decoded field by field, with a flag for text that is not one JSON object."""
    d = SalesData(spark, base).decoded_sales
    return d.select("partition", "offset", *SALE_FIELDS, "corrupt")


def skip_malformed(spark: SparkSession, base: str) -> DataFrame:
    """Each sale record marked usable or rejected with its reason."""
    return quality.usable_flags(SalesData(spark, base).decoded_sales)


def rejected_records(spark: SparkSession, base: str) -> DataFrame:
    """Quarantine of unusable records from all three topics, kept as a table that grows with the topics."""
    d = SalesData(spark, base)
    found = quality.rejected_records(d.rejected_sales, d.decoded_salesmen, d.decoded_products)
    return append_new(found, join_path(tables_root(spark, "rejected", base), "quarantine"), ["topic", *topics.RECORD_ID])


def reprocess_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Rejected records repaired by renaming fields and filling keys, and appended to their topics once."""
    d = SalesData(spark, base)
    columns = [*repair.REPAIRED_COLUMNS, "salesman_id", "product_id", "price", "id", "name"]
    sales = repair.repair_sales(d.rejected_records(topics.SALES).withColumn("topic", F.lit("sales")))
    dims = [repair.repair_dimension(d.rejected_records(table).withColumn("topic", F.lit(topic)))
            for table, topic in ((topics.SALESMEN, "salesmen"), (topics.PRODUCTS, "products"))]
    found = sales.unionByName(dims[0].unionByName(dims[1]), allowMissingColumns=True).select(*columns)
    found = FlowOutputs.fresh(spark, "repaired").written(found, "repaired")
    records = found.withColumn("origin", F.concat_ws(":", *topics.RECORD_ID))
    topic_log.append_records(records, tables_root(spark, "repaired", base), topic_log.REPAIRED,
                             [F.col("timestamp"), *map(F.col, topics.RECORD_ID)])
    return found.drop("value")


def topic_offset_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Which offsets of the three topics arrived, and how many are missing in between."""
    logs = [topics.read_topic(spark, base, table).select(F.lit(topic).alias("topic"), *topics.RECORD_ID)
            for table, topic in ((topics.SALES, "sales"), (topics.SALESMEN, "salesmen"), (topics.PRODUCTS, "products"))]
    return quality.offset_ranges(logs[0].union(logs[1]).union(logs[2]))


def resent_sales(spark: SparkSession, base: str, max_gap_seconds: int = 3) -> DataFrame:
    """Sales that their producer probably sent twice, with the sale each repeats."""
    out = FlowOutputs.fresh(spark, "resent")
    sales = out.written(SalesData(spark, base).sales_with_text, "sales")
    return quality.resent_sales(out.in_ranges(sales, "value"), max_gap_seconds)


def dimension_versions(spark: SparkSession, base: str) -> DataFrame:
    """Each salesman version with the span in which it was in force."""
    return changelog.dimension_versions(SalesData(spark, base).decoded_salesmen)


def product_key_groups(spark: SparkSession, base: str) -> DataFrame:
    """Product ids carried by several live keys."""
    return boards.product_key_groups(SalesData(spark, base).products)


# ---- enrichment ----------------------------------------------------------------------

def rekey_sales(spark: SparkSession, base: str) -> DataFrame:
    return enrich.rekey_sales(SalesData(spark, base).sales)


def join_salesman(spark: SparkSession, base: str) -> DataFrame:
    d = SalesData(spark, base)
    return enrich.join_salesman(d.sales, d.salesmen)


def enrich_sales(spark: SparkSession, base: str) -> DataFrame:
    return SalesData(spark, base).enriched(as_of=False)


def enrich_as_of(spark: SparkSession, base: str) -> DataFrame:
    return SalesData(spark, base).enriched(as_of=True)


def unmatched_sales(spark: SparkSession, base: str) -> DataFrame:
    d = SalesData(spark, base)
    return enrich.unmatched_sales(d.sales, d.salesman_timeline, d.product_timeline)


def recover_early_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales dropped because their salesman or product came later, added to a new version of the served tables."""
    d = SalesData(spark, base)
    versions = TableVersions(spark, tables_root(spark, "recovered", base))
    out = FlowOutputs(versions.next())
    # Decoding costs most, so the sales are written once for both uses.
    sales = out.written(d.sales.select(*enrich.SALE_COLUMNS), "sales")
    recovered = out.written(enrich.recover_early_sales(sales, d.salesman_timeline, d.product_timeline), "recovered")
    log = enrich.enrich_as_of(sales, d.salesman_timeline, d.product_timeline).select(*enrich.ENRICHED_COLUMNS)
    out.write_tables(out.written(log.unionByName(recovered), "enriched"))
    versions.publish(out.root)
    return recovered


def correct_logged_sales(spark: SparkSession, base: str, outage_start: str = OUTAGE[0], outage_end: str = OUTAGE[1]) -> DataFrame:
    """Corrections of the sales log after an outage of the salesman and product feeds.

    Records stamped within the outage arrived only after all sales were logged. The
    log, and the tables served from it, are brought in line with them; every sale
    that changes is returned with what it was.
    """
    d = SalesData(spark, base)
    during = (F.col("timestamp") >= timestamp_literal(outage_start)) & (F.col("timestamp") < timestamp_literal(outage_end))
    sides = [d.decoded_salesmen, d.decoded_products]
    late = [changelog.live_versions(s).where(during) for s in sides]
    old = tuple(changelog.version_timeline(s.where(~during)) for s in sides)
    versions = TableVersions(spark, tables_root(spark, "corrected", base))
    out = FlowOutputs(versions.next())
    sales = out.written(d.sales.select(*enrich.SALE_COLUMNS), "sales")
    log = out.written(enrich.enrich_as_of(sales, *old).select(*enrich.ENRICHED_COLUMNS), "logged")
    found = corrections.corrections(corrections.reached_sales(sales, *late), old, (d.salesman_timeline, d.product_timeline))
    found = out.written(found, "corrections")
    out.write_tables(out.written(corrections.corrected_log(log, found), "enriched"))
    versions.publish(out.root)
    return found.drop("timestamp")


def erase_deleted_salesmen(spark: SparkSession, base: str) -> DataFrame:
    """The sales log without the names of deleted salesmen; every figure stays.

    The log, its summaries and boards, and the salesman versions are written as a
    version of their own beside the served tables.
    """
    d = SalesData(spark, base)
    versions = TableVersions(spark, join_path(tables_root(spark, "erasure", base), "erased"))
    out = FlowOutputs(versions.next())
    timeline = out.written(erasure.erase_deleted(d.salesman_timeline), "salesman_versions")
    log = out.written(erasure.erased_log(d.sales.select(*enrich.SALE_COLUMNS), timeline, d.product_timeline), "enriched")
    out.write_tables(log)
    versions.publish(out.root)
    return log


def mistaken_prices(spark: SparkSession, base: str, factor: int = 10) -> DataFrame:
    """Sales priced more than ``factor`` times below or above what their product usually costs.

    Summaries, boards and leaders without them are written beside the served tables.
    """
    if factor < 2:
        raise ValueError("factor must be at least 2")
    versions = TableVersions(spark, join_path(tables_root(spark, "mistaken", base), "plausible"))
    out = FlowOutputs(versions.next())
    log = out.enriched_log(SalesData(spark, base))
    counts = out.in_ranges(out.written(prices.price_counts(log), "price_counts"), "product_id", F.col("price"))
    judged = log.join(prices.usual_prices(counts), "product_id").withColumn("mistaken", prices.is_mistaken(factor))
    judged = out.written(judged, "judged")
    out.write_tables(judged.where(~F.col("mistaken")))
    versions.publish(out.root)
    return judged.where("mistaken").select(*enrich.SALE_COLUMNS, "usual_price")


def json_encode(spark: SparkSession, base: str) -> DataFrame:
    """Enriched sales as snake_case JSON with null fields left out."""
    e = SalesData(spark, base).enriched(as_of=False)
    value = F.to_json(F.struct("salesman_id", "product_id", "salesman_name", "product_name", "price"))
    return e.select("partition", "offset", value.alias("value"))


# ---- summaries -------------------------------------------------------------------------

def salesman_summary(spark: SparkSession, base: str) -> DataFrame:
    return summary.summarize(SalesData(spark, base).enriched(as_of=False))


def ceiling_average(spark: SparkSession, base: str) -> DataFrame:
    return summary.ceiling_average(SalesData(spark, base).enriched(as_of=False))


def average_at_written_scale(spark: SparkSession, base: str) -> DataFrame:
    return summary.average_at_written_scale(SalesData(spark, base).enriched_latest)


def monthly_product_sales(spark: SparkSession, base: str) -> DataFrame:
    """Each product's sales month by month, with the change from the month before."""
    return summary.monthly_product_sales(FlowOutputs.fresh(spark, "monthly").enriched_log(SalesData(spark, base), of="product"))


def salesman_statements(spark: SparkSession, base: str) -> DataFrame:
    """Monthly statements per salesman; sales that arrived after their month was closed are corrections in a later one.

    Issued statements are kept. A later run leaves those of closed months as they are.
    """
    d = SalesData(spark, base)
    versions = TableVersions(spark, join_path(tables_root(spark, "statements", base), "issued"))
    held = versions.read("statements", statements.STATEMENT_SCHEMA + ", closed boolean")
    out = FlowOutputs(versions.next())
    records = out.written(topics.distinct_records(d.topic(topics.SALES), ["timestamp"]), "records")
    arrived = statements.arrivals(out.in_ranges(records, "partition", F.col("offset")))
    computed = statements.monthly_statements(out.enriched_log(d), arrived)
    if held is not None:
        last_closed = held.where("closed").agg(F.add_months(F.max("statement_month"), 1)).head()[0]
        if last_closed is not None:
            computed = statements.issue(out.written(computed, "computed"), held.drop("closed"), last_closed)
    closed = F.coalesce(F.col("statement_month") < F.lit(statements.first_open_month(records)), F.lit(False))
    issued = write_buckets(computed.withColumn("closed", closed), out.path("statements"), "id")
    versions.publish(out.root)
    return issued.drop("closed").withColumn("correction", F.col("sales_month") < F.col("statement_month"))


def forecast_product_sales(spark: SparkSession, base: str, as_of: str = FORECAST_FROM) -> DataFrame:
    """How many sales each product will make on each of the 28 days from ``as_of`` (midnight UTC), by earlier sales only."""
    past = SalesData(spark, base).enriched(as_of=True).where(F.col("timestamp") < timestamp_literal(as_of))
    daily = FlowOutputs.fresh(spark, "forecast").written(forecast.daily_sales(past), "daily_sales")
    return forecast.forecast(daily, dt.datetime.fromisoformat(as_of).date())


def latest_name(spark: SparkSession, base: str) -> DataFrame:
    return summary.latest_name(SalesData(spark, base).enriched(as_of=False))


def running_summary(spark: SparkSession, base: str) -> DataFrame:
    out = FlowOutputs.fresh(spark, "running-summary")
    return summary.running_summary(out.in_ranges(out.enriched_log(SalesData(spark, base), as_of=False, of="salesman"), "salesman_id"))


def salesman_summary_as_of(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    e = SalesData(spark, base).enriched(as_of=True)
    return summary.summary_as_of(e, timestamp_literal(cutoff))


def _merged_in_place(out: FlowOutputs, table: DataFrame, key: str, changed: DataFrame,
                     merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Write ``table``, then replace the buckets that hold a changed key by their merged rows."""
    versions = TableVersions(table.sparkSession, out.root)
    start = versions.next()
    write_buckets(table, join_path(start, "merged"), key)
    versions.publish(start)
    return versions.update("merged", key, changed, merge, table.schema)


def incremental_summary_merge(spark: SparkSession, base: str, split: str = DEFAULT_CUTOFF) -> DataFrame:
    """Summaries at ``split`` merged with the sales from ``split`` on: equal to a full recompute."""
    out = FlowOutputs.fresh(spark, "summary-merge")
    e = out.enriched_log(SalesData(spark, base))
    at = timestamp_literal(split)
    batch = e.where(F.col("timestamp") >= at)
    return _merged_in_place(out, summary.summary_as_of(e, at), "id", batch.select(F.col("salesman_id").alias("id")),
                            lambda held: summary.merge_summaries(held, batch))


# ---- boards and leaders ---------------------------------------------------------------

def distinct_price_first(spark: SparkSession, base: str) -> DataFrame:
    firsts = boards.distinct_price_first(SalesData(spark, base).enriched(as_of=False))
    return firsts.select("product_id", "price", "partition", "offset", "salesman_id", "salesman_name", "product_name")


def product_board(spark: SparkSession, base: str) -> DataFrame:
    return boards.product_board(SalesData(spark, base).enriched(as_of=False))


def product_board_desc(spark: SparkSession, base: str) -> DataFrame:
    return boards.product_board(SalesData(spark, base).enriched(as_of=False), ascending=False)


def product_leader(spark: SparkSession, base: str) -> DataFrame:
    return boards.product_leader(SalesData(spark, base).enriched(as_of=False))


def product_leader_desc(spark: SparkSession, base: str) -> DataFrame:
    return boards.product_leader(SalesData(spark, base).enriched(as_of=False), ascending=False)


def running_leader(spark: SparkSession, base: str) -> DataFrame:
    out = FlowOutputs.fresh(spark, "running-leader")
    return boards.running_leader(out.in_ranges(out.enriched_log(SalesData(spark, base), as_of=False, of="product"), "product_id"))


def leader_changes(spark: SparkSession, base: str) -> DataFrame:
    out = FlowOutputs.fresh(spark, "leader-changes")
    return boards.leader_changes(out.in_ranges(out.enriched_log(SalesData(spark, base), of="product"), "product_id"))


def running_board(spark: SparkSession, base: str) -> DataFrame:
    out = FlowOutputs.fresh(spark, "running-board")
    return boards.running_board(out.in_ranges(out.enriched_log(SalesData(spark, base)), "product_id"))


def product_board_as_of(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    e = SalesData(spark, base).enriched(as_of=True)
    return boards.product_board(e.where(F.col("timestamp") < timestamp_literal(cutoff)))


def incremental_board_merge(spark: SparkSession, base: str, split: str = DEFAULT_CUTOFF) -> DataFrame:
    """Boards at ``split`` merged with the sales from ``split`` on: equal to a full recompute."""
    out = FlowOutputs.fresh(spark, "board-merge")
    e = out.enriched_log(SalesData(spark, base))
    at = timestamp_literal(split)
    batch = e.where(F.col("timestamp") >= at)
    return _merged_in_place(out, boards.product_board(e.where(F.col("timestamp") < at)), "product_id", batch,
                            lambda held: boards.merge_boards(held, batch))


# ---- changelogs, served tables and reports -------------------------------------------------

SALE_ID = ["sale_partition", "sale_offset"]


def sink_summary_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The summary changelog, kept in its topic: records that are new or have changed are appended."""
    out = FlowOutputs.fresh(spark, "summary-changelog")
    log = summary_changelog(out.in_ranges(out.enriched_log(SalesData(spark, base), of="salesman"), "salesman_id"))
    topic = join_path(tables_root(spark, "summary-topic", base), "summary_changelog")
    return keep_revised(log.select(*SALE_ID, "key", "value"), topic, SALE_ID)


def sink_leader_changelog(spark: SparkSession, base: str) -> DataFrame:
    """The leader changelog, kept in its topic: records that are new or have changed are appended."""
    out = FlowOutputs.fresh(spark, "leader-changelog")
    log = leader_changelog(out.in_ranges(out.enriched_log(SalesData(spark, base), of="product"), "product_id"))
    topic = join_path(tables_root(spark, "leader-topic", base), "leader_changelog")
    return keep_revised(log.select(*SALE_ID, "key", "value"), topic, SALE_ID)


def _publish_table(spark: SparkSession, base: str, table: str, write: Callable[[SalesData, FlowOutputs], DataFrame]) -> DataFrame:
    """Write one served table and make it the one that reports read."""
    versions = TableVersions(spark, tables_root(spark, table, base))
    out = FlowOutputs(versions.next())
    written = write(SalesData(spark, base), out)
    versions.publish(out.root)
    written.createOrReplaceTempView("sales_" + table)
    return written


def materialize_leaders(spark: SparkSession, base: str) -> DataFrame:
    """The leader table rebuilt from the published leader changelog, kept on disk for reports."""
    def write(d: SalesData, out: FlowOutputs) -> DataFrame:
        return materialize_leader_table(out.publish_leader_changelog(out.enriched_log(d)), out.path("leaders"))

    return _publish_table(spark, base, "leaders", write)


def materialize_summaries(spark: SparkSession, base: str) -> DataFrame:
    """The summary table rebuilt from the published summary changelog, kept on disk for reports."""
    def write(d: SalesData, out: FlowOutputs) -> DataFrame:
        return materialize_summary_table(out.publish_summary_changelog(out.enriched_log(d)), out.path("summaries"))

    return _publish_table(spark, base, "summaries", write)


def materialize_boards(spark: SparkSession, base: str) -> DataFrame:
    """Every product's whole board as one row, kept on disk for reports."""
    return _publish_table(spark, base, "boards", lambda d, out: out.write_boards(d.enriched(as_of=True)))


def backfill_from_history(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild every served table from the full topic history and make them current; returns the flat board table."""
    versions = TableVersions(spark, tables_root(spark, "backfill", base))
    out = FlowOutputs(versions.next())
    written = out.backfill(SalesData(spark, base))
    versions.publish(out.root)
    return boards.flatten_boards(written.boards)


def requests_to_reports(spark: SparkSession, base: str) -> DataFrame:
    """Publish the logged API requests and rebuild the served tables from them and the topics together."""
    root = tables_root(spark, "requests", base)
    _append_requests(ingest.published_records(topics.read_table(spark, base, topics.API_REQUESTS)), root)
    versions = TableVersions(spark, root)
    out = FlowOutputs(versions.next())
    served = out.backfill(SalesData(spark, base, root))
    versions.publish(out.root)
    return served.summaries


def report_boards(spark: SparkSession, base: str) -> DataFrame:
    return boards.flatten_boards(Served.current(spark, base).boards)


def report_board_by_id(spark: SparkSession, base: str, product_key: str = DEFAULT_PRODUCT_KEY) -> DataFrame:
    return Served.current(spark, base, product_key).board_of(product_key)


def report_summaries(spark: SparkSession, base: str) -> DataFrame:
    return Served.current(spark, base).summaries


def report_summary_by_id(spark: SparkSession, base: str, salesman_id: int = DEFAULT_SALESMAN_ID) -> DataFrame:
    return Served.current(spark, base, salesman_id).summary_of(salesman_id)


def report_leaders(spark: SparkSession, base: str) -> DataFrame:
    return Served.current(spark, base).leader_report()


def report_leaders_page(spark: SparkSession, base: str, page_size: int = 100) -> DataFrame:
    """All pages of the leader report, kept as one table from which any range of positions can be read."""
    pages = reports.leader_pages(Served.current(spark, base).leaders, page_size)
    return FlowOutputs.fresh(spark, "leader-pages").written(pages, "pages")


def report_leaders_desc(spark: SparkSession, base: str) -> DataFrame:
    leaders = boards.product_leader(SalesData(spark, base).enriched(as_of=True), ascending=False)
    return reports.leader_report(leaders)


def serve_reports(spark: SparkSession, base: str) -> DataFrame:
    """Materialise both changelogs into tables and answer the leader report from the leader table."""
    out = FlowOutputs.fresh(spark, "serve")
    served = out.serve(SalesData(spark, base))
    served.register()
    return served.leader_report()


def _observed_rows(seen: Observation) -> int:
    try:
        return seen.get["rows"]
    except Py4JJavaError:  # an observation without values cannot be read
        return 0


def stage_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows at each stage of the sales flow, counted by the flow itself while it writes its enriched log.

    Sale-side stages are observed (``DataFrame.observe``) on the one pass that
    writes the log; the dimension record counts come from their own aggregate.
    Every enriched sale updates one summary and one board, so both update counts
    equal the enriched count.
    """
    d = SalesData(spark, base)
    observed: dict[str, Observation] = {}

    def watch(df: DataFrame, name: str) -> DataFrame:
        observed[name] = Observation(name)
        return df.observe(observed[name], F.count(F.lit(1)).alias("rows"))

    records = watch(d.decoded_sales, "sale_records")
    sales = watch(enrich.valid_sales(records), "valid_sales")
    enriched = enrich.enrich_as_of(
        sales, d.salesman_timeline, d.product_timeline,
        after_salesman=lambda df: watch(df, "sales_with_salesman"),
    )
    enriched = watch(enriched.select(*enrich.ENRICHED_COLUMNS), "enriched_sales")
    enriched.write.mode("overwrite").parquet(FlowOutputs.fresh(spark, "stages").path("enriched"))
    # A stage that Spark skips, as an input is empty, observes nothing.
    counts = {name: _observed_rows(obs) for name, obs in observed.items()}
    counts["salesman_records"] = d.salesman_records.count()
    counts["product_records"] = d.product_records.count()
    counts["summary_updates"] = counts["leader_updates"] = counts["enriched_sales"]
    order = ["sale_records", "salesman_records", "product_records", "valid_sales", "sales_with_salesman",
             "enriched_sales", "summary_updates", "leader_updates"]
    return spark.createDataFrame([(name, int(counts[name])) for name in order], "stage string, rows bigint")


# ---- ingest ----------------------------------------------------------------------------------

def ingest_keyed_lines(spark: SparkSession, base: str) -> DataFrame:
    return ingest.keyed_lines(topics.read_table(spark, base, topics.CONSOLE_LINES))


def load_console_files(spark: SparkSession, base: str) -> DataFrame:
    """Console lines with their topics, keys and values; those that can be loaded are appended to their topics once."""
    lines = ingest.load_lines(topics.read_table(spark, base, topics.CONSOLE_LINES))
    topic_log.append_records(ingest.loaded_records(lines), tables_root(spark, "loaded", base), topic_log.LOADED,
                             [F.col("path"), F.col("line_no")])
    return lines


def _append_requests(published: DataFrame, root: str) -> None:
    """Append requests to their topics, in the order received; a request is appended once."""
    records = published.select("topic", "key", "value", F.col("received_at").alias("timestamp"), "request_id",
                               F.col("request_id").cast("string").alias("origin"))
    topic_log.append_records(records, root, topic_log.PUBLISHED, [F.col("timestamp"), F.col("request_id")])


def publish_api_records(spark: SparkSession, base: str) -> DataFrame:
    """Requests as records of the three topics, appended to them once."""
    recs = ingest.published_records(topics.read_table(spark, base, topics.API_REQUESTS))
    _append_requests(recs, tables_root(spark, "publish", base))
    return recs.select("request_id", "topic", "key", "value")


def publish_dimensions(spark: SparkSession, base: str) -> DataFrame:
    """Salesman and product requests as records keyed by id, appended to their topics once."""
    recs = ingest.published_dimensions(topics.read_table(spark, base, topics.API_REQUESTS))
    _append_requests(recs, tables_root(spark, "publish", base))
    return recs.select("request_id", "topic", "key", "id", "name", "value")


def publish_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sale requests as unkeyed records, appended to the sales topic once."""
    recs = ingest.published_sales(topics.read_table(spark, base, topics.API_REQUESTS))
    _append_requests(recs.withColumn("topic", F.lit("sales")), tables_root(spark, "publish", base))
    return recs.select("request_id", "salesman_id", "product_id", "price", "key", "value")


def rename_fields(spark: SparkSession, base: str) -> DataFrame:
    return ingest.snake_case_bodies(topics.read_table(spark, base, topics.API_REQUESTS))
