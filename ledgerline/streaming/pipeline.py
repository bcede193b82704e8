"""The sales flow as Structured Streaming queries that share one enriched log.

1. **enrich** -- reads the sales, salesmen and products topics as one stream. Each
   micro-batch brings the time lines of the salesmen and products that have new
   records up to date, enriches its sales with the versions in force at their
   timestamps, and looks again at earlier sales whose versions have changed.
2. **summary** -- follows the log and keeps every salesman's count, exact total and
   latest name.
3. **board** -- follows the log and keeps every product's three lowest prices.
4. **leader** -- follows the log and publishes the leader changelog: a record for
   every sale, and again for those whose leader a late sale changes.

Every micro-batch publishes all of its tables with one rename (see ``batches``). A
crash leaves the whole batch or nothing of it, and a batch that is replayed finds its
number taken. The queries that follow the log read it by batch number: what their
last published batch did not include yet comes next, however the stream was split.

**The log** holds one row for every change of a sale: ``change`` is 1 when an enriched
row begins to hold, -1 when it no longer does, and 0 when a sale waits for a version.
So sales that come before their salesman are enriched once the salesman arrives, and a
version that arrives late corrects the sales it covers. Summaries and boards of a
salesman or product that lost a row are built anew from the log; the others only add.

Identical copies of a record are dropped by the ranges of offsets seen in each
partition, in whatever order they came; payloads re-sent under a new offset are
records of their own and are kept.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.decimals import ceil_average
from ..functions.json_fields import id_text
from ..operators import boards, changelog, decode, enrich
from ..operators.running import KEY_RANGE, split_ranges, stretch_of
from ..plans.flow import decoded_dimension, prepare_session
from ..plans.outputs import LEADER_VALUE_SCHEMA
from ..plans.storage import file_system, fresh_folder, join_path
from ..sources import topics
from .batches import Batches

ENRICHED_SCHEMA = (
    "partition int, offset bigint, timestamp timestamp, salesman_id bigint, product_id bigint, "
    "salesman_name string, product_name string, price decimal(18,2)"
)
LOG_SCHEMA = ENRICHED_SCHEMA + ", change int, sale_salesman_id bigint, sale_product_id bigint"
VERSION_SCHEMA = (
    "topic string, key string, kind string, id bigint, name string, partition int, offset bigint, "
    "valid_from timestamp, valid_to timestamp, has_upsert boolean"
)
VERSION_KEY = ["topic", "key"]
REJECTED_SCHEMA = "topic string, partition int, offset bigint, reason string, value string"
SEEN_SCHEMA = "partition int, first bigint, last bigint"
SUMMARY_SCHEMA = (
    "id bigint, name string, sales_count bigint, total_amount_sales decimal(28,2), avg_amount_sales decimal(18,2), "
    "last struct<timestamp:timestamp,partition:int,offset:bigint>"
)
SUMMARY_COLUMNS = ["id", "name", "sales_count", "total_amount_sales", "avg_amount_sales"]
#: What orders the sales on a board, so that a late sale can still take a price from a kept one.
ENTRY_ORDER = ["timestamp", "partition", "offset"]
BOARD_SCHEMA = (
    "product_id bigint, rank int, price decimal(18,2), salesman_id bigint, salesman_name string, "
    "product_name string, timestamp timestamp, partition int, offset bigint"
)
#: The lowest sale of each product in each stretch of time, from which running leaders can start anywhere.
MARK_SCHEMA = (
    "product_id bigint, stretch bigint, price decimal(18,2), timestamp timestamp, partition int, offset bigint, "
    "product_name string"
)
STRETCH_SECONDS = 86_400
RECORD_SCHEMA = "sale_partition int, sale_offset bigint, sale_timestamp timestamp, key string, value string"
#: Unread files are read however old they are.
ANY_AGE = "36500d"
#: Seen offsets are looked up by blocks of so many.
OFFSET_BLOCK = 65536
#: Sale records are spread over tasks in blocks of so many offsets, which keeps neighbours together.
SPREAD_BLOCK = 1024


def topic_stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A topic table read as a stream from its earliest records.

    The location is given as a glob so that a topic stored as one file or as a
    folder of files is read the same way.
    """
    path = topics.table_path(base, name)
    location = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(topics.TOPIC_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.parquet(location)
    return df.withColumn("timestamp", F.col("timestamp").cast("timestamp"))


def kafka_topic_stream(spark: SparkSession, servers: str, topic: str, **options: str) -> DataFrame:
    """A topic read from Kafka with the same columns as the topic tables (key and value as text).

    Needs the spark-sql-kafka package on the cluster; ``SalesStreamJob`` takes
    any stream of these columns through ``sources``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp", "timestampType",
    )


def merge_ranges(ranges: DataFrame, *within: str) -> DataFrame:
    """Join overlapping and adjoining ranges (partition, first, last) of offsets."""
    order = Window.partitionBy("partition", *within).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("first") > reached + 1), 1).otherwise(0)
    marked = ranges.withColumn("_begins", begins).withColumn("_island", F.sum("_begins").over(order))
    return marked.groupBy("partition", *within, "_island").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).select("partition", "first", "last")


def unseen(records: DataFrame, seen: DataFrame) -> DataFrame:
    """The records whose offsets lie in no seen range.

    Ranges are first cut down to the blocks of offsets that the records fall in, so
    that a large batch of one partition is compared in many tasks.
    """
    block = F.floor(F.col("offset") / OFFSET_BLOCK)
    blocks = records.select(F.col("partition").alias("_p"), block.alias("_block")).distinct()
    near = blocks.join(seen, (F.col("_p") == F.col("partition"))
                       & (F.col("first") < (F.col("_block") + 1) * OFFSET_BLOCK)
                       & (F.col("last") >= F.col("_block") * OFFSET_BLOCK)).select("_p", "_block", "first", "last")
    return records.join(near, (F.col("partition") == F.col("_p")) & (block == F.col("_block"))
                        & F.col("offset").between(F.col("first"), F.col("last")), "left_anti")


def merged_boards(entries: DataFrame) -> DataFrame:
    """The board of every product from any of its entries so far, in any order and with repeats.

    An entry is a real sale, and a price that left a board never returns. So the
    boards of earlier batches and the sales of a new one give the same board as all sales.
    """
    return boards.rank_board(boards.distinct_price_first(entries), also=ENTRY_ORDER)


@dataclass
class SalesStreamJob:
    """The streaming queries over topic tables under ``topics_dir``, keeping state in ``folder``.

    ``sources`` may give streams to read instead of topic tables, by table name.
    """

    spark: SparkSession
    topics_dir: str
    folder: str
    max_files_per_trigger: int | None = None
    sources: dict[str, DataFrame] = field(default_factory=dict)
    queries: list[StreamingQuery] = field(default_factory=list)

    @staticmethod
    def fresh(spark: SparkSession, topics_dir: str, **kw) -> "SalesStreamJob":
        return SalesStreamJob(spark, topics_dir, fresh_folder(spark, "stream"), **kw)

    def path(self, name: str) -> str:
        return join_path(self.folder, name)

    def _batches(self, name: str) -> Batches:
        return Batches(self.spark, self.path(name))

    # ---- enrich ------------------------------------------------------------
    def _enrich_batch(self, batch: DataFrame, batch_id: int) -> None:
        store = Batches(batch.sparkSession, self.path("log"))
        if batch_id <= store.last():
            return
        # Each topic is read from the batch once. Reading it again costs less than keeping the text of all records.
        held: list[DataFrame] = []

        def keep(df: DataFrame) -> DataFrame:
            held.append(df.persist())
            return held[-1]

        try:
            records = keep(self._new_dimension_records(batch))
            touched = keep(changelog.live_versions(records).groupBy(*VERSION_KEY).agg(F.min("timestamp").alias("since")))
            before = store.current("versions", VERSION_SCHEMA, VERSION_KEY)
            changed = keep(self._new_versions(records, before.join(touched, VERSION_KEY, "left_semi")))
            versions = before.join(touched, VERSION_KEY, "left_anti").select(*changed.columns).unionByName(changed)
            sides = [versions.where(F.col("topic") == topics.NAMES[t]) for t in (topics.SALESMEN, topics.PRODUCTS)]

            sales, seen = self._new_sales(store, batch, keep)
            log = enrich.with_versions(sales.where(F.col("reason_code") == 0).select(*enrich.SALE_COLUMNS), *sides)
            corrected = self._corrections(store, touched, sides)
            if corrected is not None:
                log = log.unionByName(corrected)
            rejected = [r.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "value")
                        for r in (sales, records)]
            store.publish(batch_id, {
                "log": log, "seen": seen, "rejected": rejected[0].unionByName(rejected[1]),
                **store.updating("versions", VERSION_SCHEMA, VERSION_KEY, changed)})
        finally:
            for df in held:
                df.unpersist()

    @staticmethod
    def _new_dimension_records(batch: DataFrame) -> DataFrame:
        """The decoded salesman and product records of a micro-batch."""
        sides = [decoded_dimension(batch.where(F.col("table") == t).drop("table")).withColumn("topic", F.lit(topics.NAMES[t]))
                 for t in (topics.SALESMEN, topics.PRODUCTS)]
        return sides[0].unionByName(sides[1])

    @staticmethod
    def _new_versions(records: DataFrame, before: DataFrame) -> DataFrame:
        """The whole time lines of the keys in ``records``, from what they were and the new records."""
        known = before.where(F.col("kind") != changelog.BEFORE).withColumnRenamed("valid_from", "timestamp")
        columns = ["topic", "partition", "offset", "key", "kind", "id", "name", "timestamp"]
        every = known.select(*columns).unionByName(records.select(*columns)).dropDuplicates(["topic", "partition", "offset"])
        return changelog.version_timeline(every, VERSION_KEY)

    @staticmethod
    def _new_sales(store: Batches, batch: DataFrame, keep: Callable) -> tuple[DataFrame, DataFrame]:
        """The decoded sale records that no earlier batch held, and all offsets seen by now."""
        spark = batch.sparkSession
        # A micro-batch has one partition per topic partition; spread it by blocks of
        # offsets so decoding uses every core. The de-duplicating aggregate and the
        # ranges of offsets below reuse this partitioning instead of shuffling again.
        blocks = batch.where(F.col("table") == topics.SALES).drop("table").withColumn(
            "block", F.floor(F.col("offset") / SPREAD_BLOCK))
        spread = blocks.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "partition", "block")
        decoded = decode.sale_fields(spread)
        cols = ["timestamp", "salesman_id", "product_id", "price", "reason_code", "topic", "value"]
        # Only the text of unusable records is needed further on.
        decoded = decoded.withColumn("value", F.when(F.col("reason_code") != 0, F.col("value")))
        last = store.last()
        seen = store.read("seen", SEEN_SCHEMA, last - 1).drop("batch_id")
        fresh = topics.distinct_records(decoded, cols, id_columns=[*topics.RECORD_ID, "block"])
        if last >= 0:
            fresh = unseen(fresh, seen)
        fresh = keep(fresh.withColumn("reason", decode.reason_text(F.col("reason_code"))))
        # Offsets are joined to ranges within small blocks first, so no task sees all of a partition's offsets.
        ranges = fresh.select("partition", F.col("offset").alias("first"), F.col("offset").alias("last"), "block")
        return fresh, merge_ranges(merge_ranges(ranges, "block").unionByName(seen))

    @staticmethod
    def _corrections(store: Batches, touched: DataFrame, sides: list[DataFrame]) -> DataFrame | None:
        """Changes of earlier sales that new salesman or product records cause.

        A record changes nothing before its own timestamp, so only the part of the
        log from the earliest new record on is read.
        """
        since = touched.agg(F.unix_micros(F.min("since"))).head()[0] if store.last() >= 0 else None
        if since is None:
            return None
        rows = store.read("log", LOG_SCHEMA).where(
            (F.col("timestamp") >= F.timestamp_micros(F.lit(since))) & (F.col("change") >= 0))
        reached = []
        for topic, ident in (("salesmen", "sale_salesman_id"), ("products", "sale_product_id")):
            keys = touched.where(F.col("topic") == topic).select(F.col("key").alias("_key"), "since")
            rows = rows.join(keys, id_text(F.col(ident)) == F.col("_key"), "left")
            rows = rows.withColumn("_" + topic, F.coalesce(F.col("timestamp") >= F.col("since"), F.lit(False)))
            rows = rows.drop("_key", "since")
            reached.append(F.col("_" + topic))
        state = F.struct("batch_id", "change", *[c for c in enrich.ENRICHED_COLUMNS if c not in topics.RECORD_ID],
                         "sale_salesman_id", "sale_product_id")
        was = rows.where(reached[0] | reached[1]).groupBy(*topics.RECORD_ID).agg(F.max(state).alias("was"))
        sales = was.select(*topics.RECORD_ID, "was.timestamp", F.col("was.sale_salesman_id").alias("salesman_id"),
                           F.col("was.sale_product_id").alias("product_id"), "was.price", "was")
        found = enrich.with_versions(sales, *sides)
        content = ["change", "salesman_id", "product_id", "salesman_name", "product_name"]
        same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("was")[c]) for c in content])
        differs = found.where(~same)
        columns = [c for c in found.columns if c != "was"]
        old = [F.lit(-1).alias(c) if c == "change" else F.col(c) if c in topics.RECORD_ID else F.col("was")[c].alias(c)
               for c in columns]
        return differs.select(*columns).unionByName(differs.where(F.col("was.change") == 1).select(*old))

    def start_enrich(self, available_now: bool = True) -> StreamingQuery:
        streams = [
            (self.sources[t] if t in self.sources else topic_stream(self.spark, self.topics_dir, t, self.max_files_per_trigger))
            .withColumn("table", F.lit(t)) for t in topics.NAMES]
        stream = streams[0].unionByName(streams[1]).unionByName(streams[2])
        return self._start(stream, "enrich", self._enrich_batch, available_now)

    # ---- queries that follow the log ----------------------------------------
    def _follow(self, name: str, update: Callable[[Batches, DataFrame, int], dict[str, DataFrame]],
                available_now: bool) -> StreamingQuery:
        """Start a query that hands ``update`` the log batches it has not published yet, and publishes what comes back.

        The stream only tells that there is something new; which batches are taken
        follows from what was published, so none is left out or counted twice.
        """
        def take(batch: DataFrame, _: int) -> None:
            spark = batch.sparkSession
            log, store = Batches(spark, self.path("log")), Batches(spark, self.path(name))
            done, upto = store.last(), log.last()
            if upto > done:
                changes = log.read("log", LOG_SCHEMA, done, upto).where(F.col("change") != 0)
                store.publish(upto, update(store, changes, upto))

        files = join_path(self.path("log"), "[0-9]*", "log")
        log = self.spark.readStream.schema(LOG_SCHEMA).option("maxFileAge", ANY_AGE).parquet(files)
        return self._start(log.select("offset"), name, take, available_now)

    def _log_upto(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """The enriched sales as they hold after a log batch."""
        log = Batches(spark, self.path("log"))
        rows = log.read("log", LOG_SCHEMA, upto=upto)
        if len(log.parts("log", upto=upto)) < 2:  # only a later batch takes sales back
            return rows.where(F.col("change") == 1).select(*enrich.ENRICHED_COLUMNS)
        gone = rows.where(F.col("change") == -1).select(
            *[F.col(c).alias("_" + c) for c in topics.RECORD_ID], F.col("batch_id").alias("_gone"))
        again = (F.col("partition") == F.col("_partition")) & (F.col("offset") == F.col("_offset"))
        return rows.where(F.col("change") == 1).join(
            gone, again & (F.col("_gone") > F.col("batch_id")), "left_anti").select(*enrich.ENRICHED_COLUMNS)

    @staticmethod
    def _added(changes: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Rows of keys that only gained sales, and the keys that lost one."""
        lost = changes.where(F.col("change") == -1).select(key).distinct()
        if lost.isEmpty():
            lost = lost.limit(0)  # so Spark plans no joins with it, and no pass over the log
        return changes.where(F.col("change") == 1).join(lost, key, "left_anti"), lost

    # ---- summary -----------------------------------------------------------
    def _update_summaries(self, store: Batches, changes: DataFrame, upto: int) -> dict[str, DataFrame]:
        added, lost = self._added(changes, "salesman_id")
        again = self._log_upto(changes.sparkSession, upto).join(lost, "salesman_id", "left_semi")

        def totals(rows: DataFrame) -> DataFrame:
            order = F.struct(*ENTRY_ORDER)
            return rows.groupBy(F.col("salesman_id").alias("id")).agg(
                F.max(F.struct(order.alias("at"), F.col("salesman_name").alias("name"))).alias("_last"),
                F.count(F.lit(1)).alias("_count"), F.sum("price").cast("decimal(28,2)").alias("_total"))

        held = store.current("updates", SUMMARY_SCHEMA, ["id"]).where(F.col("sales_count") > 0)
        new = totals(added).join(held, "id", "left").unionByName(totals(again), allowMissingColumns=True)
        newer = F.col("last").isNull() | (F.col("_last.at") > F.col("last"))
        count = F.col("_count") + F.coalesce("sales_count", F.lit(0))
        total = (F.col("_total") + F.coalesce("total_amount_sales", F.lit(0))).cast("decimal(28,2)")
        rows = new.select(
            "id", F.when(newer, F.col("_last.name")).otherwise(F.col("name")).alias("name"), count.alias("sales_count"),
            total.alias("total_amount_sales"), ceil_average(total, count).alias("avg_amount_sales"),
            F.when(newer, F.col("_last.at")).otherwise(F.col("last")).alias("last"))
        keys = lost.select(F.col("salesman_id").alias("id"))
        left = keys.join(rows, "id", "left_anti").select("id", F.lit(0).cast("bigint").alias("sales_count"))
        return store.updating("updates", SUMMARY_SCHEMA, ["id"], rows.unionByName(left, allowMissingColumns=True))

    def start_summary(self, available_now: bool = True) -> StreamingQuery:
        return self._follow("summaries", self._update_summaries, available_now)

    # ---- board -------------------------------------------------------------
    def _update_boards(self, store: Batches, changes: DataFrame, upto: int) -> dict[str, DataFrame]:
        added, lost = self._added(changes, "product_id")
        lowest = merged_boards(added)
        held = store.current("updates", BOARD_SCHEMA, ["product_id"]).where(F.col("rank") > 0)
        held = held.join(added.select("product_id").distinct(), "product_id", "left_semi")
        again = self._log_upto(changes.sparkSession, upto).join(lost, "product_id", "left_semi")
        # Products that lost a sale have no part in the first two.
        rows = merged_boards(lowest.drop("rank").unionByName(held.drop("rank")).unionByName(again))
        left = lost.join(rows, "product_id", "left_anti").select("product_id", F.lit(0).alias("rank"))
        return store.updating("updates", BOARD_SCHEMA, ["product_id"], rows.unionByName(left, allowMissingColumns=True))

    def start_board(self, available_now: bool = True) -> StreamingQuery:
        return self._follow("boards", self._update_boards, available_now)

    # ---- leader ------------------------------------------------------------
    def _update_leaders(self, store: Batches, changes: DataFrame, upto: int) -> dict[str, DataFrame]:
        """The records of all sales whose leader is new or another than published, and of each product's last sale.

        Leaders run on from the lowest sale of earlier stretches of time, so only
        the log from the stretch of the earliest change on is read. The first batch
        has nothing published to compare with: every sale gets its record.
        """
        stretch = stretch_of(F.col("timestamp"), STRETCH_SECONDS)
        sale = ["price", *ENTRY_ORDER, "product_name"]

        def lows(rows: DataFrame) -> DataFrame:
            return rows.groupBy("product_id", stretch.alias("stretch")).agg(F.min(F.struct(*sale)).alias("low")).select(
                "product_id", "stretch", "low.*")

        def records(led: DataFrame, *also: Column) -> DataFrame:
            value = F.to_json(F.struct("id", "description", "price"))
            return led.select(F.col("partition").alias("sale_partition"), F.col("offset").alias("sale_offset"),
                              F.col("timestamp").alias("sale_timestamp"), F.col("id").alias("key"), value.alias("value"), *also)

        in_order = ["key", F.col("value").isNotNull(), "sale_timestamp", "sale_partition", "sale_offset"]
        if store.last() < 0:
            every = self._log_upto(changes.sparkSession, upto)
            led = boards.running_leader_rows(split_ranges(every, "product_id"))
            return {"records": records(led).sortWithinPartitions(*in_order),
                    **store.updating("marks", MARK_SCHEMA, ["product_id", "stretch"], lows(every))}
        touched = changes.groupBy("product_id").agg(F.min(stretch).alias("since")).persist()
        first = touched.agg(F.min("since")).head()[0] or 0
        begin = F.timestamp_micros(F.lit(first * STRETCH_SECONDS * 1_000_000))
        later = self._log_upto(changes.sparkSession, upto).where(F.col("timestamp") >= begin)
        later = later.join(touched, "product_id").where(stretch >= F.col("since")).drop("since")

        marks = lows(later)
        held = store.current("marks", MARK_SCHEMA, ["product_id", "stretch"]).join(touched, "product_id")
        emptied = held.where(F.col("stretch") >= F.col("since")).join(marks, ["product_id", "stretch"], "left_anti").select(
            "product_id", "stretch")
        carried = held.where((F.col("stretch") < F.col("since")) & F.col("price").isNotNull()).groupBy("product_id").agg(
            F.min(F.struct(*sale)).alias("low")).select("product_id", "low.*", F.lit(True).alias("_carried"))

        rows = later.select("product_id", *sale, F.lit(False).alias("_carried")).unionByName(carried)
        led = boards.running_leader_rows(rows.withColumn(KEY_RANGE, stretch)).join(
            carried.select(*topics.RECORD_ID, "_carried"), topics.RECORD_ID, "left")
        now = records(led, F.coalesce("_carried", F.lit(False)).alias("_carried"))
        ids = ["sale_partition", "sale_offset"]
        published = store.current("records", RECORD_SCHEMA, ids).where(F.col("sale_timestamp") >= begin)
        published = published.join(touched.select(id_text(F.col("product_id")).alias("key"), "since"), "key").where(
            stretch_of(F.col("sale_timestamp"), STRETCH_SECONDS) >= F.col("since")).drop("since")
        # A sale that moved to another product has a new record there and none here.
        gone = published.where(F.col("value").isNotNull()).join(now, ids, "left_anti").withColumn(
            "value", F.lit(None).cast("string"))
        latest = F.row_number().over(Window.partitionBy("key").orderBy(
            F.desc("sale_timestamp"), F.desc("sale_partition"), F.desc("sale_offset"))) == 1
        compared = now.withColumn("_latest", latest).join(
            published.select(*ids, F.col("key").alias("_key"), F.col("value").alias("_value")), ids, "left")
        same = F.col("value").eqNullSafe(F.col("_value")) & F.col("key").eqNullSafe(F.col("_key"))
        # Each product's last sale is published again, so that its key ends with its leader.
        fresh = compared.where((~same & ~F.col("_carried")) | F.col("_latest")).select(*gone.columns)
        return {"records": gone.unionByName(fresh).sortWithinPartitions(*in_order), **store.updating(
            "marks", MARK_SCHEMA, ["product_id", "stretch"], marks.unionByName(emptied, allowMissingColumns=True))}

    def start_leaders(self, available_now: bool = True) -> StreamingQuery:
        return self._follow("leaders", self._update_leaders, available_now)

    def _start(self, stream: DataFrame, name: str, handle: Callable, available_now: bool) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", self.path("checkpoints/" + name))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        q = writer.start()
        self.queries.append(q)
        return q

    # ---- lifecycle ---------------------------------------------------------
    def run_available(self, summary: bool = True, board: bool = True, leaders: bool = True) -> "SalesStreamJob":
        """Process everything available now: enrich first, then the chosen queries over the log."""
        prepare_session(self.spark)
        self.start_enrich().awaitTermination()
        if self._batches("log").last() < 0:
            return self
        chosen = [(summary, self.start_summary), (board, self.start_board), (leaders, self.start_leaders)]
        for q in [start() for wanted, start in chosen if wanted]:
            q.awaitTermination()
        return self

    def start_continuous(self) -> list[StreamingQuery]:
        """Start all queries with a processing-time trigger; ``stop`` ends them together."""
        prepare_session(self.spark)
        fs, log = file_system(self.spark, self.path("log"))
        fs.mkdirs(log)  # the readers of the log need its folder before the first batch is there
        try:
            for start in (self.start_enrich, self.start_summary, self.start_board, self.start_leaders):
                start(False)
        except Exception:
            self.stop()
            raise
        return self.queries

    def stop(self) -> None:
        for q in self.queries:
            q.stop()
        self.queries.clear()

    # ---- compaction --------------------------------------------------------
    def compact(self) -> None:
        """Write anew, in few files, what still counts of all batches so far; results and later batches stay the same.

        Of the log, the last state of every sale counts, and of all other tables the
        last rows of every key. Run it while the queries are stopped.
        """
        log = self._batches("log")
        states = log.read("log", LOG_SCHEMA).where(F.col("change") >= 0)
        if len(log.parts("log")) > 1:
            last = F.max("batch_id").over(Window.partitionBy(*topics.RECORD_ID))
            states = log.read("log", LOG_SCHEMA).withColumn("_last", last).where(
                (F.col("batch_id") == F.col("_last")) & (F.col("change") >= 0)).drop("_last").repartitionByRange("timestamp")
        # Of a single batch every sale counts as it is: its small files are read together and written as few.
        tables = {"log": states,
                  "rejected": log.read("rejected", REJECTED_SCHEMA).dropDuplicates(["topic", *topics.RECORD_ID])}
        kept = {"log": [("versions", VERSION_SCHEMA, VERSION_KEY)], "summaries": [("updates", SUMMARY_SCHEMA, ["id"])],
                "boards": [("updates", BOARD_SCHEMA, ["product_id"])],
                "leaders": [("marks", MARK_SCHEMA, ["product_id", "stretch"]),
                            ("records", RECORD_SCHEMA, ["sale_partition", "sale_offset"])]}
        for name, parts in kept.items():
            store = self._batches(name)
            if store.last() >= 0:
                rows = {t: store.current(t, schema, keys, numbered=True) for t, schema, keys in parts}
                store.compact(store.last(), rows | (tables if name == "log" else {}))

    def changelogs(self) -> DataFrame:
        """Both changelogs with the last record of each key: topic, key, value."""
        summary = F.to_json(F.struct(*SUMMARY_COLUMNS))
        leader = F.to_json(F.struct("id", "description", "price"))
        return self.summaries().select(F.lit("salesman-sales-average").alias("topic"), id_text(F.col("id")).alias("key"),
                                       summary.alias("value")).unionByName(
            self.leaders().select(F.lit("high-sales-product").alias("topic"), F.col("id").alias("key"), leader.alias("value")))

    # ---- served tables -----------------------------------------------------
    def enriched_log(self) -> DataFrame:
        return self._log_upto(self.spark)

    def versions(self) -> DataFrame:
        """Every salesman and product version received so far, with the time it was in force."""
        kept = self._batches("log").current("versions", VERSION_SCHEMA, VERSION_KEY)
        return kept.where(F.col("kind") == decode.UPSERT).select(
            "topic", "partition", "offset", "key", "id", "name", "valid_from", "valid_to")

    def summary_updates(self) -> DataFrame:
        return self._batches("summaries").read("updates", SUMMARY_SCHEMA).where(F.col("sales_count") > 0).drop("last")

    def board_updates(self) -> DataFrame:
        return self._batches("boards").read("updates", BOARD_SCHEMA).where(F.col("rank") > 0)

    def summaries(self) -> DataFrame:
        kept = self._batches("summaries").current("updates", SUMMARY_SCHEMA, ["id"])
        return kept.where(F.col("sales_count") > 0).select(*SUMMARY_COLUMNS)

    def boards(self) -> DataFrame:
        kept = self._batches("boards").current("updates", BOARD_SCHEMA, ["product_id"])
        return kept.where(F.col("rank") > 0).drop(*ENTRY_ORDER)

    def rejected(self) -> DataFrame:
        """Unusable records of all three topics, as the stream met them."""
        met = self._batches("log").read("rejected", REJECTED_SCHEMA).drop("batch_id")
        return met.dropDuplicates(["topic", "partition", "offset"])

    def leader_records(self) -> DataFrame:
        """The leader changelog topic: all records in the batches that published them."""
        return self._batches("leaders").read("records", RECORD_SCHEMA)

    def leaders(self) -> DataFrame:
        """The last record of every product in the leader changelog topic: its leader over all sales so far."""
        order = F.struct("batch_id", F.col("value").isNotNull(), "sale_timestamp", "sale_partition", "sale_offset")
        last = self.leader_records().groupBy("key").agg(topics.last_in_order(F.col("value"), order).alias("value"))
        return last.where(F.col("value").isNotNull()).select(F.from_json("value", LEADER_VALUE_SCHEMA).alias("v")).select("v.*")

    def leader_changelog(self) -> DataFrame:
        """The last record of every enriched sale: its product's leader after it."""
        last = self._batches("leaders").current("records", RECORD_SCHEMA, ["sale_partition", "sale_offset"])
        return last.where(F.col("value").isNotNull()).select(
            "sale_partition", "sale_offset", "key", F.from_json("value", LEADER_VALUE_SCHEMA).alias("v")).select(
            "sale_partition", "sale_offset", "key", "v.description", "v.price")
