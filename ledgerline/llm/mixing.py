"""Mix sources of documents to target weights by capped water-filling.

Every source is due a share of the mix by its weight. A source that would have to
repeat its documents too often is clamped there, and what it leaves over is dealt
to the others by weight, until no source is above its cap. A source then takes
whole repetitions of all its documents and, for the rest, a seeded sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.reports import with_position
from .tables import keep

SEED = 17
#: Slices of a source's sampling order whose sizes are summed before single documents are looked at.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; zero for a null text.

    With every run of white space as one space and none at the ends, the words are
    one more than the spaces.
    """
    even = F.trim(F.regexp_replace(text, r"[\x09-\x0D\x20]+", " "))
    spaces = F.length(even) - F.length(F.replace(even, F.lit(" ")))
    return F.coalesce(spaces + (even != "").cast("int"), F.lit(0)).cast("bigint")


def _draw(seed: int) -> Column:
    """A document's place in the seeded sampling order, from 0 up to 2^63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def fill(sources: DataFrame, total: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to sources (``source_size``, ``weight``), sharing ``total`` between them.

    The level is what a source gets for a weight of 1. It rises as sources reach
    ``max_epochs`` times their size; only sums over all sources leave Spark. If all
    are clamped, the mix is smaller than ``total``.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        left = sources.agg(F.sum(F.when(full, cap)).alias("held"), F.sum(F.when(~full, F.col("weight"))).alias("open"),
                           F.count(F.when(full, 1)).alias("clamped")).head()
        if left["clamped"] == clamped or not left["open"]:
            break
        level, clamped = (total - (left["held"] or 0.0)) / left["open"], left["clamped"]
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)))


def plan(sizes: DataFrame, weights: DataFrame, mix_share: float, max_epochs: float, seed: int = SEED) -> DataFrame:
    """For each source: ``source_size``, ``target``, ``whole`` repetitions and the ``last_draw`` of the sample.

    ``sizes`` has ``source``, ``size`` and ``draw`` of every document. The sample takes
    documents in the order of their draws until the next one would lead further from
    the target. Sizes are summed by slices of that order first, so only the documents
    of one slice per source are ever put in order.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    shares = keep(totals.join(weights, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "mix-sources")
    total = shares.agg(F.sum("source_size")).head()[0] or 0.0
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    filled = fill(shares, total * mix_share, max_epochs).withColumn("whole", F.floor(epochs + 1e-12))
    filled = keep(filled.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")), "mix-targets")

    part = F.shiftright(F.col("draw"), 63 - (SLICES.bit_length() - 1))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (sizes.groupBy("source", part.alias("slice")).agg(F.sum("size").alias("held"))
              .withColumn("before", F.coalesce(F.sum("held").over(before), F.lit(0))))
    targets = filled.select(F.col("source").alias("of"), "rest")
    split = keep(slices.join(targets, F.col("source").eqNullSafe(F.col("of")))
                 .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("held") >= F.col("rest")))
                 .select("of", "slice", "before", "rest"), "mix-slices")
    running = Window.partitionBy("source").orderBy("draw").rowsBetween(Window.unboundedPreceding, -1)
    single = (sizes.join(split, F.col("source").eqNullSafe(F.col("of")) & (part == F.col("slice")))
              .withColumn("taken", F.col("before") + F.coalesce(F.sum("size").over(running), F.lit(0)))
              .where(F.col("taken") + F.col("size") / 2 <= F.col("rest"))
              .groupBy("source").agg(F.max("draw").alias("last")))
    edge = split.join(single, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.col("of").alias("edge_of"), F.coalesce("last", F.shiftleft(F.col("slice"), 63 - (SLICES.bit_length() - 1)) - 1)
        .alias("last_draw"))
    planned = filled.join(edge, F.col("source").eqNullSafe(F.col("edge_of")), "left").select(
        "source", "source_size", "target", "whole", F.coalesce("last_draw", F.lit(-1)).alias("last_draw"))
    return keep(planned, "mix-plan")


def cycled_weights(documents: DataFrame, weights: list[float]) -> DataFrame:
    """The weight ``of`` each source: ``weights`` repeated over the sources in code point order, null last."""
    placed = with_position(documents.select(F.col("source").alias("of")).distinct(), [F.col("of").asc_nulls_last()])
    turn = ((F.col("position") - 1) % len(weights) + 1).cast("int")
    return placed.select("of", F.element_at(F.lit([float(w) for w in weights]), turn).alias("weight"))


def repetitions() -> Column:
    """How often a document joined with its source's plan is taken."""
    return (F.col("whole") + (F.col("draw") <= F.col("last_draw")).cast("bigint")).cast("bigint")


def mix_sizes(docs: DataFrame, weights: list[float], mix_share: float, max_epochs: float,
              seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The sizes of all documents (doc_id, source, size, draw) and the plan of their sources."""
    sizes = keep(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _draw(seed).alias("draw")),
                 "mix-sizes")
    return sizes, plan(sizes, cycled_weights(sizes, weights), mix_share, max_epochs, seed)


def mix_counts(docs: DataFrame, weights: list[float], mix_share: float = 1.0, max_epochs: float = 4.0,
               seed: int = SEED) -> DataFrame:
    """What the mix takes: doc_id, size, source_size, target and ``taken`` words, repeats counted.

    ``mix_share`` is the size of the mix against that of all documents. A null text
    has size 0, a null source is a source of its own, and repeated rows count as
    documents that share their draw. Reruns agree for the same ``seed``.
    """
    sizes, planned = mix_sizes(docs, weights, mix_share, max_epochs, seed)
    planned = planned.withColumnRenamed("source", "of")
    return sizes.join(planned, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", F.col("source_size").cast("bigint").alias("source_size"), "target",
        (F.col("size") * repetitions()).alias("taken"))


def mix(docs: DataFrame, weights: list[float], mix_share: float = 1.0, max_epochs: float = 4.0,
        seed: int = SEED) -> DataFrame:
    """The mixed documents: all columns of ``docs``, each row as often as the mix takes it."""
    _, planned = mix_sizes(docs, weights, mix_share, max_epochs, seed)
    planned = planned.withColumnRenamed("source", "_of").select("_of", "whole", "last_draw")
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("_source"), _draw(seed).alias("draw"))
    taken = rows.join(planned, F.col("_source").eqNullSafe(F.col("_of"))).select("row", repetitions().alias("times"))
    copies = taken.where(F.col("times") > 0).select(
        "row", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("times"))).alias("copy"))
    return copies.select("row.*")
