"""From raw documents to token ids for training, in five stages.

Toxic documents go, one document of every group of near-duplicates stays,
personal data is replaced by pseudonyms, sources are mixed to their weights, and
the texts are encoded. Each stage reads what the one before has written. Columns
beyond those of the documents table pass through all stages but the last, whatever
their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, mixing, pseudonyms, simhash, toxicity
from ledgerline.llm.queries import (
    MIX_EPOCHS,
    MIX_SHARE,
    MIX_WEIGHTS,
    TOXIC_SCORE,
    pseudonym_key,
    tokenizer_file,
)
from ledgerline.llm.tables import keep, read


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; those without text stay."""
    field = toxicity.train(docs, read(spark, sf_dir, "labels"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    return toxicity.score(rows, field).where(F.col("toxicity") < TOXIC_SCORE).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group; rows without an id cannot be compared and stay.

    Different documents may share an id: rows are told apart by id and content.
    """
    named = docs.where(F.col("doc_id").isNotNull()).select(
        F.struct("*").alias("row"), "doc_id", "text", F.xxhash64(*docs.columns).alias("digest"))
    found = simhash.near_duplicates(named.select(F.struct("doc_id", "digest").alias("doc_id"), "text"))
    first = found.where(F.col("doc_id") == F.col("component_id")).select("doc_id.*").distinct()
    kept = named.join(first, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"])
    return kept.select("row.*").union(docs.where(F.col("doc_id").isNull()))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of its source takes it."""
    return mixing.mix(docs, MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, packed as little-endian unsigned 32-bit integers."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks).select("doc_id", "source", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each writing its result before the next begins."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
