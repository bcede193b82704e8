"""One job per question about the corpus: functions of (spark, folder) that return a DataFrame.

``folder`` holds the tables ``documents``, ``labels``, ``embeddings`` and ``benchmark``. Tokenizer
files are read from the folder that TOKENIZER_DIR names, unless one is given.
"""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_bpe,
    language_id,
    mixing,
    permutation_index,
    pseudonyms,
    ranked_search,
    recurrent_lm,
    simhash,
    token_counts,
    toxicity,
)
from .line_dedup import LineIndex
from .tables import fold, read

TOXIC_SCORE = 0.7
TOKEN_LIMIT = 4096
#: The mix: weights of the sources in turn, its size against the corpus, and how often a document may repeat.
MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS = [3.0, 1.0, 2.0], 1.5, 2.0
#: Where a session names the secret key of the pseudonyms.
KEY_SETTING = "spark.ledgerline.pseudonym.key"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The session's key; without one, a warning and a published default that links values but keeps no secret."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(f"{KEY_SETTING} is not set: anyone can undo these pseudonyms", stacklevel=2)
    return key or "ledgerline"


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizers))
    encoded = byte_bpe.encode(read(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth one, by Euclidean distance."""
    vectors = read(spark, folder, "embeddings")
    found = permutation_index.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
    return found.select("query_id", "rank", "vec_id", F.col("distance").alias("score"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the personal data in their texts replaced, and how many values that were."""
    return pseudonyms.pseudonymise(read(spark, folder, "documents"), pseudonym_key(spark), count="n_pseudonyms")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a third of them are held out from training."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(fold(F.col("doc_id"), 3) != 1)
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"), "toxic_spans")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; the labels of a third of them are held out from training."""
    docs = read(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    dictionaries = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"),
        F.col("lang_accepted").alias("accepted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest doc_id among its near-duplicates."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and sentencepiece tokens of every document, and whether it exceeds the context of 4,096 tokens."""
    with open(tokenizer_file("piece_bpe_32k.model", tokenizers), "rb") as file:
        model = file.read()
    docs = read(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return token_counts.count_tokens(docs, model).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all sources by weight takes of every document."""
    return mixing.mix_counts(read(spark, folder, "documents"), MIX_WEIGHTS, MIX_SHARE, MIX_EPOCHS)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every document; a fifth of them are held out from training."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 1
    model, rest = recurrent_lm.learn(docs.where(~held_out))
    return recurrent_lm.score(docs, model, rest).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                        "train_tokens", "base_score", "score")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them other documents repeat, and a digest of the text without those."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return LineIndex.of(docs).clean(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to every benchmark item, where leaked benchmark text would show."""
    return ranked_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
