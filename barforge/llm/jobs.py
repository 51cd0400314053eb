"""Corpus jobs: each takes ``(spark, folder)``, where ``folder`` holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm import bpe, fingerprints, importance, mixing, packing, perplexity, pseudonyms, quality_model, shingle_join, token_counts

# Labelled texts that the quality classifier learns from at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> bytes:
    """The multilingual byte-level vocabulary of the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the quality rules keep it."""
    return perplexity.judge(read(spark, folder, "documents"), ["doc_id"])


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    ranks = vocabulary()
    encoded = bpe.encode(read(spark, folder, "documents"), ranks, keep=["doc_id"])
    digests = encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        "ids",
    )
    decoded = bpe.decode(digests, ranks, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, by a model that has not seen every fifth labelled one."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read(spark, folder, "labels").where(~held_out & F.col("quality").isNotNull())
    sample = labels.select("doc_id", F.col("quality").alias("label")).orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    weights = quality_model.fit(docs.join(F.broadcast(sample), "doc_id"))
    scored = quality_model.score(docs, weights, ["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents have each token length, and what every context limit keeps."""
    docs = read(spark, folder, "documents")
    return token_counts.length_histogram(token_counts.token_lengths(docs, vocabulary(), []))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return shingle_join.near_copies(read(spark, folder, "documents"))


def compare_edited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.compare_edited(read(spark, folder, "documents"))


def pseudonymise_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal values replaced by pseudonyms.

    Pseudonyms made with different keys cannot be linked; see ``pseudonym_key``.
    """
    return pseudonyms.pseudonymise(read(spark, folder, "documents"), pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> str:
    """The key in the Spark setting ``spark.barforge.pseudonym.key``, or a new random one, whose pseudonyms link within one table only."""
    return spark.conf.get("spark.barforge.pseudonym.key", None) or secrets.token_hex(32)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of all documents, packed into rows of 2,048."""
    return packing.pack(read(spark, folder, "documents"), vocabulary())


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in an order that draws sources by the square root of their size."""
    docs = read(spark, folder, "documents")
    return mixing.mix(docs, mixing.tempered_weights(docs))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like the benchmark texts, drawn by noisy importance weights."""
    return importance.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
