"""The operators applied to the tables of a data folder.

Each function takes the session and the folder that holds ``documents``,
``embeddings`` and ``labels``, works on all rows and whole texts, and returns
one row per document or vector unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.llm import (
    bpe,
    divergence,
    exact,
    fill_middle,
    license_scan,
    line_rules,
    mixing,
    neighbours,
    quality,
    repeats,
    secret_scan,
    simhash,
    toxicity,
)

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts of the three base kinds, a digest of their spans, and all spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    base = ("assign", "access", "hex")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(number, base)
    listed = secret_scan.written(F.filter("spans", lambda s: s["kind"].isin(*base)))
    written = secret_scan.written(F.col("spans")).alias("spans")
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(listed, 256).alias("base_sha256"), written)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weights 3, 1 and 2 takes of each document."""
    return mixing.taken_words(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def _held_out(folds: int, fold: int):
    return lambda doc_id: F.crc32(doc_id.cast("string")) % folds == fold


def _predicted(scores: DataFrame, held_out, threshold: float) -> DataFrame:
    return scores.select(
        F.col("id").alias("doc_id"),
        held_out(F.col("id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; a third of the ids is never learned from."""
    held_out = _held_out(3, 1)
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return _predicted(toxicity.score_toxicity(docs, labels, lambda i: ~held_out(i)), held_out, 0.7)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality; a fifth of the ids is never learned from."""
    held_out = _held_out(5, 0)
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    return _predicted(quality.score_quality(docs, labels, lambda i: ~held_out(i)), held_out, 0.3)


def group_by_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents: three-word shingles, at most three differing bits."""
    found = simhash.simhash_components(table(spark, folder, "documents"), shingle=3, distance=3)
    digits = F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint")
    return found.select(F.col("id").alias("doc_id"), digits, "component_id")


def round_trip_tokens(spark: SparkSession, folder: str, rank_file: str | None = None) -> DataFrame:
    """Encode each document to token ids and decode them again, with digests of both.

    The rank file defaults to the many-language one in the folder ``TOKENIZER_DIR``.
    """
    ranks = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = bpe.encode_documents(table(spark, folder, "documents"), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    encoded = encoded.select("id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), "ids")
    decoded = bpe.decode_documents(encoded, ranks)
    return decoded.select(F.col("id").alias("doc_id"), "n_tokens", "ids_sha256", F.sha2("data", 256).alias("decoded_sha256"))


def group_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which document of each group stays."""
    text: Column = F.coalesce("text", F.lit(""))
    found = exact.exact_duplicates(table(spark, folder, "documents"), carry={"text_sha256": F.sha2(text, 256)})
    return found.withColumnRenamed("id", "doc_id")


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in documents, one row per document and notice found."""
    return license_scan.find_licenses(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere."""
    found = repeats.remove_repeats(table(spark, folder, "documents"), length=200)
    removed = (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed")
    runs = F.size("spans").cast("long").alias("n_spans")
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed, runs, F.sha2("kept", 256).alias("kept_sha256"))


def group_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return neighbours.embedding_components(table(spark, folder, "embeddings"), least=0.98).withColumnRenamed("id", "vec_id")


def fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Documents cut at two line breaks with their parts rearranged: lengths and digests of output and restored text."""
    found = fill_middle.fill_in_middle(table(spark, folder, "documents"), unit="line", seed=7, percent=100, suffix_first=50)
    back = fill_middle.restored(F.col("output"), F.col("form"))
    return found.select(
        F.col("id").alias("doc_id"),
        "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(back, 256).alias("restored_sha256"),
    )


def apply_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules once lines that their source repeats are taken out."""
    found = line_rules.apply_line_rules(table(spark, folder, "documents"), host_col="source")
    removed = F.size("removed").cast("long").alias("n_removed_lines")
    return found.withColumnRenamed("id", "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        removed, F.col("removed_words").alias("n_removed_words"),
    )


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the term frequencies of the sources of each language lie apart, and by which terms."""
    return divergence.source_divergence(table(spark, folder, "documents"))
