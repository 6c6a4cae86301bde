"""Stages of a corpus pipeline: documents in, the documents that go on out.

Every stage takes ``(spark, docs, folder)``. All but the last return the columns of
``docs``; an empty table of documents gives an empty one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetron.llm.bpe import decode_documents, encode_documents
from telemetron.llm.exact import exact_duplicates
from telemetron.llm.mixing import mixed_documents
from telemetron.llm.quality import score_quality
from telemetron.llm.queries import RANK_FILE
from telemetron.llm.simhash import simhash_components
from telemetron.session import checkpoint_frame

#: Documents whose probability of good quality is lower are left out.
GOOD = 0.3


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id isn't in ``dropped(id)``; rows without an id stay."""
    gone = dropped.where("id is not null").select("id").distinct()
    return docs.join(gone, docs["doc_id"] == gone["id"], "left_anti")


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects; it learns from the folder's labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return _without(docs, score_quality(docs, labels).where(F.col("score") < GOOD))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with equal texts only the one with the largest id goes on, once.

    Rows that repeat both an id and its text are copies too; of those without an id
    one goes on if no other row has the text.
    """
    named, nameless = docs.where("doc_id is not null"), docs.where("doc_id is null")
    found = exact_duplicates(named)
    rest = _without(named, found.where("not kept"))
    repeated = found.where("kept and group_size > 1").groupBy("id").agg(F.count("*").alias("n")).where("n > 1")
    if not repeated.isEmpty():
        again = repeated.select("id")
        same = rest["doc_id"] == again["id"]
        once = rest.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"])
        rest = rest.join(again, same, "left_anti").unionByName(once)
    if nameless.isEmpty():
        return rest
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest")
    alone = nameless.select(F.struct("*").alias("document"), digest).dropDuplicates(["digest"])
    alone = alone.join(named.select(digest), "digest", "left_anti").select("document.*")
    return rest.unionByName(alone)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates by SimHash, the document with the smallest id goes on."""
    found = simhash_components(docs, shingle=3, distance=3)
    return _without(docs, found.where("id <> component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as a mix with weights 3, 1 and 2 of their sources takes them, shuffled by shard."""
    return mixed_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``(doc_id, ids, text_sha256, decoded_sha256)``: the token ids of every document, by the rank file in ``TOKENIZER_DIR``.

    The ids are decoded again; the digests of text and decoded bytes are equal unless
    encoding lost something.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    # Stored in between, so a task never runs a worker for each of the two.
    encoded = checkpoint_frame(encode_documents(docs, ranks, carry={"text_sha256": digest}), "encoded")
    decoded = decode_documents(encoded.withColumn("again", F.col("ids")), ranks, ids_col="again")
    return decoded.select(F.col("id").alias("doc_id"), "ids", "text_sha256", F.sha2("data", 256).alias("decoded_sha256"))
