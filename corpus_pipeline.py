"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the tables, and returns a DataFrame. ``run`` writes each result as
Parquet below the folder in ``spark.checkpoint.dir`` and reads it back as the next
stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetron.llm import stages
from telemetron.session import checkpoint_frame

STAGES = [
    ("drop poor documents", stages.drop_poor),
    ("drop exact copies", stages.drop_exact_copies),
    ("drop near copies", stages.drop_near_copies),
    ("mix sources", stages.mix_sources),
    ("encode tokens", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = checkpoint_frame(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
