"""Turns raw documents into packed training sequences, a stage at a time.

Each stage takes all that the one before it kept, and is written to the shared folder before
the next one reads it, so an executor lost later costs no earlier stage. All stages but the
last return the columns of ``documents``.

    python corpus_pipeline.py TABLES_DIR
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourcetags.llm import decontamination, packing, privacy, quality, shingle_join
from sourcetags.llm.numbering import in_parts
from sourcetags.session import run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents whose lines are mostly junk, as learnt from the table ``labels``."""
    return quality.good_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each class that shares most of its 5-word shingles."""
    return shingle_join.one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the table ``benchmark``."""
    return decontamination.clean_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data in the texts by its kind, and removes words that disclose it."""
    return privacy.sanitised(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's tokens, with a checksum and their place in sequences of 1024."""
    pieces = packing.token_pieces(docs)
    return packing.pack(in_parts(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids")))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.getOrCreate(), sys.argv[1]).show()
