"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage is a function of (spark, docs, sf_dir) that returns what goes on. Its result is
written as Parquet and read again as the next stage's documents, so a failed run can start
over from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import without_benchmark
from ledgerline.llm.line_runs import without_repeated_lines
from ledgerline.llm.near_duplicates import without_near_duplicates
from ledgerline.llm.piece_encoding import encoded_and_decoded
from ledgerline.llm.quality_rules import good_documents, train_quality
from ledgerline.llm.storage import stored
from ledgerline.llm.vocabularies import tokenizer_file


def reject_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return good_documents(docs, train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that many documents share only in the latest of them."""
    shorter = without_repeated_lines(docs).drop("_n_lines", "_n_dropped")
    return shorter.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text decoded from them."""
    return encoded_and_decoded(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality rules", reject_poor_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's stored result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
