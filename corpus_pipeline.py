"""From raw documents to token ids: judge, deduplicate, decontaminate, encode.

STAGES lists the steps in order. Each takes (spark, docs, tables_dir) and returns the documents it
keeps, with the columns of ``documents``; the last returns their token ids. ``run`` stores every
stage's result as Parquet before the next one reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm import byte_bpe, decontamination, near_duplicates, quality_rules, repeats
from claimscope.llm.jobs import tokenizer_file
from claimscope.sources.tables import read_table
from claimscope.sources.workspace import new_run_dir

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
RANKS = "byte_bpe_multi_50k.tiktoken"


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the base check or the learned quality rules reject."""
    judged = quality_rules.judge(docs.select(*COLUMNS), read_table(spark, tables_dir, "labels"))
    return judged.where("kept").select(*COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    found = near_duplicates.near_duplicates(docs)
    return docs.select(*COLUMNS).join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out text of 200 bytes or more that stands elsewhere too."""
    found = repeats.remove_repeats(docs.select(*COLUMNS), characters=True)
    return _recounted(found.withColumn("text", F.col("kept_bytes").cast("string")))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages of benchmark items."""
    return _recounted(decontamination.remove_leaks(docs.select(*COLUMNS), read_table(spark, tables_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    tokens = byte_bpe.read_ranks(tokenizer_file(RANKS).splitlines())
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "text", "lang", "source"), tokens)
    return encoded.select("doc_id", "lang", "source", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark passages", remove_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs, folder = read_table(spark, tables_dir, "documents"), new_run_dir(spark, "pipeline")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
