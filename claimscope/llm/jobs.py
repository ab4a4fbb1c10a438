"""Jobs over the text tables: each takes (spark, tables_dir) and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm import (archives, byte_bpe, decontamination, languages, licenses, main_text, near_duplicates, quality_rules, repeats,
                            sharding, token_files, vector_codes)
from claimscope.sources.tables import read_table
from claimscope.sources.workspace import new_run_dir

SHARDS = 24
END_ID = 1
ARCHIVED_AT = "20200101000000"  # the pages carry no crawl time
RECORD_OVERHEAD = 8  # bytes that a stored document takes beside its text


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one more."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + RECORD_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.number_slots(sharding.place(docs, sharding.ShardTree.even(SHARDS)),
                                   ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether the base check and the learned rules keep it."""
    judged = quality_rules.judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rejected_by")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in a passage of a benchmark item, and the items found."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    runs, leak = F.col("leak.hit_words"), F.col("leak")
    n_hit = F.aggregate(runs, F.lit(0), lambda total, x: x - total)  # ends less firsts, as the signs alternate
    return found.select("doc_id", leak["n_words"].alias("n_words"), n_hit.cast("long").alias("n_hit"),
                        F.size(leak["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(leak["items"], ","), 256).alias("items_sha256"),
                        (F.size(runs) > 0).alias("contaminated"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Text of a tokenizer file; the folder is by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_documents(spark: SparkSession, tables_dir: str, ranks: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Byte-level BPE ids of every document, and the text that they decode to, as digests."""
    tokens = byte_bpe.read_ranks(tokenizer_file(ranks).splitlines())
    encoded = byte_bpe.encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokens)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def write_token_files(spark: SparkSession, tables_dir: str, definition: str = "word_bpe_49k.json") -> DataFrame:
    """Write the token ids of all documents to binary files and report each document as read back from them."""
    path = new_run_dir(spark, "tokens")
    token_files.write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_file(definition), END_ID)
    read = token_files.read_tokens(spark, path).select(
        "doc_id", "file", "start_in_file", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return read.join(token_files.file_starts(spark, path), "file").select(
        "doc_id", (F.col("file_start") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert every page from an ARC record to a WARC record and report each record as read back."""
    pages = read_table(spark, tables_dir, "pages")
    arc = archives.arc_record(F.col("url"), F.lit(ARCHIVED_AT), F.col("html"), version=2)
    records = archives.convert(pages.select(F.col("page_id").alias("key"), arc.alias("arc")))
    path = new_run_dir(spark, "warc")
    archives.write_warc(archives.mark_revisits(records), path)
    return archives.read_warc(spark, path, with_payload=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Component of near duplicates of every document; the document with the smallest id of each is kept."""
    found = near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when text of 200 bytes or more that stands elsewhere is removed."""
    found = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("repeats", F.lit(0), lambda total, x: x - total)  # ends less firsts, as the signs alternate
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        n_removed.cast("long").alias("n_removed"), (F.size("repeats") / 2).cast("long").alias("n_spans"),
                        F.sha2("kept_bytes", 256).alias("kept_sha256"))


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    model = main_text.train(main_text.sample_pages(pages))
    return main_text.extract(pages, model).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled documents; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = languages.train(languages.sample_passages(docs.where(~held_out)))
    return languages.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def encode_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code of every embedding, its error, the error of all embeddings with its label, and the codebooks' digest."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", "embedding")
    codes, books = vector_codes.encode(vectors, new_run_dir(spark, "vector-codes"))
    numbers = ",".join(str(x) for book in books for x in book.ravel())
    by_label = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("entries", lambda x: F.lower(F.lpad(F.hex(x), 2, "0"))), "")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.sha2(F.lit(numbers).cast("binary"), 256).alias("codebooks_sha256"))


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document's notices resemble, with the best likeness."""
    found = licenses.find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_notices"),
                        F.array_sort(F.array_distinct("licenses.license")).alias("licenses"),
                        F.array_max("licenses.likeness").alias("likeness"))
