"""The operators of this package, applied to whole tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (curriculum, decontamination, language, near_duplicates, packing, page_text, quality,
                          sharding, token_files, token_scan, url_rules, whitening)
from tillroll.llm.tables import read_table
from tillroll.session import new_run_dir

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))

# Weights over training time: the largest fade out, the smallest come in.
SCHEDULES = (((0, 6), (1, 4)), ((0, 2), (1, 2)), ((0, 0), (0.5, 1), (1, 2)))

VOCABULARY = "word_bpe_49k.json"
SEPARATOR = 49407  # <|endoftext|>, which no text is encoded to


def tokenizer_file() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document consists of passages of the benchmark items."""
    index = decontamination.build_index(read_table(spark, tables_dir, "documents"))
    matches = decontamination.search(index, read_table(spark, tables_dir, "benchmark"))
    return decontamination.contamination(index, matches).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document's text and whether the quality rules keep it."""
    return quality.quality_report(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "removed_share")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages the URL rules allow, and the rule that decides."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    filters = language.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.predict(docs, filters).alias("found")).select(
        "doc_id", "held_out", "found.*")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of each web page."""
    return page_text.extract_text(read_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_shared_lines")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, counted in flat files of all documents' ids."""
    path = new_run_dir(spark, "flat-tokens")
    contents = token_scan.write_flat_files(read_table(spark, tables_dir, "documents"), path,
                                           tokenizer_file(), SEPARATOR)
    found = token_scan.scan_flat_files(spark, path, SEPARATOR)
    return contents.join(found, ["file", "ordinal"]).select("doc_id", "file", "ordinal", "start", "n_tokens")


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files and check what they hold."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file())
    return token_files.digest(token_files.read_token_files(spark, path))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, close in language, source and length."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", "lang", "source", F.length("text").alias("length"),
                       (F.octet_length(text) + 1).alias("bytes"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(docs, "doc_id", ["lang", "source", "length"], F.col("bytes"), 16,
                                  keep=["text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of training sequences with an even mixture."""
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer_file()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), width=4)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's place on the first 16 principal components, a row for each."""
    places = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found")
    return whitening.whiten(read_table(spark, tables_dir, "embeddings")).select(
        "vec_id", "n", "deviation", "identity_error", places).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "found.whitened", "found.explained", "identity_error")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a training mix of all sources takes."""
    plan = curriculum.plan_mix(read_table(spark, tables_dir, "documents"), SCHEDULES)
    taken = curriculum.training_order(plan, SCHEDULES).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return plan.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
