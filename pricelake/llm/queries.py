"""The operators applied to the tables of a folder, each with its production settings.

Every function takes the session and the folder that holds the tables, reads whole tables,
and returns one row per document, page or vector.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import bpe, decontamination, embeddings, language, licenses, quality, rules, search, simhash, token_files, toxicity, warc
from pricelake.llm.text import held_out, small_batches
from pricelake.session import checkpoint_dir, materialize
from pricelake.sources import tables


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A whole table, in a session whose Python tasks get few rows at a time."""
    small_batches(spark)
    return tables.read_table(spark, tables_dir, name)


def _joined(items: Column) -> Column:
    return F.array_join(items, ",")


def _folder(spark: SparkSession, name: str) -> str:
    """A new folder in the shared one, for files of this run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat benchmark passages, and how many of their words are hit."""
    found = decontamination.contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(_joined(F.col("items")).cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    profiles = language.language_profiles(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify(docs, profiles)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints nearly agree."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back as captures."""
    return pages_in(warc.read_records(warc.write_archives(read_table(spark, tables_dir, "pages"), _folder(spark, "warc"))))


def pages_in(records: DataFrame) -> DataFrame:
    """The pages of archived records, with length and digest of each payload as it was read. A
    revisit has those of the response that it refers to, and nulls if that is missing."""
    body = F.when(F.col("record_type") == "response", F.col("payload"))
    # Measured once and written without the bodies, so that the archives are not parsed again for each join.
    measured = records.select(
        "record_id", "record_type", "concurrent_to", "refers_to", "target_uri", "payload_digest",
        F.when(F.col("record_type") == "metadata", F.col("payload")).alias("payload"), F.octet_length(body).cast("long").alias("size"), F.sha1(body).alias("sha1"),
    )
    measured = materialize(measured, "warc-records")
    about = F.str_to_map(F.trim(F.col("metadata.payload").cast("string")), F.lit("\r\n"), F.lit(": "))
    named = warc.captures(measured).select("record_id", "response.record_type", F.coalesce("response.refers_to", "record_id").alias("kept_in"), about.alias("about"))
    pages = named.select("record_id", "record_type", "kept_in", F.expr("try_cast(about['page-id'] as long)").alias("page_id"))
    bodies = measured.where("record_type = 'response'").select("record_id", "size", "sha1").dropDuplicates(["record_id"])
    kept = pages.where("record_type = 'response'").select("record_id", F.col("page_id").alias("original")).dropDuplicates(["record_id"])
    kept = kept.join(bodies, "record_id").withColumnRenamed("record_id", "kept_in")
    return pages.join(kept, "kept_in", "left").select(
        "page_id", F.col("size").alias("payload_bytes"), warc.base32(F.col("sha1")).alias("payload_digest"), "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original")).alias("refers_to"),
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors that point almost the same way."""
    return embeddings.near_duplicates(read_table(spark, tables_dir, "embeddings"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of each document's toxicity, learned from two thirds of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    found = toxicity.toxicity_grades(docs, toxicity.fit(docs, labels.where(~held_out(F.col("doc_id")))))
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "severity", "grade", "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def token_file_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Documents as they stand in the token files written from them."""
    with open(tokenizer_file("byte_bpe_50k.json", tokenizers), encoding="utf-8") as file:
        source = file.read()
    parts = token_files.write_token_files(read_table(spark, tables_dir, "documents"), source, _folder(spark, "tokens"))
    return token_files.read_token_files(parts).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    found = quality.quality_scores(docs, quality.fit(docs, labels.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Documents encoded by byte-level BPE and decoded again."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))
    found = bpe.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return found.select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(F.col("tokens"), ranks), 256).alias("decoded_sha256"),
    )


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licenses each document names, and where."""
    found = licenses.license_mentions(read_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        _joined(F.col("phrase_labels")).alias("base_labels"), _joined(F.col("labels")).alias("labels"), "score",
    )


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, by rare shared terms."""
    return search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of each document, whether it fails fixed limits, and whether it also passes the
    rules learned from two thirds of the quality labels."""
    statistics = materialize(rules.with_features(rules.text_statistics(read_table(spark, tables_dir, "documents"))), "text-statistics")
    labels = read_table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", (F.col("quality") == 0).alias("bad"))
    learned = rules.learn(statistics.join(labels, "doc_id"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & rules.passes(learned)).alias("kept"),
    )
