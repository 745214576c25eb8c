"""From raw documents to token ids: quality, language, near-duplicates, benchmarks, encoding.

Each stage takes the session, the documents that the stage before kept, and the folder of
tables, and returns the documents it keeps with their columns unchanged; the last one adds
their token ids. ``run`` writes each stage's result to the checkpoint folder and reads it back.

The stages tell documents apart by id and text, so a missing id, or one that different texts
share, costs no document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.llm import bpe, decontamination, language, quality, simhash
from pricelake.llm.queries import read_table, tokenizer_file
from pricelake.llm.text import small_batches
from pricelake.session import materialize

# Rejecting needs more certainty than predicting, so that clean documents stay.
MIN_QUALITY = 0.1
# Share of the largest distance that a text must stay below the nearest language profile.
MIN_LANGUAGE_FIT = 0.1


def _row_key() -> Column:
    """Id and text of a document in one string, in the order of the ids; missing ids come last."""
    place = F.lpad((F.col("doc_id").cast("decimal(20)") + F.lit(str(1 << 63)).cast("decimal(20)")).cast("string"), 20, "0")
    return F.concat(F.coalesce(place, F.lit("none")), F.lit(":"), F.hex(F.xxhash64("text")))


def _keyed(docs: DataFrame) -> DataFrame:
    """Keys in place of ids, with the texts, as the operators take them."""
    return docs.select(_row_key().alias("doc_id"), "text")


def _keep(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose key is (``left_anti``: is not) among ``chosen``."""
    keys = chosen.select(F.col("doc_id").alias("chosen_key"))
    return docs.join(keys, _row_key() == keys["chosen_key"], how)


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject. Without labels all stay."""
    model = quality.fit(docs, read_table(spark, tables_dir, "labels"))
    return _keep(docs, quality.quality_scores(_keyed(docs), model).where(F.col("score") >= MIN_QUALITY))


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in one of the languages that the corpus is labelled with. Without labels all stay."""
    profiles = language.language_profiles(docs)
    if not profiles:
        return docs
    found = language.identify(_keyed(docs), profiles)
    return _keep(docs, found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("fit") >= MIN_LANGUAGE_FIT)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, once."""
    found = simhash.near_duplicates(_keyed(docs))
    kept = _keep(docs, found.where("doc_id = component_id"))
    key = "_".join(["row_key", *docs.columns])  # longer than any column's name, so none is replaced
    return kept.withColumn(key, _row_key()).dropDuplicates([key]).drop(key)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark passages."""
    found = decontamination.contamination(_keyed(docs), read_table(spark, tables_dir, "benchmark"))
    return _keep(docs, found.where("contaminated"), "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their token ids in ``tokens``."""
    small_batches(spark)
    return bpe.encode(docs, bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
