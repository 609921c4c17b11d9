"""Jobs over a folder of tables: each reads what it needs and applies one operator with its standard parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlens.llm import (byte_bpe, conversations, decontaminate, divergence, fill_in_middle, language, licenses, passages, simhash, suffix_tree, toxicity,
                           url_rules)

#: Which sites may be crawled: action, and host with the beginning of the path.
SITE_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that an earlier place of the corpus already holds."""
    return passages.repeated_passages(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with nearly equal SimHash fingerprints."""
    return simhash.near_copy_report(_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, and which ones the model has not learned from."""
    return language.held_out_languages(_table(spark, tables_dir, "documents"))


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that each document states."""
    return licenses.license_report(_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each crawled page may be used."""
    return url_rules.apply_url_rules(_table(spark, tables_dir, "pages"), spark.createDataFrame(SITE_RULES, "action string, rule string"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    return byte_bpe.round_trip(_table(spark, tables_dir, "documents"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of each document under a suffix tree, and under single-token counts to compare it with."""
    return suffix_tree.held_out_scores(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items."""
    return decontaminate.contamination_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat text of all conversations that are no snapshot of a longer one."""
    return conversations.render_conversations(_table(spark, tables_dir, "conversations"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their use of words, and which words tell them apart."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and which ones the model has not learned from."""
    return toxicity.held_out_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def fill_in_middle_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document rearranged for fill-in-the-middle training, and of the text restored from it."""
    return fill_in_middle.round_trip(_table(spark, tables_dir, "documents"))
