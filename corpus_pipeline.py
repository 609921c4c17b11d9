"""Turn raw documents into token ids for training.

Each stage takes (spark, documents, tables folder) and returns a DataFrame, which is written and read again before the
next stage.  All but the last return the columns of `documents`.  Document ids should be unique: a document that a
stage rejects takes rows with the same id along.  Rows without an id are never rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlens.llm.byte_bpe import encode_texts
from auditlens.llm.decontaminate import find_passages
from auditlens.llm.language import UNDETERMINED, learn_languages, predict_language
from auditlens.llm.passages import remove_passages, repeated_passages
from auditlens.llm.simhash import near_copies
from auditlens.session import run_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: null texts and texts without a letter.

    If no document has a label to learn languages from, the text alone decides.
    """
    model = learn_languages(docs)
    rejected = (predict_language(docs, model).where(F.col("lang_pred") == UNDETERMINED) if model[0] else
                docs.where(F.col("text").isNull() | ~F.col("text").rlike(r"\p{L}")))
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return docs.join(near_copies(docs).where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents that held nothing else go."""
    cut = remove_passages(docs, repeated_passages(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where("size(hit_words) > 0")
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """`doc_id, n_tokens, ids` of every document."""
    return encode_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; what each one keeps is written to the shared checkpoint folder."""
    folder, docs = run_folder(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
