"""From raw documents to token ids: filter, keep one of each group of copies, tokenize.

Each stage takes what the stage before it kept, as a table of documents, and
``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm.byte_bpe import bpe_round_trip
from bytemeter.llm.decontaminate import contamination
from bytemeter.llm.language import UNDETERMINED, identify_languages, learn_languages
from bytemeter.llm.near_copies import similar_documents
from bytemeter.llm.quality import score_quality
from bytemeter.llm.storage import kept
from bytemeter.llm.tokenizer_files import read_ranks, tokenizer_path


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier, learnt from ``labels``, doesn't reject."""
    scored = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.join(scored.where("predicted = 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    found = identify_languages(docs, learn_languages(docs))
    unknown = found.where(F.col("lang_pred") == UNDETERMINED).select("doc_id")
    return docs.join(unknown, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near copies."""
    others = similar_documents(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that don't hold benchmark passages."""
    found = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the decoded text."""
    return bpe_round_trip(docs, read_ranks(tokenizer_path("byte_bpe_50k.tiktoken")))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("language identification", drop_unknown_language),
    ("near copies", keep_one_of_copies),
    ("benchmark decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir))
    return docs
