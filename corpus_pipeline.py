"""Prepare a raw text corpus for training, stage by stage.

Each stage works on the documents that the stage before it kept. Its result is written
as Parquet in the shared checkpoint folder and read again, so a lost executor costs at most
one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.language import UNDETERMINED, fit_languages, identify_languages
from fleetlens.llm.mixing import mixed_documents
from fleetlens.llm.near_duplicates import near_duplicates
from fleetlens.llm.perplexity import judge_quality
from fleetlens.llm.subwords import SubwordModel, default_model_file, encode_texts
from fleetlens.workspace import new_work_dir

LEAST_CONFIDENCE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and texts whose language stays in doubt."""
    found = identify_languages(docs, fit_languages(docs))
    return found.where((found.lang_pred != UNDETERMINED) & (found.score >= LEAST_CONFIDENCE)).select(*docs.columns)


def keep_fluent_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that a model of the texts labelled as good finds too surprising."""
    good = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return docs.join(judge_quality(docs, good).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group that shares 80 % of its five-word shingles."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents so that the sources' words come near their target weights."""
    return mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's SentencePiece ids."""
    return encode_texts(docs, SubwordModel(default_model_file()))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_fluent_texts),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_to_weights),
    ("encode", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
