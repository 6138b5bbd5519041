"""Prepares a corpus for training in five stages, each a function of (spark, docs, folder of tables).

Every stage works on what the one before it kept. ``run`` writes each result to the
session's shared folder and reads it back, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import decontamination, order_minhash, piece_offsets, quality_rules, repeats
from tallyspark.llm.queries import table
from tallyspark.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    verdicts = quality_rules.judge(spark, docs, table(spark, folder, "labels"))
    return docs.join(verdicts.where("kept").select("doc_id").distinct(), "doc_id", "left_semi")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each class of near duplicates; documents without an id go."""
    classes = order_minhash.duplicate_classes(spark, docs)
    return docs.join(classes.where("doc_id = class_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one has too. A character that is cut in part goes whole."""
    return repeats.cut_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.without_contaminated(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of each document."""
    return piece_offsets.encode_pieces(docs).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", keep_uncontaminated),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
