"""Prepares a training corpus from the documents table, stage by stage.

Each stage takes the documents that the one before it kept. All but the last
return the columns they were given; the last returns the token ids to train on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyflow.llm import mixing, pieces, quality, shingle_join, toxicity
from keyflow.llm.tables import written
from keyflow.session import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and unnatural texts."""
    return quality.with_quality(docs, F.struct("*")).where("quality.kept").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts whose toxicity score is 0.3 or more; the scorer learns from the labels table."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).where(~toxicity.held_out(F.col("doc_id")))
    return docs.where(toxicity.toxicity_scorer(docs, labels) < 0.3)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles overlap by 0.8 or more."""
    return shingle_join.without_near_copies(docs, width=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return mixing.mixture(docs)


def to_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the texts into subword pieces."""
    return pieces.segment_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("toxicity", drop_toxic),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("SentencePiece encoding", to_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
