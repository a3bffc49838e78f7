"""Prepare a document corpus for language-model training, stage by stage.

Low-quality documents go, then lines that many documents share, near duplicates
and documents that hold benchmark passages; what stays is packed into training
sequences. Every stage reads what the one before has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.decontamination import drop_contaminated
from martlet.llm.frames import read
from martlet.llm.line_dedup import drop_repeated_lines
from martlet.llm.packing import pack, tokenized_pieces
from martlet.llm.quality import fit_quality, held_out, quality_score
from martlet.llm.simhash_dedup import drop_near_duplicates
from martlet.session import new_work_dir

#: Documents whose probability of good quality is lower go.
MIN_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    model = fit_quality(docs, read(spark, sf_dir, "labels").where(~held_out()))
    return docs.where(quality_score(model) >= MIN_QUALITY)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the lines that at least ten of them share."""
    cleaned = drop_repeated_lines(docs, counts=False)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no ten words of a benchmark item, nor ten with one word edited."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"), distance=1)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its tokens and its place in sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(tokenized_pieces(docs, tokenizer, with_ids=True))


STAGES = [
    ("quality", good_documents),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
