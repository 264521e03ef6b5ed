"""From raw documents to packed training sequences.

Five stages run in order, each on the table that the one before it wrote:
documents in no recognizable language go, lines that a site repeats
everywhere go, one document of each group of near-copies stays, documents
with benchmark passages go, and the rest is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm import boilerplate_lines, decontamination, language, near_duplicates, packing
from demandcast.llm.common import read_table, staged


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return language.keep_identified(docs, language.train_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without boilerplate lines, and ``n_chars`` counted anew."""
    cleaned = boilerplate_lines.drop_boilerplate_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each_group(docs, words=5, threshold=0.8)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("language", identify_language),
    ("boilerplate lines", remove_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each result before the next stage reads it."""
    table = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = staged(stage(spark, table, sf_dir), name.replace(" ", "-"))
    return table
