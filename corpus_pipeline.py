"""Prepare the documents of a folder for training, stage by stage.

    python corpus_pipeline.py <folder>

Each stage keeps or drops whole documents with all their columns; the last one encodes what is left.  What a
stage returns is written as Parquet below ``spark.checkpoint.dir`` and read again by the next, so
a stage that fails doesn't repeat the ones before it.  So every stage gets documents as Parquet files hold them.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from basketcast.llm import contamination, exact_duplicates, languages, near_duplicates, sentencepiece_codec
from basketcast.session import local_session, new_output_dir
from basketcast.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: no letters, or nothing in common with a known language."""
    return languages.drop_undetermined(docs)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return exact_duplicates.drop_exact_duplicates(docs, as_stored=True)


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs, as_stored=True)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return contamination.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents that are left, with the text that they decode to."""
    return sentencepiece_codec.encode_and_decode(docs, sentencepiece_codec.model_path())


STAGES = [
    ("language", known_language),
    ("exact_duplicates", one_of_equal_texts),
    ("near_duplicates", one_of_similar_texts),
    ("decontamination", without_benchmark_items),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder`` and return what the last one wrote."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        out = new_output_dir(spark, name)
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs


if __name__ == "__main__":
    run(local_session(), sys.argv[1]).show()
