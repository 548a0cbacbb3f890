"""From raw documents to packed training sequences.

Five stages, each over all that the one before it kept: drop low-quality
documents, keep one of each group of near-duplicates, drop documents with
benchmark passages, replace private data, and pack the rest. :func:`run` stores
each stage's result before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm import decontamination, packing, pseudonyms, quality, simhash
from cropcast.llm.encoding import read_vocabulary
from cropcast.llm.jobs import BYTE_VOCABULARY, GOOD, pseudonym_key, quality_model
from cropcast.session import run_folder
from cropcast.sources.sinks import write_parquet
from cropcast.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are probably good, judged by a model learned from the labels in ``folder``.

    Without both good and bad labelled documents nothing can be judged, and all stay.
    """
    model = quality_model(docs, spark.read.parquet(table_path(folder, "labels")))
    return docs if not model.dictionaries else docs.filter(quality.score(F.col("text"), model) >= GOOD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: that with the smallest doc_id."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=2)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with benchmark passages in less than a twentieth of their words."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")), size=13, one_in=20)


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms in place of private data."""
    return pseudonyms.pseudonymize_documents(docs, pseudonym_key(spark))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens as pieces of training sequences of 1,024."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY))
    return packing.pack_documents(docs, vocabulary, end_id=0, length=1024)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("private data", replace_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; returns the packed pieces."""
    out = run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = write_parquet(stage(spark, docs, folder), f"{out}/{number}")
    return docs
