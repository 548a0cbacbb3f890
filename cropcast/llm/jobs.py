"""The operators of this package applied to whole tables.

Each job is ``f(spark, folder) -> DataFrame`` and reads ``<folder>/<table>.parquet``:
documents (doc_id, text, ...), labels (doc_id, quality), benchmark (item_id,
text) and pages (page_id, url, html). Vocabularies are read from the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm import attribution, decontamination, id_store, link_trust, packing, pseudonyms, quality, rules, simhash
from cropcast.llm.encoding import read_vocabulary
from cropcast.session import run_folder
from cropcast.sources.tables import table_path

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"
#: A document counts as good from this probability on.
GOOD = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _vocabulary(name: str) -> str:
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def pseudonym_key(spark: SparkSession) -> str:
    """The setting ``spark.cropcast.pseudonymKey``, or else a new key, good for this run alone."""
    return spark.conf.get("spark.cropcast.pseudonymKey", None) or secrets.token_hex(32)


def is_held_out(doc_id: Column) -> Column:
    """The quarter of the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    """A quality model of ``docs`` learned from the labels that aren't held out."""
    return quality.learn(docs, labels.filter(~is_held_out(F.col("doc_id"))))


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with private data replaced by pseudonyms of the same format."""
    return pseudonyms.pseudonymize_documents(_table(spark, folder, "documents"), pseudonym_key(spark))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, by fingerprints at most 2 bits apart."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return groups.withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is good, and the verdict."""
    docs = _table(spark, folder, "documents")
    model = quality_model(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                         quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def tokens_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document."""
    return attribution.count_by_section(_table(spark, folder, "documents"), _vocabulary(BYTE_VOCABULARY))


def stored_document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids to an indexed store and report what it holds."""
    path = f"{run_folder(spark, 'document_ids')}/ids"
    id_store.write_ids(_table(spark, folder, "documents"), path, _vocabulary(WORD_VOCABULARY), end_id=1, control=True)
    return id_store.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by rules for its address and by its host's links."""
    return link_trust.judge_pages(_table(spark, folder, "pages"), allow=["org/", "com/fr/"],
                                  block=["example.org/es/", "example.org/en/1", "com/de/"])


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 1,024."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), _vocabulary(BYTE_VOCABULARY), end_id=0, length=1024,
                                    control=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), size=13)
    return found.select("doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"),
                        F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        decontamination.is_contaminated(20).alias("contaminated"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules' ledger of the documents, with the verdict of the current policy."""
    entries = rules.ledger(_table(spark, folder, "documents"))
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          (~rules.passes("base")).alias("base_failed"), rules.passes("v1").alias("kept"), "failures")
