"""Clean a corpus of documents in stages, and encode what is left.

Each stage takes (spark, documents, folder) and returns a DataFrame; ``folder`` holds the tables that the
stages consult. Between stages the documents are written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import decontamination, jaccard_join, personal_data, quality_rules, sentence_pieces
from martlet.llm.queries import read_table, tokenizer_path
from martlet.llm.storage import stored


def drop_low_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the counting rules and the likelihood-ratio threshold."""
    trusted = quality_rules.trusted_documents(read_table(spark, folder, "labels"))
    return quality_rules.kept_documents(documents, trusted)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id."""
    groups = jaccard_join.near_duplicates(documents)
    dropped = groups.where("component_id <> doc_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaked = decontamination.leaks(documents, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)


def redact_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    redacted = personal_data.redact(documents).select(documents.columns)
    return redacted.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else redacted


def encode_pieces(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return sentence_pieces.encode(documents, sentence_pieces.Pieces.load(tokenizer_path("piece_bpe_32k.model")))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    documents = read_table(spark, folder, "documents")
    for place, (_, stage) in enumerate(STAGES, 1):
        documents = stage(spark, documents, folder)
        if place < len(STAGES):
            documents = stored(documents)
    return documents
