"""Ready jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

``documents`` has doc_id and text, ``labels`` has doc_id, quality and toxic, ``benchmark`` has item_id and text.
Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import (
    decontamination,
    jaccard_join,
    language_model,
    mixing,
    personal_data,
    quality_classifier,
    quality_rules,
    sentence_pieces,
    sharding,
    token_counts,
    token_files,
)
from martlet.llm.storage import stored
from martlet.sources.store import shared_folder

SHARDS = 24


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counting rules and the likelihood-ratio verdict for every document."""
    trusted = quality_rules.trusted_documents(read_table(spark, folder, "labels"))
    return quality_rules.judge(read_table(spark, folder, "documents"), trusted)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from two thirds of the labelled ones."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    taught = labels.where(quality_classifier.remainder("doc_id", 3) != 1).select("doc_id", F.col("quality").alias("label"))
    scored = quality_classifier.score(documents, quality_classifier.fit_classifier(documents, taught))
    return scored.select("doc_id", (quality_classifier.remainder("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, written to the shared folder, read back and summed up per document."""
    path = f"{shared_folder(spark)}/llm/{uuid.uuid4().hex}"
    token_files.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_path("word_bpe_49k.json"))
    return token_files.with_checksum(token_files.read_tokens(spark, path))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Number of unigram pieces of every document."""
    pieces = sentence_pieces.Pieces.load(tokenizer_path("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, folder, "documents"), pieces)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them."""
    pieces = sentence_pieces.Pieces.load(tokenizer_path("piece_bpe_32k.model"))
    return sentence_pieces.decode(sentence_pieces.encode(read_table(spark, folder, "documents"), pieces), pieces)


def _of_kind(kind: str, span: Column) -> Column:
    return span["kind"] == kind


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest of the strict spans, and all spans of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("base_spans", partial(_of_kind, kind))).cast("long").alias(f"n_{kind}")
              for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed("base_spans"), 256).alias("base_sha256"),
                        personal_data.listed("spans").alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards with equal numbers of rows, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    nodes = read_table(spark, folder, "documents").select(
        F.col("doc_id").alias("node"), F.array(F.xxhash64(text, F.crc32(text))).alias("keys"),
        F.struct((F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")).alias("payload"))
    placed = sharding.balanced_shards(nodes, SHARDS)
    return placed.select(F.col("node").alias("doc_id"), "payload.size", "payload.text_crc32", F.lit("rows").alias("law"), "shard",
                         F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a model of six sevenths of them."""
    held_out = quality_classifier.remainder("doc_id", 7) == 2
    scored = language_model.score(read_table(spark, folder, "documents").select(
        "doc_id", "text", F.col("lang").alias("topic"), (~held_out).alias("learn")))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
                         "bits_per_byte")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, place and edits."""
    return decontamination.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all sources with half again as many words as they have, by weights of 3, 1 and 2 in turn."""
    sizes = stored(mixing.measured(read_table(spark, folder, "documents")))
    plan = mixing.plan_mix(sizes, mixing.cycled_weights(sizes, [3, 1, 2]), share=1.5)
    return mixing.taken_words(sizes, plan).select("doc_id", "size", "source_size", "target", "taken")
