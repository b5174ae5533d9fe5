"""The text operators as jobs over a folder of tables (``documents``, ``pages``, ``labels``)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.llm import (
    bpe,
    exact_copies,
    language_model,
    mixing,
    nearest_vectors,
    quality,
    repeated_passages,
    sharding,
    simhash,
    token_counts,
    url_reputation,
)
from quarterlens.llm.common import read_table

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes from each document, and in which slot of its schedule it begins."""
    pieces = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixing.words_taken(pieces).select("doc_id", "size", "source_size", "target", "taken", "first_slot")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy of its text that stays."""
    found = exact_copies.find_exact_copies(read_table(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict for every page's URL.

    Outcomes come from ``labels``: the page with the id of a document that is
    labelled toxic or of poor quality counts as bad.
    """
    labels = read_table(spark, folder, "labels")
    bad = (F.col("toxic") == 1) | (F.col("quality") == 0)
    outcomes = labels.select(F.col("doc_id").alias("page_id"), bad.alias("bad"))
    return url_reputation.judge_urls(read_table(spark, folder, "pages"), outcomes, URL_RULES)


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its host's recurring lines, with quality measures and verdict."""
    return quality.judge_quality(read_table(spark, folder, "documents")).drop("given")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document; the shards' bytes are nearly equal."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), shards=40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to: three-word shingles, up to three bits."""
    return simhash.find_near_copies(read_table(spark, folder, "documents"), shingle=3, distance=3)


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is; one id in seven, by checksum, is held out of training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    return language_model.score_documents(read_table(spark, folder, "documents"), training=fold != 2)


def tokenizer_definition(name: str, tokenizers: str | None = None) -> str:
    """The content of a tokenizer's file in the folder ``tokenizers`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizers or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def count_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    definition = tokenizer_definition("byte_bpe_50k.json", tokenizers)
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), definition)
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def encode_and_decode(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    definition = tokenizer_definition("word_bpe_49k.json", tokenizers)
    return bpe.encode_documents(read_table(spark, folder, "documents"), definition, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def remove_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without its passages of 200 bytes that occur elsewhere."""
    left = repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"), length=200)
    return left.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    queries = F.col("vec_id") % 20 == 0
    return nearest_vectors.find_nearest(read_table(spark, folder, "embeddings"), queries, keep=20)
