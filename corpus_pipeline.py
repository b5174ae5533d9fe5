"""From raw documents to token ids: filter, deduplicate, mix and encode a corpus.

Each stage takes (spark, docs, folder), works on all rows of ``docs`` and, but
for the last, returns rows with the same columns. The quality rules judge each row
by itself. To the deduplicating stages, rows that share a ``doc_id`` are versions
of one document, which stay or go together; of rows that repeat in id and text,
they leave one. Documents without an id count as one document there. A stage given no rows returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.llm import bpe, exact_copies, mixing, quality, simhash
from quarterlens.llm.common import read_table, stored
from quarterlens.llm.jobs import tokenizer_definition


def keep(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is among ``decided``."""
    decided = decided.select(F.col("doc_id").alias("kept_id"))
    return docs.join(decided, docs["doc_id"].eqNullSafe(decided["kept_id"]), "left_semi")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, without their host's recurring lines; null texts don't pass."""
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    columns = [changed.get(c, F.col("given")[c]).cast(docs.schema[c].dataType).alias(c) for c in docs.columns]
    return quality.judge_quality(docs).where("kept").select(columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text, white space aside: the longest, then the smallest id."""
    found = exact_copies.find_exact_copies(docs).where("kept")
    return keep(docs, found).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The smallest id of each group of near copies: three-word shingles, at most three bits apart."""
    found = simhash.find_near_copies(docs, shingle=3, distance=3)
    return keep(docs, found.where("doc_id <=> component_id")).dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents, repeated or left out so that the sources' words come near their target weights."""
    return mixing.draw_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, ``ids`` and the text that they stand for (``decoded``)."""
    return bpe.encode_documents(docs, tokenizer_definition("word_bpe_49k.json"), decode=True)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; what a stage returns is written before the next one reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
