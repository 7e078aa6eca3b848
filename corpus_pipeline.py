"""Cleaning and packing a corpus of documents, stage by stage.

Every stage gets the documents that its predecessor kept, written as Parquet
and read again, so a run never holds more than one stage's work. The last one
returns token sequences, the others documents.

Null and empty texts are documents like any other: copies of each other, of
which one stays, packed as an end token alone. Further columns pass through all
stages but the last, whatever their names. An empty table gives no sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from courtcast.llm.exact_dedup import drop_exact_duplicates
from courtcast.llm.packing import pack_documents
from courtcast.llm.simhash import drop_near_duplicates
from courtcast.llm.text_batches import tokenizer_file
from courtcast.llm.toxicity import fit_toxicity, learning_rows
from courtcast.session import shared_dir
from courtcast.sources.tables import read_table

TOXIC_FROM = 0.7


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold."""
    model = fit_toxicity(docs, learning_rows(read_table(spark, sf_dir, "labels")))
    return model.keep_below(docs, TOXIC_FROM)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every distinct text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group with near fingerprints."""
    return drop_near_duplicates(docs, shingle=4, max_bits=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; intermediate tables go to the cluster's shared folder."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
