"""Corpus jobs over the tables of a folder, each with its production parameters."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm.byte_bpe import encode_texts
from courtcast.llm.exact_dedup import exact_duplicates
from courtcast.llm.filter_audit import audit_filters, failure_counts
from courtcast.llm.language_model import score_texts
from courtcast.llm.lexical_search import rank_documents
from courtcast.llm.packing import pack_documents
from courtcast.llm.personal_data import KINDS, personal_data, span_text
from courtcast.llm.simhash import simhash_components
from courtcast.llm.text_batches import tokenizer_file
from courtcast.llm.token_shards import token_sequences, write_training_order
from courtcast.llm.toxicity import fit_toxicity, held_out, learning_rows
from courtcast.llm.vector_search import scaled_vector, top_inner_products
from courtcast.llm.word_pieces import count_word_pieces
from courtcast.session import shared_dir
from courtcast.sources.tables import read_table


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenised and packed into training sequences of at most 4096 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2)


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's byte-level BPE ids and the text they decode to, as digests."""
    decoded = encode_texts(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"), with_decoded=True)
    return decoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"))


def exact_document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its group of identical texts."""
    return exact_duplicates(read_table(spark, root, "documents"))


def near_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint (16 hex digits) and its group of near copies."""
    found = simhash_components(read_table(spark, root, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log-probability under word counts and under a language model of four fifths of them."""
    training = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    return score_texts(read_table(spark, root, "documents"), training)


def training_order_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token sequences in shuffled order, written to a new folder; returns each one's place there."""
    sequences = token_sequences(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2, length=1024)
    return write_training_order(sequences, f"{shared_dir(spark)}/token-shards-{uuid.uuid4().hex}", length=1024, key=2024)


def document_piece_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many greedy word pieces every document has."""
    return count_word_pieces(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, over components in 256ths."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", scaled_vector(F.col("embedding"), 256).alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being labelled toxic; labels of held-out documents are never learned from."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs, learning_rows(read_table(spark, root, "labels")))
    return model.score(docs.select("doc_id", "text"), score_col="score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters keep, remove and lose at every step of all their orders, per language."""
    return audit_filters(failure_counts(read_table(spark, root, "documents"), read_table(spark, root, "labels")))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: how many strict matches of each kind, their digest, and all spans."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return personal_data(read_table(spark, root, "documents")).select(
        "doc_id", *counts, F.sha2(span_text("base"), 256).alias("base_sha256"), span_text("spans").alias("spans"))
