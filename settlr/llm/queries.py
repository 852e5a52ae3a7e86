"""Corpus queries: each takes a session and the folder that holds ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlr.llm import (
    chunk_table,
    compression_bands,
    disclosure,
    id_files,
    language_model,
    ngram_join,
    repeated_windows,
    source_mix,
    spelling_variants,
    tree_bpe,
    url_filter,
    vector_links,
    whitening,
)
from settlr.sources.raw import read_table, work_dir


#: Hosts and paths whose verdict is settled.
URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words to take from each document so that the sources reach their weights."""
    return source_mix.mix(read_table(spark, folder, "documents")).drop("row_key")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return tree_bpe.encode_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), digests=True)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word triples."""
    return ngram_join.link(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return compression_bands.judge(read_table(spark, folder, "documents"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings."""
    return vector_links.link_vectors(read_table(spark, folder, "embeddings"))


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's ids to packed files in document order, read them back and sum them up."""
    path = work_dir(spark, "token-ids")
    id_files.write_ids(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path)
    return id_files.read_ids(spark, path, digests=True)


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without passages of 20 words that occur earlier."""
    return repeated_windows.remove_repeats(read_table(spark, folder, "documents"), digests=True)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score(read_table(spark, folder, "documents"), held_out)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed."""
    return url_filter.judge(read_table(spark, folder, "pages"), URL_RULES)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return disclosure.report(read_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return chunk_table.encode_documents(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), digests=True)


def spelling_forms(documents: DataFrame) -> DataFrame:
    """Each frequent word of the documents with the more frequent word that it may be a misspelling of."""
    return spelling_variants.group_variants(spelling_variants.count_words(documents))
