"""Jobs over the tables of a folder, each with its operator's production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import exact_dedup, language_id, mixing, packing, quality, suffix_tree, token_alignment, toxicity, vector_search
from quire.llm import similar_texts as ngram_join
from quire.llm import token_counts as counts


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which copy of every document's text stays."""
    return exact_dedup.exact_copies(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of every document."""
    return mixing.mixed(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    return quality.quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in packed training sequences."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors closest by inner product to every fiftieth one."""
    return vector_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return counts.token_counts(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a suffix tree learned from six sevenths of them."""
    return suffix_tree.text_scores(_table(spark, folder, "documents"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar texts that every document belongs to."""
    return ngram_join.similar_texts(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer cover every document."""
    return token_alignment.aligned_documents(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), with_groups=False)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    return language_id.predicted_languages(_table(spark, folder, "documents"))
