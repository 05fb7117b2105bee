"""Jobs over the standard tables: each takes ``(spark, data_dir)`` and runs one operator over a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import (code_length, divergence, exact_dedup, html_extract, license_scan, mixing, packing, shingle_join,
                           token_files, toxicity, vector_search)
from tidewater.llm.staging import count_words, stage
from tidewater.tables import load


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    docs = load(spark, data_dir, "documents")
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), keep_ids=False).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    docs = load(spark, data_dir, "documents")
    sizes = stage(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes")
    return mixing.mix(sizes).select("doc_id", "size", "source_size", "target", "taken", "source")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the one that stays of all with the same text."""
    docs = load(spark, data_dir, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    marked = exact_dedup.mark_copies(docs.select("doc_id", "text", digest.alias("text_sha256")), keep_text=False)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out quarter's labels."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels").where(~toxicity.held_out("doc_id", 4))
    model = toxicity.train(docs, labels)
    fold = docs.select("doc_id", "text", toxicity.held_out("doc_id", 4).alias("held_out"))
    return toxicity.score(fold, model).select("doc_id", "held_out", "score", "predicted", "offending")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the group of near duplicates that it belongs to."""
    return shingle_join.near_duplicates(load(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    vectors = stage(vector_search.quantised(load(spark, data_dir, "embeddings"), 64), "vectors")
    return vector_search.top_k(vectors, vectors.where("id % 20 = 0"), 20)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = license_scan.scan(load(spark, data_dir, "documents"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a model that has not seen the held-out seventh."""
    docs = load(spark, data_dir, "documents")
    held_out = toxicity.held_out("doc_id", 7)
    return code_length.score(docs, ~held_out).withColumn("held_out", held_out)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_extract.extract(load(spark, data_dir, "pages"))


def tokens_in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report where each document lies, as read back from them."""
    files = token_files.write(load(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return token_files.read_documents(files)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each apart."""
    return divergence.audit(load(spark, data_dir, "documents"))
