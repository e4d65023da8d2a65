"""The corpus operators applied to a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sparkmigrate.llm import (
    decontamination,
    ngram_join,
    packing,
    personal_data,
    ranked_search,
    substring_dedup,
    token_alignment,
    token_files,
    toxicity,
    vector_search,
    web_archives,
)
from sparkmigrate.llm.sequence_tagger import Tagger
from sparkmigrate.llm.tokens import read_definition


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_definition(path: str | None = None) -> str:
    """A tokenizer file's text; by default the byte-level BPE file in the folder TOKENIZER_DIR names."""
    return read_definition(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def train_tagger(docs: DataFrame) -> Tagger | None:
    """A personal-data tagger that learns from what the fixed patterns find in ``docs``."""
    spans = personal_data.match_patterns(docs).where("spans <> ''").select("doc_id", "spans")
    return personal_data.train(docs.select("doc_id", "text").join(spans, "doc_id"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, Jaccard similarity from 0.75."""
    return ngram_join.link_documents(table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score per document from a model trained on the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    return toxicity.score_documents(docs, toxicity.train(docs, table(spark, tables_dir, "labels")))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = table(spark, tables_dir, "documents")
    return personal_data.find_personal_data(docs, train_tagger(docs))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), tokenizer_definition())


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat passages of the benchmark."""
    return decontamination.find_benchmark_passages(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as bit-packed token files and read every document's ids back."""
    return token_files.read_digests(
        token_files.write_token_files(table(spark, tables_dir, "documents"), tokenizer_definition()))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return vector_search.top_inner_products(table(spark, tables_dir, "embeddings"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the 200-byte strings that occur more than once."""
    return substring_dedup.remove_repeats(table(spark, tables_dir, "documents"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer cut every document, and how common their links are."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return token_alignment.align_documents(table(spark, tables_dir, "documents"), tokenizer_definition(), pieces, digest=True) \
        .withColumnRenamed("groups", "groups_sha256")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs = table(spark, tables_dir, "documents")
    return ranked_search.search(ranked_search.build_index(docs), docs, table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives and read every record back."""
    return web_archives.read_archives(web_archives.write_archives(table(spark, tables_dir, "pages"))) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
