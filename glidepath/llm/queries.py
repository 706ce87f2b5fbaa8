"""Queries that run each operator with its production parameters over a full table in a corpus directory.

A corpus directory contains `documents`, `pages` and `embeddings`, each stored as `<name>.parquet`. For operators that
produce token ids or files, the queries return sizes and digests so that runs can be compared.
"""

import zlib
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm import byte_bpe
from glidepath.llm.archive_reader import (
    describe_captures,
    list_archives,
    locate_records,
    read_records,
)
from glidepath.llm.archive_writer import write_archives
from glidepath.llm.batches import Ragged, map_column
from glidepath.llm.curve_packing import pack_along_curve
from glidepath.llm.embedding_dedup import find_near_duplicate_vectors
from glidepath.llm.language import (
    extract_declared_language,
    fit_text_model,
    identify_languages,
)
from glidepath.llm.main_text import (
    extract_main_text,
    fit_token_weights,
    generate_weak_labels,
)
from glidepath.llm.surrogates import replace_personal_data
from glidepath.llm.text_dedup import SimilarityConfig, find_near_duplicates
from glidepath.llm.token_shards import read_token_shards, write_token_shards
from glidepath.llm.tokens import DocumentTokenizer, get_vocabulary_path
from glidepath.llm.top_k import quantise, top_k_products
from glidepath.storage.scratch import new_scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_TEXT_ID = 50256
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def packing_tokenizer() -> DocumentTokenizer:
    """Return the tokenizer for sequence packing, which uses id 0 as the end-of-document token."""
    return DocumentTokenizer(get_vocabulary_path(TOKENIZER_FILE), end_id=0)


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify the language of each document (from text and source) and page (from main text, markup and URL).

    Each row has either a `doc_id` or a `page_id`. Document labels are used only to train the text model.
    """
    documents = read_table(spark, corpus_dir, "documents")
    pages = read_table(spark, corpus_dir, "pages")
    model = fit_text_model(documents)
    weights = fit_token_weights(generate_weak_labels(pages))
    with_declared_language = pages.withColumn(
        "declared", extract_declared_language(F.col("html"))
    )
    articles = extract_main_text(
        with_declared_language, weights, keep=["page_id", "url", "declared"]
    )
    document_languages = identify_languages(documents, model, address="source")
    page_languages = identify_languages(
        articles, model, address="url", declared="declared", keep=["page_id"]
    )
    combined = document_languages.unionByName(page_languages, allowMissingColumns=True)
    return combined.select("doc_id", *page_languages.columns)


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents along the Hilbert curve and return each chunk's position and the CRC of its 32-bit token ids."""
    tokenizer = packing_tokenizer()
    chunks = pack_along_curve(read_table(spark, corpus_dir, "documents"), tokenizer)
    dtype = tokenizer.dtype

    def compute_checksums(ids: pa.Array) -> list[np.ndarray]:
        token_ids = Ragged.from_binary(ids, dtype)
        return [
            np.fromiter(
                map(
                    zlib.crc32,
                    Ragged(token_ids.values.astype("<u4"), token_ids.offsets),
                ),
                np.int64,
            )
        ]

    with_checksums = map_column(
        chunks,
        F.col("ids"),
        compute_checksums,
        "ids_crc32 bigint",
        chunks.drop("ids").columns,
    )
    return with_checksums.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "hilbert_key",
    )


def duplicate_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate matches (cosine similarity of at least 0.95) and its cluster."""
    return find_near_duplicate_vectors(read_table(spark, corpus_dir, "embeddings"))


def token_matrices(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the documents as packed token id matrices, then read them back and summarise each row."""
    output_dir = new_scratch_folder(spark, "token-shards")
    tokenizer = DocumentTokenizer(get_vocabulary_path(TOKENIZER_FILE), END_OF_TEXT_ID)
    write_token_shards(
        read_table(spark, corpus_dir, "documents"), output_dir, tokenizer
    )
    return read_token_shards(output_dir).select(
        "shard",
        "row",
        "doc_ids",
        "starts",
        "cu_seqlens",
        F.element_at("cu_seqlens", -1).cast("bigint").alias("n_tokens"),
        F.crc32("input_ids").alias("input_ids_crc32"),
        F.crc32("position_ids").alias("position_ids_crc32"),
    )


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write the pages as ZIP-packaged web archives, then read each record back by byte range and summarise it."""
    output_dir = new_scratch_folder(spark, "web-archives")
    write_archives(
        read_table(spark, corpus_dir, "pages"),
        output_dir,
        captured_at=datetime.now(UTC),
    )
    return describe_captures(
        read_records(locate_records(list_archives(output_dir)))
    ).select(
        F.col("page_id").cast("bigint"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint"),
        "error",
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights learned from pages with article markup."""
    pages = read_table(spark, corpus_dir, "pages")
    texts = extract_main_text(pages, fit_token_weights(generate_weak_labels(pages)))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def pseudonymised_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of replacements."""
    return replace_personal_data(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"),
        count_as="n_replaced",
    )


def encoded_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    round_tripped = byte_bpe.encode_and_decode(
        read_table(spark, corpus_dir, "documents"), get_vocabulary_path(RANKS_FILE)
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Quantise embeddings to steps of 1/256 and find the top 5 inner-product neighbours of each id divisible by 50."""
    vectors = read_table(spark, corpus_dir, "embeddings").withColumn(
        "embedding", quantise(F.col("embedding"), 256)
    )
    return top_k_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def duplicate_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 80% Jaccard similarity threshold on two-word shingles."""
    return find_near_duplicates(
        read_table(spark, corpus_dir, "documents"), SimilarityConfig(shingle_words=2)
    )
