"""Build training sequences from raw documents: language identification, near-deduplication, pseudonymisation, packing.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT

Each stage takes the Spark session, the previous stage's output and the corpus directory. Its result is written to
Parquet and read back, so no stage is recomputed and losing an executor only reruns that executor's tasks.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm.curve_packing import pack_along_curve
from glidepath.llm.language import fit_text_model, filter_identified_documents
from glidepath.llm.queries import packing_tokenizer, read_table
from glidepath.llm.surrogates import replace_personal_data
from glidepath.llm.text_dedup import drop_near_duplicates
from glidepath.session import start_session
from glidepath.storage.scratch import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages, and correct `lang`."""
    return filter_identified_documents(
        docs, fit_text_model(read_table(spark, corpus_dir, "documents"))
    )


def keep_one_of_each(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id in each group."""
    return drop_near_duplicates(docs)


def pseudonymise(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars`."""
    return replace_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Split tokenised documents into chunks packed into 1024-token sequences, keeping related documents together."""
    return pack_along_curve(docs, packing_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("pii", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the packed chunks."""
    docs = read_table(spark, corpus_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, corpus_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus of documents into packed training sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(start_session(), arguments.corpus).write.parquet(arguments.output)
