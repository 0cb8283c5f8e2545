"""From raw documents to packed training sequences.

Each stage takes the session, the documents so far and the folder of input
tables, and returns a DataFrame; its result is written before the next stage
reads it, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.llm import language_id, packing, personal_data, repeats, simhash
from ratecraft.sources.storage import materialize, run_dir

# Passages of about 50 words count as long; the second number is the section by which copies are found.
PASSAGE_BYTES, SECTION_BYTES = 240, 64


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose text is in no language."""
    return language_id.keep_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long passages that occur more than once out of the texts."""
    return repeats.remove_repeats(docs, PASSAGE_BYTES, SECTION_BYTES)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data and secrets in the texts."""
    return personal_data.mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", known_languages),
    ("near_duplicates", one_of_each),
    ("repeated_passages", without_repeats),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs, folder = spark.read.parquet(f"{tables_dir}/documents.parquet"), run_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), f"{folder}/{name}")
    return docs
