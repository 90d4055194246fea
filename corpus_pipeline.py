"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage's result to the shared folder, so a later stage never repeats an
earlier one and lost executors cost only the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm import near_dup, packing, quality, secrets
from panelspark.session import source_table_path
from panelspark.sources.files import store
from panelspark.sources.tables import table_file


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines, and documents that fail or lose too much."""
    return quality.keep_clean(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dup.keep_one_of_each(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take secrets out of the texts."""
    return secrets.redact_documents(docs, source_table_path(spark, "secret_ledger", sf_dir))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack_documents(docs)


STAGES = [("quality rules", clean), ("near duplicates", deduplicate), ("secrets", redact), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(table_file(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
