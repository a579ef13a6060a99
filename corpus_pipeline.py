"""From raw documents to encoded training text, in stages that each write their result.

``STAGES`` lists them in order. Each takes ``(spark, docs, tables_dir)`` and returns
a DataFrame with the columns of ``docs``; the last one returns the encoded texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velovault.llm import importance, queries, simhash
from velovault.llm.repeated_text import without_repeats
from velovault.llm.shared import stored


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep what importance resampling selects, given the labelled documents."""
    return importance.select_documents(docs, queries.quality_labels(spark, tables_dir)).select("row.*")


def no_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs, shingle_words=4, radius=4)


def no_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that stood earlier; documents that are nothing but such passages go."""
    found = without_repeats(docs, length=100, other_columns=True, whole_characters=True)
    text = found.where("n_removed = 0 OR length(kept) > 0").select("row.*", F.col("kept").cast("string").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def balanced_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until sources share the corpus by the square root of their size."""
    return queries.balanced(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts as pieces."""
    return queries.encoded(docs)


STAGES = [
    ("good quality", good_quality),
    ("no near-duplicates", no_near_duplicates),
    ("no repeated text", no_repeated_text),
    ("balanced sources", balanced_sources),
    ("encoded", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each reads what the one before has written."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
