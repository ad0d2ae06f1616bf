"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the folder of the
other tables, and returns what goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm import language, mixing, queries, simhash, toxicity
from lakehold.llm.storage import written


def identified_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text in a language: null, or no letters.

    Where no document names its language, none can be told apart, and all with letters stay.
    """
    found = language.language_column(F.col("text"), language.learn_languages(docs))["lang_pred"]
    return docs.filter(~found.eqNullSafe(language.UNKNOWN))


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity; without labels of both kinds none does."""
    model = toxicity.learn_toxicity(docs, queries.table(spark, folder, "labels"))
    return docs.filter(toxicity.toxicity_column(F.col("text"), model) < 0.5)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of the words."""
    return mixing.Mix(docs, mixing.repeating_weights(docs, queries.SOURCE_WEIGHTS)).apply(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokens of all remaining documents into training sequences."""
    return queries.pack(docs)


STAGES = [
    ("language", identified_language),
    ("toxicity", not_toxic),
    ("near-duplicates", without_near_copies),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing what each one keeps."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name)
    return docs
