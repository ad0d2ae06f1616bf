"""The corpus jobs over a folder of Parquet tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm import audit, clusters, language, mixing, packing, pieces, scoring, simhash, toxicity, urls, vectors, warc
from lakehold.llm.storage import fresh_folder

TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def id_fold(folds: int) -> Column:
    """The fold of a document by its id, for holding rows out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, folder, "pages"), rules)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents tokenized and packed into training sequences."""
    return pack(table(spark, folder, "documents"))


def pack(docs: DataFrame) -> DataFrame:
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = packing.token_pieces(docs, path, SEQUENCE_TOKENS)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.packed(pieces, SEQUENCE_TOKENS)


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return vectors.near_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups that near ones form."""
    return simhash.simhash_groups(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    docs = table(spark, folder, "documents")
    return mixing.Mix(docs, mixing.repeating_weights(docs, SOURCE_WEIGHTS)).shares()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.filter(id_fold(5) != 0))
    scored = docs.select("doc_id", (id_fold(5) == 0).alias("held_out"), toxicity.toxicity_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of training."""
    docs = table(spark, folder, "documents")
    model = language.learn_languages(docs.filter(id_fold(4) != 2))
    found = language.language_column(F.col("text"), model).alias("found")
    return docs.select("doc_id", (id_fold(4) == 2).alias("held_out"), found).select("doc_id", "held_out", "found.*")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC archives and read back from there."""
    archives = fresh_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), archives)
    return warc.archived_pages(warc.read_archives(spark, archives))


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each document's wording is in the corpus."""
    return scoring.backoff_scores(table(spark, folder, "documents"), order=3)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    encoded = pieces.encoded_texts(table(spark, folder, "documents"), path)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(pieces.decoded_column(F.col("ids"), path), 256).alias("decoded_sha256"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in 40 clusters."""
    found = clusters.cluster_vectors(table(spark, folder, "embeddings"), dimensions=64, scale=256, k=40, rounds=5, seed=2)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    return audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
