"""The operators of this package applied to a folder of tables.

Every job takes the session and a folder of ``<table>.parquet`` and returns a DataFrame over
the whole table. Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names; every executor must be able to open it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm import (
    inner_products,
    language,
    mixing,
    neighbours,
    quality_model,
    quality_rules,
    simhash,
    token_store,
    url_filter,
    word_bpe,
)
from demandlens.sources.tables import table_path

#: Which sites are taken; the longest rule that fits a URL decides.
URL_RULES = [
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
]
MIX = mixing.MixTarget(max_repeats=2.0)
END_OF_DOCUMENT = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def keep_batches_small(spark: SparkSession) -> None:
    """Send rows to Python in smaller batches: documents are long, and a batch is held whole."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    keep_batches_small(spark)
    return spark.read.parquet(table_path(folder, "documents"))


def _fold(folds: int) -> Column:
    """Fold of a document from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, folder), shingle_words=3, max_distance=3)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from learning."""
    documents, held_out = _documents(spark, folder), _fold(4) == 2
    found = language.identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids and describe each from the files."""
    return token_store.token_digests(_documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document; a third of the labels is held out from learning."""
    held_out = _fold(3) == 1
    labels = spark.read.parquet(table_path(folder, "labels")).where(~held_out)
    found = quality_model.score_quality(_documents(spark, folder), labels)
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def word_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    vocabulary = tokenizer_file("word_bpe_49k.json")
    encoded = _documents(spark, folder).select("doc_id", word_bpe.encode_words(F.col("text"), vocabulary).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(word_bpe.decode_words(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return url_filter.judge_urls(spark, spark.read.parquet(table_path(folder, "pages")), URL_RULES)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Uses and places of documents in a mix that passes no source more than twice."""
    return mixing.mix_plan(_documents(spark, folder), MIX)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    embeddings = spark.read.parquet(table_path(folder, "embeddings"))
    return neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 20 == 0, count=20)


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 largest inner products of every hundredth embedding, found exactly."""
    embeddings = spark.read.parquet(table_path(folder, "embeddings"))
    return inner_products.largest_products(embeddings, F.col("vec_id") % 100 == 0, count=10)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, repetition and distance rules for every document."""
    judged = quality_rules.judge_quality(_documents(spark, folder))
    return judged.drop("text", "lang", "source", "n_chars")
