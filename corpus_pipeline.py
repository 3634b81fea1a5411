"""From raw documents to tokens, in stages that each keep or drop whole documents.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame. All but the last return
the columns of ``documents``. ``run`` writes each result below the shared folder and reads it
back, so a lost executor costs at most the current stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm import jobs, language, mixing, quality_rules, simhash, word_bpe
from demandlens.sources.storage import shared_path
from demandlens.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, those without text among them."""
    return quality_rules.keep_good(docs)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in none of the languages that ``docs`` are labelled with.

    Where no document has a language, all that have letters stay.
    """
    jobs.keep_batches_small(spark)
    return docs.where(language.in_learned_language(F.col("text"), language.fit_language_model(docs)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    jobs.keep_batches_small(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat small sources up to the limit and lay all documents in evenly mixed blocks."""
    return mixing.mix_sources(docs, jobs.MIX)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the digest of the text that they decode to."""
    jobs.keep_batches_small(spark)
    vocabulary = jobs.tokenizer_file("word_bpe_49k.json")
    encoded = docs.select("doc_id", "source", word_bpe.encode_words(F.col("text"), vocabulary).alias("ids"))
    decoded = F.sha2(word_bpe.decode_words(F.col("ids"), vocabulary), 256)
    return encoded.withColumns({"n_tokens": F.size("ids").cast("long"), "decoded_sha256": decoded})


STAGES = [
    ("quality rules", keep_good_quality),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` below ``sf_dir``."""
    docs, place = spark.read.parquet(table_path(sf_dir, "documents")), uuid.uuid4().hex
    for number, (_, stage) in enumerate(STAGES):
        path = shared_path(spark, "corpus", place, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
