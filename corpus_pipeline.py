"""From crawled documents to token ids: language, near-duplicates, personal data, source mix, encoding.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns a DataFrame; all but the last return the columns of ``docs``. ``run``
applies them to the ``documents`` table and stores what each stage returns, so
a stage never repeats the work before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language, mixing, pii, sentencepiece, simhash
from starloom.llm.jobs import tokenizer_model
from starloom.sources.warehouse import stored


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_identified(docs, language.identify_languages(docs))


def deduplicated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first(docs, simhash.near_duplicates(docs, words=3, distance=2))


def masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return pii.mask_personal_data(docs, pii.find_personal_data(docs))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or skip documents so that the sources meet their target weights."""
    return mixing.take_copies(docs, mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5, most=2))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    ids = sentencepiece.encode_documents(docs, tokenizer_model())
    return ids.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_ids"), "ids", "restored")


STAGES = [
    ("language", identified),
    ("near_duplicates", deduplicated),
    ("personal_data", masked),
    ("source_mix", mixed),
    ("token_ids", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of the whole ``documents`` table after every stage."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, data_dir)
