"""The text operators over the tables of a data folder, one job per operator.

Each job takes ``(spark, data_dir)``, runs its operator over the whole table
with production settings, and returns its result as a table of plain columns.
"""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import bytepair, chat, html, language, mixing, passages, pii, quality, sentencepiece, simhash, topk
from starloom.llm.text import map_rows


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The file ``name`` in ``folder``, by default the folder that the environment variable ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document.

    ``n_*`` and ``base_sha256`` cover the exact formats; ``spans`` also lists
    what contexts added. A span reads ``kind:start:end``.
    """
    found = pii.find_personal_data(_table(spark, data_dir, "documents"))
    kinds = F.array(*[F.lit(k) for k in pii.KINDS])

    def listed(spans):
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    found_kinds = F.col("base")["kind"]
    counts = [
        (F.size(found_kinds) - F.size(F.array_remove(found_kinds, k))).cast("long").alias(f"n_{name}")
        for k, name in enumerate(pii.KINDS)
    ]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("base", "found"))).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = html.extract_pages(_table(spark, data_dir, "pages"))
    return pages.select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the words of 20-word passages that occur earlier in the corpus."""
    kept = passages.remove_repeated_passages(_table(spark, data_dir, "documents"), window=20)
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", "kept_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, and whether it is sure enough to keep the document."""
    found = language.identify_languages(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "language", "probability", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition figures of every document, whether it keeps enough text of its own, and a digest of that text."""
    rules = quality.quality_rules(_table(spark, data_dir, "documents"))
    return rules.withColumnRenamed("id", "doc_id").withColumn("own_sha256", F.sha2("own_text", 256)).drop("text_hash", "own_text")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, each decoded again as a check."""
    ids = sentencepiece.encode_documents(_table(spark, data_dir, "documents"), tokenizer_model())
    return ids.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_ids"), "ids", "restored")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by integer inner product, of every fiftieth one.

    Components are scaled by 256 and rounded down. Vectors with a component
    that is null or not finite take no part.
    """
    table = _table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("long"))
    vectors = table.where(finite).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    return topk.top_k_search(vectors, vectors.where(F.col("id") % 50 == 0), 5)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most two differing bits."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), words=3, distance=2)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no longer one begins with, rendered for training."""
    return chat.format_conversations(_table(spark, data_dir, "conversations"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 5, 2, 1 in turn and share 150 % of all words."""
    mix = mixing.mix_sources(_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most=2)
    return mix.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def byte_pair_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text that they decode to.

    ``ids_sha256`` covers the ids as little-endian 32-bit integers.
    """
    tokenizer = tokenizer_model(name="byte_bpe_50k.json")
    encoded = bytepair.encode_documents(_table(spark, data_dir, "documents"), tokenizer)

    def digests(doc, ids):
        decoded = bytepair.codec(tokenizer).decode(ids)
        yield doc, len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256(decoded.encode()).hexdigest()

    return map_rows(encoded.select("id", "ids"), digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
