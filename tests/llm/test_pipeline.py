"""The corpus stages one by one and in a row, with repeated, empty and null rows.

Texts come from the given documents; the added rows are made up for the test.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from starloom.llm import sentencepiece
from starloom.llm.jobs import tokenizer_model

import corpus_pipeline as corpus

MAIL = "write to jane.roe@example.org today"


@pytest.fixture(scope="module")
def folder(spark, data_root, tmp_path_factory):
    """A data folder with copies, personal data, repeated rows and rows of nulls among real documents."""
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    first = docs.where("doc_id = 1")
    added = [
        first.withColumn("doc_id", F.lit(9001)),  # an exact copy
        docs.where("doc_id = 3").withColumn("doc_id", F.lit(9002)).withColumn("text", F.concat("text", F.lit(f" {MAIL}"))),
        docs.where("doc_id = 4"),  # a repeated row
        first.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in docs.schema]),
        first.withColumn("doc_id", F.lit(9003)).withColumn("text", F.lit("")),
    ]
    for rows in added:
        docs = docs.unionByName(rows.select(*[F.col(f.name).cast(f.dataType) for f in docs.schema]))
    path = tmp_path_factory.mktemp("corpus")
    docs.write.parquet(f"{path}/documents.parquet")
    return str(path)


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return Counter(r["doc_id"] for r in df.select("doc_id").collect())


def test_language_stage_drops_only_rows_without_text(spark, docs, folder):
    kept = corpus.identified(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(docs) - ids(kept) == Counter([None, 9003])


def test_near_duplicate_stage_keeps_one_of_each_group(spark, docs, folder):
    kept = ids(corpus.deduplicated(spark, docs, folder))
    assert kept[1] == 1 and kept[9001] == 0 and kept[4] == 1
    assert max(kept.values()) == 1


def test_personal_data_stage_masks_texts_only(spark, docs, folder):
    masked = corpus.masked(spark, docs, folder)
    assert ids(masked) == ids(docs)
    assert masked.where(F.col("text").contains("jane.roe")).isEmpty()
    rest = [c for c in docs.columns if c != "text"]
    assert masked.select(rest).exceptAll(docs.select(rest)).isEmpty()


def test_mix_stage_repeats_whole_rows(spark, docs, folder):
    mixed = corpus.mixed(spark, docs, folder)
    assert mixed.join(docs, "doc_id", "left_anti").where("doc_id is not null").isEmpty()
    assert all(n <= 2 * ids(docs)[i] for i, n in ids(mixed).items())


def test_token_stage_encodes_every_copy(spark, docs, folder):
    model = tokenizer_model()
    encoded = corpus.encoded(spark, docs.unionByName(docs), folder)
    plain = sentencepiece.codec(model).model
    expected = Counter((r["doc_id"], tuple(plain.encode(r["text"] or ""))) for r in docs.collect() * 2)
    assert Counter((r["doc_id"], tuple(r["ids"])) for r in encoded.collect()) == expected


def test_stages_in_a_row(spark, folder):
    rows = corpus.run(spark, folder).collect()
    found = {r["doc_id"] for r in rows}
    assert rows and all(r["restored"] and r["n_ids"] == len(r["ids"]) > 0 for r in rows)
    assert not found & {None, 9001, 9003}


def test_empty_table(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus.run(spark, str(tmp_path)).isEmpty()
