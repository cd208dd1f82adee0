"""The jobs' own columns over whole tables, against plain Python."""

from __future__ import annotations

import hashlib

from starloom.llm import jobs, pii


def test_personal_data_columns(spark, small):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = jobs.personal_data_spans(spark, small).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = pii.format_spans(texts[r["doc_id"]])
        listed = [f"{pii.KINDS[k]}:{a}:{b}" for k, a, b in spans]
        assert [r[f"n_{k}"] for k in pii.KINDS] == [sum(s[0] == i for s in spans) for i in range(4)]
        assert r["base_sha256"] == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r["spans"].split(",")) | {""}


def test_vector_job_skips_broken_vectors(spark, tmp_path):
    rows = [(0, [1.0, -0.001]), (1, [0.5, 2.0]), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [None, 1.0]), (50, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert [tuple(r) for r in jobs.nearest_vectors(spark, str(tmp_path)).collect()] == [(0, 1, 1, 256 * 128 - 512)]
