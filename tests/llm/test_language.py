"""Language identification: held-out accuracy and what each kind of evidence adds."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.llm import language


def test_held_out_accuracy(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("text is not null")
    hidden = F.col("doc_id") % 3 == 0
    blind = docs.withColumn("told", F.when(~hidden, F.col("lang")))
    found = language.identify_languages(blind, declared_col="told").alias("f")
    judged = found.join(docs.where(hidden), F.col("f.id") == F.col("doc_id"))
    right, total = judged.agg(F.sum((F.col("language") == F.col("lang")).cast("int")), F.count("*")).first()
    assert total > 200 and right >= 0.97 * total


def test_evidence_priors_and_odd_rows(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").where("text is not null")
    extra = spark.createDataFrame(
        [(-1, None, None, None), (-2, "", "en", "src1"), (-3, "12 34 ...", "en", None), (-4, "le", None, "a.fr"), (-5, "le", "de", "a.fr")],
        "doc_id long, text string, lang string, source string",
    )
    rows = docs.select("doc_id", "text", "lang", "source").unionByName(extra)
    suffix = F.regexp_extract("source", r"\.([a-z]+)$", 1)
    found = language.identify_languages(rows, suffix=suffix)
    got = {r["id"]: r for r in found.where("id < 0").collect()}
    assert [got[i]["kept"] for i in (-1, -2, -3)] == [False] * 3 and got[-1]["language"] is None
    assert got[-4]["language"] == "fr" and got[-4]["probability"] > got[-5]["probability"]
    kept = language.keep_identified(rows, found)
    assert kept.columns == rows.columns and kept.count() == found.where("kept").count()


def test_no_labels_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s")], "doc_id long, text string, lang string, source string")
    assert language.identify_languages(docs).select("language", "kept").collect() == [(None, False)]
    assert language.identify_languages(docs.limit(0)).count() == 0


def test_rare_languages_and_frequent_copies(spark):
    """A language with few texts is known, also beside one text that makes up much of the corpus. All texts are made up."""
    common = "concat_ws(' ', transform(sequence(1, 30), i -> element_at(array('the', 'with', 'house', 'water', 'thing'), int(1 + pmod(hash(id, i), 5)))))"
    rare = common.replace("'the', 'with', 'house', 'water', 'thing'", "'ząb', 'łódź', 'święto', 'gęś', 'źródło'")
    docs = (
        spark.range(20_000).selectExpr("id doc_id", f"{common} text", "'en' lang", "'a' source")
        .union(spark.range(20_000, 30_000).selectExpr("id", "'the same water in the same house'", "'en'", "'a'"))
        .union(spark.range(30_000, 30_015).selectExpr("id", f"{rare}", "'pl'", "'a'"))
        .union(spark.range(30_015, 30_020).selectExpr("id", f"{rare}", "cast(null as string)", "'a'"))
    )
    found = language.identify_languages(docs)
    assert {tuple(r) for r in found.where("id >= 30000").select("language", "kept").collect()} == {("pl", True)}
    assert found.where("id < 30000 and language = 'en'").count() == 30_000


def test_labels_count_by_their_language_code(spark):
    labels = ["de", " DE-at", "de_CH.utf8", "deutsch", "x", "", None, "d3", "gsw-CH"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(labels)], "id int, label string")
    got = [r["code"] for r in rows.orderBy("id").select(language.main_language(F.col("label")).alias("code")).collect()]
    assert got == ["de", "de", "de", None, None, None, None, None, "gsw"]
