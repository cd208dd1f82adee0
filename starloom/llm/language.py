"""Language identification by fusing evidence.

A document's language is judged from its text (likelihood of its character
trigrams), the language its markup declares, the suffix of its address, and
what is usual on its host. Host priors are counted over the whole corpus and
smoothed upwards: a host with few documents leans on its domain, and that on
the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.text import keyed, map_rows, same, text_key
from starloom.sources.warehouse import stored

#: Trigram features; each trigram is hashed to one of them.
FEATURES = 1 << 14
#: Distinct texts of each language that the trigram model is fitted on, about.
SAMPLE = 5_000
#: Distinct texts with which a label is a language, however large the corpus is.
ENOUGH = 10
#: Trigrams whose evidence counts in full; overlapping trigrams of long texts are not independent.
FULL_EVIDENCE = 200
#: How often declared languages and address suffixes are right.
TRUST_DECLARED, TRUST_SUFFIX = 0.9, 0.8
#: Documents that a parent's share counts for when smoothing a host's prior.
SMOOTHING = 20.0


def trigrams(text: str) -> np.ndarray:
    """Feature of every trigram that holds a letter; case is folded and other characters read as spaces."""
    text = f" {text.lower()} "
    letters = text if text.isascii() else "".join(c if c.isalpha() else " " for c in text)
    codes = np.frombuffer(letters.encode("utf-32-le", "replace"), dtype="<u4").astype(np.uint32)
    codes = np.where((codes >= 97) & (codes <= 122) | (codes > 127), codes, np.uint32(32))
    if len(codes) < 3:
        return np.empty(0, dtype=np.int64)
    mixed = codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)
    keep = (codes[:-2] != 32) | (codes[1:-1] != 32) | (codes[2:] != 32)
    return (mixed[keep] >> np.uint32(18)).astype(np.int64)


def fit_languages(docs: DataFrame, text_col: str, label_col: str, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages, and the log likelihood of each feature in each, from about ``sample`` distinct texts of each language.

    The texts are chosen by their hash, so reruns agree, and copies of a text
    count once. Labels with under ``ENOUGH`` distinct texts are left out as
    mislabelled if they are also under one in a thousand of all.
    """
    labelled = docs.where(F.isnotnull(label_col) & F.isnotnull(text_col)).select(
        F.lower(label_col).alias("label"), text_key(text_col).alias("text_hash"), F.col(text_col).alias("text")
    )
    texts = stored(
        labelled.select("label", "text_hash").distinct().groupBy("label").agg(F.count(F.lit(1)).alias("texts")), "language-labels"
    )
    total = texts.agg(F.sum("texts")).first()[0] or 0
    languages = texts.where((F.col("texts") >= ENOUGH) | (F.col("texts") * 1000 >= total))
    names = sorted(r["label"] for r in languages.select("label").collect())
    # A second hash, so that the choice does not depend on how rows are dealt out by the first.
    place = F.pmod(F.xxhash64("text_hash", F.lit("sample")), F.lit(1 << 53)) / float(1 << 53)
    chosen = (
        labelled.join(F.broadcast(languages), "label")
        .where(place * F.col("texts") < sample)
        .groupBy("label", "text_hash").agg(F.first("text").alias("text"))
        .select("label", "text")
    )

    def row(label, text):
        features, counts = np.unique(trigrams(text), return_counts=True)
        yield from ((label, f, c) for f, c in zip(features.tolist(), counts.tolist()))

    sums = stored(
        map_rows(chosen, row, "label string, feature int, n long").groupBy("label", "feature").agg(F.sum("n").alias("n")),
        "language-counts",
    )
    columns = {name: i for i, name in enumerate(names)}
    counts = np.full((FEATURES, len(names)), 0.5)
    for r in sums.toLocalIterator():
        counts[r["feature"], columns[r["label"]]] += r["n"]
    return names, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def main_language(label: Column) -> Column:
    """Language code of a label such as ``de``, ``DE-at`` or ``de_CH.utf8``; null if it holds none.

    Codes have two or three letters, so misspelt and made-up labels cannot add
    languages without bound.
    """
    code = F.regexp_extract(F.lower(F.trim(label)), r"^([a-z]{2,3})(?![a-z0-9])", 1)
    return F.when(code != "", code)


def _agrees(claim: Column, names: list[str], trust: float) -> Column:
    """Log likelihood, by language, of a claimed language that is right with probability ``trust``; no claim says nothing."""
    right, wrong = float(np.log(trust)), float(np.log((1 - trust) / max(1, len(names) - 1)))
    known = F.coalesce(claim.isin(names), F.lit(False))
    return F.array(*[F.when(~known, 0.0).when(claim == n, right).otherwise(wrong) for n in names])


def _shares(counts: DataFrame, level: str, parent: str | None, names: list[str]) -> DataFrame:
    """``(level, prior)``: share of each language, smoothed with the parent level's prior."""
    total = sum((F.col(f"n{i}") for i in range(len(names))), F.lit(0.0))
    above = [F.lit(1.0 / len(names)) if parent is None else F.col("above")[i] for i in range(len(names))]
    return counts.withColumn(
        "prior", F.array(*[(F.col(f"n{i}") + SMOOTHING * above[i]) / (total + SMOOTHING) for i in range(len(names))])
    )


def identify_languages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    declared_col: str | None = "lang",
    host_col: str | None = "source",
    suffix: Column | None = None,
    wanted: list[str] | None = None,
    least_probability: float = 0.5,
) -> DataFrame:
    """``(id, text_hash, language, probability, kept)`` for each row of ``docs``.

    ``declared_col`` labels the sample that the text model is fitted on and is
    evidence for its own document; only its language code counts, not the region. ``suffix`` may give the language that the
    address's country suffix stands for. A document is kept if its language is
    among ``wanted`` (default: all) and has at least ``least_probability``. Text without a
    letter, null or empty text has no language and is not kept. Null
    declarations and suffixes say nothing; a null host is a host of its own.
    With no labelled text at all, no document has a language. Repeated rows
    each get the same result. Other columns of ``docs`` are not read.
    """
    label = F.col(declared_col) if declared_col else F.lit(None).cast("string")
    host = F.col(host_col).cast("string") if host_col else F.lit(None).cast("string")
    read = docs.select(
        F.col(id_col).alias("id"), text_key(text_col).alias("text_hash"), F.col(text_col).alias("text"),
        main_language(label).alias("declared"), host.alias("host"),
        (F.lit(None).cast("string") if suffix is None else F.lower(suffix)).alias("suffix"),
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    names, table = fit_languages(read, "text", "declared")
    if not names:
        return read.select(
            "id", "text_hash", F.lit(None).cast("string").alias("language"),
            F.lit(None).cast("double").alias("probability"), F.lit(False).alias("kept"),
        )
    model = docs.sparkSession.sparkContext.broadcast(table)  # FEATURES numbers for each language

    def row(key, text_hash, text, declared, on_host, by_suffix):
        found = trigrams(text or "")
        scores = None
        if len(found):
            scores = (model.value[found].mean(axis=0, dtype=np.float64) * min(len(found), FULL_EVIDENCE)).tolist()
        yield key, text_hash, declared, on_host, by_suffix, scores

    rows = stored(
        map_rows(
            read.select("id", "text_hash", "text", "declared", "host", "suffix"), row,
            f"id {id_type}, text_hash long, declared string, host string, suffix string, scores array<double>",
        ),
        "language-scores",
    )
    # What the texts alone say is counted by host, domain and corpus.
    guess = F.array_position("scores", F.array_max("scores")) - 1
    sums = [F.coalesce(F.sum((guess == i).cast("double")), F.lit(0.0)).alias(f"n{i}") for i in range(len(names))]
    by_host = stored(
        rows.where(F.isnotnull("scores")).groupBy("host").agg(*sums)
        .withColumn("domain", F.regexp_extract(F.coalesce("host", F.lit("")), r"([^.]+\.)?[^.]+$", 0)),
        "language-hosts",
    )
    summed = [F.sum(f"n{i}").alias(f"n{i}") for i in range(len(names))]
    corpus = _shares(by_host.agg(*[F.coalesce(s, F.lit(0.0)).alias(f"n{i}") for i, s in enumerate(summed)]), "all", None, names).first()["prior"]
    domains = by_host.groupBy("domain").agg(*summed).withColumn("above", F.array(*[F.lit(float(p)) for p in corpus]))
    domains = _shares(domains, "domain", "all", names).select("domain", F.col("prior").alias("above"))
    priors = stored(_shares(by_host.join(domains, "domain"), "host", "domain", names).select("host", "prior"), "language-priors")

    add = lambda x, y: x + y
    fused = F.zip_with("scores", F.transform("prior", lambda p: F.log(p)), add)
    fused = F.zip_with(fused, _agrees(F.col("declared"), names, TRUST_DECLARED), add)
    fused = F.zip_with(fused, _agrees(F.col("suffix"), names, TRUST_SUFFIX), add)
    best = F.array_max("fused")
    language = F.element_at(F.array(*[F.lit(n) for n in names]), F.array_position("fused", best).cast("int"))
    probability = 1 / F.aggregate("fused", F.lit(0.0), lambda total, x: total + F.exp(x - best))
    accepted = F.col("probability") >= least_probability
    if wanted is not None:
        accepted = accepted & F.col("language").isin(wanted)
    return (
        rows.join(priors, same(rows, priors, ["host"]), "left")
        .select("id", "text_hash", fused.alias("fused"))
        .select(
            "id", "text_hash", F.when(F.isnotnull("fused"), language).alias("language"),
            F.when(F.isnotnull("fused"), probability).alias("probability"),
        )
        .withColumn("kept", F.coalesce(accepted, F.lit(False)))
    )


def keep_identified(docs: DataFrame, languages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose language was rejected; columns unchanged."""
    rejected = stored(languages.where("not kept").select(F.struct("id", "text_hash").alias("_key")), "language-rejected")
    return keyed(docs, id_col, text_col).join(rejected, "_key", "left_anti").select("_doc.*")
