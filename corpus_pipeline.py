"""A training corpus from raw documents: reject toxic texts, keep one of each
group of near copies, drop benchmark leaks, redact secrets, and tokenise.

Each stage takes the documents its predecessor left.  All but the last return
the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm import byte_bpe, decontaminate, secret_scan, simhash_dedup, toxicity
from adlens.workspace import cut_lineage, new_run_folder


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the ids in ``rejected``.  The ids are written first, so
    their true size decides whether the texts need a shuffle at all."""
    ids = cut_lineage(rejected.select("doc_id").filter("doc_id is not null").distinct(), "rejected")
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier accepts; those with null texts stay.
    Without any labelled text to learn from, all stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~toxicity.held_out(F.col("doc_id")))
    model = toxicity.fit_toxicity(spark.read.parquet(f"{sf_dir}/documents.parquet"), labels)
    if not len(model.buckets):
        return docs
    return docs.filter(F.col("text").isNull() | (model.score(F.col("text")) < toxicity.TOXIC_FROM))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    groups = simhash_dedup.simhash_components(docs, shingle_words=3, max_bits=2)
    return _without(docs, groups.filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark question."""
    return _without(docs, decontaminate.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced in the texts that hold any."""
    found = secret_scan.scan_versions(docs, new_run_folder(spark, "secret-ledger")).filter(F.size("spans") > 0)
    found = cut_lineage(found.select("doc_id").distinct(), "with-secrets").alias("found")
    safe = secret_scan.redact(F.col("docs.text"))
    changed = {"text": safe, "n_chars": F.char_length(safe).cast("long")}
    kept = {name: F.col(f"docs.`{name}`") for name in docs.columns}
    columns = [F.when(F.col("found.doc_id").isNotNull(), changed[name]).otherwise(old).alias(name) if name in changed else old for name, old in kept.items()]
    return docs.alias("docs").join(found, F.col("docs.doc_id") == F.col("found.doc_id"), "left").select(columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and packed token ids."""
    return byte_bpe.tokenize(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
