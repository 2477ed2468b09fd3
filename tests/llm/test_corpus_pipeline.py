"""Every stage's decisions, on the documents table."""

from pyspark.sql import functions as F

import corpus_pipeline
from adlens.llm import byte_bpe, decontaminate, secret_scan, simhash_dedup


def test_stages_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.cut_lineage(stage(spark, docs, sf001), "test")
        assert docs.columns == columns, name
        left.append(docs.count())
    assert left[0] > left[1] > left[2] > left[3] == left[4] > 0.6 * left[0]
    assert simhash_dedup.simhash_components(docs).filter("doc_id <> component_id").count() <= 0.01 * left[4]
    assert decontaminate.contaminated(docs, spark.read.parquet(f"{sf001}/benchmark.parquet")).isEmpty()
    ledger = secret_scan.new_run_folder(spark, "test")
    assert secret_scan.scan_versions(docs, ledger).filter(F.size("spans") > 0).isEmpty()
    assert docs.filter("n_chars <> char_length(text)").isEmpty()

    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.count() == left[4]
    back = tokens.select("doc_id", byte_bpe.decode_ids(F.col("ids")).cast("string").alias("back")).join(docs, "doc_id")
    assert back.filter("back = text").count() == left[4]


def test_odd_documents_pass_every_stage(spark, sf001):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (None, "x y", None, None, 3), (5, "a b c d", "en", "s", 7), (5, "a b c d", "en", "s", 7)]
    for docs in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        some = not docs.isEmpty()
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.cut_lineage(stage(spark, docs, sf001), "test")
        assert sorted(r["n_tokens"] for r in docs.collect()) == ([0, 2, 4, 4] if some else [])


def test_no_labels_reject_nothing(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f"), (3, None)], "doc_id long, text string")
    for name, labels in (("none", []), ("unknown", [(9, 1)])):
        folder = tmp_path / name
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, str(folder)).count() == 3


def test_secrets_go_from_tables_with_other_columns(spark, sf001):
    # The password is made up for this test.
    docs = spark.createDataFrame([(1, "password=abcdefgh", True, 17), (2, "plain", None, 5)], "doc_id long, text string, has_secret boolean, n_chars long")
    rows = sorted(map(tuple, corpus_pipeline.redact_secrets(spark, docs, sf001).collect()))
    assert rows == [(1, "password=[REDACTED]", True, 19), (2, "plain", None, 5)]


def test_null_texts_are_not_toxic(spark, tmp_path):
    rows = [(i, f"awful words {i}" if i % 7 else None) for i in range(40)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i > 2)) for i in range(40)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).filter("text is null").count() == 6
