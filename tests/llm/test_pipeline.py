"""The whole corpus pipeline over a small table set: columns, whole results and what each stage takes out."""

import os

import corpus_pipeline
from pyspark.sql import functions as F

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_pipeline(spark):
    docs = spark.read.parquet(f"{ROOT}/documents.parquet")
    out = corpus_pipeline.run(spark, ROOT)
    assert out.columns == [*docs.columns, "ids"]
    rows = out.select("doc_id", "text", F.length("ids").alias("n"), "n_chars").collect()
    assert 0.5 * docs.count() < len(rows) < docs.count()
    assert all(row.n > 0 and row.n_chars == len(row.text) for row in rows if row.text)
    again = corpus_pipeline.STAGES[2][1](spark, out.drop("ids"), ROOT)
    assert again.count() == len(rows)
