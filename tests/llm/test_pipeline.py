import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopmarts.llm import jobs


def test_stages_keep_clean_documents_and_drop_copies(spark, tmp_path):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = jobs.table(spark, data, "documents")
    columns = docs.columns
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        kept.write.parquet(path := str(tmp_path / name))
        before = spark.read.parquet(path)
        kept = stage(spark, before, data)
        if name != "packing":
            assert kept.columns == columns
            assert 0 < kept.count() <= before.count()
    texts = [r.text for r in before.collect()]
    assert len(texts) == len(set(texts))
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in before.collect()}


def reread(spark, df, path):
    df.write.parquet(str(path))
    return spark.read.parquet(str(path))


@pytest.fixture(scope="module")
def clean(spark):
    """Documents of the test tables that all stages keep."""
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = jobs.table(spark, data, "documents")
    return data, docs.join(corpus_pipeline.run(spark, data).select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def test_rows_are_judged_each_on_its_own(spark, clean, tmp_path):
    data, docs = clean
    first, second, third = (r.doc_id for r in docs.orderBy("doc_id").limit(3).collect())
    new_id = F.when(F.col("doc_id").isin(first, second), None).when(F.col("doc_id") == third, 10**9).otherwise(F.col("doc_id"))
    odd = docs.withColumn("doc_id", new_id)
    junk = docs.limit(1).withColumns({"doc_id": F.lit(10**9), "text": F.lit("too short")})  # shares the id of a clean document
    copies = odd.where("doc_id IS NULL OR doc_id = 1000000000")
    kept = odd.unionByName(junk).unionByName(copies).withColumns({"kept": F.lit("x"), "id": F.lit(1), "row": F.lit(2), "class": F.lit(None).cast("string")})
    columns = kept.columns
    for name, stage in corpus_pipeline.STAGES:
        before = reread(spark, kept, tmp_path / name)
        kept = stage(spark, before, data)
        if name != "packing":
            assert kept.columns == columns
    assert before.count() == docs.count()
    assert before.where("doc_id IS NULL").count() == 2
    assert [len(r.text) > 20 for r in before.where("doc_id = 1000000000").collect()] == [True]
    assert kept.where("doc_id IS NULL AND piece = 0").count() == 2


def test_stages_take_an_empty_table(spark, clean, tmp_path):
    data, docs = clean
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, reread(spark, docs.limit(0), tmp_path / name), data).count() == 0
