import corpus_pipeline
from gensel.llm.common import stored


def test_stages_pass_documents_on(spark, data_root):
    base = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, base), name)
        assert docs.columns == columns
        if name == "near_duplicates":
            assert docs.count() == docs.select("doc_id").distinct().count() < before
        if name == "personal_data":
            assert docs.where("text rlike '[a-z]@[a-z0-9]+[.]example'").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_accept_an_empty_table(spark, data_root):
    base = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{base}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, base), f"empty-{name}")
        assert docs.count() == 0
