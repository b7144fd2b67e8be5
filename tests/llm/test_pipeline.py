import corpus_pipeline

from tests.llm.conftest import PROSE
from tests.llm.test_corpus import varied


def test_stages_keep_clean_documents_and_one_copy(spark, make_docs, tmp_path):
    texts = [*(varied(i) for i in range(30)), varied(3), f"{PROSE} ann@mail.example.com", None]
    make_docs(texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in rows} == {*range(33)} - {30}
    assert all(r["exact"] and r["n_tokens"] == len(r["ids"]) for r in rows)
