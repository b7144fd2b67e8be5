import pytest
from pyspark.sql import functions as F

from courtline.llm import labelled, quality, toxicity
from tests.llm.conftest import PROSE


@pytest.fixture(scope="module")
def root(spark, make_docs, tmp_path_factory):
    """Texts in which an invented insult marks toxic rows and symbols mark bad ones."""
    folder = str(tmp_path_factory.mktemp("labelled"))
    words = PROSE.split()
    texts = [" ".join(words[i % 7:] + (["Blorfing!"] if i % 3 == 0 else []) + (["###", "$$$"] * 9 if i % 4 == 0 else []))
             for i in range(400)]
    make_docs([*texts, None, ""]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), int(i % 3 == 0)) for i in range(400)] + [(None, 1, 1), (400, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize(("job", "label"), [(toxicity.toxicity_report_job, "toxic"), (quality.quality_report_job, "quality")])
def test_held_out_documents_are_told_apart(spark, root, job, label):
    rows = job(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id", "left").collect()
    assert len(rows) == 402 and all(0 <= r["score"] <= 1 for r in rows)
    held_out = [r for r in rows if r["held_out"] and r[label] is not None]
    assert len(held_out) > 50 and all(r["predicted"] == r[label] for r in held_out)


def test_no_labels_give_one_score_for_all(spark, make_docs):
    empty = spark.createDataFrame([], "doc_id long, text string, label double")
    docs = make_docs(["some text", None])
    toxic = toxicity.toxicity_score(spark, F.col("text"), toxicity.fit_toxicity(empty))
    good = quality.quality_score(spark, F.col("text"), quality.fit_quality(empty))
    rows = labelled.score_report(docs, toxic, 4, 2).collect() + labelled.score_report(docs, good, 5, 0).collect()
    assert [r["score"] for r in rows] == [0, 0, 0.5, 0.5]
