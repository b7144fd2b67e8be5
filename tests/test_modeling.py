import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.plans import modeling as m
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (m.assign_folds_job, m.ASSIGN_FOLDS_SQL),
    (m.target_correlation_job, m.TARGET_CORRELATION_SQL),
    (m.select_features_job, m.SELECT_FEATURES_SQL),
    (m.correlation_matrix_job, m.CORRELATION_MATRIX_SQL),
    (m.standardize_features_job, m.STANDARDIZE_FEATURES_SQL),
    (m.over_under_accuracy_job, m.OVER_UNDER_ACCURACY_SQL),
    (m.game_sequences_job, m.GAME_SEQUENCES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), root, sql)


@pytest.fixture(scope="module")
def rows(spark):
    return m.load_model_rows(spark, data_dir("sf0.01")).cache()


def _matrix(df, cols):
    pdf = df.select(*cols).toPandas()
    return pdf.to_numpy(dtype=float)


def test_folds_keep_games_together_and_are_balanced(spark):
    f = m.assign_folds_job(spark, data_dir("sf0.01"))
    assert f.groupBy("game_id").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    shares = [r["count"] for r in f.select("game_id", "fold").distinct().groupBy("fold").count().collect()]
    total = sum(shares)
    assert len(shares) == 5 and all(0.15 * total <= s <= 0.25 * total for s in shares)


def test_least_squares_matches_numpy(rows):
    train = m.train_rows(rows)
    intercept, beta = m.fit_least_squares(train)
    x = _matrix(train, m.FEATURES)
    y = _matrix(train, [m.TARGET])[:, 0]
    design = np.column_stack([np.ones(len(x)), x])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    pred_ours = intercept + x @ beta
    assert np.allclose(pred_ours, design @ coef, atol=1e-6)


def test_cross_validation_matches_numpy_per_fold(rows):
    r = m.with_folds(rows).cache()
    pred = m.cross_validated_predictions(r).select("fold", "predicted_total_score", *m.FEATURES, m.TARGET).toPandas()
    for k in range(5):
        tr, te = pred[pred.fold != k], pred[pred.fold == k]
        design = np.column_stack([np.ones(len(tr)), tr[m.FEATURES].to_numpy(float)])
        coef = np.linalg.lstsq(design, tr[m.TARGET].to_numpy(float), rcond=None)[0]
        want = np.column_stack([np.ones(len(te)), te[m.FEATURES].to_numpy(float)]) @ coef
        assert np.allclose(te["predicted_total_score"].to_numpy(float), want, atol=1e-5)
    metrics = {x["fold"]: x for x in m.fold_metrics(m.cross_validated_predictions(r)).collect()}
    assert set(metrics) == {-1, 0, 1, 2, 3, 4}
    assert metrics[-1]["rows"] == sum(metrics[k]["rows"] for k in range(5))
    assert abs(metrics[-1]["mae"] - np.mean([metrics[k]["mae"] for k in range(5)])) < 1e-9


def test_pca_matches_numpy(spark, rows):
    got = m.pca_variance(spark, rows).orderBy("component").toPandas()
    x = _matrix(m.train_rows(rows), m.FEATURES)
    sd = x.std(axis=0)
    z = (x - x.mean(axis=0)) / np.where(sd == 0, 1, sd)
    vals = np.clip(np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1], 0, None)
    assert np.allclose(got["explained"].to_numpy(), vals / vals.sum(), atol=1e-8)
    k = int(np.argmax(np.cumsum(vals / vals.sum()) > 0.95)) + 1
    assert got["kept"].sum() == k


def test_standardized_training_rows_have_zero_mean_unit_deviation(spark):
    z = m.standardize_features_job(spark, data_dir("sf0.01")).where("split = 'train'").toPandas()
    arr = np.array(z["z"].tolist())
    assert np.allclose(arr.mean(axis=0), 0, atol=1e-9)
    sd = arr.std(axis=0)
    assert np.all(np.isclose(sd, 1) | np.isclose(sd, 0))


def test_linear_holdout_predicts_validation_and_test(spark):
    out = m.linear_holdout_job(spark, data_dir("sf0.01"))
    assert {r["split"] for r in out.select("split").distinct().collect()} == {"validation", "test"}
    assert out.where(F.col("predicted_total_score").isNull()).count() == 0


def test_holdout_metrics_match_numpy(rows):
    got = {r.split: r for r in m.holdout_metrics(rows).collect()}
    intercept, beta = m.fit_least_squares(m.train_rows(rows))
    pdf = rows.withColumn("split", m.split_of("season")).select(
        "split", *m.FEATURES, m.TARGET, "adjusted_close", "actual_over_under").toPandas()
    for split in ("validation", "test"):
        part = pdf[pdf.split == split]
        pred = intercept + part[m.FEATURES].to_numpy(float) @ beta
        e = pred - part[m.TARGET].to_numpy(float)
        line_e = part["adjusted_close"].to_numpy(float) - part[m.TARGET].to_numpy(float)
        hub = np.where(np.abs(e) <= 1, e * e / 2, np.abs(e) - 0.5)
        acc = ((pred > part["adjusted_close"].to_numpy(float)).astype(int) == part["actual_over_under"]).mean()
        r = got[split]
        assert r.rows == len(part)
        assert np.allclose([r.mse, r.mae, r.huber, r.accuracy, r.line_mse, r.line_mae],
                           [np.mean(e * e), np.mean(np.abs(e)), hub.mean(), acc, np.mean(line_e ** 2),
                            np.mean(np.abs(line_e))], rtol=1e-9)
